"""Reports over web events: type, country, device, funnel, hour and shard statistics.

Every report counts an event once per event_id (the table holds full repeated rows), compares event
types trimmed and lower-cased and, where the country is reported, two-letter countries trimmed and
upper-cased. Distinct user counts are exact; ``uniq_approx`` gives the HyperLogLog estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.functions.columns import mod_shard, random_shard, round_half_up, year_month
from shardline.operators.asof import last_before
from shardline.operators.rollup import daily_stats
from shardline.operators.versions import latest
from shardline.plans.common import as_of_or_max, midnight_days_before, n_rows
from shardline.sources.layout import run_database, save_layout
from shardline.sources.tables import read_table, shop_orders, web_events, web_events_country

FUNNEL_STEPS = ["page_view", "add_to_cart", "purchase"]


def _by_type(ev: DataFrame, events_name: str = "events") -> DataFrame:
    return ev.groupBy("event_type").agg(n_rows(events_name),
                                        F.count_distinct("user_id").alias("unique_users"))


def events_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct users per event type, most frequent first."""
    return _by_type(web_events(spark, base, ["user_id", "event_type"])).orderBy(F.desc("events"), "event_type")


EVENTS_BY_TYPE_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, lower(trim(event_type)) AS event_type FROM web_events)
SELECT event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS unique_users
FROM e GROUP BY event_type ORDER BY events DESC, event_type
"""


def recent_events(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                  window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Events and distinct users per type with as_of - window <= event_time <= as_of."""
    raw = read_table(spark, base, "web_events")
    ref = as_of_or_max(raw, "event_time", as_of)
    ev = web_events(spark, base, ["user_id", "event_type", "event_time"])
    ev = ev.filter((F.col("event_time") >= ref - F.lit(window)) & (F.col("event_time") <= ref))
    return _by_type(ev).orderBy(F.desc("events"), "event_type")


RECENT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, lower(trim(event_type)) AS event_type, event_time FROM web_events),
r AS (SELECT max(event_time) AS t FROM web_events)
SELECT event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS unique_users
FROM e, r WHERE event_time >= r.t - INTERVAL 7 DAY AND event_time <= r.t
GROUP BY event_type ORDER BY events DESC, event_type
"""


def country_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per country: events, distinct users, purchases and page views."""
    ev = web_events_country(spark, base, ["user_id", "event_type", "country"])
    return (ev.groupBy("country")
            .agg(n_rows("total_events"), F.count_distinct("user_id").alias("unique_users"),
                 F.count_if(F.col("event_type") == "purchase").cast("bigint").alias("purchases"),
                 F.count_if(F.col("event_type") == "page_view").cast("bigint").alias("page_views"))
            .orderBy(F.desc("total_events"), "country"))


COUNTRY_STATS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, lower(trim(event_type)) AS event_type,
                  upper(trim(country)) AS country FROM web_events)
SELECT country, count(*)::BIGINT AS total_events, count(DISTINCT user_id)::BIGINT AS unique_users,
       count_if(event_type = 'purchase')::BIGINT AS purchases,
       count_if(event_type = 'page_view')::BIGINT AS page_views
FROM e GROUP BY country ORDER BY total_events DESC, country
"""


def _step() -> F.Column:
    step = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(FUNNEL_STEPS, start=1))):
        step = F.when(F.col("event_type") == name, F.lit(i)).otherwise(step)
    return step


def funnel(spark: SparkSession, base: str) -> DataFrame:
    """Page view, add to cart, purchase: events and distinct users per step, in business order."""
    ev = web_events(spark, base, ["user_id", "event_type"]).filter(F.col("event_type").isin(FUNNEL_STEPS))
    return (_by_type(ev).withColumn("step", _step())
            .select("step", "event_type", "events", "unique_users").orderBy("step"))


FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, lower(trim(event_type)) AS event_type FROM web_events)
SELECT CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 2 ELSE 3 END::INTEGER AS step,
       event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS unique_users
FROM e WHERE event_type IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type ORDER BY step
"""


def funnel_share(spark: SparkSession, base: str) -> DataFrame:
    """Funnel steps with their share of all distinct web events in percent, two decimals.

    The total is a window sum over the per-type aggregate (one row per event type), so the events
    are read and shuffled once.
    """
    per_type = _by_type(web_events(spark, base, ["user_id", "event_type"]))
    total = F.sum("events").over(Window.partitionBy())
    return (per_type.withColumn("_total", total).filter(F.col("event_type").isin(FUNNEL_STEPS))
            .withColumn("step", _step())
            .withColumn("percentage", round_half_up(F.col("events") * 100.0 / F.col("_total"), 2))
            .select("step", "event_type", "events", "unique_users", "percentage").orderBy("step"))


FUNNEL_SHARE_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, lower(trim(event_type)) AS event_type FROM web_events)
SELECT CASE event_type WHEN 'page_view' THEN 1 WHEN 'add_to_cart' THEN 2 ELSE 3 END::INTEGER AS step,
       event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS unique_users,
       round(count(*) * 100.0 / (SELECT count(*) FROM e), 2)::DOUBLE AS percentage
FROM e WHERE event_type IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type ORDER BY step
"""


def device_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per device type and browser as stored: events, distinct users and mean duration."""
    ev = web_events(spark, base, ["user_id", "device_type", "browser", "duration_seconds"])
    return (ev.groupBy("device_type", "browser")
            .agg(n_rows("sessions"), F.count_distinct("user_id").alias("unique_users"),
                 F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration_sec"))
            .orderBy(F.desc("sessions"), "device_type", "browser"))


DEVICE_STATS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, device_type, browser, duration_seconds FROM web_events)
SELECT device_type, browser, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS unique_users,
       avg(duration_seconds)::DOUBLE AS avg_duration_sec
FROM e GROUP BY device_type, browser ORDER BY sessions DESC, device_type, browser
"""


def hourly_activity(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                    days: int = 7) -> DataFrame:
    """Events per UTC hour of day since midnight of (as_of's date minus ``days``)."""
    raw = read_table(spark, base, "web_events")
    since = midnight_days_before(as_of_or_max(raw, "event_time", as_of), days)
    ev = web_events(spark, base, ["event_time"]).filter(F.col("event_time") >= since)
    return (ev.groupBy(F.hour("event_time").cast("bigint").alias("hour"))
            .agg(n_rows("events")).orderBy("hour"))


HOURLY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_time FROM web_events)
SELECT hour(event_time)::BIGINT AS hour, count(*)::BIGINT AS events FROM e
WHERE event_time >= (SELECT (max(event_time)::DATE - 7)::TIMESTAMPTZ FROM web_events)
GROUP BY 1 ORDER BY 1
"""


def uniq_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact distinct events and estimated distinct users per type (HyperLogLog++, error ``rsd``)."""
    ev = web_events(spark, base, ["user_id", "event_type"])
    return (ev.groupBy("event_type")
            .agg(n_rows("events"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))
            .orderBy(F.desc("events"), "event_type"))


def partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows and distinct users per month of event_time."""
    raw = read_table(spark, base, "web_events")
    return (raw.groupBy(year_month("event_time").alias("ym"))
            .agg(n_rows("rows"), F.count_distinct("user_id").alias("unique_users")).orderBy("ym"))


PARTITION_COUNTS_SQL = """
SELECT (year(event_time) * 100 + month(event_time))::INTEGER AS ym, count(*)::BIGINT AS rows,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM web_events GROUP BY 1 ORDER BY 1
"""


def shard_events(spark: SparkSession, base: str, shards: int = 3) -> DataFrame:
    """Events and distinct users per shard (user_id mod n + 1)."""
    ev = web_events(spark, base, ["user_id"])
    return (ev.groupBy(mod_shard("user_id", shards).alias("shard"))
            .agg(n_rows("events_count"), F.count_distinct("user_id").alias("unique_users"))
            .orderBy("shard"))


SHARD_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id FROM web_events)
SELECT (user_id % 3 + 1)::INTEGER AS shard, count(*)::BIGINT AS events_count,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM e GROUP BY 1 ORDER BY 1
"""


def shard_share(spark: SparkSession, base: str, shards: int = 3, tolerance: float = 5.0) -> DataFrame:
    """Share of stored rows per shard in percent, and whether it lies within the tolerance of 100/n."""
    raw = read_table(spark, base, "web_events")
    per_shard = raw.groupBy(mod_shard("user_id", shards).alias("shard")).agg(n_rows("rows"))
    share = F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy())
    return (per_shard
            .withColumn("percent", round_half_up(share, 2))
            .withColumn("is_balanced", F.abs(share - F.lit(100.0 / shards)) <= F.lit(tolerance))
            .orderBy("shard"))


SHARD_SHARE_SQL = """
WITH s AS (SELECT (user_id % 3 + 1)::INTEGER AS shard, count(*)::BIGINT AS rows FROM web_events GROUP BY 1)
SELECT shard, rows, round(rows * 100.0 / (SELECT sum(rows) FROM s), 2)::DOUBLE AS percent,
       abs(rows * 100.0 / (SELECT sum(rows) FROM s) - 100.0 / 3) <= 5.0 AS is_balanced
FROM s ORDER BY shard
"""


def rollup_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily statistics by UTC date, country and type; order count and revenue fixed at zero."""
    from shardline.operators.rollup import daily_stats
    return daily_stats(web_events_country(spark, base, ["user_id", "event_type", "country", "event_time"])).orderBy("stat_date", "country", "event_type")


ROLLUP_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_time, lower(trim(event_type)) AS event_type,
                  upper(trim(country)) AS country FROM web_events)
SELECT event_time::DATE AS stat_date, country, event_type, count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users, 0::BIGINT AS total_orders,
       0::DECIMAL(15,2) AS total_revenue
FROM e GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def daily_sales_stats(spark: SparkSession, base: str, shards: int = 4) -> DataFrame:
    """Daily statistics of the web events with orders and revenue, as a stored table by month.

    Orders carry no country. Each counts as a purchase in the country of its buyer's latest web event before it, '' without one.
    """
    events = web_events_country(spark, base, ["user_id", "event_time", "event_type", "country"])
    orders = last_before(shop_orders(spark, base, ["user_id", "order_date", "total_amount"]), events, "user_id", "order_date", "event_time", "event_id", "country")
    sales = (orders.groupBy(F.to_date("order_date").alias("stat_date"), F.coalesce("country", F.lit("")).alias("country"), F.lit("purchase").alias("event_type"))
             .agg(n_rows("orders"), F.sum("total_amount").alias("revenue")))
    keys = ["stat_date", "country", "event_type"]
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    stats = (daily_stats(events).drop("total_orders", "total_revenue").join(sales, keys, "full")
             .select(*keys, number("total_events"), number("unique_users"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_orders"),
                     F.coalesce("revenue", F.lit(0)).cast("decimal(15,2)").alias("total_revenue"),
                     random_shard(shards).alias("shard"), year_month("stat_date").alias("ym")))
    table = save_layout(stats, run_database(spark, "daily_sales"), "daily_stats", ["ym"], ("stat_date", "country", "event_type"))
    return spark.table(table).drop("shard", "ym")


DAILY_SALES_STATS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_time, lower(trim(event_type)) AS event_type, upper(trim(country)) AS country FROM web_events),
o AS (SELECT DISTINCT order_id, user_id, order_date, total_amount FROM shop_orders),
p AS (SELECT o.order_id, arg_max(e.country, {'t': e.event_time, 'i': e.event_id}) AS country
      FROM o JOIN e ON e.user_id = o.user_id AND e.event_time <= o.order_date GROUP BY 1),
r AS (SELECT event_time::DATE AS stat_date, country, event_type, 1 AS event, user_id, 0 AS sale, 0 AS amount FROM e
      UNION ALL SELECT order_date::DATE, coalesce(p.country, ''), 'purchase', 0, NULL, 1, total_amount FROM o LEFT JOIN p USING (order_id))
SELECT stat_date, country, event_type, sum(event)::BIGINT AS total_events, count(DISTINCT user_id) AS unique_users, sum(sale)::BIGINT AS total_orders,
       sum(amount)::DECIMAL(15,2) AS total_revenue FROM r GROUP BY 1, 2, 3
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users who registered in a month, how many have a web event in that month and in each later one."""
    month = lambda column: F.year(column) * 12 + F.month(column)
    users = latest(read_table(spark, base, "site_users"), ["user_id"], ["created_at"]).select(
        "user_id", year_month("registration_date").alias("cohort"), month("registration_date").alias("joined"))
    active = read_table(spark, base, "web_events").select("user_id", month("event_time").alias("seen")).distinct()
    found = (users.join(active, "user_id").where("seen >= joined").groupBy("cohort", (F.col("seen") - F.col("joined")).cast("int").alias("months_since"))
             .agg(n_rows("active_users")))
    return (found.join(users.groupBy("cohort").agg(n_rows("cohort_users")), "cohort")
            .select("cohort", "months_since", "cohort_users", "active_users", (F.col("active_users") * F.lit(100.0) / F.col("cohort_users")).alias("retention")))


COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, date_trunc('month', arg_max(registration_date, created_at)) AS joined FROM site_users GROUP BY 1),
a AS (SELECT DISTINCT user_id, date_trunc('month', event_time) AS seen FROM web_events),
f AS (SELECT joined, datediff('month', joined, seen)::INT AS months_since, count(*) AS active FROM u JOIN a USING (user_id) WHERE seen >= joined GROUP BY 1, 2)
SELECT (year(joined) * 100 + month(joined))::INT AS cohort, months_since, n AS cohort_users, active AS active_users, active * 100 / n AS retention
FROM f JOIN (SELECT joined, count(*) AS n FROM u GROUP BY 1) USING (joined)
"""
