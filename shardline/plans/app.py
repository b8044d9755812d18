"""Reports over app events, whose ``data`` column holds a JSON text payload.

The purchase amount is the top-level ``amount`` key when it is a JSON number or a string holding a
number; a missing key, null, empty text or a cut-short document counts 0 and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import json_amount, json_amount_text, year_month
from shardline.operators.rollup import daily_users_from_sketches, hourly, hourly_sketches
from shardline.plans.common import n_rows
from shardline.sources.layout import overwrite_partitions, run_database, save_layout
from shardline.sources.tables import app_events, read_table


def top_countries_amount(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The countries with the most app events, with purchases and the summed JSON amount."""
    ev = app_events(spark, base, ["country", "event_type", "data"])
    return (ev.groupBy("country")
            .agg(n_rows("events_count"),
                 F.count_if(F.col("event_type") == "purchase").cast("bigint").alias("purchases_count"),
                 F.sum(json_amount("data")).alias("total_amount"))
            .orderBy(F.desc("events_count"), "country").limit(top))


# The amount as DuckDB reads it: try() turns a malformed document into null.
_DUCK_AMOUNT = ("coalesce(CASE WHEN regexp_full_match(try(json_extract_string(data, '$.amount')), "
                "'-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?') "
                "THEN try(json_extract_string(data, '$.amount'))::DOUBLE END, 0)")

TOP_COUNTRIES_AMOUNT_SQL = f"""
WITH e AS (SELECT DISTINCT id, country, lower(trim(event_type)) AS event_type, data FROM app_events)
SELECT country, count(*)::BIGINT AS events_count, count_if(event_type = 'purchase')::BIGINT AS purchases_count,
       sum({_DUCK_AMOUNT})::DOUBLE AS total_amount
FROM e GROUP BY country ORDER BY events_count DESC, country LIMIT 10
"""


def json_amount_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Per type: events, events with a readable amount, and the summed amount."""
    ev = app_events(spark, base, ["event_type", "data"])
    return (ev.groupBy("event_type")
            .agg(n_rows("events"),
                 F.count(json_amount_text("data")).alias("with_amount"),
                 F.sum(json_amount("data")).alias("total_amount"))
            .orderBy("event_type"))


JSON_AMOUNT_BY_TYPE_SQL = f"""
WITH e AS (SELECT DISTINCT id, lower(trim(event_type)) AS event_type, data FROM app_events)
SELECT event_type, count(*)::BIGINT AS events,
       count_if(coalesce(regexp_full_match(try(json_extract_string(data, '$.amount')),
                '-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?'), false))::BIGINT AS with_amount,
       sum({_DUCK_AMOUNT})::DOUBLE AS total_amount
FROM e GROUP BY event_type ORDER BY event_type
"""


def busiest_user(df: DataFrame) -> int:
    """The user with the most rows (ties to the smallest id): the default of a user lookup."""
    row = (df.groupBy("user_id").agg(n_rows()).orderBy(F.desc("n"), "user_id").limit(1).first())
    return row["user_id"] if row else 0


def user_lookup(spark: SparkSession, base: str, user_id: int | None = None) -> DataFrame:
    """Every distinct app event of one user, newest first; the busiest user by default."""
    raw = read_table(spark, base, "app_events")
    uid = busiest_user(raw) if user_id is None else user_id
    return (raw.filter(F.col("user_id") == F.lit(uid)).dropDuplicates(["id"])
            .orderBy(F.desc("event_time"), "id"))


def rollup_hour_type(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct users per UTC hour and event type."""
    return hourly(app_events(spark, base, ["user_id", "event_time", "event_type"]), ["event_type"]).orderBy("event_hour", "event_type")


ROLLUP_HOUR_TYPE_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, event_time, lower(trim(event_type)) AS event_type FROM app_events)
SELECT date_trunc('hour', event_time) AS event_hour, event_type, count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""


def rollup_hour_type_country(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct users per UTC hour, event type and country as stored."""
    return (hourly(app_events(spark, base, ["user_id", "event_time", "event_type", "country"]), ["event_type", "country"])
            .orderBy("event_hour", "event_type", "country"))


ROLLUP_HOUR_TYPE_COUNTRY_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, event_time, country, lower(trim(event_type)) AS event_type FROM app_events)
SELECT date_trunc('hour', event_time) AS event_hour, event_type, country, count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM e GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def store_user_summaries(spark: SparkSession, base: str, table: str | None = None) -> str:
    """Keep one summary of the users of each hour, type and country in a table by month; returns its name.

    The months that the events lie in are replaced, so a repeated run leaves the table as it was."""
    events = app_events(spark, base, ["user_id", "event_time", "event_type", "country"])
    summaries = hourly_sketches(events).withColumn("ym", year_month("event_hour"))
    table = table or f"{run_database(spark, 'user_summaries')}.hourly_users"
    if spark.catalog.tableExists(table):
        overwrite_partitions(spark, summaries, table)
        return table
    return save_layout(summaries, *table.split(".", 1), ["ym"], ("event_hour",))


def rollup_users_sketch(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Distinct users per day from merged hourly sketches, beside the over-counting hourly sum.

    ``summaries`` names a table kept by ``store_user_summaries``; the events are then not read. Without one it is made first."""
    return daily_users_from_sketches(spark.table(summaries or store_user_summaries(spark, base)))
