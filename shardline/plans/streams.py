"""Stream jobs: the rollups maintained from event tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.session import run_folder
from shardline.sources.schemas import APP_EVENTS, WEB_EVENTS
from shardline.sources.tables import read_table, table_path
from shardline.streaming import active_users as A
from shardline.streaming import rollup_stream as R


def hourly_rollup_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Run the hourly app-event rollup stream over the table until it has read it all; the rollup."""
    read_table(spark, base, "app_events")
    folder = run_folder(spark, "hourly_rollup_stream")
    events = R.file_stream(spark, table_path(base, "app_events"), APP_EVENTS, max_files)
    R.hourly_rollup_stream(events, f"{folder}/partials", f"{folder}/checkpoint").awaitTermination()
    return R.read_rollup(spark, f"{folder}/partials", R.HOURLY_GROUP).orderBy(*R.HOURLY_GROUP)


HOURLY_ROLLUP_STREAM_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, event_time, country, lower(trim(event_type)) AS event_type FROM app_events)
SELECT date_trunc('hour', event_time) AS event_hour, event_type, country, count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM e GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def daily_stats_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Run the daily web-event statistics stream over the table; the daily statistics."""
    read_table(spark, base, "web_events")
    folder = run_folder(spark, "daily_stats_stream")
    events = R.file_stream(spark, table_path(base, "web_events"), WEB_EVENTS, max_files)
    R.daily_stats_stream(events, f"{folder}/partials", f"{folder}/checkpoint").awaitTermination()
    return (R.read_rollup(spark, f"{folder}/partials", R.DAILY_GROUP)
            .withColumn("total_orders", F.lit(0).cast("bigint"))
            .withColumn("total_revenue", F.lit(0).cast("decimal(15,2)"))
            .orderBy(*R.DAILY_GROUP))


DAILY_STATS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_time, lower(trim(event_type)) AS event_type,
                  upper(trim(country)) AS country FROM web_events)
SELECT event_time::DATE AS stat_date, country, event_type, count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users, 0::BIGINT AS total_orders,
       0::DECIMAL(15,2) AS total_revenue
FROM e GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def active_users_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Run the user summaries of the app events over the table; daily, weekly and monthly active users from them."""
    read_table(spark, base, "app_events")
    folder = run_folder(spark, "active_users_stream")
    events = R.file_stream(spark, table_path(base, "app_events"), APP_EVENTS, max_files)
    A.start_summaries(events, f"{folder}/summaries", f"{folder}/checkpoint").awaitTermination()
    A.merge_summaries(spark, f"{folder}/summaries")
    return A.active_users(spark, f"{folder}/summaries").orderBy("day")


#: Exact counts, which the estimates come close to.
ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, event_time::DATE AS day FROM app_events),
d AS (SELECT unnest(generate_series((SELECT min(day) FROM e), (SELECT max(day) FROM e), INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, count(*) FILTER (e.day = d.day) AS events, count(DISTINCT user_id) FILTER (e.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (e.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau
FROM d JOIN e ON e.day BETWEEN d.day - 29 AND d.day GROUP BY 1
UNION ALL SELECT day, 0, 0, 0, 0 FROM d WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.day BETWEEN d.day - 29 AND d.day)
"""
