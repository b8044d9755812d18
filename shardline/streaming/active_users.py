"""Daily, weekly and monthly active users of an event stream, from hourly summaries that merge.

Each batch writes, for every hour it has new events of, their number and a HyperLogLog sketch of their users. Sketches unite without
the events, so any window of days is answered from the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardline.functions.columns import year_month
from shardline.streaming.rollup_stream import merge_batches, read_partials, start_batches

#: 2^14 registers: a relative standard error of about 0.8 %.
LG_K = 14
#: Days of the three windows, each ending with the day reported.
WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def summarise(events: DataFrame) -> DataFrame:
    return events.groupBy(F.date_trunc("hour", "event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", LG_K).alias("users"))


def write_summaries(target: str):
    """foreachBatch function that stores the summaries of a batch under its batch id, in place of those that it had before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (summarise(batch).withColumn("ym", year_month("event_hour")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym", "batch_id").parquet(target))
    return write


def start_summaries(events: DataFrame, target: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the hourly summaries of an app event stream in ``target``."""
    return start_batches(events, "id", target, checkpoint, write_summaries(target), **options)


def _merged() -> list:
    return [F.sum("events").cast("bigint").alias("events"), F.hll_union_agg("users").alias("users")]


def merge_summaries(spark: SparkSession, target: str) -> None:
    """Merge the summaries of finished batches into one row per hour."""
    merge_batches(spark, target, ["event_hour"], _merged())


def active_users(spark: SparkSession, target: str) -> DataFrame:
    """One row for each date from the first to the last with events: events, and users in the windows that end with it.

    A day's sketch is sent to the dates whose windows hold it, at most 30, so the work depends on the number of days alone.
    """
    days = read_partials(spark, target).groupBy(F.to_date("event_hour").alias("day")).agg(*_merged())
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    seen = days.select(F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1))).alias("age"), "events", "users", F.col("day").alias("seen"))
    seen = seen.select(F.date_add("seen", F.col("age")).alias("day"), "age", "events", "users")
    users = lambda name, width: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < width, F.col("users")))), F.lit(0)).cast("double").alias(name)
    return (calendar.join(seen, "day", "left").groupBy("day")
            .agg(F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("events"))), F.lit(0)).cast("bigint").alias("events"),
                 *[users(name, width) for name, width in WINDOWS.items()]))
