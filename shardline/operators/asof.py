"""The last event before each of many moments, for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(moments: DataFrame, events: DataFrame, key: str, at: str, event_at: str, tie: str, value: str) -> DataFrame:
    """``moments`` with ``value`` of the key's latest event up to the time ``at``, ties to the greatest ``tie``; null without one.

    No event meets a moment by a range join, and no key is gathered whole. Within an hour the two are put in order of time. For
    the hours before it only the last event of each hour counts, so a key has as many rows there as it has hours, however
    many events it has. Moments of one key and hour keep their order of time; other columns are carried along.

    Ties are settled first, so ``tie`` is moved once. Both steps then start from one shuffle by key and hour.
    """
    hour = F.date_trunc("hour", "t")
    winner = F.max(F.struct(F.col(tie).alias("tie"), F.col(value).alias("value"))).alias("winner")
    seen = events.groupBy(F.col(key).alias("k"), F.col(event_at).alias("t")).agg(winner).select("k", "t", F.struct("winner.value").alias("last"))
    asked = moments.select(F.col(key).alias("k"), F.col(at).alias("t"), F.struct(*moments.columns).alias("row"))
    rows = seen.unionByName(asked, allowMissingColumns=True).repartition("k", hour).withColumn("h", hour)

    in_order = Window.partitionBy("k", "h").orderBy("t", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_hour = rows.withColumn("last", F.last("last", ignorenulls=True).over(in_order)).where("row is not null")

    earlier = Window.partitionBy("k").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max(F.struct(F.col("last").isNotNull().alias("is_event"), "t", "last")).getField("last")
    hours = (rows.groupBy("k", "h").agg(newest.alias("last"), F.max(F.col("row").isNotNull()).alias("asked"))
             .withColumn("before", F.last("last", ignorenulls=True).over(earlier)).where("asked")
             # rows without a key belong together within an hour only
             .select(F.col("k").alias("hour_k"), F.col("h").alias("hour_h"), F.when(F.col("k").isNotNull(), F.col("before.value")).alias("before")))
    # a plain comparison of the keys would filter the rows of ``hours`` before the shuffle, which could then not be shared
    same_key_and_hour = F.col("k").eqNullSafe(F.col("hour_k")) & (F.col("h") == F.col("hour_h"))
    return same_hour.join(hours, same_key_and_hour, "left").select("row.*", F.coalesce("last.value", "before").alias(value))
