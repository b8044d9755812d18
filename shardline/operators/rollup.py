"""Rollups: hourly and daily aggregates, additive merge of partial rows, mergeable user sketches.

A rollup table is additive: several partial rows may share a key and their numbers add up. Readers
re-sum by key (``merge_partials``); a compaction job writes the merged rows back. Distinct user
counts are not additive, so the hourly summaries also keep a HyperLogLog sketch that merges across
hours, types and countries without rereading events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_KEYS = ("event_hour", "event_type", "country")
# lgConfigK of the HyperLogLog sketches: 2^12 registers, about 1.6 % relative standard error.
SKETCH_LG_K = 12


def hour_of(col: str = "event_time") -> F.Column:
    """Start of the UTC hour of a timestamp."""
    return F.date_trunc("hour", F.col(col))


def hourly(df: DataFrame, keys: Sequence[str] = ("event_type",), time_col: str = "event_time",
           id_col: str | None = None) -> DataFrame:
    """Events and distinct users per (hour, keys). ``id_col`` counts distinct ids instead of rows."""
    events = F.count_distinct(id_col) if id_col else F.count(F.lit(1))
    return (df.groupBy(hour_of(time_col).alias("event_hour"), *keys)
            .agg(events.alias("total_events"), F.count_distinct("user_id").alias("unique_users")))


def daily_stats(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Daily statistics per (UTC date, country, type) with order count and revenue fixed at 0."""
    events = F.count_distinct(id_col) if id_col else F.count(F.lit(1))
    return (df.groupBy(F.to_date("event_time").alias("stat_date"), "country", "event_type")
            .agg(events.alias("total_events"), F.count_distinct("user_id").alias("unique_users"))
            .withColumn("total_orders", F.lit(0).cast("bigint"))
            .withColumn("total_revenue", F.lit(0).cast("decimal(15,2)")))


def merge_partials(df: DataFrame, keys: Sequence[str] = HOUR_KEYS,
                   sums: Sequence[str] = ("total_events", "unique_users")) -> DataFrame:
    """Additive merge: sum each column per key; keys whose sums are all zero are dropped."""
    merged = df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
    nonzero = None
    for c in sums:
        cond = F.coalesce(F.col(c), F.lit(0)) != 0
        nonzero = cond if nonzero is None else (nonzero | cond)
    return merged.filter(nonzero)


def read_recent(df: DataFrame, since: F.Column, keys: Sequence[str] = HOUR_KEYS, top: int = 100) -> DataFrame:
    """Re-summed partial rows from ``since`` on, newest hour first, then largest total."""
    return (df.filter(F.col("event_hour") >= since)
            .groupBy(*keys)
            .agg(F.sum("total_events").cast("bigint").alias("total"),
                 F.sum("unique_users").cast("bigint").alias("users"))
            .orderBy(F.desc("event_hour"), F.desc("total"), "event_type", "country")
            .limit(top))


def hourly_sketches(df: DataFrame, keys: Sequence[str] = ("event_type", "country")) -> DataFrame:
    """Per (hour, keys): exact distinct users and a mergeable HyperLogLog sketch of them."""
    return (df.groupBy(hour_of().alias("event_hour"), *keys)
            .agg(F.count_distinct("user_id").alias("unique_users"),
                 F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users_sketch")))


def daily_users_from_sketches(summaries: DataFrame) -> DataFrame:
    """Distinct users per day estimated by merging hourly sketches, beside the sum of hourly counts."""
    return (summaries.groupBy(F.to_date("event_hour").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("users_estimate"),
                 F.sum("unique_users").cast("bigint").alias("users_sum"))
            .orderBy("day"))
