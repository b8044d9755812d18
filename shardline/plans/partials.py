"""Reads of the additive hourly rollup partials."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shardline.operators.rollup import merge_partials, read_recent
from shardline.plans.common import as_of_or_max, midnight_days_before
from shardline.sources.tables import read_table


def rollup_merge(spark: SparkSession, base: str) -> DataFrame:
    """Partial rows merged per (hour, type, country) as stored; all-zero keys dropped."""
    return merge_partials(read_table(spark, base, "hour_partials")).orderBy(
        "event_hour", "event_type", "country")


ROLLUP_MERGE_SQL = """
SELECT event_hour, event_type, country, sum(total_events)::BIGINT AS total_events,
       sum(unique_users)::BIGINT AS unique_users
FROM hour_partials GROUP BY 1, 2, 3
HAVING sum(total_events) <> 0 OR sum(unique_users) <> 0 ORDER BY 1, 2, 3
"""


def rollup_read(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                days: int = 7, top: int = 100) -> DataFrame:
    """Seven days of the rollup re-summed per key, newest hour first, first 100 rows."""
    partials = read_table(spark, base, "hour_partials")
    since = midnight_days_before(as_of_or_max(partials, "event_hour", as_of), days)
    return read_recent(partials, since, top=top)


ROLLUP_READ_SQL = """
SELECT event_hour, event_type, country, sum(total_events)::BIGINT AS total, sum(unique_users)::BIGINT AS users
FROM hour_partials
WHERE event_hour >= (SELECT (max(event_hour)::DATE - 7)::TIMESTAMPTZ FROM hour_partials)
GROUP BY 1, 2, 3 ORDER BY event_hour DESC, total DESC, event_type, country LIMIT 100
"""
