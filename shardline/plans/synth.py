"""Demo data appended to stored copies of the shop tables.

Each job stores the given table in a new run database, appends the generated rows under the
table's columns and types, and returns the generated rows. ``as_of`` defaults to the latest
``created_at`` of the table, so a run on the same table is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import synth as G
from shardline.sources.layout import append_rows, run_database, save_layout
from shardline.sources.tables import read_table


def _as_of(df: DataFrame, as_of: dt.datetime | str | None) -> F.Column:
    value = df.select(F.max("created_at")).first()[0] if as_of is None else as_of
    return F.lit(value).cast("timestamp")


def _append(spark: SparkSession, base: str, name: str, rows: DataFrame) -> DataFrame:
    stored = save_layout(read_table(spark, base, name), run_database(spark, f"synth_{name}"), name)
    generated = rows.checkpoint(eager=True)
    append_rows(spark, generated, stored)
    return generated


def synth_users(spark: SparkSession, base: str, n: int = 1000, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Generate ``n`` demo users and append them to a stored copy of site_users."""
    ref = _as_of(read_table(spark, base, "site_users"), as_of)
    return _append(spark, base, "site_users", G.synth_users(spark, n, ref))


def synth_orders(spark: SparkSession, base: str, n: int = 5000, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Generate ``n`` demo orders and append them to a stored copy of shop_orders."""
    ref = _as_of(read_table(spark, base, "shop_orders"), as_of)
    return _append(spark, base, "shop_orders", G.synth_orders(spark, n, ref))


def synth_events(spark: SparkSession, base: str, n: int = 10000, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Generate ``n`` demo web events and append them to a stored copy of web_events."""
    ref = _as_of(read_table(spark, base, "web_events"), as_of)
    return _append(spark, base, "web_events", G.synth_events(spark, n, ref))
