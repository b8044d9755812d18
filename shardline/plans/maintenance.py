"""Maintenance jobs on stored partitioned tables: retention, partition drop, compaction, upsert.

Each job stores its input table in a new run database (the layout the warehouse keeps: month
partitions, rows sorted by the table's key), runs the maintenance step in place and returns the
table as it is afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import year_month
from shardline.operators import lifecycle as L
from shardline.operators.keys import key_set
from shardline.operators.rollup import merge_partials
from shardline.operators.versions import latest, latest_registers, latest_services, SERVICE_KEY
from shardline.plans.common import n_rows
from shardline.sources.layout import run_database, save_layout
from shardline.sources.schemas import SCHEMAS
from shardline.sources.tables import read_table


def _store(spark: SparkSession, base: str, name: str, job: str, month_of: str | None,
           sort_by: tuple[str, ...], part_col: str = "ym") -> tuple[str, list[str]]:
    df = read_table(spark, base, name)
    if month_of is not None:
        df = df.withColumn(part_col, year_month(month_of))
    table = save_layout(df, run_database(spark, job), name, [part_col], sort_by)
    return table, [f.name for f in SCHEMAS[name].fields]


def _scalar(df: DataFrame, expr) -> object:
    return df.select(expr.alias("v")).first()["v"]


def retention_delete(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                     days: int = 90) -> DataFrame:
    """Delete web events older than ``days`` before as_of; rows left per month."""
    table, _ = _store(spark, base, "web_events", "retention_delete", "event_time",
                      ("user_id", "event_time", "event_id"))
    stored = spark.table(table)
    ref = _scalar(stored, F.max("event_time")) if as_of is None else as_of
    ref_col = F.lit(ref).cast("timestamp")
    cutoff = _scalar(stored, ref_col - F.make_dt_interval(F.lit(days)))
    L.delete_before(spark, table, "event_time", F.lit(cutoff), "ym", year_month)
    return spark.table(table).groupBy("ym").agg(n_rows("rows")).orderBy("ym")


def log_retention(spark: SparkSession, base: str, as_of: dt.datetime | str | None = None,
                  days: int = 30) -> DataFrame:
    """Keep the statement log's last ``days`` days, dropping whole day partitions."""
    df = read_table(spark, base, "query_log")
    table = save_layout(df, run_database(spark, "log_retention"), "query_log", ["event_date"],
                        ("event_time", "query_id"))
    ref = _scalar(df, F.max("event_time")) if as_of is None else as_of
    cutoff = _scalar(df, F.date_sub(F.to_date(F.lit(ref).cast("timestamp")), days))
    L.delete_before(spark, table, "event_date", F.lit(cutoff), "event_date", lambda c: c)
    return spark.table(table).select(*[f.name for f in SCHEMAS["query_log"].fields])


def drop_partition(spark: SparkSession, base: str, ym: int = 202301) -> DataFrame:
    """Drop one month of the order table; the remaining stored rows, as stored."""
    table, cols = _store(spark, base, "shop_orders", "drop_partition", "order_date",
                         ("user_id", "order_date", "order_id"))
    L.drop_partition(spark, table, {"ym": ym})
    return spark.table(table).select(*cols)


def compact_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Merge the additive hourly partials per key in place, month partition by month partition."""
    table, cols = _store(spark, base, "hour_partials", "compact_rollup", "event_hour",
                         ("event_hour", "event_type", "country"))
    L.compact(spark, table, lambda rows: merge_partials(rows).withColumn("ym", year_month("event_hour")))
    return spark.table(table).select(*cols)


def store_services(spark: SparkSession, base: str, job: str) -> str:
    table, _ = _store(spark, base, "medical_services", job, "service_date", ("id", "service_date", "version"))
    return table


def compact_services(spark: SparkSession, base: str,
                     partitions: list[dict[str, str]] | None = None) -> DataFrame:
    """Compact the stored services to their current rows, in the chosen month partitions."""
    table = store_services(spark, base, "compact_services")
    if partitions is None:
        L.collapse_in_place(spark, table, latest_services)
    else:
        L.compact_by_key(spark, table, SERVICE_KEY, latest_services, partitions)
    return spark.table(table).drop("ym")


def compact_registers(spark: SparkSession, base: str) -> DataFrame:
    """Compact the stored registers to their current rows across insert months."""
    table, _ = _store(spark, base, "service_registers", "compact_registers", "insert_date_clickhouse",
                      ("medical_service_id", "id", "version"))
    L.collapse_in_place(spark, table, latest_registers)
    return spark.table(table).drop("ym")


def apply_upsert(spark: SparkSession, table: str, batch: DataFrame,
                 month_of: str = "service_date") -> None:
    """Apply versioned rows to a current table partitioned by month: per id the winning row.

    Only partitions that hold a replaced row or receive a winning row are rewritten.
    """
    stored = spark.table(table)
    batch = batch.withColumn("ym", year_month(month_of)).select(*stored.columns)
    ids = key_set(batch, ["id"])
    old_rows = stored.join(ids, "id", "left_semi")
    winners = latest(old_rows.unionByName(batch), SERVICE_KEY)
    touched = L.present_partitions(old_rows.select("ym").unionByName(winners.select("ym")), ["ym"])
    specs = [{"ym": v[0]} for v in sorted(touched)]
    if not specs:
        return
    in_touched = F.col("ym").isin([int(s["ym"]) for s in specs])
    untouched_rows = stored.filter(in_touched).join(ids, "id", "left_anti")
    L.rewrite_partitions(spark, table, specs, untouched_rows.unionByName(winners.filter(in_touched)))


def upsert_services(spark: SparkSession, base: str, cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Split the services at an insert time; upsert the later rows into the current earlier ones."""
    raw = read_table(spark, base, "medical_services")
    t = (_scalar(raw, F.percentile_approx("insert_date_clickhouse", 0.5, 100000))
         if cutoff is None else cutoff)
    t_col = F.lit(t).cast("timestamp")
    existing = latest_services(raw.filter(F.col("insert_date_clickhouse") < t_col))
    table = save_layout(existing.withColumn("ym", year_month("service_date")),
                        run_database(spark, "upsert_services"), "medical_services", ["ym"],
                        ("id", "service_date", "version"))
    apply_upsert(spark, table, raw.filter(F.col("insert_date_clickhouse") >= t_col))
    return spark.table(table).drop("ym")
