"""Retention, partition drop, compaction: laws on the stored tables."""

from pyspark.sql import functions as F

from shardline.operators import lifecycle as L
from shardline.operators.rollup import merge_partials
from shardline.functions.columns import year_month
from shardline.plans import maintenance
from shardline.plans.services import current_registers, current_services
from shardline.sources.layout import list_partitions
from shardline.sources.tables import read_table


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_retention_keeps_rows_from_the_cutoff(spark, odd):
    raw = read_table(spark, odd, "web_events")
    last = raw.agg(F.max("event_time")).first()[0]
    left = maintenance.retention_delete(spark, odd, days=45).collect()
    import datetime as dt
    want = raw.filter(F.col("event_time") >= F.lit(last - dt.timedelta(days=45))).count()
    assert sum(r["rows"] for r in left) == want
    assert all(r["rows"] > 0 for r in left)


def test_drop_partition_removes_only_that_month(spark, small):
    raw = read_table(spark, small, "shop_orders")
    left = maintenance.drop_partition(spark, small, 202401)
    assert left.count() == raw.filter(year_month("order_date") != 202401).count()
    assert maintenance.drop_partition(spark, small, 199001).count() == raw.count()


def test_log_retention_cutoff(spark, small):
    log = read_table(spark, small, "query_log")
    last = log.agg(F.max("event_time")).first()[0]
    left = maintenance.log_retention(spark, small, days=3)
    cutoff = (last.date().toordinal() - 3)
    assert left.filter(F.col("event_date") < F.lit(__import__("datetime").date.fromordinal(cutoff))).count() == 0
    assert left.count() == log.filter(F.col("event_date") >= F.lit(__import__("datetime").date.fromordinal(cutoff))).count()


def test_compact_rollup_preserves_sums_and_is_stable(spark, odd):
    raw = read_table(spark, odd, "hour_partials")
    out = maintenance.compact_rollup(spark, odd)
    cols = ["event_hour", "event_type", "country", "total_events", "unique_users"]
    assert _sorted(out, cols) == _sorted(merge_partials(raw), cols)
    assert out.agg(F.sum("total_events")).first()[0] == raw.agg(F.sum("total_events")).first()[0]
    again = merge_partials(out)
    assert _sorted(again, cols) == _sorted(out, cols)


def test_compact_services_holds_current_rows(spark, small):
    out = maintenance.compact_services(spark, small)
    assert sorted(out.collect()) == sorted(current_services(spark, small).collect())


def test_compact_chosen_partitions_only(spark, small):
    table = maintenance.store_services(spark, small, "compact_some")
    parts = list_partitions(spark, table)[:3]
    before_other = spark.table(table).filter(~F.col("ym").isin([int(p["ym"]) for p in parts])).count()
    L.compact_by_key(spark, table, ["id"], current_services.__globals__["V"].latest_services, parts)
    chosen = F.col("ym").isin([int(p["ym"]) for p in parts])
    want = current_services(spark, small).withColumn("ym", year_month("service_date")).filter(chosen)
    assert _sorted(spark.table(table).filter(chosen), ["id_clickhouse"]) == _sorted(want, ["id_clickhouse"])
    assert spark.table(table).filter(~F.col("ym").isin([int(p["ym"]) for p in parts])).count() == before_other
    L.compact_by_key(spark, table, ["id"], current_services.__globals__["V"].latest_services, parts)


def test_compact_registers_and_upsert(spark, small):
    regs = maintenance.compact_registers(spark, small)
    assert sorted(regs.collect()) == sorted(current_registers(spark, small).collect())
    up = maintenance.upsert_services(spark, small)
    assert sorted(up.collect()) == sorted(current_services(spark, small).collect())
