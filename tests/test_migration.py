"""Month batches, restartable copy, collapse and verification."""

import re

import pytest
from pyspark.sql import functions as F

from shardline.operators import migrate as M
from shardline.operators.versions import latest_services
from shardline.plans import migration
from shardline.sources.layout import run_database
from shardline.sources.tables import read_table


def test_month_batches_cover_the_range_once(spark):
    rows = M.month_batches(spark, "2020-01-01", "2025-01-12").orderBy("year_month").collect()
    assert len(rows) == 61 and rows[0]["start_date"] == "2020-01-01" and rows[-1]["end_date"] == "2025-02-01"
    assert all(a["end_date"] == b["start_date"] for a, b in zip(rows, rows[1:]))
    assert M.month_batches(spark, "2024-05-01", "2024-01-01").count() == 0
    assert M.month_batches(spark, "2024-01-31", "2024-02-01").count() == 2


def test_copy_resumes_after_a_stop_and_reruns_add_nothing(spark, small):
    target = f"{run_database(spark, 'resume')}.medical_services"
    seen = []

    def stop_after_two(month):
        seen.append(month)
        if len(seen) == 2:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        migration.migrate_medical_services(spark, small, target=target, after_batch=stop_after_two)
    assert 0 < len(M.finished_months(spark, target)) < 61
    report = migration.migrate_medical_services(spark, small, target=target, collapse=False)
    rows = report.collect()
    assert all(r["copied_rows"] == r["source_rows"] for r in rows)
    source = read_table(spark, small, "medical_services").filter(F.col("service_date") < F.lit("2025-02-01").cast("date"))
    assert spark.table(target).count() == source.count()
    migration.migrate_medical_services(spark, small, target=target, collapse=False)
    assert spark.table(target).count() == source.count()
    # finished and collapsed, it can be run again and reports the same
    first = migration.migrate_medical_services(spark, small, target=target).collect()
    stored = sorted(spark.table(target).select("id_clickhouse").collect())
    assert migration.migrate_medical_services(spark, small, target=target).collect() == first
    assert sorted(spark.table(target).select("id_clickhouse").collect()) == stored


def test_task_count_of_a_sharded_copy_follows_the_session(spark, odd):
    target = f"{run_database(spark, 'tasks')}.medical_services"
    migration.migrate_medical_services(spark, odd, "2023-10-01", "2023-10-02", shards=3, target=target, collapse=False)
    assert {r[0] for r in spark.table(target).select("shard").distinct().collect()} == {1, 2, 3}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = latest_services(spark.table(target))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(r"hashpartitioning\(id#\d+, 16\)", ranked)


def test_migration_collapses_to_current_rows(spark, small):
    rows = migration.migrate_service_registers(spark, small).collect()
    regs = read_table(spark, small, "service_registers")
    keys = regs.filter(F.col("insert_date_clickhouse") < F.lit("2025-02-01").cast("timestamp")) \
        .select("medical_service_id", "id").distinct().count()
    assert sum(r["current_rows"] for r in rows) == keys
    assert all(r["copied_rows"] == r["source_rows"] for r in rows)
