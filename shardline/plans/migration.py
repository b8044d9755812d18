"""Migration of the versioned service and register tables into partitioned, sharded copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators import migrate as M
from shardline.operators.versions import latest_registers, latest_services, REGISTER_KEY, SERVICE_KEY
from shardline.plans.common import n_rows
from shardline.sources.layout import read_range, run_database
from shardline.sources.tables import read_table, table_path


def month_batches(spark: SparkSession, base: str, start: dt.date | str = "2020-01-01",
                  end: dt.date | str = "2025-01-12") -> DataFrame:
    """The migration's monthly batches with the stored service rows of each."""
    batches = M.month_batches(spark, start, end)
    return M.rows_per_batch(batches, read_table(spark, base, "medical_services"), "service_date").orderBy(
        "year_month")


MONTH_BATCHES_SQL = """
WITH m AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS d)
SELECT strftime(d, '%Y-%m') AS year_month, strftime(d, '%Y-%m-%d') AS start_date,
       strftime((d + INTERVAL 1 MONTH)::DATE, '%Y-%m-%d') AS end_date,
       (SELECT count(*) FROM medical_services WHERE service_date >= d AND service_date < d + INTERVAL 1 MONTH)::BIGINT AS source_rows
FROM m ORDER BY 1
"""


def batch_read(spark: SparkSession, base: str, start: dt.date | str = "2024-03-01",
               end: dt.date | str = "2024-04-01") -> DataFrame:
    """All 41 columns of the stored services with start <= service_date < end."""
    read_table(spark, base, "medical_services")
    return read_range(spark, table_path(base, "medical_services"), "service_date", start, end)


BATCH_READ_SQL = """
SELECT * FROM medical_services WHERE service_date >= DATE '2024-03-01' AND service_date < DATE '2024-04-01'
"""


def sample_slice(spark: SparkSession, base: str, start: dt.date | str = "2024-03-01",
                 end: dt.date | str = "2024-04-01", limit: int = 100_000) -> DataFrame:
    """At most ``limit`` stored service rows of one half-open range, for a trial migration."""
    return batch_read(spark, base, start, end).limit(limit)


def copy_services(spark: SparkSession, source: DataFrame, target: str, start: dt.date | str = "2020-01-01",
                  end: dt.date | str = "2025-01-12", shards: int = 3, **options) -> DataFrame:
    """Bring ``target`` up to date with the services in ``source``, by months of service_date and sharded by id."""
    return M.migrate(spark, source, target, "service_date", SERVICE_KEY, latest_services, start, end,
                     shards, ("id", "service_date", "version"), **options)


def copy_registers(spark: SparkSession, source: DataFrame, target: str, start: dt.date | str = "2020-01-01",
                   end: dt.date | str = "2025-01-12", shards: int = 3, **options) -> DataFrame:
    """The same for registers, by months of insert time and sharded by medical_service_id; versions of one key collapse across months."""
    return M.migrate(spark, source, target, "insert_date_clickhouse", REGISTER_KEY, latest_registers,
                     start, end, shards, ("medical_service_id", "id", "version"), **options)


def migrate_medical_services(spark: SparkSession, base: str, start: dt.date | str = "2020-01-01",
                             end: dt.date | str = "2025-01-12", shards: int = 3, target: str | None = None,
                             **options) -> DataFrame:
    """Copy the stored services month by month into ``target`` (by default a new table), then collapse and verify it."""
    target = target or f"{run_database(spark, 'migrate_services')}.medical_services"
    return copy_services(spark, read_table(spark, base, "medical_services"), target, start, end, shards, **options)


def migrate_service_registers(spark: SparkSession, base: str, start: dt.date | str = "2020-01-01",
                              end: dt.date | str = "2025-01-12", shards: int = 3, target: str | None = None,
                              **options) -> DataFrame:
    """Copy the stored registers month by month into ``target`` (by default a new table), then collapse and verify it."""
    target = target or f"{run_database(spark, 'migrate_registers')}.service_registers"
    return copy_registers(spark, read_table(spark, base, "service_registers"), target, start, end, shards, **options)


def verify_source_target(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct ids and greatest version of the source, the migrated copy and its current view."""
    source = read_table(spark, base, "medical_services")
    target = f"{run_database(spark, 'verify_services')}.medical_services"
    migrate_medical_services(spark, base, target=target, collapse=False)
    copied = spark.table(target).drop("ym", "shard")

    def stats(df: DataFrame, label: str) -> DataFrame:
        return df.agg(n_rows("total_rows"), F.count_distinct("id").alias("unique_ids"),
                      F.max("version").alias("max_version")).select(F.lit(label).alias("location"), "*")

    src = stats(source, "source").checkpoint(eager=True)
    rows = src.unionByName(stats(copied, "target_all")).unionByName(stats(latest_services(copied), "target_final"))
    first = src.select(F.col("total_rows").alias("_r"), F.col("unique_ids").alias("_i")).first()
    return (rows.withColumn("diff_rows", F.col("total_rows") - F.lit(first["_r"]))
            .withColumn("diff_ids", F.col("unique_ids") - F.lit(first["_i"])))


VERIFY_SOURCE_TARGET_SQL = """
WITH t AS (SELECT * FROM medical_services WHERE service_date >= DATE '2020-01-01' AND service_date < DATE '2025-02-01'),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, insert_date_clickhouse DESC, id_clickhouse DESC) = 1),
s AS (SELECT count(*) AS r, count(DISTINCT id) AS i FROM medical_services)
SELECT 'source' AS location, count(*)::BIGINT AS total_rows, count(DISTINCT id)::BIGINT AS unique_ids, max(version)::BIGINT AS max_version,
       0::BIGINT AS diff_rows, 0::BIGINT AS diff_ids FROM medical_services
UNION ALL SELECT 'target_all', count(*), count(DISTINCT id), max(version), count(*) - (SELECT r FROM s), count(DISTINCT id) - (SELECT i FROM s) FROM t
UNION ALL SELECT 'target_final', count(*), count(DISTINCT id), max(version), count(*) - (SELECT r FROM s), count(DISTINCT id) - (SELECT i FROM s) FROM f
"""
