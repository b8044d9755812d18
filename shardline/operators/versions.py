"""Versioned tables: the current row per business key, collapse by the storage key, version reports.

A versioned table is append-only: every change of a service or register adds a row with a larger
``version``, and a retried load adds a copy of a row with the same version and a later insert time.
Readers want one current row per key. ``latest`` picks it with a ranked window partitioned by the key;
Spark inserts a per-partition group limit before the shuffle for ``row_number() = 1``, so only the best
row of each key per task crosses the network, and a table bucketed by the key needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The order that decides the current row of a key: greatest version, then latest insert, then
# greatest row id, which is unique, so the choice never depends on row order.
CURRENT_ORDER = ("version", "insert_date_clickhouse", "id_clickhouse")

SERVICE_KEY = ("id",)
REGISTER_KEY = ("medical_service_id", "id")


def _desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = CURRENT_ORDER) -> DataFrame:
    """One row per key: the first by ``order``, each column descending."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_services(df: DataFrame) -> DataFrame:
    return latest(df, SERVICE_KEY)


def latest_registers(df: DataFrame) -> DataFrame:
    return latest(df, REGISTER_KEY)


def collapse(df: DataFrame, sort_key: Sequence[str],
             newest: Sequence[str] = ("insert_date_clickhouse", "id_clickhouse")) -> DataFrame:
    """Collapse rows equal on the whole storage key, keeping the newest insert.

    When the storage key holds ``version`` this keeps every version, unlike ``latest``.
    """
    return latest(df, sort_key, newest)


def latest_with_ties(df: DataFrame, keys: Sequence[str] = SERVICE_KEY, version: str = "version") -> DataFrame:
    """Every row whose version equals its key's greatest version; retried copies all stay.

    The greatest version per key is a partial (map-side) aggregate, and the rows are taken by a
    semi join on (key, version) rather than a window over each key: a key holding a large share of
    all rows then lands in a join partition that adaptive execution splits over several tasks,
    where a window would sort all of that key's rows in one.
    """
    top = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(top, [*keys, version], "left_semi").select(*df.columns)


def latest_by_subquery(df: DataFrame, keys: Sequence[str] = SERVICE_KEY, version: str = "version") -> DataFrame:
    """The older form of the current view: rows whose (key, version) is in the per-key maximum.

    Planned as an aggregate and a join back to the table; it keeps retried copies, like
    ``latest_with_ties`` (the same plan), and reads the table twice.
    """
    return latest_with_ties(df, keys, version)


def rows_and_ids(df: DataFrame, label_col: str, label: str, id_col: str = "id",
                 rows_name: str = "rows", ids_name: str = "unique_ids") -> DataFrame:
    """One row: a label, the row count and the distinct id count."""
    return df.agg(F.count(F.lit(1)).alias(rows_name),
                  F.count_distinct(id_col).alias(ids_name)).select(
        F.lit(label).alias(label_col), rows_name, ids_name)


def duplicate_report(df: DataFrame, top: int = 10) -> DataFrame:
    """The ids with the most stored rows (more than one), with row count and greatest version."""
    return (df.groupBy("id")
            .agg(F.count(F.lit(1)).alias("version_count"), F.max("version").alias("latest_version"))
            .filter("version_count > 1")
            .orderBy(F.desc("version_count"), F.asc("id"))
            .limit(top))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Ids stored in more than one row, and rows beyond one per id."""
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_ids"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("extra_rows"))


def version_stats(df: DataFrame) -> DataFrame:
    return df.agg(F.max("version").alias("max_version"), F.min("version").alias("min_version"),
                  F.count_distinct("version").alias("version_count"))


def superseded_rows(df: DataFrame) -> DataFrame:
    """Every stored row of ids that have more than one row, with the name of the file holding it.

    The ids are found by a grouped count and applied with a left semi join, as an ``IN`` subquery
    is planned.
    """
    multi = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id")
    rows = df.select("id", "version", "service_date", "cost", "id_clickhouse",
                     "insert_date_clickhouse", F.col("_metadata.file_name").alias("file_name"))
    return (rows.join(multi, "id", "left_semi")
            .orderBy("id", "version", "insert_date_clickhouse", "id_clickhouse")
            .drop("insert_date_clickhouse"))


def version_conflicts(df: DataFrame) -> DataFrame:
    """Groups of (id, version) stored more than once, with how many distinct costs they hold."""
    return (df.groupBy("id", "version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.count_distinct("cost") + F.max(F.col("cost").isNull().cast("int"))).cast("bigint")
                 .alias("distinct_costs"),
                 F.min("insert_date_clickhouse").alias("first_insert"),
                 F.max("insert_date_clickhouse").alias("last_insert"))
            .filter("rows > 1")
            .withColumn("conflict", F.col("distinct_costs") > 1)
            .orderBy("id", "version"))


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str] = SERVICE_KEY,
           order: Sequence[str] = CURRENT_ORDER) -> DataFrame:
    """Apply a batch of versioned rows to a current table: per key the winning row of both.

    New keys are inserted, newer versions replace older ones, older or equal versions lose to the
    stored row by the same order, so applying one batch twice changes nothing.
    """
    return latest(current.unionByName(batch), keys, order)


def history(df: DataFrame, key: str = "id") -> DataFrame:
    """Every version of a key with the period in which it was the current one, and all columns of its newest load.

    A version is valid from its first load to the first load of the next one; ``valid_to`` is null for the greatest. ``version_no``
    counts the versions of a key, and ``cost_change`` is the difference in cost to the one before. The rows are shuffled once, by the key.
    """
    loads = Window.partitionBy(key, "version")
    versions = Window.partitionBy(key).orderBy("version")
    return (df.repartition(key)
            .withColumn("valid_from", F.min("insert_date_clickhouse").over(loads))
            .withColumn("_load", F.row_number().over(loads.orderBy(*_desc(CURRENT_ORDER[1:]))))
            .where("_load = 1").drop("_load")
            .withColumn("version_no", F.row_number().over(versions).cast("bigint"))
            .withColumn("valid_to", F.lead("valid_from").over(versions))
            .withColumn("is_current", F.lead("version").over(versions).isNull())
            .withColumn("cost_change", F.col("cost") - F.lag("cost").over(versions)))


def as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The rows of a ``history`` that were current at a moment."""
    return versions.where((F.col("valid_from") <= moment) & F.coalesce(F.col("valid_to") > moment, F.lit(True)))
