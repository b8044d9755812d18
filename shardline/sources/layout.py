"""Stored table layouts: month partitions, shards, sort order inside files, skip indexes, buckets.

Tables are parquet catalog tables in a database whose location is a shared folder. Writes go
through a ``rebalance`` on the partition columns, so adaptive execution cuts the data into evenly
sized files per partition and splits a skewed partition (one user or one month holding a large
share of rows) over several tasks instead of one. Rows are sorted inside each file by the table's
sort key, which makes parquet min/max statistics selective; bloom filters on chosen columns let a
point lookup skip row groups. Overwrites are dynamic: only partitions present in the written data
are replaced, so re-running a load or one month of a migration replaces, never appends twice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.session import prepare, run_folder

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def run_database(spark: SparkSession, job: str) -> str:
    """Create a database located in a new shared folder for one run of a job; return its name."""
    prepare(spark)
    folder = run_folder(spark, job)
    name = _check_name(f"{job}_{uuid.uuid4().hex[:10]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")
    return name


@contextmanager
def temporary_database(spark: SparkSession, job: str) -> Iterator[str]:
    """A run database that is dropped with its tables and files when the block ends.

    Pass its tables as targets of jobs whose results are only needed inside the block."""
    name = run_database(spark, job)
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def arrange(df: DataFrame, partition_cols: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance on the partition columns and sort inside partitions for the write."""
    out = df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")
    order = [*partition_cols, *sort_by]
    return out.sortWithinPartitions(*order) if order else out


def create_table(df: DataFrame, table: str, partition_cols: Sequence[str] = (), sort_by: Sequence[str] = (),
                 bloom: Sequence[str] = (), buckets: tuple[int, str] | None = None) -> str:
    """Write ``df`` as a new managed parquet table with the given layout; return the table name.

    ``buckets`` = (n, key) hash-distributes rows into n buckets of the key inside each partition,
    so joins and windows on that key between tables of equal bucket count need no shuffle. The rows
    are first hash-partitioned into n tasks on the same key, so each task holds exactly one bucket
    and writes one file per bucket rather than one per bucket per task; when
    the input is already partitioned that way (a window or aggregate on the key), the step is free.
    In a partitioned table each bucket of each partition is one file, and these are dealt over all tasks.
    """
    if buckets and partition_cols:
        bucket = F.pmod(F.hash(buckets[1]), F.lit(buckets[0]))
        writer_df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols, bucket)
    else:
        writer_df = df.repartition(*buckets) if buckets else arrange(df, partition_cols, sort_by)
    writer = writer_df.write.format("parquet").mode("errorifexists")
    for col in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if buckets:
        n, key = buckets
        writer = writer.bucketBy(n, key)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    return table


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` present in ``df`` (dynamic overwrite); others stay."""
    prepare(spark)
    cols = spark.table(table).columns
    parts = partition_columns(spark, table)
    arrange(df.select(*cols), parts, sort_columns(spark, table)).write.insertInto(table, overwrite=True)


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` under the table's columns and types (by name, cast to the stored types)."""
    target = spark.table(table)
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    out.write.insertInto(table)


def add_bloom_filters(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Make every later write of ``table`` carry parquet bloom filters on ``columns``.

    The writer option becomes a table option, so inserts and partition overwrites pick it up; files
    already stored keep their old footers until their partition is rewritten.
    """
    opts = ", ".join(f"'parquet.bloom.filter.enabled#{_check_name(c)}' = 'true'" for c in columns)
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ({opts})")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def sort_columns(spark: SparkSession, table: str) -> list[str]:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return [c for c in props.get("shardline.sort_by", "").split(",") if c]


def set_sort_columns(spark: SparkSession, table: str, sort_by: Sequence[str]) -> None:
    """Remember the sort key of a table so later rewrites keep it."""
    if sort_by:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('shardline.sort_by' = '{','.join(sort_by)}')")


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition specs of a table, as dicts of column to value text (catalog metadata only)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        out.append(dict(part.split("=", 1) for part in row[0].split("/")))
    return out


def drop_partition(spark: SparkSession, table: str, spec: dict[str, object]) -> None:
    """Drop one partition (full spec) with its files; nothing happens when it does not exist."""
    cols = partition_columns(spark, table)
    if set(spec) != set(cols):
        raise ValueError(f"partition spec must name {cols}")
    parts = ", ".join(f"{k} = {int(v)}" if str(v).lstrip("-").isdigit() else f"{k} = '{v}'"
                      for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({parts})")


def save_layout(df: DataFrame, db: str, name: str, partition_cols: Sequence[str] = (),
                sort_by: Sequence[str] = (), bloom: Sequence[str] = (),
                buckets: tuple[int, str] | None = None) -> str:
    """Create ``db.name`` with the layout and remember its sort key; return the table name."""
    spark = df.sparkSession
    table = f"{_check_name(db)}.{_check_name(name)}"
    create_table(df, table, partition_cols, sort_by, bloom, buckets)
    set_sort_columns(spark, table, sort_by)
    return table


def _iso(value) -> str:
    """A date or timestamp bound as ISO text, refusing anything else."""
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    text = str(value)
    try:
        dt.datetime.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"not a date or timestamp: {value!r}") from exc
    return text


def read_range(spark: SparkSession, source: str | dict, column: str, start, end) -> DataFrame:
    """Rows with start <= column < end from a parquet path, a catalog table or JDBC options.

    Parquet and catalog sources get the range as a filter that reaches the scan (row-group
    statistics, partition pruning); a JDBC source gets it as the WHERE clause of the statement,
    so each batch reads only its range from the remote database.
    """
    if isinstance(source, dict):
        start, end = _iso(start), _iso(end)
        opts = dict(source)
        table = opts.pop("dbtable")
        reader = spark.read.format("jdbc").options(**opts)
        query = f"(SELECT * FROM {table} WHERE {column} >= '{start}' AND {column} < '{end}') batch"
        return reader.option("dbtable", query).load()
    df = spark.table(source) if "/" not in source and "." in source and not source.endswith(".parquet") \
        else spark.read.parquet(source)
    return df.filter((F.col(column) >= F.lit(start).cast(df.schema[column].dataType))
                     & (F.col(column) < F.lit(end).cast(df.schema[column].dataType)))
