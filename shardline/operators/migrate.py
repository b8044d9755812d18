"""Restartable month-by-month copy of a versioned table that may keep growing, with collapse and verification.

The batch list is the calendar months from the start month to the end month, half-open
[first day, first day of next month). Each month is one partition of the target, written by dynamic overwrite, so re-running a
month replaces it and a retry can never store a row twice. Several months are copied by one Spark job, a range read whose
filter reaches the source scan, so the source is not read once for each month. Their rows are counted while they are written.

A progress table keeps, for each month, the rows copied and a digest of the source rows they came from. A run copies the months
whose source has another digest than that, be it a first run, one that resumes after a stop, or one after the source has grown.
The months that a collapse rewrites are open until it is through, so that a stop in it loses nothing either.

A source only grows: new versions and retries are added, no row goes. A collapsed month that did not change then needs no second
copy, since what it lost was beaten by a row that still exists. If some month has fewer rows than it had, all months are copied again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import with_shard, year_month
from shardline.operators import lifecycle as L
from shardline.session import prepare, shared_root
from shardline.sources.layout import arrange, drop_partition, save_layout


class MigrationMismatch(RuntimeError):
    """Copied rows differ from source rows for some month."""


def month_batches(spark: SparkSession, start: dt.date | str = "2020-01-01",
                  end: dt.date | str = "2025-01-12") -> DataFrame:
    """One row per calendar month from start's month to end's month, both included.

    year_month 'YYYY-MM'; start_date and end_date 'YYYY-MM-DD', end_date the next month's first day.
    An end before the start gives no rows.
    """
    s = F.trunc(F.lit(start).cast("date"), "MM")
    e = F.trunc(F.lit(end).cast("date"), "MM")
    months = F.when(e >= s, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    return (spark.range(1).select(F.explode(months).alias("m"))
            .select(F.date_format("m", "yyyy-MM").alias("year_month"),
                    F.date_format("m", "yyyy-MM-dd").alias("start_date"),
                    F.date_format(F.add_months("m", 1), "yyyy-MM-dd").alias("end_date")))


def rows_per_batch(batches: DataFrame, source: DataFrame, date_col: str) -> DataFrame:
    """Source rows per batch month: one grouped count of the source joined to the short batch list."""
    return _with_months(batches, source, date_col, F.count(F.lit(1)).alias("source_rows"))


def _with_months(batches: DataFrame, source: DataFrame, date_col: str, *aggregates: Column) -> DataFrame:
    per_month = source.groupBy(F.date_format(F.col(date_col), "yyyy-MM").alias("year_month")).agg(*aggregates)
    return (batches.join(per_month, "year_month", "left")
            .withColumn("source_rows", F.coalesce("source_rows", F.lit(0)).cast("bigint")))


def rows_digest(columns: Sequence[str]) -> Column:
    """A digest of the rows of a group that does not depend on their order: the sum of their hashes."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")


def _progress_table(target: str) -> str:
    return f"{target}_progress"


def _progress(spark: SparkSession, target: str) -> DataFrame | None:
    """The last entry of each month: copied_rows and digest, which is null while the month is open."""
    table = _progress_table(target)
    if not spark.catalog.tableExists(table):
        return None
    entry = F.max_by(F.struct("copied_rows", "digest"), "written_at").alias("entry")
    return spark.table(table).groupBy("year_month").agg(entry).select("year_month", "entry.*")


def finished_months(spark: SparkSession, target: str) -> dict[str, Row]:
    progress = _progress(spark, target)
    return {} if progress is None else {r["year_month"]: r for r in progress.where("digest is not null").collect()}


def _note(spark: SparkSession, target: str, months: Iterable[tuple[str, int, str | None]]) -> None:
    """Enter months with their copied rows and the digest of their source, or without one to open them."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame([(*month, now) for month in months],
                                 "year_month string, copied_rows bigint, digest string, written_at timestamp").coalesce(1)
    table = _progress_table(target)
    if spark.catalog.tableExists(table):
        rows.write.insertInto(table)
    else:
        rows.write.format("parquet").saveAsTable(table)


def _partition(month: str) -> int:
    return int(month.replace("-", ""))


def copy_months(spark: SparkSession, source: DataFrame, target: str, date_col: str,
                start: dt.date | str, end: dt.date | str, shard_key: str, shards: int,
                sort_by: Sequence[str], after_batch: Callable[[str], None] | None = None, at_once: int = 24) -> DataFrame:
    """Copy the source by month batches into ``target`` (created when missing); returns the batch
    list with source rows and digest per month. Months copied from the same source rows before are skipped.

    Each month is one partition, replaced as a whole; ``at_once`` months are copied by one job and entered as finished when
    all of them are stored. Months without source rows need no job.

    ``shard`` (by md5 of the shard key) is a stored column that leads the sort order inside files, so a read of one
    shard skips the others' row groups, while the number of tasks follows the data and not the number of shards.
    """
    batches = _with_months(month_batches(spark, start, end), source, date_col, F.count(F.lit(1)).alias("source_rows"),
                           rows_digest(source.columns).alias("digest")).fillna("", ["digest"]).checkpoint(eager=True)
    plan = batches.orderBy("year_month").collect()
    db, name = target.split(".", 1)
    with_ym = with_shard(source, shard_key, shards, "md5").withColumn("ym", year_month(date_col))
    if not spark.catalog.tableExists(target):
        save_layout(with_ym.limit(0), db, name, ["ym"], ("shard", *sort_by))
    done = finished_months(spark, target)
    if any(b["year_month"] in done and b["source_rows"] < done[b["year_month"]]["copied_rows"] for b in plan):
        done = {}
    todo = [b for b in plan if b["year_month"] not in done or done[b["year_month"]]["digest"] != b["digest"]]
    typ, columns = source.schema[date_col].dataType, spark.table(target).columns

    for first in range(0, len(todo), at_once):
        group = todo[first : first + at_once]
        for batch in group:
            if batch["source_rows"] == 0:
                drop_partition(spark, target, {"ym": _partition(batch["year_month"])})
        full, copied = [b for b in group if b["source_rows"]], {}
        if full:
            rows = with_ym.filter((F.col(date_col) >= F.lit(full[0]["start_date"]).cast(typ)) & (F.col(date_col) < F.lit(full[-1]["end_date"]).cast(typ))
                                  & F.col("ym").isin([_partition(b["year_month"]) for b in full]))
            written = Observation()
            counts = [F.count_if(F.col("ym") == _partition(b["year_month"])).alias(b["year_month"]) for b in full]
            arrange(rows.select(*columns), ["ym"], ("shard", *sort_by)).observe(written, *counts).write.insertInto(target, overwrite=True)
            copied = written.get
        _note(spark, target, [(b["year_month"], copied.get(b["year_month"], 0), b["digest"]) for b in group])
        for batch in group:
            if after_batch is not None:
                after_batch(batch["year_month"])
    return batches


def month_contents(spark: SparkSession, target: str, columns: Sequence[str] = ("id_clickhouse",)) -> DataFrame:
    """Rows of each stored month and the digest of their ``columns``, to see what a run changed."""
    return (spark.table(target)
            .groupBy(F.format_string("%04d-%02d", (F.col("ym") / 100).cast("int"), F.col("ym") % 100).alias("year_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), rows_digest(columns).alias("digest")))


def migrate(spark: SparkSession, source: DataFrame, target: str, date_col: str, keys: Sequence[str],
            current: Callable[[DataFrame], DataFrame], start: dt.date | str = "2020-01-01",
            end: dt.date | str = "2025-01-12", shards: int = 3, sort_by: Sequence[str] = (),
            collapse: bool = True, strict: bool = True,
            after_batch: Callable[[str], None] | None = None) -> DataFrame:
    """Profile, copy month by month, collapse to current rows and verify; one report row per batch.

    Report columns: year_month, source_rows, copied_rows (target rows of the month when it was copied) and current_rows (target rows of the month after it).
    """
    prepare(spark)
    shared_root(spark)
    batches = copy_months(spark, source, target, date_col, start, end, keys[0], shards, sort_by,
                          after_batch)
    report = (batches.join(_progress(spark, target).drop("digest"), "year_month", "left")
              .withColumn("copied_rows", F.coalesce("copied_rows", F.lit(0)).cast("bigint"))).checkpoint(eager=True)
    months = {_partition(r["year_month"]): (r["year_month"], r["copied_rows"], r["digest"]) for r in report.collect()}
    bad = [r["year_month"] for r in report.filter(F.col("copied_rows") != F.col("source_rows")).select("year_month").collect()]
    if bad and strict:
        raise MigrationMismatch("copied rows differ from source rows in " + ", ".join(bad))
    if collapse:
        opened = []

        def open_months(specs: list[dict[str, str]]) -> None:
            opened.extend(months[int(spec["ym"])] for spec in specs if int(spec["ym"]) in months)
            _note(spark, target, [(month, rows, None) for month, rows, _ in opened])

        L.collapse_in_place(spark, target, current, open_months)
        if opened:
            _note(spark, target, opened)
    return (report.join(month_contents(spark, target).select("year_month", F.col("rows").alias("current_rows")), "year_month", "left")
            .withColumn("current_rows", F.coalesce("current_rows", F.lit(0)).cast("bigint"))
            .select("year_month", "source_rows", "copied_rows", "current_rows")
            .orderBy("year_month"))
