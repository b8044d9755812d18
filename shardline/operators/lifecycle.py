"""Table maintenance: retention, partition drops and compaction of stored partitioned tables.

Parquet tables take no row-level DELETE, so retention drops whole partitions before the cutoff and
rewrites only the partition that holds it. Compaction reads the partitions it is asked to, computes
their new content and writes them back by dynamic partition overwrite; a partition left without
rows is dropped, so no empty partition stays behind. Catalog partition listings are metadata and
are the only thing brought to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.operators.keys import rows_with_keys
from shardline.session import shared_root
from shardline.sources.layout import (add_bloom_filters, drop_partition, list_partitions, overwrite_partitions,
                                      partition_columns)


def _spec_filter(specs: Iterable[dict[str, str]]) -> Column | None:
    cond = None
    for spec in specs:
        one = None
        for k, v in spec.items():
            c = F.col(k).cast("string") == F.lit(str(v))
            one = c if one is None else one & c
        cond = one if cond is None else cond | one
    return cond


def present_partitions(df: DataFrame, cols: Sequence[str]) -> set[tuple[str, ...]]:
    """Partition values present in ``df`` (one row per partition reaches the driver)."""
    return {tuple(str(r[c]) for c in cols) for r in df.select(*cols).distinct().collect()}


def rewrite_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]],
                       content: DataFrame, staged: bool = False) -> None:
    """Make ``specs`` of ``table`` hold exactly ``content``: overwrite the ones with rows, drop the rest.

    ``content`` is staged to a checkpoint first (unless ``staged`` says it no longer reads the
    table), which cuts its lineage from the partitions about to be replaced and makes the overwrite
    read a stable input.
    """
    if not specs:
        return
    cols = partition_columns(spark, table)
    shared_root(spark)
    staged = content if staged else content.checkpoint(eager=True)
    keep = present_partitions(staged, cols)
    if keep:
        overwrite_partitions(spark, staged, table)
    for spec in specs:
        if tuple(str(spec[c]) for c in cols) not in keep:
            drop_partition(spark, table, spec)


def delete_before(spark: SparkSession, table: str, column: str, cutoff: Column | object,
                  part_col: str, part_of: Callable[[Column], Column]) -> None:
    """Remove rows with ``column < cutoff`` from a table partitioned by ``part_col`` = part_of(column).

    Partitions wholly before the cutoff's partition are dropped; the cutoff's own partition is
    rewritten with the rows at or after the cutoff (or dropped when none stay), if any row leaves it.
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    cut_part = spark.range(1).select(part_of(cut).cast("string").alias("p")).first()["p"]

    def before(value: str) -> bool:
        if value.lstrip("-").isdigit() and cut_part.lstrip("-").isdigit():
            return int(value) < int(cut_part)
        return value < cut_part  # ISO dates order as text

    for spec in list_partitions(spark, table):
        if before(str(spec[part_col])):
            drop_partition(spark, table, spec)
    holding = [s for s in list_partitions(spark, table) if str(s[part_col]) == str(cut_part)]
    if holding:
        rows = spark.table(table).filter(_spec_filter(holding))
        stays = F.coalesce(F.col(column) >= cut, F.lit(False))
        if not rows.filter(~stays).isEmpty():
            rewrite_partitions(spark, table, holding, rows.filter(stays))


def compact(spark: SparkSession, table: str, collapse: Callable[[DataFrame], DataFrame],
            partitions: list[dict[str, str]] | None = None) -> None:
    """Replace each chosen partition by ``collapse`` of its own rows (merges inside partitions)."""
    specs = partitions if partitions is not None else list_partitions(spark, table)
    if specs:
        rows = spark.table(table).filter(_spec_filter(specs))
        rewrite_partitions(spark, table, specs, collapse(rows))


def compact_by_key(spark: SparkSession, table: str, keys: Sequence[str],
                   current: Callable[[DataFrame], DataFrame],
                   partitions: list[dict[str, str]] | None = None) -> None:
    """Keep only current rows, judged per key across all partitions, in the chosen partitions.

    A key's current row may sit in another partition than its older rows, so the keys found in the
    chosen partitions are ranked over all their stored rows (a semi join limits the ranking to
    those keys, broadcast when the key set is counted small, so compacting a few partitions does
    not shuffle the whole table); each chosen partition then keeps the current rows that lie in it.
    """
    stored = spark.table(table)
    specs = partitions if partitions is not None else list_partitions(spark, table)
    if not specs:
        return
    in_chosen = _spec_filter(specs)
    winners = current(rows_with_keys(stored, stored.filter(in_chosen), keys))
    rewrite_partitions(spark, table, specs, winners.filter(in_chosen).select(*stored.columns))


def collapse_in_place(spark: SparkSession, table: str, current: Callable[[DataFrame], DataFrame],
                      before_rewrite: Callable[[list[dict[str, str]]], None] | None = None) -> None:
    """Reduce a stored versioned table to its current rows, rewriting only partitions that change.

    ``before_rewrite`` is told these partitions, if there are any, before the first one is touched.

    The table is ranked once and the current rows are checkpointed. They are a subset of the stored rows,
    so a partition changes exactly if it has more stored rows than current ones; only those are rewritten
    with the current rows that lie in them. Keys whose versions span partitions collapse too.
    """
    shared_root(spark)
    stored = spark.table(table)
    cols = partition_columns(spark, table)
    winners = current(stored).checkpoint(eager=True)
    per_partition = lambda df: {tuple(str(v) for v in row[:-1]): row[-1] for row in df.groupBy(*cols).count().collect()}
    before, after = per_partition(stored), per_partition(winners)
    specs = [dict(zip(cols, vals)) for vals in sorted(before) if before[vals] != after.get(vals, 0)]
    if specs:
        if before_rewrite is not None:
            before_rewrite(specs)
        rewrite_partitions(spark, table, specs, winners.filter(_spec_filter(specs)).select(*stored.columns),
                           staged=True)


def rebuild_skip_index(spark: SparkSession, table: str, columns: Sequence[str],
                       partitions: list[dict[str, str]] | None = None) -> list[dict[str, str]]:
    """Add bloom filters on ``columns`` to a stored table and build them for rows already stored.

    The filters become a table option, so later writes carry them; the chosen partitions (all by
    default) are then rewritten from a checkpoint of their own rows, sorted by the table's sort key
    as before, so rows are unchanged. An unpartitioned table is rewritten whole. Returns the
    partitions rewritten.
    """
    add_bloom_filters(spark, table, columns)
    stored = spark.table(table)
    if not partition_columns(spark, table):
        shared_root(spark)
        overwrite_partitions(spark, stored.checkpoint(eager=True), table)
        return []
    specs = partitions if partitions is not None else list_partitions(spark, table)
    if specs:
        rewrite_partitions(spark, table, specs, stored.filter(_spec_filter(specs)))
    return specs
