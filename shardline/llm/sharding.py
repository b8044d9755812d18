"""A reproducible shuffle of all rows into shards of equal row counts.

Rows get global numbers that depend on their values alone, not on files or partitions. A keyed Feistel permutation maps
number to place, and the place gives shard and slot, so anyone who knows the row count and the seed can compute where row
k went, or which row is in a slot, without a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, stored

ROUNDS = 3
#: Up to this share of a bucket, the copies of one row leave the buckets about even.
CROWDED = 0.01


def _div(x: Column, by: int) -> Column:
    """Whole-number division of a value that is not negative."""
    return F.call_function("div", x, F.lit(by))


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to n - 1) in a shuffle of n rows.

    The number is written as two digits (left, right) with a * b >= n. In each round a hash of one digit is added to the
    other, modulo its base, which can be undone, so the whole is a permutation of the a * b pairs. Fewer than a of them
    are n or more; from those it walks on along the cycle until it is back below n.
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def step(x: Column) -> Column:
        left, right = F.pmod(x, F.lit(a)), _div(x, a)
        for i in range(ROUNDS):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(2 * i)), F.lit(a)), F.lit(a))
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(2 * i + 1)), F.lit(b)), F.lit(b))
        return right * a + left

    once = step(number.cast("long"))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(min(a, 64))), once, lambda x, _: F.when(x < n, x).otherwise(step(x)))
    return F.when(once < n, once).otherwise(F.when(walked < n, walked).otherwise(F.raise_error(F.lit("cycle longer than 64")).cast("long")))


def assign_shards(rows: DataFrame, shards: int, seed: int = 0, rows_per_bucket: int = 50_000) -> DataFrame:
    """Every row of ``rows`` with its ``shard`` (0 to shards - 1) and its ``slot`` there, from 0 without gaps.

    Shards differ by one row at most. Rows are numbered by hash bucket and then by their values; all columns count, nulls
    too, so they must be of comparable types. Equal rows get places of their own; if one occurs so often that it would crowd
    its bucket, equal rows are counted before they are numbered. Columns named ``shard`` or ``slot`` are replaced. No rows,
    no result.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    rows = stored(rows.withColumn("_hash", F.xxhash64(*columns)), "hashed_rows")
    n, most = (rows.groupBy("_hash").agg(F.count("*").alias("_copies"))
               .agg(F.coalesce(F.sum("_copies"), F.lit(0)), F.coalesce(F.max("_copies"), F.lit(0))).first())
    buckets = max(1, -(-n // rows_per_bucket))
    rows = rows.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    sizes = rows.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # one row for each bucket
    starts = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_start"))
    if most > CROWDED * rows_per_bucket:
        counted = rows.groupBy("_bucket", *columns).agg(F.count("*").alias("_copies"))
    else:
        counted = rows.withColumn("_copies", F.lit(1).cast("long"))
    inside = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.col("_start") + F.col("_upto") - F.col("_copies") + F.col("_copy")
    return (counted.withColumn("_upto", F.sum("_copies").over(inside)).join(starts, "_bucket")
            .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
            .withColumn("_place", permuted(number, n, seed))
            .select(*columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"), _div(F.col("_place"), shards).alias("slot")))


def document_shards(spark: SparkSession, folder: str, shards: int = 40, rows_per_task: int = 200_000) -> DataFrame:
    """Whole documents moved to their shards; shard and slot of each, with its stored size and a checksum of its text.

    ``law`` names what holds for the shards: ``rows``, counts at most one apart. Another number of shards moves all rows, so
    ``grown_shard`` is null. A shard of more than ``rows_per_task`` rows is moved in several ranges of slots, a task each."""
    docs = read_corpus(spark, folder, "documents")
    ranges = max(1, -(-docs.count() // (shards * rows_per_task)))
    place = F.col("shard") * ranges + F.least(_div(F.col("slot"), rows_per_task), F.lit(ranges - 1)).cast("int")
    docs = assign_shards(docs, shards).repartitionById(shards * ranges, place)
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
