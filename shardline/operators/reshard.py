"""Moving stored tables to another number of shards.

Tables that belong together are sharded by the same key and hold their month partitions inside each shard. They are also bucketed by that
key, so that they join without moving a row. Each shard and month has a file for each bucket, so the number of buckets follows the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.columns import md5_shard, year_month
from shardline.operators.migrate import rows_digest
from shardline.sources.layout import save_layout


#: Rows of a bucket over all shards and months.
BUCKET_ROWS = 500_000


class RowsLost(RuntimeError):
    """A rewritten table does not hold the rows it was made from."""


def bucket_count(*tables: DataFrame) -> int:
    """A number of buckets that suits the largest of the tables, for all that are to join in place."""
    return max(1, *(-(-rows.count() // BUCKET_ROWS) for rows in tables))


def store_sharded(rows: DataFrame, table: str, key: str, date: str, shards: int, buckets: int | None = None) -> str:
    """Store ``rows`` as ``table`` by shard of the key and month of ``date``, in buckets of the key.

    Tables join in place if they have equally many buckets; without a number they get what suits their own rows."""
    buckets = buckets or bucket_count(rows)
    placed = rows.withColumn("shard", md5_shard(key, shards)).withColumn("ym", year_month(date))
    return save_layout(placed, *table.split(".", 1), ["shard", "ym"], (key,), buckets=(buckets, key))


def reshard(spark: SparkSession, table: str, target: str, key: str, date: str, shards: int, buckets: int | None = None) -> DataFrame:
    """Write the rows of ``table`` to ``target`` with a new number of shards, and report the moves.

    One row for each old and new shard that share rows: old_shard, new_shard, rows and service_ids (distinct keys). The old table
    stays. If the new one does not hold exactly its rows, ``RowsLost`` is raised.
    """
    stored = spark.table(table)
    columns = [c for c in stored.columns if c not in ("shard", "ym")]
    store_sharded(stored.select(*columns), target, key, date, shards, buckets)
    contents = [spark.table(t).agg(F.count(F.lit(1)), rows_digest(columns)).first() for t in (table, target)]
    if contents[0] != contents[1]:
        raise RowsLost(f"{target} differs from {table}: {contents[1]}, not {contents[0]}")
    per_key = stored.groupBy(F.col("shard").alias("old_shard"), md5_shard(key, shards).alias("new_shard"), key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("old_shard", "new_shard").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("service_ids"))
