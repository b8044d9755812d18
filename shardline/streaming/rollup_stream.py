"""Rollups kept current by Structured Streaming, exactly once across restarts.

Events are read as a file stream. Rows delivered more than once are dropped, even when the copies arrive in different
micro-batches: the ids are stored by event day beside the rollup, and a batch is compared with those of the days that it touches.
So the stream itself keeps no state, however long it runs, and an event counts on its own day, however late it comes.

Each micro-batch then writes *user-level partials*: one row per (group, user_id) with that user's new events, into
a partials table partitioned by month and batch id. A replayed batch (after a crash between the
write and the commit of the checkpoint) overwrites its own ids and partials, so counts never
double. Reading the rollup sums the events of a group and counts its distinct users over all
partials, which is exact whatever the batch sizes, and the partials stay far smaller than the
events because a user's many events in one hour fold into one row.

Finished batches can be merged (``merge_batches``), so that reads do not open files for every batch there ever was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shardline.functions.columns import lower_trim, upper_trim, year_month
from shardline.session import prepare, shared_root


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A parquet file stream over a folder, or over a single file given by its path."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[1])


def user_partials(batch: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per (group, user_id): number of events of the batch."""
    return batch.groupBy(*group, "user_id").agg(F.count(F.lit(1)).cast("bigint").alias("events"))


def partial_writer(target: str, group: Sequence[str], month_col: str,
                   prepare_batch: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending one batch's user partials under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = user_partials(prepare_batch(batch), group)
        (rows.withColumn("ym", year_month(month_col)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ym", "batch_id").parquet(target))
    return write


def new_events(batch: DataFrame, batch_id: int, ids: str, id_col: str, time_col: str = "event_time") -> DataFrame:
    """The events of a batch that no earlier batch had, one row per id; their ids are stored under ``ids`` by event month and batch.

    Of the stored ids only those of the batch's own days are read: partitions skip other months, and the order in the files other days. A replayed batch is compared with the batches before it, as it was the first time.
    """
    spark = batch.sparkSession
    shared_root(spark)
    rows = batch.dropDuplicates([id_col]).withColumn("_ym", year_month(time_col)).withColumn("_day", F.to_date(time_col))
    days = rows.select("_ym", "_day").distinct().collect()
    try:
        seen = spark.read.schema(f"{id_col} {batch.schema[id_col].dataType.simpleString()}, _day date, _ym int, batch_id bigint").parquet(ids)
        seen = seen.where(F.col("_ym").isin(sorted({d["_ym"] for d in days})) & F.col("_day").isin([d["_day"] for d in days]) & (F.col("batch_id") < batch_id))
        rows = rows.join(seen.select("_day", id_col), ["_day", id_col], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = rows.checkpoint(eager=True)
    (rows.select(id_col, "_day", "_ym", F.lit(batch_id).cast("bigint").alias("batch_id")).hint("rebalance", "_ym").sortWithinPartitions("_ym", "_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_ym", "batch_id").parquet(ids))
    return rows.drop("_ym", "_day")


def start_batches(events: DataFrame, id_col: str, target: str, checkpoint: str, write: Callable[[DataFrame, int], None],
                  available_now: bool = True) -> StreamingQuery:
    """Start a stream that hands the new events of each batch to ``write``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write(new_events(batch, batch_id, f"{target}_ids", id_col), batch_id)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_rollup(events: DataFrame, id_col: str, target: str, checkpoint: str,
                 group: Sequence[str], month_col: str, prepare_batch: Callable[[DataFrame], DataFrame],
                 available_now: bool = True) -> StreamingQuery:
    return start_batches(events, id_col, target, checkpoint, partial_writer(target, group, month_col, prepare_batch), available_now)


HOURLY_GROUP = ("event_hour", "event_type", "country")
DAILY_GROUP = ("stat_date", "country", "event_type")


def _hourly_batch(batch: DataFrame) -> DataFrame:
    return (batch.withColumn("event_hour", F.date_trunc("hour", "event_time"))
            .withColumn("event_type", lower_trim("event_type")))


def _daily_batch(batch: DataFrame) -> DataFrame:
    return (batch.withColumn("stat_date", F.to_date("event_time"))
            .withColumn("country", upper_trim("country"))
            .withColumn("event_type", lower_trim("event_type")))


def hourly_rollup_stream(events: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Hourly partials by (hour, type, country) of an app event stream."""
    return start_rollup(events, "id", target, checkpoint, HOURLY_GROUP, "event_hour",
                        _hourly_batch, **kw)


def daily_stats_stream(events: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Daily partials by (date, country, type) of a web event stream."""
    return start_rollup(events, "event_id", target, checkpoint, DAILY_GROUP, "stat_date",
                        _daily_batch, **kw)


def _last_merge(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """The last batch that is merged, and the folder with the merged partials."""
    try:
        merges = spark.read.schema("upto bigint, folder string").parquet(f"{target}_merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return tuple(merges.orderBy(F.desc("upto"), "folder").first())


def read_partials(spark: SparkSession, target: str) -> DataFrame:
    """User partials of all batches: the merged ones, and those of later batches."""
    batches, merge = spark.read.parquet(target), _last_merge(spark, target)
    if merge is None:
        return batches
    upto, folder = merge
    merged = spark.read.parquet(folder).withColumn("batch_id", F.lit(upto))
    return merged.unionByName(batches.filter(F.col("batch_id") > upto))


def merge_batches(spark: SparkSession, target: str, group: Sequence[str], merged_columns: Sequence[Column] | None = None) -> None:
    """Merge the partials of finished batches into one row per (group, user_id), or per group with ``merged_columns`` to merge the others.

    The newest batch could still be replayed, so it stays apart. Merged partials are written to a folder of their own, and
    count from the moment that a row in ``<target>_merges`` names it: a run that stops before that changes nothing. Readers
    skip the merged batches' partitions from then on.
    """
    newest, merge = spark.read.parquet(target).agg(F.max("batch_id")).first()[0], _last_merge(spark, target)
    upto = newest - 1
    if upto < 0 or merge is not None and merge[0] >= upto:
        return
    folder = f"{target}_merged/{upto}-{uuid.uuid4().hex[:12]}"
    done = read_partials(spark, target).filter(F.col("batch_id") <= upto)
    if merged_columns is None:
        group, merged_columns = [*group, "user_id"], [F.sum("events").cast("bigint").alias("events")]
    merged = done.groupBy("ym", *group).agg(*merged_columns)
    merged.hint("rebalance", "ym").write.partitionBy("ym").parquet(folder)
    spark.createDataFrame([(upto, folder)], "upto bigint, folder string").write.mode("append").parquet(f"{target}_merges")


def read_rollup(spark: SparkSession, target: str, group: Sequence[str]) -> DataFrame:
    """The rollup from its partials: summed events and exact distinct users per group."""
    return (read_partials(spark, target).groupBy(*group)
            .agg(F.sum("events").cast("bigint").alias("total_events"),
                 F.count_distinct("user_id").alias("unique_users")))
