"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shardline.session import run_folder


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<name>.parquet`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Spark deletes the shuffle files of a finished query if this is on.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps start from the files, so a lost executor costs only the step it worked on, and a result
    that is used several times is computed once. What the step shuffled is deleted when it is written, so a long job
    needs the disk of its largest step, not of all.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text each, so that memory does not depend on how
    long the texts are; one longer text is a batch of its own."""
    for batch in batches:
        sizes = np.nan_to_num(np.asarray(pc.binary_length(batch.column(column)).to_numpy(False), float))
        place = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
