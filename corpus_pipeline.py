"""The text corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor left, and the folder of the other tables. What it returns is
written as Parquet and read again before the next stage, so a stage that fails can start again from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardline.llm.benchmark_leaks import drop_leaked_documents
from shardline.llm.line_quality import keep_good_documents
from shardline.llm.line_repeats import drop_repeated_lines
from shardline.llm.near_duplicates import keep_one_of_each_group
from shardline.llm.packing import pack_documents
from shardline.llm.tables import read_corpus, stored

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; the pieces of the packed sequences."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
