"""Packing documents into training sequences of fixed length by concatenating and cutting.

The tokens of all documents form one stream, which is cut every ``length`` tokens; only the last sequence can be
shorter. Two passes find each document's place: the first encodes the documents and stores, beside their ids, how many
tokens came before each in its partition; sums over the partition totals then turn that into places in the stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices, stored
from shardline.llm.token_ids import word_encoder

ENCODED = "id long, part long, before long, doc_tokens long, ids binary"
PIECES = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as little-endian 32-bit values, each up to one of the ends."""
    offsets = np.concatenate([[0], ends * 4]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


def _encode(tokenizer: str, last: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"), last)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(counts), part)), pa.array(total + ends - counts), pa.array(counts),
                 _binary(ids, ends)], ["id", "part", "before", "doc_tokens", "ids"])
            total += int(ends[-1])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 8 << 20):
            counts, at = batch.column("doc_tokens").to_numpy(), batch.column("at").to_numpy()
            pieces = (at + counts - 1) // length - at // length + 1
            owner = np.repeat(np.arange(len(at)), pieces)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[owner] // length + inner
            begin = np.maximum(sequence * length, at[owner])
            size = np.minimum((sequence + 1) * length, at[owner] + counts[owner]) - begin
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), *map(pa.array, (begin - at[owner], size, counts[owner], sequence, begin - sequence * length)),
                 _binary(ids, np.cumsum(size))], ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_sequences(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = 2048,
                   last: int = 1) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens.

    ``tokenizer`` is a tokenizers file in which white space separates words and is dropped (see ``WordEncoder``). Each
    document ends with the id ``last``; a null or empty text has that id alone. Returns for each piece the id column,
    ``start`` (tokens of the document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and ``ids`` (little-endian 32-bit). Each token is in one piece, and sequences have no gaps. Repeated rows and rows
    without id are documents of their own. Other columns are not read. No rows, no pieces.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    encoded = stored(docs.mapInArrow(_encode(tokenizer, last), ENCODED), "token_ids")
    # one row for each task of the first pass, so these sums stay small enough to send to every task
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("size"))
    places = totals.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    placed = encoded.join(F.broadcast(places), "part").select("id", "doc_tokens", (F.col("first") + F.col("before")).alias("at"), "ids")
    return placed.mapInArrow(_cut(length), PIECES).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, the ids of each piece as a checksum.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return pack_documents(spark, read_corpus(spark, folder, "documents"), folder, tokenizer)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """As ``packed_documents``, for the given documents."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
