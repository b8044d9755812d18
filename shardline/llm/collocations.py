"""Phrases of two and three words that belong together, for each language.

A phrase can only be frequent if its parts are. So frequent words are found first, then pairs of them, then triples of frequent pairs:
each step drops what a filter of fixed size rules out, and may keep a little more, but never loses a frequent phrase. The places
where frequent pairs begin are dealt to tries of bounded size, which count the phrases there side by side. Which parts of phrases are
compared, and which phrases stay, is worked out on the short tables of counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.phrase_tries import build_trie
from shardline.llm.tables import read_corpus, slices, stored
from shardline.llm.words import mix, text_bytes, word_hashes, word_spans

BLOCK_BYTES = 4 << 20
#: Bits of a filter, whatever the number of its entries, and of one stored piece of it.
FILTER_BITS, PIECE_BITS = 1 << 27, 1 << 15
#: Slots in which the windows of one trie are counted roughly.
SLOTS = 1 << 20
WORDS = ["w1", "w2", "w3"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_LOWER[_BREAK] = 32


@cache
def _language(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


class Words:
    """The words of a batch of texts: a number for each (never 0, and another one in another language), and whether the next follows in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        raw, at = text_bytes(batch.column("text"))
        breaks = np.concatenate([[0], np.cumsum(_BREAK[raw])])
        self.raw = _LOWER[raw]
        self.starts, self.ends, first = word_spans(self.raw, at)
        self.text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        languages = np.array([_language(name) for name in batch.column("lang").to_pylist()], np.uint64)
        self.numbers = np.maximum(mix(word_hashes(self.raw, self.starts, self.ends, lower=False) ^ languages[self.text]), np.uint64(1))
        self.joined = np.zeros(len(self.numbers), bool)
        self.joined[:-1] = (self.text[1:] == self.text[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])


def _each(docs: DataFrame, work: Callable[[Words, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices([whole], "text", BLOCK_BYTES):
                yield work(Words(batch), batch)
    return docs.mapInArrow(run, schema)


def _signed(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(column.view(np.int64)) for column in columns]


def _word_counts(words: Words, batch: pa.RecordBatch) -> pa.RecordBatch:
    numbers, where, counts = np.unique(words.numbers, return_index=True, return_counts=True)
    data = words.raw.tobytes()
    texts = [data[a:b] for a, b in zip(words.starts[where].tolist(), words.ends[where].tolist())]
    return pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(words.text[where])), pa.array(texts, pa.binary()).cast(pa.string()),
                                       *_signed(numbers, counts)], ["lang", "word", "number", "n"])


def _bits(keys: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that holds every key, and by chance others. It is made of ``FILTER_BITS / PIECE_BITS`` pieces."""
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    pieces = keys.groupBy(F.floor(place / PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    out = np.zeros((FILTER_BITS // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for row in pieces.toLocalIterator():
        out[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _frequent_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """The pairs that may occur ``least`` times, with their occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(_bits(words, "number"))

    def pairs(own: Words, _) -> pa.RecordBatch:
        good = _held(known.value, own.numbers)
        at = np.flatnonzero(own.joined[:-1] & good[:-1] & good[1:])
        keys, counts = np.unique(_pair(own.numbers[at], own.numbers[at + 1]), return_counts=True)
        return pa.RecordBatch.from_arrays(_signed(keys, counts), ["pair", "n"])

    return _each(docs, pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _count_windows(least: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the phrases that begin the given windows of three words, each with its occurrences ``n``, by one trie."""
    def run(table: pa.Table) -> pa.Table:
        windows = np.stack([table.column(name).to_numpy() for name in WORDS], 1).view(np.uint64)
        times = table.column("n").to_numpy()
        pairs = _pair(windows[:, 0], windows[:, 1])
        triples = _pair(pairs, windows[:, 2])
        # triples that share a slot with others may stay though they are rare, but no frequent one goes
        slots = (triples % np.uint64(SLOTS)).astype(np.int64)
        likely = np.flatnonzero((np.bincount(slots, times, SLOTS)[slots] >= least) & (windows[:, 2] != 0))
        short = windows[np.unique(pairs, return_index=True)[1]]
        short[:, 2] = 0
        phrases = np.concatenate([short, windows[likely[np.unique(triples[likely], return_index=True)[1]]]])
        trie = build_trie(phrases)
        starts = np.zeros(windows.shape, np.int64)
        starts[:, 0] = times
        joined = np.ones(windows.shape, bool)
        joined[:, 2] = False
        counts = trie.count(windows.reshape(-1), joined.reshape(-1), len(WORDS), starts.reshape(-1))[trie.final]
        enough = np.flatnonzero(counts >= least)
        return pa.table(_signed(*np.ascontiguousarray(phrases[enough].T), counts[enough]), [*WORDS, "a"])
    return run


def _count_phrases(docs: DataFrame, pairs: DataFrame, least: int, most: int) -> DataFrame:
    """Occurrences of each phrase that occurs ``least`` times: the numbers of its words, the third 0 in pairs, and ``a``.

    Every place where a frequent pair begins is a window of that pair and the word after it, or 0 if that makes no frequent pair. Windows are
    dealt by their pair to tries that get about ``most`` of them, so the texts are read once, however many phrases there are.
    """
    common = docs.sparkSession.sparkContext.broadcast(_bits(pairs, "pair"))
    tries = np.uint64(-(-(pairs.agg(F.sum("n")).first()[0] or 1) // most))

    def windows(own: Words, _) -> pa.RecordBatch:
        numbers = np.append(own.numbers, np.zeros(2, np.uint64))
        keys = _pair(numbers[:-1], numbers[1:])[:-1]
        frequent = own.joined & _held(common.value, keys)
        first = np.flatnonzero(frequent)
        third = np.where(frequent[first + 1], numbers[first + 2], np.uint64(0))
        _, where, counts = np.unique(_pair(keys[first], third), return_index=True, return_counts=True)
        first = first[where]
        return pa.RecordBatch.from_arrays(_signed(mix(keys[first]) % tries, numbers[first], numbers[first + 1], third[where], counts), ["trie", *WORDS, "n"])

    return (_each(docs, windows, "trie long, w1 long, w2 long, w3 long, n long").groupBy("trie")
            .applyInArrow(_count_windows(least), "w1 long, w2 long, w3 long, a long"))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a a / (left right)), exactly."""
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    return F.expr(f"({wide(a)} * {wide(a)} * 1000000BD) div ({wide(left)} * {wide(right)})").cast("long")


def find_collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = 10, share: int = 50, top: int = 2000,
                      most_phrases: int = 1 << 19) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are split into pieces at punctuation and line breaks, and those into words at spaces; A-Z count as a-z. A phrase occurs
    ``a`` times in all, at least ``least``. Of the ways to cut it in two, the one with the lowest score counts, the earliest among equals;
    ``l`` and ``r`` are the occurrences of the two parts and ``n`` those of all words. A pair goes if a frequent phrase of three words that
    holds it has at least ``share`` percent of its occurrences.

    A null text is empty, a null language ``und``. Repeated rows count each time. Other columns are not read. No rows, no phrases.
    ``most_phrases`` bounds a trie and the rows counted by it; more phrases take more tries and give the same counts.
    """
    docs = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    words = stored(_each(docs, _word_counts, "lang string, word string, number long, n long").groupBy("lang", "word", "number").agg(F.sum("n").alias("f")), "words")
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stored(words.where(F.col("f") >= least), "frequent_words")
    frequent = stored(_frequent_pairs(docs, words, least), "frequent_pairs")
    counted = stored(_count_phrases(docs, frequent, least, most_phrases), "phrase_counts")
    pairs, triples = counted.where("w3 = 0").drop("w3"), counted.where("w3 <> 0")

    inside = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    pairs = pairs.join(inside, ["w1", "w2"], "left").where(f"longer is null or 100 * longer < {int(share)} * a").drop("longer")
    word = lambda k: words.select(F.col("number").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("f").alias(f"f{k}"))
    front = counted.where("w3 = 0").select("w1", "w2", F.col("a").alias("f12"))
    back = front.toDF("w2", "w3", "f23")
    pairs = (pairs.join(word(1), "w1").join(word(2), "w2")
             .select("w1", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"))
             .withColumn("score", _score("a", "l", "r")))
    cut = F.when(F.col("s1") <= F.col("s2"), F.struct(F.col("f1").alias("l"), F.col("f23").alias("r"), F.col("s1").alias("score"))).otherwise(
        F.struct(F.col("f12").alias("l"), F.col("f3").alias("r"), F.col("s2").alias("score")))
    triples = (triples.join(front, ["w1", "w2"]).join(back, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
               .withColumn("s1", _score("a", "f1", "f23")).withColumn("s2", _score("a", "f12", "f3"))
               .select("w1", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", cut.alias("cut")).select("w1", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (pairs.union(triples).join(words.select(F.col("number").alias("w1"), "lang"), "w1")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return find_collocations(read_corpus(spark, folder, "documents"))
