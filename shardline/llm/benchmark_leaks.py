"""Benchmark items inside training documents: BM25 retrieval over the items, then a check of question and answer.

The test items are the indexed side and every passage of every document is a query. Scores are BM25 sums divided by the
item's score against itself, so one threshold suits items of any length. Passages are scored many at a time in the manner
of block-max WAND: words that many items share are not looked up. For each block of items it is known what they can add at
most; only items whose other words reach the threshold less that bound are scored in full. No item above the threshold is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices, stored
from shardline.llm.words import text_bytes, window_hashes, word_hashes, word_spans

_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_FOUND = "id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before the last sentence or line from which a quarter of its words or more follow."""
    parts = [p for p in _SENTENCE.split(text) if p.strip()]
    total, after = len(text.split()), 0
    for i in range(len(parts) - 1, 0, -1):
        after += len(parts[i].split())
        if 4 * after >= total:
            return " ".join(parts[:i]), " ".join(parts[i:])
    return text, ""


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the index of the first word of each text. Words are runs of letters, marks and
    digits, so case and punctuation hide no item."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " ")
    raw, at = text_bytes(plain)
    starts, ends, first = word_spans(raw, at)
    return word_hashes(raw, starts, ends), first


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the distinct word triples of ``part`` that the passage has; 1 for an empty part."""
    own, _ = window_hashes(part, np.array([0, len(part)]), 3)
    size = min(3, max(1, len(part)))
    if size == 3:
        there, _ = window_hashes(passage, np.array([0, len(passage)]), 3)
    else:
        own, there = part, passage
    return float(np.isin(np.unique(own), there).mean()) if len(own) else 1.0


@dataclass
class ItemStatistics:
    """What an item's score depends on beside the item: figures over all test items, and in how many of them each term is."""
    items: int
    mean_length: float
    longest: int
    terms: np.ndarray
    held: np.ndarray


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct term of an item, with the item's length in the first of its rows."""
    for batch in batches:
        words, first = hashed_words(batch.column("text").cast(pa.large_string()))
        for a, b in zip(first[:-1], first[1:]):
            terms = np.unique(words[a:b])
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.where(np.arange(len(terms)) == 0, b - a, 0))], ["term", "length"])


def item_statistics(part: DataFrame, counts: DataFrame) -> ItemStatistics:
    """The figures over all items, with the terms of one part of them. ``counts`` has the rows of ``_term_counts`` for all."""
    n, total, longest = counts.where("length > 0").agg(F.count(F.lit(1)), F.sum("length"), F.max("length")).first()
    own = part.select("text").mapInArrow(_term_counts, "term long, length long").select("term").distinct()
    held = counts.join(own, "term").groupBy("term").agg(F.count(F.lit(1)).alias("held")).toArrow()
    terms = held.column("term").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return ItemStatistics(n, total / n, longest, terms[order], held.column("held").to_numpy()[order])


@dataclass
class ItemIndex:
    """Inverted index over a bounded set of test items."""
    item_ids: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray      # word hashes, ascending
    first: np.ndarray      # first posting of each term
    items: np.ndarray      # postings: item ...
    scores: np.ndarray     # ... and its share of the item's own score
    common: np.ndarray     # terms that are not looked up
    bound: np.ndarray      # per item: what the common terms of its block add at most
    stride: int

    @classmethod
    def build(cls, item_ids: list[int], texts: list[str], threshold: float, over_all: ItemStatistics | None = None, block: int = 32, k1: float = 1.2,
              b: float = 0.75) -> ItemIndex:
        """Index the items; ``over_all`` has the figures of all items if these are only a part."""
        words, first = hashed_words(pa.array(texts, pa.large_string()))
        lengths = np.diff(first)
        owner = np.repeat(np.arange(len(texts)), lengths)
        terms, which = np.unique(words, return_inverse=True)
        pairs, times = np.unique(which.astype(np.int64) * len(texts) + owner, return_counts=True)
        term, item = pairs // len(texts), pairs % len(texts)
        held = np.bincount(term, minlength=len(terms))
        whole = over_all or ItemStatistics(len(texts), lengths.mean(), int(lengths.max()), terms, held)
        held = whole.held[np.searchsorted(whole.terms, terms)]
        idf = np.log1p((whole.items - held + 0.5) / (held + 0.5))
        scores = idf[term] * times * (k1 + 1) / (times + k1 * (1 - b + b * lengths[item] / whole.mean_length))
        scores /= np.bincount(item, scores, len(texts))[item]
        # the most widespread terms become common, as long as they give no item half of the threshold
        common, sums = np.zeros(len(terms), bool), np.zeros(len(texts))
        at = np.searchsorted(term, np.arange(len(terms) + 1))
        for t in np.argsort(-held, kind="stable"):
            own = slice(at[t], at[t + 1])
            if held[t] < 2 or (sums[item[own]] + scores[own]).max() > threshold / 2:
                break
            sums[item[own]] += scores[own]
            common[t] = True
        blocks = np.arange(len(texts)) // block
        bound = np.zeros(blocks[-1] + 1)
        np.maximum.at(bound, blocks, sums)
        parts = [question_and_answer(t) for t in texts]
        hashed = [[hashed_words(pa.array([p]))[0] for p in pair] for pair in parts]
        return cls(np.array(item_ids), [q for q, _ in hashed], [a for _, a in hashed], terms, at, item, scores, common, bound[blocks],
                   max(64, whole.longest))

    def candidates(self, words: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of passage and item that can reach the threshold. Passage p begins at cell p (``stride`` words) and has
        two cells, so an item of up to ``stride`` words lies whole in one of them."""
        cells = -(-np.diff(first) // self.stride)
        first_cell = np.cumsum(cells) - cells
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        there = np.flatnonzero((self.terms[term] == words) & ~self.common[term])
        term = term[there]
        text = np.searchsorted(first, there, "right") - 1
        cell = first_cell[text] + (there - first[text]) // self.stride
        passage = np.concatenate([cell, (cell - 1)[cell > first_cell[text]]])
        term = np.concatenate([term, term[cell > first_cell[text]]])
        once = np.unique(passage * len(self.terms) + term)
        passage, term = once // len(self.terms), once % len(self.terms)
        count = self.first[term + 1] - self.first[term]
        posting = np.arange(count.sum()) + np.repeat(self.first[term] - (np.cumsum(count) - count), count)
        pairs, which = np.unique(np.repeat(passage, count) * len(self.item_ids) + self.items[posting], return_inverse=True)
        total = np.bincount(which, self.scores[posting], len(pairs)) + self.bound[pairs % len(self.item_ids)]
        pairs = pairs[total >= threshold]
        return pairs // len(self.item_ids), pairs % len(self.item_ids)

    def score(self, words: np.ndarray, item: int) -> float:
        """The item's full score for a passage."""
        terms = np.flatnonzero(np.isin(self.terms, words))
        own = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms]) if len(terms) else np.zeros(0, int)
        return float(self.scores[own][self.items[own] == item].sum())


def _best_passages(items: ItemIndex, texts: pa.Array, threshold: float, overlap: float) -> dict[tuple[int, int], tuple]:
    """For each text and item found in it: score, question and answer overlap, and first word of the best passage."""
    words, first = hashed_words(texts)
    cells = -(-np.diff(first) // items.stride)
    first_cell = np.cumsum(cells) - cells
    best: dict[tuple[int, int], tuple] = {}
    for passage, item in zip(*items.candidates(words, first, threshold)) if len(words) else ():
        text = int(np.searchsorted(first_cell, passage, "right")) - 1
        begin = int(first[text] + (passage - first_cell[text]) * items.stride)
        own = words[begin : min(begin + 2 * items.stride, int(first[text + 1]))]
        found = (items.score(own, item), _overlap(items.questions[item], own), _overlap(items.answers[item], own), begin - int(first[text]))
        if found[0] >= threshold and min(found[1:3]) >= overlap:
            best[text, item] = max(best.get((text, item), found), found, key=lambda x: (x[0], -x[3]))
    return best


def _search(index, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in slices(batches, "text"):
            best = _best_passages(items, batch.column("text"), threshold, overlap)
            rows = list(best)
            columns = list(zip(*best.values())) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([t for t, _ in rows], pa.int64())), pa.array([int(items.item_ids[i]) for _, i in rows], pa.int64()),
                 *(pa.array(c, kind) for c, kind in zip(columns, (pa.float64(), pa.float64(), pa.float64(), pa.int64())))],
                ["id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])
    return run


def _without_leaks(index, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            clean = np.ones(batch.num_rows, bool)
            clean[[text for text, _ in _best_passages(index.value, batch.column("text"), threshold, overlap)]] = False
            yield batch.filter(pa.array(clean))
    return run


def _indexes(benchmark: DataFrame, threshold: float, most_items: int) -> Iterator:
    """Broadcast indexes of ``most_items`` test items or so each, all with the statistics of all items."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(r"text rlike '[\\pL\\pM\\pN]'")
    blocks = max(1, -(-items.count() // most_items))
    counts = stored(items.select("text").mapInArrow(_term_counts, "term long, length long"), "item_terms") if blocks > 1 else None
    for k in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        part = chosen.collect()
        if part:
            over_all = item_statistics(chosen, counts) if blocks > 1 else None
            part.sort(key=lambda r: (len(r.text), r.text))
            yield benchmark.sparkSession.sparkContext.broadcast(
                ItemIndex.build([r.item_id for r in part], [r.text for r in part], threshold, over_all))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5,
                    overlap: float = 0.5, most_items: int = 20_000) -> DataFrame:
    """Test items that a document holds.

    ``benchmark`` has ``item_id`` and ``text``. Items are indexed ``most_items`` at a time, and every document is searched
    with each of these indexes, so what is sent to the executors stays bounded; scores always refer to all items. Returns for each document and item found the
    id column, ``item_id``, ``score`` (at least ``threshold``; 1 is the whole item), ``question_overlap`` and
    ``answer_overlap`` (shares of their word triples in the passage, at least ``overlap`` each) and ``first_word`` of the best
    passage. Case and punctuation do not matter. Null or wordless items and texts match nothing. Items that repeat are found each; repeated
    rows of ``docs`` give repeated rows. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for index in _indexes(benchmark, threshold, most_items):
        found = found.union(docs.mapInArrow(_search(index, threshold, overlap), _FOUND))
    return found.withColumnRenamed("id", id_column)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` found in any of the ``documents``."""
    return benchmark_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.5, most_items: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no test item, as ``benchmark_leaks`` finds them.

    Each row is judged where it is read, so ids may repeat or be null."""
    for index in _indexes(benchmark, threshold, most_items):
        docs = docs.mapInArrow(_without_leaks(index, threshold, overlap), docs.schema)
    return docs


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents without those that hold an item of ``benchmark``."""
    return without_leaks(docs, read_corpus(spark, folder, "benchmark"))
