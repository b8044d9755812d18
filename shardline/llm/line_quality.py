"""Quality rules that look at lines first: bad lines are removed, and a document that loses too much goes.

A line is removed when one of these holds:

- punctuation: it has five words or more, and more than two thirds of them hold punctuation marks or symbols (in prose
  about one in five does);
- navigation: it has three menu separators or more, and at least one for every four words;
- boilerplate: it has at most 25 words and one of the phrases of page furniture below.

A document is rejected when fewer than half of its words are left. Before that, whole documents
fail that have fewer than 10 words, or more than a fifth of their words in passages of five words that occur twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.llm.tables import read_corpus, slices
from shardline.llm.words import counter, line_spans, mix, text_bytes, window_hashes, word_hashes, word_spans

#: Phrases of page furniture, matched in any case. A line goes if they make up half of its words or more; prose may hold them.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "we use cookies", "this site uses cookies", "cookie policy", "privacy policy",
    "terms of use", "terms of service", "terms and conditions", "enable javascript", "click here", "read more", "sign up",
    "log in", "subscribe to our newsletter", "share this", "follow us", "skip to content", "back to top", "leave a comment",
)
_BOILERPLATE = re.compile(rb"(?i)\b(?:" + b"|".join(x.replace(" ", r"\s+").encode() for x in BOILERPLATE) + rb")\b")

#: Characters whose number is reported as n_symbols.
SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Menu separators as they stand between spaces, in UTF-8.
_SEPARATOR = re.compile(rb"(?<= )(?:[|>/]|\xc2\xbb|\xe2\x80\xba|\xe2\x80\xa2|\xc2\xb7)(?= )")

REPORT = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed", "n_words_left")]
    + [T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")])


def _among(raw: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[raw]


def _later_equal(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the same owner has had the value before."""
    out = np.ones(len(values), bool)
    out[np.unique(values ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = False
    return out


def _repeated_words(hashes: np.ndarray, counts: np.ndarray, n_words: np.ndarray, size: int) -> np.ndarray:
    """Per text, the words that lie in a window of `size` words found twice or more in it."""
    first_word, first_window = np.cumsum(n_words) - n_words, np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    _, group, times = np.unique(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[group] > 1)
    start = first_word[owner[twice]] + twice - first_window[owner[twice]]
    change = np.zeros(int(n_words.sum()) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    return counter(np.cumsum(change)[:-1] > 0)(first_word, first_word + n_words)


def judge(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The report columns for each text, and the texts without their removed lines."""
    raw, at = text_bytes(texts)
    starts, ends, first = word_spans(raw, at)
    n_words = np.diff(first)
    hashes, counts = window_hashes(word_hashes(raw, starts, ends, lower=False), first, 5)
    line_at, line_end, owner = line_spans(raw, at)
    words = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_at)
    inside = np.zeros(len(raw) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    chars = counter((np.cumsum(inside)[:-1] > 0) & ((raw & 0xC0) != 0x80))(at[:-1], at[1:])
    full = np.flatnonzero(words)
    again = np.zeros(len(words), bool)
    again[full] = _later_equal(word_hashes(raw, line_at[full], line_end[full], lower=False), owner[full])
    repeats = _repeated_words(hashes, counts, n_words, 5)

    marked = counter(_among(raw, _PUNCTUATION))(starts, ends) > 0
    marks = counter(marked)(np.searchsorted(starts, line_at), np.searchsorted(starts, line_end))
    data = raw.tobytes()
    menus = np.zeros(len(raw) + 1, bool)
    menus[[m.start() for m in _SEPARATOR.finditer(data)]] = True
    menus = counter(menus)(line_at, line_end)
    bad = (words >= 5) & (marks * 3 > words * 2) | (menus >= 3) & (menus * 4 >= words)
    for i in np.flatnonzero((words > 0) & (words <= 25) & ~bad):
        bad[i] = 2 * sum(len(m[0].split()) for m in _BOILERPLATE.finditer(data, line_at[i], line_end[i])) >= words[i]
    removed = np.bincount(owner[bad], minlength=len(n_words))
    left = n_words - np.bincount(owner[bad], words[bad], minlength=len(n_words)).astype(np.int64)

    base_failed = (n_words < 10) | (100 * repeats > 20 * n_words)
    report = {
        "n_words": n_words, "word_chars": chars, "n_symbols": counter(_among(raw, SYMBOLS))(at[:-1], at[1:]),
        "n_dup_lines": np.bincount(owner[again], minlength=len(n_words)), "n_repeat_words": repeats, "n_lines_removed": removed,
        "n_words_left": left, "base_failed": base_failed, "kept": ~base_failed & (2 * left >= n_words),
    }
    bounds = np.searchsorted(owner, np.arange(len(n_words) + 1))
    cleaned = texts.to_pylist()
    for i in np.flatnonzero(removed):
        lines = range(bounds[i], bounds[i + 1])
        cleaned[i] = b"\n".join(data[line_at[j] : line_end[j]] for j in lines if not bad[j]).decode("utf-8", "replace")
    return report, pa.array(cleaned, pa.string())


def clean_lines(docs: DataFrame, text_column: str = "text", report: str = "quality") -> DataFrame:
    """Remove bad lines from each document and judge what is left.

    Returns every row and column of ``docs`` with the cleaned text in the text column, and the struct ``report``: the
    counts over the original text (``REPORT``), ``base_failed`` and ``kept``. A column that has the name ``report``
    already is replaced. A null text has no words: it stays null and is not kept. Rows may repeat; each is judged alone.
    """
    docs = docs.drop(report) if report != text_column else docs
    schema = T.StructType([*docs.schema.fields, T.StructField(report, REPORT)])
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found, cleaned = judge(batch.column(place))
            columns = [*batch.columns, pa.StructArray.from_arrays(
                [pa.array(found[f.name], pa.bool_() if f.dataType == T.BooleanType() else pa.int64()) for f in REPORT], REPORT.names)]
            columns[place] = cleaned
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of ``documents`` with the counts it rests on."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass, with their bad lines removed and ``n_chars`` counted anew."""
    kept = clean_lines(docs, report="_quality").where("_quality.kept").drop("_quality")
    return kept.withColumn("n_chars", F.length("text").cast("long"))
