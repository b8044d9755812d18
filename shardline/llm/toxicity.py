"""Toxicity scores from how well texts compress with a dictionary of toxic text and one of ordinary text.

Two zstandard dictionaries are trained. The ordinary one holds what ordinary texts share. The toxic one holds the same and,
before it, what toxic texts share beyond that, so the two compress a window of words to different lengths only where
toxic language helps. A document is as toxic as its most telling window: the length saved there is turned into a
probability by the share of toxic texts among labelled ones that save as much.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices
from shardline.llm.words import text_bytes, word_spans

#: Words in a window, and the compression level, which decides how far a dictionary is searched.
WINDOW, LEVEL = 6, 9
#: Savings above this many bytes count alike.
MOST_SAVED = 8
#: Bytes of the dictionaries: what ordinary texts share, and what toxic texts share beyond that.
COMMON_SIZE, TOXIC_SIZE = 1 << 16, 1 << 12
#: An entry of the toxic dictionary has at least so many places in toxic texts, and so many times more than in ordinary ones.
LEAST_PLACES, LEAST_RATIO = 3, 5

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class ToxicityModel:
    """What training found: the two parts of the dictionaries, and the score of each number of bytes saved."""
    common: bytes
    toxic: bytes
    scores: tuple[float, ...]


@cache
def _compressors(common: bytes, toxic: bytes):
    """Compressors of this process with the ordinary and the toxic dictionary."""
    import zstandard
    out = []
    for content in (common, toxic + common):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False))
    return out


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in lower case with spaces for what is no letter, start and length of each window, and its text."""
    raw, at = text_bytes(texts)
    raw = _LETTERS[raw]
    starts, ends, first = word_spans(raw, at)
    count = -(-np.diff(first) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    begin = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    begins, finishes = starts[begin], ends[np.minimum(begin + WINDOW, first[owner + 1]) - 1]
    # with the spaces around it a word matches better
    space = np.append(raw == 32, [False, False])
    begins, finishes = begins - space[begins - 1], finishes + space[finishes]
    return raw, np.stack([begins, finishes - begins], 1).astype(np.uint64), owner


def bytes_saved(texts: pa.Array, common: bytes, toxic: bytes) -> np.ndarray:
    """For each text the most bytes that the toxic dictionary saves in one window; 0 without words."""
    import zstandard
    raw, spans, owner = _windows(texts)
    out = np.zeros(len(texts), np.int64)
    if len(owner) and toxic:
        data = zstandard.BufferWithSegments(raw.tobytes(), spans.tobytes())
        plain, other = (np.fromiter(map(len, c.multi_compress_to_buffer(data, threads=1)), np.int64, len(owner))
                        for c in _compressors(common, toxic))
        np.maximum.at(out, owner, plain - other)
    return np.minimum(out, MOST_SAVED)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """What the samples share, the most useful parts last. Too few samples to train on are a dictionary themselves."""
    import zstandard
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=8).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _places(texts: list[list[bytes]]) -> dict[bytes, int]:
    """In how many texts, and after how many different words, each word stands: the smaller of the two. So neither copies of a
    text nor one long text make a word look common."""
    before, times = defaultdict(set), Counter()
    for words in texts:
        times.update(set(words))
        for a, b in zip([b"", *words], words):
            before[b].add(a)
    return {word: min(n, len(before[word])) for word, n in times.items()}


def _rising(toxic: np.ndarray, rows: np.ndarray) -> list[float]:
    """Share of toxic rows at each number of bytes saved, made never to fall (pooling neighbours that do)."""
    pools: list[list[float]] = []
    for a, n in zip(toxic, rows):
        pools.append([a, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            a, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + a, pools[-1][1] + n, pools[-1][2] + width]
    return [float(a / n) for a, n, width in pools for _ in range(width)]


def train_toxicity(texts: Sequence[str | None], toxic: Sequence[bool]) -> ToxicityModel:
    """Learn the dictionaries from three quarters of the labelled texts, and the scores from the rest.

    The quarter is chosen by the text itself, so copies are never in both parts. Without toxic texts every score is about 0.
    """
    kept = [(text or "").encode("utf-8", "replace") for text in texts]
    table = _LETTERS.tobytes()
    held = np.array([zlib.crc32(text) % 4 == 0 for text in kept], bool)
    words = {flag: [text.translate(table).split() for text, own, out in zip(kept, toxic, held) if bool(own) == flag and not out] for flag in (False, True)}
    pieces = lambda found: [b" %s " % b" ".join(found[i : i + WINDOW]) for i in range(0, len(found), WINDOW)]
    common = _dictionary([piece for found in words[False] for piece in pieces(found)], COMMON_SIZE)
    known = set(common.split())
    shared = _dictionary([piece for found in words[True] for piece in pieces([w for w in found if w not in known])], TOXIC_SIZE)
    there, elsewhere = _places(words[True]), _places(words[False])
    total, others = sum(there.values()), sum(elsewhere.values()) + 1
    entries = [w for w in dict.fromkeys(shared.split())
               if there.get(w, 0) >= LEAST_PLACES and there[w] * others > LEAST_RATIO * (elsewhere.get(w, 0) + 1) * total]
    extra = b" %s " % b"  ".join(entries) if entries else b""
    saved = bytes_saved(pa.array([text.decode("utf-8", "replace") for text, out in zip(kept, held) if out], pa.string()), common, extra)
    labels = np.asarray(toxic, bool)[held]
    rows = np.bincount(saved, minlength=MOST_SAVED + 1)
    # each number of bytes starts with one row of the usual share, so that none is without rows
    share = (np.sum(toxic) + 0.1) / (len(kept) + 1)
    return ToxicityModel(common, extra, tuple(_rising(np.bincount(saved[labels], minlength=MOST_SAVED + 1) + share, rows + 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score: str = "score") -> DataFrame:
    """Every row and column of ``docs`` but the text, and a score from 0 to 1 that is higher for texts likelier toxic.

    Only the text counts, all of it. A null or empty text, or one without letters, has the score of a text in which nothing is toxic.
    A column named ``score`` already is replaced. Repeated rows stay. No rows, no scores.
    """
    kept = [c for c in docs.columns if c not in (text_column, score)]
    table = np.array(model.scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            saved = bytes_saved(batch.column(text_column), model.common, model.toxic)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(table[saved])], [*kept, score])

    return docs.select(*kept, text_column).mapInArrow(run, docs.select(*kept, F.lit(0.0).alias(score)).schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = 3000, most_chars: int = 20_000) -> tuple[list, list]:
    """Texts and labels to learn from: of each label the ``most_rows`` ids with the smallest hashes, texts above ``most_chars`` left out.

    Both parameters bound what reaches the driver. Ids are chosen from the labels alone, so no other text is moved.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("own"))
    chosen = [known.where(F.col("own") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows) for value in (0, 1)]
    rows = (docs.where(F.length("text") <= most_chars).select("doc_id", "text")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "own").collect())
    return [row["text"] for row in rows], [row["own"] == 1 for row in rows]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, ``held_out``, is never learnt from. A score from 0.3 on is toxic."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_toxicity(*labelled_sample(docs, read_corpus(spark, folder, "labels").where(~held), "toxic"))
    return (score_toxicity(docs, model)
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
