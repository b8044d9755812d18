"""Number of tokens of each document under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton enumerates every vocabulary piece that ends at each character of a word. The best segmentation is found
by dynamic programming that carries only the best score and its piece count. Ties go as in the tokenizer: the later split
wins only if its score is greater, so of equal segmentations the one whose last piece is longest stays.

Spaces are part of pieces (as ▁) and only stand at their beginning, so a text can be cut before each run of spaces: each
distinct part is solved once in a worker and then looked up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices
from shardline.llm.words import text_bytes, word_hashes

SPACE = "▁"


class PieceCounter:
    """Counts pieces for a vocabulary of (piece, score).

    A character that no single-character piece covers is unknown. It scores ``unknown`` below the lowest score, and counts
    as one token for each of its UTF-8 bytes (``by_bytes``) or as one for a run of them.
    """

    def __init__(self, pieces: list[tuple[str, float]], by_bytes: bool = True, unknown: float = 10.0, slots: int = 1 << 21):
        import ahocorasick
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} reaches over a space")
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown, self.by_bytes = min(score for _, score in pieces) - unknown, by_bytes
        self.keys, self.counts = np.zeros(slots, np.uint64), np.zeros(slots, np.int64)

    def count(self, text: str) -> int:
        """Pieces of one text, in which spaces are ▁ already."""
        n = len(text)
        score, count = [0.0] + [-math.inf] * n, [0] * (n + 1)
        if self.single.issuperset(text):
            for end, (length, own) in self.matches.iter(text):  # the longest match at an end comes first
                begin = end + 1 - length
                total = score[begin] + own
                if total > score[end + 1]:
                    score[end + 1], count[end + 1] = total, count[begin] + 1
            return count[n]
        open_ = [False] * (n + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.matches.iter(text):
            ending[end].append(match)
        for end in range(1, n + 1):
            best, pieces, unknown, single = None, 0, False, False
            for length, own in sorted(ending[end - 1], reverse=True):
                total = score[end - length] + own
                single |= length == 1
                if best is None or total > best:
                    best, pieces = total, count[end - length] + 1
            if not single and (best is None or score[end - 1] + self.unknown > best):
                best, unknown = score[end - 1] + self.unknown, True
                more = len(text[end - 1].encode("utf-8", "replace")) if self.by_bytes else int(not open_[end - 1])
                pieces = count[end - 1] + more
            score[end], count[end], open_[end] = best, pieces, unknown
        return count[n]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, with a space put before it if it has none there. A null or empty text has none."""
        raw, at = text_bytes(texts)
        full = np.flatnonzero(np.diff(at))
        bare = full[raw[at[full]] != 32]
        more = np.zeros(len(at), np.int64)
        more[bare + 1] = 1
        raw, at = np.insert(raw, at[bare], 32), at + np.cumsum(more)
        if not len(raw):
            return np.zeros(len(at) - 1, np.int64)
        space = raw == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[at[full]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(raw))
        hashes = word_hashes(raw, starts, ends, lower=False)
        slot = (hashes >> np.uint64(20)) % np.uint64(len(self.keys))
        counts = self.counts[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            fresh, where, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            data = raw.tobytes()
            found = np.fromiter((self.count(data[a:b].decode("utf-8", "replace").replace(" ", SPACE))
                                 for a, b in zip(starts[new[where]].tolist(), ends[new[where]].tolist())), np.int64, len(fresh))
            counts[new] = found[which]
            slot = (fresh >> np.uint64(20)) % np.uint64(len(self.keys))
            self.keys[slot], self.counts[slot] = fresh, found
        total = np.concatenate([[0], np.cumsum(counts)])
        first = np.searchsorted(starts, at)
        return total[first[1:]] - total[first[:-1]]


@cache
def piece_counter(path: str) -> PieceCounter:
    """The counter of this worker process for a sentencepiece model file."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return PieceCounter([(model.id_to_piece(i), model.get_score(i)) for i in usable], by_bytes=any(map(model.is_byte, range(model.get_piece_size()))))


def count_tokens(docs: DataFrame, vocabulary: str, text_column: str = "text", count: str = "n_tokens") -> DataFrame:
    """Every row and column of ``docs`` but the text, and its number of tokens in ``count``.

    ``vocabulary`` is a sentencepiece model file whose scores are taken as unigram scores. A null or empty text has 0 tokens. A
    column named ``count`` already is replaced. Repeated rows stay.
    """
    kept = [c for c in docs.columns if c not in (text_column, count)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(piece_counter(vocabulary).count_texts(batch.column(text_column)))], [*kept, count])

    return docs.select(*kept, text_column).mapInArrow(run, docs.select(*kept, F.lit(0).cast("long").alias(count)).schema)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document.

    The vocabulary defaults to ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus(spark, folder, "documents").select("doc_id", "text"), vocabulary)
