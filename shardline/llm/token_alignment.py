"""How the tokens of two vocabularies line up in a corpus, and which pairs of them belong together.

Each distinct text is tokenised and aligned once. The bytes where tokens of both vocabularies end cut a text into groups; every
token of the one is linked with every token of the other in its group. A pair of token ids counts the documents that hold it
linked, copies of a text included, and each document is measured by the counts of its own links.

Texts are aligned in blocks of a few megabytes. A block asks for the counts of its own distinct pairs only, so what is
shuffled for them is far less than one row for each link, and no table of all pairs has to fit anywhere.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices, stored
from shardline.llm.token_ids import byte_letters
from shardline.llm.words import text_bytes, word_hashes

#: One row for each text (key, its counts and its links) and one for each distinct pair of a block (pair, place in the block, documents).
ALIGNED = ("block long, key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
           "pair long, place int, documents long")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
BLOCK_BYTES = 2 << 20

#: Last bytes of the white space characters beyond ASCII. After the byte C3 they end letters.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def _sums(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _expand(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the runs that start at ``begin`` and are ``count`` long."""
    total = _sums(count)
    return np.repeat(begin - total[:-1], count) + np.arange(total[-1])


class PairAligner:
    """Aligns texts by a byte-level tokenizers file (A) and a sentencepiece file (B).

    No token of either reaches from a word over the space after it, so a text is cut before such spaces and each distinct part is
    aligned once, and looked up after that. When ``most`` parts are known, all are forgotten; that only costs time.
    """

    def __init__(self, path_a: str, path_b: str, most: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer
        self.a, self.b, self.most = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b), most
        self.a.encode_special_tokens = True
        letters = {letter: byte for byte, letter in byte_letters().items()}
        names = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        self.bytes_a = {i: bytes(letters[c] for c in name) if letters.keys() >= set(name) else name.encode() for name, i in names}
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.size_a = np.array([len(self.bytes_a[i]) for i in range(len(self.bytes_a))])
        self.size_b = np.array([*map(len, self.bytes_b)])
        decimals = [b"%d," % i for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.number_text, self.number_at = np.frombuffer(b"".join(decimals), np.uint8), _sums(np.array([*map(len, decimals)]))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.groups: list[bytes] = []
        self.pairs: dict[int, int] = {}
        #: tokens of A, tokens of B, groups and links of each part, and whether its tokens give its bytes
        self.counts, self.exact = np.zeros((0, 4), np.int32), np.zeros(0, bool)
        self.links, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, runs: list[list[bytes]]) -> tuple[list[tuple[bytes, list[int], list[int]]], list[bytes]]:
        """Parts with their tokens, for runs of parts that are encoded as one text each, and the parts that a vocabulary changes."""
        texts = [b"".join(run).decode("utf-8", "replace") for run in runs]
        in_a = [found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        in_b = self.b.encode([text[1:] for text in texts], num_threads=1)
        good, changed = [], []
        for run, a, b in zip(runs, in_a, in_b):
            if b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == b"".join(run):
                good.append((run, a, b))
            elif len(run) == 1:
                changed += run
            else:
                more, others = self._encode([[part] for part in run])
                good, changed = good + more, changed + others
        return good, changed

    def _learn(self, numbers: dict[bytes, int]) -> None:
        """Align new parts, given with their hashes. Parts that end in white space are encoded alone, as it would join the next one's."""
        joinable = [part for part in numbers if not part.decode("utf-8", "replace")[-1].isspace()]
        alone = [[part] for part in numbers.keys() - set(joinable)]
        good, changed = self._encode([joinable[i : i + 256] for i in range(0, len(joinable), 256)] + alone)
        parts = [part for run, _, _ in good for part in run]
        a, b = (np.fromiter((i for found in good for i in found[side]), np.int64) for side in (1, 2))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        up_to_a, up_to_b = _sums(np.bincount(np.searchsorted(ends, end_a), minlength=len(ends))), _sums(np.bincount(np.searchsorted(ends, end_b), minlength=len(ends)))
        n_a, n_b = np.diff(up_to_a), np.diff(up_to_b)
        last = np.concatenate([[0], np.searchsorted(ends, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))), "right")])
        links = _sums(n_a * n_b)
        counts = np.stack([np.diff(total[last]) for total in (up_to_a, up_to_b, np.arange(len(ends) + 1), links)], 1)

        inner = np.arange(links[-1]) - np.repeat(links[:-1], n_a * n_b)
        width = np.repeat(n_b, n_a * n_b)
        codes = a[np.repeat(up_to_a[:-1], n_a * n_b) + inner // np.maximum(width, 1)] << 32 | b[np.repeat(up_to_b[:-1], n_a * n_b) + inner % np.maximum(width, 1)]
        distinct, which = np.unique(codes, return_inverse=True)
        pairs = self.pairs
        places = np.fromiter((pairs.setdefault(code, len(pairs)) for code in distinct.tolist()), np.int32, len(distinct))

        # the groups as text: the tokens of A and of B by turns, each with the mark that follows it
        ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(up_to_b[:-1], n_a)], ids[np.arange(len(b)) + np.repeat(up_to_a[1:], n_b)] = a, b
        marks[up_to_a[1:] + up_to_b[:-1] - 1], marks[up_to_a[1:] + up_to_b[1:] - 1] = ord("|"), ord(";")
        size = np.diff(self.number_at)[ids]
        text, text_end = self.number_text[_expand(self.number_at[ids], size)], _sums(size)
        text[text_end[1:] - 1] = marks
        cuts, data = text_end[(up_to_a + up_to_b)[last]].tolist(), text.tobytes()

        self.known.update((numbers[part], len(self.groups) + i) for i, part in enumerate(parts + changed))
        self.groups += [data[i : j - 1] for i, j in zip(cuts, cuts[1:])] + [b""] * len(changed)
        self.counts = np.concatenate([self.counts, counts.astype(np.int32), np.zeros((len(changed), 4), np.int32)])
        self.exact = np.concatenate([self.exact, np.arange(len(parts) + len(changed)) < len(parts)])
        self.links = np.concatenate([self.links, places[which]])
        self.first = _sums(self.counts[:, 3])

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each part of the texts, each with a space put before it, and the first part of each text. Empty texts have none."""
        raw, at = text_bytes(texts)
        full = np.flatnonzero(np.diff(at))
        more = np.zeros(len(at), np.int64)
        more[full + 1] = 1
        raw, at = np.insert(raw, at[full], 32), at + np.cumsum(more)
        before = np.concatenate([[0, 0], raw])
        last = before[1 : len(raw) + 1]
        solid = (last > 32) & ~(_WIDE_SPACE[last] & (before[: len(raw)] != 0xC3))
        begins = (raw == 32) & solid
        # a space that ends a text stays with the word before it: B reads a lone space as an empty text
        begins[at[full + 1] - 1] = False
        begins[at[full]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(raw))
        hashes, where, which = np.unique(word_hashes(raw, starts, ends, lower=False), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            data = raw.tobytes()
            self._learn({data[starts[where[i]] : ends[where[i]]]: keys[i] for i in new})
        places = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        return places[which], np.searchsorted(starts, at)


@cache
def pair_aligner(path_a: str, path_b: str) -> PairAligner:
    """The aligner of this worker process; parts of texts stay known from task to task."""
    return PairAligner(path_a, path_b)


def _align_blocks(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = pair_aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in slices([whole], "text", BLOCK_BYTES)):
            parts, first = aligner.parts(batch.column("text"))
            n, copies = batch.num_rows, batch.column("copies").to_numpy()
            exact = np.diff(_sums(~aligner.exact[parts])[first]) == 0
            counts = np.stack([np.diff(_sums(own)[first]) for own in aligner.counts[parts].T.astype(np.int64)]) * exact
            numbers, groups = parts.tolist(), aligner.groups
            digests = [hashlib.sha256(b";".join([groups[i] for i in numbers[a:b]])).hexdigest() if b > a and ok else ""
                       for a, b, ok in zip(first[:-1].tolist(), first[1:].tolist(), exact.tolist())]
            # equal parts of a text first, then equal pairs of those
            owner = np.repeat(np.arange(n), np.diff(first))
            kept = exact[owner]
            own, times = np.unique(owner[kept] * len(groups) + parts[kept], return_counts=True)
            text, part = np.divmod(own, len(groups))
            size = aligner.counts[part, 3].astype(np.int64)
            width = max(len(aligner.pairs), 1)
            links = np.repeat(text, size) * width + aligner.links[_expand(aligner.first[part], size)]
            order = np.argsort(links, kind="stable")
            links, times = links[order], np.repeat(times, size)[order]
            heads = np.flatnonzero(np.diff(links, prepend=-1))
            times = np.add.reduceat(times, heads) if len(heads) else times
            text, pair = np.divmod(links[heads], width)
            pairs, place = np.unique(pair, return_inverse=True)
            documents = np.bincount(place, copies[text], len(pairs)).astype(np.int64)
            codes = np.fromiter(aligner.pairs, np.int64, len(aligner.pairs))[pairs]
            ends = np.searchsorted(text, np.arange(n + 1))
            packed = np.stack([place, times], 1).astype("<u4")
            rows = [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            none = lambda size, kind: pa.nulls(size, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), batch.column("key"), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array(rows, pa.binary()),
                 none(n, pa.int64()), none(n, pa.int32()), none(n, pa.int64())], ALIGNED_NAMES)
            m = len(pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(m, block)), none(m, pa.binary()), *[none(m, pa.int64())] * 4, none(m, pa.string()), none(m, pa.binary()),
                 pa.array(codes), pa.array(np.arange(m, dtype=np.int32)), pa.array(documents)], ALIGNED_NAMES)
            block += 1
    return run


ALIGNED_NAMES = [column.split()[0] for column in ALIGNED.split(", ")]


def _measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The links of one block's texts, weighed with the counts of its pairs."""
    total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    place = counts.column("place").to_numpy()
    total[place], best[place] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
    rows = texts.column("links").to_pylist()
    links = np.frombuffer(b"".join(rows), "<u4").reshape(-1, 2).astype(np.int64)
    ends = _sums(np.fromiter((len(row) // 8 for row in rows), np.int64, len(rows)))
    sums = [np.diff(_sums(links[:, 1] * own[links[:, 0]])[ends]) for own in (best, total)]
    return pa.table([texts.column("key"), *map(pa.array, sums)], ["key", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, path_a: str, path_b: str, text_column: str = "text") -> DataFrame:
    """Every row and column of ``docs`` but the text, with the measures of its alignment.

    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair counts highest among the pairs of its A token, ties
    included), ``count_sum`` (of the counts of all links) and ``groups_sha256``, a digest of the groups' ids.

    ``path_a`` is a byte-level tokenizers file, which reads a space and the text; ``path_b`` a sentencepiece file, which adds that
    space. A null or empty text, and one that either vocabulary changes, has zeros and an empty digest. Repeated rows and rows
    without id count and stay. Columns named like a measure are replaced. No rows, no measures.
    """
    kept = [c for c in docs.columns if c not in (text_column, *MEASURES, "groups_sha256")]
    digest = lambda text: F.unhex(F.sha2(text, 256))
    texts = docs.select(F.col(text_column).alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = stored(texts.select("text", "copies", digest(F.col("text")).alias("key")).mapInArrow(_align_blocks(path_a, path_b), ALIGNED), "aligned")
    pairs = aligned.where("pair is not null").select("block", "pair", "place", "documents")
    token = F.shiftright("pair", 32)
    totals = stored(pairs.groupBy("pair").agg(F.sum("documents").alias("total")), "pair_totals")
    highest = totals.groupBy(token.alias("a")).agg(F.max("total").alias("most"))
    totals = stored(totals.withColumn("a", token).join(highest, "a").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best")), "pair_ranks")
    asked = pairs.join(totals, "pair").select(F.col("block").alias("asker"), "place", "total", "best")
    sums = (aligned.where("key is not null").select("block", "key", "links").groupBy("block")
            .cogroup(asked.groupBy("asker")).applyInArrow(_measure, "key binary, n_best long, count_sum long"))
    measures = stored(aligned.where("key is not null").drop("block", "links", "pair", "place", "documents").join(sums, "key"), "alignment")
    names = {c: f"_{i}" for i, c in enumerate(kept)}
    return (docs.select(*[F.col(c).alias(name) for c, name in names.items()], digest(F.col(text_column)).alias("key"))
            .join(measures, "key", "left")
            .select(*[F.col(name).alias(c) for c, name in names.items()], *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document between ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.

    Both lie in the folder ``tokenizers``, by default the one that the environment variable TOKENIZER_DIR names."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_corpus(spark, folder, "documents").select("doc_id", "text"),
                        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
