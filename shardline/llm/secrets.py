"""Secrets in documents: named patterns, and strings that look random for their encoding.

Long runs of key characters are tested for randomness in the encoding that their characters suggest: a chi-squared test of
equal symbol counts, a runs test around the middle of the alphabet, and a test of correlation between neighbours. A random key
passes all three. Words, counters and paths fail at least one, and the longer they are the more clearly. Among all runs of a
length class in the corpus, the failures are picked by the Benjamini-Hochberg rule, so that at most the share ``lost`` of what is
dismissed are real keys. What is left and long enough for the tests to tell is reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.llm.tables import read_corpus, slices, stored
from shardline.llm.words import text_bytes

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "random")

#: Encodings from narrow to wide: name and symbols in order of their value.
ENCODINGS = {
    "hex": b"0123456789abcdef", "HEX": b"0123456789ABCDEF", "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": b"0123456789abcdefghijklmnopqrstuvwxyz", "BASE36": b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Shortest run that is tested, and levels of p that are told apart (powers of 10 ** 0.1).
SHORTEST, LEVELS = 20, 160
_PARTS = [re.compile(rb"[A-Za-z0-9%s]{%d,}" % (more, SHORTEST)) for more in (rb"+/", rb"_-")]

_FOUND = "struct<kind:int,start:long,end:long,level:int>"


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_HEX, _KEY = _table(b"0123456789abcdef"), _table(ENCODINGS["base64"] + b"-_")


def _runs(inside: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of true values inside one text, of ``least`` or more."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[at] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    keep = ends - starts >= least
    starts, ends = starts[keep], ends[keep]
    keep = inside[starts]
    return starts[keep], ends[keep]


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(run: bytes) -> float | None:
    """Combined p-value of the three tests, if the run's characters suggest an encoding of keys; else None."""
    if run.isdigit():
        return None
    symbols = next((s for s in ENCODINGS.values() if not run.translate(None, s)), None)
    if symbols is None:
        return None
    place = np.zeros(256, int)
    place[list(symbols)] = np.arange(len(symbols))
    x, n, k = place[list(run)], len(run), len(symbols)
    square = float(((np.bincount(x, minlength=k) - n / k) ** 2).sum() * k / n)
    uniform = _tail((square - (k - 1)) / math.sqrt(2 * (k - 1) * (1 - 1 / n)))
    high = x >= k / 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return 0.0
    mean, changes = 1 + 2 * a * b / n, 1 + int((high[1:] != high[:-1]).sum())
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    alternation = 2 * _tail(abs(changes - mean) / spread)
    centred = x - x.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))
    neighbours = 2 * _tail(abs(correlation + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, alternation, neighbours))


def tested_parts(run: bytes) -> list[tuple[int, int, float]]:
    """Start, end and p-value of the run, or of its parts if it fits no single encoding.

    Such a run, a path for example, is cut at the characters foreign to either base64 alphabet. Of parts that overlap, the more
    random one counts."""
    if (p := randomness(run)) is not None:
        return [(0, len(run), p)]
    spans = {m.span() for part in _PARTS for m in part.finditer(run)}
    tested = [(s, e, p) for s, e in spans if (p := randomness(run[s:e])) is not None]
    out = []
    for s, e, p in sorted(tested, key=lambda x: (-x[2], x[1] - x[0], x[0])):
        if all(e <= a or b <= s for a, b, _ in out):
            out.append((s, e, p))
    return out


def _level(p: float) -> int:
    return LEVELS if p <= 10 ** (-LEVELS / 10) else min(LEVELS, int(-10 * math.log10(p)))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        raw, at = text_bytes(batch.column("text"))
        data, found = raw.tobytes(), []
        for i in range(len(at) - 1):
            found += [(i, 0, *m.span(), 0) for m in _ASSIGN.finditer(data, at[i], at[i + 1]) if len(m[2]) >= 12]
            if data.find(b"AKIA", at[i], at[i + 1]) >= 0:
                found += [(i, 1, *m.span(), 0) for m in _ACCESS.finditer(data, at[i], at[i + 1]) if len(m[0]) >= 18]
        named = sorted((s, e) for _, _, s, e, _ in found)
        hexes = list(zip(*(x.tolist() for x in _runs(_HEX[raw], at, 16)))) if len(raw) else []
        keys = list(zip(*(x.tolist() for x in _runs(_KEY[raw], at, SHORTEST)))) if len(raw) else []
        text_of = lambda s: int(np.searchsorted(at, s, "right")) - 1
        found += [(text_of(s), 2, s, e, 0) for s, e in hexes]
        taken = np.array(sorted(named + hexes), np.int64).reshape(-1, 2)
        reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
        for s, e in keys:
            before = int(np.searchsorted(taken[:, 0], e)) - 1
            if before < 0 or reach[before] <= s:
                found += [(text_of(s), 3, s + a, s + b, _level(p)) for a, b, p in tested_parts(data[s:e])]
        found.sort(key=lambda f: (f[0], f[2], f[1]))
        owner, kind, start, end, level = (np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5
        points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        spans = pa.StructArray.from_arrays(
            [pa.array(kind.astype(np.int32)), pa.array(points[start] - points[at[owner]]), pa.array(points[end] - points[at[owner]]),
             pa.array(level.astype(np.int32))], ["kind", "start", "end", "level"])
        bounds = np.searchsorted(owner, np.arange(len(at))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(bounds), spans)], ["id", "found"])


def dismissed_levels(counts: list[tuple[int, int, int]], lost: float) -> dict[int, int]:
    """For each length class the lowest level (-10 log10 p) that is dismissed, by the Benjamini-Hochberg rule over the
    numbers of runs (class, level, count)."""
    out = {}
    for size in {c for c, _, _ in counts}:
        own = sorted(((level, n) for c, level, n in counts if c == size), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for level, n in own:
            so_far += n
            if 10 ** (-level / 10) <= lost * so_far / total:
                out[size] = level
    return out


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lost: float = 0.01) -> DataFrame:
    """One row for each document: the id column and ``spans``, an array of (kind, start, end) in code points.

    Kinds: ``assign``, a value of 12 characters or more given to a name such as password or token; ``access``, an AKIA key of 18 or
    more; ``hex``, 16 or more lower-case hex digits; ``random``, a run outside these that passes the tests above. Each named kind is
    matched on its own, leftmost first, so different kinds can overlap. A null text has no spans. Repeated rows and rows without
    id give rows of their own. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = stored(docs.mapInArrow(_find, docs.select("id", F.lit(None).cast(f"array<{_FOUND}>").alias("found")).schema), "secret_spans")
    size = lambda x: F.floor(F.log2((x["end"] - x["start"]).cast("double"))).cast("int")
    runs = found.select(F.explode(F.filter("found", lambda x: x["kind"] == 3)).alias("x"))
    # at most one row for each length class and level
    counts = runs.groupBy(size(F.col("x")).alias("size"), F.col("x.level").alias("level")).count().collect()
    from_level = dismissed_levels([tuple(r) for r in counts], lost)
    limits = F.create_map(*[F.lit(v) for pair in from_level.items() for v in pair]) if from_level else None
    stays = lambda x: (x["kind"] != 3) | (x["level"] < F.coalesce(F.element_at(limits, size(x)), F.lit(LEVELS + 1)))
    if limits is None:
        stays = lambda x: F.lit(True)
    names = F.array(*map(F.lit, KINDS))
    return found.select(F.col("id").alias(id_column), F.transform(F.filter("found", stays), lambda x: F.struct(
        F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers by kind, a digest of the named kinds' spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"), number("random"),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
