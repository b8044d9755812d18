"""Words and word shingles of many texts at once, as flat numpy arrays.

A word is a longest run of characters other than the space and the control characters 9 to 13. All of
these are single bytes in UTF-8, so texts are cut and hashed as bytes without decoding them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array, and the start of each text with the end of
    the last. A null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each text (one more at the end)."""
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    # a word that runs over the border of two texts is two words
    cuts = np.unique(at[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, A-Z taken as a-z if `lower`. Words may hold any bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = (_BYTE[_LOWER] if lower else _BYTE)[raw]
    # position inside the word gives each byte its own factor, so the sum over a word is a polynomial hash
    length = ends - starts
    first = np.zeros(len(raw), np.int64)
    first[starts[1:]] = starts[1:] - starts[:-1]
    place = np.arange(len(raw)) - starts[0] - np.cumsum(first)
    values *= _powers(int(length.max()) + 1)[np.clip(place, 0, int(length.max()))]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return mix(total[ends] - total[starts] + length.astype(np.uint64) * _STEP)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, np.uint64(0xD1342543DE82EF95))
    out[0] = 1
    return np.cumprod(out)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each window of `size` words inside a text, and the window count of each text. A text with
    fewer words, but at least one, has one window: all its words."""
    n = np.diff(first)
    if not len(words):
        return np.zeros(0, np.uint64), n
    h = np.zeros(len(words), np.uint64)
    factor = _powers(size + 1)
    for j in range(size):
        h[: len(words) - j] += words[j:] * factor[j] if j else words
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = words[first[i] : first[i + 1]]
        h[first[i]] = (own * factor[: len(own)]).sum() ^ _STEP
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return mix(h[np.repeat(first[:-1], count) + inner]), count


def line_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line (texts are split at each \\n, which belongs to no line), and the index of
    the text of each line. An empty text has one empty line."""
    breaks = np.flatnonzero(raw == 10)
    counts = np.diff(np.searchsorted(breaks, at)) + 1
    last = np.cumsum(counts) - 1
    starts, ends = np.empty(counts.sum(), np.int64), np.empty(counts.sum(), np.int64)
    inner = np.ones(len(starts), bool)
    inner[last - counts + 1] = False
    starts[~inner], starts[inner] = at[:-1], breaks + 1
    inner[:] = True
    inner[last] = False
    ends[~inner], ends[inner] = at[1:], breaks
    return starts, ends, np.repeat(np.arange(len(counts)), counts)


def counter(flags: np.ndarray):
    """A function that counts the true flags in spans from starts to ends."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return lambda starts, ends: total[ends] - total[starts]
