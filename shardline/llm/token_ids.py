"""Token ids of many texts by a tokenizers file, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa

from shardline.llm.words import text_bytes, word_hashes, word_spans

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
#: Words of Latin letters alone, which normalisation leaves as they are but for their case.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
_PROBES = ("the", "Und", "reading", "Èqueelle", "straße", "ción", "q", "Ñ", "internationalisation")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for themselves, the others
    for the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts word by word, for tokenizers whose tokens never reach over white space.

    That holds when white space separates words and is dropped, as in vocabularies with word ends. A comma or full stop
    beside an ASCII letter is cut off too, since letters and punctuation are separate words there.

    Encoded words are remembered in a table of ``slots`` by the 64-bit hash of the word; a newer word takes the slot of
    an older one. What is forgotten is encoded again, so the table's size only affects speed.
    """

    def __init__(self, path: str, slots: int = 1 << 21):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.direct = True
        self.direct = self._encode([w.encode() for w in _PROBES]) == self._slow(list(_PROBES))
        self.slots = slots
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(self.slots, np.uint64), np.zeros(self.slots, np.int64)
        self.ids, self.at = np.zeros(self.slots * 4, np.uint32), np.zeros(self.slots + 1, np.int64)
        self.words = 0

    def _slow(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word. Plain words go straight to the vocabulary's merges, if that gave equal ids for the probes."""
        texts = [w.decode("utf-8", "replace") for w in words]
        out: list = [None] * len(texts)
        if self.direct:
            merge, letters = self.tokenizer.model.tokenize, self.letters
            for i, text in enumerate(texts):
                if text.isascii() and text.isalpha():
                    out[i] = [t.id for t in merge(text.lower())]
                elif _PLAIN.fullmatch(text):
                    out[i] = [t.id for t in merge("".join(map(letters.__getitem__, text.lower().encode())))]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, self._slow([texts[i] for i in rest])):
            out[i] = ids
        return out

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Encode and remember new words; returns their places."""
        found = self._encode(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        size = int(counts.sum())
        used = int(self.at[self.words])
        if self.words + len(found) + 1 > len(self.at):
            self.at = np.concatenate([self.at, np.zeros(max(len(self.at), len(found)), np.int64)])
        if used + size > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), size), np.uint32)])
        self.ids[used : used + size] = np.fromiter((i for ids in found for i in ids), np.uint32, size)
        self.at[self.words + 1 : self.words + 1 + len(found)] = used + np.cumsum(counts)
        places = self.words + np.arange(len(found))
        self.words += len(found)
        slot = (hashes >> np.uint64(20)) % np.uint64(self.slots)
        self.keys[slot], self.place[slot] = hashes, places
        return places

    def encode(self, texts: pa.Array, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and their number per text; ``last`` is added at the end of each text."""
        if self.words > self.slots:
            self._forget()
        raw, at = text_bytes(texts)
        starts, ends, _ = word_spans(raw, at)
        stop, letter = _STOP[raw], _LETTER[raw]
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = stop[1:] & letter[:-1] | letter[1:] & stop[:-1]
        cut[at] = False
        begins, finishes = cut.copy(), cut
        begins[starts], finishes[ends] = True, True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
        first = np.searchsorted(starts, at)
        hashes = word_hashes(raw, starts, ends, lower=False)
        slot = (hashes >> np.uint64(20)) % np.uint64(self.slots)
        place = self.place[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            fresh, where, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            data = raw.tobytes()
            where = new[where]
            words = [data[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())]
            place[new] = self._learn(fresh, words)[which]
        begin, count = self.at[place], self.at[place + 1] - self.at[place]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        per_text = total[first[1:]] - total[first[:-1]]
        if last is not None:
            ids = np.insert(ids, np.cumsum(per_text), last)
            per_text = per_text + 1
        return ids, per_text


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizers file; words stay known from task to task."""
    return WordEncoder(path)
