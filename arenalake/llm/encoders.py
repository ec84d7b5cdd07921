"""Token ids of many texts, encoding each distinct word once.

Byte-pair encoders with a split pattern never merge across the borders between
words, so a text's ids are those of its words in a row. ``WordEncoder`` cuts
texts only where every such pattern cuts, sends words that it hasn't met to
the tokenizers library and looks up the rest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from arenalake.llm.textbytes import LETTER, SPACE, hashes, spread

# Kinds of bytes: 0 part of a character beyond ASCII, 1 space, 2 letter, 3 digit or mark, 4 apostrophe.
KIND = np.full(256, 3, np.uint8)
KIND[SPACE] = 1
KIND[LETTER] = 2
KIND[ord("'")] = 4
KIND[128:] = 0
# CUTS[kind before, kind here]: a word begins here. An apostrophe stays with the letters after it ('s, 'll).
CUTS = np.zeros((5, 5), bool)
CUTS[[0, 2, 3, 4], 1] = True
CUTS[2, [3, 4]] = True
CUTS[3, 2] = True
# The byte before the last one in every space beyond ASCII; a run of spaces must stay whole.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of all texts begin; together they cover every byte."""
    kind = KIND[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = CUTS.reshape(-1)[kind[:-1] * 5 + kind[1:]]
    cut[2:] &= ~((kind[1:-1] == 0) & (kind[2:] == 1) & WIDE_SPACE[data[:-2]])
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


class WordCache:
    """Looks up the ids of words; learns up to ``limit`` words, then starts afresh."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words begin. Each text's words together cover its bytes."""
        return word_starts(data, bounds)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        raise NotImplementedError

    def places(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """For each word its place in ``first`` and ``count``."""
        ends = np.append(begins[1:], len(data))[: len(begins)]
        code, keys = pd.factorize(hashes(data, begins, ends))
        if len(self.place) + len(keys) > self.limit:
            self.forget()
        at = np.fromiter((self.place.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        if len(new := np.flatnonzero(at < 0)):
            some = np.zeros(len(keys), np.int64)
            some[code] = np.arange(len(code))  # any place of each word
            some, raw = some[new], data.tobytes()
            ids, count = self.encode_words([raw[a:b].decode() for a, b in zip(begins[some].tolist(), ends[some].tolist(), strict=True)])
            at[new] = np.arange(len(self.first), len(self.first) + len(new))
            self.place.update(zip(keys[new].tolist(), at[new].tolist(), strict=True))
            self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))
            self.count = np.concatenate((self.count, count))
            self.ids = np.concatenate((self.ids, ids))
        return at[code]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each text begin (one more entry: the end)."""
        begins = self.starts(data, bounds)
        at = self.places(data, begins)
        count = self.count[at]
        return self.ids[spread(self.first[at], count)], np.append(0, np.cumsum(count))[np.searchsorted(begins, bounds)]


class WordEncoder(WordCache):
    """Encodes texts as the tokenizers library does with the file at ``path``."""

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__(limit)
        self.library = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        if any(s[:2] in raw for s in self.special):  # such strings span words
            texts = [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            each = [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate([*each, np.zeros(0, np.uint32)]), np.cumsum([0, *map(len, each)])
        return super().encode(data, bounds)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker, so later tasks find the words of earlier ones."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's last."""
    moved = bounds + np.arange(len(bounds))
    out = np.full(moved[-1], end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[moved[1:] - 1] = False
    out[keep] = ids
    return out, moved
