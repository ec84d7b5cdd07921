"""Count byte-pair tokens with transducers compiled from the tokenizer file.

Two machines run one after the other. The splitter reads kinds of characters
and marks where words begin. It runs over all texts of a slice at once: each
chunk of ``CHUNK`` characters becomes a map from the state before it to the
state after it, a prefix scan composes the maps, and then every chunk knows the
state it starts in.

The merger reads the bytes of a word; each transition carries by how much the
count of tokens changes. It rests on a property of byte-pair encoding: a
sequence is the encoding of its text exactly if each two neighbours alone
would be encoded as themselves. So every prefix of a word has one possible last
token, and a state needs only the unfinished tokens and what stands before
them. Transitions are compiled when a word first needs them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from arenalake.llm.encoders import WordCache
from arenalake.llm.textbytes import slices, text_bytes

CHUNK = 64
BLANK, SPACE, LETTER, NUMBER, MARK, QUOTE, ONE, R, V, L, E, END = range(12)  # kinds of characters; ONE: s, t, m, d
START, AFTER_BLANK, AFTER_SPACE, WORD, DIGITS, MARKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, SHORT = range(11)
HERE, BACK = 1, 2  # a word begins at this character, at the one before
#: White space beyond the categories Zs, Zl and Zp.
CONTROL_SPACES = [9, 10, 11, 12, 13, 0x85]


def character_kinds(library: Tokenizer) -> np.ndarray:
    """The kind of every code point. Letters and digits are what the library takes for them."""
    categories = [unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)]
    kinds = np.full(len(categories), MARK, np.uint8)
    for category, beside, kind in (("L", "a", LETTER), ("N", "1", NUMBER)):
        # Code points that Python's tables leave free may be assigned in the library's; none lie beyond plane 3.
        some = [c for c, of in enumerate(categories) if of[0] == category or of == "Cn" and c < 0x40000]
        for part in (some[i : i + 20_000] for i in range(0, len(some), 20_000)):
            cuts = {a for _, (a, _) in library.pre_tokenizer.pre_tokenize_str(beside + beside.join(map(chr, part)))}
            kinds[[c for i, c in enumerate(part) if 2 * i + 1 not in cuts]] = kind
    kinds[[c for c, of in enumerate(categories) if of[0] == "Z"] + CONTROL_SPACES] = SPACE
    kinds[[ord(c) for c in "stmd"]] = ONE
    for char, kind in {" ": BLANK, "'": QUOTE, "r": R, "v": V, "l": L, "e": E}.items():
        kinds[ord(char)] = kind
    return kinds


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks of ``state * 12 + kind``, for the split pattern of byte-level encoders.

    Words are letters, digits or marks with one blank before them, the endings
    's 't 'm 'd 're 've 'll where no mark or blank comes first, and white space.
    """
    after, marks = np.zeros((11, 12), np.uint8), np.zeros((11, 12), np.uint8)
    fresh = {NUMBER: DIGITS, MARK: MARKS, QUOTE: QUOTED} | dict.fromkeys((LETTER, ONE, R, V, L, E), WORD)
    half = {QUOTED_R: E, QUOTED_V: E, QUOTED_L: L}
    for state in range(11):
        spaces = state in (AFTER_BLANK, AFTER_SPACE)
        for kind in range(12):
            back = BACK if state in half else 0  # what looked like an ending is a quote and a word
            if kind == END:
                to = START, back
            elif kind in (BLANK, SPACE):
                to = (AFTER_BLANK if kind == BLANK else AFTER_SPACE), (0 if spaces else HERE | back)
            elif state == AFTER_BLANK:
                to = (MARKS if kind == QUOTE else fresh[kind]), BACK
            elif state == AFTER_SPACE:
                to = fresh[kind], HERE | BACK
            elif half.get(state) == kind:
                to = SHORT, 0
            elif state in half and fresh[kind] == WORD:
                to = WORD, BACK
            elif state == QUOTED and kind in (ONE, R, V, L):
                to = {ONE: SHORT, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
            elif (state, fresh[kind]) in ((WORD, WORD), (DIGITS, DIGITS)) or state in (MARKS, QUOTED) and kind in (MARK, QUOTE):
                to = (MARKS if kind in (MARK, QUOTE) else fresh[kind]), 0
            else:
                to = fresh[kind], HERE | back
            after[state, kind], marks[state, kind] = to
    return after.reshape(-1), marks.reshape(-1)


AFTER, MARKED = splitter()


def word_marks(kinds: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character of a stream in which END follows every text."""
    n = -(-len(kinds) // CHUNK)
    table = np.full(n * CHUNK, END, np.intp)
    table[: len(kinds)] = kinds
    table = table.reshape(n, CHUNK).T.copy()
    maps = np.tile(np.arange(11, dtype=np.uint8), (n, 1))
    for row in table:
        maps = AFTER[maps * np.intp(12) + row[:, None]]
    step = 1
    while step < n:  # maps[i] becomes the map of chunks 0 .. i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.append(START, maps[:-1, START]).astype(np.intp)
    marks = np.empty((CHUNK, n), np.uint8)
    for i, row in enumerate(table):
        at = state * 12 + row
        marks[i] = MARKED[at]
        state = AFTER[at].astype(np.intp)
    marks = marks.T.reshape(-1)
    begins = marks & HERE > 0
    begins[:-1] |= marks[1:] & BACK > 0
    return begins[: len(kinds)]


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Merger:
    """The transducer for the merges of one byte-pair vocabulary."""

    def __init__(self, library: Tokenizer):
        self.model, letters = library.model, byte_letters()
        self.letters, code = letters, {c: b for b, c in enumerate(letters)}
        self.child: dict[int, int] = {}
        self.token, self.inner = [-1], [False]
        self.text: dict[int, str] = {}
        for text, i in library.get_vocab(with_added_tokens=False).items():
            if not all(c in code for c in text) or [t.id for t in self.model.tokenize(text)] != [i]:
                continue  # no text is ever encoded as this token
            self.text[i], node = text, 0
            for c in text:
                self.inner[node] = True
                key = node << 8 | code[c]
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                    self.inner.append(False)
                node = self.child[key]
            self.token[node] = i
        self.fits: dict[tuple[int, int], bool] = {}
        # A state: for each unfinished token its node, the token before it and how many tokens end there, against now.
        self.states: list[tuple] = [((0, -1, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def neighbours(self, a: int, b: int) -> bool:
        if a < 0:
            return True
        if (known := self.fits.get((a, b))) is None:
            known = self.fits[a, b] = [t.id for t in self.model.tokenize(self.text[a] + self.text[b])] == [a, b]
        return known

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        open_, last, change = [], -1, 0
        for node, before, count in self.states[state]:
            if (to := self.child.get(node << 8 | byte)) is None:
                continue
            if last < 0 and self.token[to] >= 0 and self.neighbours(before, self.token[to]):
                last, change = self.token[to], count + 1
            if self.inner[to]:
                open_.append((to, before, count))
        key = (*((n, b, c - change) for n, b, c in open_), (0, last, 0))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
        move = self.moves[state << 8 | byte] = self.number[key], change
        return move

    def count(self, word: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in word:
            state, change = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total


class TokenCounter(WordCache):
    """Counts the tokens of texts; forgets its compiled transitions together with its words."""

    def __init__(self, path: str, limit: int = 1_000_000):
        self.library = Tokenizer.from_file(path)
        self.kinds = character_kinds(self.library)
        super().__init__(limit)
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]

    def forget(self) -> None:
        super().forget()
        self.merger = Merger(self.library)

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.kinds[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        ends = np.searchsorted(characters, bounds[1:])
        begins = word_marks(np.insert(kinds, ends, END))
        return characters[np.delete(begins, ends + np.arange(len(ends)))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(0, np.uint32), np.array([self.merger.count(w.encode()) for w in words], np.int64)

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        begins = self.starts(data, bounds)
        at = self.places(data, begins)
        out = np.diff(np.append(0, np.cumsum(self.count[at]))[np.searchsorted(begins, bounds)])
        if any(s in raw for s in self.special):  # one token each, which also ends the words beside it
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                if any(s in raw[a:b] for s in self.special):
                    out[i] = len(self.library.encode(raw[a:b].decode(), add_special_tokens=False).ids)
        return out


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) of each ``text`` in ``docs``.

    ``tokenizer`` is a byte-level file of the tokenizers library without a
    normaliser; its special strings count as one token. Null counts as empty: no
    tokens. Each row stands alone; an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            n = token_counter(tokenizer).counts(data, bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
