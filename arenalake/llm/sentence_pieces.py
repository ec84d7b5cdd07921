"""Encode and decode texts as the sentencepiece library does with a byte-pair model.

Distinct words, marked by the sign for a blank, are sorted, which lists the
leaves of their trie depth first. The forward table of a word holds for every
prefix the last piece of its best path; words that begin alike share those rows,
so each node of the trie is scored once.

The model merges pieces instead of scoring whole paths. A path through the
lattice then scores 0 if the model keeps each two neighbouring pieces apart and
minus infinity otherwise, and exactly one path to each prefix scores 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from arenalake.llm.encoders import WordCache
from arenalake.llm.textbytes import slices, spread, text_bytes

MARK = "▁"
#: Words, and pairs of pieces, that a worker remembers; beyond that it begins anew.
WORDS, PAIRS = 200_000, 400_000
SLICE = 1 << 20


class PieceCoder(WordCache):
    """Encodes and decodes with the model file at ``path``: a byte-pair model with byte fallback that keeps texts as they are."""

    def __init__(self, path: str, limit: int = WORDS):
        super().__init__(limit)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.piece = {model.id_to_piece(i): i for i in plain}
        self.text = {i: p for p, i in self.piece.items()}
        self.score = {p: model.get_score(i) for p, i in self.piece.items()}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.piece))
        # No piece holds such two characters side by side, so no merge crosses them.
        held = np.zeros((256, 256), bool)
        for p in self.piece:
            p = p.replace(MARK, " ")
            for a, b in zip(p, p[1:], strict=False):
                if a < "\x80" and b < "\x80":
                    held[ord(a), ord(b)] = True
        held[128:], held[:, 128:] = True, True
        if not any(MARK in p[1:] and p.strip(MARK) for p in self.piece):
            held[128:, ord(" ")] = False  # blanks only lead a piece
        self.cuts = ~held.reshape(-1)
        raw = [b""] * n
        for i, p in self.text.items():
            raw[i] = p.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte):
            raw[i] = bytes([b])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_length = np.array([len(r) for r in raw])
        self.raw_first = np.cumsum(self.raw_length) - self.raw_length

    def forget(self) -> None:
        super().forget()
        self.apart: dict[tuple[int, int], bool] = {}
        self.grown: dict[int, tuple[list, list] | None] = {}

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        cut[1:] = self.cuts[data[:-1].astype(np.intp) * 256 + data[1:]]
        # A written mark is a blank too; the run that it stands in stays whole.
        cut[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(cut)

    def edges(self, i: int) -> tuple[list, list] | None:
        """How the first and the last part of a piece grow as the model merges its characters, each with the score of
        the merge that ends it. None if the model writes the piece's text otherwise."""
        if i in self.grown:
            return self.grown[i]
        self.grown[i], parts, first, last = None, list(self.text[i]), [], []
        while len(parts) > 1:
            # The best-scored neighbours merge, the first of equals.
            best = max(((self.score[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score), default=None)
            if best is None:
                return None
            k = -best[1]
            if k == 0:
                first.append((parts[0], best[0]))
            if k == len(parts) - 2:
                last.append((parts[-1], best[0]))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        end = (parts[0], float("-inf"))
        self.grown[i] = [*first, end], [*last, end]
        return self.grown[i]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether the path score of ``b`` after ``a`` is 0. -1: nothing, or a character that no piece holds."""
        if (known := self.apart.get((a, b))) is None:
            if len(self.apart) >= PAIRS:
                self.apart.clear()
            known = self.apart[a, b] = self._apart(a, b)
        return known

    def _apart(self, a: int, b: int) -> bool:
        if (right := self.edges(b)) is None:
            return False
        if a < 0:
            return True
        left, right, i, j = self.edges(a)[1], right[0], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            across = self.score.get(x + y, float("-inf"))
            if across > x_ends and across >= y_ends:
                return False
            if x_ends == y_ends == float("-inf"):
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = [w.replace(" ", MARK) for w in words]
        order, found = sorted(range(len(words)), key=marked.__getitem__), [[]] * len(words)
        before, last, length = "", [-1], [0]  # the forward table: last piece of each prefix, and its characters
        piece, stay_apart = self.piece, self.stay_apart
        for w in order:
            word = marked[w]
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :], length[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(max(0, end - self.longest), end):
                    i = piece.get(word[begin:end])
                    if i is not None and stay_apart(last[begin], i):
                        break
                else:
                    i, begin = -1, end - 1  # written as bytes
                last.append(i)
                length.append(end - begin)
            ids, end = [], len(word)
            while end:
                i = last[end]
                ids += [i] if i >= 0 else [self.byte[b] for b in reversed(word[end - 1].encode())]
                end -= length[end]
            found[w], before = ids[::-1], word
        count = np.array([len(f) for f in found], np.int64)
        return np.fromiter((i for f in found for i in f), np.uint32, int(count.sum())), count

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and where each begins; a blank goes before every text that isn't empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        return self.encode(*text_bytes(pc.replace_substring_regex(texts, r"\A(?s:(.))", r" \1", max_replacements=1)))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ids, without the blank before each."""
        length = self.raw_length[ids]
        data = self.raw[spread(self.raw_first[ids], length)]
        cuts = np.append(0, np.cumsum(length))[bounds]
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ``ids`` of each ``text`` in ``docs``. Null and empty texts have no ids; each row stands alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = piece_coder(model).encode_column(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the ``text`` that the ids stand for; no ids or null give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                lists = batch.column("ids")
                bounds = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)))
                text = piece_coder(model).decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, text.cast(pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def map_pieces(docs: DataFrame, model: str, of: Callable[[list[np.ndarray], pa.Array], dict[str, pa.Array]], columns: str) -> DataFrame:
    """doc_id of each row in ``docs`` and the ``columns`` that ``of`` makes of its ids and of the text decoded from them.

    Encoding, decoding and ``of`` run in one worker, so neither ids nor texts travel between steps.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            coder = piece_coder(model)
            ids, bounds = coder.encode_column(batch.column("text"))
            found = of(np.split(ids, bounds[1:-1]), coder.decode(ids, bounds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *found.values()], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {columns}")
