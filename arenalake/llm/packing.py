"""Pack documents into training sequences of equal length and similar cost.

Every block of about ``BLOCK_TOKENS`` ids is packed on its own, in the task
that encoded it, so nothing is shuffled. Within a block documents go from the
longest to the shortest, each to the sequence with the lowest estimated
attention cost that still has room. A block has no more sequences than its ids
need; a document that fits nowhere whole is cut over the room that is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from arenalake.llm.encoders import with_end, word_encoder
from arenalake.llm.textbytes import slices, text_bytes

BLOCK_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048) -> np.ndarray:
    """Pieces as rows (document, start, length, sequence, offset); sequences count from 0.

    A piece of n tokens costs ``linear * n + quadratic * n**2``: the layers that
    look at single tokens, and attention between the tokens of one document.
    """
    whole, rest = lengths // capacity, lengths % capacity
    pieces = [(d, k * capacity, capacity) for d in np.flatnonzero(whole).tolist() for k in range(whole[d])]
    pieces = [(*p, s, 0) for s, p in enumerate(pieces)]
    first, count = len(pieces), -(-int(rest.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for d in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[d]), int(whole[d]) * capacity
        while left:
            fits = room >= left
            s = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = min(left, int(room[s]))
            pieces.append((d, start, n, first + s, capacity - int(room[s])))
            room[s] -= n
            cost[s] += linear * n + quadratic * n * n
            left, start = left - n, start + n
    return np.array(pieces, np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of at most ``capacity`` ids from ``docs`` (doc_id, text); one row per piece of a document.

    start: the document's ids before the piece; offset: its place in the
    sequence, without gaps; ids_crc32: of the piece's ids as little-endian
    unsigned 32-bit integers; doc_tokens: the document's ids with ``end_id``,
    which ends each. Null texts count as empty. Rows with equal doc_id are packed
    separately; an empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence, block, size = word_encoder(tokenizer), TaskContext.get().partitionId() << 40, [], 0

        def pieces() -> pa.RecordBatch:
            nonlocal sequence
            keys = pa.chunked_array([k for k, _, _ in block]).combine_chunks()
            ids = np.concatenate([i for _, i, _ in block]).astype("<u4")
            lengths = np.concatenate([np.diff(b) for _, _, b in block])
            doc, start, length, at, offset = pack(lengths, capacity).T
            begin = (np.cumsum(lengths) - lengths)[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            out = [keys.take(pa.array(doc)), *map(pa.array, (start, length, np.array(crc, np.int64), lengths[doc], at + sequence, offset))]
            sequence += int(at.max()) + 1
            return pa.RecordBatch.from_arrays(out, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches):
            ids, bounds = with_end(*encoder.encode(*text_bytes(batch.column("text"))), end_id)
            block.append((batch.column("doc_id").cast(pa.int64()), ids, bounds))
            size += len(ids)
            if size >= BLOCK_TOKENS:
                yield pieces()
                block, size = [], 0
        if block:
            yield pieces()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
