"""Compress vectors to short codes: one codebook entry for each of a vector's parts.

Everything is counted in whole numbers, so results are the same however rows
are dealt. The nearest entry is found by equal-average search: entries are
sorted by the sum of their components, and the search goes outward from the
part's own sum. By Cauchy's inequality the squared gap of two sums, divided by
the number of components, never exceeds the squared distance, so a side is done
when that bound passes the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.session import materialize

#: A component of 1 becomes this number; larger ones than LARGEST in size count as that (16,384 before scaling).
SCALE, LARGEST = 4096, 1 << 26


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Whole numbers of all vectors, by part: (parts, rows, components). Zeros fill up the last part."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return np.ascontiguousarray(whole.reshape(len(column), parts, -1).transpose(1, 0, 2))


def nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` for each row of ``vectors``, the first of equals, and its squared distance."""
    sums = book.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, size, width = sums[order].astype(float), len(book), book.shape[1]
    own = vectors.sum(axis=1).astype(float)
    right = np.searchsorted(sums, own)
    left = right - 1
    best, index = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), size)
    rows = np.arange(len(vectors))
    padded = np.concatenate(([-np.inf], sums, [np.inf]))
    for _ in range(size):
        below, above = own[rows] - padded[left[rows] + 1], padded[right[rows] + 1] - own[rows]
        gap = np.minimum(below, above)
        open_ = gap * gap <= best[rows].astype(float) * width * (1 + 1e-9)  # rounding never ends a search early
        if not open_.all():
            rows, below, above = rows[open_], below[open_], above[open_]
        if not len(rows):
            break
        down = below <= above
        at = order[np.where(down, left[rows], right[rows])]
        left[rows] -= down
        right[rows] += ~down
        distance = np.square(vectors[rows] - book[at]).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (at < index[rows]))
        best[rows[better]], index[rows[better]] = distance[better], at[better]
    return index, best


@dataclass
class Codebooks:
    """The entries of each part position: (parts, entries, components)."""

    entries: np.ndarray

    @property
    def text(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.reshape(-1).tolist()))


def fit(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 8, size: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks from all usable vectors; None if there are none.

    The vectors of the ``size`` smallest keys are the first entries. Each round,
    entries become the mean of the parts nearest to them, rounded down; an entry
    that no part is nearest to stays. Tasks add up their rows and send one row for
    each entry. All vectors have as many components as that of the smallest key.
    """
    first = vectors.orderBy(key, column).limit(size).select(column).toArrow()
    if not first.num_rows:
        return None
    books = Codebooks(_parts(first.column(0), parts))
    width = books.entries.shape[2]
    names = [f"s{i}" for i in range(width)]
    for _ in range(rounds):

        def gather(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts * len(books.entries[0]), width + 1), np.int64)
            for batch in batches:
                for p, (part, book) in enumerate(zip(_parts(batch.column(0), parts), books.entries, strict=True)):
                    index, _ = nearest(part, book)
                    order = np.argsort(index, kind="stable")
                    used, start = np.unique(index[order], return_index=True)
                    if len(used):
                        rows = np.column_stack((np.ones(len(part), np.int64), part))[order]
                        total[p * len(book) + used] += np.add.reduceat(rows, start)
            place = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, total[place].T)], ["place", "n", *names])

        sums = vectors.select(column).mapInArrow(gather, "place long, n long, " + ", ".join(f"{n} long" for n in names))
        rows = sums.groupBy("place").agg(F.sum("n"), *(F.sum(n) for n in names)).toPandas().to_numpy(np.int64)  # parts x size at most
        entries = books.entries.reshape(-1, width).copy()
        entries[rows[:, 0]] = rows[:, 2:] // rows[:, 1:2]
        books = Codebooks(entries.reshape(books.entries.shape))
    return books


def encoded(vectors: DataFrame, books: Codebooks, column: str = "embedding", key: str = "vec_id", group: str = "label") -> DataFrame:
    """key, group, ``code`` (two hex digits for each part's entry) and ``error`` (squared distance, all parts) of each vector."""
    digits = np.array([f"{i:02x}" for i in range(books.entries.shape[1])], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, book) for part, book in zip(_parts(batch.column(2), len(books.entries)), books.entries, strict=True)]
            code = sum((digits[index] for index, _ in found[1:]), digits[found[0][0]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(code, pa.string()), pa.array(sum(error for _, error in found), pa.int64())], [key, group, "code", "error"]
            )

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in (key, group)}
    return vectors.select(key, group, column).mapInArrow(run, f"`{key}` {kinds[key]}, `{group}` {kinds[group]}, code string, error long")


def compressed(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", group: str = "label", parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable vectors, with ``label_error``, the errors of equal groups added up (nulls are one group).

    Vectors that are null, empty, or hold nulls or non-finite numbers are left
    out, as are those of another length than the vector of the smallest key.
    Rows that repeat a key each get a row. Without usable vectors there are no rows
    and no codebooks.
    """
    kept = vectors.select(key, group, column).filter(usable(F.col(column)))
    first = kept.orderBy(key, column).select(F.size(column)).first()
    kept = kept.filter(F.size(column) == (first[0] if first else 0))
    books = fit(kept, column, key, parts, size, rounds)
    if books is None:
        return kept.select(key, group, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), None
    codes = materialize(encoded(kept, books, column, key, group))
    totals = codes.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes[group].eqNullSafe(totals["_group"])).drop("_group"), books
