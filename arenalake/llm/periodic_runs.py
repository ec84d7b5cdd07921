"""Find stretches of words that repeat with a period, such as a phrase stuck in a loop.

The suffixes of each text's words are sorted, and the common prefixes of
neighbours give a tree of intervals: all suffixes below a node begin with the same
words. Going up from the leaves, two suffixes that meet in a node agree for exactly
its length, so if other words stand to their left too, they are a maximal
pair. A maximal pair at distance q that agrees on 3 q words or more is a run of
period q, from its first suffix to the end of what they share.

A node keeps its positions in order, each in the class of the word on its left.
Occurrences of such a prefix closer than a third of its length lie at equal steps,
so a run's pair is always next to each other, and only neighbours are looked at.
Suffixes whose first four words stand nowhere else in their text never enter the
tree, nor do groups that lie too far apart for what they share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.llm.textbytes import hashes, mix, slices, spread, text_bytes, words

#: Shortest run in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SLICE = 1 << 20


def sorted_suffixes(ids: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose suffix shares four words with another, in suffix order, and what each shares with the one before.

    ``ids`` numbers the words so that texts have none in common; ``end`` is where
    each position's text ends. Ranks are doubled in length until all differ.
    """
    n, step = len(ids), 1
    order = np.argsort(ids, kind="stable")
    rank = np.empty(n + 1, np.int32)
    start = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0)) if n else np.zeros(0, np.int64)
    rank[order] = np.repeat(start, np.diff(np.append(start, n)))
    rank[n] = -1
    levels, active, repeated = [rank], np.arange(n), np.zeros(0, np.int64)
    while True:
        size = np.bincount(rank[active], minlength=n) if len(active) else np.zeros(1, np.int64)
        active = active[size[rank[active]] > 1]
        if step == 4:
            repeated = active
        if not len(active):
            break
        after = active + step
        key = rank[active].astype(np.int64) << 32 | (np.where(after < end[active], rank[np.minimum(after, n)], -1) + 1)
        order = np.argsort(key)
        active, key = active[order], key[order]
        place = np.arange(len(active))
        group = np.append(True, np.diff(key >> 32) != 0)
        new = np.append(True, np.diff(key) != 0)
        rank = rank.copy()
        # A part of a group takes the place where it begins within the group.
        rank[active] = (key >> 32) + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank)
        step *= 2
    if not len(repeated):
        return repeated, repeated
    repeated = repeated[np.argsort(rank[repeated])]
    a, b = repeated[:-1].copy(), repeated[1:].copy()
    shared, last = np.zeros(len(a), np.int64), np.minimum(end[a] - a, end[b] - b)
    for k in range(len(levels) - 1, -1, -1):
        fits = shared + (1 << k) <= last
        same = fits & (levels[k][np.where(fits, a + shared, n)] == levels[k][np.where(fits, b + shared, n)])
        shared += same.astype(np.int64) << k
    return repeated, np.append(0, shared)


def _join(one: list[int], other: list[int], depth: int, left: dict[int, int], found: list[tuple[int, int, int]]) -> list[int]:
    """Put two children of a node together and note their maximal pairs that are runs: begin, length, period."""
    if len(one) < len(other):
        one, other = other, one
    added = set(other)
    for i in other:
        one.insert(bisect_left(one, i), i)
    for i in other:
        at = bisect_left(one, i)
        for x, y in zip(one[max(at - 1, 0) : at + 1], one[max(at, 1) : at + 2], strict=False):
            period = y - x
            if (x in added) != (y in added) and left[x] != left[y] and (LEAST_PERIODS - 1) * period <= depth and depth + period >= LEAST_WORDS:
                found.append((x, depth + period, period))
    return one


def maximal_pairs(order: list[int], shared: list[int], left: dict[int, int]) -> list[tuple[int, int, int]]:
    """Runs among suffixes in order, from the leaves of their interval tree up. ``left`` numbers the word before each position."""
    found: list[tuple[int, int, int]] = []
    nodes: list[tuple[int, list[int]]] = []  # open ones, each within the one before: what they share, and their positions so far
    child = [order[0]]
    for position, depth in zip([*order[1:], -1], [*shared[1:], 0], strict=True):
        while nodes and nodes[-1][0] > depth:
            below, positions = nodes.pop()
            child = _join(positions, child, below, left, found)
        if nodes and nodes[-1][0] == depth:
            child = _join(nodes.pop()[1], child, depth, left, found)
        nodes.append((depth, child))
        child = [position]
    return found


def find_runs(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of all texts: begin, length, period, sorted. ``first``: each text's first word (one more entry: their number)."""
    count = np.diff(first)
    order, shared = sorted_suffixes(ids, np.repeat(first[1:], count))
    if not len(order):
        return np.zeros((0, 3), np.int64)
    starts = np.flatnonzero(shared < LEAST_WORDS - 1)
    size = np.diff(np.append(starts, len(order)))
    group = np.repeat(np.arange(len(starts)), size)
    # A group whose members all lie farther apart than a third of what any two share has no run.
    placed = order[np.lexsort((order, group))]
    gaps = np.append(len(ids), np.diff(placed))
    gaps[starts] = len(ids)
    most = np.maximum.reduceat(np.where(shared < LEAST_WORDS - 1, 0, shared), starts)
    hopeful = (size > 1) & (np.minimum.reduceat(gaps, starts) * (LEAST_PERIODS - 1) <= most)
    left = np.append(-1, ids[:-1])
    left[first[:-1][count > 0]] = -1
    found = []
    for a, n in zip(starts[hopeful].tolist(), size[hopeful].tolist(), strict=True):
        own = order[a : a + n]
        found += maximal_pairs(own.tolist(), shared[a : a + n].tolist(), dict(zip(own.tolist(), left[own].tolist(), strict=True)))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _texts_without(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    length = (ends - begins)[kept] + 1
    out = np.append(data, np.uint8(32))[np.minimum(spread(begins[kept], length), len(data))]
    out[np.cumsum(length) - 1] = 32
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True)[: len(text)])  # no space after a text's last word
    out = np.delete(out, np.cumsum(length)[last] - 1)
    length[last] -= 1
    bounds = np.append(0, np.cumsum(np.bincount(text, length, len(first) - 1).astype(np.int64)))
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``text`` of each row of ``docs`` (doc_id, text).

    ``runs`` lists start (word number from 0), length and period of every run, by start and period: a
    stretch of at least 6 words and 4 periods that the words around it don't continue, with its
    smallest period. ``text`` holds the words that no run repeats (of each run its
    first period stays), joined by single spaces. Words are runs of anything but ASCII
    spaces. Null, empty and blank texts have no runs and an empty text; every row
    stands alone, so repeated rows and ids keep a row each.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            data, bounds = text_bytes(batch.column("text"))
            begins, ends, first = words(data, bounds)
            text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
            _, ids = np.unique(mix(hashes(data, begins, ends) ^ mix(text + np.uint64(1))), return_inverse=True)
            found = find_runs(ids, first)
            begin, length, period = found.T
            change = np.zeros(len(ids) + 1, np.int64)
            np.add.at(change, begin + period, 1)
            np.add.at(change, begin + length, -1)
            owner = np.searchsorted(first, begin, "right") - 1
            columns = [pa.array(x) for x in (begin - first[owner], length, period)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, first).astype(np.int32)), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            kept = np.cumsum(change[:-1]) == 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists.cast(runs_type), _texts_without(data, begins, ends, first, kept)], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def most_periods(runs: Column) -> Column:
    """The entry of ``runs`` with the most periods, exactly compared; of equals the first. Null without runs."""

    def better(best: Column, r: Column) -> Column:
        return F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
