"""Near-duplicate documents by exact Jaccard similarity of word n-grams.

Two documents can only be similar enough if, under any order of all shingles,
their first few shingles (a fifth of the set for a similarity of 0.8, and one
more) have one in common. The first order puts shingles that many documents
share last; it finds candidates by a shuffle on the shingle. Further orders,
by other hashes, must agree before two whole sets are compared.

Documents with equal sets are one node throughout. A shingle with many
holders doesn't pair them all: each is first compared with one holder, and
after the links found so far are joined up, only those outside that holder's
component meet the others. No link between components is missed, since each
remaining pair is checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.llm.components import connected_components
from arenalake.llm.textbytes import hashes, mix, slices, spread, text_bytes, words
from arenalake.session import materialize

#: Holders of a shingle up to which all pairs are looked at.
FEW = 32
#: Most shingles whose counts are sent to the tasks (12 bytes each).
MOST_COUNTED = 1_000_000
#: Candidate sets whose keys may be broadcast (16 bytes each).
SMALL_TABLE = 1_000_000
SEEN = 1_000_000
#: Text bytes whose shingles a worker holds at once.
SLICE = 1 << 20
#: Shingles that a worker gathers before it sends them on, and the leading bits by which they are dealt.
GATHERED = 1 << 19
PART_BITS = 12
ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other; where each begins; a key for each set (0: empty).

    A text with fewer than ``n`` words is one shingle; one without words has none.
    """
    data, bounds = text_bytes(column)
    begins, ends, first = words(data, bounds)
    h, count = hashes(data, begins, ends, fold=True), np.diff(first)
    factors = mix(np.arange(11, 11 + n, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate((h, np.zeros(n, np.uint64)))
    at = spread(first[:-1], np.where(count >= n, count - n + 1, np.minimum(count, 1)))
    total = np.zeros(len(at), np.uint64)
    left = np.repeat(first[1:], np.where(count >= n, count - n + 1, np.minimum(count, 1))) - at
    for k in range(n):
        total += np.where(left > k, padded[at + k] * factors[k], np.uint64(0))
    total = mix(total + np.minimum(left, n).astype(np.uint64))
    cuts = np.searchsorted(at, first)
    sets = [np.unique(total[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    where = np.append(0, np.cumsum(sizes))
    sums = np.append(np.uint64(0), np.cumsum(mix(flat ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64))
    keys = mix(sums[where[1:]] - sums[where[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    return flat, where, np.where(sizes > 0, keys, 0)


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles must meet those of any similar set."""
    return size - -(-percent * size // 100) + 1


def may_reach(percent: int, size: Column, at: Column, other_size: Column, other_at: Column) -> Column:
    """Whether two sets whose first common shingle has these places (from 1) can still be similar enough."""
    return (1 + F.least(size - at, other_size - other_at)) * (100 + percent) >= percent * (size + other_size)


class _Unseen:
    """Tells which set keys a task meets for the first time, so copies are sent on once per task."""

    def __init__(self) -> None:
        self.keys: set[int] = set()

    def __call__(self, key: int) -> bool:
        if not key or key in self.keys:
            return False
        if len(self.keys) >= SEEN:
            self.keys.clear()
        self.keys.add(key)
        return True


def _classes(n: int) -> Callable:
    """doc_id, key, n_shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            _, where, keys = shingle_sets(batch.column("text"), n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(keys), pa.array(np.diff(where))], ["doc_id", "key", "n_shingles"])

    return run


def _holders(n: int) -> Callable:
    """part, tokens, counts: the shingles of a stretch of a task by their leading bits, and how many sets hold each there."""

    def sent(gathered: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(gathered), return_counts=True)
        cuts = np.searchsorted(tokens >> np.uint64(64 - PART_BITS), np.arange((1 << PART_BITS) + 1, dtype=np.uint64))
        parts, counts = np.flatnonzero(np.diff(cuts)), counts.astype(np.uint32)
        packed = [pa.array([a[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary()) for a in (tokens, counts)]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *packed], ["part", "tokens", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen, gathered, size = _Unseen(), [], 0
        for batch in slices(batches, limit=SLICE):
            flat, where, keys = shingle_sets(batch.column("text"), n)
            new = np.array([unseen(key) for key in keys.tolist()], bool)
            gathered.append(flat[np.repeat(new, np.diff(where))])
            size += len(gathered[-1])
            if size >= GATHERED:
                yield sent(gathered)
                gathered, size = [], 0
        if size:
            yield sent(gathered)

    return run


def _frequent(part: pa.Table) -> pa.Table:
    """token, n: the shingles of one part that more than FEW sets hold."""
    tokens, counts = (np.frombuffer(b"".join(part.column(c).to_pylist()), kind) for c, kind in (("tokens", np.uint64), ("counts", np.uint32)))
    order = np.argsort(tokens)
    tokens = tokens[order]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    total = np.add.reduceat(counts[order], starts, dtype=np.int64)
    many = total > FEW
    return pa.table({"token": tokens[starts[many]].view(np.int64), "n": total[many]})


def frequent_shingles(docs: DataFrame, n: int) -> DataFrame:
    """Shingles that more than FEW sets hold, as (token, n).

    Most shingles have one holder, so they travel packed: a row holds those of a
    stretch of documents that share their leading bits. Copies count once in
    each task that meets them.
    """
    packed = docs.mapInArrow(_holders(n), "part int, tokens binary, counts binary")
    return packed.groupBy("part").applyInArrow(_frequent, "token long, n long")


def _postings(n: int, percent: int, common) -> Callable:
    """token, key, size, at: the first shingles of each set, common ones last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen, (tokens, counts) = _Unseen(), common.value
        for batch in slices(batches, limit=SLICE):
            flat, where, keys = shingle_sets(batch.column("text"), n)
            rank = np.zeros(len(flat), np.int64)
            if len(tokens):
                i = np.minimum(np.searchsorted(tokens, flat), len(tokens) - 1)
                rank = np.where(tokens[i] == flat, counts[i], 0)
            out = []
            for d, key in enumerate(keys.tolist()):
                if not unseen(key):
                    continue
                a, b = where[d], where[d + 1]
                p, part = prefix_length(int(b - a), percent), flat[a:b]
                if rank[a:b].any():
                    part = part[np.argsort(rank[a:b], kind="stable")]
                out.append((part[:p], key, b - a))
            count = np.array([len(t) for t, _, _ in out], np.int64)
            whole = np.array([[k, s] for _, k, s in out], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*(t for t, _, _ in out), np.zeros(0, np.uint64)]).view(np.int64)), pa.array(np.repeat(whole[:, 0], count)), pa.array(np.repeat(whole[:, 1], count).astype(np.int32)), pa.array((spread(np.zeros(len(count), np.int64), count) + 1).astype(np.int32))],
                ["token", "key", "size", "at"],
            )

    return run


def _candidates(percent: int) -> Callable:
    """Candidate pairs (a, b) from postings sorted by token, at, key.

    Few holders of a token: all their pairs. Many: each with the first holder,
    and the posting itself goes along (token, size, at) for the second look.
    """

    def reach(s, i, t, j):
        return (1 + np.minimum(s - i, t - j)) * (100 + percent) >= percent * (s + t)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, centre = np.zeros((0, 4), np.int64), None

        def cut(rows: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal kept, centre
            starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])) if len(rows) else np.zeros(0, np.int64)
            length = np.diff(np.append(starts, len(rows)))
            many = length > FEW
            if centre is not None and len(rows) and rows[0, 0] == centre[0]:
                many[0] = True
            kept = rows[:0]
            if len(rows) and not last and not many[-1]:
                kept, rows, starts, length, many = rows[starts[-1] :].copy(), rows[: starts[-1]], starts[:-1], length[:-1], many[:-1]
            pick = np.repeat(many, length)
            heads = rows[np.repeat(starts, length)[pick]]
            if centre is not None and len(heads):
                heads[heads[:, 0] == centre[0]] = centre
            members = rows[pick]
            fits = reach(heads[:, 2], heads[:, 3], members[:, 2], members[:, 3])
            parts = [np.column_stack((np.where(fits, heads[:, 1], members[:, 1]), members[:, 1], members[:, 0], members[:, 2:]))]
            centre = heads[-1] if len(many) and many[-1] else None
            pick = np.repeat(~many & (length > 1), length)
            few = rows[pick]
            for d in range(1, min(FEW, len(few))):
                x, y = few[:-d], few[d:]
                good = (x[:, 0] == y[:, 0]) & (x[:, 1] != y[:, 1])
                if not (x[:, 0] == y[:, 0]).any():
                    break
                good &= reach(x[:, 2], x[:, 3], y[:, 2], y[:, 3])
                pairs = np.zeros((int(good.sum()), 5), np.int64)
                pairs[:, 0], pairs[:, 1] = x[good, 1], y[good, 1]
                parts.append(pairs)
            out = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(out[:, 0], out[:, 1])), pa.array(np.maximum(out[:, 0], out[:, 1])), pa.array(out[:, 1]), pa.array(out[:, 2]), pa.array(out[:, 3].astype(np.int32)), pa.array(out[:, 4].astype(np.int32))], ["a", "b", "key", "token", "size", "at"])

        for batch in batches:
            new = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("token", "key", "size", "at")])
            new = np.concatenate((kept, new))
            if len(new) > 1:  # several tasks may have sent one set's posting
                new = new[np.append(True, (new[1:, :2] != new[:-1, :2]).any(axis=1))]
            yield from cut(new, False)
        yield from cut(kept, True)

    return run


def _whole_sets(n: int) -> Callable:
    """key, shingles: of rows whose text still has the key that is asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            flat, where, keys = shingle_sets(batch.column("text"), n)
            same = np.flatnonzero(keys == batch.column("key").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys[same]), pa.array([flat[where[i] : where[i + 1]].tobytes() for i in same], pa.binary())], ["key", "shingles"])

    return run


def _similar(percent: int) -> Callable:
    """The pairs whose sets pass every further order and then the exact comparison."""

    def agree(x: np.ndarray, y: np.ndarray) -> bool:
        for salt in ORDERS:
            first = [np.sort(mix(s ^ np.uint64(salt)))[: prefix_length(len(s), percent)] for s in (x, y)]
            if not np.isin(first[0], first[1], assume_unique=True).any():
                return False
        return True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True)) if agree(x, y) else 0
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents in ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs of anything but ASCII spaces, with A-Z in lower case; two
    documents link when their sets of distinct ``n``-word shingles have a Jaccard
    similarity of ``percent`` or more. component_id is the smallest doc_id
    reachable by links. Null, empty and blank texts link with nothing. Rows that
    repeat a doc_id or text each keep a row. An empty table stays empty.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    classes = materialize(docs.mapInArrow(_classes(n), "doc_id long, key long, n_shingles long"))
    counted = materialize(frequent_shingles(docs, n))
    least, total = FEW + 1, 0
    for power, rows in sorted(counted.groupBy(F.floor(F.log2("n"))).count().collect(), reverse=True):
        total += rows
        if total > MOST_COUNTED:
            least = 2 ** (power + 1)
            break
    common = counted.filter(F.col("n") >= least).toPandas().sort_values("token")
    tokens = common["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    common = spark.sparkContext.broadcast((tokens[order], common["n"].to_numpy(np.int64)[order]))
    postings = docs.mapInArrow(_postings(n, percent, common), "token long, key long, size int, at int")
    found = materialize(postings.repartition("token").sortWithinPartitions("token", "at", "key").mapInArrow(_candidates(percent), "a long, b long, key long, token long, size int, at int"))

    def links(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.filter("a != b").select("a", "b").distinct())
        keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        holders = materialize(classes.join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("of")))
        wanted = F.broadcast(holders) if holders.count() <= SMALL_TABLE else holders
        texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["of"])).select("key", "text")
        sets = materialize(texts.mapInArrow(_whole_sets(n), "key long, shingles binary").dropDuplicates(["key"]))
        x, y = sets.toDF("a", "x"), sets.toDF("b", "y")
        return materialize(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long"))

    linked = links(found)
    groups = connected_components(linked)
    many = found.filter("token != 0").select("token", "key", "size", "at")
    if not many.isEmpty():
        many = materialize(many.join(groups, many["key"] == groups["node"], "left").select(many["*"], F.coalesce("component", "key").alias("of")))
        main = many.groupBy("token").agg(F.min_by("of", F.struct("at", "key")).alias("main"))
        others = many.join(main, "token").filter("of != main").alias("o")
        far = F.col("o.of") != F.col("m.of")
        once = (F.col("m.of") == F.col("o.main")) | (F.col("o.key") < F.col("m.key"))
        near = may_reach(percent, *(F.col(c) for c in ("o.size", "o.at", "m.size", "m.at")))
        left = others.join(many.alias("m"), (F.col("o.token") == F.col("m.token")) & far & once & near)
        more = links(left.select(F.least("o.key", "m.key").alias("a"), F.greatest("o.key", "m.key").alias("b")))
        if not more.isEmpty():
            groups = connected_components(linked.union(more))
    grouped = classes.join(groups, classes["key"] == groups["node"], "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key")).alias("g"))
    first = grouped.filter("g is not null").groupBy("g").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "g", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
