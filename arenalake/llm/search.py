"""Exact top-k text search by BM25 over shards of an inverted index.

Counts of all documents are gathered first, so every shard scores alike and the
best of all shards are the best of the corpus. One document in ``EARLY`` is searched
beforehand: a query's k-th best score there is one that its k best documents of the
corpus reach as well, so every shard leaves out what stays below it. Within a shard,
postings lie in blocks of documents with the highest score a term reaches in each.
A query's common terms are added up for all documents at once; its other terms are
scored only in blocks whose summed maxima can still reach that score. Queries go out
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.llm.textbytes import hashes, slices, spread, text_bytes, words
from arenalake.session import materialize

K1, B = 1.2, 0.75
BLOCK = 128
#: A term is common in a shard if more than one in so many documents holds it; queries whose common terms are added up at once.
COMMON, TOGETHER = 16, 128
#: One document in so many is searched first, for scores that the best of all documents must reach.
EARLY = 16
#: Room for rounding in bounds, which are added up in single precision.
SLACK = 1 + 1e-3
#: Text bytes of a shard, text bytes hashed at once, and query terms sent to the tasks at once (up to 20 bytes each).
SHARD_BYTES, SLICE, QUERY_TERMS = 16 << 20, 1 << 20, 2_000_000
#: Counted terms that a task holds before it sends them on.
COUNTED = 1_000_000


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, A-Z in lower case, and the number of words of each text."""
    data, bounds = text_bytes(column)
    begins, ends, first = words(data, bounds)
    return hashes(data, begins, ends, fold=True).view(np.int64), np.diff(first)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """term, n_docs, n_words for each part of a task; term null: all documents."""
    held, counts, n_docs, n_words = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 0

    def sent() -> pa.RecordBatch:
        term, n = pa.array([None, *held.tolist()], pa.int64()), np.append(n_docs, counts)
        return pa.RecordBatch.from_arrays([term, pa.array(n), pa.array(np.append(n_words, counts * 0))], ["term", "n_docs", "n_words"])

    for batch in slices(batches, limit=SLICE):
        h, count = terms_of(batch.column("text"))
        order = np.lexsort((doc := np.repeat(np.arange(len(count)), count), h))
        h, doc = h[order], doc[order]
        new = np.append(True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1]))[: len(h)]
        held, place = np.unique(np.append(held, h[new]), return_inverse=True)
        counts = np.bincount(place, np.append(counts, np.ones(int(new.sum())))).astype(np.int64)
        n_docs, n_words = n_docs + len(count), n_words + int(count.sum())
        if len(held) > COUNTED:
            yield sent()
            held, counts, n_docs, n_words = held[:0], counts[:0], 0, 0
    if n_docs:
        yield sent()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        h, count = terms_of(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("query_id").take(pa.array(np.repeat(np.arange(len(count)), count))), pa.array(h)], ["query_id", "term"])


class Shard:
    """Postings of the documents of one part for the terms that are asked for, by term and by document.

    Texts are hashed slice by slice, and only finished postings are joined up.
    """

    def __init__(self, batch: pa.RecordBatch, terms: np.ndarray, weights: np.ndarray, mean: float):
        self.n, self.blocks, before, parts = batch.num_rows, -(-batch.num_rows // BLOCK), 0, []
        for part in slices(iter([batch]), limit=SLICE):
            h, length = terms_of(part.column("text"))
            at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
            asked = terms[at] == h
            key, tf = np.unique(at[asked] * self.n + np.repeat(np.arange(len(length)), length)[asked], return_counts=True)
            long = length[key % self.n] / mean
            parts.append((key + before, weights[key // self.n] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * long))))
            before += len(length)
        key, self.score = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.argsort(key, kind="stable")
        key, self.score = key[order], self.score[order]
        term, self.doc = key // self.n, key % self.n
        run = term * self.blocks + self.doc // BLOCK
        start = np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])
        self.start, self.length = start, np.diff(np.append(start, len(run)))
        self.most = np.maximum.reduceat(self.score, start) if len(run) else self.score
        self.block = run[start] % self.blocks
        self.runs = np.searchsorted(run[start] // self.blocks, np.arange(len(terms) + 1))
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        self.row = np.full(len(terms), -1)
        common = np.flatnonzero(np.diff(first) * COMMON > self.n)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        at = self.row[term] >= 0
        self.table[self.row[term[at]], self.doc[at]] = self.score[at]
        order = np.argsort(self.doc, kind="stable")
        self.held, self.worth = term[order].astype(np.int32), self.score[order]
        self.begin = np.searchsorted(self.doc[order], np.arange(self.n + 1))
        self.asked = np.zeros(len(terms), bool)

    def scores(self, docs: np.ndarray) -> np.ndarray:
        """Whole scores for the terms marked in ``asked``, added up in the same order in every shard."""
        size = self.begin[docs + 1] - self.begin[docs]
        at = spread(self.begin[docs], size)
        hit = self.asked[self.held[at]]
        return np.bincount(np.repeat(np.arange(len(docs)), size)[hit], self.worth[at[hit]], len(docs))

    def best(self, queries: list[np.ndarray], k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query (its terms) the ``k`` best documents that reach its score in ``least`` and all that tie with the last, with their scores."""
        for i in range(0, len(queries), TOGETHER):
            group = queries[i : i + TOGETHER]
            rows = [self.row[terms] for terms in group]
            marks = np.zeros((len(group), len(self.table)), np.float32)
            for mark, row in zip(marks, rows, strict=True):
                mark[row[row >= 0]] = 1
            for terms, row, common, reach in zip(group, rows, marks @ self.table, least[i : i + TOGETHER], strict=True):
                yield self._best(terms, terms[row < 0], common, k, reach)

    def _best(self, terms: np.ndarray, rare: np.ndarray, common: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        runs = spread(self.runs[rare], self.runs[rare + 1] - self.runs[rare])
        block = self.block[runs]
        bound = common.reshape(-1, BLOCK).max(axis=1) + np.bincount(block, self.most[runs], self.blocks)
        runs = runs[(bound * SLACK >= least)[block]]
        at = spread(self.start[runs], self.length[runs])
        bound = (common[: self.n] + np.bincount(self.doc[at], self.score[at], self.n)) * SLACK
        docs = np.flatnonzero((bound >= least) & (bound > 0))
        self.asked[terms] = True
        if len(docs) > 2 * k:  # the most promising ones raise the score that the others must reach
            early = docs[np.argpartition(-bound[docs], 2 * k)[: 2 * k]]
            least = max(least, np.partition(self.scores(early), -k)[-k])
            docs = docs[bound[docs] >= least]
        found = self.scores(docs)
        self.asked[terms] = False
        if len(docs) > k:
            least = max(least, np.partition(found, -k)[-k])
        return docs[found >= least], found[found >= least]


def _ranked(found: DataFrame) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")))


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each row of ``queries`` (query_id, text): query_id, rank, doc_id, score.

    Words are runs of anything but ASCII spaces. Each distinct word of a query counts once. Of equal
    scores the smaller doc_id comes first. Queries without a word in common with any
    document, null or empty ones included, have no rows; null query_ids are left out.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    counts = materialize(docs.mapInArrow(_holders, "term long, n_docs long, n_words long").groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")))
    total = counts.filter("term is null").first()
    if total is None:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    n, mean = total["n_docs"], max(total["n_words"] / total["n_docs"], 1e-9)
    asked = queries.filter("query_id is not null").select(F.col("query_id").cast("long").alias("query_id"), "text").mapInArrow(_query_terms, "query_id long, term long").distinct()
    weight = F.log(1 + (F.lit(n) - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    asked = asked.join(counts, "term").select("query_id", "term", weight.alias("weight"))
    passes = -(-asked.count() // QUERY_TERMS) or 1
    asked = materialize(asked.withColumn("pass", F.pmod(F.xxhash64("query_id"), F.lit(passes))))
    found = None
    for number in range(passes):
        block = asked.filter(F.col("pass") == number).toArrow().sort_by([("query_id", "ascending"), ("term", "ascending")])
        if not block.num_rows:
            continue
        terms, place = np.unique(block["term"].to_numpy(), return_inverse=True)
        weights = np.zeros(len(terms))
        weights[place] = block["weight"].to_numpy()
        ids, first = np.unique(block["query_id"].to_numpy(), return_index=True)
        first = np.append(first, len(place))
        shared = spark.sparkContext.broadcast((terms, weights, place.astype(np.int32), ids, first))

        def scored(part: DataFrame, least: np.ndarray, shared=shared) -> DataFrame:
            reach = spark.sparkContext.broadcast(least)

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                (terms, weights, place, ids, first), least = shared.value, reach.value
                asked = [place[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
                for batch in slices(batches, limit=SHARD_BYTES):
                    shard = Shard(batch.select(["text"]), terms, weights, mean)
                    keys = batch.column("doc_id").cast(pa.int64())
                    docs, scores = zip(*shard.best(asked, k, least), strict=True)
                    size = [len(d) for d in docs]
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, size)), keys.take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(scores))], ["query_id", "doc_id", "score"])

            return part.mapInArrow(run, "query_id long, doc_id long, score double")

        least = np.zeros(len(ids))
        # Gathered into fewer parts, since every query meets every shard.
        some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(EARLY)) == 0).repartition(-(-docs.rdd.getNumPartitions() // EARLY))
        early = _ranked(scored(some, least)).filter(F.col("rank") == k).toArrow()
        least[np.searchsorted(ids, early["query_id"].to_numpy())] = early["score"].to_numpy()
        part = scored(docs, least)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    return _ranked(found).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
