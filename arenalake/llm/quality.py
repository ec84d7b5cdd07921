"""Score the quality of documents with random-indexing word vectors and a small network.

Every word has a fixed sparse index vector. Its context vector is the sum of the
index vectors that stand within two words of it anywhere in the corpus, so words
used alike point alike. Words share ``ROWS`` rows by hash, which fixes the size of
what the tasks send and receive. A document is the mean of its words' vectors; a
two-layer network turns it into a probability, whose temperature is set on
labelled rows that the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalake.llm.encoders import word_starts
from arenalake.llm.textbytes import hashes, mix, slices, text_bytes

ROWS, SIZE, NEAR = 8192, 32, 2
#: Two places with a sign for each row: the index vectors.
_drawn = mix(np.arange(1, 2 * ROWS + 1, dtype=np.uint64)).reshape(2, ROWS)
PLACES, SIGNS = (_drawn % np.uint64(SIZE)).astype(np.int64), np.where(_drawn >> np.uint64(40) & np.uint64(1), 1.0, -1.0)


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of every word, and the first word of each text (one more entry: their number)."""
    data, bounds = text_bytes(column)
    begins = word_starts(data, bounds)
    ends = np.append(begins[1:], len(data))[: len(begins)]
    return (hashes(data, begins, ends) % np.uint64(ROWS)).astype(np.int64), np.searchsorted(begins, bounds)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(ROWS * SIZE)
    for batch in slices(batches):
        rows, first = word_rows(batch.column("text"))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for d in range(1, NEAR + 1):
            same = text[d:] == text[:-d]
            x, y = rows[:-d][same], rows[d:][same]
            for a, b in ((x, y), (y, x)):
                for places, signs in zip(PLACES, SIGNS, strict=True):
                    total += np.bincount(a * SIZE + places[b], signs[b], ROWS * SIZE)
    total = total.reshape(ROWS, SIZE)
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["row", *(f"v{i}" for i in range(SIZE))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all words of ``docs``, of length 1 around their mean."""
    names = [f"v{i}" for i in range(SIZE)]
    parts = docs.select("text").mapInArrow(_contexts, "row long, " + ", ".join(f"{n} double" for n in names))
    found = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas().to_numpy()  # ROWS rows at most
    vectors = np.zeros((ROWS, SIZE))
    if len(found):
        some = found[:, 0].astype(np.int64)
        unit = found[:, 1:] / np.maximum(np.linalg.norm(found[:, 1:], axis=1, keepdims=True), 1e-9)
        vectors[some] = unit - unit.mean(axis=0)
    return vectors


def document_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for one without words."""
    rows, first = word_rows(column)
    count = np.maximum(np.diff(first), 1)
    return np.column_stack([np.diff(np.append(0, np.cumsum(v[rows]))[first]) / count for v in vectors.T])


@dataclass
class QualityModel:
    """Word vectors and network weights, everything a task needs to score texts (about 2 MB)."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.spread @ a + b) @ c + d

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.logits(document_vectors(column, self.vectors)) / self.temperature, -30, 30)))


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 600, seed: int = 7) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest.

    Without rows every score is one half; with one label only, near that label's share.
    """
    rng = np.random.default_rng(seed)
    a, c = rng.normal(0, SIZE**-0.5, (SIZE, hidden)), rng.normal(0, hidden**-0.5, hidden)
    model = QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), [a, np.zeros(hidden), c * 0, np.zeros(())])
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        model.weights[3] = np.array(np.log(share / (1 - share)))
        return model
    model.weights[2] = c
    held = rng.permutation(len(y)) % 5 == 0
    model.mean, model.spread = x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-6
    z, t = (x[~held] - model.mean) / model.spread, y[~held]
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, rounds + 1):  # Adam on all rows at once
        a, b, c, d = model.weights
        h = np.tanh(z @ a + b)
        g = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - t) / len(t)
        back = np.outer(g, c) * (1 - h * h)
        for i, (w, grad) in enumerate(zip(model.weights, (z.T @ back + 1e-4 * a, back.sum(axis=0), h.T @ g + 1e-4 * c, g.sum()), strict=True)):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad * grad
            model.weights[i] = w - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    logits = model.logits(x[held])
    loss = lambda k: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / k).mean()
    model.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    return model


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """A model of ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs``.

    Word vectors come from all documents, the network from at most ``max_rows``
    labelled ones, taken by a hash of doc_id. Null labels and keys are left out.
    """
    vectors = word_vectors(docs)
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna().distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = document_vectors(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("quality"), pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), SIZE).cast(pa.list_(pa.float64()))], ["doc_id", "quality", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").mapInArrow(pool, "doc_id long, quality double, x array<double>").toPandas()
    rows = rows.sort_values(["doc_id", "quality"], kind="stable")  # the same sums in every run
    x = np.array(rows["x"].tolist()).reshape(-1, SIZE)
    return train(vectors, x, rows["quality"].to_numpy(float))


def scored(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``column`` (replaced if it is there). Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column(column, pa.array(shared.value.score(batch.column("text"))))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))
