"""Score how toxic documents are with a string-kernel machine trained on labelled sentences.

Two words are alike as far as they share subsequences of three letters. Letters
may lie apart, at a discount for each step, so an insult is still known with
characters put in, left out or drawn apart. A word is compared with some
landmarks from the training texts, which stand in for all training words
(Nyström's method), and a linear support vector machine weighs the likeness.

A sentence is as bad as its worst word. Labels belong to documents, so in bad ones
the machine learns from the sentences that it finds worst itself, and from all
sentences of the others. The worst words of a document, set against its length,
then give a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalake.llm.textbytes import slices, spread, text_bytes, words
from arenalake.session import materialize

SLICE = 1 << 20
#: Letters from the first to the last of a subsequence at most, and the discount of each.
SPAN, DECAY = 8, 0.7
#: Letter classes: 0 is skipped, 1 begins a word, then a-z, digits, and the last bytes of other letters.
CLASSES = 64
LETTERS = np.zeros(256, np.int32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(2, 28)
LETTERS[48:58] = np.arange(28, 38)
LETTERS[128:192] = 38 + np.arange(64) % 32 % 26
STEPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


def letters(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of words, each after a mark for its begin, and the word that each belongs to."""
    length = ends - begins + 1
    at, word = spread(begins - 1, length), np.repeat(np.arange(len(begins)), length)
    found = LETTERS[data[np.maximum(at, 0)]] if len(data) else np.zeros(0, np.int32)
    found[np.cumsum(length) - length] = 1
    return found[found > 0], word[found > 0]


def subsequences(found: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to step over letters: subsequences of three as numbers, their words, and their weight."""
    for i, j in STEPS:
        if len(found) > j:
            same = np.flatnonzero(word[:-j] == word[j:])
            yield (found[same] * CLASSES + found[same + i]) * CLASSES + found[same + j], word[same], DECAY ** (j + 1)


def sizes(word: np.ndarray, n: int) -> np.ndarray:
    """How large each of ``n`` words is in the space of subsequences, by its number of letters: a long word isn't more alike for it."""
    length = np.bincount(word, minlength=n)
    total = sum((j - 1) * DECAY ** (2 * j + 2) * np.maximum(length - j, 0) for j in range(2, SPAN))
    return np.sqrt(np.maximum(total, DECAY**6))


class Landmarks:
    """Likeness to fixed words, scaled and made independent of each other."""

    def __init__(self, chosen: list[str]):
        data, bounds = text_bytes(pa.array(chosen, pa.string()))
        weights = np.zeros((len(chosen), CLASSES**3), np.float32)
        for number, word, weight in subsequences(*letters(data, bounds[:-1], bounds[1:])):
            np.add.at(weights, (word, number), weight)
        self.used = np.flatnonzero(weights.any(axis=0))
        self.row = np.zeros(CLASSES**3, np.int32)
        self.row[self.used] = np.arange(1, len(self.used) + 1)
        own = weights[:, self.used].astype(float)
        size = np.sqrt(np.maximum((own * own).sum(axis=1), 1e-9))
        values, vectors = np.linalg.eigh(own @ own.T / np.outer(size, size))
        root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
        self.parts = np.concatenate((np.zeros((1, len(chosen))), own.T / size @ root))

    def features(self, chosen: list[str]) -> np.ndarray:
        data, bounds = text_bytes(pa.array(chosen, pa.string()))
        out = np.zeros((len(chosen), self.parts.shape[1]))
        found = letters(data, bounds[:-1], bounds[1:])
        for number, word, weight in subsequences(*found):
            row = self.row[number]
            hit = np.flatnonzero(row)
            np.add.at(out, word[hit], self.parts[row[hit]] * weight)
        return out / sizes(found[1], len(chosen))[:, None]

    def table(self, weights: np.ndarray) -> np.ndarray:
        """What each subsequence adds to a word's decision: the machine is linear in them, so a word needs no likeness to every landmark."""
        out = np.zeros(CLASSES**3, np.float32)
        out[self.used] = self.parts[1:] @ weights
        return out


def separate(x: np.ndarray, bad: np.ndarray, weight: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, by Newton's method."""
    x, sign = np.column_stack((x, np.ones(len(x)))), np.where(bad, 1.0, -1.0)
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1 / cost), 1e-6)
    for _ in range(50):
        inside = sign * (x @ w) < 1
        pull = x[inside].T * weight[inside]
        new = np.linalg.solve(np.diag(penalty) + pull @ x[inside], pull @ sign[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """What tasks need to score texts (about 1 MB)."""

    table: np.ndarray
    offset: float = 0.0
    #: Mean, spread and weights of the document features; the last weight is the offset.
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None

    def words(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The decision for each word; above 0: an insult."""
        found, word = letters(data, begins, ends)
        total = np.zeros(len(found) + 1, np.float32)
        for i, j in STEPS:
            if len(found) > j:
                number = (found[:-j] * CLASSES + found[i : len(found) - j + i]) * CLASSES + found[j:]
                total[: len(found) - j] += np.where(word[:-j] == word[j:], self.table[number], 0) * np.float32(DECAY ** (j + 1))
        first = np.searchsorted(word, np.arange(len(begins)))
        return (np.add.reduceat(total, first) if len(first) else total[:0]) / sizes(word, len(begins)) + self.offset

    def documents(self, column: pa.Array) -> np.ndarray:
        """Features of each text: its worst words, and how many bad ones it has for its length."""
        data, bounds = text_bytes(column)
        begins, ends, first = words(data, bounds)
        score, count = self.words(data, begins, ends), np.diff(first)
        text = np.repeat(np.arange(len(count)), count)
        order = np.lexsort((-score, text))
        place = np.arange(len(order)) - first[:-1][text]
        worst = np.full((len(count), WORST[-1] + 1), CLEAR[0])
        top = place <= WORST[-1]
        worst[text[top], place[top]] = np.clip(score[order[top]], *CLEAR)
        bad = np.bincount(text, 1 / (1 + np.exp(-4 * np.clip(score, *CLEAR))), len(count))
        return np.column_stack((worst[:, WORST], np.log1p(bad), np.log1p(count), np.log((bad + 0.1) / (count + 10))))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        x = (self.documents(column) - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))

    def calibrate(self, x: np.ndarray, bad: np.ndarray) -> None:
        """Fit the probabilities to labelled documents (logistic regression by Newton's method)."""
        self.mean, self.spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        z, w = np.column_stack(((x - self.mean) / self.spread, np.ones(len(x)))), np.zeros(x.shape[1] + 1)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + 0.03 * np.eye(len(w)), z.T @ (p - bad) + 0.03 * w)
        self.weights = w


#: Standard errors by which a word must be more frequent in toxic documents to be a first example of an insult.
SURPRISE = 5
#: Places of the worst words that are features of a document.
WORST = [0, 1, 2, 4, 7]
#: Decisions beyond these are clear: a disguised insult that passes counts as much as a plain one.
CLEAR = (-1.0, 0.5)


def _worst_words(model: ToxicityModel):
    """toxic, word, score: of each sentence its worst word; of toxic documents only the three worst that are insults, or the worst."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            data, bounds = text_bytes(batch.column("text"))
            begins, ends, first = words(data, bounds)
            score, text = model.words(data, begins, ends), np.repeat(np.arange(len(first) - 1), np.diff(first))
            stop = np.isin(data[ends - 1], list(b".!?")) | (np.append(data, 10)[ends] == 10)
            sentence = np.cumsum(np.append(True, stop[:-1] | (text[1:] != text[:-1]))[: len(text)])
            order = np.lexsort((-score, sentence))
            worst = order[np.append(True, np.diff(sentence) != 0)[: len(order)]]
            worst = worst[np.lexsort((-score[worst], text[worst]))]
            place = np.arange(len(worst)) - np.searchsorted(text[worst], text[worst])
            toxic = batch.column("toxic").to_numpy()[text[worst]]
            chosen = (toxic == 0) | (place == 0) | (place < 3) & (score[worst] > 0)
            keep = worst[chosen]
            length = ends[keep] - begins[keep]
            found = pa.StringArray.from_buffers(len(keep), pa.py_buffer(np.append(0, np.cumsum(length)).astype(np.int32)), pa.py_buffer(data[spread(begins[keep], length)]))
            yield pa.RecordBatch.from_arrays([pa.array(toxic[chosen]), found, pa.array(score[keep], pa.float32())], ["toxic", "word", "score"])

    return run


def _telling_words(rows: DataFrame, n: int) -> tuple[list[str], list[str]]:
    """The ``n`` words most typical of toxic documents, and common words of the others (ten times as many)."""
    seen = rows.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"))).alias("word"))
    seen = seen.filter((F.col("word") != "") & (F.octet_length("word") <= 64))
    counts = seen.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = F.lit(float(total[1])), F.lit(float(total[0]))
    share = (F.col("a") + F.col("b")) / (bad + good)
    surprise = (F.col("a") / bad - F.col("b") / good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
    typical = counts.filter(surprise >= SURPRISE).orderBy(surprise.desc(), "word").limit(n).collect()
    common = counts.filter("b > a").orderBy(F.desc("b"), "word").limit(10 * n).collect()
    return [r["word"] for r in typical], [r["word"] for r in common]


def fit(docs: DataFrame, labels: DataFrame, landmarks: int = 48, rounds: int = 2, max_rows: int = 20_000, max_words: int = 100_000) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic 0 or 1) from the texts of ``docs``.

    It learns from at most ``max_rows`` labelled documents, taken by a hash of
    doc_id, and in each round from the ``max_words`` words that look worst in them.
    Null labels and keys are left out. Without labels every score is one half; with
    one label only, or no word that toxic documents share, near that label's share.
    """
    known = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).dropna().distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text"))
    model = ToxicityModel(np.zeros(CLASSES**3, np.float32))
    typical, common = _telling_words(rows, landmarks) if rows.select("toxic").distinct().count() == 2 else ([], [])
    if typical:
        kernel = Landmarks((typical + common)[:landmarks])
        chosen, bad, times = typical + common, np.arange(len(typical) + len(common)) < len(typical), np.ones(len(typical) + len(common))
        for step in range(rounds + 1):
            weight = times * np.where(bad, 1000 / times[bad].sum(), 1000 / max(times[~bad].sum(), 1))
            weights, offset = separate(kernel.features(chosen), bad, weight)
            model = ToxicityModel(kernel.table(weights), offset)
            if step < rounds:
                found = rows.mapInArrow(_worst_words(model), "toxic long, word string, score float")
                found = found.groupBy("toxic", "word").agg(F.max("score").alias("score"), F.count("*").alias("n")).orderBy(F.desc("score"), "word", "toxic").limit(max_words).toPandas()
                chosen, bad = found["word"].tolist(), found["toxic"].to_numpy() == 1
                times = found["n"].to_numpy(float)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            x = model.documents(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, x.T)], ["toxic", *names])

    names = [f"x{i}" for i in range(len(WORST) + 3)]
    found = rows.mapInArrow(pool, "toxic long, " + ", ".join(f"{n} double" for n in names)).toPandas()
    found = found.sort_values(list(found.columns), kind="stable")  # the same sums in every run
    model.calibrate(found[names].to_numpy(float).reshape(-1, len(names)), found["toxic"].to_numpy(float))
    return model


def scored(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability of being toxic in ``column`` (replaced if it is there). Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            yield batch.append_column(column, pa.array(shared.value.score(batch.column("text"))))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))
