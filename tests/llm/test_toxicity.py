"""Toxicity on made-up texts with made-up insults, some of them disguised."""

import random

import pytest

from arenalake.llm import toxicity

INSULTS = ["grobnik", "zwaddle", "pufflok"]


def _texts(n, seed, disguise=False):
    """Half of the texts hold two insults."""
    rng = random.Random(seed)
    plain = [a + b for a in ("ta", "mer", "sol", "in", "qua") for b in ("ne", "rit", "dos", "al", "vem", "ing")]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) + rng.choice(["", "", ".", "\n"]) for _ in range(rng.randrange(8, 60))]
        if i % 2:
            for _ in range(2):
                insult = rng.choice(INSULTS)
                if disguise:
                    at = rng.randrange(2, 6)
                    insult = rng.choice([".".join(insult), insult.upper() + "!!", insult[:at] + "x" + insult[at:], insult + "ish"])
                words.insert(rng.randrange(len(words) + 1), insult)
        rows.append((i, " ".join(words), i % 2))
    return rows


def test_disguised_insults_are_known(spark):
    schema = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(_texts(400, 1), schema)
    model = toxicity.fit(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    for disguise in (False, True):
        rows = toxicity.scored(spark.createDataFrame(_texts(200, 2, disguise), schema), model, "score").collect()
        right = [(r["score"] >= 0.7) == (r["toxic"] == 1) for r in rows]
        assert sum(right) >= 0.9 * len(right)
        assert not any(r["score"] >= 0.7 for r in rows if not r["toxic"])


@pytest.mark.parametrize("labels", [[], [(0, 0), (6, None)], [(0, 1), (6, 1)], [(i, i % 2) for i in range(15)] + [(0, 1)]])
def test_odd_rows_and_few_labels(spark, odd_docs, no_docs, labels):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        rows = toxicity.scored(docs, toxicity.fit(docs, labels), "score").collect()
        assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
