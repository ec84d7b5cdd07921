"""Periodic runs against a search through all starts and periods."""

import random
import re

import pytest

from arenalake.llm import periodic_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(w):
    found, seen = [], set()
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and (i, length) not in seen:
                seen.add((i, length))  # the smallest period comes first
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


def _left(w, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def _made_up(seed):
    """Loops within loops, over few words."""
    rng = random.Random(seed)
    out = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("ab c é dd".split()) for _ in range(rng.randrange(1, 9))]
        part = part * rng.randrange(1, 7) + part[: rng.randrange(len(part) + 1)]
        out += part * rng.choice([1, 1, 1, 4, 5])
    return rng.choice([" ", "\n ", "\t"]).join(out)


def test_runs_equal_a_full_search(spark, odd_docs, no_docs):
    made = [_made_up(i) for i in range(700)] + [" ".join(["x"] * 3000), " ".join(["a", "b", "c"] * 900), " ".join("ab"[bin(i).count("1") % 2] for i in range(600))]
    for docs in (spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), odd_docs):
        got = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["text"]) for r in periodic_runs.periodic_runs(docs).collect())
        want = []
        for r in docs.collect():
            w = WORDS.findall(r["text"] or "")
            runs = _runs(w)
            want.append((str(r["doc_id"]), runs, _left(w, runs)))
        assert got == sorted(want)
    assert periodic_runs.periodic_runs(no_docs).count() == 0


@pytest.mark.parametrize("runs, best", [([], None), ([(0, 9, 2), (4, 18, 4), (30, 9, 2)], (0, 9, 2)), ([(0, 8, 2), (9, 13, 3)], (9, 13, 3))])
def test_most_periods(spark, runs, best):
    table = spark.createDataFrame([(runs,)], "runs array<struct<start:long,length:long,period:long>>")
    got = table.select(periodic_runs.most_periods(table["runs"]).alias("b")).first()["b"]
    assert (tuple(got) if got else None) == best
