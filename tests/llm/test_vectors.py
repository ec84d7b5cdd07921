"""Vector codes against a search over all entries."""

import numpy as np
import pytest

from arenalake.llm import vector_codes


def _plain(rows, parts=8, size=16, rounds=6):
    """rows: (key, whole numbers)."""
    rows = sorted(rows)
    cut = [np.split(np.array(v), parts) for _, v in rows]
    books = [[cut[i][p] for i in range(min(size, len(rows)))] for p in range(parts)]

    def pick(p, x):
        return min((int(((x - e) ** 2).sum()), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            near = [pick(p, c[p])[1] for c in cut]
            for i in range(len(books[p])):
                mine = [c[p] for c, n in zip(cut, near, strict=True) if n == i]
                if mine:
                    books[p][i] = sum(mine) // len(mine)
        # entries of a part change only after all its vectors are assigned
    out = []
    for (k, _), c in zip(rows, cut, strict=True):
        found = [pick(p, c[p]) for p in range(parts)]
        out.append((k, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    return out, ",".join(str(x) for b in books for e in b for x in e.tolist())


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_a_full_search(spark, n):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(0, 1, (n, 32)).astype("f4") + rng.integers(0, 3, (n, 1))).round(2)
    vectors[n // 2] = vectors[0]
    rows = [(i * 7 % 1000, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    bad = [(-1, None, 1, "x"), (-2, [], 1, "x"), (-3, [float("nan")] * 32, 1, "x"), (-4, [None] * 32, 1, "x"), (-5, [float("inf")] + [0.0] * 31, 1, "x")]
    docs = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    codes, books = vector_codes.compressed(docs)
    want, text = _plain([(k, np.floor(np.array(v, "f4").astype(float) * 4096).astype(int).tolist()) for k, v, _, _ in rows])
    got = codes.collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == want and books.text == text
    labels, errors = {k: g for k, _, g, _ in rows}, {k: e for k, _, e in want}
    for r in got:
        assert r["label_error"] == sum(e for k, e in errors.items() if labels[k] == labels[r["vec_id"]])


def test_no_vectors(spark):
    codes, books = vector_codes.compressed(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert codes.count() == 0 and books is None
