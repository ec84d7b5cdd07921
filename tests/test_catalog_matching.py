"""Suggested names, renamed entities and balanced teams against plain Python over all pairs or teams."""

import itertools
import os

import pytest

from arenalake.operators import renames, suggestions, teams
from arenalake.operators.catalog import effect_matrix
from arenalake.plans import catalog_jobs, inputs, report_jobs

ENTITY = "id long, name string, type1 string, type2 string, hp long, attack long, defense long, " \
    "sp_atk long, sp_def long, speed long, generation long, legendary long"


def _plain(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text.strip(" \t\n\x0b\x0c\r"))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _nearest(name, entities):
    distance, _, entity_id = min((_edits(_plain(name), _plain(e)), e.encode(), i) for i, e in entities)
    return entity_id, distance


# -- suggestions ------------------------------------------------------------------

def test_suggestions_equal_all_pairs_on_made_up_names(spark):
    entities = list(enumerate(["Mirabo", "Mirabu", "É", "ab", "100%_b", "Zolu the Very Long Name of the North", "Zolu", "日本語", "q"], 1))
    names = ["mirab", "  MIRABO\t", "", "   ", "x", "é", "É ", "日本", "%", "zolu the very lnog name of teh nort", "wwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwwww", "ba", "Zulo", "Zulo"]
    got = suggestions.suggest_names(
        spark.createDataFrame([(n,) for n in [*names, None]], "entity_name string"), spark.createDataFrame(entities, "id long, name string")
    ).collect()
    assert len(got) == len(set(names))
    assert {r[0]: (r[1], r[2]) for r in got} == {n: _nearest(n, entities) for n in names}


def test_suggestions_without_a_catalog(spark):
    names = spark.createDataFrame([("abc",), ("",)], "entity_name string")
    got = suggestions.suggest_names(names, spark.createDataFrame([], "id long, name string")).collect()
    assert sorted(tuple(r) for r in got) == [("", None, None), ("abc", None, None)]


def test_pick_name_suggestions_equal_all_pairs(spark, odd):
    entities = [(r["id"], r["name"]) for r in inputs.entities(spark, odd).collect()]
    lost = {r[0] for r in catalog_jobs.resolve_names(spark, odd).filter("entity_id IS NULL").collect()}
    picks = {}
    for r in inputs.read_raw(spark, odd, "picks").collect():
        if r["entity_name"] in lost:
            picks.setdefault(r["entity_name"], set()).add(r["pick_id"])
    want = {(n, len(ids), *_nearest(n, entities)) for n, ids in picks.items()}
    got = [tuple(r) for r in catalog_jobs.pick_name_suggestions(spark, odd).collect()]
    assert want and len(got) == len(want) and set(got) == want


# -- renames ----------------------------------------------------------------------

def _renamed(old, new):
    old_names, new_names = {e["name"] for e in old}, {e["name"] for e in new}
    pairs = []
    for o in old:
        for n in new:
            likeness = sum(o[v] == n[v] for v in renames.VALUES)
            if o["name"] not in new_names and n["name"] not in old_names and likeness >= 8:
                pairs.append((-likeness, o["id"], n["id"], o["name"], n["name"]))
    used_old, used_new, taken = set(), set(), set()
    for likeness, o, n, old_name, new_name in sorted(pairs):
        if o not in used_old and n not in used_new:
            used_old.add(o), used_new.add(n), taken.add((old_name, new_name, -likeness))
    return taken


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_renamed_entities_equal_all_pairs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    old, new = [inputs.entities(spark, root, release).collect() for release in ("2026.1", "2026.2")]
    want = _renamed(old, new)
    got = [tuple(r) for r in report_jobs.renamed_entities(spark, root).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_renames_among_many_alike_entities(spark):
    """Made-up entities with few different values, so that most pairs compete."""
    def entity(i, name):
        return (i, name, "Fire", None if i % 3 else "Ice", 50 + i % 2, 60, 70 + i % 5 // 4, 80, 90, 100, 1, 0)

    old = spark.createDataFrame([entity(i, f"old{i}") for i in range(1, 30)] + [entity(40, "same")], ENTITY)
    new = spark.createDataFrame([entity(i * 7 % 31, f"new{i}") for i in range(1, 22)] + [entity(50, "same")], ENTITY)
    got = [tuple(r) for r in renames.renamed_entities(old, new).collect()]
    assert len(got) == 21 and set(got) == _renamed(old.collect(), new.collect())
    assert renames.renamed_entities(old, old).count() == 0


# -- teams ------------------------------------------------------------------------

def _best_teams(entities, effects):
    types = {a for a, _ in effects}

    def covers(e):
        hits = {("hits", t) for t in types if effects[e["type1"], t] > 1}
        return hits | {("resists", t) for t in types if effects[t, e["type1"]] * effects.get((t, e["type2"]), 1.0) < 1}

    own = {e["id"]: (covers(e), sum(e[s] for s in ("hp", "attack", "defense", "sp_atk", "sp_def", "speed"))) for e in entities}
    best = {}
    for team in itertools.combinations(sorted(own), 3):
        coverage = len(set().union(*[own[i][0] for i in team]))
        best[coverage] = min(best.get(coverage, (0, ())), (-sum(own[i][1] for i in team), team))
    return {(c, -s, *team) for c, (s, team) in best.items() if all(s < best[w][0] for w in best if w > c)}


@pytest.mark.parametrize("n", [2, 3, 60])
def test_balanced_teams_equal_all_teams(spark, odd, n):
    entities = inputs.entities(spark, odd).filter(f"id <= {n}")
    effects = effect_matrix(spark)
    want = _best_teams(entities.collect(), {(r[0], r[1]): r[2] for r in effects.collect()})
    got = [tuple(r) for r in teams.balanced_teams(entities, effects).collect()]
    assert len(got) == len(want) and set(got) == want


def test_balanced_teams_with_many_ties(spark):
    """Made-up entities of three type combinations and two totals."""
    kinds = [("Fire", None), ("Water", "Ground"), ("Ghost", "Ghost")]
    rows = [(i, f"e{i}", *kinds[i * 5 % 7 % 3], 10 + i % 2, 10, 10, 10, 10, 10, 1, 0) for i in range(1, 25)]
    entities, effects = spark.createDataFrame(rows, ENTITY), effect_matrix(spark)
    want = _best_teams(entities.collect(), {(r[0], r[1]): r[2] for r in effects.collect()})
    assert {tuple(r) for r in teams.balanced_teams(entities, effects).collect()} == want
