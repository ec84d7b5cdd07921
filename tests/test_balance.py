"""Counters, ratings, rule checks and release comparisons against plain Python."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from arenalake.operators import battle_rules, counters
from arenalake.operators.catalog import effect_matrix
from arenalake.plans import inputs
from arenalake.plans.match_context import MatchContext

P1, P2 = "Player 1", "Player 2"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def battle(spark, data_dir, request):
    return MatchContext(spark, os.path.join(data_dir, request.param))


def _effects(spark):
    return {(r[0], r[1]): r[2] for r in effect_matrix(spark).collect()}


def _damage(effects, attacker, defender, roll=1.0):
    m = effects.get((attacker["type1"], defender["type1"]), 1.0) * effects.get((attacker["type1"], defender["type2"]), 1.0)
    return max(1, math.floor(max(1.0, attacker["attack"] - defender["defense"] / 2) * m * roll))


# -- counters -------------------------------------------------------------------

@pytest.mark.parametrize("n", [1, 3, 500])
def test_counters_equal_all_pairs(spark, data_dir, n):
    entities = inputs.entities(spark, os.path.join(data_dir, "odd"), "2026.2")
    rows, effects = entities.collect(), _effects(spark)
    want = set()
    for d in rows:
        ranked = sorted((-_damage(effects, a, d), -a["attack"], -a["speed"], a["id"]) for a in rows)[:n]
        want |= {(d["id"], i + 1, r[3], -r[0]) for i, r in enumerate(ranked)}
    got = [tuple(r) for r in counters.counter_picks(entities, effect_matrix(spark), n).collect()]
    assert len(got) == len(want) and set(got) == want


# -- rules of turns ---------------------------------------------------------------

def _violations(rosters, state, hits):
    """Play each match hit by hit."""
    members, slots = defaultdict(dict), defaultdict(list)
    for s in state:
        members[s["match_id"]][s["id"]] = dict(s.asDict())
    for r in rosters:
        slots[r["match_id"], r["player_name"]].append((r["team_order"], r["entity_id"]))
    by_match, found = defaultdict(dict), {}
    for h in hits:
        by_match[h["match_id"]][h["hit_id"]] = h
    for match, own in by_match.items():
        alive = members[match]
        by_name = {m["name"]: m for m in alive.values()}
        turns = defaultdict(list)

        def active(player):
            return next((alive[i] for _, i in sorted(slots[match, player]) if alive[i]["current_hp"] > 0), None)

        for _, h in sorted(own.items()):
            a, b, turn = active(P1), active(P2), turns[h["turn_no"]]
            actor, target = (a, b) if h["actor_player"] == P1 else (b, a)
            if not a or not b:
                v = "after_end"
            elif h["actor_name"] is not None and h["actor_name"] != actor["name"]:
                v = "wrong_actor"
            elif h["target_player"] == h["actor_player"] or h["target_name"] != target["name"]:
                v = "wrong_target"
            elif any(p == h["actor_player"] or fell for p, fell in turn):
                v = "turn_over"
            elif not turn and target["speed"] > actor["speed"]:
                v = "wrong_order"
            else:
                v = None
            if v:
                found[h["hit_id"]] = (match, h["turn_no"], v)
            struck, fell = by_name.get(h["target_name"]), False
            if struck and h["damage"] is not None:
                fell = 0 < struck["current_hp"] <= h["damage"]
                struck["current_hp"] = max(0, struck["current_hp"] - h["damage"])
            turn.append((h["actor_player"], fell))
    return found


def test_rule_check_equals_play_by_play(battle):
    slots = battle_rules.line_ups(battle.final_rosters, battle.state, battle.replayed)
    got = battle_rules.rule_violations(battle.resolved_hits, slots).collect()
    want = _violations(battle.final_rosters.collect(), battle.state.collect(), battle.match_hits.collect())
    assert {r["hit_id"]: (r["match_id"], r["turn_no"], r["violation"]) for r in got} == want
    assert len(got) == len(want) and {v for _, _, v in want.values()} >= {"after_end", "wrong_actor", "wrong_target", "turn_over"}


def test_every_rule_and_which_comes_first(spark):
    """Made-up match: a fast A and a slow B for Player 1 against C."""
    rosters = spark.createDataFrame([(1, P1, 1, 10), (1, P1, 2, 11), (1, P2, 1, 12), (1, P2, 2, 13)], "match_id long, player_name string, team_order long, entity_id long")
    state = spark.createDataFrame([(1, 10, "A", 50, 9), (1, 11, "B", 50, 1), (1, 12, "C", 50, 5), (1, 13, "D", 0, 99)], "match_id long, id long, name string, current_hp long, speed long")
    rows = [  # hit, turn, attacker's player and name, target's player and name, who falls, rule
        (1, 1, P1, "A", P2, "C", None, None),
        (2, 1, P2, "C", P1, "A", 10, None),
        (3, 1, P1, "B", P2, "C", None, "turn_over"),
        (4, 2, P1, "B", P2, "C", None, "wrong_order"),
        (5, 2, P2, None, P1, "B", None, None),
        (6, 3, P2, "C", P1, "A", None, "wrong_target"),
        (7, 3, P2, "C", P2, "C", None, "wrong_target"),
        (8, 3, P2, "c", P1, "A", None, "wrong_actor"),
        (9, 3, P2, "C", P1, "B", None, "turn_over"),
        (10, 4, P2, "C", P1, "B", 11, None),
        (11, 4, P2, "x", P1, "B", None, "after_end"),
    ]
    hits = spark.createDataFrame([(1, *r[:6]) for r in rows], "match_id long, hit_id long, turn_no long, actor_player string, actor_name string, target_player string, target_name string")
    falls = spark.createDataFrame([(1, r[6], r[0], 0) for r in rows if r[6]], "match_id long, target_id long, hit_id long, target_hp_after long")
    got = battle_rules.rule_violations(hits, battle_rules.line_ups(rosters, state, falls)).collect()
    assert {r["hit_id"]: r["violation"] for r in got} == {r[0]: r[7] for r in rows if r[7]}


# -- ratings ----------------------------------------------------------------------

def _solve(rosters, decided):
    """Newton's method on the whole matrix."""
    won = {r["match_id"]: r["winner"] == P1 for r in decided}
    slots = {(r["match_id"], r["entity_id"], r["player_name"]) for r in rosters if r["match_id"] in won}
    rows, ids = {m: i for i, m in enumerate(won)}, {e: i for i, e in enumerate(sorted({s[1] for s in slots}))}
    x, y = np.zeros((len(rows), len(ids) + 1)), np.array([*won.values()], float)
    x[:, -1] = 1
    for m, e, p in slots:
        x[rows[m], ids[e]] += 1 if p == P1 else -1
    t = np.zeros(len(ids) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ t))
        t -= np.linalg.solve(np.eye(len(t)) + (x.T * (p * (1 - p))) @ x, t + x.T @ (p - y))
    count = {e: len({s[0] for s in slots if s[1] == e}) for e in ids}
    return {e: (count[e], math.exp(t[i])) for e, i in ids.items()}


# -- two releases -------------------------------------------------------------------

def _winners(ctx, effects):
    state = {(s["match_id"], s["id"]): dict(s.asDict()) for s in ctx.state.collect()}
    by_name = {(m, s["name"]): s for (m, _), s in state.items()}
    for h in {h["hit_id"]: h for h in ctx.match_hits.collect()}.values():
        a, b = by_name.get((h["match_id"], h["actor_name"])), by_name.get((h["match_id"], h["target_name"]))
        if a and b and h["roll"] is not None:
            b["current_hp"] -= _damage(effects, a, b, h["roll"])
    alive = defaultdict(set)
    for r in ctx.final_rosters.collect():
        alive[r["match_id"]] |= {r["player_name"]} if state[r["match_id"], r["entity_id"]]["current_hp"] > 0 else set()
    return {m: P2 if P1 not in a else P1 if P2 not in a else None for m, a in alive.items()}


# -- deciding commands ----------------------------------------------------------------
