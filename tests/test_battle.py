import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from arenalake.operators import battle as bat
from arenalake.plans import battle_sql as sql
from arenalake.plans.match_context import MatchContext

from .oracle import _key, _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def battle(spark, data_dir, request):
    root = os.path.join(data_dir, request.param)
    ctx = MatchContext(spark, root)
    folder = tempfile.mkdtemp(prefix="battle-")
    ctx.state.write.parquet(f"{folder}/state")
    ctx.final_rosters.write.parquet(f"{folder}/final_rosters")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW state AS SELECT * FROM read_parquet('{folder}/state/*.parquet')")
    con.sql(f"CREATE VIEW final_rosters AS SELECT * FROM read_parquet('{folder}/final_rosters/*.parquet')")
    con.sql(f"CREATE VIEW hits AS SELECT * FROM read_parquet('{root}/hits.parquet')")
    return ctx, con


def _same(df, con, query):
    rel = con.sql(query)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert df.columns == list(rel.columns)
    assert len(got) == len(want)
    assert got == want


def test_apply_damage(battle):
    ctx, con = battle
    _same(ctx.damaged.select("match_id", "id", "name", "current_hp"), con, sql.APPLY_DAMAGE_SQL)


def test_replay_hits(battle):
    ctx, con = battle
    _same(ctx.replayed.select(*bat.REPLAY_COLUMNS), con, sql.REPLAY_HITS_SQL)


def test_knockout_events(battle):
    ctx, con = battle
    _same(ctx.knockouts, con, sql.KNOCKOUT_EVENTS_SQL)


def test_score_matchups(battle):
    ctx, con = battle
    _same(bat.score_matchups(ctx.resolved_hits, ctx.effects).drop("damage"), con, sql.SCORE_MATCHUPS_SQL)


def test_label_effect(battle):
    ctx, con = battle
    _same(ctx.labels, con, sql.LABEL_EFFECT_SQL)


def test_match_outcomes(battle):
    ctx, con = battle
    _same(ctx.outcomes, con, sql.MATCH_OUTCOMES_SQL)


def test_active_member(battle):
    ctx, con = battle
    _same(bat.active_member(ctx.final_rosters, ctx.damaged), con, sql.ACTIVE_MEMBER_SQL)


def test_first_mover(battle):
    ctx, con = battle
    got = bat.first_mover(ctx.resolved_hits)
    _same(got.select("match_id", "turn_no", "p1_speed", "p2_speed"), con, sql.FIRST_MOVER_SPEEDS_SQL)
    wrong = got.filter(~F.col("tie") & (
        ((F.col("p1_speed") > F.col("p2_speed")) & (F.col("first_player") != "Player 1"))
        | ((F.col("p2_speed") > F.col("p1_speed")) & (F.col("first_player") != "Player 2"))
    ))
    assert wrong.count() == 0


def test_event_log_orders_knockouts_after_their_hit(battle):
    ctx, _ = battle
    log = ctx.event_log.collect()
    by_match = {}
    for r in log:
        by_match.setdefault(r["match_id"], []).append(r)
    for rows in by_match.values():
        rows.sort(key=lambda r: r["log_id"])
        assert [r["log_id"] for r in rows] == list(range(1, len(rows) + 1))
        for prev, cur in zip(rows, rows[1:]):
            if cur["note"] == "Fainted":
                assert prev["target"] == cur["actor"] and prev["target_hp_after"] == 0
    assert len(log) == ctx.replayed.count() + ctx.knockouts.count()


def test_event_log_notes_are_the_hits_labels(battle):
    ctx, _ = battle
    labels = ctx.replayed.join(ctx.labels.select("hit_id", "note"), "hit_id", "left")
    key = ["match_id", "turn_no", "actor", "target", "damage", "target_hp_after", "note"]
    logged = ctx.event_log.filter(~F.col("note").eqNullSafe("Fainted")).select(*key)
    assert logged.exceptAll(labels.select(*key)).isEmpty()
    assert labels.select(*key).exceptAll(logged).isEmpty()
