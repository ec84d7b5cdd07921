import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from arenalake.operators import battle as bat
from arenalake.operators import match_reports as rep
from arenalake.operators import sketches
from arenalake.operators.catalog import snapshot_columns
from arenalake.plans import battle_sql as sql
from arenalake.plans import match_jobs as mj
from arenalake.plans.match_context import MatchContext

from .oracle import _key, _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(spark, data_dir, request):
    root = os.path.join(data_dir, request.param)
    ctx = MatchContext(spark, root)
    folder = tempfile.mkdtemp(prefix="reports-")
    tables = {
        "state": ctx.state, "final_rosters": ctx.final_rosters, "rosters": ctx.rosters,
        "commands_ok": ctx.commands.filter(F.col("status") == "ok"), "baseline": snapshot_columns(ctx.entities),
    }
    con = duckdb.connect()
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    for raw in ("hits", "matches"):
        con.sql(f"CREATE VIEW {raw} AS SELECT * FROM read_parquet('{root}/{raw}.parquet')")
    return root, ctx, con


def _same(df, con, query, ordered=False):
    rel = con.sql(query)
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    if not ordered:
        want, got = sorted(want, key=_key), sorted(got, key=_key)
    assert df.columns == list(rel.columns)
    assert len(got) == len(want)
    assert got == want


def test_type_pair_damage(world):
    _, ctx, con = world
    _same(rep.type_pair_damage(ctx.replayed), con, sql.TYPE_PAIR_DAMAGE_SQL)


def test_entity_damage_taken(world):
    _, ctx, con = world
    _same(rep.entity_damage_taken(ctx.replayed, ctx.state), con, sql.ENTITY_DAMAGE_TAKEN_SQL)


def test_entity_win_rates(world):
    _, ctx, con = world
    _same(rep.entity_win_rates(ctx.rosters, ctx.decided), con, sql.ENTITY_WIN_RATES_SQL)


def test_entity_survival(world):
    _, ctx, con = world
    _same(rep.entity_survival(ctx.rosters, ctx.decided, ctx.knockouts, ctx.state), con, sql.ENTITY_SURVIVAL_SQL)


def test_cheat_win_rates(world):
    _, ctx, con = world
    _same(rep.cheat_win_rates(ctx.commands, ctx.decided), con, sql.CHEAT_WIN_RATES_SQL)


def test_strength_vs_outcome(world):
    _, ctx, con = world
    _same(rep.strength_vs_outcome(ctx.final_rosters, ctx.state, ctx.decided), con, sql.STRENGTH_VS_OUTCOME_SQL)


def test_damage_check(world):
    _, ctx, con = world
    _same(rep.damage_check(bat.score_matchups(ctx.resolved_hits, ctx.effects)), con, sql.DAMAGE_CHECK_SQL)


def test_state_readers(world):
    root, ctx, con = world
    _same(mj.roster_detail(ctx.spark, root), con, sql.ROSTER_DETAIL_SQL, ordered=True)
    _same(mj.original_rows(ctx.spark, root), con, sql.ORIGINAL_ROWS_SQL)
    _same(mj.reset_counters(ctx.spark, root), con, sql.RESET_COUNTERS_SQL)
    _same(mj.clear_abandoned_matches(ctx.spark, root), con, sql.CLEAR_ABANDONED_MATCHES_SQL)


def test_effect_label_counts_cover_every_hit_row(world):
    _, ctx, _ = world
    counts = {r["note"]: r["n"] for r in rep.effect_label_counts(ctx.event_log).collect()}
    assert sum(counts.values()) == ctx.replayed.count()
    assert "Fainted" not in counts


def test_approximations_within_their_bounds(world):
    _, ctx, _ = world
    sides = ctx.rosters.select("entity_id", "match_id", "player_name").distinct().groupBy("entity_id").count()
    exact = {r["entity_id"]: r["count"] for r in sides.collect()}
    s_total = ctx.rosters.select("match_id", "player_name").distinct().count()
    top = {r["entity_id"]: r["sides_estimate"] for r in sketches.approx_top_picked(ctx.rosters, 20).collect()}
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert len(top) == min(20, len(exact))
    for e, est in top.items():
        assert abs(est - exact[e]) <= 0.005 * s_total
        assert exact[e] >= kth - 0.01 * s_total
    for e, n in exact.items():
        if n > kth + 0.01 * s_total:
            assert e in top

    types = ctx.state.select("match_id", F.col("id").alias("target_id"), F.col("type1").alias("defender_type"))
    rows = ctx.replayed.join(types, ["match_id", "target_id"])
    by_type = {}
    for r in rows.select("defender_type", "damage").collect():
        by_type.setdefault(r["defender_type"], []).append(r["damage"])
    for r in sketches.approx_quantiles(rows, "defender_type", "damage").collect():
        values = sorted(by_type[r["defender_type"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            e = max(1, int(0.01 * n))
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(ranks) <= target + e and max(ranks) >= target - e

    fielded = ctx.rosters.join(ctx.matches.select("match_id", "season"), "match_id")
    exact_distinct = {r["season"]: r["n"] for r in fielded.groupBy("season").agg(F.countDistinct("entity_id").alias("n")).collect()}
    for r in sketches.approx_distinct(fielded, "season", "entity_id", "est").collect():
        want = exact_distinct[r["season"]]
        assert r["est"] == want if want < 1000 else abs(r["est"] - want) <= 0.02 * want
