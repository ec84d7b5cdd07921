"""Physical plans: no Python row evaluation, no Cartesian products, hits shuffled once."""

import pytest

from arenalake.functions.stats import STATS
from arenalake.operators import audit, battle_rules, catalog, deciding
from arenalake.operators import battle as bat
from arenalake.operators import commands as cmd
from arenalake.operators import match_reports as rep
from arenalake.operators import rosters as ros
from arenalake.plans import catalog_jobs, match_context, match_jobs, match_report_jobs, report_jobs
from arenalake.plans.match_context import MatchContext
from arenalake.session import materialize
from arenalake.sources.schemas import RAW_SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    catalog_jobs.catalog_rejects, catalog_jobs.resolve_names, report_jobs.top_type_combos, report_jobs.audit_changes,
    match_jobs.roster_validation, match_jobs.command_normalize, match_jobs.double_hp,
])
def test_no_python_evaluation_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_parts_of_names_are_never_broadcast(spark):
    entities = spark.range(9).selectExpr("id", "concat('Mirabo', id) AS name")
    plan = _plan(ros.resolve_names(spark.createDataFrame([("mira_o",)], "entity_name string"), entities))
    assert plan.count("SortMergeJoin [part") == 2
    assert "BroadcastHashJoin [part" not in plan


def test_versions_of_matches_are_never_broadcast(spark):
    entities = spark.range(1).selectExpr(
        "id", "'Mirabo' AS name", "'Fire' AS type1", "'Bug' AS type2", *[f"10L AS {s}" for s in [*STATS, "generation", "legendary"]],
        "'dataset' AS source_tag",
    )
    rosters = spark.range(2).selectExpr("id AS team_slot_id", "id AS match_id", "'Player 1' AS player_name", "1L AS team_order", "0L AS entity_id")
    numbered = spark.range(4).selectExpr(
        "id AS command_id", "id % 2 AS match_id", "'Player 1' AS player_name", "if(id < 2, 'GODMODE', 'NERF') AS code",
        "timestamp_ntz'2026-01-01 00:00:00' AS entered_at", "'ok' AS status", "id div 2 + 1 AS audit_id",
    )
    state = cmd.initial_state(rosters, entities)
    _, slots = deciding.states_without_each(numbered, state, rosters, spark.range(1).selectExpr("id AS base_id"))
    plan = _plan(slots)
    assert "SortMergeJoin [match_id" in plan and "BroadcastHashJoin [match_id" not in plan
    assert slots.count() == 6


def test_seasons_of_matches_are_never_broadcast(spark, monkeypatch):
    class Context:
        rosters = spark.range(6).selectExpr("id % 3 AS match_id", "id AS entity_id")
        matches = spark.range(3).selectExpr("id AS match_id", "'S1' AS season")

    monkeypatch.setattr(match_report_jobs, "MatchContext", lambda *_: Context)
    counted = match_report_jobs.approx_distinct_fielded(spark, "")
    assert "SortMergeJoin [match_id" in _plan(counted)
    assert [tuple(r) for r in counted.collect()] == [("S1", 6)]


class Tables:
    """Two matches of one entity each side, with a command and a hit."""

    def __init__(self, spark):
        numbers = ", ".join(f"10L AS {s}" for s in [*STATS, "generation", "legendary", "current_hp"])
        self.entities = spark.range(2).selectExpr(
            "id", "concat('Mirabo', id) AS name", "'Fire' AS type1", "'Bug' AS type2", *numbers.split(", "), "'dataset' AS source_tag"
        )
        self.lines = spark.range(2).selectExpr(
            "id AS row_no", "'1' AS release", "concat('Mirabo', id) AS name", "'Fire' AS type_1", "'Bug' AS type_2",
            *[f"'10' AS {s}" for s in [*STATS, "generation"]], "'true' AS legendary",
        )
        self.matches = spark.range(2).selectExpr("id AS match_id")
        side = "concat('Player ', id % 2 + 1) AS player_name"
        self.picks = spark.range(4).selectExpr(
            "id AS pick_id", "id div 2 AS match_id", side, "1L AS pick_order", "concat('Mirabo', id % 2) AS entity_name")
        self.resolved = self.entities.selectExpr("name AS entity_name", "id AS entity_id")
        self.rosters = spark.range(4).selectExpr("id AS team_slot_id", "id div 2 AS match_id", side, "1L AS team_order", "id % 2 AS entity_id")
        self.commands = spark.range(2).selectExpr(
            "id AS command_id", "id AS match_id", "'Player 1' AS player_name", "if(id = 0, 'NERF', 'LEGENDARY') AS code",
            "timestamp_ntz'2026-01-01 00:00:00' AS entered_at", "'ok' AS status")
        self.initial = self.matches.crossJoin(self.entities.hint("broadcast")).selectExpr("*", "1L AS p1_order", "2L AS p2_order")
        self.state = self.initial.select(*cmd.STATE_COLUMNS)
        self.hits = spark.range(2).selectExpr(
            "id AS hit_id", "id AS match_id", "1L AS turn_no", "'Player 1' AS actor_player", "'Mirabo0' AS actor_name",
            "'Player 2' AS target_player", "'Mirabo1' AS target_name", "10L AS damage")
        self.decided = self.matches.selectExpr("match_id", "'Player 1' AS winner")
        self.fought = bat.resolve_entities(self.hits, self.state)
        self.replayed = bat.replay_hits(self.fought)
        self.base_id = spark.range(1).selectExpr("id AS base_id")


@pytest.mark.parametrize("result, rows", [
    (lambda t: catalog.ingest_lines(t.lines)[0], 2),
    (lambda t: ros.roster_validation(t.matches, t.picks), 2),
    (lambda t: ros.roster_build(t.picks, ros.roster_validation(t.matches, t.picks), t.resolved)[0], 4),
    (lambda t: cmd.initial_state(t.rosters, t.entities), 4),
    (lambda t: cmd.apply_commands(t.initial, t.rosters, t.commands, t.base_id), 2),
    (lambda t: cmd.halve_stats(t.initial, t.commands), 4),
    (lambda t: cmd.inject_entity(t.commands, t.rosters), 1),
    (lambda t: t.fought, 2),
    (lambda t: bat.apply_damage(t.state, t.fought), 4),
    (lambda t: bat.active_member(t.rosters, t.state), 4),
    (lambda t: bat.match_outcomes(t.rosters, t.state), 2),
    (lambda t: bat.clear_matches(t.rosters, t.matches.filter("match_id = 0")), 2),
    (lambda t: audit.audit_changes(t.state, t.entities, ["match_id"]), 0),
    (lambda t: rep.entity_win_rates(t.rosters, t.decided), 2),
    (lambda t: rep.cheat_win_rates(t.commands, t.decided), 2),
    (lambda t: rep.entity_damage_taken(t.replayed, t.state), 1),
    (lambda t: rep.entity_survival(t.rosters, t.decided, bat.knockout_events(t.replayed), t.state), 2),
    (lambda t: battle_rules.rule_violations(t.hits, battle_rules.line_ups(t.rosters, t.state, t.replayed)), 0),
])
def test_tables_that_grow_with_matches_are_never_broadcast(spark, result, rows):
    found = result(Tables(spark))
    joins = [line for line in _plan(found).splitlines() if "HashJoin" in line and "_bucket" not in line]
    assert not joins
    assert found.count() == rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The match tables of a folder without rows, and the plans by which they were stored."""
    root, plans = str(tmp_path_factory.mktemp("tables")), []
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(match_context, "materialize", lambda df: plans.append(_plan(df)) or materialize(df))
        yield MatchContext(spark, root), plans


@pytest.mark.parametrize("job", [
    match_report_jobs.approx_top_picked,
    match_jobs.clone_strongest,
    match_report_jobs.damage_check,
    match_report_jobs.effect_label_counts,
    match_jobs.first_mover,
    match_jobs.inject_entity,
    match_jobs.knockout_events,
    match_jobs.label_effect,
])
def test_whole_jobs_broadcast_only_type_effects_and_offsets(spark, monkeypatch, stored, job):
    context, plans = stored
    for jobs in (match_jobs, match_report_jobs):
        monkeypatch.setattr(jobs, "MatchContext", lambda *_: context)
    last = _plan(job(spark, context.root))
    joins = [line for plan in [*plans, last] for line in plan.splitlines() if "HashJoin" in line]
    assert len(plans) >= 3
    assert not [line for line in joins if not any(key in line for key in ("_bucket", "_a1", "_a2"))]


def test_hits_are_shuffled_once_by_match(spark, sf001):
    ctx = MatchContext(spark, sf001)
    ctx.state.count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(bat.replay_hits(bat.damaging_hits(bat.resolve_entities(ctx.match_hits, ctx.state))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    hit_exchanges = [line for line in plan.splitlines() if "Exchange" in line and "hit_id" in line]
    assert not hit_exchanges
    assert plan.count("REPARTITION_BY_COL") == 1


def test_event_log_reads_and_shuffles_resolved_hits_once(spark, sf001):
    ctx = MatchContext(spark, sf001)
    ctx.resolved_hits.count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ctx.event_log)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_release_filter_and_column_pruning_reach_the_scan(spark, sf001):
    plan = _plan(catalog_jobs.entity_totals(spark, sf001))
    assert "EqualTo(release,2026.2)" in plan
    assert "flavor" not in plan
