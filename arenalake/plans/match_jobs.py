"""Match jobs: rosters, cheat commands, battle replay and outcomes for all matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..operators import audit as aud
from ..operators import battle as bat
from ..operators import commands as cmd
from ..operators import rosters as ros
from ..operators.catalog import reset_counters as reset
from ..operators.catalog import snapshot_columns
from ..operators.search import original_rows as originals
from ..session import materialize, work_folder
from ..sources.store import TableStore
from . import inputs
from .match_context import MatchContext

# -- rosters ------------------------------------------------------------------


def roster_validation(spark: SparkSession, root: str) -> DataFrame:
    return MatchContext(spark, root).validation


def roster_build_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the rosters of every playable match and the unplayable matches with a reason."""
    ctx = MatchContext(spark, root)
    store = TableStore(spark, out)
    store.replace("unplayable_matches", ctx.unplayable)
    return store.replace("rosters", ctx.rosters)


def roster_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return roster_build_job(spark, root, out or work_folder(spark, "roster_build"))


def unplayable_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches the roster job sets aside: a side without 1 to 3 picks, or a pick naming no entity."""
    return MatchContext(spark, root).unplayable


def roster_members(spark: SparkSession, root: str) -> DataFrame:
    return ros.roster_members(MatchContext(spark, root).rosters)


def next_slot(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return ros.next_slot(ctx.matches, ctx.rosters)


def strongest_member(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return ros.strongest_member(ctx.rosters, ctx.entities)


def shared_entity_matches(spark: SparkSession, root: str) -> DataFrame:
    return ros.shared_entity_matches(MatchContext(spark, root).rosters)


# -- commands -----------------------------------------------------------------


def command_normalize(spark: SparkSession, root: str) -> DataFrame:
    return cmd.normalize_commands(inputs.commands_by_match(spark, root)).drop("entered_at")


def _state0(ctx: MatchContext) -> DataFrame:
    return ctx.initial_state


def _ok_in_playable(ctx: MatchContext) -> DataFrame:
    return ctx.commands.join(ctx.playable.hint("merge"), "match_id", "left_semi")


def double_hp(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return cmd.double_hp(_state0(ctx), _ok_in_playable(ctx))


def max_defenses(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return cmd.max_defenses(_state0(ctx), _ok_in_playable(ctx))


def halve_stats(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return cmd.halve_stats(_state0(ctx), _ok_in_playable(ctx))


def clone_strongest(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return cmd.inserted_entities(ctx.applied(codes=["STEAL"]), K.TAG_STEAL)


def inject_entity(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return cmd.inject_entity(_ok_in_playable(ctx), ctx.rosters)


def command_apply_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Apply all commands; write the per-match state, final rosters and audit log.

    The fold result feeds three tables, so it is written once and the three
    are derived from the written copy rather than recomputed.
    """
    ctx = MatchContext(spark, root)
    store = TableStore(spark, out)
    applied = store.replace("applied", ctx.applied_all)
    store.replace("rosters", cmd.final_rosters(applied, ctx.rosters))
    store.replace("audit_log", cmd.audit_log(applied))
    return store.replace("state", cmd.final_state(applied))


def command_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return command_apply_job(spark, root, out or work_folder(spark, "command_apply"))


def command_audit_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit rows of every applied command, kept in the audit table and read back ordered.

    The table lies in partitions by the day a match started. A run replaces the
    days on which anything changed, so a command that arrives late takes its
    place among the others, and a run without news writes nothing.
    """
    store, ctx = TableStore(spark, out or work_folder(spark, "command_audit_log")), MatchContext(spark, root)
    days = ctx.matches.select("match_id", F.to_date("started_at").alias("day"))
    audit = materialize(ctx.audit.join(days.hint("merge"), "match_id"))
    store.create("audit_log", audit)
    known = store.read_keyed("audit_log").select(audit.columns)
    changed = [r["day"] for r in audit.exceptAll(known).union(known.exceptAll(audit)).select("day").distinct().collect()]
    rows = audit.filter(F.col("day").isin(changed)).repartition("day")
    store.upsert("audit_log", rows, ["day"])
    for day in set(changed) - {r["day"] for r in rows.select("day").distinct().collect()}:
        store.replace_partition("audit_log", rows.limit(0).drop("day"), "day", day)
    return store.read_keyed("audit_log").drop("day").orderBy("match_id", "audit_id")


def original_rows(spark: SparkSession, root: str) -> DataFrame:
    return originals(MatchContext(spark, root).state)


def reset_counters(spark: SparkSession, root: str) -> DataFrame:
    return reset(MatchContext(spark, root).state).select("match_id", "id", "hp", "current_hp")


def roster_detail(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    sheet = ctx.final_rosters.join(
        ctx.state.withColumnRenamed("id", "entity_id"), ["match_id", "entity_id"]
    ).select(
        "match_id", "player_name", "team_order", F.col("entity_id").alias("id"), "name", "type1", "type2", "hp",
        "current_hp", "attack", "defense", "sp_atk", "sp_def", "speed",
    )
    return sheet.orderBy("match_id", "player_name", "team_order")


def match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per match, each state entity that is new or differs from the catalog baseline."""
    ctx = MatchContext(spark, root)
    return aud.audit_changes(ctx.state, snapshot_columns(ctx.entities), keys=["match_id"])


# -- battle -------------------------------------------------------------------


def score_matchups(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return bat.score_matchups(ctx.resolved_hits, ctx.effects).drop("damage")


def label_effect(spark: SparkSession, root: str) -> DataFrame:
    return MatchContext(spark, root).labels


def first_mover(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return bat.first_mover(ctx.resolved_hits)


def apply_damage(spark: SparkSession, root: str) -> DataFrame:
    return MatchContext(spark, root).damaged.select("match_id", "id", "name", "current_hp")


def replay_hits(spark: SparkSession, root: str) -> DataFrame:
    return MatchContext(spark, root).replayed.select(*bat.REPLAY_COLUMNS)


def knockout_events(spark: SparkSession, root: str) -> DataFrame:
    return MatchContext(spark, root).knockouts


def unmatched_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits of playable matches whose target names no entity of the match: set aside by the log job."""
    return bat.resolved_unmatched(MatchContext(spark, root).resolved_hits)


def battle_log_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Deduplicate hits, set aside those naming no entity, replay, and write the event log."""
    ctx = MatchContext(spark, root)
    store = TableStore(spark, out)
    store.replace("unmatched_hits", bat.resolved_unmatched(ctx.resolved_hits))
    store.replace("event_log", ctx.event_log)
    return store.read("event_log").orderBy("match_id", "log_id")


def battle_log_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return battle_log_job(spark, root, out or work_folder(spark, "battle_log_build"))


def active_member(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return bat.active_member(ctx.final_rosters, ctx.damaged)


def match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return MatchContext(spark, root).outcomes


def clear_abandoned_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write rosters, event log and audit log without the abandoned matches."""
    ctx = MatchContext(spark, root)
    abandoned = ctx.matches.filter(F.col("status") == "abandoned").select("match_id")
    store = TableStore(spark, out)
    store.replace("event_log", bat.clear_matches(ctx.event_log, abandoned))
    store.replace("audit_log", bat.clear_matches(ctx.audit, abandoned))
    kept = bat.clear_matches(ctx.rosters, abandoned).select("team_slot_id", "match_id", "player_name", "team_order", "entity_id")
    return store.replace("rosters", kept)


def clear_abandoned_matches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return clear_abandoned_job(spark, root, out or work_folder(spark, "clear_abandoned_matches"))
