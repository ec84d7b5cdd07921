"""Reports over all matches: pick and win rates, cheat usage, damage, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import battle as bat
from ..operators import match_reports as rep
from ..operators import sketches
from ..operators.commands import normalize_commands
from ..sources.schemas import RAW_KEYS
from ..sources.tables import read_raw
from . import inputs
from .match_context import MatchContext


def entity_pick_rates(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.entity_pick_rates(ctx.rosters, ctx.entities)


def entity_win_rates(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.entity_win_rates(ctx.rosters, ctx.decided)


def command_usage(spark: SparkSession, root: str) -> DataFrame:
    return rep.command_usage(normalize_commands(inputs.commands_by_match(spark, root)))


def cheat_win_rates(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.cheat_win_rates(ctx.commands, ctx.decided)


def type_pair_damage(spark: SparkSession, root: str) -> DataFrame:
    return rep.type_pair_damage(MatchContext(spark, root).replayed)


def damage_check(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.damage_check(bat.score_matchups(ctx.resolved_hits, ctx.effects))


def late_hit_report(spark: SparkSession, root: str) -> DataFrame:
    return rep.late_hit_report(inputs.hits(spark, root))


def entity_damage_taken(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.entity_damage_taken(ctx.replayed, ctx.state)


def entity_survival(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.entity_survival(ctx.rosters, ctx.decided, ctx.knockouts, ctx.state)


def effect_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.effect_label_counts(MatchContext(spark, root).event_log)


def strength_vs_outcome(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    return rep.strength_vs_outcome(ctx.final_rosters, ctx.state, ctx.decided)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries in each raw table, counted on the raw rows."""
    tables = {name: (read_raw(spark, root, name).select(key), key) for name, key in RAW_KEYS.items()}
    return rep.duplicate_deliveries(tables)


def approx_top_picked(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_picked(MatchContext(spark, root).rosters, k)


def approx_damage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    rows = MatchContext(spark, root).replayed.withColumnRenamed("target_type1", "defender_type")
    return sketches.approx_quantiles(rows, "defender_type", "damage")


def approx_distinct_fielded(spark: SparkSession, root: str) -> DataFrame:
    ctx = MatchContext(spark, root)
    # Stored matches look small to Spark; a broadcast would pass all of them through the driver.
    rows = ctx.rosters.join(ctx.matches.select("match_id", "season").hint("merge"), "match_id")
    return sketches.approx_distinct(rows, "season", "entity_id", "distinct_entities_estimate")
