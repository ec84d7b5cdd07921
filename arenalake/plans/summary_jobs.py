"""The whole match job, run over all matches or one day at a time.

``match_summary_job`` builds rosters, applies commands, replays the battle,
audits the state and decides outcomes, writes every table, and returns one
summary row per match. ``daily_match_upsert_job`` runs the same chain for the
matches that started on one day and replaces that day's partition of each
table, so daily runs, reruns and a full run leave the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as K
from ..operators import audit as aud
from ..operators.catalog import snapshot_columns
from ..session import work_folder
from ..sources.store import TableStore
from . import inputs
from .match_context import MatchContext

SUMMARY_COLUMNS = [
    "match_id", "status", "valid", "playable", "winner", "commands_applied", "hits", "knockouts", "p1_damage", "p2_damage",
]


def match_tables(ctx: MatchContext) -> dict[str, DataFrame]:
    """Every table the match job writes, keyed by table name.

    Roster slots are keyed by (match_id, player_name, team_order): a slot
    number ranked over all matches could not be reproduced by a run over one
    day's matches.
    """
    return {
        "rosters": ctx.final_rosters.drop("team_slot_id"),
        "state": ctx.state,
        "audit_log": ctx.audit,
        "event_log": ctx.event_log,
        "audit_report": aud.audit_changes(ctx.state, snapshot_columns(ctx.entities), keys=["match_id"]),
        "outcomes": ctx.outcomes,
    }


def summarize(matches: DataFrame, validation: DataFrame, tables: dict[str, DataFrame], replayed: DataFrame) -> DataFrame:
    """One row per match from the written tables (zero counts when nothing applies)."""
    playable = tables["rosters"].select("match_id").distinct().withColumn("playable", F.lit(True))
    applied = tables["audit_log"].groupBy("match_id").agg(F.count(F.lit(1)).alias("commands_applied"))
    hit_stats = replayed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("target_hp_after") == 0).alias("knockouts"),
        F.sum(F.when(F.col("actor_player") == K.PLAYER_1, F.col("damage")).otherwise(0)).alias("p1_damage"),
        F.sum(F.when(F.col("actor_player") == K.PLAYER_2, F.col("damage")).otherwise(0)).alias("p2_damage"),
    )
    joined = (
        matches.select("match_id", "status")
        .join(validation.select("match_id", "valid"), "match_id", "left")
        .join(playable, "match_id", "left")
        .join(tables["outcomes"], "match_id", "left")
        .join(applied, "match_id", "left")
        .join(hit_stats, "match_id", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "match_id", "status", F.coalesce("valid", F.lit(False)).alias("valid"),
        F.coalesce("playable", F.lit(False)).alias("playable"), "winner",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in SUMMARY_COLUMNS[5:]],
    )


def match_summary_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the whole match chain for all matches; write every table; return the summary."""
    ctx = MatchContext(spark, root)
    store = TableStore(spark, out)
    written = {name: store.replace(name, df) for name, df in match_tables(ctx).items()}
    summary = summarize(ctx.matches, ctx.validation, written, ctx.replayed)
    return store.replace("match_summary", summary)


def match_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return match_summary_job(spark, root, out or work_folder(spark, "match_summary"))


def daily_match_upsert_job(spark: SparkSession, root: str, out: str, day: dt.date) -> DataFrame:
    """Process the matches that started on ``day`` and upsert their rows by day.

    Every written table is partitioned by the match's start day, and exactly that
    day's partition is replaced, also by an empty one: a rerun neither repeats
    rows nor keeps old ones, and other days stay untouched.
    """
    matches = inputs.matches(spark, root).filter(F.to_date("started_at") == F.lit(day))
    ctx = MatchContext(spark, root, matches=matches)
    store = TableStore(spark, out)
    for name, df in match_tables(ctx).items():
        store.replace_partition(name, df, "day", day)
    tables = {name: store.read_keyed(name).filter(F.col("day") == F.lit(day)).drop("day")
              for name in ("rosters", "audit_log", "outcomes")}
    summary = summarize(ctx.matches, ctx.validation, tables, ctx.replayed)
    store.replace_partition("match_summary", summary, "day", day)
    return store.read_keyed("match_summary").filter(F.col("day") == F.lit(day)).drop("day")


def daily_match_upsert(spark: SparkSession, root: str, day: dt.date | str | None = None, out: str | None = None) -> DataFrame:
    """One day's run; without ``day``, the day of the earliest match."""
    if day is None:
        day = inputs.matches(spark, root).agg(F.min(F.to_date("started_at"))).first()[0]
    elif isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return daily_match_upsert_job(spark, root, out or work_folder(spark, "daily_match_upsert"), day)
