"""Reports over rosters, commands, replayed hits and outcomes of many matches.

Tables that grow with the matches meet in sort-merge joins by hint: stored, they
look small to Spark, and a broadcast would pass them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.stats import total_stats


def entity_pick_rates(rosters: DataFrame, entities: DataFrame) -> DataFrame:
    """How often each entity is fielded: matches, sides and share of all matches.

    Distinct counts are computed by first reducing to distinct (entity, match)
    and (entity, match, player) keys, which spreads even the most popular
    entity over many tasks before the final per-entity count.
    """
    total = rosters.agg(F.countDistinct("match_id").alias("_all"))
    per_match = rosters.select("entity_id", "match_id").distinct().groupBy("entity_id").agg(F.count(F.lit(1)).alias("matches"))
    per_side = rosters.select("entity_id", "match_id", "player_name").distinct().groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("sides"))
    names = entities.select(F.col("id").alias("entity_id"), "name")
    return (
        per_match.join(per_side, "entity_id")
        .join(names, "entity_id", "left")
        .crossJoin(F.broadcast(total))
        .select("entity_id", "name", F.col("matches").cast("long"), F.col("sides").cast("long"),
                (F.col("matches") / F.col("_all")).cast("double").alias("pick_share"))
    )


def _rate(wins: str, sides: str) -> F.Column:
    return (F.col(wins) / F.col(sides)).cast("double")


def entity_win_rates(rosters: DataFrame, decided: DataFrame) -> DataFrame:
    """Win rate of each entity over the decided matches it was fielded in."""
    sides = rosters.join(decided.hint("merge"), "match_id").select("match_id", "player_name", "entity_id", "winner").distinct()
    return sides.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("sides"), F.count_if(F.col("player_name") == F.col("winner")).alias("wins")
    ).select("entity_id", F.col("sides").cast("long"), F.col("wins").cast("long"), _rate("wins", "sides").alias("win_rate"))


def command_usage(cmds: DataFrame) -> DataFrame:
    """Commands per (status, code): commands, matches and sides using them."""
    return cmds.groupBy("status", "code").agg(
        F.countDistinct("command_id").alias("n"),
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct("match_id", "player_name").alias("sides"),
    )


def cheat_win_rates(cmds: DataFrame, decided: DataFrame) -> DataFrame:
    """Per cheat code: sides of decided matches that used it and how many of them won."""
    sides = (
        cmds.filter(F.col("status") == "ok")
        .join(decided.hint("merge"), "match_id")
        .select("code", "match_id", "player_name", "winner")
        .distinct()
    )
    return sides.groupBy("code").agg(
        F.count(F.lit(1)).alias("sides"), F.count_if(F.col("player_name") == F.col("winner")).alias("wins")
    ).select("code", F.col("sides").cast("long"), F.col("wins").cast("long"), _rate("wins", "sides").alias("win_rate"))


def type_pair_damage(replayed: DataFrame) -> DataFrame:
    """Replayed damage by attacker type1 against defender type1; hits whose actor is no entity of the match don't count."""
    rows = replayed.filter(F.col("actor_id").isNotNull()).select(
        F.col("actor_type1").alias("attacker_type"), F.col("target_type1").alias("defender_type"), "damage"
    )
    return rows.groupBy("attacker_type", "defender_type").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("damage").alias("total_damage")
    ).select("attacker_type", "defender_type", "hits", "total_damage",
             (F.col("total_damage") / F.col("hits")).cast("double").alias("avg_damage"))


def damage_check(scored: DataFrame) -> DataFrame:
    """Scored hits whose logged damage differs from the formula's."""
    return scored.filter(F.col("damage").isNotNull() & (F.col("damage") != F.col("expected_damage"))).select(
        "hit_id", "match_id", "damage", "expected_damage", (F.col("damage") - F.col("expected_damage")).alias("diff")
    )


LATE_AFTER_SECONDS = 300


def late_hit_report(hits: DataFrame) -> DataFrame:
    """Per logged day: hits, late arrivals (over 5 minutes), early (clock skew), longest delay.

    ``hits`` holds one row per hit_id, so plain counts are distinct counts.
    """
    # Wall-clock times are subtracted as they are: a session's time zone may skip or repeat an hour.
    between = F.col("received_at") - F.col("logged_at")
    days, hours, minutes, seconds = (F.extract(F.lit(part), between) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    delay = ((days * 24 + hours) * 60 + minutes).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")
    return hits.select(F.to_date("logged_at").alias("day"), "hit_id", delay.alias("_us")).groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("_us") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.count_if(F.col("_us") < 0).alias("early"),
        F.floor(F.max("_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    ).select("day", "hits", F.col("late").cast("long"), F.col("early").cast("long"), "max_delay_seconds")


def entity_damage_taken(replayed: DataFrame, state: DataFrame) -> DataFrame:
    """Damage absorbed per entity over all replayed battles, as logged."""
    names = state.select("match_id", F.col("id").alias("target_id"), "name")
    return (
        replayed.groupBy("match_id", "target_id").agg(F.count(F.lit(1)).alias("_h"), F.sum("damage").alias("_d"))
        .join(names.hint("merge"), ["match_id", "target_id"])
        .groupBy(F.col("target_id").alias("entity_id"))
        .agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("matches"), F.sum("_h").alias("hits"),
             F.sum("_d").alias("damage_taken"))
        .select("entity_id", "name", F.col("matches").cast("long"), F.col("hits").cast("long"), F.col("damage_taken").cast("long"))
    )


def entity_survival(rosters: DataFrame, decided: DataFrame, knockouts: DataFrame, state: DataFrame) -> DataFrame:
    """How often each fielded entity ends a decided match standing."""
    fielded = rosters.join(decided.select("match_id").hint("merge"), "match_id", "left_semi").select("match_id", "entity_id").distinct()
    ko = knockouts.select("match_id", F.col("actor").alias("name")).distinct().join(
        state.select("match_id", "name", F.col("id").alias("entity_id")).hint("merge"), ["match_id", "name"]
    ).select("match_id", "entity_id", F.lit(True).alias("_ko"))
    return fielded.join(ko.hint("merge"), ["match_id", "entity_id"], "left").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("fielded"), F.count_if(F.col("_ko")).alias("knocked_out")
    ).select("entity_id", F.col("fielded").cast("long"), F.col("knocked_out").cast("long"),
             (F.lit(1.0) - F.col("knocked_out") / F.col("fielded")).cast("double").alias("survival_rate"))


def effect_label_counts(event_log: DataFrame) -> DataFrame:
    """Logged attacks per effectiveness label (knockout rows excluded)."""
    hits_only = event_log.filter(F.col("note").isNull() | (F.col("note") != K.NOTE_FAINTED))
    return hits_only.groupBy("note").agg(F.count(F.lit(1)).alias("n"))


def strength_vs_outcome(final_rosters: DataFrame, state: DataFrame, decided: DataFrame) -> DataFrame:
    """How often the side with the higher post-command stat total wins."""
    members = final_rosters.select("match_id", "player_name", "entity_id").distinct()
    totals = state.select("match_id", F.col("id").alias("entity_id"), total_stats().alias("_t"))
    strength = members.join(totals, ["match_id", "entity_id"]).groupBy("match_id").agg(
        F.sum(F.when(F.col("player_name") == K.PLAYER_1, F.col("_t")).otherwise(0)).alias("_s1"),
        F.sum(F.when(F.col("player_name") == K.PLAYER_2, F.col("_t")).otherwise(0)).alias("_s2"),
    )
    stronger = (
        F.when(F.col("_s1") > F.col("_s2"), F.lit(K.PLAYER_1))
        .when(F.col("_s2") > F.col("_s1"), F.lit(K.PLAYER_2))
        .otherwise(F.lit("equal"))
    )
    rows = decided.join(strength, "match_id").select("match_id", "winner", stronger.alias("stronger"))
    return rows.groupBy("stronger").agg(
        F.count(F.lit(1)).alias("matches"),
        F.when(F.col("stronger") != "equal", F.count_if(F.col("stronger") == F.col("winner"))).alias("stronger_wins"),
    ).select("stronger", F.col("matches").cast("long"), F.col("stronger_wins").cast("long"))


def duplicate_deliveries(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per raw table: rows, distinct keys, keys delivered more than once, extra rows."""
    out = None
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        row = per_key.agg(
            F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("_c") > 1).alias("repeated_keys")
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.col("distinct_keys").cast("long"), F.col("repeated_keys").cast("long"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("long").alias("extra_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out
