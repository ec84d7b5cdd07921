"""Rosters: validate picks, resolve names to entities, number roster slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import PLAYER_1, PLAYER_2
from ..functions.ids import range_bucket, sequential_ids
from ..functions.text import ascii_lower, like_pattern
from .search import with_total

MIN_PICKS, MAX_PICKS = 1, 3
UNPLAYABLE_SIZE = "bad_size"
UNPLAYABLE_UNRESOLVED = "unresolved_name"


def roster_validation(matches: DataFrame, picks: DataFrame) -> DataFrame:
    """Per match: picks of each player and whether both picked 1 to 3.

    ``picks`` must hold one row per pick_id. Picks of unknown matches are ignored.
    Stored match ids look small to Spark, so a hint keeps them out of broadcasts.
    """
    per_match = picks.groupBy("match_id").agg(
        F.count_if(F.col("player_name") == PLAYER_1).alias("p1_picks"),
        F.count_if(F.col("player_name") == PLAYER_2).alias("p2_picks"),
    )
    out = matches.select("match_id").join(per_match.hint("merge"), "match_id", "left").select(
        "match_id",
        F.coalesce("p1_picks", F.lit(0)).cast("long").alias("p1_picks"),
        F.coalesce("p2_picks", F.lit(0)).cast("long").alias("p2_picks"),
    )
    return out.withColumn(
        "valid", F.col("p1_picks").between(MIN_PICKS, MAX_PICKS) & F.col("p2_picks").between(MIN_PICKS, MAX_PICKS)
    )


def _ngrams(text: F.Column, size: F.Column) -> F.Column:
    """All substrings of ``size`` characters (empty when the text is shorter)."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length(text) - size + 1), lambda i: F.substring(text, i, size))
    return F.when(F.char_length(text) >= size, grams).otherwise(F.array().cast("array<string>"))


# Longest part of an entity name that is indexed.
PART_LENGTH = 32


def _parts(text: F.Column) -> F.Column:
    """The distinct substrings of ``text``, up to PART_LENGTH characters long."""
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(PART_LENGTH)), lambda n: _ngrams(text, n))))


def resolve_names(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Map each submitted name to the entity a name search finds first.

    The answer for a name is the id of the entity with the smallest name
    (binary order) among those whose name contains it under the search rules
    (ASCII case folded, ``%`` and ``_`` wildcards); null when none does.

    Comparing every name with every entity would cost names x catalog. Instead
    the smallest name is kept for each part of the entity names, and a submitted
    text is looked up among the parts: one row a text, however many entities
    contain it. Texts with wildcards, or longer than any indexed part, meet the
    entities that hold their longest literal run (as far as parts go) and are
    checked with LIKE. Texts with no literal character match every name of at
    least as many characters as they have ``_``, answered from the smallest
    name of each length.

    A name has many parts, which Spark's size estimate does not see, so joins
    with the parts are sort-merge joins: a broadcast would pass all of them
    through the driver. The found names grow with the picks and are joined alike.
    """
    ent = entities.select("id", "name")
    index = ent.select("id", "name", F.explode(_parts(ascii_lower(F.col("name")))).alias("part"))
    smallest = index.groupBy("part").agg(F.min_by("id", "name").alias("entity_id"))

    pats = names.select("entity_name").distinct().withColumn("lpat", ascii_lower(F.col("entity_name")))
    runs = F.transform(F.split("lpat", "[%_]"), lambda s: F.struct(F.char_length(s).alias("n"), s.alias("run")))
    pats = pats.withColumn("part", F.substring(F.array_max(runs)["run"], 1, PART_LENGTH))
    literal, whole = pats.filter(F.col("part") != ""), F.col("part") == F.col("lpat")
    looked_up = literal.filter(whole).join(smallest.hint("merge"), "part").select("entity_name", "entity_id")
    compared = (
        literal.filter(~whole)
        .join(index.hint("merge"), "part")
        .filter(F.like(ascii_lower(F.col("name")), like_pattern(F.col("lpat"))))
        .groupBy("entity_name")
        .agg(F.min_by("id", "name").alias("entity_id"))
    )

    # Texts made only of wildcards: the smallest name with at least k characters.
    wild = pats.filter(F.col("part") == "").select(
        "entity_name", (F.char_length("lpat") - F.char_length(F.regexp_replace("lpat", "_", ""))).alias("k")
    )
    by_length = ent.groupBy(F.char_length("name").alias("len")).agg(F.min_by("id", "name").alias("id"), F.min("name").alias("name"))
    wild_ids = (
        wild.join(F.broadcast(by_length), F.col("len") >= F.col("k"), "inner")
        .groupBy("entity_name")
        .agg(F.min_by("id", "name").alias("entity_id"))
    )
    found = looked_up.unionByName(compared).unionByName(wild_ids)
    return pats.select("entity_name").join(found.hint("merge"), "entity_name", "left").select(
        "entity_name", F.col("entity_id").cast("long").alias("entity_id")
    )


def resolve_names_exact(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Map each submitted name to the entity with exactly that name (an equi-join)."""
    return names.select("entity_name").distinct().join(
        entities.select(F.col("name").alias("entity_name"), F.col("id").alias("entity_id")), "entity_name", "left"
    )


def roster_build(picks: DataFrame, validation: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rosters, unplayable) from deduplicated picks.

    A match is playable when both sides picked 1 to 3 entities and every pick
    resolves. Roster rows: match_id, player_name, team_order (rank of
    pick_order, ties by pick_id), entity_id and team_slot_id, the rank of
    (match_id, player_name, team_order) over all rows. ``unplayable`` lists
    the other matches with a reason. Names and matches grow with the picks, so
    they meet them in sort-merge joins, not in broadcasts.
    """
    with_ids = picks.join(resolved.hint("merge"), "entity_name", "left")
    unresolved = with_ids.filter(F.col("entity_id").isNull()).select("match_id").distinct()
    status = validation.join(unresolved.withColumn("has_unresolved", F.lit(True)).hint("merge"), "match_id", "left").select(
        "match_id",
        F.when(~F.col("valid"), F.lit(UNPLAYABLE_SIZE))
        .when(F.col("has_unresolved"), F.lit(UNPLAYABLE_UNRESOLVED))
        .alias("reason"),
    )
    playable = status.filter(F.col("reason").isNull()).select("match_id")
    order = Window.partitionBy("match_id", "player_name").orderBy("pick_order", "pick_id")
    rows = with_ids.join(playable.hint("merge"), "match_id", "left_semi").select(
        "match_id", "player_name", F.row_number().over(order).cast("long").alias("team_order"), "entity_id"
    )
    rosters = sequential_ids(
        rows, ["match_id", "player_name", "team_order"], range_bucket("match_id"), id_col="team_slot_id"
    ).select("team_slot_id", "match_id", "player_name", "team_order", "entity_id")
    return rosters, status.filter(F.col("reason").isNotNull())


def roster_members(rosters: DataFrame) -> DataFrame:
    """Distinct entities on each player's roster."""
    return rosters.select("match_id", "player_name", "entity_id").distinct()


def match_members(rosters: DataFrame) -> DataFrame:
    """Distinct entities of each match with their lowest slot on each roster.

    p1_order / p2_order are null when the entity is not on that roster.
    """
    return rosters.groupBy("match_id", "entity_id").agg(
        F.min(F.when(F.col("player_name") == PLAYER_1, F.col("team_order"))).alias("p1_order"),
        F.min(F.when(F.col("player_name") == PLAYER_2, F.col("team_order"))).alias("p2_order"),
    )


def shared_entity_matches(rosters: DataFrame) -> DataFrame:
    """Entities on both players' rosters of a match, with their lowest slots."""
    return match_members(rosters).filter(F.col("p1_order").isNotNull() & F.col("p2_order").isNotNull())


def next_slot(matches: DataFrame, rosters: DataFrame) -> DataFrame:
    """The slot a new member would take: 1 + highest team_order, or 1 when empty."""
    sides = matches.select("match_id", F.explode(F.array(F.lit(PLAYER_1), F.lit(PLAYER_2))).alias("player_name"))
    top = rosters.groupBy("match_id", "player_name").agg(F.max("team_order").alias("top"))
    return sides.join(top, ["match_id", "player_name"], "left").select(
        "match_id", "player_name", (F.coalesce(F.col("top"), F.lit(0)) + 1).cast("long").alias("next_order")
    )


def strongest_member(rosters: DataFrame, entities: DataFrame) -> DataFrame:
    """Each roster's member with the highest six-stat total, ties to the lowest slot."""
    joined = rosters.join(with_total(entities).select(F.col("id").alias("entity_id"), "total_stats"), "entity_id")
    best = Window.partitionBy("match_id", "player_name").orderBy(F.col("total_stats").desc(), F.col("team_order"))
    return (
        joined.withColumn("_rn", F.row_number().over(best))
        .filter(F.col("_rn") == 1)
        .select("match_id", "player_name", "team_order", "entity_id", "total_stats")
    )


def unresolved_picks(picks: DataFrame, resolved: DataFrame, entities: DataFrame) -> DataFrame:
    """Picks whose text finds no entity or lands on an entity of another name."""
    names = entities.select(F.col("id").alias("entity_id"), F.col("name").alias("resolved_name"))
    joined = picks.join(resolved, "entity_name", "left").join(names, "entity_id", "left")
    return joined.filter(F.col("resolved_name").isNull() | (F.col("resolved_name") != F.col("entity_name"))).select(
        "pick_id", "match_id", "player_name", "entity_name", "resolved_name",
        F.when(F.col("entity_id").isNull(), F.lit("unresolved")).otherwise(F.lit("other_name")).alias("status"),
    )
