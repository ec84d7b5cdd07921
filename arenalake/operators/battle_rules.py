"""Check logged hits against the rules of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K

AFTER_END, WRONG_ACTOR, WRONG_TARGET, TURN_OVER, WRONG_ORDER = "after_end", "wrong_actor", "wrong_target", "turn_over", "wrong_order"


def line_ups(rosters: DataFrame, state: DataFrame, replayed: DataFrame) -> DataFrame:
    """One row per match: ``slots`` of both players, each with the hit that knocked it out, and all ``knockouts``.

    Slots of entities that start without hit points are left out. A match has
    few slots, and each entity falls at most once.
    """
    fallen = replayed.filter(F.col("target_hp_after") == 0).select("match_id", F.col("target_id").alias("entity_id"), F.col("hit_id").alias("fell_at"))
    members = state.select("match_id", F.col("id").alias("entity_id"), "name", "speed", "current_hp")
    keys = ["match_id", "entity_id"]
    slots = rosters.join(members.hint("merge"), keys).join(fallen.hint("merge"), keys, "left")
    slot = F.struct("team_order", "name", "speed", "player_name", "fell_at")
    return slots.groupBy("match_id").agg(
        F.collect_list(F.when(F.col("current_hp") > 0, slot)).alias("slots"), F.collect_set("fell_at").alias("knockouts")
    )


def rule_violations(hits: DataFrame, slots_by_match: DataFrame) -> DataFrame:
    """Hits that break a rule, with the first that they break: match_id, hit_id, turn_no, violation.

    Hits are taken in hit_id order, and legal or not, they all do damage. A
    player's active member is the lowest slot still standing before the hit.

    * ``after_end``: a player has nobody left;
    * ``wrong_actor``: the attacker is known and isn't its player's active member;
    * ``wrong_target``: the target is on the attacker's side or isn't the other player's active member;
    * ``turn_over``: in this turn, the player struck before or somebody was knocked out;
    * ``wrong_order``: the first hit of a turn comes from the slower active member.

    ``slots_by_match`` is ``line_ups``. Knowing when each slot falls, a hit can be
    judged by itself, so all hits of a match are checked side by side; only
    what went before within the turn takes a window. Both need the hits of a
    match in one place, and they are shuffled once for it; line-ups grow with
    the matches and are not broadcast.
    """
    joined = hits.join(slots_by_match.hint("merge"), "match_id")

    def active(player: Column) -> Column:
        standing = F.filter("slots", lambda m: (m["player_name"] == player) & (m["fell_at"].isNull() | (m["fell_at"] >= F.col("hit_id"))))
        return F.array_min(standing)

    actor, target = F.col("actor_player"), F.col("target_player")
    seen = joined.select(
        "match_id", "hit_id", "turn_no", "actor_player", "target_player", "actor_name", "target_name",
        active(actor).alias("actor"), active(target).alias("target"),
        (active(F.lit(K.PLAYER_1)).isNull() | active(F.lit(K.PLAYER_2)).isNull()).alias("ended"),
        F.array_contains("knockouts", F.col("hit_id")).alias("knockout"),
    )
    before = Window.partitionBy("match_id", "turn_no").orderBy("hit_id").rowsBetween(Window.unboundedPreceding, -1)
    struck = {p: F.max(actor == p).over(before) for p in (K.PLAYER_1, K.PLAYER_2)}
    seen = seen.select(
        "*", F.count(F.lit(1)).over(before).alias("earlier"), F.max("knockout").over(before).alias("fell"),
        *[hit.alias(f"struck_{i}") for i, hit in enumerate(struck.values())],
    )
    again = F.when(actor == K.PLAYER_1, F.col("struck_0")).when(actor == K.PLAYER_2, F.col("struck_1"))
    yes = lambda c: F.coalesce(c, F.lit(False))
    violation = (
        F.when(F.col("ended"), F.lit(AFTER_END))
        .when(yes(F.col("actor_name") != F.col("actor.name")), F.lit(WRONG_ACTOR))
        .when((target == actor) | ~F.col("target_name").eqNullSafe(F.col("target.name")), F.lit(WRONG_TARGET))
        .when(yes(again) | yes(F.col("fell")), F.lit(TURN_OVER))
        .when((F.col("earlier") == 0) & (F.col("target.speed") > F.col("actor.speed")), F.lit(WRONG_ORDER))
    )
    return seen.select("match_id", "hit_id", "turn_no", violation.alias("violation")).filter(F.col("violation").isNotNull())
