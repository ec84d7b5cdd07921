"""Battle analytics over logged hits: scoring, replay, knockouts, outcomes.

Hits name entities by name; within a match, names identify the entities of
its post-command state, so every join here is on (match_id, name) or
(match_id, id). Per-match groups are small, so windows partitioned by match
or by (match, target) never concentrate a popular entity in one task.

``versions`` names further key columns of the state (a release, a date): each
match is then replayed once for each of their values, in the same pass.

Tables of matches are stored well compressed, so Spark takes them for small
ones. Joins of them are sort-merge joins by hint: a broadcast would pass all
matches through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..sources.schemas import HITS


LOOKUP_FIELDS = ["id", "current_hp", "type1", "type2", "attack", "defense", "speed"]


def members_by_match(state: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """One row per match with its state entities as an array (a bounded set)."""
    return state.groupBy("match_id", *versions).agg(F.collect_list(F.struct("name", *LOOKUP_FIELDS)).alias("_members"))


def resolve_entities(hits: DataFrame, state: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Hits with the actor's and the target's state fields (``actor_*``, ``target_*``).

    The lookup joins on match_id alone against one row per match, so hits that
    are already hash-partitioned by match_id are not shuffled again, and the
    later per-match and per-target windows reuse that partitioning. A name that
    matches no entity of the match leaves the fields null.
    """
    joined = hits.join(members_by_match(state, versions).hint("merge"), "match_id", "left")

    def find(name: Column) -> Column:
        return F.get(F.filter(F.coalesce(F.col("_members"), F.array()), lambda m: m["name"] == name), 0)

    out = joined.withColumn("_t", find(F.col("target_name"))).withColumn("_a", find(F.col("actor_name")))
    return out.select(
        *hits.columns,
        *versions,
        *[F.col("_t")[f].alias(f"target_{f}") for f in LOOKUP_FIELDS],
        *[F.col("_a")[f].alias(f"actor_{f}") for f in LOOKUP_FIELDS],
    )


def with_target(resolved: DataFrame) -> DataFrame:
    """Resolved hits whose target names an entity of the match's state."""
    return resolved.filter(F.col("target_id").isNotNull())


def resolved_unmatched(resolved: DataFrame) -> DataFrame:
    """Hits whose target names no entity of the match's state (set aside by the log job)."""
    return resolved.filter(F.col("target_id").isNull()).select(*HITS.fieldNames())


def pair_multiplier(hits: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``multiplier`` = effect(actor type1, target type1) x effect(actor type1, target type2).

    A null type2 or a pair absent from the matrix counts 1.0. The matrix has a
    fixed 324 rows, so it is broadcast.
    """
    e1 = F.broadcast(effects.select(F.col("attacker_type").alias("_a1"), F.col("defender_type").alias("_d1"), F.col("multiplier").alias("_m1")))
    e2 = F.broadcast(effects.select(F.col("attacker_type").alias("_a2"), F.col("defender_type").alias("_d2"), F.col("multiplier").alias("_m2")))
    joined = hits.join(e1, (F.col("actor_type1") == F.col("_a1")) & (F.col("target_type1") == F.col("_d1")), "left").join(
        e2, (F.col("actor_type1") == F.col("_a2")) & (F.col("target_type2") == F.col("_d2")), "left"
    )
    mult = F.coalesce(F.col("_m1"), F.lit(1.0)) * F.coalesce(F.col("_m2"), F.lit(1.0))
    return joined.withColumn("multiplier", mult).drop("_a1", "_d1", "_m1", "_a2", "_d2", "_m2")


def expected_damage(attack: Column, defense: Column, multiplier: Column, roll: Column) -> Column:
    """max(1, floor(max(1, attack - defense / 2) * multiplier * roll)), in double precision."""
    base = F.greatest(F.lit(1.0), attack.cast("double") - defense.cast("double") / F.lit(2.0))
    return F.greatest(F.lit(1), F.floor(base * multiplier * roll.cast("double"))).cast("long")


def _matchups(resolved: DataFrame, effects: DataFrame) -> DataFrame:
    both = resolved.filter(F.col("target_id").isNotNull() & F.col("actor_id").isNotNull())
    return pair_multiplier(both, effects)


def scored_hits(resolved: DataFrame, effects: DataFrame) -> DataFrame:
    """Resolved hits with a roll whose actor and target are state entities, with ``expected_damage``."""
    scored = _matchups(resolved.filter(F.col("roll").isNotNull()), effects)
    damage = expected_damage(F.col("actor_attack"), F.col("target_defense"), F.col("multiplier"), F.col("roll"))
    return scored.withColumn("expected_damage", damage)


def score_matchups(resolved: DataFrame, effects: DataFrame) -> DataFrame:
    """Expected damage of each hit with a roll whose actor and target are state entities."""
    return scored_hits(resolved, effects).select("hit_id", "match_id", "multiplier", "expected_damage", "damage")


def effect_note(multiplier: Column) -> Column:
    """The battle log's label of a matchup; zero is tested first."""
    return (
        F.when(multiplier == 0, F.lit(K.NOTE_NO_EFFECT))
        .when(multiplier > 1, F.lit(K.NOTE_SUPER))
        .when(multiplier < 1, F.lit(K.NOTE_NOT_VERY))
        .otherwise(F.lit(K.NOTE_NORMAL))
    )


def label_effect(resolved: DataFrame, effects: DataFrame) -> DataFrame:
    return _matchups(resolved, effects).select("hit_id", "match_id", effect_note(F.col("multiplier")).alias("note"))


def coin(*keys: Column) -> Column:
    """A reproducible fair coin in [0, 1) from a hash of the row key."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def first_mover(resolved: DataFrame) -> DataFrame:
    """Per turn with a fighter on each side: their speeds and who strikes first.

    A turn's fighter for a player is the actor of that player's lowest hit_id
    in the turn (among hits whose actor is a state entity). The faster goes
    first; a tie is settled by a reproducible coin, Player 2 below 0.5.
    """
    acted = resolved.filter(F.col("actor_id").isNotNull())
    firsts = acted.groupBy("match_id", "turn_no").agg(
        F.min_by(F.when(F.col("actor_player") == K.PLAYER_1, F.col("actor_speed")),
                 F.when(F.col("actor_player") == K.PLAYER_1, F.col("hit_id"))).alias("p1_speed"),
        F.min_by(F.when(F.col("actor_player") == K.PLAYER_2, F.col("actor_speed")),
                 F.when(F.col("actor_player") == K.PLAYER_2, F.col("hit_id"))).alias("p2_speed"),
        F.count_if(F.col("actor_player") == K.PLAYER_1).alias("_n1"),
        F.count_if(F.col("actor_player") == K.PLAYER_2).alias("_n2"),
    )
    turns = firsts.filter((F.col("_n1") > 0) & (F.col("_n2") > 0))
    tie = F.col("p1_speed") == F.col("p2_speed")
    first = (
        F.when(F.col("p2_speed") > F.col("p1_speed"), F.lit(K.PLAYER_2))
        .when(tie & (coin(F.col("match_id"), F.col("turn_no")) < 0.5), F.lit(K.PLAYER_2))
        .otherwise(F.lit(K.PLAYER_1))
    )
    return turns.select("match_id", "turn_no", "p1_speed", "p2_speed", tie.alias("tie"), first.alias("first_player"))


def damaging_hits(resolved: DataFrame) -> DataFrame:
    """Hits with a damage value whose target is a state entity, with target id and start hp."""
    return with_target(resolved.filter(F.col("damage").isNotNull()))


def apply_damage(state: DataFrame, target_hits: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """current_hp minus all damage taken in the match, never below zero.

    Damage is summed per (match, target) before the join, a map-side combined
    aggregate, so the order of hits does not matter.
    """
    taken = target_hits.groupBy("match_id", *versions, F.col("target_id").alias("id")).agg(F.sum("damage").alias("_taken"))
    return state.join(taken.hint("merge"), ["match_id", *versions, "id"], "left").withColumn(
        "current_hp", F.greatest(F.lit(0), F.col("current_hp") - F.coalesce(F.col("_taken"), F.lit(0))).cast("long")
    ).drop("_taken")


def replay_hits(target_hits: DataFrame) -> DataFrame:
    """Log rows of hits in hit_id order, with the target's remaining hit points.

    remaining = max(0, start - damage so far); a hit is kept only while its
    target still had hit points before it, and logs its full damage.
    """
    so_far = Window.partitionBy("match_id", "target_id").orderBy("hit_id").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("damage").over(so_far)
    replayed = target_hits.withColumn("_cum", cum).filter(F.col("target_current_hp") - (F.col("_cum") - F.col("damage")) > 0)
    return replayed.select(
        "match_id", "hit_id", "turn_no", F.col("actor_name").alias("actor"), F.col("target_name").alias("target"),
        F.concat(F.col("actor_player"), F.lit(" attacks "), F.col("target_player")).alias("action"), "damage",
        F.greatest(F.lit(0), F.col("target_current_hp") - F.col("_cum")).cast("long").alias("target_hp_after"),
        "actor_player", "target_player", "target_id", "target_type1", "target_type2", "actor_id", "actor_type1",
    )


REPLAY_COLUMNS = ["match_id", "hit_id", "turn_no", "actor", "target", "action", "damage", "target_hp_after"]
LOG_COLUMNS = ["turn_no", "actor", "target", "action", "damage", "target_hp_after", "note"]


def _fainted() -> list[Column]:
    """The log columns of a knockout, from those of its hit."""
    return [
        F.col("turn_no"), F.col("target").alias("actor"), F.lit(None).cast("string").alias("target"),
        F.concat(F.col("target_player"), F.lit(" member fainted")).alias("action"), F.lit(0).cast("long").alias("damage"),
        F.lit(None).cast("long").alias("target_hp_after"), F.lit(K.NOTE_FAINTED).alias("note"),
    ]


def knockout_events(replayed: DataFrame) -> DataFrame:
    """A fainted row for each replayed hit that leaves its target at zero."""
    return replayed.filter(F.col("target_hp_after") == 0).select("match_id", "hit_id", *_fainted())


def battle_log(replayed: DataFrame, effects: DataFrame) -> DataFrame:
    """The numbered event log: each hit with its label, each knockout right after its hit.

    Replayed hits carry the types that a label needs, and a hit makes its own
    knockout row, so hits already dealt by match are not shuffled or read again.
    """
    labelled = pair_multiplier(replayed, effects).withColumn(
        "note", F.when(F.col("actor_id").isNotNull(), effect_note(F.col("multiplier")))
    )
    hit, fainted = F.struct(F.lit(0).alias("kind"), *LOG_COLUMNS), F.struct(F.lit(1).alias("kind"), *_fainted())
    own = F.when(F.col("target_hp_after") == 0, F.array(hit, fainted)).otherwise(F.array(hit))
    events = labelled.select("match_id", "hit_id", F.explode(own).alias("event"))
    order = Window.partitionBy("match_id").orderBy("hit_id", "event.kind")
    return events.select(
        "match_id", F.row_number().over(order).cast("long").alias("log_id"), *[F.col(f"event.{c}") for c in LOG_COLUMNS]
    )


def active_member(rosters: DataFrame, damaged: DataFrame) -> DataFrame:
    """Each side's first roster slot whose entity still has hit points."""
    standing = rosters.join(
        damaged.select("match_id", F.col("id").alias("entity_id"), "name", "current_hp").hint("merge"), ["match_id", "entity_id"]
    ).filter(F.col("current_hp") > 0)
    first = Window.partitionBy("match_id", "player_name").orderBy("team_order")
    return (
        standing.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select("match_id", "player_name", "team_order", F.col("entity_id").alias("id"), "name", "current_hp")
    )


def match_outcomes(rosters: DataFrame, damaged: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Winner of each match with rosters: Player 2 when Player 1 has nobody standing
    (tested first), Player 1 when Player 2 has nobody, else null (undecided)."""
    joined = rosters.join(
        damaged.select("match_id", *versions, F.col("id").alias("entity_id"), "current_hp").hint("merge"),
        ["match_id", *versions, "entity_id"], "left",
    )
    alive = joined.groupBy("match_id", *versions).agg(
        F.max(F.when(F.col("player_name") == K.PLAYER_1, F.coalesce(F.col("current_hp") > 0, F.lit(False)))).alias("p1"),
        F.max(F.when(F.col("player_name") == K.PLAYER_2, F.coalesce(F.col("current_hp") > 0, F.lit(False)))).alias("p2"),
    )
    winner = (
        F.when(~F.coalesce(F.col("p1"), F.lit(False)), F.lit(K.PLAYER_2))
        .when(~F.coalesce(F.col("p2"), F.lit(False)), F.lit(K.PLAYER_1))
    )
    return alive.select("match_id", *versions, winner.alias("winner"))


def expected_outcomes(hits: DataFrame, state: DataFrame, rosters: DataFrame, effects: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Winner of each match, had every hit done the damage that the formula expects; logged damage plays no part."""
    scored = scored_hits(resolve_entities(hits, state, versions), effects)
    return match_outcomes(rosters, apply_damage(state, scored.withColumn("damage", F.col("expected_damage")), versions), versions)


def clear_matches(table: DataFrame, matches_to_clear: DataFrame) -> DataFrame:
    """Rows of ``table`` whose match is not in ``matches_to_clear``."""
    return table.join(matches_to_clear.select("match_id").hint("merge"), "match_id", "left_anti")
