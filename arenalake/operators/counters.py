"""Which entities hit a given entity hardest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .battle import expected_damage
from .catalog import combo_multipliers, defender_combos


def strongest_attackers(entities: DataFrame, n: int) -> DataFrame:
    """The ``n`` entities of each first type with the most attack, then speed, then the lowest id.

    Spark keeps the best ``n`` of each type in every task before it shuffles.
    """
    best = Window.partitionBy("type1").orderBy(F.desc("attack"), F.desc("speed"), "id")
    return entities.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= n).drop("_place")


def counter_picks(entities: DataFrame, effects: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` entities that hit each entity hardest: entity_id, place, counter_id, damage.

    Damage is that of one attack with a roll of 1, from catalog values. Ties go
    to more attack, then more speed, then the lower id.

    An attacker's multiplier depends on its first type alone, and for a given
    type damage never falls as attack rises. So only the ``n`` strongest of
    each type can take a place. Every combination of defending types gets these
    candidates (18 x n) with their multipliers in one array, and a defender
    picks its counters there: the catalog isn't joined with itself.
    """
    attackers = strongest_attackers(entities, n).select(
        F.col("type1").alias("attacker_type"), F.struct("id", "attack", "speed").alias("a")
    )
    combos = (
        combo_multipliers(defender_combos(entities), effects)
        .join(F.broadcast(attackers), "attacker_type")
        .groupBy(F.col("defender_type1").alias("type1"), F.col("defender_type2").alias("type2"))
        .agg(F.collect_list(F.struct("a.*", "multiplier")).alias("attackers"))
    )

    def scored(a):
        damage = expected_damage(a["attack"], F.col("defense"), a["multiplier"], F.lit(1.0))
        return F.struct((-damage).alias("damage"), -a["attack"], -a["speed"], a["id"].alias("id"))

    defenders = entities.select("id", "type1", "type2", "defense").alias("d")
    same_types = (F.col("d.type1") == F.col("c.type1")) & F.col("d.type2").eqNullSafe(F.col("c.type2"))
    ranked = defenders.join(F.broadcast(combos).alias("c"), same_types).select(
        F.col("d.id").alias("entity_id"), F.slice(F.array_sort(F.transform("attackers", scored)), 1, n).alias("best")
    )
    return ranked.select("entity_id", F.posexplode("best").alias("pos", "b")).select(
        "entity_id", (F.col("pos") + 1).cast("long").alias("place"), F.col("b.id").alias("counter_id"), (-F.col("b.damage")).alias("damage")
    )
