"""Teams that are strong and cover many types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .catalog import combo_multipliers, defender_combos
from .search import with_total

TEAM_SIZE = 3


def type_coverage(entities: DataFrame, effects: DataFrame) -> DataFrame:
    """For each combination of types: ``covered``, the bits of the types it hits well and of those it resists."""
    types = [r[0] for r in effects.select("attacker_type").distinct().orderBy("attacker_type").collect()]
    bit = reduce(lambda w, p: w.when(F.col("other") == p[1], F.lit(1 << p[0])), enumerate(types), F.when(F.lit(False), F.lit(0)))
    combos = defender_combos(entities)
    hits = combos.join(F.broadcast(effects), F.col("type1") == F.col("attacker_type")).filter("multiplier > 1").select(
        "type1", "type2", F.col("defender_type").alias("other"), F.lit(0).alias("shift")
    )
    resists = combo_multipliers(combos, effects).filter("multiplier < 1").select(
        F.col("defender_type1").alias("type1"), F.col("defender_type2").alias("type2"),
        F.col("attacker_type").alias("other"), F.lit(len(types)).alias("shift"),
    )
    none = combos.select("type1", "type2", F.lit(0).cast("long").alias("bits"))
    bits = hits.unionByName(resists).select("type1", "type2", (bit.cast("long") * F.pow(F.lit(2), "shift").cast("long")).alias("bits"))
    return bits.unionByName(none).groupBy("type1", "type2").agg(F.bit_or("bits").alias("covered"))


def _joins_team(last: str, new: str) -> Column:
    """Members come in order of group and place: the next of the same group, or the first of a later one."""
    same = (F.col(f"{new}.covered") == F.col(f"{last}.covered")) & (F.col(f"{new}.place") == F.col(f"{last}.place") + 1)
    return same | ((F.col(f"{new}.covered") > F.col(f"{last}.covered")) & (F.col(f"{new}.place") == 1))


def balanced_teams(entities: DataFrame, effects: DataFrame) -> DataFrame:
    """The teams of three that no other team beats in coverage or strength without losing in the other.

    Coverage counts the types that some member hits well and those that some
    member resists; strength is the sum of all stats. Columns: coverage,
    strength, first_id, second_id, third_id. Fewer than three entities: no rows.

    Coverage depends on types alone, so of all entities that cover the same
    types only the three strongest can be in a listed team. There are at most
    342 combinations of types: however large the catalog, teams are formed
    from a thousand candidates or fewer, each set of combinations once.
    """
    covering = type_coverage(entities, effects)
    same_types = (F.col("e.type1") == F.col("c.type1")) & F.col("e.type2").eqNullSafe(F.col("c.type2"))
    totals = with_total(entities).alias("e").join(F.broadcast(covering).alias("c"), same_types).select("id", "total_stats", "covered")
    best = Window.partitionBy("covered").orderBy(F.desc("total_stats"), "id")
    members = totals.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= TEAM_SIZE)
    members = F.broadcast(members)  # at most 3 for each combination of types

    def member(name: str) -> DataFrame:
        return members.select(F.struct("*").alias(name))

    pairs = member("a").filter("a.place = 1").join(member("b"), _joins_team("a", "b")).repartition(F.col("a.id"), F.col("b.id"))
    all_three = ("a", "b", "c")
    teams = pairs.join(member("c"), _joins_team("b", "c")).select(
        F.bit_count(reduce(Column.bitwiseOR, [F.col(f"{m}.covered") for m in all_three])).cast("long").alias("coverage"),
        reduce(Column.__add__, [F.col(f"{m}.total_stats") for m in all_three]).alias("strength"),
        F.array_sort(F.array(*[F.col(f"{m}.id") for m in all_three])).alias("ids"),
    )
    strongest = teams.groupBy("coverage").agg(F.min(F.struct((-F.col("strength")).alias("weakness"), "ids")).alias("t"))
    wider = Window.orderBy(F.desc("coverage")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each coverage
    listed = strongest.withColumn("beaten_by", F.max(-F.col("t.weakness")).over(wider))
    return listed.filter("beaten_by IS NULL OR -t.weakness > beaten_by").select(
        "coverage", (-F.col("t.weakness")).alias("strength"),
        *[F.col("t.ids")[i].alias(f"{name}_id") for i, name in enumerate(("first", "second", "third"))],
    )
