"""Entities that were renamed between two releases of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import STATS
from ..session import materialize

# The values that a renamed entity mostly keeps, in three groups: where at most two values differ, one group is the same.
VALUE_GROUPS = (
    ("hp", "attack", "type1"),
    ("defense", "sp_atk", "type2"),
    ("sp_def", "speed", "generation", "legendary"),
)
VALUES = ["type1", "type2", *STATS, "generation", "legendary"]
MIN_LIKENESS = 8


def _same(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns])


def _exact_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entities that keep all values, paired in id order, however many share them."""
    place = F.row_number().over(Window.partitionBy(*VALUES).orderBy("id")).alias("place")
    same = _same([*VALUES, "place"])
    return old.select("*", place).alias("o").join(new.select("*", place).alias("n"), same).select(
        F.col("o.id").alias("old_id"), F.col("n.id").alias("new_id"), F.lit(len(VALUES)).cast("long").alias("likeness")
    )


def _similar_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs with at least MIN_LIKENESS equal values, each once: by the first group of values that is the same."""
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), *group) for i, group in enumerate(VALUE_GROUPS)]))
    likeness = reduce(lambda a, b: a + b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")).cast("long") for c in VALUES])
    first = F.coalesce(*[F.when(_same(group), F.xxhash64(F.lit(i), *[F.col(f"o.{c}") for c in group]))
                         for i, group in enumerate(VALUE_GROUPS)])
    return (
        old.withColumn("key", keys).alias("o")
        .join(new.withColumn("key", keys).alias("n"), F.col("o.key") == F.col("n.key"))
        .filter(first == F.col("o.key"))
        .select(F.col("o.id").alias("old_id"), F.col("n.id").alias("new_id"), likeness.alias("likeness"))
        .filter(F.col("likeness") >= MIN_LIKENESS)
    )


def _without(table: DataFrame, taken: DataFrame, old: str, new: str) -> DataFrame:
    for column, own in ((old, "old_id"), (new, "new_id")):
        if column:
            table = table.join(taken.select(F.col(own).alias(column)), column, "left_anti")
    return table


def one_to_one(pairs: DataFrame) -> list[DataFrame]:
    """Pairs taken by likeness descending, then old and new id, each entity once; one table a pass.

    A pair that comes first for both of its entities is taken whatever happens
    elsewhere, so each pass takes all of these at once and drops the pairs of
    their entities. Passes are few unless many entities want the same few.
    """
    taken, left = [], materialize(pairs)
    by_old = Window.partitionBy("old_id").orderBy(F.desc("likeness"), "new_id")
    by_new = Window.partitionBy("new_id").orderBy(F.desc("likeness"), "old_id")
    while not left.isEmpty():
        places = left.withColumn("_old", F.row_number().over(by_old)).withColumn("_new", F.row_number().over(by_new))
        taken.append(materialize(places.filter("_old = 1 AND _new = 1").drop("_old", "_new")))
        left = materialize(_without(left, taken[-1], "old_id", "new_id"))
    return taken


def renamed_entities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vanished entities of ``old`` with the new entity of ``new`` that each became: old_name, new_name, likeness.

    Likeness counts equal values among types, stats, generation and legendary;
    from 8 of these 10 on, a pair may be a rename. No entity is in two rows.
    """
    gone = materialize(old.join(new.select("name"), "name", "left_anti").select("id", "name", *VALUES))
    come = materialize(new.join(old.select("name"), "name", "left_anti").select("id", "name", *VALUES))
    exact = materialize(_exact_pairs(gone, come))
    similar = _similar_pairs(_without(gone, exact, "id", ""), _without(come, exact, "", "id"))
    pairs = reduce(DataFrame.unionByName, [exact, *one_to_one(similar)])
    return (
        pairs.join(gone.select(F.col("id").alias("old_id"), F.col("name").alias("old_name")), "old_id")
        .join(come.select(F.col("id").alias("new_id"), F.col("name").alias("new_name")), "new_id")
        .select("old_name", "new_name", "likeness")
    )
