"""Which entity a mistyped name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_lower, strip_ws
from ..session import materialize


def _pieces(text: Column, edits: int) -> Column:
    """``text`` cut into ``edits + 1`` nearly equal pieces with their places; shorter texts into single characters."""
    n = F.char_length(text)
    count = F.least(n, F.lit(edits + 1))

    def piece(i: Column) -> Column:
        start = F.floor(i * n / count).cast("int")
        length = F.floor((i + 1) * n / count).cast("int") - start
        return F.struct(F.substring(text, start + 1, length).alias("piece"), start.alias("place"))

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), count - 1), piece))


def _substrings(text: Column, edits: int) -> Column:
    """The parts of ``text``, with their places, that are as long as a piece of any name within ``edits`` of it."""
    n = F.char_length(text)
    shortest = F.greatest(F.lit(1), F.floor((n - edits) / (edits + 1)).cast("int"))
    longest = F.least(n, F.ceil((n + edits) / (edits + 1)).cast("int"))

    def parts(size: Column) -> Column:
        places = F.sequence(F.lit(0), n - size)
        return F.transform(places, lambda i: F.struct(F.substring(text, i + 1, size).alias("piece"), i.alias("place")))

    return F.when(n > 0, F.flatten(F.transform(F.sequence(shortest, longest), parts)))


def _nearest(distance: Column, name: str, entity_id: str) -> Column:
    """A value whose minimum is the nearest entity, ties going to the smallest name."""
    return F.struct(distance.cast("long").alias("distance"), F.col(name).alias("name"), F.col(entity_id).alias("id"))


def suggest_names(names: DataFrame, entities: DataFrame) -> DataFrame:
    """The entity nearest to each distinct ``entity_name``: entity_name, suggested_id, distance.

    Distance is the least number of characters inserted, deleted or replaced,
    outer white space and the case of ASCII letters aside. Ties go to the
    smallest name. Every name gets an entity; without entities both columns
    are null. Null names are left out.

    Two texts at most ``k`` edits apart share one of ``k + 1`` pieces of either,
    moved by ``k`` places at most. So names meet only the entities with such a
    piece, first for one edit, where pieces are long and rare, then for 3, 7 and
    so on; each step goes on with the names that found nothing near enough.
    Only names far from the whole catalog are ever compared with much of it.
    Texts that keep no character in common are as far apart as the longer is
    long: for them, the smallest entity name of each length is enough.
    """
    known = entities.select("id", "name", ascii_lower(strip_ws(F.col("name"))).alias("known"))
    wanted = names.select("entity_name").filter("entity_name IS NOT NULL").distinct()
    wanted = wanted.withColumn("text", ascii_lower(strip_ws(F.col("entity_name"))))

    by_length = known.groupBy(F.char_length("known")).agg(F.min(F.struct("name", "id", "known")).alias("e"))
    one_row = by_length.agg(F.collect_list("e").alias("each_length"), F.max(F.char_length("e.known")).alias("longest_known"))

    def of_length(e: Column) -> Column:
        return F.struct(F.levenshtein("text", e["known"]).cast("long").alias("distance"), e["name"].alias("name"), e["id"].alias("id"))

    left = materialize(
        wanted.crossJoin(F.broadcast(one_row)).select(
            "entity_name", "text", F.array_min(F.transform("each_length", of_length)).alias("best"), "longest_known"
        )
    )
    longest = left.agg(F.max(F.greatest(F.char_length("text"), "longest_known"))).first()[0] or 0
    found, edits = [], 1
    while True:
        sought = left.select("entity_name", "text", F.explode(_substrings(F.col("text"), edits)).alias("s"))
        index = known.select("id", "name", "known", F.explode(_pieces(F.col("known"), edits)).alias("p"))
        near = (
            sought.join(index, F.col("s.piece") == F.col("p.piece"))
            .filter(F.abs(F.col("s.place") - F.col("p.place")) <= edits)
            .filter(F.abs(F.char_length("text") - F.char_length("known")) <= edits)
            .groupBy("entity_name")
            .agg(F.min(_nearest(F.levenshtein("text", "known"), "name", "id")).alias("near"))
        )
        compared = materialize(
            left.join(near, "entity_name", "left").withColumn("best", F.least("best", "near")).drop("near")
        )
        if edits >= longest:
            found.append(compared)
            break
        settled = F.coalesce(F.col("best.distance") <= edits, F.lit(False))
        found.append(compared.filter(settled))
        left = compared.filter(~settled)
        if left.isEmpty():
            break
        edits = 2 * edits + 1
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("entity_name", F.col("best.id").alias("suggested_id"), F.col("best.distance").alias("distance"))


def pick_name_suggestions(picks: DataFrame, resolved: DataFrame, entities: DataFrame) -> DataFrame:
    """A suggestion for each picked name that finds no entity, with the number of picks it would repair.

    ``resolved`` maps entity_name to entity_id, null where nothing was found.
    """
    lost = resolved.filter(F.col("entity_id").isNull()).select("entity_name")
    counts = picks.join(lost, "entity_name", "left_semi").groupBy("entity_name").agg(F.countDistinct("pick_id").alias("picks"))
    return counts.join(suggest_names(lost, entities), "entity_name").select("entity_name", "picks", "suggested_id", "distance")
