"""Results of matches as they were known on each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .battle import apply_damage, match_outcomes


def results_by_date(rosters: DataFrame, state: DataFrame, known: DataFrame) -> DataFrame:
    """match_id, known_on, winner: the result of each match after each date on which hits of it became known.

    ``known`` holds the damage that became known on each date: match_id, id,
    known_on, damage. A match has few dates, so what it knew by each of them is
    summed up side by side.
    """
    dates = known.select("match_id", "known_on").distinct()
    so_far = dates.join(known.withColumnRenamed("known_on", "_on"), "match_id").filter(F.col("_on") <= F.col("known_on"))
    by_date = apply_damage(
        state.select("match_id", "id", "current_hp").join(dates, "match_id"), so_far.withColumnRenamed("id", "target_id"), ["known_on"]
    )
    return match_outcomes(rosters.join(dates, "match_id"), by_date, ["known_on"])


def changed_results(results: DataFrame, new_hits: DataFrame) -> DataFrame:
    """Results that differ from the one on the match's date before: match_id, corrected_on, old_winner, new_winner, new_hits.

    A match's first date has none before it and gives no row. ``new_hits``
    (match_id, known_on, new_hits) counts what became known on each date.
    """
    dates = Window.partitionBy("match_id").orderBy("known_on")
    steps = results.select("*", F.lag("winner").over(dates).alias("old_winner"), F.row_number().over(dates).alias("_n"))
    changed = steps.filter((F.col("_n") > 1) & ~F.col("winner").eqNullSafe(F.col("old_winner")))
    return changed.join(new_hits, ["match_id", "known_on"]).select(
        "match_id", F.col("known_on").alias("corrected_on"), "old_winner", F.col("winner").alias("new_winner"), "new_hits"
    )
