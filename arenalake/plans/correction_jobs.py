"""Keep match results current as hits arrive by date, and record each result that later hits changed.

Tables, all partitioned so that a run replaces what it made before:

* ``known_damage``: damage and hits by match, target and the date they became known;
* ``outcomes``: the latest winner of each match, by the match's start day;
* ``corrections``: changed results, by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import battle as bat
from ..operators import corrections as cor
from ..session import materialize, work_folder
from ..sources.store import TableStore
from . import inputs
from .match_context import MatchContext

CORRECTION_COLUMNS = ["match_id", "corrected_on", "old_winner", "new_winner", "new_hits"]


def refresh_outcomes(spark: SparkSession, root: str, out: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Take in the hits received from ``first`` to ``last`` (without them: from the beginning, to the end).

    Only matches with such hits are worked out again, for each of their dates in
    the range; matches that started in the range and have no result yet get one.
    A run for one date reads the stored damage of the start days it touches, not
    the history. Dates come in order; running one again changes nothing.
    """
    store = TableStore(spark, out)

    def within(date):
        inside = date.isNotNull()
        inside = inside & (date >= F.lit(first)) if first else inside
        return inside & (date <= F.lit(last)) if last else inside

    received = inputs.raw_hits(spark, root).withColumn("known_on", F.to_date("received_at")).filter(within(F.col("known_on")))
    matches = inputs.matches(spark, root).withColumn("day", F.to_date("started_at"))
    if first or last:
        touched = matches.join(received.select("match_id").distinct(), "match_id", "left_semi").select("day")
        days = [r["day"] for r in touched.union(matches.filter(within(F.col("day"))).select("day")).distinct().collect()]
        matches = matches.filter(F.col("day").isin(days))
    matches = materialize(matches)
    ctx = MatchContext(spark, root, matches=matches)
    day_of, of_these_days = matches.select("match_id", "day"), matches.select("day").distinct()

    hits = inputs.by_match(received, "hit_id").join(ctx.playable, "match_id", "left_semi")
    damage = bat.damaging_hits(bat.resolve_entities(hits, ctx.state)).groupBy("match_id", F.col("target_id").alias("id"), "known_on").agg(
        F.sum("damage").alias("damage"), F.count(F.lit(1)).alias("hits")
    )
    fresh = materialize(damage.join(day_of, "match_id"))
    store.upsert("known_damage", fresh.hint("rebalance", "day"), ["day", "known_on"])

    refreshed = fresh.select("match_id").distinct()
    known = store.read_keyed("known_damage").join(F.broadcast(of_these_days), "day", "left_semi").join(refreshed, "match_id", "left_semi")
    known = materialize(known.drop("day"))
    results = materialize(cor.results_by_date(ctx.final_rosters, ctx.state, known))
    new_hits = known.groupBy("match_id", "known_on").agg(F.sum("hits").alias("new_hits"))
    changed = cor.changed_results(results, new_hits).filter(within(F.col("corrected_on")))
    store.upsert("corrections", changed.select(*CORRECTION_COLUMNS), ["corrected_on"])

    latest = results.groupBy("match_id").agg(F.max_by("winner", "known_on").alias("winner"))
    store.create("outcomes", latest.join(day_of, "match_id"))
    stored = store.read_keyed("outcomes").join(F.broadcast(of_these_days), "day", "left_semi").drop("day")
    kept = latest.unionByName(stored.join(latest, "match_id", "left_anti"))
    unplayed = bat.match_outcomes(ctx.final_rosters, ctx.state).join(kept, "match_id", "left_anti")
    store.upsert("outcomes", materialize(kept.unionByName(unplayed).join(day_of, "match_id")), ["day"])


def late_hit_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Results that hits of a later date changed, for all dates at once."""
    out = out or work_folder(spark, "late_hit_corrections")
    refresh_outcomes(spark, root, out)
    return TableStore(spark, out).read_keyed("corrections").select(*CORRECTION_COLUMNS)
