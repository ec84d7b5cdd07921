"""Bounded-error summaries for very large match logs.

* top fielded entities: per-entity side counts combine map-side into one row
  per entity per task, so the exact count is already cheaper than a sketch
  would be; only the final top-k is ordered (TakeOrderedAndProject).
* damage quantiles: ``percentile_approx`` (Greenwald-Khanna) per group, with an
  accuracy whose rank error stays far inside 1% of the group.
* distinct entities fielded: mergeable HyperLogLog sketches
  (``hll_sketch_agg``) per season; they are exact while the count is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
HLL_LG_K = 16


def approx_top_picked(rosters: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` entities on the most rosters (distinct match and player)."""
    sides = rosters.select("entity_id", "match_id", "player_name").distinct().groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("long").alias("sides_estimate")
    )
    return sides.orderBy(F.col("sides_estimate").desc(), "entity_id").limit(k)


def approx_quantiles(rows: DataFrame, group: str, value: str, quantiles=(0.5, 0.95)) -> DataFrame:
    """Per group: exact count and approximate quantiles (values that occur in the group)."""
    q = F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY)
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].cast("long").alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)])


def approx_distinct(rows: DataFrame, group: str, value: str, out_col: str) -> DataFrame:
    """Per group: HyperLogLog estimate of distinct ``value`` (mergeable sketches)."""
    return rows.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)).cast("long").alias(out_col)
    )
