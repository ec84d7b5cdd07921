"""Grouped and top-k reports over entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import STATS, mean_half_up_2, total_stats
from .search import original_rows


def top_type_combos(entities: DataFrame, n: int = 10, min_count: int = 2) -> DataFrame:
    """Type pairs ranked by the mean six-stat total of their catalog entities.

    Pairs are ordered (Fire/Ice differs from Ice/Fire), a missing type2 shows as
    'None', and only pairs with ``min_count`` or more entities count. Ranked by
    the rounded mean, then count, both descending, then by the pair.
    """
    grouped = (
        original_rows(entities)
        .select("type1", F.coalesce(F.col("type2"), F.lit("None")).alias("type2"), total_stats().alias("total"))
        .groupBy("type1", "type2")
        .agg(F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("entity_count"))
        .filter(F.col("entity_count") >= min_count)
        .select("type1", "type2", mean_half_up_2(F.col("_sum"), F.col("entity_count")).alias("avg_total_stats"), "entity_count")
    )
    ordered = grouped.orderBy(F.col("avg_total_stats").desc(), F.col("entity_count").desc(), "type1", "type2")
    return ordered.limit(n) if n >= 0 else ordered


def generation_profile(entities: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean six-stat totals per generation, overall and by legendary status.

    ``by`` adds leading grouping columns (for example the release). Means are
    rounded half up to 2 decimals; a mean over no rows is null.
    """
    keys = [*(by or []), "generation"]
    t = total_stats()
    leg = F.col("legendary") == 1
    non = F.col("legendary") == 0
    return (
        original_rows(entities)
        .groupBy(*keys)
        .agg(
            F.sum(t).alias("_sum"),
            F.count(F.lit(1)).alias("entity_count"),
            F.sum(F.when(leg, t)).alias("_lsum"),
            F.count_if(leg).alias("_ln"),
            F.sum(F.when(non, t)).alias("_nsum"),
            F.count_if(non).alias("_nn"),
        )
        .select(
            *keys,
            mean_half_up_2(F.col("_sum"), F.col("entity_count")).alias("avg_total_stats"),
            F.col("entity_count").cast("long"),
            mean_half_up_2(F.col("_lsum"), F.col("_ln")).alias("avg_legendary_total"),
            mean_half_up_2(F.col("_nsum"), F.col("_nn")).alias("avg_nonlegendary_total"),
        )
        .orderBy(*keys)
    )


def top_entities(entities: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` strongest catalog entities by six-stat total, then speed, then id."""
    ranked = (
        original_rows(entities)
        .select("id", "name", "type1", "type2", *STATS, total_stats().cast("long").alias("total_stats"))
        .orderBy(F.col("total_stats").desc(), F.col("speed").desc(), F.col("id"))
    )
    return ranked.limit(n) if n >= 0 else ranked
