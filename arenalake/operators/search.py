"""Catalog reads: search by name fragment, fetch by id, browse, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import CATALOG_COLUMNS, total_stats
from ..functions.text import name_contains


def search_entities(entities: DataFrame, fragment: str) -> DataFrame:
    """Entities whose name contains ``fragment``, ordered by name (binary order).

    ASCII letters match without case, every other character exactly; ``%`` and
    ``_`` in the fragment act as wildcards. An empty fragment matches all.
    """
    return entities.filter(name_contains(F.col("name"), F.lit(fragment))).select(*CATALOG_COLUMNS).orderBy("name")


def lookup_entities(entities: DataFrame, ids: DataFrame) -> DataFrame:
    """Entities whose id is in ``ids`` (a one-column DataFrame named ``id``).

    A semi-join, so repeated or unknown ids never multiply or invent rows.
    """
    return entities.join(ids.select(F.col("id").cast("long").alias("id")), "id", "left_semi").select(
        *CATALOG_COLUMNS, "current_hp"
    )


def list_entities(entities: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` entities by name; a negative ``n`` lists all."""
    ordered = entities.select(*CATALOG_COLUMNS).orderBy("name")
    return ordered.limit(n) if n >= 0 else ordered


def with_total(entities: DataFrame, name: str = "total_stats") -> DataFrame:
    """Add the sum of the six stats."""
    return entities.withColumn(name, total_stats().cast("long"))


def entity_totals(entities: DataFrame) -> DataFrame:
    return with_total(entities).select("id", "name", "total_stats")


def original_rows(state: DataFrame) -> DataFrame:
    """Rows that came from the catalog; rows inserted by cheats are dropped."""
    return state.filter(F.col("source_tag") == F.lit("dataset"))
