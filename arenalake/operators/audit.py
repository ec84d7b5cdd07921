"""Audit: compare entities with a baseline snapshot and explain each difference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.stats import STATS


def _half(col: Column) -> Column:
    """A stat halved and rounded down, as the NERF cheat does it."""
    return F.shiftright(col.cast("long"), 1)


def anomaly_reason(is_new: Column, tag: Column, cur, orig) -> Column:
    """First matching explanation of a changed or inserted entity.

    ``cur`` and ``orig`` map a stat name to the current and baseline column.
    """
    nerfed = F.lit(False)
    for s in ["attack", "defense", "sp_atk", "sp_def", "speed", "hp"]:
        nerfed = nerfed | (cur[s] == _half(orig[s]))
    return (
        F.when(is_new & (tag == K.TAG_LEGENDARY), F.lit(K.REASON_LEGENDARY))
        .when(is_new & (tag == K.TAG_STEAL), F.lit(K.REASON_STEAL))
        .when(cur["hp"] == orig["hp"] * 2, F.lit(K.REASON_DOUBLED))
        .when((cur["defense"] == K.MAX_DEFENCE) & (cur["sp_def"] == K.MAX_DEFENCE), F.lit(K.REASON_GODMODE))
        .when(F.coalesce(nerfed, F.lit(False)), F.lit(K.REASON_NERF))
        .otherwise(F.lit(K.REASON_MODIFIED))
    )


AUDIT_COLUMNS = ["name", "source_tag"] + [c for s in STATS for c in (f"original_{s}", f"current_{s}")] + ["anomaly_reason"]


def audit_changes(current: DataFrame, baseline: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Current entities that are new (no baseline row of that name) or differ in a stat.

    Matched by exact name, plus ``keys`` (such as match_id) when the current
    table holds one state per key. Only the six stats are compared. The
    ``current_hp`` output column is the current maximum hp, not the live counter.
    The baseline grows with the catalog, so it is not broadcast.
    """
    keys = keys or []
    b = baseline.select("name", F.lit(True).alias("_in_base"), *[F.col(s).alias(f"original_{s}") for s in STATS])
    c = current.select(*keys, "name", "source_tag", *[F.col(s).alias(f"current_{s}") for s in STATS])
    joined = c.join(b.hint("merge"), "name", "left")
    is_new = F.col("_in_base").isNull()
    changed = F.lit(False)
    for s in STATS:
        changed = changed | (F.col(f"current_{s}") != F.col(f"original_{s}"))
    cur = {s: F.col(f"current_{s}") for s in STATS}
    orig = {s: F.col(f"original_{s}") for s in STATS}
    return joined.filter(is_new | F.coalesce(changed, F.lit(False))).select(
        *keys, *AUDIT_COLUMNS[:-1], anomaly_reason(is_new, F.col("source_tag"), cur, orig).alias("anomaly_reason")
    )


def audit_missing(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Baseline names with no current entity of exactly that name, in name order."""
    return (
        baseline.select("name")
        .join(current.select("name"), "name", "left_anti")
        .select("name", F.lit(K.REASON_MISSING).alias("anomaly_reason"))
        .orderBy("name")
    )


def release_report(changes: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per changed, new or vanished name with its status and reason."""
    return changes.select("name", F.lit("changed").alias("status"), "anomaly_reason").unionByName(
        missing.select("name", F.lit("missing").alias("status"), "anomaly_reason")
    )
