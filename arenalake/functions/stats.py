"""Stat columns, totals and exact rounding of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS = ["hp", "attack", "defense", "sp_atk", "sp_def", "speed"]

# The 12 catalog columns, in the order every catalog listing shows them.
CATALOG_COLUMNS = ["id", "name", "type1", "type2", *STATS, "generation", "legendary"]

# Entity columns of the live table: catalog columns, the hit-point counter and the tag.
ENTITY_COLUMNS = [*CATALOG_COLUMNS, "current_hp", "source_tag"]

# The snapshot keeps everything but the live counter.
SNAPSHOT_COLUMNS = [*CATALOG_COLUMNS, "source_tag"]


def total_stats(prefix: str = "") -> Column:
    """Sum of the six stats."""
    cols = [F.col(prefix + s) for s in STATS]
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def mean_half_up_2(total: Column, count: Column) -> Column:
    """Mean rounded half up to 2 decimals, computed from the exact sum and count.

    floor((200 * sum + n) / (2 * n)) / 100 is exact half-up rounding of sum / n
    for integer sums, unlike rounding a floating-point mean. Null when n = 0.
    """
    total = total.cast("long")
    count = count.cast("long")
    scaled = (F.lit(200) * total + count)
    scaled = F.round((scaled - F.pmod(scaled, F.lit(2) * count)) / (F.lit(2) * count))  # a whole quotient
    return F.when(count > 0, (scaled / F.lit(100.0)).cast("double"))
