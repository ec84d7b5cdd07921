"""Consecutive ids without sorting every row in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one id bucket are numbered by one task, so a bucket should fit it.
DEFAULT_BUCKET_WIDTH = 1 << 20


def range_bucket(col: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of a numeric sort key: non-decreasing in the key."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def sequential_ids(
    df: DataFrame, order_cols: list, bucket: Column, id_col: str = "id", start: int = 1, partition_cols: list | None = None
) -> DataFrame:
    """Add ``id_col`` = start-based rank of each row by ``order_cols``.

    With ``partition_cols`` the numbering restarts for every value of them.

    ``bucket`` must not decrease along ``order_cols``. Rows are numbered within
    their bucket (one task per bucket, in parallel) and shifted by the number of
    rows in all earlier buckets. Only the per-bucket counts, one row per bucket,
    are ordered globally. A plain ``row_number()`` over the whole table would
    move every row into a single task.
    """
    parts = list(partition_cols or [])
    bucketed = df.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (
        bucketed.join(offsets, [*parts, "_bucket"], "left")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(within) + F.lit(start - 1)).cast("long"))
        .drop("_bucket", "_offset")
    )
