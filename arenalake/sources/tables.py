"""Read raw tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_KEYS, RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, required: list[str] | None = None) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    ``required`` lists columns that must exist in the stored files; a declared
    schema alone would turn a missing column into nulls, so the file schema is
    checked first (a metadata-only read of the footers).
    """
    path = table_path(root, name)
    schema = RAW_SCHEMAS[name]
    if required:
        present = set(spark.read.parquet(path).columns)
        missing = [c for c in required if c not in present]
        if missing:
            raise ValueError(f"{name} is missing required columns: {missing}")
    return spark.read.schema(schema).parquet(path)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key. Repeated deliveries are whole-row copies, so any copy will do."""
    return df.dropDuplicates([key])


def read_deduped(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table with repeated deliveries removed (one row per key)."""
    return distinct_by_key(read_raw(spark, root, name), RAW_KEYS[name])
