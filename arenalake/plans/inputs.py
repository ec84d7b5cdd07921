"""Shared inputs of the jobs: raw tables read once, deduplicated, and ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog import ingest_release
from ..sources.schemas import CATALOG_REQUIRED
from ..sources.tables import read_deduped, read_raw

CURRENT_RELEASE = "2026.2"
OLDER_RELEASE = "2026.1"


def catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalog lines; fails when a required column is absent from the files."""
    return read_raw(spark, root, "catalog_rows", required=["row_no", "release", *CATALOG_REQUIRED, "type_2"])


def entities(spark: SparkSession, root: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Entities of one catalog release as ingest defines them."""
    return ingest_release(catalog_lines(spark, root), release)[0]


def matches(spark: SparkSession, root: str) -> DataFrame:
    return read_deduped(spark, root, "matches")


def picks(spark: SparkSession, root: str) -> DataFrame:
    return read_deduped(spark, root, "picks")


def commands(spark: SparkSession, root: str) -> DataFrame:
    return read_deduped(spark, root, "commands")


def hits(spark: SparkSession, root: str) -> DataFrame:
    return read_deduped(spark, root, "hits")


def raw_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits as delivered, repeated copies included."""
    return read_raw(spark, root, "hits")


def by_match(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, hash-partitioned by match_id.

    Repeated deliveries are whole-row copies and a key belongs to one match, so
    deduplicating on (match_id, key) equals deduplicating on the key, and the
    partitioning by match is kept for every later per-match window, aggregate
    and join.
    """
    return df.repartition("match_id").dropDuplicates(["match_id", key])


def picks_by_match(spark: SparkSession, root: str) -> DataFrame:
    return by_match(read_raw(spark, root, "picks"), "pick_id")


def commands_by_match(spark: SparkSession, root: str) -> DataFrame:
    return by_match(read_raw(spark, root, "commands"), "command_id")
