"""Catalog jobs: ingest, rejects, constraints, snapshot, bootstrap, browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import rosters as ros
from ..operators import search, suggestions
from ..session import materialize, work_folder
from ..sources.store import TableStore
from . import inputs
from .inputs import CURRENT_RELEASE


def ingest_job(spark: SparkSession, root: str, out: str, release: str = CURRENT_RELEASE) -> tuple[DataFrame, DataFrame]:
    """Ingest one release and write ``entities`` and ``catalog_rejects`` under ``out``."""
    store = TableStore(spark, out)
    entities, rejects = cat.ingest_release(inputs.catalog_lines(spark, root), release)
    return store.replace("entities", entities), store.replace("catalog_rejects", rejects)


def catalog_ingest(spark: SparkSession, root: str, release: str = CURRENT_RELEASE, out: str | None = None) -> DataFrame:
    """Validated entities of one release, ids in file order; rejects are written beside them."""
    return ingest_job(spark, root, out or work_folder(spark, "catalog_ingest"), release)[0]


def catalog_rejects(spark: SparkSession, root: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Every line of the release that ingest does not keep, with the reason."""
    return cat.ingest_release(inputs.catalog_lines(spark, root), release)[1]


def constraint_violations(spark: SparkSession, root: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Counted breaches of the not-null, unique-name and pick-reference rules."""
    picks = inputs.picks(spark, root)
    resolved = ros.resolve_names(picks, inputs.entities(spark, root, release))
    return cat.constraint_violations(inputs.catalog_lines(spark, root), release, picks, resolved)


def bootstrap_job(spark: SparkSession, root: str, out: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Build entities, their baseline snapshot and the effect matrix under ``out``.

    The tables are published as one set, so a rerun replaces the earlier outputs
    together and a run that fails at any point leaves them all readable. Returns the entities with
    current_hp reset to hp.
    """
    store = TableStore(spark, out)
    entities, rejects = cat.ingest_release(inputs.catalog_lines(spark, root), release)
    ingested = materialize(entities)
    store.replace_set({
        "catalog_rejects": rejects,
        "baseline": cat.snapshot_columns(ingested),
        "effects": cat.effect_matrix(spark),
        "entities": cat.reset_counters(ingested),
    })
    return store.read("entities")


def catalog_bootstrap(spark: SparkSession, root: str, release: str = CURRENT_RELEASE, out: str | None = None) -> DataFrame:
    """Single entry point that prepares a catalog for matches."""
    return bootstrap_job(spark, root, out or work_folder(spark, "catalog_bootstrap"), release)


def snapshot_job(spark: SparkSession, root: str, out: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Write the baseline snapshot of a release as stored data and read it back."""
    return TableStore(spark, out).replace("baseline", cat.snapshot_columns(inputs.entities(spark, root, release)))


def baseline_snapshot(spark: SparkSession, root: str, release: str = CURRENT_RELEASE, out: str | None = None) -> DataFrame:
    """A stored copy of the entities as ingested, the reference point of audits."""
    return snapshot_job(spark, root, out or work_folder(spark, "baseline_snapshot"), release)


def search_entities(spark: SparkSession, root: str, fragment: str = "ri") -> DataFrame:
    return search.search_entities(inputs.entities(spark, root), fragment)


def lookup_entities(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Entities by id; by default every multiple of 7 from 7 to 10,000,000."""
    if ids is None:
        ids = spark.range(7, 10_000_001, 7)
    return search.lookup_entities(inputs.entities(spark, root), ids)


def entity_totals(spark: SparkSession, root: str) -> DataFrame:
    return search.entity_totals(inputs.entities(spark, root))


def list_entities(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return search.list_entities(inputs.entities(spark, root), n)


def effect_multiplier(spark: SparkSession, root: str) -> DataFrame:
    """Combined multiplier of every attack type against every defender combination."""
    combos = cat.defender_combos(inputs.entities(spark, root))
    return cat.combo_multipliers(combos, cat.effect_matrix(spark))


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    return ros.resolve_names(inputs.picks(spark, root), inputs.entities(spark, root))


def resolve_names_exact(spark: SparkSession, root: str) -> DataFrame:
    return ros.resolve_names_exact(inputs.picks(spark, root), inputs.entities(spark, root))


def unresolved_picks(spark: SparkSession, root: str) -> DataFrame:
    picks = inputs.picks(spark, root)
    entities = inputs.entities(spark, root)
    return ros.unresolved_picks(picks, ros.resolve_names(picks, entities), entities)


def pick_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The entity most likely meant by each picked name that finds none."""
    picks, entities = inputs.picks(spark, root), materialize(inputs.entities(spark, root))
    resolved = materialize(ros.resolve_names(picks, entities))
    return suggestions.pick_name_suggestions(picks, resolved, entities)
