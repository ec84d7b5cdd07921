"""Catalog reports and the release-to-release audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, renames, reports, teams
from ..operators.catalog import effect_matrix, ingest_lines, ingest_release, snapshot_columns
from ..session import materialize, work_folder
from ..sources.store import TableStore
from . import inputs
from .inputs import CURRENT_RELEASE, OLDER_RELEASE


def top_type_combos(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_type_combos(inputs.entities(spark, root), n)


def generation_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.generation_profile(inputs.entities(spark, root))


def generation_profile_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Power creep per generation for every release present in the catalog lines.

    All releases are ingested in one pass, each on its own (names deduplicated
    and ids assigned per release), and profiled with the release as a key.
    """
    per_release = ingest_lines(inputs.catalog_lines(spark, root))[0]
    return reports.generation_profile(per_release, by=["release"])


def top_entities(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return reports.top_entities(inputs.entities(spark, root), n)


def balanced_teams(spark: SparkSession, root: str) -> DataFrame:
    """The best teams of three for strength and type coverage together."""
    return teams.balanced_teams(materialize(inputs.entities(spark, root)), effect_matrix(spark))


def renamed_entities(spark: SparkSession, root: str, old: str = OLDER_RELEASE, new: str = CURRENT_RELEASE) -> DataFrame:
    """Entities that one release has under another name than the release before."""
    return renames.renamed_entities(*[materialize(inputs.entities(spark, root, release)) for release in (old, new)])


def _releases(spark: SparkSession, root: str):
    lines = inputs.catalog_lines(spark, root)
    current = ingest_release(lines, CURRENT_RELEASE)[0]
    baseline = snapshot_columns(ingest_release(lines, OLDER_RELEASE)[0])
    return current, baseline


def audit_changes(spark: SparkSession, root: str) -> DataFrame:
    """New or changed entities of the current release against the older release."""
    current, baseline = _releases(spark, root)
    return audit.audit_changes(current, baseline)


def audit_missing(spark: SparkSession, root: str) -> DataFrame:
    """Entities of the older release missing from the current one."""
    current, baseline = _releases(spark, root)
    return audit.audit_missing(current, baseline)


def release_audit_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Ingest both releases, snapshot the older, write and return the audit report."""
    store = TableStore(spark, out)
    lines = inputs.catalog_lines(spark, root)
    current, current_rejects = ingest_release(lines, CURRENT_RELEASE)
    older, older_rejects = ingest_release(lines, OLDER_RELEASE)
    current = store.replace("entities", current)
    store.replace("catalog_rejects", current_rejects.unionByName(older_rejects))
    baseline = store.replace("baseline", snapshot_columns(older))
    changes = store.replace("audit_changes", audit.audit_changes(current, baseline))
    missing = store.replace("audit_missing", audit.audit_missing(current, baseline))
    return audit.release_report(changes, missing)


def release_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return release_audit_job(spark, root, out or work_folder(spark, "release_audit"))
