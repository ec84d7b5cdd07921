"""Session helpers: a sensible local session and the shared work folder.

Jobs that write tables (snapshots, per-match state, logs) put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is shared storage; only a local-mode session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at runtime
# (broadcast only when the measured side is small, split skewed partitions),
# and timestamps are wall-clock UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "arenalake", driver_memory: str = "8g"
) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="arenalake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/arenalake/{job}/{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution and UTC timestamps on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def materialize(df):
    """Write ``df`` as Parquet under the checkpoint folder and continue from the written copy.

    Used for tables that several later steps read (the ingested catalog, the
    rosters, the per-match state after commands, the resolved hits): each is
    computed once, and a lost executor in a later stage recomputes from the
    written copy rather than from the raw inputs. Parquet (rather than an RDD
    checkpoint) is written in one pass and gives later readers column pruning
    and filter pushdown. Requires a checkpoint folder (see ``checkpoint_root``).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/arenalake/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
