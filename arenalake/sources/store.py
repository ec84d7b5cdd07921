"""Tables written by the jobs: versioned replacement and keyed upserts.

``TableStore.replace`` writes each run into a new version folder and readers
take the newest folder whose write committed (Spark's ``_SUCCESS`` marker), so
a rerun replaces a table, and a failed run leaves the previous version
readable. ``TableStore.upsert`` overwrites only the partitions present in the
new rows (dynamic partition overwrite), which is how daily runs and stream
batches replace the rows of the keys they touch.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize


class TableStore:
    """Tables under one root folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p))

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versioned tables ----------------------------------------------------
    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location(name)}/{version}")
        return self.read(name)

    def replace_set(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables at once: readers see all of the new versions or none.

        The versions count only from the moment that one marker for the set is
        written, which comes last.
        """
        version = f"s-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.location(name)}/{version}")
        path, fs = self._path(f"{self.root}/_sets/{version}")
        fs.create(path, False).close()

    def current_version(self, name: str) -> str | None:
        base = self.location(name)
        for version in sorted(self._children(base), key=lambda v: v[2:], reverse=True):
            marker = f"{base}/{version}/_SUCCESS" if version.startswith("v-") else f"{self.root}/_sets/{version}"
            if version.startswith(("v-", "s-")) and self._exists(marker):
                return f"{base}/{version}"
        return None

    def read(self, name: str) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    # -- keyed tables --------------------------------------------------------
    def create(self, name: str, df: DataFrame) -> None:
        """Make an empty table with the schema of ``df``, unless there is one; the schema is kept beside the files."""
        path = f"{self.location(name)}/_schema.json"
        if self._exists(path):
            return
        p, fs = self._path(path)
        stream = fs.create(p, True)
        try:
            stream.write(bytearray(df.schema.json().encode("utf-8")))
        finally:
            stream.close()

    def upsert(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace the partitions of ``name`` that ``df`` has rows for; keep the others."""
        self.create(name, df)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.location(name))
        )

    def replace_partition(self, name: str, df: DataFrame, column: str, value) -> None:
        """Make ``df`` the rows of ``name`` where ``column`` is ``value``, also when it has none.

        Dynamic overwrite leaves partitions alone for which there are no new
        rows, so an empty result overwrites the partition itself.
        """
        rows = materialize(df)
        kind = "date" if isinstance(value, dt.date) else "long"
        self.upsert(name, rows.withColumn(column, F.lit(value).cast(kind)), [column])
        if rows.isEmpty() and self.has_partition(name, column, value):
            rows.write.mode("overwrite").parquet(f"{self.location(name)}/{column}={value}")

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        self.create(name, df)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.location(name))

    def read_keyed(self, name: str) -> DataFrame:
        """All rows of a keyed table (empty, with its schema, when nothing was written)."""
        path = f"{self.location(name)}/_schema.json"
        p, fs = self._path(path)
        schema = None
        if fs.exists(p):
            stream = fs.open(p)
            try:
                raw = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            schema = T.StructType.fromJson(json.loads(raw))
        data_files = [c for c in self._children(self.location(name)) if not c.startswith(("_", "."))]
        if schema is not None and not data_files:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name))

    def has_partition(self, name: str, column: str, value) -> bool:
        """Whether a write of this partition was committed; one that failed leaves no such folder."""
        return self._exists(f"{self.location(name)}/{column}={value}")
