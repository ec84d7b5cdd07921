"""Read a catalog file in its original CSV layout into raw catalog lines.

The file has a header row naming the columns (``Name``, ``Type 1``, ``Sp. Atk``
...), in any order; extra columns are dropped. Every field is read as text so
that ingest applies one set of rules to CSV and Parquet deliveries alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of each catalog field in the original file, and the raw column it becomes.
CSV_HEADERS = {
    "Name": "name",
    "Type 1": "type_1",
    "Type 2": "type_2",
    "HP": "hp",
    "Attack": "attack",
    "Defense": "defense",
    "Sp. Atk": "sp_atk",
    "Sp. Def": "sp_def",
    "Speed": "speed",
    "Generation": "generation",
    "Legendary": "legendary",
}


def file_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_catalog_csv(spark: SparkSession, path: str, release: str) -> DataFrame:
    """Raw catalog lines of one CSV catalog file (or folder of files) as ``release``.

    Fails when the file is absent or a required header is missing. ``row_no``
    follows the files by name and the lines within each. A quoted field may hold
    line breaks and doubled quotes, so one task reads a whole file: deliver large
    catalogs in several files. Headers with dots are
    renamed before any column is selected, so no dot is parsed as a field path.
    """
    if not file_exists(spark, path):
        raise FileNotFoundError(f"catalog file not found: {path}")
    raw = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"').csv(path)
    missing = [h for h in CSV_HEADERS if h not in raw.columns]
    if missing:
        raise ValueError(f"catalog file is missing required columns: {missing}")
    plain = lambda file: F.regexp_replace(file, "^file:/+", "/")  # Spark writes local paths in two ways
    files = spark.createDataFrame(list(enumerate(sorted(raw.inputFiles()))), "file_no long, file string").withColumn("file", plain("file"))
    placed = raw.select("*", plain("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    renamed = placed.join(F.broadcast(files), "file").withColumnsRenamed(CSV_HEADERS)  # one row per file
    return renamed.select(
        (F.shiftleft("file_no", 33) + F.col("line").bitwiseAND(F.lit((1 << 33) - 1))).alias("row_no"),
        F.lit(release).alias("release"),
        F.lit(None).cast("string").alias("dex_no"),
        *[F.col(c).cast("string") for c in CSV_HEADERS.values()],
        F.lit(None).cast("string").alias("flavor"),
    )
