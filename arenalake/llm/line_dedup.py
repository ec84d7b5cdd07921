"""Drop lines that many documents share.

Line counts live in sorted runs, one for each batch of documents, in levels:
``fanout`` runs of a level are merged into one of the next, so a corpus that
grows batch by batch never sorts its old lines again. A new batch first
merge-anti-joins the runs: lines that already count as frequent need no
further counting, which also keeps the most common lines out of later runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.session import work_folder

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without spaces at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs (line, n_docs, keeper) under ``folder``; ``line`` is the digest of a line's key, ``keeper`` a document with it."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self.written}"
        self.written += 1
        counts.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.union, map(self.spark.read.parquet, paths))

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.min("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Count a batch's ``lines`` (line, doc_id; repeated rows count once) as a new run; merge full levels."""
        if live := [p for level in self.levels for p in level]:
            lines = lines.join(self._read(live).filter(F.col("n_docs") >= self.min_docs).select("line"), "line", "left_anti")
        self._write(lines.select("line", "doc_id").distinct().groupBy("line").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("keeper")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1

    def frequent(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents of all batches together."""
        return self._merged([p for level in self.levels for p in level]).filter(F.col("n_docs") >= self.min_docs)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, keep_one: bool = False) -> DataFrame:
    """``docs`` without the lines whose key has ``min_chars`` characters and stands in ``min_docs`` documents.

    Such a line goes from every document and place, or with ``keep_one`` from all documents but one. The others stay, joined by
    newlines, in ``text``; ``n_lines`` and ``n_dropped`` are added (and replace
    columns of these names). Null and empty texts are one empty line, so their
    text becomes empty. Rows with one doc_id, null included, count as one document
    and each keep their row. An empty table stays empty.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "line_runs")
    digest = lambda line: F.unhex(F.md5(line_key(line)))
    keys = F.array_distinct(F.transform(F.filter(lines_of(F.col("text")), lambda x: F.length(F.btrim(x, F.lit(SPACES))) >= min_chars), digest))
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    docs.select("doc_id", batch, F.explode(keys).alias("line")).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", line binary, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for i in range(batches):
        runs.add(lines.filter(F.col("batch") == i).select("line", "doc_id"))
    shared = lines.join(runs.frequent(), "line")
    if keep_one:
        shared = shared.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    drops = shared.groupBy("doc_id").agg(F.collect_set("line").alias("drops"))
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    every = lines_of(F.col("d.text"))
    stays = F.when(F.col("f.drops").isNull(), every).otherwise(F.filter(every, lambda x: ~F.array_contains(F.col("f.drops"), digest(x))))
    joined = docs.alias("d").join(drops.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
    rows = joined.select(F.struct(*kept).alias("row"), F.size(every).cast("long").alias("n_lines"), stays.alias("stays"))
    return rows.select("row.*", "n_lines", F.array_join("stays", "\n").alias("text"), (F.col("n_lines") - F.size("stays")).alias("n_dropped"))
