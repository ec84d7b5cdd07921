import tempfile

import pytest
from pyspark.sql import functions as F

from arenalake.plans import catalog_jobs
from arenalake.sources.store import TableStore


def test_bootstrap_rerun_replaces_outputs_with_identical_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="boot-")
    first = catalog_jobs.bootstrap_job(spark, sf001, out).collect()
    again = catalog_jobs.bootstrap_job(spark, sf001, out)
    assert sorted(first) == sorted(again.collect())
    store = TableStore(spark, out)
    assert store.read("entities").count() == len(first)
    assert store.read("baseline").count() == len(first)
    assert store.read("effects").count() == 324
    assert store.read("entities").filter(F.col("current_hp") != F.col("hp")).count() == 0


def test_failed_write_leaves_the_previous_version_readable(spark):
    out = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, out)
    store.replace("t", spark.range(5))
    # A row that fails while being written (the division raises under ANSI mode).
    bad = spark.range(3).select((F.lit(1) / F.when(F.col("id") > 1, F.lit(0)).otherwise(F.lit(1))).cast("long").alias("id"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_upsert_replaces_only_touched_partitions(spark):
    out = tempfile.mkdtemp(prefix="upsert-")
    store = TableStore(spark, out)
    store.upsert("t", spark.createDataFrame([(1, "a"), (2, "b")], "day int, v string"), ["day"])
    store.upsert("t", spark.createDataFrame([(2, "c")], "day int, v string"), ["day"])
    store.upsert("t", spark.createDataFrame([(2, "c")], "day int, v string"), ["day"])
    assert sorted((r["day"], r["v"]) for r in store.read_keyed("t").collect()) == [(1, "a"), (2, "c")]


def test_an_empty_rerun_empties_its_partition(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="rerun-"))
    rows = spark.createDataFrame([("a",), ("b",)], "v string")
    for day in (1, 2):
        store.replace_partition("t", rows, "day", day)
    store.replace_partition("t", rows.filter("v = 'c'"), "day", 2)
    assert sorted((r["day"], r["v"]) for r in store.read_keyed("t").collect()) == [(1, "a"), (1, "b")]


def test_a_set_that_fails_between_two_tables_changes_none(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="set-"))
    store.replace_set({"a": spark.range(1), "b": spark.range(1)})
    bad = spark.range(3).select((F.lit(1) / F.when(F.col("id") > 1, F.lit(0)).otherwise(F.lit(1))).alias("id"))
    with pytest.raises(Exception):
        store.replace_set({"a": spark.range(2), "b": bad})
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    store.replace_set({"a": spark.range(3), "b": spark.range(3)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)


def test_a_first_write_that_failed_is_not_taken_for_a_partition(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="first-"))
    bad = spark.range(3).select(F.lit(-1).alias("batch_id"), (F.lit(1) / F.when(F.col("id") > 1, F.lit(0)).otherwise(F.lit(1))).alias("v"))
    with pytest.raises(Exception):
        store.upsert("t", bad, ["batch_id"])
    assert not store.has_partition("t", "batch_id", -1)
    store.upsert("t", spark.createDataFrame([(-1, 1.0)], "batch_id int, v double"), ["batch_id"])
    assert store.has_partition("t", "batch_id", -1)
