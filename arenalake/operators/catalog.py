"""Catalog ingest: validate raw catalog lines, assign ids, snapshot, type effects.

A catalog release arrives as raw text lines. Ingest trims every field, treats
the usual missing-value spellings as missing, checks types and numbers, keeps
the first line of each name, and numbers the kept lines in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.constants import EFFECT_OVERRIDES, TAG_DATASET, TYPES
from ..functions.ids import range_bucket, sequential_ids
from ..functions.stats import ENTITY_COLUMNS, SNAPSHOT_COLUMNS, STATS
from ..functions.text import canonical_type, clean_field, is_integer_text
from ..sources.schemas import CATALOG_REQUIRED

NUMERIC_FIELDS = [*STATS, "generation"]
_TRUE, _FALSE = ("true", "1"), ("false", "0")

# Reasons a catalog line is not kept, in the order they are tested.
REJECT_MISSING = "missing_field"
REJECT_BAD_VALUE = "bad_value"
REJECT_UNKNOWN_TYPE = "unknown_type"
REJECT_DUPLICATE = "duplicate_name"


def parse_lines(lines: DataFrame, types=TYPES) -> DataFrame:
    """Clean every field and classify each line.

    Returns row_no, release, the typed entity fields and ``reason``: null for
    a valid line, else the first failed check (missing field, bad value,
    unknown type). Names keep their Unicode; only white space is trimmed.
    """
    cleaned = lines.select(
        "row_no",
        "release",
        *[clean_field(F.col(c)).alias(c) for c in ["name", "type_1", "type_2", *NUMERIC_FIELDS, "legendary"]],
    )
    missing = F.lit(False)
    for c in CATALOG_REQUIRED:
        missing = missing | F.col(c).isNull()
    bad_number = F.lit(False)
    for c in NUMERIC_FIELDS:
        bad_number = bad_number | ~is_integer_text(F.col(c)) | F.expr(f"try_cast({c} AS BIGINT)").isNull()
    legend = F.lower(F.col("legendary"))
    bad_legend = ~legend.isin(*_TRUE, *_FALSE)
    type1 = canonical_type(F.col("type_1"), types)
    type2 = canonical_type(F.col("type_2"), types)
    unknown = type1.isNull() | (F.col("type_2").isNotNull() & type2.isNull())
    reason = (
        F.when(missing, F.lit(REJECT_MISSING))
        .when(bad_number | bad_legend, F.lit(REJECT_BAD_VALUE))
        .when(unknown, F.lit(REJECT_UNKNOWN_TYPE))
    )
    return cleaned.select(
        "row_no",
        "release",
        "name",
        type1.alias("type1"),
        type2.alias("type2"),
        *[F.expr(f"try_cast({c} AS BIGINT)").alias(c) for c in NUMERIC_FIELDS],
        F.when(legend.isin(*_TRUE), F.lit(1)).when(legend.isin(*_FALSE), F.lit(0)).cast("long").alias("legendary"),
        reason.alias("reason"),
    )


def _first_of_each_name(valid: DataFrame) -> DataFrame:
    """(release, name, row_no) of the first valid line of every name in a release.

    A min aggregate combines map-side, so a name repeated on a third of all
    lines still shuffles one row per task. The lines meet it in a sort-merge
    join: names grow with the catalog, and a broadcast would pass all of them
    through the driver.
    """
    return valid.groupBy("release", "name").agg(F.min("row_no").alias("row_no")).hint("merge")


def ingest_lines(lines: DataFrame, types=TYPES) -> tuple[DataFrame, DataFrame]:
    """(entities, rejects) for every release present in ``lines``.

    Releases are independent: names are deduplicated and ids 1..n assigned in
    file (row_no) order within each release. Entities carry their release,
    current_hp = hp and source_tag 'dataset'. Rejects list row_no, release and
    the reason of every line that is not kept.
    """
    parsed = parse_lines(lines, types)
    valid = parsed.filter(F.col("reason").isNull())
    firsts = _first_of_each_name(valid)
    kept = valid.join(firsts, ["release", "name", "row_no"], "left_semi")
    entities = sequential_ids(kept, ["row_no"], range_bucket("row_no"), partition_cols=["release"]).select(
        "release",
        *[c for c in ENTITY_COLUMNS if c not in ("current_hp", "source_tag")],
        F.col("hp").alias("current_hp"),
        F.lit(TAG_DATASET).alias("source_tag"),
    )
    duplicates = valid.join(firsts, ["release", "name", "row_no"], "left_anti").select(
        "row_no", "release", F.lit(REJECT_DUPLICATE).alias("reason")
    )
    rejects = parsed.filter(F.col("reason").isNotNull()).select("row_no", "release", "reason").unionByName(duplicates)
    return entities, rejects


def ingest_release(lines: DataFrame, release: str, types=TYPES) -> tuple[DataFrame, DataFrame]:
    """(entities, rejects) of one release; the release filter reaches the scan."""
    entities, rejects = ingest_lines(lines.filter(F.col("release") == F.lit(release)), types)
    return entities.drop("release"), rejects


def snapshot_columns(entities: DataFrame) -> DataFrame:
    """The snapshot's 13 columns: the entity without its live hit-point counter."""
    return entities.select(*SNAPSHOT_COLUMNS)


def reset_counters(state: DataFrame) -> DataFrame:
    """Restore the live hit points to the maximum: current_hp = hp."""
    return state.withColumn("current_hp", F.col("hp"))


EFFECTS_SCHEMA = T.StructType(
    [
        T.StructField("attacker_type", T.StringType(), False),
        T.StructField("defender_type", T.StringType(), False),
        T.StructField("multiplier", T.DoubleType(), False),
    ]
)


def effect_matrix(spark: SparkSession, types=TYPES, overrides=EFFECT_OVERRIDES) -> DataFrame:
    """Every (attacker, defender) pair of ``types`` with its multiplier.

    Pairs listed in ``overrides`` take its value, all others 1.0. The table has
    len(types)^2 rows (324), a fixed size that is safe to broadcast.
    """
    table = {(a, d): 1.0 for a in types for d in types}
    for a, d, m in overrides:
        table[(a, d)] = float(m)
    rows = [(a, d, m) for (a, d), m in table.items()]
    return spark.createDataFrame(rows, EFFECTS_SCHEMA)


def defender_combos(entities: DataFrame) -> DataFrame:
    """Distinct (type1, type2) defender combinations of the catalog."""
    return entities.select("type1", "type2").distinct()


def combo_multipliers(combos: DataFrame, effects: DataFrame) -> DataFrame:
    """Combined multiplier of every attacker type against each defender combination.

    effect(attacker, type1) x effect(attacker, type2), where a null type2 or a
    pair absent from the matrix counts 1.0. Both lookups are equi-joins against
    the broadcast matrix; every attacker of the matrix appears for each type1.
    """
    eff = F.broadcast(effects)
    first = combos.join(eff, combos["type1"] == eff["defender_type"], "inner").select(
        "attacker_type", F.col("type1").alias("defender_type1"), F.col("type2").alias("defender_type2"),
        F.col("multiplier").alias("m1"),
    )
    second = F.broadcast(effects.select(
        F.col("attacker_type").alias("a2"), F.col("defender_type").alias("d2"), F.col("multiplier").alias("m2")
    ))
    joined = first.join(
        second, (first["attacker_type"] == second["a2"]) & (first["defender_type2"] == second["d2"]), "left"
    )
    return joined.select(
        "attacker_type", "defender_type1", "defender_type2",
        (F.col("m1") * F.coalesce(F.col("m2"), F.lit(1.0))).alias("multiplier"),
    )


def constraint_violations(lines: DataFrame, release: str, picks: DataFrame, resolved: DataFrame) -> DataFrame:
    """Counted breaches of the catalog's rules as (rule, key, n), n > 0.

    * ``not_null:<field>``: lines of the release missing a required field;
    * ``unique:name``: trimmed names carried by two or more lines;
    * ``foreign_key:picks.entity_name``: submitted pick names that resolve to
      no entity, with the number of distinct picks carrying them.

    ``picks`` must hold one row per pick_id; ``resolved`` maps entity_name to
    entity_id (null when unresolved).
    """
    cleaned = lines.filter(F.col("release") == F.lit(release)).select(
        *[clean_field(F.col(c)).alias(c) for c in CATALOG_REQUIRED]
    )
    counts = cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CATALOG_REQUIRED])
    stack = ", ".join(f"'not_null:{c}', `{c}`" for c in CATALOG_REQUIRED)
    not_null = counts.select(
        F.expr(f"stack({len(CATALOG_REQUIRED)}, {stack}) AS (rule, n)")
    ).select("rule", F.lit(None).cast("string").alias("key"), F.col("n").cast("long"))
    unique = (
        cleaned.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("unique:name").alias("rule"), F.col("name").alias("key"), F.col("n").cast("long"))
    )
    unresolved = resolved.filter(F.col("entity_id").isNull()).select("entity_name")
    foreign = (
        picks.join(unresolved, "entity_name", "left_semi")
        .groupBy("entity_name")
        .agg(F.countDistinct("pick_id").alias("n"))
        .select(F.lit("foreign_key:picks.entity_name").alias("rule"), F.col("entity_name").alias("key"), "n")
    )
    return not_null.unionByName(unique).unionByName(foreign).filter(F.col("n") > 0)
