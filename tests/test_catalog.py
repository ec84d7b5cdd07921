import pytest
from pyspark.sql import functions as F

from arenalake.operators import catalog as cat
from arenalake.operators import rosters as ros
from arenalake.operators import search
from arenalake.plans import catalog_jobs as cj
from arenalake.plans import catalog_sql as sql
from arenalake.plans import report_jobs as rj

from .oracle import assert_same

CASES = [
    (cj.catalog_ingest, sql.CATALOG_INGEST_SQL, False),
    (cj.catalog_rejects, sql.CATALOG_REJECTS_SQL, False),
    (cj.baseline_snapshot, sql.BASELINE_SNAPSHOT_SQL, False),
    (cj.entity_totals, sql.ENTITY_TOTALS_SQL, False),
    (cj.search_entities, sql.SEARCH_ENTITIES_SQL, True),
    (cj.list_entities, sql.LIST_ENTITIES_SQL, True),
    (cj.lookup_entities, sql.LOOKUP_ENTITIES_SQL, False),
    (cj.resolve_names, sql.RESOLVE_NAMES_SQL, False),
    (cj.resolve_names_exact, sql.RESOLVE_NAMES_EXACT_SQL, False),
    (rj.top_type_combos, sql.TOP_TYPE_COMBOS_SQL, True),
    (rj.generation_profile, sql.GENERATION_PROFILE_SQL, True),
    (rj.generation_profile_by_release, sql.GENERATION_PROFILE_BY_RELEASE_SQL, False),
    (rj.top_entities, sql.TOP_ENTITIES_SQL, True),
    (rj.audit_missing, sql.AUDIT_MISSING_SQL, True),
    (cj.effect_multiplier, sql.EFFECT_MULTIPLIER_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_jobs_match_reference_sql(spark, sf001, job, query, ordered):
    assert_same(job(spark, sf001), sf001, query, ordered)


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_jobs_on_odd_rows(spark, odd, job, query, ordered):
    assert_same(job(spark, odd), odd, query, ordered)


def _lines(spark, rows):
    cols = "row_no long, release string, dex_no string, name string, type_1 string, type_2 string, hp string, attack string, defense string, sp_atk string, sp_def string, speed string, generation string, legendary string, flavor string"
    return spark.createDataFrame(rows, cols)


def test_ingest_rules_on_hand_built_lines(spark):
    r = "2026.2"
    lines = _lines(spark, [
        (10, r, "1", " Ember ", "fire", "NA", " 41", "60", "45", "50", "50", "65", "1", "TRUE", None),
        (11, r, None, "Ember", "Fire", None, "90", "60", "45", "50", "50", "65", "1", "0", None),
        (12, r, None, "Moss", "Grass", "steel", "70", "55", "81", "60", "90", "65", "1", "yes", None),
        (13, r, None, "Dune", "Ground", "Rocky", "100", "110", "130", "50", "80", "50", "2", "0", None),
        (14, r, None, "Wisp", "Ghost", "\tnull ", "1", "20", "45", "30", "?", "40", "3", "0", None),
        (15, r, None, None, "Ghost", None, "1", "20", "45", "30", "3", "40", "3", "0", None),
        (16, r, None, "Volt", " Electric", "", "+90", "95", "75", "110", "80", "130", "2", "1", None),
        (17, "2026.1", None, "Old", "Fire", None, "1", "1", "1", "1", "1", "1", "1", "0", None),
    ])
    entities, rejects = cat.ingest_release(lines, r)
    got = {row["name"]: row.asDict() for row in entities.collect()}
    assert set(got) == {"Ember", "Volt"}
    assert got["Ember"]["id"] == 1 and got["Volt"]["id"] == 2
    assert got["Ember"]["type1"] == "Fire" and got["Ember"]["type2"] is None and got["Ember"]["legendary"] == 1
    assert got["Volt"]["hp"] == 90 and got["Volt"]["current_hp"] == 90 and got["Volt"]["type1"] == "Electric"
    reasons = {row["row_no"]: row["reason"] for row in rejects.collect()}
    assert reasons == {11: "duplicate_name", 12: "bad_value", 13: "unknown_type", 14: "bad_value", 15: "missing_field"}


def test_search_folds_ascii_only_and_keeps_wildcards(spark):
    ents = spark.createDataFrame(
        [(1, "Ember"), (2, "December"), (3, "Éclair"), (4, "éclair"), (5, "a%b"), (6, "Moss")], "id long, name string"
    )
    for col in ["type1", "type2", "hp", "attack", "defense", "sp_atk", "sp_def", "speed", "generation", "legendary"]:
        ents = ents.withColumn(col, F.lit(None).cast("long" if col not in ("type1", "type2") else "string"))

    def names(fragment):
        return [r["name"] for r in search.search_entities(ents, fragment).collect()]

    assert names("EMBER") == ["December", "Ember"]
    assert names("m_ss") == ["Moss"]
    assert names("é") == ["éclair"]
    assert names("É") == ["Éclair"]
    assert names("%") == sorted(["Ember", "December", "Éclair", "éclair", "a%b", "Moss"])
    assert names("") == names("%")


def test_resolve_names_matches_brute_force(spark):
    ents = spark.createDataFrame(
        [(1, "Badaravi"), (2, "December"), (3, "Ember"), (4, "x%y"), (5, "a\\b"), (6, "Ab"), (7, "x" * 40), (8, "x" * 36 + "y")], "id long, name string"
    )
    texts = ["Badaravi", "EMBER", "m_er", "", "__", "zzz", "Ba", "%", "\\", "a\\", "______", "_________", "b", "Ember ", "x" * 40, "x" * 41, "x" * 33 + "_y"]
    names = spark.createDataFrame([(t,) for t in texts], "entity_name string")
    got = {r["entity_name"]: r["entity_id"] for r in ros.resolve_names(names, ents).collect()}

    import re

    def like(name, pat):
        rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pat)
        return re.fullmatch(f".*{rx}.*", name, re.S) is not None

    def fold(s):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)

    catalog = [r.asDict() for r in ents.collect()]
    for t in texts:
        hits = sorted((e["name"], e["id"]) for e in catalog if like(fold(e["name"]), fold(t)))
        assert got[t] == (hits[0][1] if hits else None), t


def test_effect_matrix_shape(spark):
    eff = cat.effect_matrix(spark)
    assert eff.count() == 324
    assert eff.agg(F.sum("multiplier")).first()[0] == 349.0
    assert eff.filter(F.col("multiplier") != 1.0).count() == 67


def test_negative_limits_mean_no_limit_and_lookup_ignores_unknown_ids(spark, sf001):
    from arenalake.operators import reports
    from arenalake.plans import inputs

    ents = inputs.entities(spark, sf001)
    n = ents.count()
    assert search.list_entities(ents, -1).count() == n
    assert search.list_entities(ents, 0).count() == 0
    all_combos = reports.top_type_combos(ents, -1)
    assert all_combos.count() >= reports.top_type_combos(ents, 10).count()
    ids = spark.createDataFrame([(1,), (1,), (2,), (10_000_000_000,)], "id long")
    got = sorted(r["id"] for r in search.lookup_entities(ents, ids).collect())
    assert got == [1, 2]
