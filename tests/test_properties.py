import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arenalake.functions.constants import TYPES
from arenalake.operators import audit, catalog, commands, rosters
from arenalake.plans import inputs
from arenalake.plans.match_context import MatchContext


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_audit_against_own_snapshot_is_empty(spark, sf001):
    ents = inputs.entities(spark, sf001)
    snap = catalog.snapshot_columns(ents)
    assert audit.audit_changes(ents, snap).count() == 0
    assert audit.audit_missing(ents, snap).count() == 0


def test_repartitioned_lines_give_the_same_entities(spark, sf001):
    lines = inputs.catalog_lines(spark, sf001)
    a = catalog.ingest_release(lines, "2026.2")[0]
    b = catalog.ingest_release(lines.repartition(7, "name"), "2026.2")[0]
    _same(a, b)


def test_fold_restricted_to_one_code_equals_the_direct_operator(spark, sf001):
    ctx = MatchContext(spark, sf001)
    ok = ctx.commands.join(ctx.playable, "match_id", "left_semi")
    cases = [
        ("UPUPDOWNDOWN", commands.double_hp, ["hp", "current_hp"]),
        ("GODMODE", commands.max_defenses, ["defense", "sp_def"]),
        ("NERF", commands.halve_stats, ["hp", "attack", "defense", "sp_atk", "sp_def", "speed", "current_hp"]),
    ]
    for code, direct, cols in cases:
        folded = commands.final_state(ctx.applied(codes=[code])).select("match_id", "id", *cols)
        _same(folded, direct(ctx.initial_state, ok))
    folded = commands.inserted_entities(ctx.applied(codes=["LEGENDARY"]), "cheat_legendary")
    _same(folded, commands.inject_entity(ok, ctx.rosters))


def test_one_match_alone_equals_its_rows_in_the_batch(spark, sf001):
    everything = MatchContext(spark, sf001)
    one = everything.rosters.select("match_id").orderBy("match_id").first()["match_id"]
    alone = MatchContext(spark, sf001, matches=inputs.matches(spark, sf001).filter(F.col("match_id") == one))
    _same(alone.state, everything.state.filter(F.col("match_id") == one))
    _same(alone.event_log, everything.event_log.filter(F.col("match_id") == one))


LINE_COLS = ("row_no long, release string, dex_no string, name string, type_1 string, type_2 string, hp string, "
             "attack string, defense string, sp_atk string, sp_def string, speed string, generation string, "
             "legendary string, flavor string")
names = st.sampled_from(["Ember", "ember", " Ember", "Moss", "Dune", "NA", "", None, "Zé"])
stat = st.sampled_from(["1", "50", " 7 ", "-3", "+4", "x", "", None, "2.5"])
types = st.sampled_from(["Fire", "fire", " GRASS", "Nope", "", "None", None])
legend = st.sampled_from(["True", "false", "1", "0", "yes", "", None])
line = st.tuples(names, types, types, stat, stat, legend)


def _model(lines):
    """Ingest rules, one line at a time."""
    missing = {None, "", "NA", "N/A", "NULL", "null", "None", "NaN", "nan"}
    canon = {t.lower(): t for t in TYPES}

    def clean(v):
        v = None if v is None else v.strip(" \t\n\x0b\x0c\r")
        return None if v in missing else v

    seen, kept = set(), []
    for row_no, (name, t1, t2, hp, other, leg) in lines:
        name, t1, t2, hp, other, leg = map(clean, (name, t1, t2, hp, other, leg))
        if None in (name, t1, hp, other, leg):
            continue
        if not re.fullmatch(r"[+-]?[0-9]+", hp) or not re.fullmatch(r"[+-]?[0-9]+", other):
            continue
        if leg.lower() not in ("true", "false", "1", "0"):
            continue
        if t1.lower() not in canon or (t2 is not None and t2.lower() not in canon):
            continue
        if name in seen:
            continue
        seen.add(name)
        kept.append((len(kept) + 1, name, int(hp)))
    return kept


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=0, max_size=8))
def test_ingest_matches_line_at_a_time_model(spark, rows):
    lines = [(10 * (i + 1), r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        [(n, "R", None, name, t1, t2, hp, o, o, o, o, o, o, leg, None) for n, (name, t1, t2, hp, o, leg) in lines],
        LINE_COLS,
    )
    got = sorted((r["id"], r["name"], r["hp"]) for r in catalog.ingest_release(df, "R")[0].collect())
    assert got == _model(lines)




@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list(string.ascii_letters[:6]) + ["%", "_", "é", "\\", " "]), max_size=5),
                min_size=1, max_size=6),
       st.lists(st.text(alphabet=st.sampled_from(list("abcdefABé\\_% ")), min_size=1, max_size=7), min_size=1, max_size=6,
                unique=True))
def test_resolve_names_matches_brute_force(spark, texts, catalog_names):
    ents = spark.createDataFrame([(i + 1, n) for i, n in enumerate(catalog_names)], "id long, name string")
    picks = spark.createDataFrame([(t,) for t in texts], "entity_name string")
    got = {r["entity_name"]: r["entity_id"] for r in rosters.resolve_names(picks, ents).collect()}

    def fold(s):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)

    def like(name, pat):
        rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pat)
        return re.fullmatch(f".*{rx}.*", name, re.S) is not None

    for t in set(texts):
        found = sorted((n, i + 1) for i, n in enumerate(catalog_names) if like(fold(n), fold(t)))
        assert got[t] == (found[0][1] if found else None), (t, catalog_names)
