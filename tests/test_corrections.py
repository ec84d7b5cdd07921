"""Results refreshed by date: one date at a time, all at once, and against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arenalake.plans import correction_jobs as jobs
from arenalake.plans.match_context import MatchContext
from arenalake.sources.store import TableStore

P1, P2 = "Player 1", "Player 2"


def _corrections(ctx):
    """Work out every match after each date on which hits of it became known."""
    state = {(s["match_id"], s["id"]): s["current_hp"] for s in ctx.state.collect()}
    ids = {(s["match_id"], s["name"]): s["id"] for s in ctx.state.collect()}
    slots, by_date = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for r in ctx.final_rosters.collect():
        slots[r["match_id"]].add((r["player_name"], r["entity_id"]))
    for h in {h["hit_id"]: h for h in ctx.match_hits.collect()}.values():
        if h["damage"] is not None and (h["match_id"], h["target_name"]) in ids:
            by_date[h["match_id"]][h["received_at"].date()].append((ids[h["match_id"], h["target_name"]], h["damage"]))
    found = set()
    for match, dates in by_date.items():
        before, first = None, True
        for date, hits in sorted(dates.items()):
            for i, damage in hits:
                state[match, i] -= damage
            alive = {p for p, i in slots[match] if state[match, i] > 0}
            winner = P2 if P1 not in alive else P1 if P2 not in alive else None
            if not first and winner != before:
                found.add((match, date, before, winner, len(hits)))
            before, first = winner, False
    return found


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_corrections_equal_each_date_worked_out_anew(spark, data_dir, tmp_path, tables):
    root = os.path.join(data_dir, tables)
    got, ctx = jobs.late_hit_corrections(spark, root, str(tmp_path)), MatchContext(spark, root)
    want = _corrections(ctx)
    assert want and _rows(got) == sorted(want, key=str)
    assert _rows(TableStore(spark, str(tmp_path)).read_keyed("outcomes").select("match_id", "winner")) == _rows(ctx.outcomes)


def test_dates_in_turn_and_again(spark, data_dir, tmp_path):
    """Three days of matches, with some hits made late so that they change results."""
    root, small = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    day = dt.date(2026, 2, 1)
    for name in ("catalog_rows", "picks", "commands"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{small}/{name}.parquet")
    matches = spark.read.parquet(f"{root}/matches.parquet").orderBy("started_at").limit(25)
    at = F.to_timestamp_ntz(F.lit("2026-02-01 12:00:00")) + F.make_dt_interval((F.col("match_id") % 2).cast("int"))
    matches = matches.withColumn("started_at", at)
    matches.write.parquet(f"{small}/matches.parquet")
    late = at + F.make_dt_interval((F.col("hit_id") % 3).cast("int"))
    hits = spark.read.parquet(f"{root}/hits.parquet").join(matches.select("match_id"), "match_id", "left_semi")
    hits.withColumn("received_at", late).write.parquet(f"{small}/hits.parquet")

    whole, daily = str(tmp_path / "whole"), str(tmp_path / "daily")
    want = _rows(jobs.late_hit_corrections(spark, small, whole))
    assert want
    store = TableStore(spark, daily)
    for n in (0, 1, 1, 2, 3, 2):
        jobs.refresh_outcomes(spark, small, daily, day + dt.timedelta(n), day + dt.timedelta(n))
    assert _rows(store.read_keyed("corrections").select(*jobs.CORRECTION_COLUMNS)) == want
    for name in ("outcomes", "known_damage"):
        other = TableStore(spark, whole).read_keyed(name)
        assert _rows(store.read_keyed(name).select(other.columns)) == _rows(other)
