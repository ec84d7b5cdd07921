import datetime as dt
import tempfile

from pyspark.sql import functions as F

from arenalake.plans import inputs
from arenalake.plans.summary_jobs import daily_match_upsert_job, match_summary_job
from arenalake.sources.store import TableStore


def test_daily_runs_in_any_order_with_reruns_equal_one_full_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    days = [r[0] for r in inputs.matches(spark, root).select(F.to_date("started_at").alias("d")).distinct()
            .orderBy("d").limit(3).collect()]
    daily_out, full_out = tempfile.mkdtemp(prefix="daily-"), tempfile.mkdtemp(prefix="full-")
    for day in [days[1], days[0], days[2], days[1]]:
        daily_match_upsert_job(spark, root, daily_out, day)
    match_summary_job(spark, root, full_out)

    chosen = inputs.matches(spark, root).filter(F.to_date("started_at").isin(days)).select("match_id")
    daily, full = TableStore(spark, daily_out), TableStore(spark, full_out)
    for name in ["rosters", "state", "audit_log", "event_log", "audit_report", "outcomes", "match_summary"]:
        got = daily.read_keyed(name).drop("day")
        want = full.read(name).join(chosen, "match_id", "left_semi").select(*got.columns)
        assert got.count() == want.count(), name
        assert got.exceptAll(want).count() == 0, name


def test_daily_rerun_replaces_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="daily-")
    day = dt.date(2026, 2, 1)
    first = daily_match_upsert_job(spark, root, out, day).count()
    again = daily_match_upsert_job(spark, root, out, day).count()
    assert first == again
    assert TableStore(spark, out).read_keyed("match_summary").count() == first
