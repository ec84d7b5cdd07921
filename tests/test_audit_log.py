"""The audit log as a stored table."""

import os
import tempfile

from pyspark.sql import functions as F

from arenalake.plans import match_jobs


def test_a_second_run_adds_no_rows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    first = match_jobs.command_audit_log(spark, root, str(tmp_path)).collect()
    assert first and match_jobs.command_audit_log(spark, root, str(tmp_path)).collect() == first


def test_late_and_withdrawn_commands(spark, data_dir, tmp_path):
    """Made-up commands of one match: the second arrives late, then all vanish but those of another match."""
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "log")
    match = match_jobs.roster_build(spark, root).agg(F.min("match_id"), F.max("match_id")).first()
    at = F.to_timestamp_ntz(F.lit("2026-03-01 12:00:00"))

    def run(*codes):
        small = tempfile.mkdtemp(prefix="tables-", dir=tmp_path)
        for name in ("catalog_rows", "picks", "matches", "hits"):
            os.symlink(f"{root}/{name}.parquet", f"{small}/{name}.parquet")
        rows = [(n, match[0], "Player 1", code) for n, code in codes] + [(9, match[1], "Player 2", "LEGENDARY")]
        commands = spark.createDataFrame(rows, "command_id long, match_id long, player_name string, code string")
        commands.withColumn("entered_at", at).write.parquet(f"{small}/commands.parquet")
        found = match_jobs.command_audit_log(spark, small, out).collect()
        return [(r["audit_id"], r["cheat_code"]) for r in found if r["match_id"] == match[0]], len(found)

    assert run((1, "GODMODE"), (3, "NERF")) == ([(1, "GODMODE"), (2, "NERF")], 3)
    assert run((1, "GODMODE"), (2, "STEAL"), (3, "NERF")) == ([(1, "GODMODE"), (2, "STEAL"), (3, "NERF")], 4)
    assert run() == ([], 1)
