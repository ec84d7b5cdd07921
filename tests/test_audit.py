"""Each reason of an audit on made-up entities with answers worked out by hand."""

from arenalake.operators.audit import audit_changes, audit_missing

COLUMNS = "id long, name string, source_tag string, hp long, attack long, defense long, sp_atk long, sp_def long, speed long"
BIG = 2**53 + 3


def test_every_reason(spark):
    before = spark.createDataFrame(
        [(i, name, "dataset", 50, 41, 30, 21, 60, 70) for i, name in enumerate(["same", "doubled", "guarded", "halved", "edited", "gone"])]
        + [(6, "negative", "dataset", 50, -7, 30, 21, 60, 70), (7, "huge", "dataset", 50, BIG, 30, 21, 60, 70)],
        COLUMNS,
    )
    now = spark.createDataFrame(
        [
            (0, "same", "dataset", 50, 41, 30, 21, 60, 70),
            (1, "doubled", "dataset", 100, 41, 30, 21, 60, 70),
            (2, "guarded", "dataset", 50, 41, 999, 21, 999, 70),
            (3, "halved", "dataset", 25, 20, 15, 10, 30, 35),
            (4, "edited", "dataset", 51, 42, 31, 22, 61, 71),
            (6, "negative", "dataset", 50, -4, 30, 21, 60, 70),
            (7, "huge", "dataset", 50, 2**52 + 1, 30, 21, 60, 70),
            (8, "stolen", "cheat_steal", 1, 1, 1, 1, 1, 1),
            (9, "legend", "cheat_legendary", 1, 1, 1, 1, 1, 1),
        ],
        COLUMNS,
    )
    assert {r["name"]: r["anomaly_reason"] for r in audit_changes(now, before).collect()} == {
        "doubled": "UPUPDOWNDOWN cheat (HP doubled)",
        "guarded": "GODMODE cheat",
        "halved": "NERF cheat",
        "edited": "Modified from baseline",
        "negative": "NERF cheat",
        "huge": "NERF cheat",
        "stolen": "STEAL cheat",
        "legend": "LEGENDARY cheat",
    }
    assert [tuple(r) for r in audit_missing(now, before).collect()] == [("gone", "Missing from current table")]
