"""Catalog files with quoted names, in several files of different sizes. All rows are made up for the test."""

from arenalake.operators.match_reports import late_hit_report
from arenalake.sources.catalog_file import read_catalog_csv

HEADER = "Name,Type 1,Type 2,HP,Attack,Defense,Sp. Atk,Sp. Def,Speed,Generation,Legendary\n"


def test_quotes_and_file_order(spark, tmp_path):
    line = '"{}",Fire,,1,2,3,4,5,6,1,False\n'
    names = [['The ""Big"" One, Jr', "two\nlines"], [f"row {i}" for i in range(300)], ["last"]]
    for i, part in enumerate(names):
        (tmp_path / f"f{i}.csv").write_text(HEADER + "".join(line.format(n) for n in part))
    rows = read_catalog_csv(spark, str(tmp_path), "x").orderBy("row_no").collect()
    assert [r["name"] for r in rows] == [n.replace('""', '"') for part in names for n in part]
    assert {r["speed"] for r in rows} == {"6"}


def test_late_hits_across_a_clock_change(spark):
    hits = spark.sql(
        "SELECT 1L AS hit_id, TIMESTAMP_NTZ'2026-03-08 01:58:00' AS logged_at, TIMESTAMP_NTZ'2026-03-08 03:01:00' AS received_at"
        " UNION ALL SELECT 2L, TIMESTAMP_NTZ'2026-03-08 02:30:00', TIMESTAMP_NTZ'2026-03-08 02:29:59.5'"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = late_hit_report(hits).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["hits"], row["late"], row["early"], row["max_delay_seconds"]) == (2, 1, 1, 3780)
