import pytest

from arenalake.plans import catalog_jobs as cj
from arenalake.plans import match_jobs as mj
from arenalake.plans import match_report_jobs as mr
from arenalake.plans import match_sql as sql

from .oracle import assert_same

CASES = [
    (mj.roster_validation, sql.ROSTER_VALIDATION_SQL),
    (mj.roster_build, sql.ROSTER_BUILD_SQL),
    (mj.roster_members, sql.ROSTER_MEMBERS_SQL),
    (mj.next_slot, sql.NEXT_SLOT_SQL),
    (mj.strongest_member, sql.STRONGEST_MEMBER_SQL),
    (mj.shared_entity_matches, sql.SHARED_ENTITY_MATCHES_SQL),
    (mj.command_normalize, sql.COMMAND_NORMALIZE_SQL),
    (mr.command_usage, sql.COMMAND_USAGE_SQL),
    (mj.double_hp, sql.DOUBLE_HP_SQL),
    (mj.max_defenses, sql.MAX_DEFENSES_SQL),
    (mj.halve_stats, sql.HALVE_STATS_SQL),
    (mj.inject_entity, sql.INJECT_ENTITY_SQL),
    (mr.entity_pick_rates, sql.ENTITY_PICK_RATES_SQL),
    (cj.unresolved_picks, sql.UNRESOLVED_PICKS_SQL),
    (cj.constraint_violations, sql.CONSTRAINT_VIOLATIONS_SQL),
    (mr.late_hit_report, sql.LATE_HIT_REPORT_SQL),
    (mr.duplicate_deliveries, sql.DUPLICATE_DELIVERIES_SQL),
    (mj.unplayable_matches, sql.UNPLAYABLE_MATCHES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_match_jobs_match_reference_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_match_jobs_on_odd_rows(spark, odd, job, query):
    assert_same(job(spark, odd), odd, query)
