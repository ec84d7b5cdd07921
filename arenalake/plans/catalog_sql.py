"""Reference SQL (DuckDB dialect) for the catalog jobs, used to test them.

Each constant is one query over the raw tables registered as views under
their own names. The entity rules are restated here independently of the
DataFrame code: trimming, missing-value spellings, type names, dedup by name
and ids in file order.
"""

from ..functions.constants import EFFECT_OVERRIDES, MISSING_TOKENS, TYPES


def _clean(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"CASE WHEN {trimmed} IN ({tokens}) THEN NULL ELSE {trimmed} END"


def _canon(col: str) -> str:
    arms = " ".join(f"WHEN '{t.lower()}' THEN '{t}'" for t in TYPES)
    return f"CASE lower({col}) {arms} END"


_NUMERIC = ["hp", "attack", "defense", "sp_atk", "sp_def", "speed", "generation"]
_REQUIRED = ["name", "type_1", *_NUMERIC, "legendary"]

# Lines of every release, cleaned and classified; then entities and rejects per release.
CATALOG_CTE = f"""
WITH cleaned AS (
  SELECT row_no, release, {', '.join(f'{_clean(c)} AS {c}' for c in ['name', 'type_1', 'type_2', *_NUMERIC, 'legendary'])}
  FROM catalog_rows
), parsed AS (
  SELECT row_no, release, name,
    {_canon('type_1')} AS type1, {_canon('type_2')} AS type2,
    {', '.join(f'try_cast({c} AS BIGINT) AS {c}' for c in _NUMERIC)},
    CASE WHEN lower(legendary) IN ('true', '1') THEN 1 WHEN lower(legendary) IN ('false', '0') THEN 0 END::BIGINT AS legendary,
    CASE
      WHEN {' OR '.join(f'{c} IS NULL' for c in _REQUIRED)} THEN 'missing_field'
      WHEN {' OR '.join(f"NOT regexp_full_match({c}, '[+-]?[0-9]+') OR try_cast({c} AS BIGINT) IS NULL" for c in _NUMERIC)}
        OR lower(legendary) NOT IN ('true', '1', 'false', '0') THEN 'bad_value'
      WHEN {_canon('type_1')} IS NULL OR (type_2 IS NOT NULL AND {_canon('type_2')} IS NULL) THEN 'unknown_type'
    END AS reason
  FROM cleaned
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY release, name ORDER BY row_no) AS name_rank
  FROM parsed WHERE reason IS NULL
), all_entities AS (
  SELECT release, row_number() OVER (PARTITION BY release ORDER BY row_no) AS id, name, type1, type2,
    hp, attack, defense, sp_atk, sp_def, speed, generation, legendary, hp AS current_hp, 'dataset' AS source_tag
  FROM ranked WHERE name_rank = 1
), all_rejects AS (
  SELECT row_no, release, reason FROM parsed WHERE reason IS NOT NULL
  UNION ALL
  SELECT row_no, release, 'duplicate_name' FROM ranked WHERE name_rank > 1
), entities AS (
  SELECT * EXCLUDE (release) FROM all_entities WHERE release = '2026.2'
), baseline AS (
  SELECT * EXCLUDE (release, current_hp) FROM all_entities WHERE release = '2026.1'
)
"""

CATALOG_INGEST_SQL = CATALOG_CTE + "SELECT * FROM entities"

CATALOG_REJECTS_SQL = CATALOG_CTE + "SELECT * FROM all_rejects WHERE release = '2026.2'"

BASELINE_SNAPSHOT_SQL = CATALOG_CTE + "SELECT * EXCLUDE (current_hp) FROM entities"

ENTITY_TOTALS_SQL = CATALOG_CTE + "SELECT id, name, hp + attack + defense + sp_atk + sp_def + speed AS total_stats FROM entities"

_CATALOG_COLS = "id, name, type1, type2, hp, attack, defense, sp_atk, sp_def, speed, generation, legendary"

SEARCH_ENTITIES_SQL = CATALOG_CTE + f"""
SELECT {_CATALOG_COLS} FROM entities
WHERE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ri%'
ORDER BY name
"""

LIST_ENTITIES_SQL = CATALOG_CTE + f"SELECT {_CATALOG_COLS} FROM entities ORDER BY name LIMIT 20"

LOOKUP_ENTITIES_SQL = CATALOG_CTE + f"""
SELECT {_CATALOG_COLS}, current_hp FROM entities WHERE id % 7 = 0 AND id BETWEEN 7 AND 10000000
"""

RESOLVE_NAMES_EXACT_SQL = CATALOG_CTE + """
SELECT p.entity_name, e.id AS entity_id
FROM (SELECT DISTINCT entity_name FROM picks) p LEFT JOIN entities e ON e.name = p.entity_name
"""

# Every distinct pick text against every entity: fine for a test-sized catalog.
RESOLVE_NAMES_SQL = CATALOG_CTE + """
, pats AS (SELECT DISTINCT entity_name FROM picks)
SELECT p.entity_name, arg_min(e.id, e.name) AS entity_id
FROM pats p LEFT JOIN entities e
  ON translate(e.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     LIKE '%' || translate(p.entity_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
GROUP BY p.entity_name
"""

TOP_TYPE_COMBOS_SQL = CATALOG_CTE + """
SELECT type1, coalesce(type2, 'None') AS type2,
  floor((200 * sum(hp + attack + defense + sp_atk + sp_def + speed) + count(*)) / (2 * count(*))) / 100 AS avg_total_stats,
  count(*) AS entity_count
FROM entities WHERE source_tag = 'dataset'
GROUP BY ALL HAVING count(*) >= 2
ORDER BY avg_total_stats DESC, entity_count DESC, type1, type2
LIMIT 10
"""


def _mean(expr: str, cond: str = "TRUE") -> str:
    s = f"sum(CASE WHEN {cond} THEN {expr} END)"
    n = f"count(CASE WHEN {cond} THEN 1 END)"
    return f"CASE WHEN {n} > 0 THEN floor((200 * {s} + {n}) / (2 * {n})) / 100 END"


_TOTAL = "hp + attack + defense + sp_atk + sp_def + speed"

GENERATION_PROFILE_SQL = CATALOG_CTE + f"""
SELECT generation, {_mean(_TOTAL)} AS avg_total_stats, count(*) AS entity_count,
  {_mean(_TOTAL, 'legendary = 1')} AS avg_legendary_total,
  {_mean(_TOTAL, 'legendary = 0')} AS avg_nonlegendary_total
FROM entities WHERE source_tag = 'dataset' GROUP BY generation ORDER BY generation
"""

GENERATION_PROFILE_BY_RELEASE_SQL = CATALOG_CTE + f"""
SELECT release, generation, {_mean(_TOTAL)} AS avg_total_stats, count(*) AS entity_count,
  {_mean(_TOTAL, 'legendary = 1')} AS avg_legendary_total,
  {_mean(_TOTAL, 'legendary = 0')} AS avg_nonlegendary_total
FROM all_entities WHERE source_tag = 'dataset' GROUP BY release, generation
"""

TOP_ENTITIES_SQL = CATALOG_CTE + """
SELECT id, name, type1, type2, hp, attack, defense, sp_atk, sp_def, speed, {total} AS total_stats
FROM entities WHERE source_tag = 'dataset'
ORDER BY total_stats DESC, speed DESC, id LIMIT 3
""".format(total=_TOTAL)

AUDIT_MISSING_SQL = CATALOG_CTE + """
SELECT b.name, 'Missing from current table' AS anomaly_reason
FROM baseline b WHERE NOT EXISTS (SELECT 1 FROM entities p WHERE p.name = b.name)
ORDER BY b.name
"""

def _values(rows) -> str:
    return ", ".join("(" + ", ".join(f"'{v}'" if isinstance(v, str) else repr(v) for v in row) + ")" for row in rows)


_TYPES_VALUES = _values([(t,) for t in TYPES])


def _overrides_values() -> str:
    return _values(EFFECT_OVERRIDES)


EFFECT_MULTIPLIER_SQL = CATALOG_CTE + f"""
, attackers(t) AS (VALUES {_TYPES_VALUES})
, overrides(a, d, m) AS (VALUES {_overrides_values()})
, combos AS (SELECT DISTINCT type1, type2 FROM entities)
SELECT a.t AS attacker_type, c.type1 AS defender_type1, c.type2 AS defender_type2,
  (coalesce(o1.m, 1.0) * CASE WHEN c.type2 IS NULL THEN 1.0 ELSE coalesce(o2.m, 1.0) END)::DOUBLE AS multiplier
FROM attackers a CROSS JOIN combos c
LEFT JOIN overrides o1 ON o1.a = a.t AND o1.d = c.type1
LEFT JOIN overrides o2 ON o2.a = a.t AND o2.d = c.type2
"""
