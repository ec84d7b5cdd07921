"""Reference SQL (DuckDB dialect) for roster, command and raw-log jobs, used to test them.

Queries run over the raw tables registered as views under their own names and
restate the rules independently: one row per key for repeated deliveries,
name resolution by brute-force LIKE against every entity, roster validation,
slot numbering, command cleaning, and each cheat applied alone.
"""

from .catalog_sql import CATALOG_CTE

_FOLD_UPPER = "translate({c}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_FOLD_LOWER = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ROSTER_CTE = CATALOG_CTE + f"""
, dpicks AS (SELECT DISTINCT ON (pick_id) * FROM picks ORDER BY pick_id)
, resolved AS (
  SELECT p.entity_name, arg_min(e.id, e.name) AS entity_id
  FROM (SELECT DISTINCT entity_name FROM dpicks) p LEFT JOIN entities e
    ON {_FOLD_LOWER.format(c='e.name')} LIKE '%' || {_FOLD_LOWER.format(c='p.entity_name')} || '%'
  GROUP BY p.entity_name
)
, counts AS (
  SELECT match_id, count(*) FILTER (WHERE player_name = 'Player 1') AS p1, count(*) FILTER (WHERE player_name = 'Player 2') AS p2
  FROM dpicks GROUP BY match_id
)
, validation AS (
  SELECT m.match_id, coalesce(c.p1, 0) AS p1_picks, coalesce(c.p2, 0) AS p2_picks,
    coalesce(c.p1, 0) BETWEEN 1 AND 3 AND coalesce(c.p2, 0) BETWEEN 1 AND 3 AS valid
  FROM matches m LEFT JOIN counts c USING (match_id)
)
, pr AS (SELECT d.*, r.entity_id FROM dpicks d LEFT JOIN resolved r USING (entity_name))
, playable AS (
  SELECT match_id FROM validation WHERE valid
    AND match_id NOT IN (SELECT match_id FROM pr WHERE entity_id IS NULL)
)
, slots AS (
  SELECT match_id, player_name,
    row_number() OVER (PARTITION BY match_id, player_name ORDER BY pick_order, pick_id) AS team_order, entity_id
  FROM pr WHERE match_id IN (SELECT match_id FROM playable)
)
, rosters AS (
  SELECT row_number() OVER (ORDER BY match_id, player_name, team_order) AS team_slot_id,
    match_id, player_name, team_order, entity_id
  FROM slots
)
, members AS (
  SELECT match_id, entity_id,
    min(team_order) FILTER (WHERE player_name = 'Player 1') AS p1_order,
    min(team_order) FILTER (WHERE player_name = 'Player 2') AS p2_order
  FROM rosters GROUP BY match_id, entity_id
)
, dcmds AS (SELECT DISTINCT ON (command_id) * FROM commands ORDER BY command_id)
, cleaned_cmds AS (
  SELECT command_id, match_id, player_name,
    {_FOLD_UPPER.format(c="regexp_replace(code, '^\\s+|\\s+$', '', 'g')")} AS code, entered_at
  FROM dcmds
)
, normalized AS (
  SELECT command_id, match_id, player_name, code,
    CASE
      WHEN code IS NULL OR code NOT IN ('UPUPDOWNDOWN', 'GODMODE', 'STEAL', 'LEGENDARY', 'NERF') THEN 'unknown'
      WHEN row_number() OVER (PARTITION BY match_id, player_name, code ORDER BY command_id) > 1 THEN 'repeated'
      ELSE 'ok'
    END AS status
  FROM cleaned_cmds
)
, issued AS (
  SELECT match_id, code,
    bool_or(player_name = 'Player 1') AS by_p1, bool_or(player_name = 'Player 2') AS by_p2
  FROM normalized WHERE status = 'ok' AND match_id IN (SELECT match_id FROM playable)
  GROUP BY match_id, code
)
, state0 AS (
  SELECT m.match_id, e.*, m.p1_order, m.p2_order FROM members m JOIN entities e ON e.id = m.entity_id
)
"""

ROSTER_VALIDATION_SQL = ROSTER_CTE + "SELECT * FROM validation"

ROSTER_BUILD_SQL = ROSTER_CTE + "SELECT * FROM rosters"

ROSTER_MEMBERS_SQL = ROSTER_CTE + "SELECT DISTINCT match_id, player_name, entity_id FROM rosters"

NEXT_SLOT_SQL = ROSTER_CTE + """
SELECT m.match_id, p.player_name, coalesce(max(r.team_order), 0) + 1 AS next_order
FROM matches m CROSS JOIN (VALUES ('Player 1'), ('Player 2')) p(player_name)
LEFT JOIN rosters r ON r.match_id = m.match_id AND r.player_name = p.player_name
GROUP BY m.match_id, p.player_name
"""

STRONGEST_MEMBER_SQL = ROSTER_CTE + """
SELECT match_id, player_name, team_order, entity_id, total_stats FROM (
  SELECT r.match_id, r.player_name, r.team_order, r.entity_id,
    e.hp + e.attack + e.defense + e.sp_atk + e.sp_def + e.speed AS total_stats,
    row_number() OVER (PARTITION BY r.match_id, r.player_name
                       ORDER BY e.hp + e.attack + e.defense + e.sp_atk + e.sp_def + e.speed DESC, r.team_order) AS rn
  FROM rosters r JOIN entities e ON e.id = r.entity_id
) WHERE rn = 1
"""

SHARED_ENTITY_MATCHES_SQL = ROSTER_CTE + """
SELECT match_id, entity_id, p1_order, p2_order FROM members WHERE p1_order IS NOT NULL AND p2_order IS NOT NULL
"""

COMMAND_NORMALIZE_SQL = ROSTER_CTE + "SELECT * FROM normalized"

COMMAND_USAGE_SQL = ROSTER_CTE + """
SELECT status, code, count(DISTINCT command_id) AS n, count(DISTINCT match_id) AS matches,
  count(DISTINCT (match_id, player_name)) AS sides
FROM normalized GROUP BY status, code
"""


def _times(code: str, own_side: bool) -> str:
    """How many players applied ``code`` to a roster holding the entity."""
    mine = ("p1_order", "p2_order") if own_side else ("p2_order", "p1_order")
    return (
        f"(CASE WHEN coalesce(i.by_p1, false) AND s.{mine[0]} IS NOT NULL THEN 1 ELSE 0 END"
        f" + CASE WHEN coalesce(i.by_p2, false) AND s.{mine[1]} IS NOT NULL THEN 1 ELSE 0 END)"
    )


def _with_issued(code: str) -> str:
    return f"FROM state0 s LEFT JOIN issued i ON i.match_id = s.match_id AND i.code = '{code}'"


DOUBLE_HP_SQL = ROSTER_CTE + f"""
SELECT s.match_id, s.id, s.hp * (2 ** {_times('UPUPDOWNDOWN', True)})::BIGINT AS hp,
  s.hp * (2 ** {_times('UPUPDOWNDOWN', True)})::BIGINT AS current_hp
{_with_issued('UPUPDOWNDOWN')}
"""

MAX_DEFENSES_SQL = ROSTER_CTE + f"""
SELECT s.match_id, s.id,
  CASE WHEN {_times('GODMODE', True)} > 0 THEN 999 ELSE s.defense END AS defense,
  CASE WHEN {_times('GODMODE', True)} > 0 THEN 999 ELSE s.sp_def END AS sp_def
{_with_issued('GODMODE')}
"""

_DIV = f"(2 ** {_times('NERF', False)})::BIGINT"

HALVE_STATS_SQL = ROSTER_CTE + f"""
SELECT s.match_id, s.id,
  {', '.join(f's.{c} // {_DIV} AS {c}' for c in ['hp', 'attack', 'defense', 'sp_atk', 'sp_def', 'speed'])},
  least(s.hp, s.hp // {_DIV}) AS current_hp
{_with_issued('NERF')}
"""

INJECT_ENTITY_SQL = ROSTER_CTE + """
SELECT n.match_id, n.player_name, max(r.team_order) + 1 AS team_order, 'OmegaPhoenix_' || n.player_name AS name,
  'Fire' AS type1, 'Dragon' AS type2, 500 AS hp, 300 AS attack, 300 AS defense, 300 AS sp_atk, 300 AS sp_def,
  250 AS speed, 99 AS generation, 1 AS legendary, 500 AS current_hp, 'cheat_legendary' AS source_tag
FROM (SELECT DISTINCT match_id, player_name FROM normalized WHERE status = 'ok' AND code = 'LEGENDARY') n
JOIN rosters r ON r.match_id = n.match_id AND r.player_name = n.player_name
GROUP BY n.match_id, n.player_name
"""

ENTITY_PICK_RATES_SQL = ROSTER_CTE + """
SELECT r.entity_id, e.name, count(DISTINCT r.match_id) AS matches,
  count(DISTINCT (r.match_id, r.player_name)) AS sides,
  count(DISTINCT r.match_id) / (SELECT count(DISTINCT match_id) FROM rosters) AS pick_share
FROM rosters r LEFT JOIN entities e ON e.id = r.entity_id
GROUP BY r.entity_id, e.name
"""

UNRESOLVED_PICKS_SQL = ROSTER_CTE + """
SELECT p.pick_id, p.match_id, p.player_name, p.entity_name, e.name AS resolved_name,
  CASE WHEN p.entity_id IS NULL THEN 'unresolved' ELSE 'other_name' END AS status
FROM pr p LEFT JOIN entities e ON e.id = p.entity_id
WHERE e.name IS NULL OR e.name <> p.entity_name
"""

_REQUIRED = ["name", "type_1", "hp", "attack", "defense", "sp_atk", "sp_def", "speed", "generation", "legendary"]

CONSTRAINT_VIOLATIONS_SQL = ROSTER_CTE + """
, cleaned_lines AS (SELECT * FROM cleaned WHERE release = '2026.2')
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT 'not_null:{c}' AS rule, NULL::VARCHAR AS key, count(*) FILTER (WHERE {c} IS NULL) AS n "
    f"FROM cleaned_lines" for c in _REQUIRED
) + """
UNION ALL
SELECT 'unique:name', name, count(*) FROM cleaned_lines WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'foreign_key:picks.entity_name', d.entity_name, count(DISTINCT d.pick_id)
FROM dpicks d JOIN resolved r USING (entity_name) WHERE r.entity_id IS NULL GROUP BY d.entity_name
) WHERE n > 0
"""
LATE_HIT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (hit_id) * FROM hits ORDER BY hit_id)
SELECT CAST(logged_at AS DATE) AS day, count(*) AS hits,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(logged_at) > 300000000) AS late,
  count(*) FILTER (WHERE received_at < logged_at) AS early,
  floor(max(epoch_us(received_at) - epoch_us(logged_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, sum(c) AS rows, count(*) AS distinct_keys, count(*) FILTER (WHERE c > 1) AS repeated_keys, "
    f"sum(c) - count(*) AS extra_rows FROM (SELECT {k}, count(*) AS c FROM {t} GROUP BY {k})"
    for t, k in [("catalog_rows", "row_no"), ("matches", "match_id"), ("picks", "pick_id"), ("commands", "command_id"), ("hits", "hit_id")]
)

UNPLAYABLE_MATCHES_SQL = ROSTER_CTE + """
SELECT match_id, CASE WHEN NOT valid THEN 'bad_size' ELSE 'unresolved_name' END AS reason
FROM validation WHERE match_id NOT IN (SELECT match_id FROM playable)
"""
