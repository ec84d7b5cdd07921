"""Reference SQL (DuckDB dialect) for the battle jobs, used to test them.

These queries take the post-command per-match state as given: they run over
views ``state`` (one row per match and entity), ``final_rosters`` (slots after
the commands) and ``hits`` (raw, with repeated deliveries), and restate the
damage formula, replay, knockout and outcome rules.
"""

from ..functions.constants import EFFECT_OVERRIDES

_EFFECTS = "(VALUES " + ", ".join(f"('{a}', '{d}', {m})" for a, d, m in EFFECT_OVERRIDES) + ") AS e(a, d, m)"

BATTLE_CTE = f"""
WITH playable AS (SELECT DISTINCT match_id FROM final_rosters)
, dh AS (SELECT DISTINCT ON (hit_id) * FROM hits WHERE match_id IN (SELECT match_id FROM playable) ORDER BY hit_id)
, th AS (
  SELECT h.*, s.id AS target_id, s.current_hp AS start_hp
  FROM dh h JOIN state s ON s.match_id = h.match_id AND s.name = h.target_name
  WHERE h.damage IS NOT NULL
)
, taken AS (SELECT match_id, target_id, sum(damage) AS total FROM th GROUP BY ALL)
, damaged AS (
  SELECT s.match_id, s.id, s.name, greatest(0, s.current_hp - coalesce(t.total, 0)) AS current_hp
  FROM state s LEFT JOIN taken t ON t.match_id = s.match_id AND t.target_id = s.id
)
, cum AS (
  SELECT *, sum(damage) OVER (PARTITION BY match_id, target_id ORDER BY hit_id ROWS UNBOUNDED PRECEDING) AS so_far FROM th
)
, replayed AS (
  SELECT match_id, hit_id, turn_no, actor_name AS actor, target_name AS target,
    actor_player || ' attacks ' || target_player AS action, damage,
    greatest(0, start_hp - so_far) AS target_hp_after, target_player
  FROM cum WHERE start_hp - (so_far - damage) > 0
)
, effects AS (SELECT a, d, m FROM {_EFFECTS})
, matchups AS (
  SELECT h.*, a.attack AS a_attack, a.speed AS a_speed, t.defense AS t_defense,
    coalesce(e1.m, 1.0) * coalesce(e2.m, 1.0) AS multiplier
  FROM dh h
  JOIN state a ON a.match_id = h.match_id AND a.name = h.actor_name
  JOIN state t ON t.match_id = h.match_id AND t.name = h.target_name
  LEFT JOIN effects e1 ON e1.a = a.type1 AND e1.d = t.type1
  LEFT JOIN effects e2 ON e2.a = a.type1 AND e2.d = t.type2
)
"""

APPLY_DAMAGE_SQL = BATTLE_CTE + "SELECT * FROM damaged"

REPLAY_HITS_SQL = BATTLE_CTE + "SELECT * EXCLUDE (target_player) FROM replayed"

KNOCKOUT_EVENTS_SQL = BATTLE_CTE + """
SELECT match_id, hit_id, turn_no, target AS actor, NULL AS target, target_player || ' member fainted' AS action,
  0 AS damage, NULL AS target_hp_after, 'Fainted' AS note
FROM replayed WHERE target_hp_after = 0
"""

SCORE_MATCHUPS_SQL = BATTLE_CTE + """
SELECT hit_id, match_id, multiplier,
  greatest(1, floor(greatest(1.0, a_attack - t_defense / 2.0) * multiplier * roll))::BIGINT AS expected_damage
FROM matchups WHERE roll IS NOT NULL
"""

LABEL_EFFECT_SQL = BATTLE_CTE + """
SELECT hit_id, match_id, CASE WHEN multiplier = 0 THEN 'No effect' WHEN multiplier > 1 THEN 'Super effective'
  WHEN multiplier < 1 THEN 'Not very effective' ELSE 'Normal effectiveness' END AS note
FROM matchups
"""

MATCH_OUTCOMES_SQL = BATTLE_CTE + """
, alive AS (
  SELECT r.match_id,
    coalesce(bool_or(d.current_hp > 0) FILTER (WHERE r.player_name = 'Player 1'), false) AS p1,
    coalesce(bool_or(d.current_hp > 0) FILTER (WHERE r.player_name = 'Player 2'), false) AS p2
  FROM final_rosters r LEFT JOIN damaged d ON d.match_id = r.match_id AND d.id = r.entity_id
  GROUP BY r.match_id
)
SELECT match_id, CASE WHEN NOT p1 THEN 'Player 2' WHEN NOT p2 THEN 'Player 1' END AS winner FROM alive
"""

ACTIVE_MEMBER_SQL = BATTLE_CTE + """
SELECT match_id, player_name, team_order, id, name, current_hp FROM (
  SELECT r.match_id, r.player_name, r.team_order, d.id, d.name, d.current_hp,
    row_number() OVER (PARTITION BY r.match_id, r.player_name ORDER BY r.team_order) AS rn
  FROM final_rosters r JOIN damaged d ON d.match_id = r.match_id AND d.id = r.entity_id
  WHERE d.current_hp > 0
) WHERE rn = 1
"""

FIRST_MOVER_SPEEDS_SQL = BATTLE_CTE + """
SELECT match_id, turn_no,
  arg_min(a_speed, hit_id) FILTER (WHERE actor_player = 'Player 1') AS p1_speed,
  arg_min(a_speed, hit_id) FILTER (WHERE actor_player = 'Player 2') AS p2_speed
FROM (SELECT DISTINCT ON (h.hit_id) h.*, a.speed AS a_speed FROM dh h
      JOIN state a ON a.match_id = h.match_id AND a.name = h.actor_name)
GROUP BY match_id, turn_no
HAVING count(*) FILTER (WHERE actor_player = 'Player 1') > 0 AND count(*) FILTER (WHERE actor_player = 'Player 2') > 0
"""


# The queries below also read ``rosters`` (slots as built from the picks),
# ``commands_ok`` (normalized commands with status ok), ``baseline`` (catalog
# snapshot) and ``matches``.

REPORT_CTE = BATTLE_CTE + """
, alive AS (
  SELECT r.match_id,
    coalesce(bool_or(d.current_hp > 0) FILTER (WHERE r.player_name = 'Player 1'), false) AS p1,
    coalesce(bool_or(d.current_hp > 0) FILTER (WHERE r.player_name = 'Player 2'), false) AS p2
  FROM final_rosters r LEFT JOIN damaged d ON d.match_id = r.match_id AND d.id = r.entity_id
  GROUP BY r.match_id
)
, outcomes AS (SELECT match_id, CASE WHEN NOT p1 THEN 'Player 2' WHEN NOT p2 THEN 'Player 1' END AS winner FROM alive)
, decided AS (SELECT * FROM outcomes WHERE winner IS NOT NULL)
, kos AS (SELECT match_id, target AS name FROM replayed WHERE target_hp_after = 0)
"""

TYPE_PAIR_DAMAGE_SQL = REPORT_CTE + """
SELECT a.type1 AS attacker_type, t.type1 AS defender_type, count(*) AS hits, sum(r.damage) AS total_damage,
  sum(r.damage) / count(*) AS avg_damage
FROM replayed r JOIN state a ON a.match_id = r.match_id AND a.name = r.actor
JOIN state t ON t.match_id = r.match_id AND t.name = r.target
GROUP BY ALL
"""

ENTITY_DAMAGE_TAKEN_SQL = REPORT_CTE + """
SELECT t.id AS entity_id, min(t.name) AS name, count(DISTINCT r.match_id) AS matches, count(*) AS hits,
  sum(r.damage) AS damage_taken
FROM replayed r JOIN state t ON t.match_id = r.match_id AND t.name = r.target
GROUP BY t.id
"""

ENTITY_WIN_RATES_SQL = REPORT_CTE + """
SELECT entity_id, count(*) AS sides, count(*) FILTER (WHERE player_name = winner) AS wins,
  count(*) FILTER (WHERE player_name = winner) / count(*) AS win_rate
FROM (SELECT DISTINCT r.match_id, r.player_name, r.entity_id, d.winner FROM rosters r JOIN decided d USING (match_id))
GROUP BY entity_id
"""

ENTITY_SURVIVAL_SQL = REPORT_CTE + """
, fielded AS (SELECT DISTINCT r.match_id, r.entity_id FROM rosters r JOIN decided d USING (match_id))
, ko AS (SELECT DISTINCT k.match_id, s.id AS entity_id FROM kos k JOIN state s ON s.match_id = k.match_id AND s.name = k.name)
SELECT f.entity_id, count(*) AS fielded, count(ko.entity_id) AS knocked_out, 1 - count(ko.entity_id) / count(*) AS survival_rate
FROM fielded f LEFT JOIN ko ON ko.match_id = f.match_id AND ko.entity_id = f.entity_id
GROUP BY f.entity_id
"""

CHEAT_WIN_RATES_SQL = REPORT_CTE + """
SELECT code, count(*) AS sides, count(*) FILTER (WHERE player_name = winner) AS wins,
  count(*) FILTER (WHERE player_name = winner) / count(*) AS win_rate
FROM (SELECT DISTINCT c.code, c.match_id, c.player_name, d.winner FROM commands_ok c JOIN decided d USING (match_id))
GROUP BY code
"""

STRENGTH_VS_OUTCOME_SQL = REPORT_CTE + """
, members AS (SELECT DISTINCT match_id, player_name, entity_id FROM final_rosters)
, strength AS (
  SELECT m.match_id,
    sum(CASE WHEN m.player_name = 'Player 1' THEN s.hp + s.attack + s.defense + s.sp_atk + s.sp_def + s.speed ELSE 0 END) AS s1,
    sum(CASE WHEN m.player_name = 'Player 2' THEN s.hp + s.attack + s.defense + s.sp_atk + s.sp_def + s.speed ELSE 0 END) AS s2
  FROM members m JOIN state s ON s.match_id = m.match_id AND s.id = m.entity_id GROUP BY m.match_id
)
, classed AS (
  SELECT d.winner, CASE WHEN s1 > s2 THEN 'Player 1' WHEN s2 > s1 THEN 'Player 2' ELSE 'equal' END AS stronger
  FROM decided d JOIN strength USING (match_id)
)
SELECT stronger, count(*) AS matches,
  CASE WHEN stronger <> 'equal' THEN count(*) FILTER (WHERE stronger = winner) END AS stronger_wins
FROM classed GROUP BY stronger
"""

DAMAGE_CHECK_SQL = """
SELECT hit_id, match_id, damage, expected_damage, damage - expected_damage AS diff FROM (
""" + SCORE_MATCHUPS_SQL.replace(
    "SELECT hit_id, match_id, multiplier,", "SELECT hit_id, match_id, damage, multiplier,"
) + ") WHERE damage IS NOT NULL AND damage <> expected_damage"

ROSTER_DETAIL_SQL = """
SELECT r.match_id, r.player_name, r.team_order, s.id, s.name, s.type1, s.type2, s.hp, s.current_hp, s.attack, s.defense,
  s.sp_atk, s.sp_def, s.speed
FROM final_rosters r JOIN state s ON s.match_id = r.match_id AND s.id = r.entity_id
ORDER BY r.match_id, r.player_name, r.team_order
"""

ORIGINAL_ROWS_SQL = "SELECT * FROM state WHERE source_tag = 'dataset'"

RESET_COUNTERS_SQL = "SELECT match_id, id, hp, hp AS current_hp FROM state"

CLEAR_ABANDONED_MATCHES_SQL = """
SELECT * FROM rosters WHERE match_id NOT IN (SELECT match_id FROM matches WHERE status = 'abandoned')
"""
