import datetime

from pyspark.sql import functions as F

from arenalake.operators import commands as cmd
from arenalake.plans.match_context import MatchContext

from .brute_force import run_match

P1, P2 = "Player 1", "Player 2"
ENTITY_COLS = ["id", "name", "type1", "type2", "hp", "attack", "defense", "sp_atk", "sp_def", "speed", "generation",
               "legendary", "current_hp", "source_tag"]


def _check_against_brute_force(ctx: MatchContext):
    entities = {r["id"]: r.asDict() for r in ctx.entities.collect()}
    base_id = max(entities)
    slots, cmds = {}, {}
    for r in ctx.rosters.collect():
        slots.setdefault(r["match_id"], []).append((r["player_name"], r["team_order"], r["entity_id"]))
    for r in ctx.commands.filter(F.col("status") == "ok").collect():
        cmds.setdefault(r["match_id"], []).append(
            ((r["player_name"] == P2), r["command_id"], r["player_name"], r["code"], r["entered_at"]))
    want_state, want_slots, want_audit = set(), set(), set()
    for match_id, match_slots in slots.items():
        ordered = [(p, c, at) for _, _, p, c, at in sorted(cmds.get(match_id, []))]
        state, final_slots, audit = run_match(entities, match_slots, ordered, base_id)
        want_state |= {(match_id, *[row[k] if k != "id" else i for k in ENTITY_COLS]) for i, row in state.items()}
        want_slots |= {(match_id, *s) for s in final_slots}
        want_audit |= {(match_id, n + 1, *a) for n, a in enumerate(audit)}
    got_state = {tuple(r) for r in ctx.state.select("match_id", *ENTITY_COLS).collect()}
    got_slots = {tuple(r) for r in ctx.final_rosters.select("match_id", "player_name", "team_order", "entity_id").collect()}
    got_audit = {tuple(r) for r in ctx.audit.select("match_id", "audit_id", "cheat_code", "player_name", "details",
                                                    "created_at").collect()}
    assert got_state == want_state
    assert got_slots == want_slots
    assert got_audit == want_audit


def test_command_fold_matches_sequential_model(spark, sf001):
    _check_against_brute_force(MatchContext(spark, sf001))


def test_command_fold_on_odd_rows(spark, odd):
    _check_against_brute_force(MatchContext(spark, odd))


def _entities(spark, rows):
    cols = "id long, name string, type1 string, type2 string, hp long, attack long, defense long, sp_atk long, sp_def long, speed long, generation long, legendary long, current_hp long, source_tag string"
    return spark.createDataFrame(rows, cols)


HAND = [
    (1, "Ember", "Fire", None, 41, 60, 45, 50, 50, 65, 1, 0, 41, "dataset"),
    (2, "Cinder", "Fire", None, 80, 90, 70, 100, 80, 100, 1, 0, 80, "dataset"),
    (3, "Moss", "Grass", "Steel", 70, 55, 81, 60, 90, 65, 1, 0, 70, "dataset"),
]


def _fold(spark, sides, codes):
    """Apply ``codes`` ((player, code) in order) to a one-match roster given as {player: [ids]}."""
    rosters = spark.createDataFrame(
        [(i + 1, 9, p, n + 1, e) for i, (p, ids) in enumerate(sides.items()) for n, e in enumerate(ids)],
        "team_slot_id long, match_id long, player_name string, team_order long, entity_id long",
    )
    at = datetime.datetime(2026, 3, 1)
    commands = spark.createDataFrame(
        [(100 + n, 9, p, c, at, "ok") for n, (p, c) in enumerate(codes)],
        "command_id long, match_id long, player_name string, code string, entered_at timestamp_ntz, status string",
    )
    state0 = cmd.initial_state(rosters, _entities(spark, HAND))
    base = spark.createDataFrame([(3,)], "base_id long")
    applied = cmd.apply_commands(state0, rosters, commands, base)
    return {r["name"]: r.asDict() for r in cmd.final_state(applied).collect()}, applied


def test_command_order_changes_results(spark):
    # UPUPDOWNDOWN then NERF keeps an odd hp; NERF then UPUPDOWNDOWN loses one.
    s, _ = _fold(spark, {P1: [2], P2: [1]}, [(P1, "NERF"), (P2, "UPUPDOWNDOWN")])
    assert (s["Ember"]["hp"], s["Ember"]["current_hp"], s["Ember"]["attack"]) == (40, 40, 30)
    s, _ = _fold(spark, {P1: [1], P2: [2]}, [(P1, "UPUPDOWNDOWN"), (P2, "NERF")])
    assert (s["Ember"]["hp"], s["Ember"]["current_hp"]) == (41, 41)


def test_godmode_then_nerf_and_steal_sees_changes(spark):
    s, applied = _fold(spark, {P1: [1, 3], P2: [2]}, [(P1, "GODMODE"), (P2, "NERF"), (P2, "STEAL")])
    assert (s["Ember"]["defense"], s["Ember"]["sp_def"]) == (499, 499)
    stolen = s["Ember_stolen_Player 2"] if "Ember_stolen_Player 2" in s else s["Moss_stolen_Player 2"]
    assert stolen["source_tag"] == "cheat_steal" and stolen["id"] == 4 and stolen["current_hp"] == stolen["hp"]
    audit = cmd.audit_log(applied).orderBy("audit_id").collect()
    assert [a["cheat_code"] for a in audit] == ["GODMODE", "NERF", "STEAL"]
    assert audit[1]["details"] == "Reduced opponent (Player 1) stats by 50%."


def test_inserts_take_next_ids_and_slots(spark):
    s, applied = _fold(spark, {P1: [1], P2: [2]}, [(P1, "LEGENDARY"), (P2, "STEAL")])
    assert s["OmegaPhoenix_Player 1"]["id"] == 4
    assert s["OmegaPhoenix_Player 1_stolen_Player 2"]["id"] == 5
    rosters = cmd.final_rosters(applied, applied.sparkSession.createDataFrame(
        [(1, 9, P1, 1, 1), (2, 9, P2, 1, 2)], "team_slot_id long, match_id long, player_name string, team_order long, entity_id long"))
    slots = {(r["player_name"], r["team_order"], r["entity_id"]) for r in rosters.collect()}
    assert slots == {(P1, 1, 1), (P2, 1, 2), (P1, 2, 4), (P2, 2, 5)}


def test_shared_entity_takes_both_sides_changes(spark):
    s, _ = _fold(spark, {P1: [1], P2: [1]}, [(P1, "UPUPDOWNDOWN"), (P1, "NERF"), (P2, "UPUPDOWNDOWN")])
    # doubled (82), halved by Player 1's own NERF since it is also on Player 2's roster (41), doubled again (82)
    assert s["Ember"]["hp"] == 82


def test_steal_with_empty_opposing_roster_only_audits(spark):
    s, applied = _fold(spark, {P1: [1]}, [(P1, "STEAL")])
    assert set(s) == {"Ember"}
    assert cmd.audit_log(applied).first()["details"] == "STEAL attempted but opponent had no available member."
