"""A sequential, row-at-a-time model of one match, used to test the set-based jobs.

It applies each command the way a relational store applies single-row
UPDATE and INSERT statements, one after the other, on plain Python objects.
"""

from __future__ import annotations

STATS = ["hp", "attack", "defense", "sp_atk", "sp_def", "speed"]
DETAILS = {
    "UPUPDOWNDOWN": "Doubled HP and current HP of player's team.",
    "GODMODE": "Set Defense and Sp.Def to 999 for player's team.",
    "LEGENDARY": "Inserted custom overpowered member into player's team.",
}


def run_match(entities: dict, slots: list, commands: list, base_id: int):
    """entities: id -> row dict (with current_hp); slots: (player, order, id); commands: (player, code, at) in order."""
    state = {i: dict(entities[i]) for i in {s[2] for s in slots}}
    slots = list(slots)
    audit = []
    inserted = 0
    for player, code, at in commands:
        opponent = "Player 2" if player == "Player 1" else "Player 1"
        own = {s[2] for s in slots if s[0] == player}
        theirs = {s[2] for s in slots if s[0] == opponent}
        if code == "UPUPDOWNDOWN":
            for i in own:
                state[i]["hp"] *= 2
                state[i]["current_hp"] *= 2
            details = DETAILS[code]
        elif code == "GODMODE":
            for i in own:
                state[i]["defense"] = 999
                state[i]["sp_def"] = 999
            details = DETAILS[code]
        elif code == "NERF":
            for i in theirs:
                old = dict(state[i])
                for s in STATS:
                    state[i][s] = old[s] // 2
                state[i]["current_hp"] = min(old["current_hp"], old["hp"] // 2)
            details = f"Reduced opponent ({opponent}) stats by 50%."
        elif code in ("STEAL", "LEGENDARY"):
            top = max([s[1] for s in slots if s[0] == player], default=0)
            if code == "STEAL":
                cands = sorted(
                    ((-sum(state[s[2]][k] for k in STATS), s[1], s[2]) for s in slots if s[0] == opponent)
                )
                if not cands:
                    audit.append((code, player, "STEAL attempted but opponent had no available member.", at))
                    continue
                src = state[cands[0][2]]
                row = {k: src[k] for k in ["type1", "type2", *STATS, "generation", "legendary"]}
                row.update(name=f"{src['name']}_stolen_{player}", current_hp=src["hp"], source_tag="cheat_steal")
                details = f"Copied opponent's strongest team member ({src['name']}) into player's team."
            else:
                row = dict(name=f"OmegaPhoenix_{player}", type1="Fire", type2="Dragon", hp=500, attack=300, defense=300,
                           sp_atk=300, sp_def=300, speed=250, generation=99, legendary=1, current_hp=500,
                           source_tag="cheat_legendary")
                details = DETAILS[code]
            inserted += 1
            new_id = base_id + inserted
            row["id"] = new_id
            state[new_id] = row
            slots.append((player, top + 1, new_id))
        audit.append((code, player, details, at))
    return state, slots, audit
