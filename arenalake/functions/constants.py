"""Fixed values of the game rules: type names, type-effect overrides, cheat codes.

These must equal the game's own tables for results to match, so they are
stated here plainly and in the game's order. Callers may pass replacements.
"""

# The 18 type names, in the game's order.
TYPES = (
    "Normal", "Fire", "Water", "Electric", "Grass", "Ice", "Fighting",
    "Poison", "Ground", "Flying", "Psychic", "Bug", "Rock", "Ghost",
    "Dragon", "Dark", "Steel", "Fairy",
)

# Type-effect multipliers that differ from 1.0, as (attacker type, defender
# type, multiplier), in the game's order. Every other pair of the 18 x 18
# matrix is 1.0. The matrix is deliberately partial (Normal, Poison and
# Flying attackers have no entries).
EFFECT_OVERRIDES = (
    ("Fire", "Grass", 2.0), ("Fire", "Water", 0.5), ("Fire", "Fire", 0.5), ("Fire", "Rock", 0.5), ("Fire", "Steel", 2.0),
    ("Water", "Fire", 2.0), ("Water", "Grass", 0.5), ("Water", "Water", 0.5), ("Water", "Ground", 2.0), ("Water", "Rock", 2.0),
    ("Grass", "Water", 2.0), ("Grass", "Fire", 0.5), ("Grass", "Grass", 0.5), ("Grass", "Ground", 2.0), ("Grass", "Rock", 2.0), ("Grass", "Flying", 0.5),
    ("Electric", "Water", 2.0), ("Electric", "Grass", 0.5), ("Electric", "Electric", 0.5), ("Electric", "Ground", 0.0), ("Electric", "Flying", 2.0),
    ("Ground", "Electric", 2.0), ("Ground", "Fire", 2.0), ("Ground", "Grass", 0.5), ("Ground", "Flying", 0.0), ("Ground", "Rock", 2.0), ("Ground", "Steel", 2.0),
    ("Rock", "Fire", 2.0), ("Rock", "Flying", 2.0), ("Rock", "Bug", 2.0), ("Rock", "Fighting", 0.5), ("Rock", "Ground", 0.5),
    ("Ice", "Grass", 2.0), ("Ice", "Ground", 2.0), ("Ice", "Flying", 2.0), ("Ice", "Dragon", 2.0), ("Ice", "Fire", 0.5), ("Ice", "Water", 0.5),
    ("Fighting", "Normal", 2.0), ("Fighting", "Rock", 2.0), ("Fighting", "Ice", 2.0), ("Fighting", "Dark", 2.0), ("Fighting", "Ghost", 0.0),
    ("Psychic", "Fighting", 2.0), ("Psychic", "Poison", 2.0), ("Psychic", "Dark", 0.0),
    ("Bug", "Grass", 2.0), ("Bug", "Psychic", 2.0), ("Bug", "Dark", 2.0), ("Bug", "Fire", 0.5),
    ("Ghost", "Ghost", 2.0), ("Ghost", "Psychic", 2.0), ("Ghost", "Normal", 0.0),
    ("Dragon", "Dragon", 2.0), ("Dragon", "Fairy", 0.0),
    ("Dark", "Psychic", 2.0), ("Dark", "Ghost", 2.0),
    ("Steel", "Rock", 2.0), ("Steel", "Ice", 2.0), ("Steel", "Fairy", 2.0), ("Steel", "Fire", 0.5), ("Steel", "Water", 0.5),
    ("Fairy", "Dragon", 2.0), ("Fairy", "Dark", 2.0), ("Fairy", "Fighting", 2.0), ("Fairy", "Fire", 0.5), ("Fairy", "Steel", 0.5),
)

# Catalog text values that mean "missing", after trimming white space.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# The five cheat codes, in the order the game offers them.
CHEAT_CODES = ("UPUPDOWNDOWN", "GODMODE", "STEAL", "LEGENDARY", "NERF")

# The two players of every match.
PLAYER_1, PLAYER_2 = "Player 1", "Player 2"

# Audit texts written for each applied cheat; {opponent} and {name} are filled in.
AUDIT_DETAILS = {
    "UPUPDOWNDOWN": "Doubled HP and current HP of player's team.",
    "GODMODE": "Set Defense and Sp.Def to 999 for player's team.",
    "NERF": "Reduced opponent ({opponent}) stats by 50%.",
    "STEAL": "Copied opponent's strongest team member ({name}) into player's team.",
    "STEAL_EMPTY": "STEAL attempted but opponent had no available member.",
    "LEGENDARY": "Inserted custom overpowered member into player's team.",
}

# The entity the LEGENDARY cheat inserts; its name is "OmegaPhoenix_<player>".
INJECTED_PREFIX = "OmegaPhoenix_"
INJECTED_ENTITY = {
    "type1": "Fire", "type2": "Dragon",
    "hp": 500, "attack": 300, "defense": 300, "sp_atk": 300, "sp_def": 300, "speed": 250,
    "generation": 99, "legendary": 1,
}

# Value GODMODE gives both defences.
MAX_DEFENCE = 999

# Source tags of catalog rows and of rows the cheats insert.
TAG_DATASET, TAG_STEAL, TAG_LEGENDARY = "dataset", "cheat_steal", "cheat_legendary"

# Labels of a hit's type matchup and of a knockout row.
NOTE_NO_EFFECT = "No effect"
NOTE_SUPER = "Super effective"
NOTE_NOT_VERY = "Not very effective"
NOTE_NORMAL = "Normal effectiveness"
NOTE_FAINTED = "Fainted"

# Reasons the audit gives for a changed, inserted or vanished entity, first match wins.
REASON_LEGENDARY = "LEGENDARY cheat"
REASON_STEAL = "STEAL cheat"
REASON_DOUBLED = "UPUPDOWNDOWN cheat (HP doubled)"
REASON_GODMODE = "GODMODE cheat"
REASON_NERF = "NERF cheat"
REASON_MODIFIED = "Modified from baseline"
REASON_MISSING = "Missing from current table"
