"""Declared schemas of the raw inputs.

Reading with a declared schema keeps jobs independent of schema inference and
makes a missing or retyped column an explicit error instead of silent nulls.
"""

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One line of a catalog file: everything but the line number is raw text.
CATALOG_ROWS = _schema(
    ("row_no", L), ("release", S), ("dex_no", S), ("name", S), ("type_1", S), ("type_2", S),
    ("hp", S), ("attack", S), ("defense", S), ("sp_atk", S), ("sp_def", S), ("speed", S),
    ("generation", S), ("legendary", S), ("flavor", S),
)

MATCHES = _schema(
    ("match_id", L), ("started_at", TS), ("season", S), ("mode", S), ("region", S),
    ("client_version", S), ("status", S),
)

PICKS = _schema(
    ("pick_id", L), ("match_id", L), ("player_name", S), ("pick_order", L), ("entity_name", S),
    ("picked_at", TS),
)

COMMANDS = _schema(
    ("command_id", L), ("match_id", L), ("player_name", S), ("code", S), ("entered_at", TS),
)

HITS = _schema(
    ("hit_id", L), ("match_id", L), ("turn_no", L), ("actor_player", S), ("actor_name", S),
    ("target_player", S), ("target_name", S), ("damage", L), ("roll", D), ("logged_at", TS),
    ("received_at", TS),
)

RAW_SCHEMAS = {
    "catalog_rows": CATALOG_ROWS,
    "matches": MATCHES,
    "picks": PICKS,
    "commands": COMMANDS,
    "hits": HITS,
}

# Key of each raw table; rows that share it are repeated deliveries.
RAW_KEYS = {
    "catalog_rows": "row_no",
    "matches": "match_id",
    "picks": "pick_id",
    "commands": "command_id",
    "hits": "hit_id",
}

# Catalog fields a line must carry to become an entity.
CATALOG_REQUIRED = ["name", "type_1", "hp", "attack", "defense", "sp_atk", "sp_def", "speed", "generation", "legendary"]
