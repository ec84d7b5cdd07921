"""Cheat commands: normalise, apply in order per match, and audit.

A match's commands do not commute (doubling then halving keeps an odd hp,
halving then doubling loses one; a STEAL copies already-changed stats), so
they are applied in order. A playable match is small: at most six picked
entities, five distinct codes per player, one insert per STEAL or LEGENDARY.
Each match's members and sorted commands are gathered into arrays and the
commands are folded over the members with ``aggregate``, entirely inside the
JVM; matches are processed in parallel, one group per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import constants as K
from ..functions.stats import STATS
from ..functions.text import ascii_upper, strip_ws
from .rosters import match_members

STATUS_OK, STATUS_UNKNOWN, STATUS_REPEATED = "ok", "unknown", "repeated"

MEMBER_FIELDS = [
    "id", "name", "type1", "type2", *STATS, "generation", "legendary", "current_hp", "source_tag", "p1_order", "p2_order",
]
STATE_COLUMNS = ["match_id", "id", "name", "type1", "type2", *STATS, "generation", "legendary", "current_hp", "source_tag"]


def normalize_commands(commands: DataFrame, codes=K.CHEAT_CODES) -> DataFrame:
    """Clean each typed code and classify it as ok, unknown or repeated.

    ``commands`` holds one row per command_id. The code loses surrounding white
    space (tabs and line breaks included) and ASCII letters are upper-cased.
    A known code is 'repeated' when the same player already entered it in the
    match (lower command_id), else 'ok'.
    """
    code = ascii_upper(strip_ws(F.col("code")))
    cleaned = commands.select("command_id", "match_id", "player_name", code.alias("code"), "entered_at")
    known = F.col("code").isin(*codes)
    first = Window.partitionBy("match_id", "player_name", "code").orderBy("command_id")
    return cleaned.withColumn(
        "status",
        F.when(~known | F.col("code").isNull(), F.lit(STATUS_UNKNOWN))
        .when(F.row_number().over(first) > 1, F.lit(STATUS_REPEATED))
        .otherwise(F.lit(STATUS_OK)),
    )


def initial_state(rosters: DataFrame, entities: DataFrame) -> DataFrame:
    """Per match, each distinct entity on either roster with its catalog values.

    current_hp starts at hp. p1_order / p2_order are the entity's lowest slot on
    each roster (null when absent). The join on entity_id meets a few very
    popular entities; adaptive execution splits their skewed partitions. A
    stored catalog looks smaller to Spark than it is, so it is not broadcast.
    """
    cat = entities.select(*[c for c in MEMBER_FIELDS if c not in ("current_hp", "p1_order", "p2_order")])
    return (
        match_members(rosters)
        .join(cat.hint("merge"), F.col("entity_id") == F.col("id"))
        .drop("entity_id")
        .withColumn("current_hp", F.col("hp"))
    )


# ---------------------------------------------------------------------------
# Set-based single-code operators: each code applied alone, for all matches.
# ---------------------------------------------------------------------------

def _issuers(cmds: DataFrame, code: str) -> DataFrame:
    """(match_id, player_name) that applied ``code`` (ok status)."""
    return cmds.filter((F.col("status") == STATUS_OK) & (F.col("code") == code)).select("match_id", "player_name").distinct()


def _count_hits(state: DataFrame, issuers: DataFrame, on_issuer_side: bool) -> DataFrame:
    """Add ``k``: how many issuers' target rosters (own or opposing) hold the entity."""
    flags = issuers.groupBy("match_id").agg(
        F.max(F.col("player_name") == K.PLAYER_1).alias("_p1"), F.max(F.col("player_name") == K.PLAYER_2).alias("_p2")
    )
    joined = state.join(flags.hint("merge"), "match_id", "left")
    on_p1, on_p2 = F.col("p1_order").isNotNull(), F.col("p2_order").isNotNull()
    p1_issued, p2_issued = F.coalesce(F.col("_p1"), F.lit(False)), F.coalesce(F.col("_p2"), F.lit(False))
    if on_issuer_side:
        k = (p1_issued & on_p1).cast("int") + (p2_issued & on_p2).cast("int")
    else:
        k = (p1_issued & on_p2).cast("int") + (p2_issued & on_p1).cast("int")
    return joined.withColumn("k", k).drop("_p1", "_p2")


def double_hp(state: DataFrame, cmds: DataFrame) -> DataFrame:
    """UPUPDOWNDOWN alone: hp and current_hp doubled once per issuer holding the entity."""
    s = _count_hits(state, _issuers(cmds, "UPUPDOWNDOWN"), on_issuer_side=True)
    factor = F.expr("shiftleft(CAST(1 AS BIGINT), k)")
    return s.select("match_id", "id", (F.col("hp") * factor).alias("hp"), (F.col("current_hp") * factor).alias("current_hp"))


def max_defenses(state: DataFrame, cmds: DataFrame) -> DataFrame:
    """GODMODE alone: defense and sp_def set to 999 on the issuer's roster."""
    s = _count_hits(state, _issuers(cmds, "GODMODE"), on_issuer_side=True)
    hit = F.col("k") > 0
    return s.select(
        "match_id", "id",
        F.when(hit, F.lit(K.MAX_DEFENCE)).otherwise(F.col("defense")).cast("long").alias("defense"),
        F.when(hit, F.lit(K.MAX_DEFENCE)).otherwise(F.col("sp_def")).cast("long").alias("sp_def"),
    )


def halve_stats(state: DataFrame, cmds: DataFrame) -> DataFrame:
    """NERF alone: the opponent's six stats halved (rounded down) once per NERF.

    Halving k times equals dividing by 2^k with rounding down, and the counter
    becomes min(current_hp, hp // 2^k), the same as applying the NERFs in turn.
    """
    s = _count_hits(state, _issuers(cmds, "NERF"), on_issuer_side=False)
    times = F.least(F.col("k"), F.lit(63)).cast("int")
    halved = {c: F.call_function("shiftright", F.col(c).cast("long"), times) for c in STATS}
    return s.select(
        "match_id", "id", *[halved[c].alias(c) for c in STATS],
        F.least(F.col("current_hp"), halved["hp"]).alias("current_hp"),
    )


def inject_entity(cmds: DataFrame, rosters: DataFrame) -> DataFrame:
    """LEGENDARY alone: the fixed entity added to each issuer's roster in its next slot."""
    top = rosters.groupBy("match_id", "player_name").agg(F.max("team_order").alias("top"))
    issued = _issuers(cmds, "LEGENDARY").join(top.hint("merge"), ["match_id", "player_name"])
    e = K.INJECTED_ENTITY
    return issued.select(
        "match_id", "player_name", (F.col("top") + 1).cast("long").alias("team_order"),
        F.concat(F.lit(K.INJECTED_PREFIX), F.col("player_name")).alias("name"),
        F.lit(e["type1"]).alias("type1"), F.lit(e["type2"]).alias("type2"),
        *[F.lit(e[c]).cast("long").alias(c) for c in [*STATS, "generation", "legendary"]],
        F.lit(e["hp"]).cast("long").alias("current_hp"), F.lit(K.TAG_LEGENDARY).alias("source_tag"),
    )


# ---------------------------------------------------------------------------
# Ordered application of all commands of a match.
# ---------------------------------------------------------------------------

def _let(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` bound once (a one-element transform).

    Referencing a large expression several times would copy it into the plan
    at every use; binding it to a lambda variable keeps the plan small.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _on_roster(m: Column, player: Column) -> Column:
    return F.when(player == K.PLAYER_1, m["p1_order"].isNotNull()).otherwise(m["p2_order"].isNotNull())


def _order_on(m: Column, player: Column) -> Column:
    return F.when(player == K.PLAYER_1, m["p1_order"]).otherwise(m["p2_order"])


def _total(m: Column) -> Column:
    out = m[STATS[0]]
    for s in STATS[1:]:
        out = out + m[s]
    return out


def _member(**fields) -> Column:
    return F.struct(*[fields[f].alias(f) for f in MEMBER_FIELDS])


def _slot_fields(player: Column, order: Column) -> dict:
    none = F.lit(None).cast("long")
    return {
        "p1_order": F.when(player == K.PLAYER_1, order).otherwise(none),
        "p2_order": F.when(player == K.PLAYER_2, order).otherwise(none),
    }


def _doubled(m: Column) -> Column:
    return m.withField("hp", m["hp"] * 2).withField("current_hp", m["current_hp"] * 2)


def _godmode(m: Column) -> Column:
    top = F.lit(K.MAX_DEFENCE).cast("long")
    return m.withField("defense", top).withField("sp_def", top)


def _nerfed(m: Column) -> Column:
    """All six stats halved (rounded down) and the counter capped, all from the old values."""
    half = {s: F.shiftright(m[s].cast("long"), 1) for s in STATS}
    changed = m
    for s in STATS:
        changed = changed.withField(s, half[s])
    return changed.withField("current_hp", F.least(m["current_hp"], half["hp"]))


def _apply_one(acc: Column, c: Column, best: Column) -> Column:
    """The accumulator after command ``c`` (code, issuer, opponent, top, new_id).

    ``best`` is the opponent's strongest member (null when the opposing roster
    is empty), the one a STEAL copies.
    """
    members, code, issuer, opponent = acc["members"], c["code"], c["issuer"], c["opponent"]
    slot = _slot_fields(issuer, c["top"] + 1)
    copy = _member(
        id=c["new_id"], name=F.concat(best["name"], F.lit("_stolen_"), issuer), type1=best["type1"], type2=best["type2"],
        **{s: best[s] for s in STATS}, generation=best["generation"], legendary=best["legendary"],
        current_hp=best["hp"], source_tag=F.lit(K.TAG_STEAL), **slot,
    )
    e = K.INJECTED_ENTITY
    omega = _member(
        id=c["new_id"], name=F.concat(F.lit(K.INJECTED_PREFIX), issuer), type1=F.lit(e["type1"]), type2=F.lit(e["type2"]),
        **{k: F.lit(e[k]).cast("long") for k in [*STATS, "generation", "legendary"]},
        current_hp=F.lit(e["hp"]).cast("long"), source_tag=F.lit(K.TAG_LEGENDARY), **slot,
    )
    stole = (code == "STEAL") & best.isNotNull()
    inserts = (code == "LEGENDARY") | stole

    def on(player, change):
        return F.transform(members, lambda m: F.when(_on_roster(m, player), change(m)).otherwise(m))

    new_members = (
        F.when(code == "UPUPDOWNDOWN", on(issuer, _doubled))
        .when(code == "GODMODE", on(issuer, _godmode))
        .when(code == "NERF", on(opponent, _nerfed))
        .when(stole, F.concat(members, F.array(copy)))
        .when(code == "LEGENDARY", F.concat(members, F.array(omega)))
        .otherwise(members)
    )
    details = (
        F.when(code == "UPUPDOWNDOWN", F.lit(K.AUDIT_DETAILS["UPUPDOWNDOWN"]))
        .when(code == "GODMODE", F.lit(K.AUDIT_DETAILS["GODMODE"]))
        .when(code == "NERF", F.concat(F.lit("Reduced opponent ("), opponent, F.lit(") stats by 50%.")))
        .when(stole, F.concat(F.lit("Copied opponent's strongest team member ("), best["name"], F.lit(") into player's team.")))
        .when(code == "STEAL", F.lit(K.AUDIT_DETAILS["STEAL_EMPTY"]))
        .when(code == "LEGENDARY", F.lit(K.AUDIT_DETAILS["LEGENDARY"]))
    )
    audit_row = F.struct(code.alias("cheat_code"), issuer.alias("player_name"), details.alias("details"),
                         c["entered_at"].alias("created_at"))
    bump = inserts.cast("long")
    return F.struct(
        new_members.alias("members"),
        (acc["p1_top"] + F.when(issuer == K.PLAYER_1, bump).otherwise(F.lit(0).cast("long"))).alias("p1_top"),
        (acc["p2_top"] + F.when(issuer == K.PLAYER_2, bump).otherwise(F.lit(0).cast("long"))).alias("p2_top"),
        (acc["inserted"] + bump).alias("inserted"),
        F.concat(acc["audit"], F.array(audit_row)).alias("audit"),
    )


def _step(acc: Column, cmd: Column, base_id: Column) -> Column:
    """Apply one command to the accumulated (members, tops, inserted, audit)."""
    issuer = cmd["player_name"]
    ctx = F.struct(
        cmd["code"].alias("code"),
        issuer.alias("issuer"),
        F.when(issuer == K.PLAYER_1, F.lit(K.PLAYER_2)).otherwise(F.lit(K.PLAYER_1)).alias("opponent"),
        F.when(issuer == K.PLAYER_1, acc["p1_top"]).otherwise(acc["p2_top"]).alias("top"),
        (base_id + acc["inserted"] + 1).alias("new_id"),
        cmd["entered_at"].alias("entered_at"),
    )

    def with_ctx(c):
        ranked = F.transform(
            F.filter(acc["members"], lambda m: _on_roster(m, c["opponent"])),
            lambda m: F.struct((-_total(m)).alias("k"), _order_on(m, c["opponent"]).alias("o"), m.alias("m")),
        )
        best = F.when(c["code"] == "STEAL", F.array_min(ranked)["m"])
        return _let(best, lambda b: _apply_one(acc, c, b))

    return _let(ctx, with_ctx)


def apply_commands(state: DataFrame, rosters: DataFrame, cmds: DataFrame, base_id: DataFrame, codes=None) -> DataFrame:
    """Fold each match's ok commands over its members, Player 1's first, each in command_id order.

    ``state`` is ``initial_state``; ``base_id`` a one-row DataFrame holding
    ``base_id``, the highest catalog id (inserted entities get base_id + their
    insertion rank within the match). ``codes`` restricts which codes apply.
    Returns one row per match with the final ``members`` and ``audit`` arrays.
    Commands of matches without roster rows are not applied.
    """
    ok = cmds.filter(F.col("status") == STATUS_OK)
    if codes is not None:
        ok = ok.filter(F.col("code").isin(*codes))
    sorted_cmds = ok.groupBy("match_id").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("player_name") == K.PLAYER_2).alias("second"), "command_id", "player_name", "code", "entered_at"
    ))).alias("cmds"))
    members = state.groupBy("match_id").agg(F.collect_list(F.struct(*MEMBER_FIELDS)).alias("members"))
    tops = rosters.groupBy("match_id").agg(
        F.max(F.when(F.col("player_name") == K.PLAYER_1, F.col("team_order"))).alias("p1_top"),
        F.max(F.when(F.col("player_name") == K.PLAYER_2, F.col("team_order"))).alias("p2_top"),
    )
    per_match = (
        members.join(tops.hint("merge"), "match_id")
        .join(sorted_cmds.hint("merge"), "match_id", "left")
        .crossJoin(F.broadcast(base_id.select(F.col("base_id").cast("long"))))
    )
    audit_type = "array<struct<cheat_code:string,player_name:string,details:string,created_at:timestamp_ntz>>"
    zero = F.struct(
        F.col("members"),
        F.coalesce(F.col("p1_top"), F.lit(0)).cast("long").alias("p1_top"),
        F.coalesce(F.col("p2_top"), F.lit(0)).cast("long").alias("p2_top"),
        F.lit(0).cast("long").alias("inserted"),
        F.array().cast(audit_type).alias("audit"),
    )
    cmd_array = F.coalesce(F.col("cmds"), F.array().cast(
        "array<struct<second:boolean,command_id:bigint,player_name:string,code:string,entered_at:timestamp_ntz>>"))
    folded = F.aggregate(cmd_array, zero, lambda acc, c: _step(acc, c, F.col("base_id")))
    return per_match.select("match_id", folded["members"].alias("members"), folded["audit"].alias("audit"))


def final_state(applied: DataFrame) -> DataFrame:
    """One row per (match_id, id) of the state after the commands."""
    return applied.select("match_id", F.explode("members").alias("m")).select("match_id", "m.*").select(*STATE_COLUMNS)


def final_rosters(applied: DataFrame, rosters: DataFrame) -> DataFrame:
    """Roster slots after the commands: the built slots plus one slot per inserted entity.

    Added slots have no team_slot_id.
    """
    added = (
        applied.select("match_id", F.explode("members").alias("m"))
        .filter(F.col("m.source_tag") != K.TAG_DATASET)
        .select(
            F.lit(None).cast("long").alias("team_slot_id"), "match_id",
            F.when(F.col("m.p1_order").isNotNull(), F.lit(K.PLAYER_1)).otherwise(F.lit(K.PLAYER_2)).alias("player_name"),
            F.coalesce("m.p1_order", "m.p2_order").alias("team_order"), F.col("m.id").alias("entity_id"),
        )
    )
    return rosters.select("team_slot_id", "match_id", "player_name", "team_order", "entity_id").unionByName(added)


def audit_log(applied: DataFrame) -> DataFrame:
    """One row per applied command, numbered in application order within the match."""
    return applied.select("match_id", F.posexplode("audit").alias("pos", "a")).select(
        "match_id", (F.col("pos") + 1).cast("long").alias("audit_id"),
        "a.cheat_code", "a.player_name", "a.details", "a.created_at",
    )


def inserted_entities(applied: DataFrame, tag: str) -> DataFrame:
    """Entities a cheat inserted, with the issuer and slot they were added at."""
    return (
        applied.select("match_id", F.explode("members").alias("m"))
        .filter(F.col("m.source_tag") == tag)
        .select(
            "match_id",
            F.when(F.col("m.p1_order").isNotNull(), F.lit(K.PLAYER_1)).otherwise(F.lit(K.PLAYER_2)).alias("player_name"),
            F.coalesce("m.p1_order", "m.p2_order").alias("team_order"),
            "m.name", "m.type1", "m.type2", *[f"m.{s}" for s in STATS], "m.generation", "m.legendary",
            "m.current_hp", "m.source_tag",
        )
    )
