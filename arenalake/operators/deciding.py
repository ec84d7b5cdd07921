"""Which cheat commands decided a match: replay it without each of them in turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.constants import PLAYER_2
from ..session import materialize
from . import commands as cmd

#: The version of a match: the number of the command left out, 0 for none.
LEFT_OUT = "left_out"


def numbered_commands(cmds: DataFrame, playable: DataFrame) -> DataFrame:
    """The commands that apply in playable matches, with ``audit_id``, their place in the order of application."""
    order = Window.partitionBy("match_id").orderBy(F.col("player_name") == PLAYER_2, "command_id")
    ok = cmds.filter(F.col("status") == cmd.STATUS_OK).join(playable, "match_id", "left_semi")
    return ok.withColumn("audit_id", F.row_number().over(order).cast("long"))


def states_without_each(numbered: DataFrame, state: DataFrame, rosters: DataFrame, base_id: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State and rosters after the commands of every match, once with all and once without each (``left_out``).

    A player applies each code once at most, so a match has eleven versions at
    most. They are folded like matches of their own, side by side. A repeated
    command doesn't step in for the one left out. Versions grow with the
    commands, so they meet the tables in sort-merge joins, not in broadcasts.
    """
    versions = numbered.select("match_id", F.explode(F.array(F.lit(0).cast("long"), "audit_id")).alias(LEFT_OUT)).distinct()

    def each(table: DataFrame) -> DataFrame:
        return table.join(versions.hint("merge"), "match_id").withColumn("match_id", F.struct("match_id", LEFT_OUT))

    def apart(table: DataFrame) -> DataFrame:
        return table.withColumn(LEFT_OUT, F.col(f"match_id.{LEFT_OUT}")).withColumn("match_id", F.col("match_id.match_id"))

    left = each(numbered).filter(F.col("audit_id") != F.col(LEFT_OUT))
    slots = each(rosters)
    applied = materialize(cmd.apply_commands(each(state), slots, left, base_id))
    return apart(cmd.final_state(applied)), apart(cmd.final_rosters(applied, slots))


def deciding_commands(numbered: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each command with the winner with all commands, the winner without it, and whether they differ (null is a value)."""
    whole = outcomes.filter(F.col(LEFT_OUT) == 0).select("match_id", "winner")
    without = outcomes.select("match_id", F.col(LEFT_OUT).alias("audit_id"), F.col("winner").alias("winner_without"))
    return numbered.join(without, ["match_id", "audit_id"]).join(whole, "match_id").select(
        "match_id", "audit_id", "player_name", F.col("code").alias("cheat_code"), "winner", "winner_without",
        (~F.col("winner").eqNullSafe(F.col("winner_without"))).alias("deciding"),
    )
