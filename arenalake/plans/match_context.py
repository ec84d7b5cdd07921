"""The chain of per-match DataFrames that most match jobs share.

raw picks -> rosters -> initial state -> commands applied -> final state and
rosters -> hits replayed against that state. Each piece is built lazily, once
per context, so a job only plans what it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import battle as bat
from ..operators import commands as cmd
from ..operators import rosters as ros
from ..operators.catalog import effect_matrix
from ..session import materialize
from . import inputs
from .inputs import CURRENT_RELEASE


class MatchContext:
    """Lazily built inputs and intermediate tables of the match jobs for one folder."""

    def __init__(self, spark: SparkSession, root: str, release: str = CURRENT_RELEASE, exact_names: bool = False,
                 matches: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.release = release
        self.exact_names = exact_names
        self._matches = matches

    # -- inputs -------------------------------------------------------------
    @cached_property
    def entities(self) -> DataFrame:
        return materialize(inputs.entities(self.spark, self.root, self.release))

    @cached_property
    def matches(self) -> DataFrame:
        return self._matches if self._matches is not None else inputs.matches(self.spark, self.root)

    def _only_these_matches(self, df: DataFrame) -> DataFrame:
        if self._matches is None:
            return df
        return df.join(self.matches.select("match_id"), "match_id", "left_semi")

    @cached_property
    def picks(self) -> DataFrame:
        return inputs.by_match(self._only_these_matches(inputs.read_raw(self.spark, self.root, "picks")), "pick_id")

    @cached_property
    def raw_commands(self) -> DataFrame:
        return inputs.by_match(self._only_these_matches(inputs.read_raw(self.spark, self.root, "commands")), "command_id")

    @cached_property
    def hits(self) -> DataFrame:
        """Hits, one row per hit, hash-partitioned by match_id.

        Repeated deliveries are whole-row copies, so deduplicating on
        (match_id, hit_id) equals deduplicating on hit_id, and it keeps the
        partitioning by match that every later battle step can reuse.
        """
        return inputs.by_match(self._only_these_matches(inputs.raw_hits(self.spark, self.root)), "hit_id")

    @cached_property
    def effects(self) -> DataFrame:
        return effect_matrix(self.spark)

    # -- rosters ------------------------------------------------------------
    @cached_property
    def validation(self) -> DataFrame:
        return ros.roster_validation(self.matches, self.picks)

    @cached_property
    def resolved(self) -> DataFrame:
        resolve = ros.resolve_names_exact if self.exact_names else ros.resolve_names
        return materialize(resolve(self.picks, self.entities))

    @cached_property
    def _built(self):
        return ros.roster_build(self.picks, self.validation, self.resolved)

    @cached_property
    def rosters(self) -> DataFrame:
        return materialize(self._built[0])

    @property
    def unplayable(self) -> DataFrame:
        return self._built[1]

    @cached_property
    def playable(self) -> DataFrame:
        return self.rosters.select("match_id").distinct()

    # -- commands -----------------------------------------------------------
    @cached_property
    def commands(self) -> DataFrame:
        return cmd.normalize_commands(self.raw_commands)

    @cached_property
    def initial_state(self) -> DataFrame:
        return cmd.initial_state(self.rosters, self.entities)

    @cached_property
    def base_id(self) -> DataFrame:
        return self.entities.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base_id"))

    def applied(self, codes=None) -> DataFrame:
        return cmd.apply_commands(self.initial_state, self.rosters, self.commands, self.base_id, codes)

    @cached_property
    def applied_all(self) -> DataFrame:
        return materialize(self.applied())

    @cached_property
    def state(self) -> DataFrame:
        return cmd.final_state(self.applied_all)

    @cached_property
    def final_rosters(self) -> DataFrame:
        return cmd.final_rosters(self.applied_all, self.rosters)

    @cached_property
    def audit(self) -> DataFrame:
        return cmd.audit_log(self.applied_all)

    # -- battle -------------------------------------------------------------
    @cached_property
    def match_hits(self) -> DataFrame:
        """Hits of playable matches (one row per hit_id).

        Stored matches look small to Spark; a broadcast would pass all of them through the driver.
        Playable matches are distinct, so an inner join repeats no hit, and it keeps the hits' partitioning.
        """
        return self.hits.join(self.playable.hint("merge"), "match_id")

    @cached_property
    def resolved_hits(self) -> DataFrame:
        """Hits of playable matches with their actor's and target's state fields.

        Replay, labels, scoring and damage all read it, so it is materialized
        once: the hit log is scanned and shuffled (by match) a single time.
        """
        return materialize(bat.resolve_entities(self.match_hits, self.state))

    @cached_property
    def target_hits(self) -> DataFrame:
        return bat.damaging_hits(self.resolved_hits)

    @cached_property
    def damaged(self) -> DataFrame:
        return bat.apply_damage(self.state, self.target_hits)

    @cached_property
    def replayed(self) -> DataFrame:
        """Replayed hits, dealt by match once for the windows over targets and over the event log."""
        return bat.replay_hits(self.target_hits.repartition("match_id"))

    @cached_property
    def labels(self) -> DataFrame:
        return bat.label_effect(self.resolved_hits, self.effects)

    @cached_property
    def knockouts(self) -> DataFrame:
        return bat.knockout_events(self.replayed)

    @cached_property
    def event_log(self) -> DataFrame:
        return bat.battle_log(self.replayed, self.effects)

    @cached_property
    def outcomes(self) -> DataFrame:
        return bat.match_outcomes(self.final_rosters, self.damaged)

    @cached_property
    def decided(self) -> DataFrame:
        return self.outcomes.filter(F.col("winner").isNotNull())
