"""Whole sync runs: compute a batch's change tables and write them.

A run writes every table it produces below one folder per run (or per
stream batch), as ``<root>/<table>/<key>=<value>``, so that the outcomes of
all runs read back as one table partitioned by run. Writing the same run
again replaces exactly its own folders, which makes a retried run or a
replayed stream batch write nothing twice.

Shared intermediate tables (the matched records, the validation, the diffs,
the resolved activities) are written once and read back, which cuts their
lineage: the many outputs derived from them neither recompute the parse and
joins nor depend on cached blocks an executor may lose.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markflow import config
from markflow.functions.columns import utc_day
from markflow.plans import people_sync as ps
from markflow.plans import rpl_sync as rs
from markflow.plans import supervisor_sync as ss
from markflow.sources.keyed_tables import KeyedTable
from markflow.sources.sinks import apply_changes


@dataclass(frozen=True)
class RunFolder:
    """Where one run (or stream batch) writes its tables."""

    spark: SparkSession
    root: str
    key: str
    value: str | int

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/{self.key}={self.value}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this run's part of ``table`` and read it back."""
        target = self.path(table)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables that don't depend on each other at the same time, so
        small ones don't wait for one another's last task."""
        with ThreadPoolExecutor(len(tables)) as pool:
            return dict(zip(tables, pool.map(self.write, tables, tables.values())))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        return self.write(f"_stage/{name}", df)

    def is_done(self) -> bool:
        """Whether this run has ended, now or in an earlier process."""
        try:
            return not self.spark.read.schema("ended boolean").parquet(self.path("done")).isEmpty()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def end(self) -> None:
        self.write("done", self.spark.range(1).select(F.lit(True).alias("ended")))

    def apply(self, table: str, current: DataFrame, changes: DataFrame) -> DataFrame:
        """Write the whole table as ``changes`` (keyed by ``id``) leave it."""
        return self.write(table, apply_changes(current, changes))


@dataclass(frozen=True)
class NumberedRun(RunFolder):
    """One of a series of runs, each on the tables as the one before left
    them. Of these it writes only the changes, as version ``value``."""

    tables: Mapping[str, KeyedTable]

    def before(self, table: str) -> DataFrame:
        """The table as this run finds it."""
        return self.tables[table].read(self.value - 1)

    def apply(self, table: str, current: DataFrame, changes: DataFrame) -> DataFrame:
        self.tables[table].write_changes(changes, self.value)
        return self.tables[table].read(self.value)


@dataclass
class PeopleRun:
    outcomes: DataFrame
    users: DataFrame
    profile: DataFrame
    roles: DataFrame
    events: DataFrame
    latest: DataFrame


def run_people_sync(
    feed: DataFrame,
    users: DataFrame,
    profile: DataFrame,
    roles: DataFrame,
    run: RunFolder,
    now: int = config.DEFAULT_NOW,
    cfg: ps.PeopleConfig = ps.PeopleConfig(),
    applied: DataFrame | None = None,
) -> PeopleRun:
    """One batch of the people sync, written to ``run``: quarantined
    records, the new user snapshot, external-id map, profile-field and
    supervisor-slot changes, verifier grants, the new profile and role
    snapshots, change events and one outcome per record."""
    r = ps.people_sync(feed, users, profile, roles, now, cfg, stage=run.stage, applied=applied)
    r.parsed = run.stage("parsed", r.parsed)
    new_users = run.apply("users", users.select(*ps.USER_COLUMNS), r.user_changes)
    r.users_after = new_users
    done = run.write_all({
        "quarantine": r.parsed.where(~F.col("valid")),
        "id_map_changes": r.id_map,
        "profile_field_changes": r.profile_changes,
        "supervisor_slot_writes": r.slot_writes,
        "verifier_role_grants": r.verifier_grants,
        "events": r.events,
        "outcomes": r.outcomes,
    })
    field_writes = ps.profile_row_changes(profile, done["profile_field_changes"], done["supervisor_slot_writes"])
    new_profile = run.apply("profile_data", profile, field_writes)
    new_roles = run.apply("role_holders", roles, ps.granted_role_rows(roles, done["verifier_role_grants"], now))
    return PeopleRun(done["outcomes"], new_users, new_profile, new_roles, done["events"], r.latest.select("person_id", "seq"))


@dataclass
class RplRun:
    outcomes: DataFrame
    decisions: DataFrame
    state: DataFrame
    events: DataFrame


def run_rpl_sync(
    feed: DataFrame,
    courses: DataFrame,
    quizzes: DataFrame,
    users: DataFrame,
    state: DataFrame,
    run: RunFolder,
    now: int = config.DEFAULT_NOW,
    marker: str = config.RPL_MARKER,
    enabled: Sequence[str] = config.RPL_ENABLED_MODULES,
    applied: DataFrame | None = None,
) -> RplRun:
    """One batch of the prior-learning sync, written to ``run``: quarantined
    records, module and criterion completion change tables, credit events,
    the new learner-state snapshot and one outcome per record."""
    r = rs.rpl_sync(feed, courses, quizzes, users, state, now, marker, enabled, stage=run.stage, applied=applied)
    r.parsed = run.stage("parsed", r.parsed)
    done = run.write_all({
        "quarantine": r.parsed.where(~F.col("valid")),
        "module_completion_changes": r.module_changes,
        "criterion_completion_changes": r.criterion_changes,
        "events": r.events,
        "outcomes": r.outcomes,
    })
    new_state = run.apply("quiz_state", state, r.state_changes)
    return RplRun(done["outcomes"], r.decisions, new_state, done["events"])


@dataclass
class SupervisorRun:
    ops: DataFrame
    roles: DataFrame
    positions: DataFrame
    latest: DataFrame


def run_supervisor_sync(
    feed: DataFrame,
    users: DataFrame,
    roles: DataFrame,
    run: RunFolder,
    now: int = config.DEFAULT_NOW,
    granted: DataFrame | None = None,
    applied: DataFrame | None = None,
) -> SupervisorRun:
    """One batch of the supervisor sync, written to ``run``: the add, keep
    and remove labels, the new role-assignment snapshot and the positions
    granted to added supervisors."""
    latest = run.stage("latest", ss.latest_valid_people(feed, applied))
    ops = run.stage("ops", ss.reconcile_supervisors(latest, users, roles))
    new_roles = run.apply("role_holders", roles, ss.role_changes(roles, ops, now))
    positions = run.write("position_grants", ss.position_grants(ops, users, granted=granted))
    ops = run.write("ops", ops)
    return SupervisorRun(ops, new_roles, positions, latest.select("id", "seq"))


def replay_audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """What a second run of the people sync over the first one's own tables
    still wants to do. ``drifted`` marks records it would create or update."""
    again = second.select("seq", F.col("outcome").alias("replay_outcome"))
    settled = F.col("replay_outcome").isin("unchanged", "superseded", "invalid", "rejected")
    return first.select("seq", "person_id", "outcome").join(again, "seq", "left").withColumn(
        "drifted", ~F.coalesce(settled, F.lit(False))
    )


def outcome_summary(people: DataFrame, activities: DataFrame, people_feed: DataFrame, activity_feed: DataFrame) -> DataFrame:
    """Daily counts of outcomes and reasons per feed. The day is the UTC
    date the record was received; counts are partial before the shuffle."""

    def daily(outcomes: DataFrame, feed: DataFrame, name: str) -> DataFrame:
        received = feed.select("seq", "received").dropDuplicates(["seq"])
        return outcomes.select("seq", "outcome", "reason", "alert").join(received, "seq").select(
            F.lit(name).alias("feed"),
            utc_day(F.unix_seconds("received")).alias("day"),
            "outcome",
            "reason",
            "alert",
        )

    rows = daily(people, people_feed, "people").unionByName(daily(activities, activity_feed, "activities"))
    return rows.groupBy("feed", "day", "outcome", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("alert"), F.lit(1))).alias("alerts"),
    )
