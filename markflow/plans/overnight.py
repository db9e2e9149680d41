"""The night's run: the three CRM syncs in turn, each on the tables as the one
before left them.

The site's own tables are only read. What the syncs change is kept beside them, a
version per sync, so no table is copied. Each sync leaves a mark once it has
ended; a night that is stopped and started again on its folder goes on with the
first sync that has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.plans import dashboards, sync_runs
from markflow.plans import supervisor_sync as supervisors
from markflow.sources.keyed_tables import KeyedTable
from markflow.sources.tables import Tables


def sync_people(t: Tables, run: sync_runs.NumberedRun, now: int) -> None:
    sync_runs.run_people_sync(
        t.people_feed, run.before("users"), run.before("profile_data"), run.before("role_holders"), run, now
    )


def sync_supervisors(t: Tables, run: sync_runs.NumberedRun, now: int) -> None:
    users = run.before("users")
    done = sync_runs.run_supervisor_sync(t.people_feed, users, run.before("role_holders"), run, now)
    run.apply("users", users, supervisors.position_changes(users, done.positions))


def sync_credit(t: Tables, run: sync_runs.NumberedRun, now: int) -> None:
    sync_runs.run_rpl_sync(
        t.activity_feed, t.courses, t.quizzes, run.before("users"), run.before("quiz_state"), run, now
    )


NIGHT = (("people", sync_people), ("supervisors", sync_supervisors), ("credit", sync_credit))


def refresh(t: Tables, folder: str, now: int = config.DEFAULT_NOW) -> Tables:
    """Runs what ``folder`` does not show as done; returns the site's tables as
    they are after the night."""
    changed = {"users": t.lms_users, "profile_data": t.profile_data, "role_holders": t.role_holders, "quiz_state": t.quiz_state}
    kept = {name: KeyedTable(first, f"{folder}/tables/{name}") for name, first in changed.items()}
    for number, (name, sync) in enumerate(NIGHT):
        run = sync_runs.NumberedRun(t.spark, f"{folder}/{name}", "step", number, kept)
        if not run.is_done():
            sync(t, run, now)
            run.end()
    after = {name: table.read(len(NIGHT) - 1) for name, table in kept.items()}
    return t.with_tables(lms_users=after.pop("users"), **after)


def compare_checks(before: Tables, after: Tables, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Row counts of the daily data-quality checks on both sets of tables."""
    first = dashboards.daily_check_counts(before, now).select("report", F.col("rows").alias("rows_before"))
    second = dashboards.daily_check_counts(after, now).select("report", F.col("rows").alias("rows_after"))
    return first.join(second, "report").withColumn("change", F.col("rows_after") - F.col("rows_before")).orderBy("report")
