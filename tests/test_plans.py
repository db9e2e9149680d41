"""Physical plans of the report jobs: no Python in the hot path, no
Cartesian products, and time bounds that reach the Parquet scan."""

import pytest

from markflow import jobs

REPORTS = [
    "first_attempt_queue", "resit_queue", "recently_marked", "first_attempt_backlog",
    "national_queue", "national_marked", "category_queue", "overdue_attempts", "locked_out",
    "locked_on_hold", "recent_on_hold", "all_written_attempts", "missing_overrides",
    "completion_errors", "unassigned_learners", "advisor_caseload", "assessor_activity",
    "daily_submissions", "moderation_candidates", "incomplete_rpl", "incorrect_goals",
    "learner_goals", "group_backlog_bands", "notification_drafts", "queue_action_links",
    "attempt_facts", "learner_attributes", "learner_advisor", "category_tree_courses",
    "learner_curriculum_status", "people_feed_parse", "activity_feed_parse", "people_match",
    "supervisor_pick", "supervisor_slot_writes", "activity_resolution", "position_grants",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize(
    "name, column",
    [
        ("first_attempt_queue", "timefinish"),
        ("resit_queue", "timefinish"),
        ("assessor_activity", "timecreated"),
        ("recent_on_hold", "timemodified"),
    ],
)
def test_time_bound_reaches_scan(spark, tiny, name, column):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and column in line]
    assert pushed, f"{name}: no pushed filter on {column}"


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(jobs.daily_submissions(spark, tiny))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "attempts" in line]
    assert scans and all("sumgrades" not in line for line in scans)
