"""Entry points: one function per job, taking a session and the folder that
holds the site's tables, and returning the job's DataFrame.

Each uses the site defaults of :mod:`markflow.config`. Schedulers call these;
analysts wanting other parameters call the plan functions directly with a
:class:`~markflow.sources.tables.Tables`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markflow import config
from markflow.operators import facts, learners
from markflow.plans import (
    actions, activity, audits, chances, dashboards, employers, history, lockouts, lookalikes, national, overnight, queues, severity, supervision, sync_runs,
)
from markflow.plans import people_sync as people_sync_plan
from markflow.plans import rpl_sync as rpl_sync_plan
from markflow.plans import supervisor_sync as supervisor_sync_plan
from markflow.session import new_run_folder, work_dir
from markflow.sources import bucketed, feeds
from markflow.sources.tables import load_tables
from markflow.streaming import course_activity
from markflow.streaming import feeds as stream_feeds

# Sample parameters for the single-person reports when run unattended: the
# first rostered assessor, the first advisor id and the first learner id of
# the sample site.
SAMPLE_ASSESSOR = 1
SAMPLE_ADVISOR = 50
SAMPLE_LEARNER = 1000000
SAMPLE_CATEGORY_ROOT = None


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


# Marking queues -----------------------------------------------------------
def first_attempt_queue(spark: SparkSession, location: str) -> DataFrame:
    return queues.first_attempt_queue(_t(spark, location), config.DEFAULT_NOW)


def resit_queue(spark: SparkSession, location: str) -> DataFrame:
    return queues.resit_queue(_t(spark, location), config.DEFAULT_NOW)


def recently_marked(spark: SparkSession, location: str) -> DataFrame:
    return queues.recently_marked(_t(spark, location), SAMPLE_ASSESSOR, config.DEFAULT_NOW)


def first_attempt_backlog(spark: SparkSession, location: str) -> DataFrame:
    return queues.first_attempt_backlog(_t(spark, location), config.DEFAULT_NOW)


# National and audit queues --------------------------------------------------
def national_queue(spark: SparkSession, location: str) -> DataFrame:
    return national.national_queue(_t(spark, location), config.DEFAULT_NOW)


def national_marked(spark: SparkSession, location: str) -> DataFrame:
    return national.national_marked(_t(spark, location))


def category_queue(spark: SparkSession, location: str) -> DataFrame:
    return national.category_queue(_t(spark, location), config.DEFAULT_NOW)


def overdue_attempts(spark: SparkSession, location: str) -> DataFrame:
    return national.overdue_attempts(_t(spark, location), config.DEFAULT_NOW)


def all_written_attempts(spark: SparkSession, location: str) -> DataFrame:
    return national.all_written_attempts(_t(spark, location))


def missing_overrides(spark: SparkSession, location: str) -> DataFrame:
    return national.missing_overrides(_t(spark, location))


# Lock-outs ------------------------------------------------------------------
def locked_out(spark: SparkSession, location: str) -> DataFrame:
    return lockouts.locked_out(_t(spark, location), config.DEFAULT_NOW, SAMPLE_CATEGORY_ROOT)


def locked_on_hold(spark: SparkSession, location: str) -> DataFrame:
    return lockouts.locked_on_hold(_t(spark, location))


def recent_on_hold(spark: SparkSession, location: str) -> DataFrame:
    return lockouts.recent_on_hold(_t(spark, location), config.DEFAULT_NOW)


# Audits and learner reports ---------------------------------------------------
def completion_errors(spark: SparkSession, location: str) -> DataFrame:
    return audits.completion_errors(_t(spark, location))


def unassigned_learners(spark: SparkSession, location: str) -> DataFrame:
    return audits.unassigned_learners(_t(spark, location), config.DEFAULT_NOW)


def advisor_caseload(spark: SparkSession, location: str) -> DataFrame:
    return audits.advisor_caseload(_t(spark, location), SAMPLE_ADVISOR, config.DEFAULT_NOW)


def incomplete_rpl(spark: SparkSession, location: str) -> DataFrame:
    return audits.incomplete_rpl(_t(spark, location))


def incorrect_goals(spark: SparkSession, location: str) -> DataFrame:
    return audits.incorrect_goals(_t(spark, location))


def learner_goals(spark: SparkSession, location: str) -> DataFrame:
    return audits.learner_goals(_t(spark, location), SAMPLE_LEARNER, 0)


def learner_curriculum_status(spark: SparkSession, location: str) -> DataFrame:
    return audits.learner_curriculum_status(_t(spark, location))


# Activity -------------------------------------------------------------------
def assessor_activity(spark: SparkSession, location: str) -> DataFrame:
    return activity.assessor_activity(_t(spark, location), config.DEFAULT_NOW)


def daily_submissions(spark: SparkSession, location: str) -> DataFrame:
    return activity.daily_submissions(_t(spark, location))


def moderation_candidates(spark: SparkSession, location: str) -> DataFrame:
    return activity.moderation_candidates(_t(spark, location), config.DEFAULT_NOW)


# Dashboards -------------------------------------------------------------------
def assessor_dashboard_counts(spark: SparkSession, location: str) -> DataFrame:
    return dashboards.assessor_dashboard_counts(_t(spark, location), config.DEFAULT_NOW)


def daily_check_counts(spark: SparkSession, location: str) -> DataFrame:
    return dashboards.daily_check_counts(_t(spark, location), config.DEFAULT_NOW)


def group_backlog_bands(spark: SparkSession, location: str) -> DataFrame:
    return dashboards.group_backlog_bands(_t(spark, location), config.DEFAULT_NOW)


def notification_drafts(spark: SparkSession, location: str) -> DataFrame:
    return actions.notification_drafts(_t(spark, location), config.DEFAULT_NOW)


def queue_action_links(spark: SparkSession, location: str) -> DataFrame:
    return actions.queue_action_links(_t(spark, location), config.DEFAULT_NOW)


def assessor_worklist(spark: SparkSession, location: str) -> DataFrame:
    return actions.assessor_worklist(_t(spark, location), config.DEFAULT_NOW)


# Building blocks ------------------------------------------------------------------
def attempt_facts(spark: SparkSession, location: str) -> DataFrame:
    """The attempt fact table the queue reports are built on. Its two growing
    tables are stored in buckets on the way; reports on the tables that
    ``bucketed.open_stored`` gives for the same folder join them without a shuffle."""
    return facts.attempt_facts(bucketed.store(_t(spark, location), new_run_folder(spark, "attempt_facts")))


def learner_attributes(spark: SparkSession, location: str) -> DataFrame:
    return learners.learner_attributes(_t(spark, location))


def learner_advisor(spark: SparkSession, location: str) -> DataFrame:
    return learners.learner_advisor(_t(spark, location))


def category_tree_courses(spark: SparkSession, location: str, root: int = 3) -> DataFrame:
    return learners.category_tree_courses(_t(spark, location), root)


# Feed parsing and the people sync, step by step --------------------------------------
# Each step returns the plan of that step over the whole feed, as the full
# sync computes it. Tables that steps share are written to the work folder.
def _staging(spark: SparkSession, job: str):
    """Where a step job writes the sync's shared intermediate tables, so the
    step reads them once instead of recomputing them per use."""
    return sync_runs.RunFolder(spark, f"{work_dir(spark)}/{job}", "run", _run_id()).stage


def _people(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW, staged: bool = True):
    t = _t(spark, location)
    stage = _staging(spark, "people_steps") if staged else people_sync_plan._identity_stage
    return people_sync_plan.people_sync(
        t.people_feed, t.lms_users, t.profile_data, t.role_holders, now, stage=stage
    )


def _quarantined(spark: SparkSession, job: str, parsed: DataFrame) -> DataFrame:
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/{job}", "run", _run_id())
    parsed = run.write("records", parsed)
    run.write("quarantine", parsed.where(~F.col("valid")))
    return parsed


def people_feed_parse(spark: SparkSession, location: str) -> DataFrame:
    """Typed person records; those that are not valid are also quarantined."""
    return _quarantined(spark, "people_feed_parse", feeds.parse_people(_t(spark, location).people_feed))


def activity_feed_parse(spark: SparkSession, location: str) -> DataFrame:
    """Typed activity records; those that are not valid are also quarantined."""
    parsed = feeds.parse_activities(_t(spark, location).activity_feed)
    return _quarantined(spark, "activity_feed_parse", parsed).drop("received")


def feed_changed_since(spark: SparkSession, location: str, last_sync: int = config.DEFAULT_LAST_SYNC) -> DataFrame:
    return feeds.changed_since(feeds.parse_people(_t(spark, location).people_feed), last_sync)


def people_normalise(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location, staged=False).normalised.select(
        "seq", "person_id", "username", "email", "firstname", "lastname", "auth", "suspended", "status_warning"
    )


def people_match(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location, staged=False).matches.select("seq", "person_id", "userid", "tier")


def new_person_validation(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).validation.select("seq", "person_id", "valid", "reason")


def user_creates(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).creates.drop("seq")


def user_changes(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).changes


def user_snapshot_apply(spark: SparkSession, location: str) -> DataFrame:
    """The people sync's inserts and updates applied to the user table,
    written as a new snapshot in a folder of its own."""
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/user_snapshots", "run", _run_id())
    snapshot = run.write("users", _people(spark, location).users_snapshot)
    return snapshot.select("id", "username", "idnumber", "email", "suspended", "deleted")


def id_map_changes(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).id_map


def profile_field_changes(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).profile_changes


def supervisor_pick(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).supervisor_picks.select("seq", "learner_id", "supervisor_id", "supervisor_ext")


def supervisor_slot_writes(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).slot_writes


def verifier_role_grants(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).verifier_grants


def single_slot_writes(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location).single_slot


def principal_name_alignment(spark: SparkSession, location: str) -> DataFrame:
    return _people(spark, location, staged=False).principal_names


# Whole syncs, writing their tables ---------------------------------------------------
def _run_id() -> str:
    return uuid.uuid4().hex[:12]


def people_sync(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Reconcile the people feed; writes the new user, profile and role
    snapshots, the change tables, events and outcomes (partitioned by run)
    below the work folder, and returns this run's outcomes."""
    t = _t(spark, location)
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/people_sync", "run", _run_id())
    result = sync_runs.run_people_sync(t.people_feed, t.lms_users, t.profile_data, t.role_holders, run, now)
    return result.outcomes


def supervisor_sync(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Reconcile supervisor role holders with the feed's agents; writes the
    new role snapshot and the positions of added supervisors."""
    t = _t(spark, location)
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/supervisor_sync", "run", _run_id())
    return sync_runs.run_supervisor_sync(t.people_feed, t.lms_users, t.role_holders, run, now).ops.select(
        "learner_id", "holder_id", "op"
    )


def position_grants(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    ops = supervisor_sync_plan.reconcile_supervisors(
        supervisor_sync_plan.latest_valid_people(t.people_feed), t.lms_users, t.role_holders
    )
    return supervisor_sync_plan.position_grants(ops, t.lms_users)


def _rpl(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW, staged: bool = True):
    t = _t(spark, location)
    stage = _staging(spark, "rpl_steps") if staged else (lambda name, df: df)
    return rpl_sync_plan.rpl_sync(
        t.activity_feed, t.courses, t.quizzes, t.lms_users, t.quiz_state, now, stage=stage
    )


def activity_resolution(spark: SparkSession, location: str) -> DataFrame:
    return _rpl(spark, location, staged=False).resolution


def rpl_decisions(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Grant and revoke decisions; writes the module and criterion
    completion change tables."""
    r = _rpl(spark, location, now)
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/rpl_decisions", "run", _run_id())
    decisions = run.write("decisions", r.decisions)
    run.write("module_completion_changes", rpl_sync_plan.module_changes(decisions, now))
    run.write("criterion_completion_changes", rpl_sync_plan.criterion_changes(decisions, now))
    return decisions.select("seq", "userid", "criteriaid", "result", "completionstate", "rpl", "timecompleted")


def rpl_sync(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Grant or revoke prior-learning credit from the activity feed; writes
    the completion change tables, credit events, the new learner state and
    the outcomes."""
    t = _t(spark, location)
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/rpl_sync", "run", _run_id())
    result = sync_runs.run_rpl_sync(
        t.activity_feed, t.courses, t.quizzes, t.lms_users, t.quiz_state, run, now
    )
    return result.outcomes.select("seq", "record_id", "outcome", "reason", "userid", "criteriaid", "alert")


def sync_replay_audit(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Replays the people sync over the tables it wrote and flags every record
    that the replay would still create or update."""
    t, place = _t(spark, location), f"{work_dir(spark)}/sync_replay_audit/{_run_id()}"
    first, second = (sync_runs.RunFolder(spark, place, "run", n) for n in ("first", "second"))
    ran = sync_runs.run_people_sync(t.people_feed, t.lms_users, t.profile_data, t.role_holders, first, now)
    again = sync_runs.run_people_sync(t.people_feed, ran.users, ran.profile, ran.roles, second, now)
    return sync_runs.replay_audit(ran.outcomes, again.outcomes)


def change_events(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Events of both syncs' real changes, appended to the event table."""
    events = _people(spark, location, now, staged=False).events.unionByName(
        _rpl(spark, location, now, staged=False).events
    )
    run = sync_runs.RunFolder(spark, f"{work_dir(spark)}/change_events", "run", _run_id())
    return run.write("events", events.dropDuplicates(["event", "userid", "objectid"]))


def sync_outcome_summary(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    t = _t(spark, location)
    return sync_runs.outcome_summary(
        _people(spark, location, now, staged=False).outcomes,
        _rpl(spark, location, now, staged=False).outcomes,
        t.people_feed,
        t.activity_feed,
    )


def overnight_refresh(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Runs the three syncs in turn and shows how the daily checks change. The
    site's tables stay as they are."""
    t = _t(spark, location)
    after = overnight.refresh(t, new_run_folder(spark, "overnight_refresh"), now)
    return overnight.compare_checks(t, after, now)


# Streams ------------------------------------------------------------------------------
def people_sync_stream(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    """The people sync over the feed folder read as a stream, in a fresh
    stream folder (checkpoint and per-batch tables)."""
    t = _t(spark, location)
    root = f"{work_dir(spark)}/people_sync_stream/{_run_id()}"
    return stream_feeds.people_sync_stream(
        spark, f"{location}/people_feed.parquet", t.lms_users, t.profile_data, t.role_holders, root, now
    )


def rpl_sync_stream(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    t = _t(spark, location)
    root = f"{work_dir(spark)}/rpl_sync_stream/{_run_id()}"
    return stream_feeds.rpl_sync_stream(
        spark, f"{location}/activity_feed.parquet", t.courses, t.quizzes, t.lms_users, t.quiz_state, root, now
    )


def supervisor_sync_stream(spark: SparkSession, location: str, now: int = config.DEFAULT_NOW) -> DataFrame:
    t = _t(spark, location)
    root = f"{work_dir(spark)}/supervisor_sync_stream/{_run_id()}"
    return stream_feeds.supervisor_sync_stream(
        spark, f"{location}/people_feed.parquet", t.lms_users, t.role_holders, root, now
    )


def course_activity_stream(spark: SparkSession, location: str) -> DataFrame:
    """Daily activity per course, from the event log read as a stream."""
    root = f"{work_dir(spark)}/course_activity_stream/{_run_id()}"
    return course_activity.course_activity_stream(spark, f"{location}/activity_log.parquet", root)


def new_account_lookalikes(spark: SparkSession, location: str) -> DataFrame:
    new = _people(spark, location).validation.where("valid")
    return lookalikes.new_account_lookalikes(new, _t(spark, location).lms_users)


def employer_progress(spark: SparkSession, location: str) -> DataFrame:
    return employers.employer_progress(_t(spark, location))


def person_history(spark: SparkSession, location: str) -> DataFrame:
    return history.person_history(_t(spark, location).people_feed)


def supervision_reach(spark: SparkSession, location: str) -> DataFrame:
    return supervision.supervision_reach(_t(spark, location).role_holders)


def marking_turnaround(spark: SparkSession, location: str) -> DataFrame:
    return activity.marking_turnaround(_t(spark, location))


def assessor_severity(spark: SparkSession, location: str) -> DataFrame:
    return severity.assessor_severity(_t(spark, location))


def pass_chances(spark: SparkSession, location: str) -> DataFrame:
    return chances.pass_chances(_t(spark, location), config.CHANCES_FROM)


def assessor_errors_by_group(spark: SparkSession, location: str) -> DataFrame:
    return audits.assessor_errors_by_group(_t(spark, location))


def goal_removals(spark: SparkSession, location: str) -> DataFrame:
    return audits.goal_removals(_t(spark, location))


def duplicate_accounts(spark: SparkSession, location: str) -> DataFrame:
    return audits.duplicate_accounts(_t(spark, location))
