"""Recognition of prior learning (RPL) from the CRM activity feed.

Each valid activity record is resolved to a course, user, quiz module and
completion criterion; the first lookup that misses rejects it. Resolved
records (the last per user and criterion) are compared with the current
completion state and either grant credit (module complete, criterion marked
with the integration's marker), revoke credit the integration granted
earlier, or change nothing. Credit entered by hand is never revoked.

Every lookup is a left equi-join to a table reduced to one id per key
(lowest id wins), so a record never multiplies and a lookup costs one join,
not one query per record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.operators.relational import assign_new_ids, latest_per_key, newer_than
from markflow.sources.feeds import parse_activities


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _lowest_by(df: DataFrame, key, name: str) -> DataFrame:
    return df.groupBy(key.alias("_key")).agg(F.min("id").alias(name))


def completion_criteria(state: DataFrame) -> DataFrame:
    """The course completion criteria that exist: distinct (course,
    criteriaid) pairs of the learner state. Partial aggregation keeps the
    shuffle to one row per criterion and task; the result is bounded by the
    quiz catalogue."""
    return (
        state.where(F.col("criterion").isNotNull())
        .select(F.col("criterion.course").alias("courseid"), F.col("criterion.criteriaid").alias("_cmid"))
        .distinct()
        .withColumn("_has_criterion", F.lit(True))
    )


def resolve_activities(
    valid: DataFrame, courses: DataFrame, quizzes: DataFrame, users: DataFrame, state: DataFrame
) -> DataFrame:
    """One row per valid record: courseid, userid, quiz, criteriaid and the
    reason of the first miss (null when fully resolved). Text matches ignore
    case. An empty external id never matches, so the lookup falls back to the
    course code or username. The criterion is the quiz's course module, and
    must exist as a completion criterion of the course."""
    c_id = _lowest_by(courses.where(_nonempty("idnumber")), F.lower("idnumber"), "_c_id")
    c_code = _lowest_by(courses, F.lower("shortname"), "_c_code")
    live = users.where(F.col("deleted") == 0)
    u_id = _lowest_by(live.where(_nonempty("idnumber")), F.lower("idnumber"), "_u_id")
    u_name = _lowest_by(live, F.lower("username"), "_u_name")
    parts = F.split(F.col("activity_type"), "_", -1)
    rows = (
        valid.join(c_id, F.lower("course_id") == F.col("_key"), "left").drop("_key")
        .join(c_code, F.lower("course_code") == F.col("_key"), "left").drop("_key")
        .join(u_id, F.lower("person_id") == F.col("_key"), "left").drop("_key")
        .join(u_name, F.lower("person_username") == F.col("_key"), "left").drop("_key")
        .withColumns(
            {
                "courseid": F.coalesce("_c_id", "_c_code"),
                "userid": F.coalesce("_u_id", "_u_name"),
                "_nparts": F.size(parts),
                "module": F.lower(F.try_element_at(parts, F.lit(2))),
                "_name_key": F.lower(F.trim("activity_name")),
            }
        )
    )
    q = quizzes.groupBy(
        F.col("course").alias("courseid"), F.lower(F.trim("name")).alias("_name_key")
    ).agg(F.min("id").alias("quiz"), F.min_by("cmid", "id").alias("_cmid"))
    rows = rows.join(q, ["courseid", "_name_key"], "left").join(
        completion_criteria(state), ["courseid", "_cmid"], "left"
    )
    reason = (
        F.when(F.col("courseid").isNull(), F.lit("course not found"))
        .when(F.col("userid").isNull(), F.lit("user not found"))
        .when(F.coalesce(F.col("_nparts") != 2, F.lit(True)), F.lit("bad type"))
        .when(F.coalesce(F.col("module") != "quiz", F.lit(True)), F.lit("module not found"))
        .when(F.col("quiz").isNull(), F.lit("activity not found"))
        .when(F.col("_has_criterion").isNull(), F.lit("criterion not found"))
    )
    return rows.withColumn("reason", reason).withColumn(
        "criteriaid", F.when(F.col("_has_criterion"), F.col("_cmid"))
    )


def decide_rpl(
    resolved: DataFrame,
    state: DataFrame,
    now: int,
    marker: str = config.RPL_MARKER,
    enabled: Sequence[str] = config.RPL_ENABLED_MODULES,
) -> DataFrame:
    """Grant, revoke or leave credit, first match wins:
    complete and ours -> no_change; not complete and not ours -> no_change;
    module type not enabled -> rejected; complete -> granted; else revoked."""
    current = state.select(
        "userid", "quiz", F.col("criterion.rpl").alias("current_rpl"),
        F.col("criterion.course").alias("criterion_course"),
    )
    rows = resolved.join(current, ["userid", "quiz"], "left")
    complete = F.col("status_norm") == "complete"
    ours = F.coalesce(F.col("current_rpl") == F.lit(marker), F.lit(False))
    result = (
        F.when(complete & ours, F.lit("no_change"))
        .when(~complete & ~ours, F.lit("no_change"))
        .when(~F.col("module").isin(list(enabled)), F.lit("rejected"))
        .when(complete, F.lit("granted"))
        .otherwise(F.lit("revoked"))
    )
    rows = rows.withColumn("result", result)
    granted = F.col("result") == "granted"
    revoked = F.col("result") == "revoked"
    return rows.select(
        "seq",
        "userid",
        "criteriaid",
        "courseid",
        "quiz",
        "result",
        F.when(granted, F.lit(1)).when(revoked, F.lit(0)).cast("int").alias("completionstate"),
        F.when(granted, F.lit(marker)).cast("string").alias("rpl"),
        F.when(granted, F.lit(now)).cast("bigint").alias("timecompleted"),
    )


def module_changes(decisions: DataFrame, now: int) -> DataFrame:
    """Module completion rows to write: complete at ``now`` on a grant;
    incomplete on a revoke (its completion time is still set to ``now``)."""
    return decisions.where(F.col("result").isin("granted", "revoked")).select(
        "userid",
        F.col("criteriaid").alias("coursemoduleid"),
        "completionstate",
        F.lit(now).cast("bigint").alias("timecompleted"),
        F.lit(now).cast("bigint").alias("timemodified"),
    )


def criterion_changes(decisions: DataFrame, now: int, marker: str = config.RPL_MARKER) -> DataFrame:
    """Criterion completion rows to write: the marker and completion on a
    grant; on a revoke credit, grade and time cleared, status in progress and
    re-aggregation requested."""
    granted = F.col("result") == "granted"
    return decisions.where(F.col("result").isin("granted", "revoked")).select(
        "userid",
        F.col("courseid").alias("course"),
        "criteriaid",
        F.when(granted, F.lit(marker)).cast("string").alias("rpl"),
        F.lit(None).cast("decimal(10,5)").alias("rplgrade"),
        F.when(granted, F.lit(now)).cast("bigint").alias("timecompleted"),
        F.when(~granted, F.lit(now)).cast("bigint").alias("reaggregate"),
        F.when(granted, F.lit(1)).otherwise(F.lit(0)).alias("status"),
    )


def rpl_events(decisions: DataFrame, now: int) -> DataFrame:
    return decisions.where(F.col("result").isin("granted", "revoked")).select(
        F.when(F.col("result") == "granted", F.lit("rpl_created")).otherwise(F.lit("rpl_deleted")).alias("event"),
        "userid",
        F.col("criteriaid").alias("objectid"),
        F.lit(now).cast("bigint").alias("time"),
    )


def state_changes(state: DataFrame, decisions: DataFrame, now: int, marker: str = config.RPL_MARKER) -> DataFrame:
    """The decisions as changed rows of the learner state: criterion credit and
    module completion replaced for granted and revoked pairs."""
    changed = decisions.where(F.col("result").isin("granted", "revoked")).select(
        "userid", "quiz", "result", "courseid", "criteriaid"
    )
    rows = state.join(changed, ["userid", "quiz"])
    granted = F.col("result") == "granted"
    crit, comp = F.col("criterion"), F.col("completion")
    new_criterion = F.struct(
        F.coalesce(crit["id"], F.lit(None).cast("bigint")).alias("id"),
        F.coalesce(crit["course"], F.col("courseid")).alias("course"),
        F.coalesce(crit["criteriaid"], F.col("criteriaid")).alias("criteriaid"),
        F.when(granted, F.lit(marker)).cast("string").alias("rpl"),
        F.when(granted, crit["rplgrade"]).cast("decimal(10,5)").alias("rplgrade"),
        F.when(granted, F.lit(now)).cast("bigint").alias("timecompleted"),
        F.when(~granted, F.lit(now)).otherwise(crit["reaggregate"]).cast("bigint").alias("reaggregate"),
        F.when(granted, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("status"),
    )
    new_completion = F.struct(
        comp["id"].alias("id"),
        F.when(granted, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("completionstate"),
        F.coalesce(comp["viewed"], F.lit(0)).cast("int").alias("viewed"),
        F.lit(now).cast("bigint").alias("timemodified"),
        F.lit(now).cast("bigint").alias("timecompleted"),
        comp["reaggregate"].alias("reaggregate"),
    )
    updated = rows.select(
        "id", "userid", "quiz", "grade", "override",
        new_completion.alias("completion"), new_criterion.alias("criterion"), F.lit("update").alias("op"),
    )
    # A grant for a pair with no record yet creates one, so that the next run
    # sees the credit and changes nothing.
    fresh = changed.where(granted).join(state.select("userid", "quiz"), ["userid", "quiz"], "left_anti")
    max_id = state.agg(F.max("id").alias("m")).first()["m"] or 0
    created = assign_new_ids(fresh, ["userid", "quiz"], int(max_id)).select(
        "id",
        "userid",
        "quiz",
        F.lit(None).cast(updated.schema["grade"].dataType).alias("grade"),
        F.lit(None).cast(updated.schema["override"].dataType).alias("override"),
        F.struct(
            F.lit(None).cast("bigint").alias("id"),
            F.lit(1).alias("completionstate"),
            F.lit(0).alias("viewed"),
            F.lit(now).cast("bigint").alias("timemodified"),
            F.lit(now).cast("bigint").alias("timecompleted"),
            F.lit(None).cast("bigint").alias("reaggregate"),
        ).cast(updated.schema["completion"].dataType).alias("completion"),
        F.struct(
            F.lit(None).cast("bigint").alias("id"),
            F.col("courseid").alias("course"),
            F.col("criteriaid"),
            F.lit(marker).alias("rpl"),
            F.lit(None).cast("decimal(10,5)").alias("rplgrade"),
            F.lit(now).cast("bigint").alias("timecompleted"),
            F.lit(None).cast("bigint").alias("reaggregate"),
            F.lit(1).alias("status"),
        ).cast(updated.schema["criterion"].dataType).alias("criterion"),
        F.lit("insert").alias("op"),
    )
    return updated.unionByName(created)


class RplSync:
    """Every table one batch of the prior-learning sync produces, built on
    first use. ``stage(name, df)`` may materialise the resolution and the
    decisions, which every output derives from."""

    def __init__(
        self,
        feed: DataFrame,
        courses: DataFrame,
        quizzes: DataFrame,
        users: DataFrame,
        state: DataFrame,
        now: int = config.DEFAULT_NOW,
        marker: str = config.RPL_MARKER,
        enabled: Sequence[str] = config.RPL_ENABLED_MODULES,
        stage=lambda name, df: df,
        applied: DataFrame | None = None,
    ):
        self.feed, self.courses, self.quizzes, self.users, self.state = feed, courses, quizzes, users, state
        self.now, self.marker, self.enabled, self.stage = now, marker, tuple(enabled), stage
        self.applied = applied

    @cached_property
    def parsed(self) -> DataFrame:
        """A caller that makes several tables of these sets them to a stored copy."""
        return parse_activities(self.feed).dropDuplicates(["seq"])

    @cached_property
    def resolved_all(self) -> DataFrame:
        valid = self.parsed.where(F.col("valid"))
        return self.stage(
            "resolution", resolve_activities(valid, self.courses, self.quizzes, self.users, self.state)
        )

    @cached_property
    def resolution(self) -> DataFrame:
        return self.resolved_all.select("seq", "courseid", "userid", "quiz", "criteriaid", "reason")

    @cached_property
    def decisions(self) -> DataFrame:
        resolved = self.resolved_all.where(F.col("reason").isNull())
        pair = ["userid", "criteriaid"]
        latest = newer_than(latest_per_key(resolved, pair, "seq"), self.applied, pair, "seq")
        return self.stage("decisions", decide_rpl(latest, self.state, self.now, self.marker, self.enabled))

    @cached_property
    def module_changes(self) -> DataFrame:
        return module_changes(self.decisions, self.now)

    @cached_property
    def criterion_changes(self) -> DataFrame:
        return criterion_changes(self.decisions, self.now, self.marker)

    @cached_property
    def events(self) -> DataFrame:
        return rpl_events(self.decisions, self.now)

    @cached_property
    def state_changes(self) -> DataFrame:
        return state_changes(self.state, self.decisions, self.now, self.marker)

    @cached_property
    def outcomes(self) -> DataFrame:
        res = self.resolved_all.select(
            "seq", F.col("reason").alias("_miss"), F.col("userid").alias("_uid"), F.col("criteriaid").alias("_cid")
        )
        dec = self.decisions.select("seq", "result")
        o = (
            self.parsed.select("seq", "record_id", "valid", "is_object", "missing")
            .join(res, "seq", "left")
            .join(dec, "seq", "left")
        )
        outcome = (
            F.when(~F.col("valid"), F.lit("invalid"))
            .when(F.col("_miss").isNotNull(), F.lit("rejected"))
            .when(F.col("result").isNull(), F.lit("superseded"))
            .otherwise(F.col("result"))
        )
        invalid_reason = F.when(~F.col("is_object"), F.lit("not an object")).otherwise(
            F.try_element_at("missing", F.lit(1))
        )
        return o.withColumn("outcome", outcome).select(
            "seq",
            "record_id",
            "outcome",
            F.when(F.col("outcome") == "invalid", invalid_reason)
            .when(F.col("_miss").isNotNull(), F.col("_miss"))
            .when(F.col("outcome") == "rejected", F.lit("rpl disabled"))
            .alias("reason"),
            F.col("_uid").alias("userid"),
            F.col("_cid").alias("criteriaid"),
            F.col("outcome").isin("rejected", "invalid").alias("alert"),
        )


def rpl_sync(
    feed: DataFrame,
    courses: DataFrame,
    quizzes: DataFrame,
    users: DataFrame,
    state: DataFrame,
    now: int = config.DEFAULT_NOW,
    marker: str = config.RPL_MARKER,
    enabled: Sequence[str] = config.RPL_ENABLED_MODULES,
    stage=lambda name, df: df,
    applied: DataFrame | None = None,
) -> RplSync:
    """One batch of the prior-learning sync against the current learner state.
    ``applied`` holds the last ``seq`` that earlier batches decided per learner
    and criterion."""
    return RplSync(feed, courses, quizzes, users, state, now, marker, enabled, stage, applied)
