"""Dashboard counts: how many rows each queue or check holds.

The assessors' queues are all sets of attempts. One pass over the attempts marks
each with the reports it belongs to and counts the marks per assessor group and
course; the few counts are then routed to the assessors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.functions.columns import group_code
from markflow.functions.predicates import newer_than, not_demo_name, on_hold
from markflow.operators.facts import attempt_rows, learner_quiz_state
from markflow.operators.learners import learner_group
from markflow.operators.routing import route_to_assessors, rules_frame
from markflow.plans import audits, lockouts, national, queues
from markflow.plans.common import group_is, real_learner
from markflow.sources.storage import cut_lineage

VIEWER_REPORTS = (
    "first_attempt_queue",
    "resit_queue",
    "recently_marked",
    "first_attempt_backlog",
    "national_queue",
    "locked_out",
    "locked_on_hold",
    "missing_overrides",
)
DAILY_CHECKS = (
    "incomplete_rpl",
    "incorrect_goals",
    "completion_errors",
    "unassigned_learners",
    "missing_overrides",
)


def _count(df: DataFrame, report: str) -> DataFrame:
    """One row: the report's name and its row count (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(report).alias("report"), "rows"
    )


def _markers(t, viewers: list[int], now: int) -> DataFrame:
    """Which of ``viewers`` wrote a grade for a learner's quiz, and when."""
    written = t.grade_history.where(
        F.col("usermodified").isin(viewers) & newer_than("timemodified", now, config.MARKED_WINDOW)
    ).withColumnRenamed("itemid", "gradeitemid")
    quizzes = t.quizzes.select("gradeitemid", F.col("id").alias("quiz"))
    return written.join(quizzes, "gradeitemid").groupBy("userid", "quiz").agg(
        F.collect_set(F.struct("timemodified", "usermodified")).alias("written_grades")
    )


def _attempt_marks(t, viewers: list[int], now: int) -> DataFrame:
    """One row per attempt and report that may show it, by all but its learner (and
    per marker, for what was marked recently).

    Attempts meet the learner's records and the grades written in one shuffle, which
    carries no attempt that the reports leave out anyway, and no feedback texts."""
    state = learner_quiz_state(t).withColumn("feedback", F.when(on_hold(), F.lit("on hold")))
    finished = F.col("written") & (F.col("timefinish") != 0)
    rows = (
        attempt_rows(t).where(finished | (~F.col("written") & (F.col("attempt") > 3)))
        .join(state, ["userid", "quiz"], "left")
        .join(_markers(t, viewers, now), ["userid", "quiz"], "left")
    )
    reports = {
        "first_attempt_queue": queues.first_awaits_marking(now, config.QUEUE_WINDOW),
        "resit_queue": queues.resit_awaits_marking(now, config.QUEUE_WINDOW),
        "first_attempt_backlog": queues.first_awaits_marking(now, config.BACKLOG_WINDOW),
        "national_queue": national.is_open(),
        "locked_out": lockouts.is_locked_out(),
        "locked_on_hold": lockouts.is_locked_on_hold(),
        "missing_overrides": national.lacks_override(),
    }
    mark = lambda report, marker: F.struct(F.lit(report).alias("report"), marker.cast("bigint").alias("marker"))
    shown = F.array_compact(F.array(*[F.when(F.col("has_grade") & c, mark(r, F.lit(None))) for r, c in reports.items()]))
    same_second = F.filter("written_grades", lambda g: g["timemodified"] == F.col("timemodified"))
    marked = F.when(
        queues.was_marked(now, config.MARKED_WINDOW), F.transform(same_second, lambda g: mark("recently_marked", g["usermodified"]))
    )
    return rows.select("userid", "course_id", F.inline(F.concat(shown, F.coalesce(marked, F.array()))))


def _learners(t) -> DataFrame:
    """One row per user with all that the reports ask of a learner."""
    courses_with = lambda status: F.transform(F.filter("enrolments", lambda e: status(e["status"])), lambda e: e["courseid"])
    users = t.lms_users.select(
        F.col("id").alias("userid"), "firstname", "suspended", F.array_distinct("programmes").alias("programmes"),
        F.array_except(courses_with(lambda s: s == 0), courses_with(lambda s: s < 0)).alias("enrolled"),
    )
    return users.join(learner_group(t), "userid", "left")


def report_marks(t, viewers: list[int], now: int = config.DEFAULT_NOW) -> DataFrame:
    """How many rows each report has per assessor group and course (and per
    marker, for what was marked recently). Attempts are read once. What they count
    for is known before they meet their learners, whose programmes are looked up
    where the learners are, without another shuffle."""
    active, enrolled = F.col("suspended") == 0, F.array_contains("enrolled", F.col("course_id"))
    in_group = group_code("group_text").isNotNull()
    names, taught = F.col("names"), F.col("names_taught")
    # Which learners a report shows, and its rows per attempt by their programmes: a
    # report that shows the programme has one for each name.
    rows_of = {
        "first_attempt_queue": (active & in_group, (names > 0).cast("int")),
        "resit_queue": (active & in_group, (names > 0).cast("int")),
        "first_attempt_backlog": (active & queues.in_assessor_group(), (names > 0).cast("int")),
        "recently_marked": (F.col("group_text").isNotNull(), F.lit(1)),
        "national_queue": (active & real_learner() & group_is(config.NATIONAL_GROUP), names),
        "locked_out": (active & not_demo_name() & enrolled, F.col("real_taught").cast("int")),
        "locked_on_hold": (active & real_learner() & enrolled, F.col("real").cast("int")),
        "missing_overrides": (active & real_learner(), taught),
    }
    by_report = lambda part: F.coalesce(*[F.when(F.col("report") == r, both[part]) for r, both in rows_of.items()])
    key = ["userid", "course_id", "report", "marker", "group_text"]
    counted = (
        _attempt_marks(t, viewers, now).join(_learners(t), "userid").where(by_report(0))
        .groupBy(*key, "programmes").agg(F.count(F.lit(1)).alias("attempts"))
    )
    programmes = t.programmes.select(F.col("id").alias("programid"), F.col("fullname").alias("programme"), "courses")
    teaches, real = F.coalesce(F.array_contains("courses", F.col("course_id")), F.lit(False)), F.col("programme") != config.DEMO_PROGRAMME
    named = (
        counted.select(*key, "attempts", F.explode("programmes").alias("programid")).join(programmes, "programid")
        .groupBy(*key, "attempts", "programme").agg(F.max(teaches).alias("teaches"))
    )
    per_learner = named.groupBy(*key, "attempts").agg(
        F.count("programme").alias("names"),
        F.count_if(F.col("programme").isNotNull() & F.col("teaches")).alias("names_taught"),
        F.coalesce(F.max(real), F.lit(False)).alias("real"),
        F.coalesce(F.max(real & F.col("teaches")), F.lit(False)).alias("real_taught"),
    )
    return (
        per_learner.withColumns({"group_num": group_code("group_text"), "group_key": F.upper(F.trim("group_text"))})
        .groupBy("report", "course_id", "group_num", "group_key", "marker")
        .agg(F.sum(F.col("attempts") * by_report(1)).alias("rows"))
    )


def assessor_dashboard_counts(
    t,
    now: int = config.DEFAULT_NOW,
    viewers: Iterable[int] = config.ROSTER,
) -> DataFrame:
    """Row counts of each assessor's queues, with an empty-queue flag.

    One row per (viewer, report). The national and lock-out reports are the
    same for every viewer; the backlog count is the viewer's own group.
    """
    viewers = list(viewers)
    marks = cut_lineage(report_marks(t, viewers, now))
    routed = marks.where(F.col("report").isin("first_attempt_queue", "resit_queue")).withColumn(
        "mark", F.struct("report", "course_id", "group_key")
    )
    queued = route_to_assessors(routed, rules_frame(t.spark), key="mark").select("viewer_id", "report", "rows")
    group_of_viewer = t.spark.createDataFrame(
        [(v, f"{config.GROUP_PREFIX} {v:02d}".upper()) for v in viewers],
        "viewer_id bigint, group_key string",
    )
    backlog = marks.where("report = 'first_attempt_backlog'").join(F.broadcast(group_of_viewer), "group_key")
    marked = marks.where("report = 'recently_marked'").withColumnRenamed("marker", "viewer_id")
    own = queued.unionByName(backlog.select("viewer_id", "report", "rows")).unionByName(
        marked.select("viewer_id", "report", "rows")
    )
    shared = marks.where(F.col("report").isin("national_queue", "locked_out", "locked_on_hold", "missing_overrides"))
    # Every (viewer, report) pair appears, so an empty queue shows as 0.
    skeleton = t.spark.createDataFrame(
        [(v, r) for v in viewers for r in VIEWER_REPORTS], "viewer_id bigint, report string"
    )
    return (
        skeleton.join(own.groupBy("viewer_id", "report").agg(F.sum("rows").alias("rows")), ["viewer_id", "report"], "left")
        .join(shared.groupBy("report").agg(F.sum("rows").alias("shared_rows")), "report", "left")
        .select("viewer_id", "report", F.coalesce("rows", "shared_rows", F.lit(0)).cast("bigint").alias("rows"))
        .withColumn("empty", F.col("rows") == 0)
        .orderBy("viewer_id", "report")
    )


def daily_check_counts(t, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Row counts of the five daily data-quality checks; always five rows."""
    counts = (
        _count(audits.incomplete_rpl(t), "incomplete_rpl")
        .unionByName(_count(audits.incorrect_goals(t), "incorrect_goals"))
        .unionByName(_count(audits.completion_errors(t), "completion_errors"))
        .unionByName(_count(audits.unassigned_learners(t, now), "unassigned_learners"))
        .unionByName(_count(national.missing_overrides(t), "missing_overrides"))
    )
    return counts.select(
        "report", F.col("rows").cast("bigint").alias("rows"), (F.col("rows") == 0).alias("empty")
    ).orderBy("report")


def group_backlog_bands(t, now: int = config.DEFAULT_NOW) -> DataFrame:
    """Size and age profile of each assessor group's first-attempt backlog:
    one row per (group, band) present."""
    backlog = queues.first_attempt_backlog(t, now)
    return (
        backlog.groupBy(F.upper(F.trim("group_code")).alias("group_name"), "band")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("age_days").cast("int").alias("oldest_days"),
        )
        .orderBy("group_name", "band")
    )
