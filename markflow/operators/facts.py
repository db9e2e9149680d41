"""The attempt fact table behind the queue and lock-out reports.

An attempt joins its quiz, course, learner and the learner's record for that
quiz (grade, override, completion, criterion). The catalogue tables (quizzes,
courses) have a fixed size, so Spark's size check broadcasts them; the two
growing tables, attempts and quiz state, meet in one shuffle on
(userid, quiz). A filter a report puts on attempt columns is pushed below the
joins into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config


def with_quiz(t, rows: DataFrame) -> DataFrame:
    """``rows`` with the quiz, course and category of their ``quiz``. The two
    catalogue tables are joined one after the other: Spark knows the size of each
    and broadcasts it, but overrates the size of their join and would shuffle
    ``rows`` to meet that."""
    q = t.quizzes.select(
        F.col("id").alias("quiz"),
        F.col("course").alias("course_id"),
        F.col("cmid"),
        F.col("gradeitemid"),
        F.col("name").alias("quiz_name"),
        F.col("sumgrades").alias("quiz_sumgrades"),
        (F.col("preferredbehaviour") == F.lit(config.WRITTEN_BEHAVIOUR)).alias("written"),
    )
    c = t.courses.select(
        F.col("id").alias("course_id"),
        F.col("category"),
        F.col("category_path"),
        F.col("fullname").alias("course_name"),
        F.col("shortname").alias("course_shortname"),
    )
    return rows.join(q, "quiz", "inner").join(c, "course_id", "inner")


def learner_quiz_state(t) -> DataFrame:
    """The learner's records for each quiz. The table has one row per
    (userid, quiz), so filters on a record reach the scan."""
    return t.quiz_state.select(
        "userid",
        "quiz",
        F.col("id").alias("quiz_state_id"),
        F.col("grade.id").alias("grade_id"),
        F.col("grade.finalgrade").alias("finalgrade"),
        F.col("grade.feedback").alias("feedback"),
        F.col("grade.timemodified").alias("grade_modified"),
        F.col("override.id").alias("override_id"),
        F.col("override.attempts").alias("allowance"),
        F.col("completion.completionstate").alias("completionstate"),
        F.col("criterion.rpl").alias("criterion_rpl"),
        F.col("criterion.id").alias("criterion_id"),
        F.col("grade").isNotNull().alias("has_grade"),
    )


def attempt_rows(t) -> DataFrame:
    """Attempts with their quiz and course (no learner state)."""
    a = t.attempts.select(
        F.col("id").alias("attempt_id"),
        "uniqueid",
        "quiz",
        "userid",
        "attempt",
        "preview",
        "timestart",
        "timefinish",
        "timemodified",
        "sumgrades",
    )
    return with_quiz(t, a)


def attempt_state(t, require_grade: bool = True) -> DataFrame:
    """Attempts joined to the learner's state for the quiz.

    With ``require_grade`` an attempt whose pair has no grade record drops
    out (an inner join on the grade); otherwise the state is optional.
    """
    state = learner_quiz_state(t)
    if require_grade:
        return attempt_rows(t).join(state.where(F.col("has_grade")), ["userid", "quiz"], "inner")
    return attempt_rows(t).join(state, ["userid", "quiz"], "left")


def attempt_facts(t) -> DataFrame:
    """Every attempt that has a quiz, course, learner and grade record.

    One row per attempt. ``written`` marks hand-marked quizzes; allowance and
    completion state are null when the learner has no such record.
    """
    users = t.lms_users.select(F.col("id").alias("userid"), "suspended")
    return attempt_state(t, require_grade=True).join(users, "userid", "inner").select(
        "attempt_id",
        "quiz",
        "userid",
        "attempt",
        "preview",
        "timefinish",
        "timemodified",
        "sumgrades",
        "quiz_sumgrades",
        "written",
        "course_id",
        "category",
        "finalgrade",
        "feedback",
        "grade_modified",
        "allowance",
        "completionstate",
        "suspended",
    )
