"""Daily activity per course, kept up to date as the event log arrives.

Two tables are kept: what each person did per course and day, by which people are
counted exactly, and the totals per course and day. A delivery changes only the
rows of the days it has events of, however long ago these are, and nothing that
was counted is read again from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markflow import schemas
from markflow.functions.columns import utc_day
from markflow.plans.sync_runs import NumberedRun
from markflow.streaming.feeds import read_kept, run_stream

COUNTS = ("events", "submitted", "marked")
DAY = ("courseid", "day")
TOTALS = "courseid long, day date, events long, people long, submitted long, marked long"
PER_PERSON = "courseid long, day date, userid long, events long, submitted long, marked long"


def count_events(log: DataFrame) -> DataFrame:
    """Events of each person per course and UTC day."""
    did = lambda action, target: F.count(F.when((F.lower("action") == action) & (F.lower("target") == target), 1))
    return log.groupBy("courseid", utc_day("timecreated").alias("day"), "userid").agg(
        F.count("*").alias("events"),
        did("submitted", "attempt").alias("submitted"),
        did("graded", "question_manually").alias("marked"),
    )


def _added(new: DataFrame, known: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """``new`` counts with those already known added; ``first`` marks keys that
    were not known."""
    old = known.select(*keys, *[F.col(c).alias(f"_{c}") for c in columns])
    rows = new.join(old, list(keys), "left")
    sums = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns]
    return rows.select(*keys, *sums, F.col(f"_{columns[0]}").isNull().alias("first"), *[F.col(c).alias(f"new_{c}") for c in columns])


def add_delivery(log: DataFrame, run: NumberedRun) -> None:
    """Adds the events of one delivery to both tables."""
    person = (*DAY, "userid")
    known = run.before("person_days")
    rows = run.stage("person_days", _added(count_events(log), known, person, COUNTS))
    run.apply("person_days", known, rows.select(*person, *COUNTS, F.lit("update").alias("op")))
    days = rows.groupBy(*DAY).agg(
        *[F.sum(f"new_{c}").alias(c) for c in COUNTS], F.count(F.when(F.col("first"), 1)).alias("people")
    )
    totals = run.before("course_days")
    changed = _added(days, totals, DAY, (*COUNTS, "people")).withColumn("op", F.lit("update"))
    run.apply("course_days", totals, changed)


def course_activity_stream(spark: SparkSession, log_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Reads what has arrived of the log since the last run on ``root`` and
    returns, per course and day, all events, people, submissions and marked
    questions so far."""
    notes = {"person_days": (PER_PERSON, [*DAY, "userid"]), "course_days": (TOTALS, list(DAY))}
    run_stream(
        spark, log_path, root, add_delivery, {}, notes, schemas.TABLES["activity_log"], settled=None, files_per_batch=files_per_batch
    )
    return read_kept(spark, root, "course_days", TOTALS, DAY)
