"""CRM feeds as delivered: one JSON body per row, typed by a declared schema.

Parsing never drops a row. Each keeps ``is_object``, the list of required
keys that are ``missing`` (absent, as opposed to present with a null or empty
value) and ``valid``; jobs keep the valid rows and report the rest as
quarantined outcomes. Everything is a built-in JSON expression, so parsing is
as parallel as the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markflow import config, schemas


def _keys(body: Column) -> Column:
    """Keys of a JSON object, or null when the text is not a JSON object."""
    return F.json_object_keys(body)


def _nested_keys(body: Column, parent: str) -> Column:
    """Keys of ``parent`` prefixed 'parent.'; empty when it is not an object."""
    child = F.json_object_keys(F.get_json_object(body, f"$.{parent}"))
    return F.coalesce(F.transform(child, lambda k: F.concat(F.lit(parent + "."), k)), F.array().cast("array<string>"))


def _missing(present: Column, required: Sequence[str]) -> Column:
    """Required keys absent from ``present``, in the order given."""
    req = F.array(*[F.lit(k) for k in required])
    return F.filter(req, lambda k: ~F.array_contains(present, k))


_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_time(text: str | Column) -> Column:
    """ISO-8601 text with an offset (or Z) as a timestamp; null if unparseable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_ISO_TIME), c).try_cast("timestamp")


def parse_people(feed: DataFrame, required: Sequence[str] = config.PEOPLE_REQUIRED) -> DataFrame:
    """Type each raw person record; one row per feed row, repeats included."""
    keys = _keys(F.col("body"))
    body = F.from_json(F.col("body"), schemas.PERSON_BODY)
    parsed = feed.select(
        "seq",
        "received",
        keys.isNotNull().alias("is_object"),
        F.when(keys.isNotNull(), _missing(keys, required)).alias("missing"),
        body.alias("b"),
    )
    fields = [F.col(f"b.{name}").alias(name) for name in schemas.PERSON_FIELDS]
    out = parsed.select(
        "seq",
        "received",
        "is_object",
        "missing",
        (F.col("is_object") & (F.size("missing") == 0)).alias("valid"),
        *fields,
        F.when(F.col("is_object"), F.col("b.agents")).alias("agents"),
    )
    return out.withColumn("modified_ts", iso_time("modified")).select(
        "seq",
        "received",
        "is_object",
        "missing",
        "valid",
        F.when(F.col("is_object"), F.col("id")).alias("id"),
        "username",
        "firstname",
        "lastname",
        "email",
        "mobile",
        "landline",
        "organisation",
        "modified",
        "modified_ts",
        "assessorgroup",
        "trainingsupervisorid",
        "userprincipalname",
        "status",
        "agents",
    )


def parse_activities(feed: DataFrame, required: Sequence[str] = config.ACTIVITY_REQUIRED) -> DataFrame:
    """Type each raw activity record, flattening the nested person, course
    and activity objects. ``status`` is optional and normalised."""
    top = _keys(F.col("body"))
    present = F.concat(
        F.coalesce(top, F.array().cast("array<string>")),
        _nested_keys(F.col("body"), "person"),
        _nested_keys(F.col("body"), "course"),
        _nested_keys(F.col("body"), "activity"),
    )
    body = F.from_json(F.col("body"), schemas.ACTIVITY_BODY)
    parsed = feed.select(
        "seq",
        "received",
        top.isNotNull().alias("is_object"),
        F.when(top.isNotNull(), _missing(present, required)).alias("missing"),
        body.alias("b"),
    )
    return parsed.select(
        "seq",
        "received",
        "is_object",
        "missing",
        (F.col("is_object") & (F.size("missing") == 0)).alias("valid"),
        F.col("b.id").alias("record_id"),
        F.col("b.status").alias("status"),
        F.coalesce(F.lower(F.trim("b.status")), F.lit("")).alias("status_norm"),
        F.col("b.person.id").alias("person_id"),
        F.col("b.person.username").alias("person_username"),
        F.col("b.course.id").alias("course_id"),
        F.col("b.course.code").alias("course_code"),
        F.col("b.activity.id").alias("activity_id"),
        F.col("b.activity.name").alias("activity_name"),
        F.col("b.activity.type").alias("activity_type"),
        F.col("b.modified").alias("modified"),
        F.col("b.lmscomplete").alias("lmscomplete"),
    )


def changed_since(parsed: DataFrame, last_sync: float | Decimal) -> DataFrame:
    """Valid records modified strictly after ``last_sync`` (epoch seconds,
    with their fraction),
    with the next sync mark: the latest kept ``modified``, or ``last_sync``
    when nothing is kept. Unparseable times are left out.

    The mark is one scalar from a global aggregate (partial per task), so
    only that number reaches the driver.
    """
    since = F.timestamp_micros(F.lit(round(last_sync * 1_000_000)))
    kept = parsed.where(
        F.col("valid")
        & F.col("modified_ts").isNotNull()
        & (F.col("modified_ts") > since)
    )
    latest = kept.agg(F.unix_micros(F.max("modified_ts")).alias("m")).first()["m"]
    return kept.select(
        "seq",
        F.col("id").alias("person_id"),
        F.col("modified_ts").alias("modified"),
        F.timestamp_micros(F.lit(latest)).alias("next_mark"),
    )
