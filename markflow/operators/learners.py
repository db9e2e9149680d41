"""Learner-side lookups: profile attributes, programmes, curriculum,
enrolments and the staff who hold roles on a learner.

Arrays stored on a user row (programmes, enrolments, completions, goals) are
exploded where a report needs them as rows; each array is bounded per user,
so an explode never concentrates work on one task. Per-learner lookups are
reduced with ``groupBy`` so Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.functions.columns import full_name

PERSON_COLUMNS = ("firstname", "lastname", "username", "idnumber", "phone1", "department")


def profile_attributes(t, fields: dict[int, str] | None = None) -> DataFrame:
    """Profile attributes pivoted to one column per field: one row per user
    that has any of them. Several rows for one (user, field) give the lowest
    text."""
    fields = fields or config.PROFILE_FIELDS
    ids = sorted(fields)
    pivoted = (
        t.profile_data.where(F.col("fieldid").isin(ids))
        .groupBy("userid")
        .pivot("fieldid", ids)
        .agg(F.min("data"))
    )
    return pivoted.select(
        "userid", *[F.col(str(fid)).alias(fields[fid]) for fid in ids]
    )


def learner_attributes(t) -> DataFrame:
    """Every user with the named attributes, null where a field is absent.
    Rows for users that do not exist are dropped."""
    users = t.lms_users.select(F.col("id").alias("userid"))
    return users.join(profile_attributes(t), "userid", "left")


def learner_group(t) -> DataFrame:
    """Assessor group text per user (field 6), as stored."""
    return (
        t.profile_data.where(F.col("fieldid") == config.FIELD_GROUP)
        .groupBy("userid")
        .agg(F.min("data").alias("group_text"))
    )


def learner_field(t, fieldid: int, name: str) -> DataFrame:
    return (
        t.profile_data.where(F.col("fieldid") == fieldid)
        .groupBy("userid")
        .agg(F.min("data").alias(name))
    )


def people(t) -> DataFrame:
    """The user columns reports show, keyed by userid."""
    return t.lms_users.select(
        F.col("id").alias("userid"), *PERSON_COLUMNS, "suspended", "deleted", "email",
        "timecreated", "lastaccess",
    )


def learner_programmes(t, named: bool = False) -> DataFrame:
    """One row per (userid, programme) the user is assigned and that exists.

    With ``named`` only programmes whose name is not null are kept.
    """
    assigned = t.lms_users.select(
        F.col("id").alias("userid"), F.explode("programmes").alias("programid")
    ).distinct()
    progs = t.programmes.select(
        F.col("id").alias("programid"),
        F.col("fullname").alias("programme"),
        F.col("visible").alias("programme_visible"),
        F.col("courses").alias("curriculum"),
    )
    out = assigned.join(progs, "programid", "inner")
    if named:
        out = out.where(F.col("programme").isNotNull())
    return out


def first_programme(programmes: DataFrame) -> DataFrame:
    """The lowest-id programme per user, with its name."""
    return programmes.groupBy("userid").agg(
        F.min_by("programme", "programid").alias("programme"),
        F.min("programid").alias("programid"),
    )


def curriculum(t) -> DataFrame:
    """Distinct (programid, course_id) pairs of each programme's course sets."""
    return t.programmes.select(
        F.col("id").alias("programid"), F.explode("courses").alias("course_id")
    ).distinct()


def enrolments(t) -> DataFrame:
    """One row per (userid, course_id) enrolment, with the lowest status."""
    e = t.lms_users.select(F.col("id").alias("userid"), F.explode("enrolments").alias("e"))
    return e.groupBy("userid", F.col("e.courseid").alias("course_id")).agg(
        F.min("e.status").alias("enrol_status")
    )


def course_completions(t) -> DataFrame:
    """One row per (userid, course) completion entry as stored (may repeat)."""
    c = t.lms_users.select(
        F.col("id").alias("userid"), F.explode("course_completions").alias("c")
    )
    return c.select(
        "userid",
        F.col("c.course").alias("course_id"),
        F.col("c.status").alias("course_status"),
        F.col("c.timecompleted").alias("course_completed"),
    )


def role_edges(t, role: str | None = None, level: int | None = config.CONTEXT_USER) -> DataFrame:
    """Distinct (learner_id, holder_id) pairs of role assignments on a
    learner's user context. Repeated assignments give one edge."""
    r = t.role_holders
    if role is not None:
        r = r.where(F.lower("role") == F.lit(role.lower()))
    if level is not None:
        r = r.where(F.col("contextlevel") == level)
    return r.select(
        F.col("instanceid").alias("learner_id"), F.col("userid").alias("holder_id")
    ).distinct()


def staff_on_learner(
    t,
    role: str,
    email_suffix: str | None = None,
) -> DataFrame:
    """Per learner, the lowest-id holder of ``role`` at the user context,
    optionally only holders whose e-mail ends with ``email_suffix``.

    Returns learner_id, holder_id, holder name ('first last') and e-mail; learners
    without a holder are absent (callers left-join and choose a default).
    """
    holders = t.lms_users.select(
        F.col("id").alias("holder_id"),
        full_name().alias("holder_name"),
        F.col("email").alias("holder_email"),
    )
    if email_suffix:
        holders = holders.where(
            F.lower("holder_email").endswith(email_suffix.lower())
        )
    edges = role_edges(t, role).join(holders, "holder_id", "inner")
    return edges.groupBy("learner_id").agg(
        F.min("holder_id").alias("holder_id"),
        F.min_by("holder_name", "holder_id").alias("holder_name"),
        F.min_by("holder_email", "holder_id").alias("holder_email"),
    )


def learner_advisor(t) -> DataFrame:
    """Each non-staff user's advisor: the lowest-id staff-domain holder of the
    advisor role on them, else 'Not assigned'."""
    learners = t.lms_users.where(F.col("id") > config.STAFF_MAX_ID).select(
        F.col("id").alias("userid")
    )
    adv = staff_on_learner(t, "advisor", config.STAFF_DOMAIN).select(
        F.col("learner_id").alias("userid"),
        F.col("holder_id").alias("advisor_id"),
        F.col("holder_name").alias("advisor"),
    )
    return learners.join(adv, "userid", "left").select(
        "userid",
        "advisor_id",
        F.when(F.col("advisor_id").isNull(), F.lit(config.NOT_ASSIGNED))
        .otherwise(F.col("advisor"))
        .alias("advisor"),
    )


def category_tree_courses(t, root: int) -> DataFrame:
    """Courses in category ``root`` or any of its descendants: the course's
    category path holds ``root`` as a whole segment (1 does not match 11)."""
    from markflow.functions.predicates import in_category_tree

    return t.courses.where(in_category_tree("category_path", root)).select(
        F.col("id").alias("course_id"), "category", "category_path"
    )
