"""Pieces shared by the report plans: the learner dimension and the core
columns every queue shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.functions.columns import group_code
from markflow.operators.learners import learner_group, people

# Columns every attempt report leads with.
CORE = (
    "attempt_id",
    "attempt",
    "timefinish",
    "userid",
    "firstname",
    "lastname",
    "username",
    "idnumber",
    "phone1",
    "department",
    "programme",
    "course_id",
    "course_name",
    "quiz_name",
)
CORE_NO_PROGRAMME = tuple(c for c in CORE if c != "programme")
CORE_NO_TIME = tuple(c for c in CORE if c != "timefinish")

QUEUE_ORDER = ("timefinish", "firstname", "course_name", "quiz_name")


def learners(t, active_only: bool = True) -> DataFrame:
    """Users with their display columns and assessor group text.

    ``group_text`` is the stored value (null when the user has none),
    ``group_name`` the trimmed value and ``group_num`` the two-digit number
    of an 'Assessor Group NN' group.
    """
    users = people(t)
    if active_only:
        users = users.where(F.col("suspended") == 0)
    return users.join(learner_group(t), "userid", "left").withColumns(
        {
            "group_name": F.trim(F.col("group_text")),
            "group_num": group_code(F.col("group_text")),
        }
    )


def group_is(value: str) -> Column:
    """The learner's group equals ``value``, case and surrounding space ignored."""
    return F.upper(F.trim(F.col("group_text"))) == F.lit(value.strip().upper())


def real_learner(with_ids: bool = True) -> Column:
    from markflow.functions.predicates import is_real_user

    ids = config.EXCLUDED_USER_IDS if with_ids else ()
    return is_real_user("userid", "firstname", exclude_ids=ids)


def ordered(df: DataFrame, *keys: str | Column) -> DataFrame:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.orderBy(*cols)
