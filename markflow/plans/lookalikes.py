"""People about to get an account although their employer already has one under
almost the same name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that may be inserted, deleted or replaced between two names.
MOST_EDITS = 2


def plain_name(name: str) -> str:
    """Lower case, single spaces, no accents."""
    decomposed = unicodedata.normalize("NFD", " ".join(name.lower().split()))
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """Start and size of a segment when a name of ``length`` is cut into
    ``MOST_EDITS`` + 1 nearly equal ones, the longer ones last."""
    parts = MOST_EDITS + 1
    short, longer = F.floor(length / parts).cast("int"), length % parts
    before = F.greatest(F.lit(number) - (parts - longer), F.lit(0))
    return (short * number + before + 1).cast("int"), (short + F.when(F.lit(number) >= parts - longer, 1).otherwise(0)).cast("int")


def _cut(text: Column, start: Column, size: Column) -> Column:
    return F.substring(text, start, size)


def _named(people: DataFrame, employer: str) -> DataFrame:
    """``people`` with their employer and name in comparable form; those without
    an employer are left out."""
    rows = people.withColumns(
        {"_employer": F.lower(F.trim(employer)), "_name": _plain_names(F.concat_ws(" ", "firstname", "lastname"))}
    )
    return rows.where(F.col("_employer") != "")


def new_account_lookalikes(new: DataFrame, users: DataFrame) -> DataFrame:
    """For each of the ``new`` people (``seq``, ``person_id``, names and
    ``organisation``) with a lookalike among ``users`` the closest one, its
    distance, and how many there are.

    Two names within two edits share, unchanged but for a shift of up to two
    places, one of the three segments that the user's name is cut into. Only
    names that share one meet, so an employer with very many accounts is not
    compared pair by pair, and no pair within the distance is missed.
    """
    accounts = _named(users.where("deleted = 0"), "department").groupBy(
        F.col("_employer").alias("employer"), F.col("_name").alias("known")
    ).agg(F.min("id").alias("userid"), F.count("*").alias("accounts")).withColumn("length", F.length("known"))
    people = _named(new, "organisation").select("seq", "person_id", F.col("_employer").alias("employer"), F.col("_name").alias("name"))
    lengths = F.sequence(F.greatest(F.length("name") - MOST_EDITS, F.lit(0)), F.length("name") + MOST_EDITS)
    asked = people.withColumn("length", F.explode(lengths))
    filed, wanted = [], []
    for number in range(MOST_EDITS + 1):
        start, size = _segment(F.col("length"), number)
        filed.append(F.struct(F.lit(number).alias("number"), _cut(F.col("known"), start, size).alias("text")))
        shifts = [F.struct(F.lit(number).alias("number"), _cut(F.col("name"), F.greatest(start + k, F.lit(1)), size).alias("text"))
                  for k in range(-MOST_EDITS, MOST_EDITS + 1)]
        wanted += shifts
    filed_accounts = accounts.withColumn("segment", F.explode(F.array(*filed)))
    asked = asked.withColumn("segment", F.explode(F.array_distinct(F.array(*wanted))))
    met = asked.join(filed_accounts, ["employer", "length", "segment"]).select(
        "seq", "person_id", "name", "known", "userid", "accounts"
    ).distinct()
    near = met.withColumn("distance", F.levenshtein("name", "known", MOST_EDITS)).where("distance >= 0")
    return near.groupBy("seq", "person_id").agg(
        F.min(F.struct("distance", "userid")).alias("closest"), F.sum("accounts").alias("lookalikes")
    ).select("seq", "person_id", "closest.userid", "closest.distance", "lookalikes")
