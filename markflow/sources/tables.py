"""Scans of the learning-management tables by logical name.

A site keeps each table as Parquet under one location, ``<location>/<name>.parquet``
(a file or a folder of part files). Every scan uses the declared schema, so
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from markflow import schemas


class Tables:
    """Lazy accessor for a site's tables.

    ``t.attempts`` returns a fresh scan each time; nothing is read until an
    action runs. ``overrides`` replaces a table by a DataFrame, which is how a
    sync job sees the snapshot written by an earlier batch and how tests feed
    hand-built rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self._overrides: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.location is None:
            raise KeyError(f"table {name!r} was not given and no location is set")
        schema = schemas.TABLES[name]
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")

    def with_tables(self, **replacements: DataFrame) -> "Tables":
        """A copy whose named tables are replaced by the given DataFrames."""
        merged = {**self._overrides, **replacements}
        return Tables(self.spark, self.location, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)

    def graded_attempts(self) -> DataFrame:
        """Attempts with quiz, course and a grade record."""
        from markflow.operators.facts import attempt_state

        return attempt_state(self, require_grade=True)


def load_tables(spark: SparkSession, location: str, **overrides: DataFrame) -> Tables:
    """Tables of the site stored under ``location``."""
    return Tables(spark, location, overrides)
