"""A table that many small batches change, kept as whole rows and the changes
since.

A batch writes only the rows it changes, into the buckets of their keys. Readers
see the stored rows with the changes laid over them. Once a bucket has gathered
many changes it is written anew, so reading stays cheap and no batch rewrites the
table. Every batch has a version of its own: writing it again replaces just its
own files, and earlier versions can still be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from markflow.operators.relational import latest_per_key
from markflow.sources.sinks import apply_changes

BUCKETS = 16
# A bucket is written anew when its changes reach this share of its rows, or
# when so many versions have gone by.
MOST_CHANGES = 0.25
MOST_VERSIONS = 50
VERSION = StructType([StructField("version", IntegerType()), StructField("bucket", IntegerType())])


class KeyedTable:
    """The table under ``path`` whose first version is ``first``.

    ``keys`` name the columns that tell rows apart. ``first`` is read where it
    is: it must stay as it is while any of its buckets has not been rewritten.
    :meth:`store` copies it, for tables that outlive their source.
    """

    def __init__(self, first: DataFrame, path: str, keys: Sequence[str] = ("id",), buckets: int = BUCKETS):
        self.first, self.path, self.keys, self.buckets = first, path, list(keys), buckets
        self.spark = first.sparkSession
        self._marks: set[tuple[int, int]] | None = None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, part: str, version: int) -> None:
        placed = rows.withColumn("bucket", self._bucket()).repartition("bucket")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{part}/version={version}")

    def _written(self, part: str, versions: Iterable[int], columns: StructType) -> DataFrame | None:
        """What the given versions wrote, or None if none of them did. Other
        versions' folders are not even listed."""
        schema = StructType([*columns.fields, *VERSION.fields])
        names = ",".join(map(str, sorted(versions)))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/{part}")
        try:
            return reader.parquet(f"{self.path}/{part}/version={{{names}}}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _bases(self, version: int) -> dict[int, int]:
        """The version at which each bucket was last written whole."""
        if self._marks is None:
            try:
                found = self.spark.read.schema("bucket int, version int").parquet(f"{self.path}/bases").collect()
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                found = []
            self._marks = {(r.version, r.bucket) for r in found}
        return {bucket: at for at, bucket in sorted(self._marks) if at <= version}

    def _base_of_row(self, bases: dict[int, int]) -> Column:
        """The version of a written row's bucket; -1 for one never rewritten."""
        return F.get(F.array(*[F.lit(bases.get(b, -1)) for b in range(self.buckets)]), "bucket")

    def _changes(self, version: int, bases: dict[int, int]) -> DataFrame | None:
        """The changes up to ``version`` that no rewritten bucket holds."""
        oldest = min(bases.values()) if len(bases) == self.buckets else -1
        if version <= oldest:
            return None
        columns = StructType([*self.first.schema.fields, StructField("op", StringType())])
        found = self._written("changes", range(oldest + 1, version + 1), columns)
        return None if found is None else found.where(F.col("version") > self._base_of_row(bases))

    def write_changes(self, changes: DataFrame, version: int) -> None:
        """Keeps the changes of one batch: ``op`` (insert, update or delete) and
        whole rows, one per key. Versions count up from 0."""
        self._write(changes.select(*self.first.columns, "op"), "changes", version)

    def read(self, version: int) -> DataFrame:
        """The rows as they were after ``version``; -1 gives the first ones."""
        bases = self._bases(version)
        rows = self.first
        if bases:
            stored = self._written("base", set(bases.values()), self.first.schema)
            rows = stored.where(F.col("version") == self._base_of_row(bases)).select(*self.first.columns)
            if len(bases) < self.buckets:
                rows = rows.unionByName(self.first.where(~self._bucket().isin(list(bases))))
        changes = self._changes(version, bases)
        if changes is None:
            return rows
        latest = latest_per_key(changes.drop("bucket"), self.keys, "version").drop("version")
        return apply_changes(rows, latest, self.keys)

    def _rewrite(self, buckets: Sequence[int], version: int) -> None:
        chosen = list(buckets)
        self._write(self.read(version).where(self._bucket().isin(chosen)), "base", version)
        marks = self.spark.createDataFrame([(b,) for b in chosen], "bucket int")
        marks.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/bases/version={version}")
        self._marks = (self._marks or set()) | {(version, b) for b in chosen}

    def store(self) -> None:
        """Copies the first version, unless an earlier run did."""
        if not self._bases(-1):
            self._rewrite(range(self.buckets), -1)

    def compact(self, version: int, most_changes: float = MOST_CHANGES, most_versions: int = MOST_VERSIONS) -> list[int]:
        """Writes the buckets with many changes or an old base anew, as they
        are after ``version``, and returns them."""
        bases = self._bases(version)
        due = {b for b in range(self.buckets) if version - bases.get(b, -1) >= most_versions}
        changes = self._changes(version, bases)
        if changes is not None:
            held = self.read(version).groupBy(self._bucket().alias("bucket")).agg(F.count("*").alias("held"))
            counted = changes.groupBy("bucket").agg(F.count("*").alias("changed")).join(held, "bucket", "left")
            many = counted.where(F.col("changed") > most_changes * F.coalesce("held", F.lit(0)))
            due |= {r.bucket for r in many.collect()}
        if due:
            self._rewrite(sorted(due), version)
        return sorted(due)
