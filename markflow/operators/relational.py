"""Grain control, ordering, counting and set differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markflow.functions.columns import utc_day
from markflow.session import new_run_folder


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Removes duplicates caused by join fan-out."""
    return df.select(*cols).distinct()


def one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One representative row per key: the first by ``prefer``.

    ``prefer`` must end with a unique column so the choice is deterministic.
    The window sorts within each key only, so a hot key costs one task's sort,
    never a global one.
    """
    w = Window.partitionBy(*keys).orderBy(*prefer)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the highest ``order_col`` per key (``order_col`` unique
    within a key), as an aggregate: each task reduces its rows of a key to
    one before the shuffle, so a key holding a large share of the rows never
    lands whole in one task."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def newer_than(rows: DataFrame, applied: DataFrame | None, keys: Sequence[str], order_col: str) -> DataFrame:
    """``rows`` without those whose key has a row as high or higher in
    ``applied`` (one row per key): what came late must not undo what is newer."""
    if applied is None:
        return rows
    seen = applied.select(*keys, F.col(order_col).alias("_applied"))
    joined = rows.join(seen, list(keys), "left").where(F.col("_applied").isNull() | (F.col(order_col) > F.col("_applied")))
    return joined.select(*rows.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The row with the lowest ``order_cols`` (compared in order, ascending;
    together unique within a key) per key, as an aggregate that reduces each
    key to one row per task before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def first_claims(claims: DataFrame, order: str, keys: Sequence[str]) -> DataFrame:
    """The claims granted when each, in ``order`` (unique), takes all its
    ``keys`` unless an earlier granted claim holds one of them. A claim that
    is refused holds nothing, so it stands in nobody's way.

    Each round grants every claim that is the first on all its keys and drops
    those it beats; the number of rounds is the longest chain of rivals. Each
    round is written to the work folder, so plans stay short.
    """
    spark, folder = claims.sparkSession, new_run_folder(claims.sparkSession, "claims")
    left, granted, turn = claims, None, 0
    while True:
        left.write.parquet(f"{folder}/{turn}")
        left = spark.read.schema(claims.schema).parquet(f"{folder}/{turn}")
        if left.isEmpty():
            return left if granted is None else granted
        best = left
        for key in keys:
            first = left.groupBy(key).agg(F.min(order).alias("_first"))
            best = best.join(first, key).where(F.col(order) == F.col("_first")).drop("_first")
        best = best.select(*claims.columns)
        granted = best if granted is None else granted.unionByName(best)
        for key in keys:
            left = left.join(best.select(key).distinct(), key, "left_anti")
        left, turn = left.select(*claims.columns), turn + 1


def count_by_day(df: DataFrame, time_col: str, by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Rows per UTC calendar day (and ``by`` columns). Empty days have no row.
    Partial counts are taken before the shuffle."""
    return df.groupBy(utc_day(time_col).alias("day"), *by).agg(F.count(F.lit(1)).alias(name))


def order_report(df: DataFrame, *keys: Column) -> DataFrame:
    """Sort a report's rows for display. Callers end with a unique key."""
    return df.orderBy(*keys)


def diff_sets(desired: DataFrame, current: DataFrame, keys: Sequence[str], op_col: str = "op") -> DataFrame:
    """Label members ``add`` (desired only), ``remove`` (current only) or
    ``keep`` (both). Both sides must be distinct on ``keys``."""
    d = desired.select(*keys).distinct().withColumn("_d", F.lit(True))
    c = current.select(*keys).distinct().withColumn("_c", F.lit(True))
    both = d.join(c, list(keys), "full_outer")
    return both.select(
        *keys,
        F.when(F.col("_d") & F.col("_c"), F.lit("keep"))
        .when(F.col("_d"), F.lit("add"))
        .otherwise(F.lit("remove"))
        .alias(op_col),
    )


def missing_rows(wanted: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-if-absent: the distinct wanted rows with no existing match."""
    return wanted.distinct().join(existing.select(*keys).distinct(), list(keys), "left_anti")


def assign_new_ids(
    df: DataFrame, order: Sequence[str], base: int, buckets: int = 256, name: str = "id"
) -> DataFrame:
    """Dense new ids ``base + 1 ...`` for the rows of ``df``, in ``order``
    within hash buckets, independent of how the input is partitioned.

    Rows are hashed into a fixed number of buckets; each bucket's size is a
    partial count (``buckets`` numbers reach the driver), prefix sums give
    each bucket an offset, and a window partitioned by bucket numbers the
    rows inside it. No global sort or single-task window is needed.
    ``order`` must identify a row uniquely.
    """
    keyed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets))
    )
    sizes = {r["_bucket"]: r["n"] for r in keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for b in range(buckets):
        offsets.append((b, total))
        total += sizes.get(b, 0)
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_bucket bigint, _offset bigint")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order])
    return (
        keyed.join(F.broadcast(offset_df), "_bucket")
        .withColumn(name, F.lit(base) + F.col("_offset") + F.row_number().over(w))
        .drop("_bucket", "_offset")
    )
