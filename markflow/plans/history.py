"""The employer, assessor group and status each person had over time.

The site keeps only the latest values; the feed still has what it sent before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markflow.sources.feeds import parse_people
from markflow.sources.storage import cut_lineage

STATE = ("organisation", "assessorgroup", "suspended")


def _beside(rows: DataFrame, value: str, name: str, before: bool) -> DataFrame:
    """Adds ``value`` of the person's row before (or after) each row as
    ``name``. ``rows`` are stored and lie in ranges of person and time: windows stay
    inside a range, and only people who span ranges, at most one per border, have
    the ends of their ranges joined."""
    order = F.col("valid_from").asc() if before else F.col("valid_from").desc()
    inside = Window.partitionBy("range", "person_id").orderBy(order)
    pick = F.max_by if before else F.min_by
    spread = rows.groupBy("person_id").agg(F.min("range").alias("low"), F.max("range").alias("high")).where("low < high")
    ends = rows.join(F.broadcast(spread.select("person_id")), "person_id").groupBy("person_id", "range").agg(
        pick(F.struct(value), "valid_from").alias("end")
    )
    ranges = Window.partitionBy("person_id").orderBy(F.col("range").asc() if before else F.col("range").desc())
    borders = ends.select("person_id", "range", F.lag("end").over(ranges).alias("beyond"))
    found = rows.withColumn("_own", F.lag(F.struct(value)).over(inside)).join(F.broadcast(borders), ["person_id", "range"], "left")
    return found.withColumn(name, F.coalesce("_own", "beyond")).drop("_own", "beyond")


def person_history(feed: DataFrame) -> DataFrame:
    """One row per person and period in which the three values stayed the same,
    from ``valid_from`` to ``valid_to`` (null for the last).

    Records take their place by the time they were modified, not by arrival; of
    several at one instant the one with the highest ``seq`` counts. Records without
    an id or a readable time are left out.
    """
    records = parse_people(feed).where(F.col("valid") & (F.col("id") != "") & F.col("modified_ts").isNotNull())
    suspended = F.when(F.lower("status") == "inactive", 1).otherwise(0)
    state = F.struct("organisation", "assessorgroup", suspended.alias("suspended"))
    latest = records.groupBy(F.col("id").alias("person_id"), F.col("modified_ts").alias("valid_from")).agg(
        F.max_by(state, "seq").alias("state")
    )
    placed = cut_lineage(latest.repartitionByRange("person_id", "valid_from").withColumn("range", F.spark_partition_id()))
    known = _beside(placed, "state", "earlier", before=True)
    changed = F.col("earlier").isNull() | ~F.col("earlier.state").eqNullSafe(F.col("state"))
    starts = cut_lineage(known.where(changed).drop("earlier"))
    periods = _beside(starts, "valid_from", "next", before=False)
    return periods.select("person_id", "valid_from", F.col("next.valid_from").alias("valid_to"), *[f"state.{c}" for c in STATE])
