"""Writes of snapshots, change tables, outcomes and events.

Plain Parquet has no MERGE, so a sync never updates a table in place: it
writes a complete new snapshot (or change table) into a folder named by the
run or batch. Writing the same run again overwrites that folder with the same
rows, so a retried job or a replayed stream batch writes nothing twice, and
readers always see either the old or the new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Keyed inserts, updates and deletes applied to ``target``.

    ``changes`` holds ``op`` ('insert', 'update' or 'delete') and the full new
    row for inserts and updates. The result is ``target`` without the rows
    whose key has a change, plus the inserted and updated rows: applying the
    same changes twice gives the same snapshot. Changes must be unique per key.
    """
    keys = list(keys)
    kept = target.join(changes.select(*keys), keys, "left_anti")
    upserts = changes.where(F.col("op") != "delete").drop("op")
    return kept.unionByName(upserts.select(*target.columns))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to ``path``, replacing what a previous attempt
    of the same run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_events(events: DataFrame, path: str, run_id: str) -> str:
    """Append a run's events to the event table (one folder per run, so a
    retried run replaces only its own rows)."""
    return write_table(events, f"{path}/run={run_id}")
