"""Attempts and learner state stored in buckets of (userid, quiz).

Nearly every attempt report joins these two growing tables on that pair. Stored
alike, their buckets meet without a shuffle, in every report that reads them.
"""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from markflow.sources.tables import Tables

PAIR = ("userid", "quiz")
STORED = ("attempts", "quiz_state")
# Of a large site: so many that a bucket of each table fits in a task's memory.
BUCKETS = 16


def _table_name(path: str) -> str:
    return f"markflow_{path.rsplit('/', 1)[-1]}_{zlib.crc32(path.encode()):08x}"


def store(t: Tables, folder: str, buckets: int = BUCKETS) -> Tables:
    """Writes both tables below ``folder`` (a new one on storage that all
    executors reach) and returns the site's tables reading them from there."""

    def write(name: str) -> None:
        path = f"{folder}/{name}"
        rows = t.table(name).repartition(buckets, *PAIR)
        rows.write.option("path", path).bucketBy(buckets, *PAIR).sortBy(*PAIR).saveAsTable(_table_name(path))

    with ThreadPoolExecutor(len(STORED)) as pool:
        list(pool.map(write, STORED))
    return t.with_tables(**{name: t.spark.table(_table_name(f"{folder}/{name}")) for name in STORED})


def open_stored(t: Tables, folder: str, buckets: int = BUCKETS) -> Tables:
    """The site's tables with what :func:`store` wrote in ``folder``, also in
    another session. ``buckets`` must be as it was then."""
    pair, opened = ", ".join(PAIR), {}
    for name in STORED:
        path = f"{folder}/{name}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.table(name).schema)
        t.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table_name(path)} ({columns}) USING parquet "
            f"CLUSTERED BY ({pair}) SORTED BY ({pair}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        opened[name] = t.spark.table(_table_name(path))
    return t.with_tables(**opened)


def drop_names(spark: SparkSession, folder: str) -> None:
    """Forgets the session's names for the tables in ``folder``; their files stay."""
    for name in STORED:
        spark.sql(f"DROP TABLE IF EXISTS {_table_name(f'{folder}/{name}')}")
