"""The feed syncs run incrementally over a feed read as a stream.

New feed files are picked up by Structured Streaming's file source; each
micro-batch runs the batch sync over just the records that arrived, against the
tables as earlier batches left them.

- Records delivered again are dropped by a stateful operator: the stream's state
  store keeps the ``seq`` of every record for ``SETTLED_FOR`` after it arrived.
- The tables a sync changes are kept as :class:`KeyedTable` in the stream's
  folder. A batch writes only the rows it changes, as the version of its number.
- So is the last record applied per person (per learner and criterion for prior
  learning), by which a record that comes late, behind a newer one, changes nothing.

Progress lies in the stream's checkpoint. A batch starts once all before it have
ended, so it reads the versions before its own number. One repeated after a failure
finds the same state and replaces its own files, so nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markflow import config, schemas
from markflow.plans import sync_runs
from markflow.plans.people_sync import PeopleConfig
from markflow.sources.keyed_tables import KeyedTable

SETTLED_FOR = "90 days"
# After so many batches the buckets with many changes are written anew.
COMPACT_EVERY = 10


def _as_glob(path: str) -> str:
    """The feed path as a one-name glob, so the file source accepts a table
    stored as a single Parquet file as well as a folder of part files."""
    if any(ch in path for ch in "{}[]*?"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def run_stream(
    spark: SparkSession,
    feed_path: str,
    root: str,
    process: Callable[[DataFrame, sync_runs.NumberedRun], None],
    tables: Mapping[str, DataFrame],
    notes: Mapping[str, tuple[str, Sequence[str]]],
    schema: StructType = schemas.RAW_FEED,
    settled: str | None = "seq",
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Read the feed folder as a stream and hand the new records of each
    micro-batch to ``process``, with the run to read and change tables through:
    ``tables``, keyed by ``id``, which are copied below ``root`` when the stream
    first starts, and ``notes``, which start empty, by schema and keys. Rows whose
    ``settled`` column repeats are read once.

    With ``once`` it processes what has arrived and stops (``availableNow``),
    as a scheduled job would; otherwise it keeps running and the query is
    returned."""
    kept = {name: KeyedTable(first, f"{root}/{name}") for name, first in tables.items()}
    with ThreadPoolExecutor() as pool:
        list(pool.map(KeyedTable.store, kept.values()))
    for name, (columns, keys) in notes.items():
        kept[name] = KeyedTable(spark.createDataFrame([], columns), f"{root}/{name}", keys)

    def process_batch(batch: DataFrame, number: int) -> None:
        run = sync_runs.NumberedRun(batch.sparkSession, root, "batch_id", number, kept)
        arrived = run.stage("feed", batch)
        if not arrived.isEmpty():
            process(arrived, run)
            run.end()
        if number % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table in kept.values():
                table.compact(number)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The watermark follows the clock, not the record's own time: no record is
    # too late to be read, only its seq is forgotten in the end.
    new = reader.parquet(_as_glob(feed_path))
    if settled:
        timed = new.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", SETTLED_FOR)
        new = timed.dropDuplicatesWithinWatermark([settled]).drop("_arrived")
    writer = new.writeStream.foreachBatch(process_batch).option("checkpointLocation", f"{root}/_checkpoint")
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_kept(spark: SparkSession, root: str, name: str, columns: str, keys: Sequence[str]) -> DataFrame:
    """A table of the stream below ``root`` after its last batch."""
    none = spark.createDataFrame([], columns)
    last = spark.read.parquet(f"{root}/done").agg(F.max("batch_id")).first()[0]
    return KeyedTable(none, f"{root}/{name}", keys).read(last)


def people_sync_stream(
    spark: SparkSession,
    feed_path: str,
    users: DataFrame,
    profile: DataFrame,
    roles: DataFrame,
    root: str,
    now: int = config.DEFAULT_NOW,
    cfg: PeopleConfig = PeopleConfig(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """The people sync over the feed folder, batch by batch; returns every
    batch's outcomes with its ``batch_id``."""

    def process(feed: DataFrame, run: sync_runs.NumberedRun) -> None:
        done = sync_runs.run_people_sync(
            feed, run.before("users"), run.before("profile_data"), run.before("role_holders"), run, now, cfg, run.before("applied")
        )
        run.apply("applied", done.latest, done.latest.withColumn("op", F.lit("update")))

    tables = {"users": users, "profile_data": profile, "role_holders": roles}
    notes = {"applied": ("person_id string, seq long", ["person_id"])}
    run_stream(spark, feed_path, root, process, tables, notes, files_per_batch=files_per_batch)
    return spark.read.parquet(f"{root}/outcomes").select(
        "seq", "person_id", "outcome", "reason", "userid", "alert", F.col("batch_id").cast("bigint")
    )


def rpl_sync_stream(
    spark: SparkSession,
    feed_path: str,
    courses: DataFrame,
    quizzes: DataFrame,
    users: DataFrame,
    state: DataFrame,
    root: str,
    now: int = config.DEFAULT_NOW,
    marker: str = config.RPL_MARKER,
    enabled: Sequence[str] = config.RPL_ENABLED_MODULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The prior-learning sync over the activity feed folder, batch by
    batch, each batch seeing the learner state the previous one left."""

    def process(feed: DataFrame, run: sync_runs.NumberedRun) -> None:
        done = sync_runs.run_rpl_sync(
            feed, courses, quizzes, users, run.before("quiz_state"), run, now, marker, enabled, run.before("applied")
        )
        decided = done.decisions.select("userid", "criteriaid", "seq")
        run.apply("applied", decided, decided.withColumn("op", F.lit("update")))

    notes = {"applied": ("userid long, criteriaid long, seq long", ["userid", "criteriaid"])}
    run_stream(spark, feed_path, root, process, {"quiz_state": state}, notes, files_per_batch=files_per_batch)
    return spark.read.parquet(f"{root}/outcomes").select(
        "seq", "record_id", "outcome", "reason", "userid", "criteriaid", "alert",
        F.col("batch_id").cast("bigint"),
    )


def supervisor_sync_stream(
    spark: SparkSession,
    feed_path: str,
    users: DataFrame,
    roles: DataFrame,
    root: str,
    now: int = config.DEFAULT_NOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Supervisor reconciliation of each batch's newly arrived records
    against the roles as the previous batch left them; returns the add and
    remove rows with their ``batch_id``."""

    def process(feed: DataFrame, run: sync_runs.NumberedRun) -> None:
        done = sync_runs.run_supervisor_sync(
            feed, users, run.before("role_holders"), run, now, run.before("positions"), run.before("applied")
        )
        run.apply("positions", done.positions, done.positions.withColumn("op", F.lit("insert")))
        run.apply("applied", done.latest, done.latest.withColumn("op", F.lit("update")))

    notes = {
        "positions": ("userid long, positionid long, organisationid long", ["userid"]),
        "applied": ("id string, seq long", ["id"]),
    }
    run_stream(spark, feed_path, root, process, {"role_holders": roles}, notes, files_per_batch=files_per_batch)
    return (
        spark.read.parquet(f"{root}/ops")
        .where(F.col("op").isin("add", "remove"))
        .select("learner_id", "holder_id", "op", F.col("batch_id").cast("bigint"))
    )
