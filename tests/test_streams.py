"""The stream syncs: batch by batch over a feed folder that grows, equal to
the batch syncs chained over the same batches, and restartable."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from markflow import load_tables
from markflow.plans.sync_runs import RunFolder, run_people_sync, run_rpl_sync
from markflow.session import work_dir
from markflow.sources.keyed_tables import KeyedTable
from markflow.streaming import feeds as streams

CHUNKS = 2


def _folder(spark, name):
    return f"{work_dir(spark)}/stream-tests/{name}-{uuid.uuid4().hex[:8]}"


def _chunks(feed):
    """The feed cut into consecutive seq ranges."""
    bounds = feed.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // CHUNKS + 1
    return [feed.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) for i in range(CHUNKS)]


def _deliver(chunk, folder):
    """Land one delivery as one new file in the feed folder."""
    chunk.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def site(spark, tiny):
    return load_tables(spark, tiny)


def test_people_stream_equals_chained_batches(spark, site):
    chunks = _chunks(site.people_feed)
    feed_dir = _folder(spark, "people-feed")
    for c in chunks:
        _deliver(c, feed_dir)
    root = _folder(spark, "people-stream")
    got = streams.people_sync_stream(
        spark, feed_dir, site.lms_users, site.profile_data, site.role_holders, root, files_per_batch=1
    )
    assert got.select("batch_id").distinct().count() == CHUNKS

    users, profile, roles = site.lms_users, site.profile_data, site.role_holders
    expected = []
    base = _folder(spark, "people-chained")
    for i, c in enumerate(chunks):
        r = run_people_sync(c, users, profile, roles, RunFolder(spark, base, "batch_id", i))
        users, profile, roles = r.users, r.profile, r.roles
        expected += [(*row, i) for row in _rows(r.outcomes, "seq", "outcome", "reason", "userid")]
    assert _rows(got, "seq", "outcome", "reason", "userid", "batch_id") == sorted(expected)
    assert got.count() == site.people_feed.select("seq").distinct().count()


def _people(spark, site, feed, root, **more):
    return streams.people_sync_stream(spark, feed, site.lms_users, site.profile_data, site.role_holders, root, **more)


def _supervisors(spark, site, feed, root, **more):
    return streams.supervisor_sync_stream(spark, feed, site.lms_users, site.role_holders, root, **more)


def _credit(spark, site, feed, root, **more):
    return streams.rpl_sync_stream(spark, feed, site.courses, site.quizzes, site.lms_users, site.quiz_state, root, **more)


@pytest.mark.parametrize(
    "stream, feed, kept",
    [(_people, "people_feed", "lms_users"), (_supervisors, "people_feed", "role_holders"), (_credit, "activity_feed", "quiz_state")],
)
def test_a_stopped_stream_goes_on_where_it_was(spark, site, stream, feed, kept):
    chunks = _chunks(site.table(feed))
    whole_dir, part_dir = _folder(spark, "feed-whole"), _folder(spark, "feed-part")
    for c in chunks:
        _deliver(c, whole_dir)
    for c in chunks[:1]:
        _deliver(c, part_dir)
    whole, stopped = _folder(spark, "s-whole"), _folder(spark, "s-stopped")
    uninterrupted = stream(spark, site, whole_dir, whole, files_per_batch=1)
    stream(spark, site, part_dir, stopped, files_per_batch=1)
    # Records delivered again come with the new ones, in a file of their own.
    _deliver(chunks[0], part_dir)
    _deliver(chunks[1], part_dir)
    resumed = stream(spark, site, part_dir, stopped)
    cols = [c for c in resumed.columns if c != "batch_id"]
    assert resumed.count() > 0
    assert sorted(map(str, resumed.select(*cols).collect())) == sorted(map(str, uninterrupted.select(*cols).collect()))
    name = "users" if kept == "lms_users" else kept
    rows = [KeyedTable(site.table(kept), f"{root}/{name}").read(99).drop("timemodified") for root in (whole, stopped)]
    assert rows[0].count() == rows[1].count() and rows[0].exceptAll(rows[1]).count() == 0


def test_a_late_record_does_not_undo_a_newer_one(spark, site):
    # A made-up person, delivered in the wrong order.
    def record(seq, first):
        keys = "id username firstname lastname email mobile landline organisation modified assessorgroup trainingsupervisorid"
        body = dict.fromkeys(keys.split(), "x") | {"email": "x@example.org", "firstname": first, "agents": []}
        return spark.createDataFrame([(seq, json.dumps(body))], "seq long, body string").withColumn("received", F.current_timestamp())

    feed, root = _folder(spark, "late-feed"), _folder(spark, "late")
    for chunk in (record(5, "New"), record(3, "Old"), record(5, "New")):
        _deliver(chunk.select("seq", "received", "body"), feed)
        got = _people(spark, site, feed, root)
    assert _rows(got, "seq", "outcome") == [(3, "superseded"), (5, "created")]
    assert KeyedTable(site.lms_users, f"{root}/users").read(9).where("idnumber = 'x'").first().firstname == "New"


def test_rpl_stream_single_batch_equals_batch_sync(spark, site):
    feed_dir = _folder(spark, "activity-feed")
    _deliver(site.activity_feed, feed_dir)
    got = streams.rpl_sync_stream(
        spark, feed_dir, site.courses, site.quizzes, site.lms_users, site.quiz_state, _folder(spark, "rpl-stream")
    )
    batch = run_rpl_sync(
        site.activity_feed, site.courses, site.quizzes, site.lms_users, site.quiz_state,
        RunFolder(spark, _folder(spark, "rpl-batch"), "run", 0),
    )
    cols = ("seq", "outcome", "reason", "userid", "criteriaid")
    assert _rows(got, *cols) == _rows(batch.outcomes, *cols)


def test_supervisor_stream_emits_only_changes(spark, site):
    chunks = _chunks(site.people_feed)
    feed_dir = _folder(spark, "sup-feed")
    for c in chunks:
        _deliver(c, feed_dir)
    got = streams.supervisor_sync_stream(
        spark, feed_dir, site.lms_users, site.role_holders, _folder(spark, "sup-stream"), files_per_batch=1
    )
    assert {r[0] for r in got.select("op").distinct().collect()} <= {"add", "remove"}
    assert got.count() > 0
    # No pair is added twice: a later batch sees the earlier batch's roles.
    adds = got.where(F.col("op") == "add")
    assert adds.select("learner_id", "holder_id").distinct().count() == adds.count()
