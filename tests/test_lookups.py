"""Bucketed tables, the name index, people's histories and chains of supervisors.
All names, people and records are made up for the tests."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from markflow import jobs, load_tables
from markflow.plans import history
from markflow.plans.supervision import supervision_reach
from markflow.session import work_dir
from markflow.sources import bucketed


def _folder(spark):
    return f"{work_dir(spark)}/lookups/{uuid.uuid4().hex}"


def test_stored_pairs_meet_without_a_shuffle(spark, sf001):
    t, folder = load_tables(spark, sf001), _folder(spark)
    bucketed.store(t, folder, buckets=4)
    bucketed.drop_names(spark, folder)
    stored = bucketed.open_stored(t, folder, buckets=4)
    assert stored.attempts.exceptAll(t.attempts).count() == 0 and stored.quiz_state.count() == t.quiz_state.count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the catalogue, not the learners' state
    try:
        plans = [x.graded_attempts()._jdf.queryExecution().executedPlan().toString() for x in (t, stored)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ["Exchange hashpartitioning" in p for p in plans] == [True, False]
    assert stored.graded_attempts().count() == t.graded_attempts().count()


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_periods_of_one_person_across_ranges(spark, partitions):
    def record(seq, modified, organisation="A", **more):
        keys = "id username firstname lastname email mobile landline organisation modified assessorgroup trainingsupervisorid agents"
        return seq, json.dumps(dict.fromkeys(keys.split()) | {"id": "p", "modified": modified, "organisation": organisation} | more)

    hours = [record(k, f"2024-01-{k // 24 + 1:02d}T{k % 24:02d}:00:00Z", "AAABBCAA"[k % 8]) for k in range(200)]
    rows = hours + [record(300, "2024-01-01T13:00:00+13:00", "A"), record(301, "x"), record(302, "2024-01-01T00:00:00Z", id="")]
    rows += [record(303, "2024-02-01T00:00:00Z", None, id="q", status="INACTIVE"), record(303, "2024-02-01T00:00:00Z", None, id="q", status="INACTIVE")]
    feed = spark.createDataFrame(rows, "seq long, body string").withColumn("received", F.current_timestamp())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(history.person_history(feed).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    letters = ["AAABBCAA"[k % 8] for k in range(200)]
    starts = [k for k in range(200) if k == 0 or letters[k] != letters[k - 1]]
    mine = [r for r in got if r.person_id == "p"]
    assert [r.organisation for r in mine] == [letters[k] for k in starts]
    assert [(r.valid_from.day - 1) * 24 + r.valid_from.hour for r in mine] == starts
    assert [r.valid_to for r in mine] == [r.valid_from for r in mine[1:]] + [None]
    assert [(r.organisation, r.suspended, r.valid_to) for r in got if r.person_id == "q"] == [(None, 1, None)]


def test_supervisors_in_circles_and_chains(spark):
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (6, 1), (6, 1), (7, 8), (4, 9)]
    rows = spark.createDataFrame([(a, b, "supervisor", 30) for a, b in links] + [(7, 1, "advisor", 30), (7, 1, "supervisor", 10)],
                                 "userid long, instanceid long, role string, contextlevel int")
    got = {r.supervisor_id: tuple(r)[1:] for r in supervision_reach(rows).collect()}
    assert got == {
        1: (1, 4, 4, True), 2: (1, 4, 3, True), 3: (2, 4, 2, True), 4: (1, 1, 1, False), 5: (0, 0, 0, True), 6: (1, 5, 5, False), 7: (1, 1, 1, False),
    }
    assert supervision_reach(rows.limit(0)).count() == 0


def test_attempt_facts_leave_tables_for_the_reports(spark, tiny):
    assert jobs.attempt_facts(spark, tiny).count() == load_tables(spark, tiny).graded_attempts().count()
