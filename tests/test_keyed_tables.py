"""Keyed tables: readers get what rewriting the whole table would give, and a
batch touches only its own buckets. All rows are made up for the tests."""

import random
import uuid
from pathlib import Path

import pytest

from markflow.session import work_dir
from markflow.sources.keyed_tables import KeyedTable

ROW = "id long, name string, marks array<struct<course: long, state: int>>"


@pytest.fixture
def table(spark):
    first = spark.createDataFrame([(k, f"n{k}", [(k, 1)]) for k in range(200)], ROW)
    return KeyedTable(first, f"{work_dir(spark)}/keyed-{uuid.uuid4().hex}", buckets=8)


def batches(count=6, seed=5):
    """Changes per version and the whole table after each."""
    pick, rows = random.Random(seed), {k: (k, f"n{k}", [(k, 1)]) for k in range(200)}
    for version in range(count):
        changes = []
        for key in pick.sample(range(260), 25):
            if key in rows and pick.random() < 0.3:
                changes.append((*rows.pop(key), "delete"))
            else:
                op = "update" if key in rows else "insert"
                rows[key] = (key, f"v{version}", None if key % 5 == 0 else [(version, None)])
                changes.append((*rows[key], op))
        yield version, changes, dict(rows)


def whole(df):
    return {r.id: (r.id, r.name, r.marks and [tuple(m) for m in r.marks]) for r in df.collect()}


@pytest.mark.parametrize("compact, store", [(False, False), (True, False), (True, True)])
def test_every_version_reads_like_a_rewritten_table(spark, table, compact, store):
    states = {-1: whole(table.first)}
    if store:
        table.store()
    for version, changes, after in batches():
        table.write_changes(spark.createDataFrame(changes, f"{ROW}, op string"), version)
        states[version] = after
        if compact:
            table.compact(version, most_changes=0.3, most_versions=4)
    for version, rows in states.items():
        found = table.read(version)
        assert whole(found) == rows and found.count() == len(rows), version


def test_a_small_batch_writes_its_own_buckets_only(spark, table):
    one = spark.createDataFrame([(7, "new", None, "update")], f"{ROW}, op string")
    table.write_changes(one, 0)
    folders = list(Path(table.path.removeprefix("file:")).glob("changes/version=0/bucket=*"))
    assert len(folders) == 1
    assert not Path(table.path.removeprefix("file:"), "base").exists()
    assert table.compact(0, most_changes=0.01) == [int(folders[0].name.removeprefix("bucket="))]
    assert table.read(0).where("id = 7").first().name == "new" and table.read(0).count() == 200


def test_writing_a_version_again_replaces_it(spark, table):
    for name in ("first", "second"):
        table.write_changes(spark.createDataFrame([(7, name, None, "update")], f"{ROW}, op string"), 0)
    assert table.read(0).where("id = 7").first().name == "second"


def test_an_empty_batch_and_an_empty_table(spark, table):
    none = spark.createDataFrame([], f"{ROW}, op string")
    table.write_changes(none, 0)
    assert table.read(0).count() == 200
    empty = KeyedTable(table.first.limit(0), f"{table.path}-empty", buckets=4)
    empty.store()
    assert empty.read(-1).count() == 0
    empty.write_changes(spark.createDataFrame([(1, "a", None, "insert")], f"{ROW}, op string"), 0)
    assert empty.read(0).count() == 1 and empty.compact(0) != [] and empty.read(0).count() == 1
