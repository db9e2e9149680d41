"""Links, messages and times that assessors act on."""

from datetime import datetime, timezone

import pytest

from markflow import load_tables
from markflow.functions.columns import time_label


@pytest.fixture(scope="module")
def site(spark, sf01):
    return load_tables(spark, sf01)


def test_times_do_not_follow_the_session_zone(spark):
    seconds = [0, 1678028829, 1678028829 + 43200, 1677974400, 1678017600, None]
    rows = spark.createDataFrame([(k, s) for k, s in enumerate(seconds)], "k int, t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = rows.orderBy("k").select(time_label("t").alias("day"), time_label("t", clock=12).alias("half")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r, s in zip(got[:-1], seconds):
        when = datetime.fromtimestamp(s, timezone.utc)
        assert r.day == when.strftime("%d %B %Y %H:%M:%S")
        assert r.half == f"{when:%d %B %Y} {when.hour % 12 or 12}:{when:%M %p}"
    assert got[-1].day is None and got[-1].half is None
