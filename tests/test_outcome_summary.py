"""Daily counts of sync outcomes, on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from markflow.plans.sync_runs import outcome_summary

OUTCOMES = "seq long, outcome string, reason string, alert boolean"


def test_days_are_utc_in_any_session_zone(spark):
    # Sequence 3 was delivered twice; 23:30 and 00:30 UTC lie on two days.
    seconds = [(1, 1704929400), (2, 1704933000), (3, 1704933000), (3, 1704933000)]
    feed = spark.createDataFrame(seconds, "seq long, s long").select("seq", F.timestamp_seconds("s").alias("received"))
    people = spark.createDataFrame(
        [(1, "created", None, False), (2, "invalid", "no id", True), (3, "invalid", "no id", True)], OUTCOMES
    )
    activities = spark.createDataFrame([(2, "granted", None, False)], OUTCOMES)
    tenth, eleventh = dt.date(2024, 1, 10), dt.date(2024, 1, 11)
    expected = {
        ("people", tenth, "created", None, 1, 0),
        ("people", eleventh, "invalid", "no id", 2, 2),
        ("activities", eleventh, "granted", None, 1, 0),
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert {tuple(r) for r in outcome_summary(people, activities, feed, feed).collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
