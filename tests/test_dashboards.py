"""Dashboard counts against the reports they count."""

import re

import pytest

from markflow import config, load_tables
from markflow.plans import dashboards


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def site(spark, sf01, odd, request):
    return load_tables(spark, sf01 if request.param == "sf0.1" else odd)


def _by_viewer(rows):
    return {r.viewer_id: r["count"] for r in rows.groupBy("viewer_id").count().collect()}


def test_attempts_are_read_once(site):
    plan = dashboards.report_marks(site, list(config.ROSTER))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[.*uniqueid#", plan)) == 1


def test_no_shuffle_carries_attempts_with_their_learners(spark, site):
    """Each attempt would take its learner's enrolments and curricula along."""
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        plan = dashboards.report_marks(site, list(config.ROSTER))._jdf.queryExecution()
        text = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(size, before)
    carried = [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)]
    assert any("timemodified" in c and "attempt" in c for c in carried)
    assert not any(c & {"attempt", "userid"} == {"attempt", "userid"} and c & {"programmes", "enrolments", "firstname"} for c in carried)
