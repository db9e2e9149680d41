"""The night's run: what it leaves, and going on after a stop."""

import uuid

import pytest
from pyspark.sql import functions as F

from markflow import load_tables
from markflow.plans import dashboards, overnight
from markflow.session import work_dir

CHANGED = ("lms_users", "profile_data", "role_holders", "quiz_state")


@pytest.fixture(scope="module")
def site(spark, tiny):
    return load_tables(spark, tiny)


def _folder(spark):
    return f"{work_dir(spark)}/nights/{uuid.uuid4().hex}"


def _rows(tables):
    return {name: sorted(map(str, tables.table(name).collect())) for name in CHANGED}


def test_a_stopped_night_goes_on_after_its_last_sync(spark, site, monkeypatch):
    whole = _rows(overnight.refresh(site, _folder(spark)))
    assert all(whole[name] != rows for name, rows in _rows(site).items())
    folder, ran = _folder(spark), []

    def stop(t, run, now):
        raise RuntimeError("stopped")

    people, supervisors, credit = overnight.NIGHT
    monkeypatch.setattr(overnight, "NIGHT", (people, supervisors, ("credit", stop)))
    with pytest.raises(RuntimeError, match="stopped"):
        overnight.refresh(site, folder)
    noted = [(name, lambda *a, name=name, sync=sync: (ran.append(name), sync(*a))) for name, sync in (people, supervisors, credit)]
    monkeypatch.setattr(overnight, "NIGHT", noted)
    assert _rows(overnight.refresh(site, folder)) == whole
    assert ran == ["credit"]


def test_the_checks_are_compared_on_both_sets_of_tables(spark, site):
    # A made-up night that suspends every learner and leaves nothing to check.
    after = site.with_tables(lms_users=site.lms_users.withColumn("suspended", F.lit(1)))
    rows = {r.report: r for r in overnight.compare_checks(site, after).collect()}
    counts = {r.report: r["rows"] for r in dashboards.daily_check_counts(site).collect()}
    assert {k: r.rows_before for k, r in rows.items()} == counts and len(rows) == 5
    assert all(r.change == r.rows_after - r.rows_before for r in rows.values())
    assert rows["unassigned_learners"].rows_after == 0
