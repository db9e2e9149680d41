"""Rules of the feed syncs on hand-built rows. All people are made up."""

from pyspark.sql import functions as F

from markflow.operators.relational import first_claims
from markflow.plans.people_sync import align_principal_names
from markflow.plans.supervisor_sync import new_role_snapshot, position_grants
from markflow.sources.feeds import changed_since, iso_time


def test_a_refused_claim_stands_in_nobodys_way(spark):
    rows = [(1, "e1", "u1"), (2, "e1", "u2"), (3, "e3", "u2"), (4, "e3", "u4")]
    claims = spark.createDataFrame(rows, "seq long, email string, username string")
    assert sorted(r.seq for r in first_claims(claims, "seq", ["email", "username"]).collect()) == [1, 3]
    assert first_claims(claims.where("seq > 9"), "seq", ["email", "username"]).count() == 0


def test_only_times_with_an_offset_are_read(spark):
    texts = ["2024-01-10T10:00:00Z", "2024-01-10T10:00:00.7+13:00", "2024-01-10 10:00:00", "2024", "10:30", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_time("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, False]


def test_the_next_mark_keeps_fractions_and_returns_nothing_again(spark):
    rows = [(1, "2024-01-10T10:00:00.2Z"), (2, "2024-01-10T10:00:00.7Z"), (3, "2024-01-09T10:00:00Z")]
    parsed = spark.createDataFrame(rows, "seq long, t string").select(
        "seq", F.lit(True).alias("valid"), F.lit("p").alias("id"), iso_time("t").alias("modified_ts")
    )
    first = changed_since(parsed, 1704880800).select("seq", F.unix_micros("next_mark").alias("mark")).collect()
    assert {r.seq for r in first} == {1, 2} and {r.mark for r in first} == {1704880800_700_000}
    assert changed_since(parsed, first[0].mark / 1_000_000).count() == 0


def test_the_newest_principal_name_wins_even_without_a_change(spark):
    records = spark.createDataFrame([(1, "p1", "ANN@x"), (2, "p2", "ann@x")], "seq long, person_id string, userprincipalname string")
    users = spark.createDataFrame([(7, "ann@x", "ann@x", 0)], "id long, username string, email string, deleted int")
    assert align_principal_names(records, users).count() == 0
    assert align_principal_names(records.where("seq = 1"), users).first().username == "ANN@x"


def test_added_supervisors_have_a_context_and_one_grant(spark):
    roles = spark.createDataFrame(
        [(1, 9, "supervisor", 50, 30, 100, 5, 0, 0)],
        "id long, roleid long, role string, contextid long, contextlevel int, instanceid long, userid long, timemodified long, modifierid long",
    )
    ops = spark.createDataFrame([(100, 6, "add"), (200, 6, "add"), (201, 7, "add")], "learner_id long, holder_id long, op string")
    rows = new_role_snapshot(roles, ops, 10).collect()
    assert {(r.instanceid, r.contextid) for r in rows} == {(100, 50), (200, 250), (201, 251)}
    users = spark.createDataFrame([(6, []), (7, [])], "id long, job_assignments array<struct<positionid:long,organisationid:long>>")
    granted = position_grants(ops.where("holder_id = 6"), users)
    assert [r.userid for r in position_grants(ops, users, granted=granted).collect()] == [7]
