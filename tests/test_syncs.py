"""Properties of the feed syncs: one outcome per record, replays that change
nothing, and results that do not depend on partitioning."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from markflow import config, load_tables
from markflow.plans import people_sync as ps
from markflow.plans import rpl_sync as rs
from markflow.plans import supervisor_sync as ss
from markflow.plans.sync_runs import RunFolder, run_people_sync, run_rpl_sync, run_supervisor_sync
from markflow.session import work_dir


def _run(spark, name):
    return RunFolder(spark, f"{work_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}", "run", 1)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def people_runs(spark, sf001):
    t = load_tables(spark, sf001)
    first = run_people_sync(t.people_feed, t.lms_users, t.profile_data, t.role_holders, _run(spark, "people"))
    replay_folder = _run(spark, "people-replay")
    replay = run_people_sync(t.people_feed, first.users, first.profile, first.roles, replay_folder)
    return t, first, replay, replay_folder


def test_people_sync_one_outcome_per_record(people_runs):
    t, first, _, _ = people_runs
    seqs = t.people_feed.select("seq").distinct().count()
    assert first.outcomes.count() == seqs
    assert first.outcomes.select("seq").distinct().count() == seqs
    outcomes = {r[0] for r in first.outcomes.select("outcome").distinct().collect()}
    assert outcomes <= {"invalid", "superseded", "updated", "unchanged", "rejected", "created"}
    assert {"invalid", "created", "updated"} <= outcomes


def test_people_sync_replay_changes_nothing(spark, people_runs):
    _, first, replay, folder = people_runs
    outcomes = {r[0] for r in replay.outcomes.select("outcome").distinct().collect()}
    assert outcomes <= {"unchanged", "superseded", "invalid", "rejected"}
    assert spark.read.parquet(folder.path("id_map_changes")).count() == 0
    assert spark.read.parquet(folder.path("verifier_role_grants")).count() == 0
    assert spark.read.parquet(folder.path("profile_field_changes")).count() == 0
    assert replay.users.count() == first.users.count()


def test_new_users_get_fresh_distinct_ids(people_runs):
    t, first, _, _ = people_runs
    max_before = t.lms_users.agg(F.max("id")).first()[0]
    created = first.outcomes.where(F.col("outcome") == "created").select("userid")
    ids = [r[0] for r in created.collect()]
    assert ids and len(ids) == len(set(ids)) and min(ids) > max_before
    assert first.users.select("id").distinct().count() == first.users.count()


def test_people_sync_ignores_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    one = ps.people_sync(t.people_feed.coalesce(1), t.lms_users, t.profile_data, t.role_holders)
    many = ps.people_sync(t.people_feed.repartition(7), t.lms_users.repartition(5), t.profile_data, t.role_holders)
    cols = ("seq", "outcome", "reason", "userid")
    assert _rows(one.outcomes, *cols) == _rows(many.outcomes, *cols)
    assert _rows(one.slot_writes, "userid", "fieldid", "data") == _rows(many.slot_writes, "userid", "fieldid", "data")


def test_rpl_sync_replay_grants_and_revokes_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    first = run_rpl_sync(t.activity_feed, t.courses, t.quizzes, t.lms_users, t.quiz_state, _run(spark, "rpl"))
    results = {r[0] for r in first.outcomes.select("outcome").distinct().collect()}
    assert {"granted", "invalid", "rejected"} <= results
    assert first.outcomes.count() == t.activity_feed.count()
    replay = run_rpl_sync(t.activity_feed, t.courses, t.quizzes, t.lms_users, first.state, _run(spark, "rpl-replay"))
    assert replay.outcomes.where(F.col("outcome").isin("granted", "revoked")).count() == 0


def test_supervisor_sync_replay_keeps_everything(spark, sf001):
    t = load_tables(spark, sf001)
    first = run_supervisor_sync(t.people_feed, t.lms_users, t.role_holders, _run(spark, "sup"))
    ops = {r[0] for r in first.ops.select("op").distinct().collect()}
    assert ops == {"add", "keep", "remove"}
    replay = run_supervisor_sync(t.people_feed, t.lms_users, first.roles, _run(spark, "sup-replay"))
    assert {r[0] for r in replay.ops.select("op").distinct().collect()} <= {"keep"}


# Hand-built records --------------------------------------------------------------
# The people, e-mail addresses and feed bodies below are made up for the test.
def _person(pid, username, email, **extra):
    body = {
        "id": pid, "username": username, "firstname": "Ana", "lastname": "Tipa", "email": email,
        "mobile": "021 000", "landline": "", "organisation": "Acme Builders",
        "modified": "2024-01-10T10:00:00+13:00", "assessorgroup": "Assessor Group 03",
        "trainingsupervisorid": "", "agents": [],
    }
    body.update(extra)
    return json.dumps(body)


def test_odd_people_records(spark, sf001):
    t = load_tables(spark, sf001)
    existing = t.lms_users.where(F.col("idnumber") != "").orderBy("id").limit(1).first()
    rows = [
        (1, "[1, 2, 3]"),                                     # not an object
        (2, '{"id": "X1", "username": "trunc'),               # truncated
        (3, json.dumps({"id": "X2", "username": "a"})),        # missing keys
        (4, _person("X3", "New.Person", "new.person@example.org", status="ACTIVE")),
        (5, _person("X3", "New.Person", "new.person@example.org", status="Inactive")),  # supersedes 4
        (6, _person("X4", "bad user!", "bad@example.org")),    # invalid username
        (7, _person("X5", "fresh.one", existing["email"].upper() if existing["email"] else "x")),
        (8, _person("X6", "first.claim", "shared@example.org")),
        (9, _person("X7", "second.claim", "SHARED@example.org")),  # loses the contest
        (10, _person("X8", "emptymail", "")),
        (11, _person("X9", "nullorg", "nullorg@example.org", organisation=None)),
        (12, _person(existing["idnumber"], existing["username"], existing["email"], firstname="Changed")),
        (12, _person(existing["idnumber"], existing["username"], existing["email"], firstname="Changed")),
    ]
    feed = spark.createDataFrame(
        [(seq, body) for seq, body in rows], "seq bigint, body string"
    ).withColumn("received", F.current_timestamp().cast("timestamp"))
    r = ps.people_sync(feed, t.lms_users, t.profile_data, t.role_holders)
    got = {row["seq"]: (row["outcome"], row["reason"]) for row in r.outcomes.collect()}
    assert got[1] == ("invalid", "not an object")
    assert got[2] == ("invalid", "not an object")
    assert got[3] == ("invalid", "firstname")
    assert got[4] == ("superseded", None)
    assert got[5] == ("created", None)
    assert got[6] == ("rejected", "invalid username")
    if existing["email"]:
        assert got[7] == ("rejected", "email in use")
    assert got[8] == ("created", None)
    assert got[9] == ("rejected", "email in use")
    assert got[10] == ("rejected", "empty email")
    assert got[11] == ("rejected", "missing field")
    assert got[12] == ("updated", None)
    assert len(got) == 12
    norm = {row["seq"]: row for row in r.normalised.collect()}
    assert norm[5]["suspended"] == 1 and norm[5]["username"] == "new.person"
    assert norm[4]["status_warning"] is False
    created = r.creates.where(F.col("person_id") == "X3").first()
    assert created["department"] == "Acme Builders" and created["phone2"] == "" and created["city"] == "*"
    changed = r.changes.first()
    assert "firstname" in changed["changed"] and changed["rejected"] is False
    assert changed["changed"][0] in ("username", "firstname")


def test_odd_activity_records(spark, sf001):
    t = load_tables(spark, sf001)
    quiz = t.quizzes.orderBy("id").first()
    course = t.courses.where(F.col("id") == quiz["course"]).first()
    user = t.lms_users.where((F.col("deleted") == 0) & (F.col("idnumber") != "")).orderBy("id").first()

    def activity(seq, atype="mod_quiz", status="Complete", course_id=course["idnumber"] or "none",
                 code=course["shortname"], name=quiz["name"], person=user["idnumber"]):
        return (seq, json.dumps({
            "id": f"A{seq}", "status": status, "person": {"id": person, "username": "nobody"},
            "course": {"id": course_id, "code": code},
            "activity": {"id": "1", "name": f"  {name.strip().upper()} ", "type": atype},
            "modified": "2024-01-10T10:00:00Z",
        }))

    rows = [
        (1, '{"id": "A1", "person": {"id": "P1"'),
        (2, json.dumps({"id": "A2", "person": {"id": "P"}})),
        activity(3, atype="quiz"),
        activity(4, atype="mod_assign"),
        activity(5, atype="mod_quiz_x"),
        activity(6, person="NO-SUCH-PERSON"),
        activity(7, course_id="NO-COURSE", code="NO-CODE"),
        activity(8, name="No Such Quiz"),
        activity(9, status=" complete "),
        activity(10, status="Complete"),
    ]
    feed = spark.createDataFrame(rows, "seq bigint, body string").withColumn("received", F.current_timestamp())
    r = rs.rpl_sync(feed, t.courses, t.quizzes, t.lms_users, t.quiz_state)
    got = {row["seq"]: (row["outcome"], row["reason"]) for row in r.outcomes.collect()}
    assert got[1] == ("invalid", "not an object")
    assert got[2][0] == "invalid" and got[2][1] == "person.username"
    assert got[3] == ("rejected", "bad type")
    assert got[4] == ("rejected", "module not found")
    assert got[5] == ("rejected", "bad type")
    assert got[6] == ("rejected", "user not found")
    assert got[7] == ("rejected", "course not found")
    assert got[8] == ("rejected", "activity not found")
    assert got[9] == ("superseded", None)
    assert got[10][0] in {"granted", "no_change"} or got[10] == ("rejected", "criterion not found")


def test_feed_changed_since_mark(spark, sf001):
    from markflow.sources.feeds import changed_since, parse_people

    t = load_tables(spark, sf001)
    parsed = parse_people(t.people_feed)
    kept = changed_since(parsed, config.DEFAULT_LAST_SYNC)
    rows = kept.collect()
    assert rows and all(r["modified"].timestamp() > config.DEFAULT_LAST_SYNC for r in rows)
    assert len({r["next_mark"] for r in rows}) == 1
    assert max(r["modified"] for r in rows) == rows[0]["next_mark"]
    none = changed_since(parsed, 4102444800)
    assert none.count() == 0
