"""Which supervisor a record names and which slots are written. All people are
made up."""

import pytest

from markflow.plans import people_sync as ps

PERSON = (
    "seq long, userid long, person_id string, created boolean, trainingsupervisorid string, "
    "agents array<struct<id: string, type: string, email: string>>"
)
USER = "id long, idnumber string, email string, deleted int"
FIELD = "userid long, fieldid int, data string"


@pytest.fixture
def users(spark):
    rows = [(10, "S1", "s1@x", 0), (11, "S1", "other@x", 0), (9, "S1", "s1@x", 1), (12, "S2", "s2@x", 0), (13, "", "", 0)]
    return spark.createDataFrame(rows, USER)


def test_the_first_supervisor_of_the_first_two_agents(spark, users):
    s1, s2, other = ("S1", "Supervisor", "s1@x"), ("S2", "Supervisor", "s2@x"), ("S1", "supervisor", "s1@x")
    people = [
        (1, 100, [s1, s2], False), (2, 101, [other, s2], False), (3, 102, [other, other, s2], False), (4, 103, [], False), (5, 104, None, False),
        (6, 105, [("S1", "Supervisor", "other@x")], False), (7, 106, [("S1", "Supervisor", "none@x")], False),
        (8, 107, [("S1", "Supervisor", "none@x")], True), (9, 108, [("", "Supervisor", "")], True), (10, 109, [("S9", "Supervisor", "s1@x"), s1], True),
    ]
    rows = spark.createDataFrame([(seq, user, f"P{user}", new, "", agents) for seq, user, agents, new in people], PERSON)
    got = {r.seq: (r.learner_id, r.supervisor_id, r.supervisor_ext) for r in ps.pick_supervisor(rows, users).collect()}
    assert got == {1: (100, 10, "S1"), 2: (101, 12, "S2"), 6: (105, 11, "S1"), 8: (107, 10, "S1")}


def writes(spark, users, picks, fields):
    picked = spark.createDataFrame(picks, "seq long, learner_id long, supervisor_id long, supervisor_ext string, trainingsupervisorid string")
    found = ps.supervisor_slot_writes(picked, spark.createDataFrame(fields, FIELD), users)
    return {(r.userid, r.fieldid): r.data for r in found.collect()}


@pytest.mark.parametrize(
    "primary, slot", [(None, 9), ("Not assigned", 9), ("T1", 9), ("somebody", 11)],
)
def test_the_supervisors_own_slot_decides_where_the_id_goes(spark, users, primary, slot):
    fields = [(100, 9, "old"), (100, 11, "old"), (12, 11, "Not assigned")] + ([(12, 9, primary)] if primary else [])
    got = writes(spark, users, [(1, 100, 12, "S2", "T1")], fields)
    rest = 20 - slot
    want = {(100, slot): "S2", (12, slot): "S2", (100, rest): "Not assigned", (12, rest): "Not assigned"}
    held = {(u, f): d for u, f, d in fields}
    assert got == {k: v for k, v in want.items() if held.get(k) != v and (v == "S2" or k in held)}


def test_colliding_slots_go_to_the_learner_then_the_lowest_record(spark, users):
    # 12 is a learner of 10, and supervises 100 and 101.
    got = writes(spark, users, [(1, 100, 12, "S2", ""), (2, 101, 12, "S2", ""), (3, 12, 10, "S1", ""), (4, 100, 10, "S1", "")], [(5, 9, "x")])
    assert got == {(100, 9): "S2", (101, 9): "S2", (12, 9): "S1", (10, 9): "S1"}


def test_the_single_slot_holds_the_supervisor_or_the_person(spark):
    people = spark.createDataFrame([(k, 100 + k, f"P{k}", False, t, None) for k, t in enumerate(["T1", "", None, "T1", "T1"])], PERSON)
    fields = spark.createDataFrame([(103, 9, "T1"), (104, 9, "T2"), (100, 11, "T1")], FIELD)
    got = {r.userid: (r.fieldid, r.data, r.op) for r in ps.single_slot_writes(people, fields).collect()}
    assert got == {100: (9, "T1", "insert"), 101: (9, "P1", "insert"), 102: (9, "P2", "insert"), 104: (9, "T1", "update")}
