"""Assessors' strictness against a least-squares solution over all grades at once.
All grades are made up for the tests."""

import random
from decimal import Decimal
from types import SimpleNamespace

import numpy as np

from markflow import jobs
from markflow.plans.severity import assessor_severity

GRADES = "id long, itemid long, userid long, timemodified long, usermodified long, finalgrade decimal(10,5)"


def _site(spark, grades):
    quizzes = [(k, 100 + k, "deferredfeedback" if k < 8 else "immediatefeedback") for k in range(10)]
    return SimpleNamespace(
        quizzes=spark.createDataFrame(quizzes, "id long, gradeitemid long, preferredbehaviour string"),
        grade_history=spark.createDataFrame(grades, GRADES).selectExpr("*", "'x' as n", "0 as term"),
    )


def _solved(grades):
    """One column for each effect, and one more row for each effect's own square."""
    rows = [g for g in grades if g[1] < 108 and g[4] is not None and g[5] is not None]
    names = sorted({(kind, g[k]) for g in rows for kind, k in (("a", 4), ("q", 1), ("l", 2))})
    x = np.array([[1.0] + [float(g[{"a": 4, "q": 1, "l": 2}[kind]] == key) for kind, key in names] for g in rows])
    squares = np.eye(len(names) + 1)[1:]
    y = np.array([float(g[5]) for g in rows] + [0.0] * len(names))
    found = np.linalg.lstsq(np.vstack([x, squares]), y, rcond=None)[0]
    assert abs((y[: len(rows)] - x @ found).sum()) < 1e-8
    return {key: found[0] + value for (kind, key), value in zip(names, found[1:]) if kind == "a"}


def test_assessors_match_the_whole_least_squares_solution(spark):
    draw = random.Random(5)
    grades = []
    for k in range(400):
        user = 1 if k % 3 == 0 else draw.randrange(60)  # one learner holds a third
        marker = draw.choice([1, 2, 3, 4, None])
        item = 100 + min(draw.randrange(10), 3 * (marker or 1))  # assessors had different quizzes
        value = None if k % 17 == 0 else Decimal(draw.randrange(0, 1000001)) / 100000
        grades.append((k, item, user, 0, marker, value))
    grades += [grades[1]] * 3 + [(900, 101, 77, 0, 50, Decimal(10)), (901, 109, 77, 0, 51, Decimal(10)), (902, 999, 77, 0, 52, Decimal(1))]
    got = {r.assessor_id: r for r in assessor_severity(_site(spark, grades)).collect()}
    want = _solved(grades)
    assert got.keys() == want.keys() and 50 in got
    for assessor, r in got.items():
        own = [float(g[5]) for g in grades if g[4] == assessor and g[5] is not None and g[1] < 108]
        assert r.marked == len(own) and abs(r.raw_mean - sum(own) / len(own)) < 1e-9
        assert abs(r.adjusted_mean - want[assessor]) < 1e-7


def test_a_strict_assessor_of_good_learners_ranks_first(spark):
    # Assessor 1 takes off three marks but has the learners who earn 9; assessor 2 has those who earn 5.
    pairs = [(u, a) for u in range(40) for a in ((1, 3) if u < 20 else (2, 3)) for _ in range(6)]
    grades = [(k, 100 + k % 6, u, 0, a, None if k % 50 == 49 else (9 if u < 20 else 5) - (3 if a == 1 else 0)) for k, (u, a) in enumerate(pairs)]
    rows = assessor_severity(_site(spark, [(*g[:5], None if g[5] is None else Decimal(g[5])) for g in grades])).collect()
    raw = {r.assessor_id: r.raw_mean for r in rows}
    assert rows[0].assessor_id == 1 and raw[1] > raw[2]


def test_no_grades_give_no_assessors(spark, tiny):
    assert assessor_severity(_site(spark, [])).count() == 0
    assert jobs.assessor_severity(spark, tiny).count() > 0
