"""Chances of passing an attempt: what they may learn from, and what they gain."""

import math

from pyspark.sql import functions as F

from markflow import config, load_tables
from markflow.plans.chances import pass_chances

AS_OF = config.CHANCES_FROM
LATER = f"timestart >= {AS_OF}"


def _chances(t):
    return {r.attempt_id: r.chance for r in pass_chances(t).collect()}


def test_later_marks_change_no_chance(spark, tiny):
    t = load_tables(spark, tiny)
    altered = t.attempts.withColumns(
        {
            "timefinish": F.when(F.expr(LATER), F.lit(0)).otherwise(F.col("timefinish")),
            "timemodified": F.when(F.expr(LATER), F.lit(1)).otherwise(F.col("timemodified")),
            "sumgrades": F.when(F.expr(LATER), F.lit(100)).otherwise(F.col("sumgrades")).cast("decimal(10,5)"),
        }
    )
    before, after = _chances(t), _chances(t.with_tables(attempts=altered))
    assert before.keys() == after.keys() and len(before) > 50
    assert all(abs(before[k] - after[k]) < 1e-9 for k in before)


def test_chances_beat_the_usual_pass_rate(spark, sf001):
    t = load_tables(spark, sf001)
    full = t.quizzes.where("preferredbehaviour != 'deferredfeedback' and sumgrades > 0").selectExpr("id as quiz", "sumgrades as full")
    rows = t.attempts.where("preview = 0").join(full, "quiz").selectExpr(
        "id", "timestart", "timefinish", "sumgrades is not null as marked", "sumgrades >= full as passed"
    ).collect()
    chances = _chances(t)
    assert chances.keys() == {r.id for r in rows if r.timestart >= AS_OF}
    assert all(0 < c < 1 for c in chances.values())
    known = [r.passed for r in rows if r.marked and r.timestart < AS_OF and 0 < r.timefinish < AS_OF]
    usual = sum(known) / len(known)
    told = [r for r in rows if r.marked and r.id in chances]

    def loss(chance):
        return -sum(math.log(chance(r) if r.passed else 1 - chance(r)) for r in told) / len(told)

    assert loss(lambda r: chances[r.id]) < 0.95 * loss(lambda r: usual)


def test_nothing_known_or_only_passes(spark, tiny):
    t = load_tables(spark, tiny)
    new = _chances(t.with_tables(attempts=t.attempts.where(LATER)))
    assert new and all(0 < c < 1 for c in new.values())
    passed = t.attempts.withColumn("sumgrades", F.lit(99999).cast("decimal(10,5)"))
    sure = _chances(t.with_tables(attempts=passed))
    assert sure.keys() == new.keys() and all(0.8 < c < 1 for c in sure.values())
    assert pass_chances(t.with_tables(attempts=t.attempts.limit(0))).count() == 0
