"""The chance that a learner passes an auto-marked attempt that they start now."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.functions import predicates as P

# Attempts from this number on count as alike.
LAST_ATTEMPT = 10
# Average attempts added to those of each number, quiz and learner, so that few tell little.
NUMBER_WEIGHT, QUIZ_WEIGHT, LEARNER_WEIGHT = 10, 40, 10

SIGNS = ("by_number", "by_quiz", "by_learner", "best", "seen", "unseen")


def pass_chances(t, as_of: int = config.CHANCES_FROM, practice: int = 90 * config.DAY) -> DataFrame:
    """Each attempt at an auto-marked quiz from ``as_of`` on, previews left out, with
    the chance (``chance``, between 0 and 1) that its marks reach the quiz's.

    Only attempts started and finished before ``as_of`` teach. Those started in the
    last ``practice`` seconds before it are the examples of a logistic regression,
    judged by what was known when that time began, just as the attempts from
    ``as_of`` on are judged by what is known then.
    """
    full = t.quizzes.where(~P.is_written() & (F.col("sumgrades") > 0)).select(F.col("id").alias("quiz"), F.col("sumgrades").alias("full"))
    attempts = (
        t.attempts.where("preview = 0")
        .select(F.col("id").alias("attempt_id"), "userid", "quiz", "attempt", "timestart", "timefinish", "sumgrades")
        .join(F.broadcast(full), "quiz")
    )
    known = attempts.where(
        (F.col("timestart") < as_of) & (F.col("timefinish") < as_of) & (F.col("timefinish") > 0) & F.col("sumgrades").isNotNull()
    ).withColumn("passed", (F.col("sumgrades") >= F.col("full")).cast("double"))
    begin = as_of - practice
    examples = with_signs(known.where(F.col("timestart") >= begin), known.where((F.col("timestart") < begin) & (F.col("timefinish") < begin)))
    # One pass and one failure without signs: the chances stay between 0 and 1 where all passed, or none.
    anchors = t.attempts.sparkSession.range(2).select(F.col("id").cast("double").alias("passed"), *[F.lit(0.0).alias(s) for s in SIGNS])
    signs = VectorAssembler(inputCols=list(SIGNS), outputCol="signs")
    model = LogisticRegression(featuresCol="signs", labelCol="passed", probabilityCol="chances", regParam=1e-3).fit(
        signs.transform(examples.select("passed", *SIGNS).unionByName(anchors))
    )
    judged = model.transform(signs.transform(with_signs(attempts.where(F.col("timestart") >= as_of).drop("timefinish", "sumgrades"), known)))
    return judged.select("attempt_id", "userid", "quiz", "attempt", vector_to_array("chances")[1].alias("chance"))


def with_signs(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` with what the ``known`` attempts say of each: the log odds of attempts of
    its number (``by_number``), how far its quiz and its learner lie off those, the best
    share of marks the learner reached in the quiz, how many attempts at it are known
    (``seen``), and how many came since (``unseen``)."""
    number = F.least("attempt", F.lit(LAST_ATTEMPT))
    rate = known.agg(((F.coalesce(F.sum("passed"), F.lit(0)) + 1) / (F.count("*") + 2)).alias("rate"))
    # One row for each of the ten numbers, and one for each quiz of the catalogue below.
    numbers = F.broadcast(
        known.groupBy(number.alias("number")).agg(F.sum("passed").alias("passes"), F.count("*").alias("n"))
        .crossJoin(rate)
        .select("number", ((F.col("passes") + NUMBER_WEIGHT * F.col("rate")) / (F.col("n") + NUMBER_WEIGHT)).alias("expected"))
    )
    usual = known.withColumn("number", number).join(numbers, "number")

    def off(key: str, weight: int) -> DataFrame:
        """Passes over expected passes, both with ``weight`` average attempts more."""
        more = weight * F.avg("expected")
        return usual.groupBy(key).agg(F.log((F.sum("passed") + more) / (F.sum("expected") + more)).alias(f"{key}_off"))

    pairs = known.groupBy("userid", "quiz").agg(F.max(F.col("sumgrades") / F.col("full")).cast("double").alias("best"), F.max("attempt").alias("seen"))
    out = (
        rows.withColumn("number", number).join(numbers, "number", "left").crossJoin(F.broadcast(rate))
        .join(F.broadcast(off("quiz", QUIZ_WEIGHT)), "quiz", "left")
        .join(off("userid", LEARNER_WEIGHT), "userid", "left")
        .join(pairs, ["userid", "quiz"], "left")
    )
    seen = F.coalesce("seen", F.lit(0))
    return out.withColumns(
        {
            "by_number": _log_odds(F.coalesce("expected", "rate")),
            "by_quiz": F.coalesce("quiz_off", F.lit(0.0)),
            "by_learner": F.coalesce("userid_off", F.lit(0.0)),
            "best": F.coalesce("best", F.lit(0.0)),
            "seen": F.log1p(seen.cast("double")),
            "unseen": F.log1p(F.greatest(F.col("attempt") - 1 - seen, F.lit(0)).cast("double")),
        }
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
