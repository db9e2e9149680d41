"""What employers are told of their learners' progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.functions.predicates import not_demo_name
from markflow.operators.learners import learner_programmes

# Completion states that count as completed: by study, by prior learning.
COMPLETED = (50, 75)


def employer_progress(t) -> DataFrame:
    """Per employer and programme how many courses its learners must take and
    have completed, with a total per employer (``programid`` null) and one over
    all (both null). ``finished`` counts learners through a whole programme.

    A learner's completions are gathered once and compared with the curriculum
    as arrays; courses never become rows of their own.
    """
    done = t.course_completions.where(F.col("status").isin(*COMPLETED)).groupBy("userid").agg(
        F.collect_set("course").alias("done")
    )
    learners = t.lms_users.where((F.col("suspended") == 0) & (F.col("deleted") == 0) & not_demo_name()).select(
        F.col("id").alias("userid"), F.upper(F.trim(F.coalesce("department", F.lit("")))).alias("employer")
    )
    wanted = F.array_distinct("curriculum")
    rows = learners.join(learner_programmes(t), "userid").join(done, "userid", "left").select(
        "userid", "employer", "programid",
        F.size(wanted).alias("wanted"),
        F.coalesce(F.size(F.array_intersect(wanted, "done")), F.lit(0)).alias("had"),
    )
    sets = [[F.col("employer"), F.col("programid")], [F.col("employer")], []]
    totals = rows.groupingSets(sets, "employer", "programid").agg(
        F.count_distinct("userid").alias("learners"),
        F.coalesce(F.sum("wanted"), F.lit(0)).alias("courses"),
        F.coalesce(F.sum("had"), F.lit(0)).alias("completed"),
        F.count(F.when((F.col("wanted") > 0) & (F.col("had") == F.col("wanted")), 1)).alias("finished"),
    )
    return totals.withColumn("progress", F.try_divide(F.col("completed").cast("double"), F.col("courses")))
