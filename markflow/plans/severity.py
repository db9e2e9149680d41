"""How strictly each assessor marks, apart from the quizzes and learners they had."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow.functions import predicates as P

# Terms of the model beside the assessors and quizzes: the overall mean, and the
# grade itself as the right-hand side.
MEAN, GRADE = "mean", "grade"


def assessor_severity(t) -> DataFrame:
    """Per assessor of written quizzes how many grades they gave, their mean, and
    the mean they would give to average work: a low one means a strict assessor.

    Each grade is an overall mean plus effects of its assessor, quiz and learner.
    The effects minimise the squared errors plus their own squares, so that few
    grades move an effect little. Regrades count. Grades without a marker don't.

    Learners grow with the site and are solved for within the sums of
    :func:`normal_equations`. What remains has one unknown per member of staff and
    written quiz, whatever the number of grades, and is solved exactly here.
    """
    written = t.quizzes.where(P.is_written()).select(F.col("gradeitemid").alias("itemid"))
    grades = t.grade_history.where("finalgrade is not null and usermodified is not null").join(written, "itemid", "left_semi")
    sums = normal_equations(grades).toPandas()
    terms = sorted({*sums["term"], *sums["other"]} - {GRADE})
    place = {term: k for k, term in enumerate([*terms, GRADE])}
    plain, reduced = np.zeros((2, len(place), len(place)))
    rows, columns = sums["term"].map(place), sums["other"].map(place)
    for matrix, values in ((plain, sums["plain"]), (reduced, sums["plain"] - sums["by_learner"])):
        matrix[rows, columns] = matrix[columns, rows] = values
    out = []
    if terms:
        penalty = np.diag([float(term != MEAN) for term in terms])
        effects = np.linalg.solve(reduced[:-1, :-1] + penalty, reduced[:-1, -1])
        for term, k in place.items():
            if term.startswith("assessor "):
                marked = plain[k, k]
                out.append((int(term.split()[1]), int(marked), float(plain[k, -1] / marked), float(effects[place[MEAN]] + effects[k])))
    schema = "assessor_id long, marked long, raw_mean double, adjusted_mean double"
    return t.grade_history.sparkSession.createDataFrame(out, schema).orderBy("adjusted_mean", "assessor_id")


def normal_equations(grades: DataFrame) -> DataFrame:
    """For each pair of terms (``term``, ``other``, in either order but once) the sum of
    their products over all grades (``plain``), and the part of it that the learners'
    own effects take up (``by_learner``).

    A term counts 1 in the grades that have it; ``grade`` counts the grade. Grades
    meet once, by learner, as counts per term. Each task adds up its pairs before
    they are shuffled.
    """
    n, total = F.col("n").cast("double"), F.col("total")
    terms = F.array(
        *[
            F.struct(name.alias("term"), amount.alias("amount"))
            for name, amount in (
                (F.lit(MEAN), n),
                (F.concat(F.lit("assessor "), "usermodified"), n),
                (F.concat(F.lit("quiz "), "itemid"), n),
                (F.lit(GRADE), total),
            )
        ]
    )
    cells = grades.groupBy("userid", "usermodified", "itemid").agg(
        F.count("*").alias("n"), F.sum(F.col("finalgrade").cast("double")).alias("total")
    ).select("userid", "n", terms.alias("terms"))
    # Two terms of one cell share its grades; a pair with the grade shares their sum.
    plain = _pairs(cells).select(
        "term", "other", F.when(F.col("term") == GRADE, F.col("amount")).otherwise(F.col("other_amount")).alias("plain"), F.lit(0.0).alias("by_learner")
    )
    learners = (
        cells.select("userid", F.inline("terms"))
        .groupBy("userid", "term").agg(F.sum("amount").alias("amount"))
        .groupBy("userid").agg(
            F.collect_list(F.struct("term", "amount")).alias("terms"),
            F.max(F.when(F.col("term") == MEAN, F.col("amount"))).alias("n"),
        )
    )
    shared = _pairs(learners).select(
        "term", "other", F.lit(0.0).alias("plain"), (F.col("amount") * F.col("other_amount") / (F.col("n") + 1)).alias("by_learner")
    )
    return plain.unionByName(shared).groupBy("term", "other").agg(F.sum("plain").alias("plain"), F.sum("by_learner").alias("by_learner"))


def _pairs(rows: DataFrame) -> DataFrame:
    """Each pair of a row's ``terms`` once, and each term with itself, but for the grade."""
    one = rows.select("n", "terms", F.inline("terms"))
    both = one.select("n", "term", "amount", F.inline("terms").alias("other", "other_amount"))
    return both.where((F.col("term") <= F.col("other")) & ~((F.col("term") == GRADE) & (F.col("other") == GRADE)))
