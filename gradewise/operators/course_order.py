"""Does passing one course beforehand help with another? Counts for every pair of courses.

A student's courses are compared as rows of a matrix, a block of students at a
time; each task sends one count per pair of courses, never one row per student
and pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.grades import ingest_score
from gradewise.functions.typed import int_text, long_text
from gradewise.operators.cleaning import CLEAN_ROWS_CTE
from gradewise.operators.similarity import with_home_block
from gradewise.operators.tasks import ship_by_value

ship_by_value(__name__)

# Students whose terms are held as one matrix of students and courses.
STUDENTS_AT_ONCE = 4096
# Terms that stand for a course never passed, and for one never tried.
NEVER_PASSED, NEVER_TRIED = 2**63 - 1, -(2**63)

PAIR_SCHEMA = "faculty string, earlier_course string, course_id string, prepared long, prepared_passes long"


def first_tries(raw: DataFrame) -> DataFrame:
    """Per faculty, student and course: term of the first try, whether it passed, term of the first pass.

    A term is one number that grows with year and semester. The first try is the
    highest score of the earliest term.
    """
    # The semester is shifted to be positive, so that it fills the lower half of the number.
    term = F.shiftleft(F.col("year").cast("bigint"), 32).bitwiseOR(F.col("semester").cast("bigint") + 2**31)
    attempts = (
        raw.select(
            "faculty", "course_id", long_text("student_id").alias("student_id"), int_text("school_year").alias("year"),
            int_text("semester").alias("semester"), ingest_score("grade").alias("score"),
        )
        .dropna()
        .withColumn("term", term)
    )
    return attempts.groupBy("faculty", "student_id", "course_id").agg(
        F.min("term").alias("tried"),
        (F.min(F.struct("term", -F.col("score")))["col2"] < -4.0).alias("passed"),
        F.coalesce(F.min(F.when(F.col("score") > 4.0, F.col("term"))), F.lit(NEVER_PASSED)).alias("passed_in"),
    )


def _count_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each pair of courses, how many of these students passed the one before they tried the other."""
    students, _ = pd.factorize(pdf["student_id"])
    courses, names = pd.factorize(pdf["course_id"])
    shape = (students.max() + 1, len(names))
    tried, passed_in = np.full(shape, NEVER_TRIED), np.full(shape, NEVER_PASSED)
    passed = np.zeros(shape, dtype=bool)
    tried[students, courses] = pdf["tried"]
    passed_in[students, courses] = pdf["passed_in"]
    passed[students, courses] = pdf["passed"]
    prepared, passes = np.zeros((2, len(names), len(names)), dtype=np.int64)
    for course in range(len(names)):
        takers = np.flatnonzero(tried[:, course] != NEVER_TRIED)
        before = passed_in[takers] < tried[takers, course, None]
        prepared[:, course] = before.sum(axis=0)
        passes[:, course] = before[passed[takers, course]].sum(axis=0)
    earlier, later = np.nonzero(prepared)
    return pd.DataFrame(
        {
            "faculty": pdf["faculty"].iloc[0],
            "earlier_course": np.asarray(names, dtype=object)[earlier],
            "course_id": np.asarray(names, dtype=object)[later],
            "prepared": prepared[earlier, later],
            "prepared_passes": passes[earlier, later],
        }
    )


def course_order_effect(tries: DataFrame, students_at_once: int = STUDENTS_AT_ONCE) -> DataFrame:
    """Pass rates at the first try of a course, with and without a pass of another one beforehand.

    ``tries`` are the rows of ``first_tries``. Pairs that no student took in that order are left out.
    """
    blocks = with_home_block(tries, students_at_once).drop("_nb")
    pairs = (
        blocks.groupBy("faculty", "_b")
        .applyInPandas(_count_pairs, PAIR_SCHEMA)
        .groupBy("faculty", "earlier_course", "course_id")
        .agg(F.sum("prepared").alias("prepared"), F.sum("prepared_passes").alias("prepared_passes"))
    )
    totals = tries.groupBy("faculty", "course_id").agg(
        F.count(F.lit(1)).alias("takers"), F.count_if("passed").alias("passes")
    )
    unprepared = F.col("takers") - F.col("prepared")
    return pairs.join(totals, ["faculty", "course_id"]).select(
        "faculty", "earlier_course", "course_id", "prepared", unprepared.alias("unprepared"),
        (F.col("prepared_passes") * 100.0 / F.col("prepared")).alias("prepared_pass"),
        F.try_divide((F.col("passes") - F.col("prepared_passes")) * 100.0, unprepared).alias("unprepared_pass"),
    )


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the job.

COURSE_ORDER_EFFECT_SQL = f"""WITH {CLEAN_ROWS_CTE},
attempts AS (
  SELECT faculty, student_id, course_id, score, CAST(school_year AS HUGEINT) * 4294967296 + semester AS term
  FROM scored_raw
  WHERE score IS NOT NULL AND faculty IS NOT NULL AND student_id IS NOT NULL AND course_id IS NOT NULL
    AND school_year IS NOT NULL AND semester IS NOT NULL
),
firsts AS (
  SELECT faculty, student_id, course_id, min(term) AS tried, min(term) FILTER (score > 4) AS passed_in
  FROM attempts GROUP BY ALL
),
tries AS (
  SELECT f.faculty, f.student_id, f.course_id, f.tried, max(a.score) > 4 AS passed
  FROM firsts f JOIN attempts a ON a.faculty = f.faculty AND a.student_id = f.student_id
    AND a.course_id = f.course_id AND a.term = f.tried
  GROUP BY ALL
),
totals AS (SELECT faculty, course_id, count(*) AS takers, count(*) FILTER (passed) AS passes FROM tries GROUP BY ALL),
pairs AS (
  SELECT t.faculty, e.course_id AS earlier_course, t.course_id, count(*) AS prepared,
         count(*) FILTER (t.passed) AS prepared_passes
  FROM tries t JOIN firsts e ON e.faculty = t.faculty AND e.student_id = t.student_id AND e.passed_in < t.tried
  WHERE e.course_id <> t.course_id GROUP BY ALL
)
SELECT p.faculty, p.earlier_course, p.course_id, p.prepared, t.takers - p.prepared AS unprepared,
       100.0 * p.prepared_passes / p.prepared AS prepared_pass,
       CASE WHEN t.takers > p.prepared THEN 100.0 * (t.passes - p.prepared_passes) / (t.takers - p.prepared) END AS unprepared_pass
FROM pairs p JOIN totals t ON t.faculty = p.faculty AND t.course_id = p.course_id"""
