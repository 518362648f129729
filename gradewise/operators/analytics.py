"""Reporting over clean grades: popularity, sketches, trends, GPA, histograms.

All aggregations are algebraic (partial combine before the shuffle) or use
mergeable sketches, so a course holding a large share of rows is reduced in
every task before it is exchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.grades import ingest_score
from gradewise.functions.typed import int_text, long_text, whole_number_text
from gradewise.operators.ordering import rank_desc
from gradewise.sources.sinks import reliable_checkpoint
from gradewise.sources.tables import RAW_TEXT_COLUMNS

# Log2 of the HLL sketch size used for distinct-student estimates (~0.4% error).
DISTINCT_SKETCH_LG_K = 16
# Rank accuracy of approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Rows exported more than this many seconds after a term's first export are late.
LATE_AFTER_SECONDS = 60 * 86_400


def course_popularity_topk(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per faculty, the k courses with most students; ties at the cut kept."""
    counts = ratings.groupBy("faculty", "course_id").agg(F.count(F.lit(1)).alias("students"))
    w = Window.partitionBy("faculty").orderBy(F.desc("students"))
    return (
        counts.withColumn("rank", F.rank().over(w))
        .filter(F.col("rank") <= k)
        .select("faculty", "course_id", "students", F.col("rank").cast("int"))
    )


def approx_distinct_students(clean: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Per course, an HLL estimate of distinct students in one pass.

    Sketches merge across tasks, so a hot course costs one small sketch per
    task rather than a set of its students.
    """
    return (
        clean.filter(F.col("student_id").isNotNull())
        .groupBy("course_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", lg_k)).cast("double").alias("students_estimate"))
    )


def approx_score_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per faculty and course: exact n and approximate quartiles of scores."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    agg = (
        clean.filter(F.col("faculty").isNotNull())
        .groupBy("faculty", "course_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        "faculty",
        "course_id",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def faculty_term_summary(clean: DataFrame) -> DataFrame:
    """Per faculty, school year and semester: students, attempts, mean, pass rate."""
    return clean.groupBy("faculty", "school_year", "semester").agg(
        F.countDistinct("student_id").alias("students"),
        F.count(F.lit(1)).alias("attempts"),
        F.avg("score").alias("avg_score"),
        (F.count_if(F.col("score") > 4.0) * 100.0 / F.count(F.lit(1))).alias("pass_rate"),
    )


def course_pass_trend(clean: DataFrame) -> DataFrame:
    """Pass rate per faculty, course and school year, with the change from the previous year."""
    per_year = (
        clean.filter(F.col("faculty").isNotNull() & F.col("school_year").isNotNull())
        .groupBy("faculty", "course_id", "school_year")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            (F.count_if(F.col("score") > 4.0) * 100.0 / F.count(F.lit(1))).alias("pass_rate"),
        )
    )
    w = Window.partitionBy("faculty", "course_id").orderBy("school_year")
    return (
        per_year.withColumn("prev_year", F.lag("school_year").over(w))
        .withColumn("prev_pass_rate", F.lag("pass_rate").over(w))
        .withColumn("change", F.col("pass_rate") - F.col("prev_pass_rate"))
    )


def retake_outcomes(raw: DataFrame) -> DataFrame:
    """Per course: students with two or more attempts, mean first, best and gain.

    Attempts are distinct scorable raw rows with a valid student id, ordered
    by school year, semester (nulls last) and export time; the first attempt
    takes the lowest score among equal keys. The rows are hash-partitioned
    once by (student, course), which serves both the de-duplication and the
    per-pair aggregation.
    """
    scored = raw.select(
        *RAW_TEXT_COLUMNS,
        "exported_at",
        ingest_score("grade").alias("_score"),
        long_text("student_id").alias("_sid"),
    ).filter(F.col("_score").isNotNull() & F.col("_sid").isNotNull())
    distinct_rows = scored.repartition("_sid", "course_id").distinct()
    year = int_text("school_year")
    sem = int_text("semester")
    order_key = F.struct(
        year.isNull().alias("y_null"),
        year.alias("y"),
        sem.isNull().alias("s_null"),
        sem.alias("s"),
        F.col("exported_at").alias("t"),
        F.col("_score").alias("score"),
    )
    per_pair = distinct_rows.groupBy("_sid", "course_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.min_by("_score", order_key).alias("_first"),
        F.max("_score").alias("_best"),
    )
    return (
        per_pair.filter(F.col("_attempts") >= 2)
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("retakers"),
            F.avg("_first").alias("avg_first"),
            F.avg("_best").alias("avg_best"),
        )
        .withColumn("avg_gain", F.col("avg_best") - F.col("avg_first"))
    )


def student_gpa(clean: DataFrame) -> DataFrame:
    """Credit-weighted mean of best scores over credit-bearing courses, per student."""
    per_course = (
        clean.filter(F.col("student_id").isNotNull())
        .groupBy("student_id", "course_id")
        .agg(F.max("score").alias("best"), F.max("credits").alias("credits"))
        .filter(F.col("credits") > 0)
    )
    return per_course.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("courses"),
        F.sum("credits").cast("bigint").alias("credits_attempted"),
        F.coalesce(F.sum(F.when(F.col("best") > 4.0, F.col("credits"))), F.lit(0))
        .cast("bigint")
        .alias("credits_passed"),
        (F.sum(F.col("best") * F.col("credits")) / F.sum("credits")).alias("gpa"),
    )


def student_progress_by_term(raw: DataFrame) -> DataFrame:
    """Per student and term: mean of the term, mean and credits so far, and the change.

    A term changes a course's part in the totals only by what the best score or
    the credits grew, so the totals are running sums of these differences over a
    student's terms. Only courses with credits above 0 count.
    """
    attempts = raw.select(
        long_text("student_id").alias("student_id"), int_text("school_year").alias("school_year"),
        int_text("semester").alias("semester"), "course_id",
        ingest_score("grade").alias("score"), whole_number_text("credits").alias("credits"),
    ).dropna(subset=["student_id", "school_year", "semester", "score"])
    term = ["student_id", "school_year", "semester"]
    courses = attempts.groupBy(*term, "course_id").agg(
        F.max("score").alias("term_best"), F.max("credits").alias("term_credits")
    )
    of_course = Window.partitionBy("student_id", "course_id").orderBy("school_year", "semester")
    so_far = of_course.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = courses.select(
        *term, "course_id", "term_best",
        F.max("term_best").over(so_far).alias("best"),
        F.greatest(F.max("term_credits").over(so_far), F.lit(0)).alias("credits"),
    )
    parts = {
        "attempted": F.col("credits"),
        "passed": F.when(F.col("best") > 4.0, F.col("credits")).otherwise(0),
        "points": F.col("best") * F.col("credits"),
    }
    grown = running.select(
        *term, "credits", (F.col("term_best") * F.col("credits")).alias("term_points"),
        *((part - F.coalesce(F.lag(part).over(of_course), F.lit(0))).alias(name) for name, part in parts.items()),
    )
    sums = grown.groupBy(*term).agg(*(F.sum(c).alias(c) for c in ("credits", "term_points", *parts)))
    of_student = Window.partitionBy("student_id").orderBy("school_year", "semester")
    total = of_student.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean = lambda points, credits: F.when(credits > 0, points / credits)
    attempted = F.sum("attempted").over(total)
    rows = sums.select(
        *term,
        mean(F.col("term_points"), F.col("credits")).alias("term_gpa"),
        mean(F.sum("points").over(total), attempted).alias("total_gpa"),
        attempted.cast("bigint").alias("credits_attempted"),
        F.sum("passed").over(total).cast("bigint").alias("credits_passed"),
    )
    change = F.col("total_gpa") - F.lag("total_gpa").over(of_student)
    return rows.select(*term, "term_gpa", "total_gpa", change.alias("change"), "credits_attempted", "credits_passed")


def course_demand(clean: DataFrame, scope: DataFrame, students: DataFrame) -> DataFrame:
    """Per course, the active students who still have to pass it, due now or overdue.

    ``scope`` holds the curriculum rows of every student. A student counts once
    per course, by the earliest compulsory term that lists it.
    """
    active = students.filter(F.lower(F.trim("status")) == "active").select("student_id", "semester")
    needed = (
        scope.filter(F.col("term") >= 1).select("student_id", "course_id", "term")
        .join(active, "student_id")
        .filter(F.col("term") <= F.col("semester"))
        .groupBy("student_id", "course_id", "semester")
        .agg(F.min("term").alias("term"))
    )
    best = clean.groupBy("student_id", "course_id").agg(F.max("score").alias("best"))
    still = needed.join(best, ["student_id", "course_id"], "left").filter("best IS NULL OR best <= 4")
    return still.groupBy("course_id").agg(
        F.count_if(F.col("term") == F.col("semester")).alias("due"),
        F.count_if(F.col("term") < F.col("semester")).alias("overdue"),
        F.count_if(F.col("best").isNotNull()).alias("retaking"),
    )


def gpa_rank_in_cohort(gpa: DataFrame, students: DataFrame) -> DataFrame:
    """Rank of each registered student's GPA within faculty and cohort.

    Ranks come from a distributed global order (``rank_desc``), so a large
    faculty cohort is never ranked inside one task.
    """
    people = gpa.select("student_id", "gpa").join(
        students.select("student_id", "faculty", "cohort"), "student_id"
    )
    ranked = rank_desc(people, ["faculty", "cohort"], "gpa", [F.asc("student_id")])
    peers = ranked.groupBy("faculty", "cohort").agg(F.count(F.lit(1)).alias("peers")).select(
        F.col("faculty").alias("_pf"), F.col("cohort").alias("_pc"), "peers"
    )
    out = ranked.join(
        peers,
        F.col("faculty").eqNullSafe(F.col("_pf")) & F.col("cohort").eqNullSafe(F.col("_pc")),
    )
    return out.select(
        "student_id",
        "faculty",
        "cohort",
        "gpa",
        "rank",
        "peers",
        F.when(F.col("peers") == 1, F.lit(0.0))
        .otherwise((F.col("rank") - 1) / (F.col("peers") - 1))
        .alias("percentile"),
    )


def student_standing(clean: DataFrame, students: DataFrame, default_total: int = 128) -> DataFrame:
    """Per registered student: progress toward graduation from best grades.

    passed_credits sums the credits (largest non-null value per course) of
    courses whose best score is above 4; failed_courses counts courses whose
    best score is 4 or less; remaining = credit_total (128 when unknown)
    minus passed_credits, never below 0. Students without grades get zeros.
    """
    per_course = (
        clean.filter(F.col("student_id").isNotNull())
        .groupBy("student_id", "course_id")
        .agg(F.max("score").alias("best"), F.max("credits").alias("credits"))
    )
    per_student = per_course.groupBy("student_id").agg(
        F.coalesce(F.sum(F.when(F.col("best") > 4.0, F.col("credits"))), F.lit(0)).cast("bigint").alias("passed_credits"),
        F.count_if(F.col("best") <= 4.0).alias("failed_courses"),
    )
    total = F.coalesce(F.col("credit_total"), F.lit(default_total)).cast("int")
    passed = F.coalesce(F.col("passed_credits"), F.lit(0)).cast("bigint")
    return students.select("student_id", "faculty", "cohort", "credit_total").join(
        per_student, "student_id", "left"
    ).select(
        "student_id",
        "faculty",
        "cohort",
        total.alias("credit_total"),
        passed.alias("passed_credits"),
        F.coalesce(F.col("failed_courses"), F.lit(0)).cast("bigint").alias("failed_courses"),
        F.greatest(F.lit(0).cast("bigint"), total.cast("bigint") - passed).alias("remaining_credits"),
    )


def _scores_in_bins(clean: DataFrame, *keys: str) -> DataFrame:
    """Clean scores of each group counted in one-point bins (10 in bin 9, negative scores in bin -1)."""
    s = F.col("score")
    b = F.when(s < 0, F.lit(-1)).when(s >= 10, F.lit(9)).otherwise(F.floor(s).cast("int"))
    return (
        clean.filter(F.col("faculty").isNotNull())
        .groupBy("faculty", *keys, b.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def score_histogram(clean: DataFrame) -> DataFrame:
    return _scores_in_bins(clean, "course_id")


def score_histogram_by_term(clean: DataFrame) -> DataFrame:
    """Scores in bins per faculty and term, with each bin's share of the term, so that terms can be compared."""
    term = Window.partitionBy("faculty", "school_year", "semester")
    return _scores_in_bins(clean, "school_year", "semester").withColumn("share", F.col("rows") / F.sum("rows").over(term))


def late_arrivals(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per faculty and term (as stored text): first export, rows, late rows, max delay in days.

    The exports are read once, to count the rows of each term and export time.
    """
    keys = ["faculty", "school_year", "semester"]
    counts = reliable_checkpoint(raw.groupBy(*keys, "exported_at").agg(F.count(F.lit(1)).alias("n")))
    terms = counts.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.min("exported_at").alias("first_export"))
    delay = F.unix_micros("exported_at") - F.unix_micros("first_export")
    return (
        counts.join(terms, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)))
        .groupBy(*keys, "first_export")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(delay > late_after_seconds * 1_000_000, F.col("n")).otherwise(0)).alias("late_rows"),
            F.floor(F.max(delay) / (86_400 * 1_000_000)).cast("bigint").alias("max_delay_days"),
        )
    )


def students_without_grades(students: DataFrame, clean: DataFrame) -> DataFrame:
    """Registered students with no clean grade row (cold-start users)."""
    graded = clean.filter(F.col("student_id").isNotNull()).select("student_id")
    return students.join(graded, "student_id", "left_anti").select(
        "student_id", "cohort", "faculty", "track", "status"
    )


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

POPULARITY_TAIL = """
SELECT faculty, course_id, students, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT faculty, course_id, count(*) AS students,
         rank() OVER (PARTITION BY faculty ORDER BY count(*) DESC) AS rnk
  FROM ratings GROUP BY faculty, course_id) WHERE rnk <= 10"""

FACULTY_TERM_TAIL = """
SELECT faculty, school_year, semester, count(DISTINCT student_id) AS students, count(*) AS attempts,
       avg(score) AS avg_score, 100.0::DOUBLE * count(*) FILTER (WHERE score > 4) / count(*) AS pass_rate
FROM clean GROUP BY faculty, school_year, semester"""

PASS_TREND_TAIL = """
SELECT *, pass_rate - prev_pass_rate AS change FROM (
  SELECT *, lag(school_year) OVER w AS prev_year, lag(pass_rate) OVER w AS prev_pass_rate FROM (
    SELECT faculty, course_id, school_year, count(*) AS attempts,
           100.0::DOUBLE * count(*) FILTER (WHERE score > 4) / count(*) AS pass_rate
    FROM clean WHERE faculty IS NOT NULL AND school_year IS NOT NULL GROUP BY ALL)
  WINDOW w AS (PARTITION BY faculty, course_id ORDER BY school_year))"""

STUDENT_GPA_CTE = """
per_course AS (
  SELECT student_id, course_id, max(score) AS best, max(credits) AS credits
  FROM clean WHERE student_id IS NOT NULL GROUP BY ALL HAVING max(credits) > 0
),
gpa AS (
  SELECT student_id, count(*) AS courses, CAST(sum(credits) AS BIGINT) AS credits_attempted,
         CAST(coalesce(sum(credits) FILTER (WHERE best > 4), 0) AS BIGINT) AS credits_passed,
         sum(best * credits) / sum(credits) AS gpa
  FROM per_course GROUP BY student_id
)"""

GPA_RANK_TAIL = """
SELECT g.student_id, s.faculty, s.cohort, g.gpa,
       CAST(rank() OVER w AS INTEGER) AS rank, count(*) OVER (PARTITION BY s.faculty, s.cohort) AS peers,
       CASE WHEN count(*) OVER (PARTITION BY s.faculty, s.cohort) = 1 THEN 0.0
            ELSE (rank() OVER w - 1)::DOUBLE / (count(*) OVER (PARTITION BY s.faculty, s.cohort) - 1) END
         AS percentile
FROM gpa g JOIN students s ON s.student_id = g.student_id
WINDOW w AS (PARTITION BY s.faculty, s.cohort ORDER BY g.gpa DESC)"""

HISTOGRAM_TAIL = """
SELECT faculty, course_id,
       CAST(CASE WHEN score < 0 THEN -1 WHEN score >= 10 THEN 9 ELSE floor(score) END AS INTEGER) AS bin,
       count(*) AS "rows"
FROM clean WHERE faculty IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT faculty, school_year, semester, min(exported_at) AS first_export, max(exported_at) AS last_export,
         count(*) AS "rows"
  FROM transcript_raw GROUP BY ALL
)
SELECT f.faculty, f.school_year, f.semester, f.first_export, f."rows",
       (SELECT count(*) FROM transcript_raw r WHERE r.faculty IS NOT DISTINCT FROM f.faculty
          AND r.school_year IS NOT DISTINCT FROM f.school_year AND r.semester IS NOT DISTINCT FROM f.semester
          AND epoch_us(r.exported_at) - epoch_us(f.first_export) > 5184000000000) AS late_rows,
       CAST(floor((epoch_us(f.last_export) - epoch_us(f.first_export)) / 86400000000.0) AS BIGINT)
         AS max_delay_days
FROM f"""

STUDENTS_WITHOUT_GRADES_TAIL = """
SELECT student_id, cohort, faculty, track, status FROM students s
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.student_id = s.student_id)"""

RETAKE_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM transcript_raw
),
s AS (
  SELECT TRY_CAST(trim(student_id) AS BIGINT) AS sid, course_id,
         TRY_CAST(trim(school_year) AS INTEGER) AS y, TRY_CAST(trim(semester) AS INTEGER) AS sem, exported_at,
         {score} AS score
  FROM d
),
v AS (SELECT * FROM s WHERE score IS NOT NULL AND sid IS NOT NULL),
pairs AS (
  SELECT sid, course_id, count(*) AS attempts,
         arg_min(score, (y IS NULL, y, sem IS NULL, sem, exported_at, score)) AS first_score,
         max(score) AS best
  FROM v GROUP BY sid, course_id
)
SELECT course_id, count(*) AS retakers, avg(first_score) AS avg_first, avg(best) AS avg_best,
       avg(best) - avg(first_score) AS avg_gain
FROM pairs WHERE attempts >= 2 GROUP BY course_id"""


def _clean_sql(tail: str) -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE

    return f"WITH {CLEAN_ROWS_CTE} {tail}"


def _retake_sql() -> str:
    from gradewise.operators.cleaning import INGEST_SCORE_SQL

    return RETAKE_SQL.replace("{score}", INGEST_SCORE_SQL)


COURSE_POPULARITY_TOPK_SQL = _clean_sql(POPULARITY_TAIL)
FACULTY_TERM_SUMMARY_SQL = _clean_sql(FACULTY_TERM_TAIL)
COURSE_PASS_TREND_SQL = _clean_sql(PASS_TREND_TAIL)
STUDENT_GPA_SQL = _clean_sql(f", {STUDENT_GPA_CTE} SELECT * FROM gpa")
GPA_RANK_IN_COHORT_SQL = _clean_sql(f", {STUDENT_GPA_CTE} {GPA_RANK_TAIL}")
SCORE_HISTOGRAM_SQL = _clean_sql(HISTOGRAM_TAIL)
SCORE_HISTOGRAM_BY_TERM_SQL = _clean_sql(
    """
SELECT *, "rows" / sum("rows") OVER (PARTITION BY faculty, school_year, semester) AS share
FROM (
  SELECT faculty, school_year, semester,
         CAST(CASE WHEN score < 0 THEN -1 WHEN score >= 10 THEN 9 ELSE floor(score) END AS INTEGER) AS bin, count(*) AS "rows"
  FROM clean WHERE faculty IS NOT NULL GROUP BY ALL
)"""
)
STUDENTS_WITHOUT_GRADES_SQL = _clean_sql(STUDENTS_WITHOUT_GRADES_TAIL)
RETAKE_OUTCOMES_SQL = _retake_sql()

STUDENT_STANDING_SQL = _clean_sql(
    """,
pc AS (
  SELECT student_id, course_id, max(score) AS best, max(credits) AS credits
  FROM clean WHERE student_id IS NOT NULL GROUP BY ALL
),
ps AS (
  SELECT student_id, CAST(coalesce(sum(credits) FILTER (WHERE best > 4), 0) AS BIGINT) AS passed_credits,
         count(*) FILTER (WHERE best <= 4) AS failed_courses
  FROM pc GROUP BY student_id
)
SELECT s.student_id, s.faculty, s.cohort, CAST(coalesce(s.credit_total, 128) AS INTEGER) AS credit_total,
       CAST(coalesce(ps.passed_credits, 0) AS BIGINT) AS passed_credits,
       CAST(coalesce(ps.failed_courses, 0) AS BIGINT) AS failed_courses,
       CAST(greatest(0, coalesce(s.credit_total, 128) - coalesce(ps.passed_credits, 0)) AS BIGINT)
         AS remaining_credits
FROM students s LEFT JOIN ps ON ps.student_id = s.student_id"""
)
