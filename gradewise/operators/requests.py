"""Grade requests: typed grades, latest request, candidates, credit budget, lists.

A request carries a scope (faculty, track, subtrack), the term the student is
about to start, the credits required to graduate, and a list of typed grades.
Repeated deliveries carry the same ``request_id`` and identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.grades import clip_score, request_score
from gradewise.functions.typed import long_text
from gradewise.operators.catalog import curriculum_scope
from gradewise.operators.cleaning import CLEAN_ROWS_CTE

# Credits required to graduate when a request does not say.
DEFAULT_CREDIT_TOTAL = 128

REQUEST_COLUMNS = (
    "request_id",
    "student_id",
    "faculty",
    "track",
    "subtrack",
    "semester",
    "credit_total",
    "submitted_at",
    "received_at",
    "grades",
)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (deliveries of one request are identical)."""
    return requests.dropDuplicates(["request_id"])


def grade_request(requests: DataFrame) -> DataFrame:
    """One row per typed grade (1-based ``pos``) with its REQUEST-rule score."""
    exploded = distinct_requests(requests).select(
        "request_id", "student_id", F.posexplode("grades").alias("_pos", "_g")
    )
    return exploded.select(
        "request_id",
        "student_id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_g.course_id").alias("course_id"),
        F.col("_g.course_name").alias("course_name"),
        F.col("_g.credits").alias("credits"),
        F.col("_g.grade").alias("grade"),
        request_score(F.col("_g.grade")).alias("score"),
    )


def request_grades_clean(requests: DataFrame) -> DataFrame:
    """Scorable typed grades with a course; a course typed twice stays twice."""
    return (
        grade_request(requests)
        .filter(F.col("score").isNotNull() & F.col("course_id").isNotNull())
        .select("request_id", "student_id", "pos", "course_id", "course_name", "credits", "score")
    )


def typed_grade_check(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each typed grade with the official attempts of that student and course.

    ``status`` is ``best`` or ``other attempt`` where the score is an official one, ``missing``
    where the transcript has no attempt, ``higher`` above the best one, else ``unmatched``.
    Scores of both sides follow the request rule, which knows pass and fail codes.
    """
    official = (
        raw.select(long_text("student_id").alias("student_id"), "course_id", request_score("grade").alias("_official"))
        .filter(F.col("student_id").isNotNull() & F.col("_official").isNotNull())
        .groupBy("student_id", "course_id")
        .agg(F.max("_official").alias("official_best"), F.collect_set("_official").alias("_scores"))
    )
    score, best = F.col("score"), F.col("official_best")
    status = (
        F.when(best.isNull(), "missing")
        .when(score == best, "best")
        .when(F.array_contains("_scores", score), "other attempt")
        .when(score > best, "higher")
        .otherwise("unmatched")
    )
    return (
        request_grades_clean(requests)
        .join(official, ["student_id", "course_id"], "left")
        .select("request_id", "student_id", "pos", "course_id", "score", "official_best", status.alias("status"))
    )


def latest_request_per_student(requests: DataFrame) -> DataFrame:
    """Each student's latest request: greatest submitted_at, then received_at, then request_id."""
    w = Window.partitionBy("student_id").orderBy(
        F.desc_nulls_last("submitted_at"), F.desc_nulls_last("received_at"), F.desc("request_id")
    )
    return (
        requests.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= 1)
        .select("student_id", *[c for c in REQUEST_COLUMNS if c != "student_id"])
    )


def request_candidates(
    requests: DataFrame, students: DataFrame, curriculum: DataFrame
) -> DataFrame:
    """In-scope curriculum courses of each request without a typed scorable grade.

    The scope uses the student's cohort from the register and the request's
    own faculty, track and subtrack. Requests of unregistered students give
    no rows.
    """
    reqs = distinct_requests(requests).select(
        "request_id", "student_id", "faculty", "track", "subtrack"
    )
    people = reqs.join(students.select("student_id", "cohort"), "student_id")
    scope = curriculum_scope(people, curriculum, id_col="request_id", extra_cols=("student_id",))
    typed = request_grades_clean(requests).select("request_id", "course_id", "credits")
    open_rows = scope.join(typed, ["request_id", "course_id", "credits"], "left_anti")
    return open_rows.select(
        "request_id", "student_id", "course_id", "faculty", "track", "credits", "term"
    ).distinct()


def request_credit_budget(
    requests: DataFrame, students: DataFrame, curriculum: DataFrame
) -> DataFrame:
    """Earned credits, compulsory credits still open, and the free-elective budget."""
    reqs = distinct_requests(requests).select("request_id", "student_id", "credit_total")
    earned = (
        request_grades_clean(requests)
        .groupBy("request_id")
        .agg(F.sum("credits").alias("_earned"))
    )
    remaining = (
        request_candidates(requests, students, curriculum)
        .filter(F.col("term") != 0)
        .groupBy("request_id")
        .agg(F.sum("credits").alias("_remaining"))
    )
    out = reqs.join(earned, "request_id", "left").join(remaining, "request_id", "left")
    earned_c = F.coalesce("_earned", F.lit(0)).cast("bigint")
    remaining_c = F.coalesce("_remaining", F.lit(0)).cast("bigint")
    total = F.coalesce("credit_total", F.lit(DEFAULT_CREDIT_TOTAL)).cast("int")
    return out.select(
        "request_id",
        "student_id",
        earned_c.alias("earned"),
        remaining_c.alias("remaining"),
        total.alias("total"),
        (total.cast("bigint") - remaining_c - earned_c).alias("budget"),
    )


def term_lists(
    candidates: DataFrame, requests: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Per request and term, candidates ordered by predicted score.

    ``predictions`` holds (faculty, course_id, prediction) for the request's
    faculty; a course without one gets 0.0. Predictions are clipped to 0..10.
    Position: prediction descending, then course_id, then credits.
    """
    faculty = distinct_requests(requests).select("request_id", F.col("faculty").alias("_rf"))
    cand = candidates.select("request_id", "course_id", "credits", "term").distinct().join(faculty, "request_id")
    preds = (
        predictions.select(F.col("faculty").alias("_pf"), F.col("course_id").alias("_pc"), "prediction")
    )
    scored = cand.join(
        preds, (cand["_rf"] == preds["_pf"]) & (cand["course_id"] == preds["_pc"]), "left"
    ).select(
        "request_id",
        "term",
        "course_id",
        "credits",
        F.coalesce(clip_score(F.col("prediction")), F.lit(0.0)).alias("prediction"),
    )
    return rank_candidates(scored)


def rank_candidates(scored: DataFrame) -> DataFrame:
    """Position within (request_id, term): prediction desc, then course_id, then credits.

    A window per request and term holds at most one curriculum scope, so the
    group size is bounded by the catalogue, not by the data.
    """
    w = Window.partitionBy("request_id", "term").orderBy(
        F.desc("prediction"), F.asc("course_id"), F.asc_nulls_last("credits")
    )
    extra = [c for c in scored.columns if c not in ("request_id", "term", "course_id", "credits", "prediction")]
    return scored.select(
        "request_id",
        "term",
        F.row_number().over(w).alias("position"),
        "course_id",
        "credits",
        "prediction",
        *extra,
    )


def first_list(lists: DataFrame) -> DataFrame:
    """Only the list of each request's lowest (non-null) term."""
    lowest = lists.groupBy("request_id").agg(F.min("term").alias("_lowest"))
    return lists.join(lowest, "request_id").filter(F.col("term") == F.col("_lowest")).drop("_lowest")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

REQUEST_SCORE_SQL = (
    "CASE WHEN trim(g.grade) IN ('CT','VT','KD','RT','CD') THEN 0.0 WHEN trim(g.grade) = 'D' THEN 10.0 "
    "WHEN regexp_matches(trim(g.grade), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN "
    "CASE WHEN TRY_CAST(trim(g.grade) AS DOUBLE) > 10 THEN 0.0 ELSE TRY_CAST(trim(g.grade) AS DOUBLE) END END"
)

REQUESTS_CTE = f"""
reqs AS (SELECT DISTINCT ON (request_id) * FROM grade_requests),
typed AS (
  SELECT r.request_id, r.student_id, CAST(u.pos AS INTEGER) AS pos, u.g.course_id AS course_id,
         u.g.course_name AS course_name, u.g.credits AS credits, u.g.grade AS grade
  FROM reqs r, LATERAL (SELECT unnest(r.grades) AS g, generate_subscripts(r.grades, 1) AS pos) u
),
typed_scored AS (SELECT t.*, {REQUEST_SCORE_SQL.replace('g.grade', 't.grade')} AS score FROM typed t),
grades_clean AS (SELECT request_id, student_id, pos, course_id, course_name, credits, score
                 FROM typed_scored WHERE score IS NOT NULL AND course_id IS NOT NULL),
req_scope AS (
  SELECT r.request_id, r.student_id, c.course_id, c.faculty, c.track, c.credits, c.term
  FROM reqs r JOIN students s ON s.student_id = r.student_id
  JOIN curriculum c ON c.cohort = s.cohort AND (c.faculty = r.faculty OR c.faculty = 'ALL')
   AND (c.track = r.track OR c.track = r.subtrack OR c.track = 'ALL')
),
candidates AS (
  SELECT DISTINCT * FROM req_scope sc WHERE NOT EXISTS (
    SELECT 1 FROM grades_clean g WHERE g.request_id = sc.request_id AND g.course_id = sc.course_id
    AND g.credits = sc.credits)
)"""

GRADE_REQUEST_SQL = f"""WITH {REQUESTS_CTE}
SELECT request_id, student_id, pos, course_id, credits, grade, score FROM typed_scored"""

REQUEST_GRADES_CLEAN_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM grades_clean"

TYPED_GRADE_CHECK_SQL = f"""WITH {REQUESTS_CTE},
official AS (
  SELECT TRY_CAST(trim(g.student_id) AS BIGINT) AS student_id, g.course_id, {REQUEST_SCORE_SQL} AS score
  FROM transcript_raw g
),
best AS (SELECT student_id, course_id, max(score) AS official_best FROM official
         WHERE score IS NOT NULL AND student_id IS NOT NULL GROUP BY ALL)
SELECT c.request_id, c.student_id, c.pos, c.course_id, c.score, b.official_best,
  CASE WHEN b.official_best IS NULL THEN 'missing'
       WHEN c.score = b.official_best THEN 'best'
       WHEN EXISTS (SELECT 1 FROM official o WHERE o.student_id = c.student_id AND o.course_id = c.course_id
                    AND o.score = c.score) THEN 'other attempt'
       WHEN c.score > b.official_best THEN 'higher' ELSE 'unmatched' END AS status
FROM grades_clean c LEFT JOIN best b ON b.student_id = c.student_id AND b.course_id = c.course_id"""

LATEST_REQUEST_SQL = """
SELECT student_id, request_id, faculty, track, subtrack, semester, credit_total, submitted_at,
       received_at, grades
FROM grade_requests
QUALIFY row_number() OVER (PARTITION BY student_id
  ORDER BY submitted_at DESC NULLS LAST, received_at DESC NULLS LAST, request_id DESC) = 1"""

REQUEST_CANDIDATES_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM candidates"

BUDGET_CTE = """
earned AS (SELECT request_id, sum(credits) AS e FROM grades_clean GROUP BY 1),
remaining AS (SELECT request_id, sum(credits) AS r FROM candidates WHERE term <> 0 GROUP BY 1),
budget AS (
  SELECT q.request_id, q.student_id, CAST(coalesce(e.e, 0) AS BIGINT) AS earned,
         CAST(coalesce(m.r, 0) AS BIGINT) AS remaining,
         CAST(coalesce(q.credit_total, 128) AS INTEGER) AS total,
         CAST(coalesce(q.credit_total, 128) - coalesce(m.r, 0) - coalesce(e.e, 0) AS BIGINT) AS budget
  FROM reqs q LEFT JOIN earned e ON e.request_id = q.request_id
  LEFT JOIN remaining m ON m.request_id = q.request_id
)"""

REQUEST_CREDIT_BUDGET_SQL = f"WITH {REQUESTS_CTE}, {BUDGET_CTE} SELECT * FROM budget"

TERM_LISTS_CTE = """
cand4 AS (SELECT DISTINCT request_id, course_id, credits, term FROM candidates),
scored_cand AS (
  SELECT c.request_id, c.term, c.course_id, c.credits,
         coalesce(CASE WHEN s.avg_score < 0 THEN 0.0 WHEN s.avg_score > 10 THEN 10.0 ELSE s.avg_score END, 0.0)
           AS prediction
  FROM cand4 c JOIN reqs q ON q.request_id = c.request_id
  LEFT JOIN course_stats s ON s.faculty = q.faculty AND s.course_id = c.course_id
),
term_lists AS (
  SELECT request_id, term, CAST(row_number() OVER (PARTITION BY request_id, term
           ORDER BY prediction DESC, course_id ASC, credits ASC NULLS LAST) AS INTEGER) AS position,
         course_id, credits, prediction
  FROM scored_cand
)"""


def _with_stats(sql_tail: str) -> str:
    from gradewise.operators.catalog import COURSE_STATS_CTE

    return f"WITH {CLEAN_ROWS_CTE}, {COURSE_STATS_CTE}, {REQUESTS_CTE}, {TERM_LISTS_CTE} {sql_tail}"


TERM_LISTS_SQL = _with_stats("SELECT * FROM term_lists")

FIRST_LIST_SQL = _with_stats(
    "SELECT t.* FROM term_lists t JOIN (SELECT request_id, min(term) AS lo FROM term_lists GROUP BY 1) m "
    "ON m.request_id = t.request_id AND t.term = m.lo"
)
