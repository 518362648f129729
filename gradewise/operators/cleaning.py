"""Raw export cleaning: scoring, typing, best attempt, ratings, data quality.

All functions take DataFrames in the raw export shape (all-text columns plus
``exported_at``) and return DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.grades import NUMERIC_PATTERN, ingest_score, is_zero_code, numeric_text
from gradewise.functions.typed import int_text, long_text, whole_number_text
from gradewise.sources.tables import RAW_TEXT_COLUMNS

RAW_COLUMNS = RAW_TEXT_COLUMNS + ("exported_at",)

CLEAN_COLUMNS = (
    "school_year",
    "semester",
    "course_id",
    "course_name",
    "credits",
    "faculty",
    "track",
    "track_name",
    "class_name",
    "student_text",
    "student_id",
    "score",
    "source_file",
    "exported_at",
)


def grade_ingest(raw: DataFrame) -> DataFrame:
    """Every raw row with its INGEST score (null when unscorable); repeats kept."""
    return raw.select(
        "school_year",
        "semester",
        "course_id",
        "student_id",
        "grade",
        "exported_at",
        ingest_score("grade").alias("score"),
    )


def typed_scored(raw: DataFrame) -> DataFrame:
    """Raw rows typed and scored, before any row is dropped."""
    return raw.select(
        int_text("school_year").alias("school_year"),
        int_text("semester").alias("semester"),
        "course_id",
        "course_name",
        whole_number_text("credits").alias("credits"),
        "faculty",
        "track",
        "track_name",
        "class_name",
        F.col("student_id").alias("student_text"),
        long_text("student_id").alias("student_id"),
        ingest_score("grade").alias("score"),
        "source_file",
        "exported_at",
    )


def dealt_out(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` by a hash of ``keys`` in as many partitions as the session has for shuffles.

    Grades compress so well that Spark, which joins partitions by their size on disk, would
    give one task more rows than it can hold in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def best_attempts(scored: DataFrame, keys: tuple[str, ...] = ("course_id", "student_id")) -> DataFrame:
    """Keep, per key, every row whose score equals the key's maximum (ties kept).

    Compares with the maximum instead of ranking: for a rank limit, Spark would first
    sort all rows of an input split in memory, which thins out few of them.
    """
    best = F.max("score").over(Window.partitionBy(*keys))
    return dealt_out(scored, keys).withColumn("_best", best).filter(F.col("score") == F.col("_best")).drop("_best")


def clean_transcripts(raw: DataFrame) -> DataFrame:
    """Typed, scorable rows, only each student's best attempt per course.

    A null student id forms one group per course. Ties, including exact
    repeated raw rows, are all kept.
    """
    scored = typed_scored(raw).filter(F.col("score").isNotNull())
    return best_attempts(scored).select(*CLEAN_COLUMNS)


def ratings(clean: DataFrame) -> DataFrame:
    """One best score per (faculty, student_id, course_id) of the clean rows."""
    return (
        clean.filter(F.col("student_id").isNotNull() & F.col("faculty").isNotNull())
        .groupBy("faculty", "student_id", "course_id")
        .agg(F.max("score").alias("score"))
    )


def quarantine_rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows cleaning cannot use, one row per (raw row, reason); one scan."""
    reasons = F.array_compact(
        F.array(
            F.when(ingest_score("grade").isNull(), F.lit("unscorable_grade")),
            F.when(long_text("student_id").isNull(), F.lit("bad_student_id")),
        )
    )
    return raw.select(*RAW_COLUMNS, F.explode(reasons).alias("reason"))


def counted_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with the number of its copies, ``_n``.

    Rows are dealt out by their content first. As most are distinct, counting them before
    that would only fill a task's memory with all rows of its input split.
    """
    return dealt_out(raw, RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


VALIDATION_CHECKS = (
    "rows",
    "grade_unscorable",
    "grade_zero_code",
    "grade_above_10",
    "student_id_invalid",
    "credits_invalid",
    "school_year_invalid",
    "course_unknown",
    "exact_repeat",
)


def raw_validation_report(raw: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Number of raw rows failing each named check; all checks always present.

    Rows are first grouped by their full content, which yields the exact-repeat
    count, before the flags are summed.
    """
    known = curriculum.select("course_id").distinct().withColumn("_known", F.lit(True))
    grouped = counted_rows(raw).join(known, "course_id", "left")
    n = F.col("_n")
    value = numeric_text("grade")

    def count_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    totals = grouped.agg(
        F.sum(n).cast("bigint").alias("rows"),
        count_if(ingest_score("grade").isNull()).alias("grade_unscorable"),
        count_if(is_zero_code("grade")).alias("grade_zero_code"),
        count_if(value > 10.0).alias("grade_above_10"),
        count_if(long_text("student_id").isNull()).alias("student_id_invalid"),
        count_if(~F.coalesce(F.trim("credits").rlike(NUMERIC_PATTERN), F.lit(False))).alias(
            "credits_invalid"
        ),
        count_if(int_text("school_year").isNull()).alias("school_year_invalid"),
        count_if(F.col("_known").isNull()).alias("course_unknown"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("exact_repeat"),
    )
    return _unpivot_checks(totals, VALIDATION_CHECKS)


def _unpivot_checks(totals: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows")) for c in checks]
    )
    return totals.select(F.inline(pairs))


def duplicate_export_rows(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, exact repeats, first and last export."""
    return (
        counted_rows(raw)
        .groupBy("source_file")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("exported_at").alias("first_export"),
            F.max("exported_at").alias("last_export"),
        )
        .select(
            "source_file",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
            "first_export",
            "last_export",
        )
    )


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

INGEST_SCORE_SQL = (
    "CASE WHEN trim(grade) IN ('CT','VT','KD','RT') THEN 0.0 "
    f"WHEN regexp_matches(trim(grade), '{NUMERIC_PATTERN}') THEN "
    "CASE WHEN TRY_CAST(trim(grade) AS DOUBLE) > 10 THEN 0.0 ELSE TRY_CAST(trim(grade) AS DOUBLE) END END"
)

CREDITS_SQL = (
    f"CASE WHEN regexp_matches(trim(credits), '{NUMERIC_PATTERN}') "
    "AND TRY_CAST(trim(credits) AS DOUBLE) = floor(TRY_CAST(trim(credits) AS DOUBLE)) "
    "THEN TRY_CAST(TRY_CAST(trim(credits) AS DOUBLE) AS INTEGER) END"
)

CLEAN_ROWS_CTE = f"""
scored_raw AS (
  SELECT TRY_CAST(trim(school_year) AS INTEGER) AS school_year,
         TRY_CAST(trim(semester) AS INTEGER) AS semester,
         course_id, course_name, {CREDITS_SQL} AS credits,
         faculty, track, track_name, class_name,
         student_id AS student_text, TRY_CAST(trim(student_id) AS BIGINT) AS student_id,
         {INGEST_SCORE_SQL} AS score, source_file, exported_at
  FROM transcript_raw
),
clean AS (
  SELECT * FROM scored_raw WHERE score IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY course_id, student_id ORDER BY score DESC) = 1
),
ratings AS (
  SELECT faculty, student_id, course_id, max(score) AS score
  FROM clean WHERE student_id IS NOT NULL AND faculty IS NOT NULL
  GROUP BY faculty, student_id, course_id
)"""

GRADE_INGEST_SQL = f"""
SELECT school_year, semester, course_id, student_id, grade, exported_at,
       {INGEST_SCORE_SQL} AS score
FROM transcript_raw"""

CLEAN_TRANSCRIPTS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"

RATINGS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM ratings"

QUARANTINE_SQL = f"""
SELECT r.*, 'unscorable_grade' AS reason FROM transcript_raw r WHERE ({INGEST_SCORE_SQL}) IS NULL
UNION ALL
SELECT r.*, 'bad_student_id' AS reason FROM transcript_raw r
WHERE TRY_CAST(trim(student_id) AS BIGINT) IS NULL"""

RAW_VALIDATION_SQL = f"""
WITH flags AS (
  SELECT count(*) AS "rows",
    count(*) FILTER (WHERE ({INGEST_SCORE_SQL}) IS NULL) AS grade_unscorable,
    count(*) FILTER (WHERE trim(grade) IN ('CT','VT','KD','RT')) AS grade_zero_code,
    count(*) FILTER (WHERE regexp_matches(trim(grade), '{NUMERIC_PATTERN}')
                     AND TRY_CAST(trim(grade) AS DOUBLE) > 10) AS grade_above_10,
    count(*) FILTER (WHERE TRY_CAST(trim(student_id) AS BIGINT) IS NULL) AS student_id_invalid,
    count(*) FILTER (WHERE credits IS NULL OR NOT regexp_matches(trim(credits), '{NUMERIC_PATTERN}')) AS credits_invalid,
    count(*) FILTER (WHERE TRY_CAST(trim(school_year) AS INTEGER) IS NULL) AS school_year_invalid,
    count(*) FILTER (WHERE course_id NOT IN (SELECT course_id FROM curriculum WHERE course_id IS NOT NULL)) AS course_unknown,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transcript_raw)) AS exact_repeat
  FROM transcript_raw
)
SELECT c AS "check", CAST(v AS BIGINT) AS "rows" FROM flags
UNPIVOT (v FOR c IN ("rows", grade_unscorable, grade_zero_code, grade_above_10, student_id_invalid,
                     credits_invalid, school_year_invalid, course_unknown, exact_repeat))"""

DUPLICATE_EXPORT_ROWS_SQL = """
SELECT source_file, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeats,
       min(exported_at) AS first_export, max(exported_at) AS last_export
FROM (SELECT *, count(*) AS n FROM transcript_raw GROUP BY ALL) t
GROUP BY source_file"""
