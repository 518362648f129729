"""Course statistics, difficulty levels and curriculum scopes.

A curriculum row belongs to a faculty or to every faculty (``ALL``) and to a
track or to every track. Scopes are expressed as equi-joins on exploded keys,
so no theta or nested-loop join is planned; the curriculum is a fixed-size
dimension and is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.typed import whole_number_text
from gradewise.operators.cleaning import CLEAN_ROWS_CTE
from gradewise.operators.joins import scope_keys

GENERAL = "ALL"

CURRICULUM_COLUMNS = (
    "cohort",
    "course_id",
    "faculty",
    "track",
    "course_name",
    "credits",
    "block_name",
    "block",
    "term",
)

# Difficulty thresholds: (level, min mean, max sample std, min pass rate %).
LEVEL_RULES = ((1, 6.0, 2.0, 70.0), (2, 5.0, 3.0, 50.0))
HARDEST_LEVEL = 3


def difficulty_level(avg: Column, std: Column, pass_rate: Column) -> Column:
    """1 (easy) .. 3 (hard); a null statistic fails a test.

    Statistics are rounded first: the last digits of a mean or deviation depend
    on the order in which rows were added up, and must not decide a level.
    """
    avg, std, pass_rate = (F.round(c, 9) for c in (avg, std, pass_rate))
    expr = None
    for level, min_avg, max_std, min_pass in LEVEL_RULES:
        cond = (avg >= min_avg) & (std <= max_std) & (pass_rate >= min_pass)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(HARDEST_LEVEL))


def course_stats(clean: DataFrame) -> DataFrame:
    """Per (faculty, course_id): attempts, mean, sample std, range, pass rate, level.

    One aggregation with partial (map-side) combine, so a course holding a
    large share of rows is pre-aggregated in every task before the shuffle.
    """
    s = F.col("score")
    return _with_level(
        clean.filter(F.col("faculty").isNotNull())
        .groupBy("faculty", "course_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(s).alias("avg_score"),
            F.stddev_samp(s).alias("std_score"),
            (F.max(s) - F.min(s)).alias("range_score"),
            F.count_if(s > 4.0).alias("_passes"),
            F.count("student_id").alias("_graded"),
        )
    )


def score_counts(clean: DataFrame, weight: Column) -> DataFrame:
    """Clean rows per (faculty, course_id, score), each counted ``weight`` times.

    Such counts can be added up and taken back, which a mean or a maximum can't.
    """
    return (
        clean.filter(F.col("faculty").isNotNull())
        .groupBy("faculty", "course_id", "score")
        .agg(
            F.sum(weight).cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("student_id").isNotNull(), weight).otherwise(0)).cast("bigint").alias("n_graded"),
        )
    )


def course_stats_of_counts(counts: DataFrame) -> DataFrame:
    """The rows of ``course_stats``, from ``score_counts``; courses without rows have ``n_rows`` 0."""
    course = Window.partitionBy("faculty", "course_id")
    s, n = F.col("score"), F.col("n_rows")
    mean = F.try_divide(F.sum(s * n).over(course), F.sum(n).over(course))
    held = F.when(n > 0, s)
    return _with_level(
        counts.withColumn("_mean", mean)
        .groupBy("faculty", "course_id")
        .agg(
            F.sum(n).alias("n_rows"),
            F.first("_mean").alias("avg_score"),
            F.sqrt(F.try_divide(F.sum(n * (s - F.col("_mean")) ** 2), F.sum(n) - 1)).alias("std_score"),
            (F.max(held) - F.min(held)).alias("range_score"),
            F.sum(F.when(s > 4.0, n).otherwise(0)).alias("_passes"),
            F.sum("n_graded").alias("_graded"),
        )
    )


def _with_level(stats: DataFrame) -> DataFrame:
    stats = stats.withColumn(
        "pass_rate",
        F.try_divide(F.col("_passes").cast("double") * 100.0, F.col("_graded").cast("double")),
    )
    return stats.select(
        "faculty",
        "course_id",
        "n_rows",
        "avg_score",
        "std_score",
        "range_score",
        "pass_rate",
        difficulty_level(F.col("avg_score"), F.col("std_score"), F.col("pass_rate")).alias("level"),
    )


def typed_curriculum(cells: DataFrame) -> DataFrame:
    """Curriculum rows from a workbook's text cells.

    Cohort, credits and term become whole numbers, null where they are none; names
    and codes stay as typed, and repeated rows stay repeated.
    """
    numbers = ("cohort", "credits", "term")
    return cells.select(*(whole_number_text(c).alias(c) if c in numbers else F.col(c) for c in CURRICULUM_COLUMNS))


def target_faculties(curriculum: DataFrame) -> DataFrame:
    return (
        curriculum.filter(F.col("faculty") != GENERAL)
        .select(F.col("faculty").alias("target_faculty"))
        .distinct()
    )


def curriculum_fanout(curriculum: DataFrame) -> DataFrame:
    """Curriculum copied into one view per faculty; ALL rows land in every view.

    A membership table (target, faculty) holds (f, f) and (f, ALL) for every
    target f; its size is twice the number of faculties, so the fan-out is one
    broadcast equi-join.
    """
    targets = target_faculties(curriculum)
    membership = targets.select("target_faculty", F.col("target_faculty").alias("faculty")).unionByName(
        targets.select("target_faculty", F.lit(GENERAL).alias("faculty"))
    )
    return curriculum.join(membership, "faculty").select(
        "target_faculty", *CURRICULUM_COLUMNS
    )


def course_difficulty(clean: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Curriculum rows of each faculty view with that faculty's course statistics.

    Without statistics avg, std, pass rate and level are 0 and range is null;
    a null std or pass rate left by the level rule becomes 0.
    """
    stats = course_stats(clean).withColumnRenamed("faculty", "target_faculty")
    fan = curriculum_fanout(curriculum)
    joined = fan.join(stats, ["target_faculty", "course_id"], "left")
    has_stats = F.col("n_rows").isNotNull()
    return joined.select(
        "target_faculty",
        *CURRICULUM_COLUMNS,
        F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
        F.coalesce("std_score", F.lit(0.0)).alias("std_score"),
        "range_score",
        F.coalesce("pass_rate", F.lit(0.0)).alias("pass_rate"),
        F.when(has_stats, F.col("level")).otherwise(F.lit(0)).alias("level"),
    )


def level_mix(difficulty: DataFrame) -> DataFrame:
    """Curriculum rows and credits per faculty view, cohort and level."""
    return difficulty.groupBy("target_faculty", "cohort", "level").agg(
        F.count(F.lit(1)).alias("courses"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("bigint").alias("credits"),
    )


def curriculum_scope(
    people: DataFrame,
    curriculum: DataFrame,
    id_col: str = "student_id",
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Curriculum rows of each person's cohort, faculty (or ALL) and tracks (or ALL).

    ``people`` carries ``id_col``, cohort, faculty, track, subtrack. Each
    person is expanded into at most 2 x 3 scope keys, then equi-joined with
    the broadcast curriculum on (cohort, faculty, track).
    """
    fac, trk = scope_keys("faculty", "track", "subtrack", GENERAL)
    expanded = (
        people.select(
            id_col,
            "cohort",
            F.col("faculty").alias("person_faculty"),
            "track",
            "subtrack",
            *extra_cols,
            fac.alias("_fk"),
        )
        .select("*", trk.alias("_tk"))
        .drop("track", "subtrack")
    )
    cur = curriculum.select(*CURRICULUM_COLUMNS)
    return expanded.join(
        cur,
        (expanded["cohort"] == cur["cohort"])
        & (expanded["_fk"] == cur["faculty"])
        & (expanded["_tk"] == cur["track"]),
    ).select(
        expanded[id_col],
        expanded["person_faculty"],
        *[expanded[c] for c in extra_cols],
        *[cur[c] for c in CURRICULUM_COLUMNS],
    )


def student_scope(students: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Curriculum scope rows of every registered student."""
    return curriculum_scope(students, curriculum, "student_id")


def student_transcript(clean: DataFrame, students: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Best-attempt grades matched to in-scope curriculum rows, grade rounded half away from zero."""
    scope = student_scope(students, curriculum)
    graded = clean.filter(F.col("student_id").isNotNull()).select("student_id", "course_id", "score")
    return scope.join(graded, ["student_id", "course_id"]).select(
        "student_id",
        "cohort",
        "course_id",
        "faculty",
        "track",
        "course_name",
        "credits",
        "block_name",
        "block",
        "term",
        F.round("score", 0).cast("int").alias("grade"),
    )


def course_levels(difficulty: DataFrame) -> DataFrame:
    """One level per (faculty view, course) from the difficulty rows."""
    return difficulty.groupBy("target_faculty", "course_id").agg(F.max("level").alias("level"))


def not_taken_courses(
    clean: DataFrame, students: DataFrame, curriculum: DataFrame
) -> DataFrame:
    """In-scope curriculum rows not taken under the same course, faculty, track and credits.

    A row without credits equals no other, so it always stays open.
    """
    scope = student_scope(students, curriculum)
    taken = clean.select(F.col("student_id").alias("_student"), F.col("course_id").alias("_course"))
    same = (F.col("student_id") == F.col("_student")) & (F.col("course_id") == F.col("_course"))
    open_rows = scope.join(taken, same & F.col("credits").isNotNull(), "left_anti")
    levels = course_levels(course_difficulty(clean, curriculum))
    out = open_rows.join(
        levels,
        (open_rows["person_faculty"] == levels["target_faculty"])
        & (open_rows["course_id"] == levels["course_id"]),
        "left",
    )
    return out.select(
        open_rows["student_id"],
        open_rows["course_id"],
        open_rows["faculty"],
        open_rows["track"],
        open_rows["credits"],
        open_rows["cohort"],
        open_rows["term"],
        F.coalesce(levels["level"], F.lit(0)).alias("level"),
    )


def not_taken_loose(clean: DataFrame, students: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Scope rows whose (course, credits) match none of the student's clean rows."""
    scope = student_scope(students, curriculum)
    taken = clean.filter(F.col("student_id").isNotNull()).select("student_id", "course_id", "credits")
    return scope.join(taken, ["student_id", "course_id", "credits"], "left_anti").select(
        "student_id", "cohort", "course_id", "faculty", "track", "credits", "term"
    )


def credit_mismatch(clean: DataFrame, students: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Clean rows whose credits match no credits the cohort curriculum lists for the course."""
    listed = (
        curriculum.filter(F.col("credits").isNotNull())
        .groupBy("cohort", "course_id")
        .agg(F.array_sort(F.collect_set("credits")).alias("listed"))
    )
    rows = clean.filter(F.col("student_id").isNotNull() & F.col("credits").isNotNull()).join(
        students.select("student_id", "cohort"), "student_id"
    )
    joined = rows.join(listed, ["cohort", "course_id"])
    return (
        joined.filter(~F.array_contains("listed", F.col("credits")))
        .groupBy("course_id", "cohort", F.col("credits").alias("transcript_credits"), "listed")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("course_id", "cohort", "transcript_credits", "rows", "listed")
    )


def block_progress(clean: DataFrame, students: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Per student and block: compulsory in-scope credits required versus passed."""
    required = (
        student_scope(students, curriculum)
        .filter(F.col("term") != 0)
        .select("student_id", "block", "course_id", "credits")
        .distinct()
    )
    passed = (
        clean.filter(F.col("student_id").isNotNull() & (F.col("score") > 4.0))
        .select("student_id", "course_id")
        .distinct()
        .withColumn("_passed", F.lit(True))
    )
    joined = required.join(passed, ["student_id", "course_id"], "left")
    agg = joined.groupBy("student_id", "block").agg(
        F.sum("credits").cast("bigint").alias("required"),
        F.sum(F.when(F.col("_passed"), F.col("credits")).otherwise(F.lit(0))).cast("bigint").alias("passed"),
    )
    return agg.withColumn(
        "share", F.try_divide(F.col("passed").cast("double"), F.col("required").cast("double"))
    )


CURRICULUM_CHECKS = (
    "rows",
    "exact_repeat",
    "credits_null",
    "name_padded",
    "credits_conflict",
    "listed_twice",
)


def curriculum_validation_report(curriculum: DataFrame) -> DataFrame:
    """Problem counts over the typed curriculum; all six checks always present."""
    per_course = curriculum.groupBy("cohort", "course_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("credits").alias("credit_values"),
        F.countDistinct("faculty", "track").alias("placements"),
    )
    course_flags = per_course.agg(
        F.sum(F.when(F.col("credit_values") > 1, F.col("n")).otherwise(0)).alias("credits_conflict"),
        F.sum(F.when(F.col("placements") > 1, F.col("n")).otherwise(0)).alias("listed_twice"),
    )
    row_flags = curriculum.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("credits").isNull()).alias("credits_null"),
        F.count_if(F.col("course_name") != F.trim("course_name")).alias("name_padded"),
    )
    repeats = (
        curriculum.groupBy(*curriculum.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg((F.sum("_n") - F.count(F.lit(1))).alias("exact_repeat"))
    )
    parts = [
        _unpivot(row_flags, ("rows", "credits_null", "name_padded")),
        _unpivot(repeats, ("exact_repeat",)),
        _unpivot(course_flags, ("credits_conflict", "listed_twice")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(totals: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
            for c in checks
        ]
    )
    return totals.select(F.inline(pairs))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

COURSE_STATS_CTE = """
stats AS (
  SELECT faculty, course_id, count(*) AS n_rows, avg(score) AS avg_score,
         stddev_samp(score) AS std_score, max(score) - min(score) AS range_score,
         CASE WHEN count(student_id) = 0 THEN NULL
              ELSE 100.0::DOUBLE * count(*) FILTER (WHERE score > 4) / count(student_id) END AS pass_rate
  FROM clean WHERE faculty IS NOT NULL GROUP BY faculty, course_id
),
course_stats AS (
  SELECT *, CASE WHEN round(avg_score, 9) >= 6 AND round(std_score, 9) <= 2 AND round(pass_rate, 9) >= 70 THEN 1
                 WHEN round(avg_score, 9) >= 5 AND round(std_score, 9) <= 3 AND round(pass_rate, 9) >= 50 THEN 2 ELSE 3 END AS level
  FROM stats
)"""

COURSE_STATS_SQL = f"WITH {CLEAN_ROWS_CTE}, {COURSE_STATS_CTE} SELECT * FROM course_stats"

FANOUT_CTE = """
targets AS (SELECT DISTINCT faculty AS target_faculty FROM curriculum WHERE faculty <> 'ALL'),
fanout AS (
  SELECT t.target_faculty, c.* FROM targets t JOIN curriculum c
  ON c.faculty = t.target_faculty OR c.faculty = 'ALL'
)"""

CURRICULUM_FANOUT_SQL = f"WITH {FANOUT_CTE} SELECT * FROM fanout"

DIFFICULTY_CTE = """
difficulty AS (
  SELECT f.target_faculty, f.cohort, f.course_id, f.faculty, f.track, f.course_name, f.credits,
         f.block_name, f.block, f.term,
         coalesce(s.avg_score, 0.0) AS avg_score, coalesce(s.std_score, 0.0) AS std_score,
         s.range_score, coalesce(s.pass_rate, 0.0) AS pass_rate,
         CASE WHEN s.n_rows IS NULL THEN 0 ELSE s.level END AS level
  FROM fanout f LEFT JOIN course_stats s
  ON s.faculty = f.target_faculty AND s.course_id = f.course_id
)"""

COURSE_DIFFICULTY_SQL = (
    f"WITH {CLEAN_ROWS_CTE}, {COURSE_STATS_CTE}, {FANOUT_CTE}, {DIFFICULTY_CTE} SELECT * FROM difficulty"
)

LEVEL_MIX_SQL = (
    f"WITH {CLEAN_ROWS_CTE}, {COURSE_STATS_CTE}, {FANOUT_CTE}, {DIFFICULTY_CTE} "
    "SELECT target_faculty, cohort, level, count(*) AS courses, "
    "CAST(coalesce(sum(credits), 0) AS BIGINT) AS credits FROM difficulty GROUP BY ALL"
)

SCOPE_CTE = """
scope AS (
  SELECT s.student_id, s.faculty AS person_faculty, c.*
  FROM students s JOIN curriculum c
  ON c.cohort = s.cohort AND (c.faculty = s.faculty OR c.faculty = 'ALL')
     AND (c.track = s.track OR c.track = s.subtrack OR c.track = 'ALL')
)"""

CURRICULUM_SCOPE_SQL = f"""WITH {SCOPE_CTE}
SELECT student_id, cohort, course_id, faculty, track, course_name, credits, block, term FROM scope"""

TRANSCRIPT_CTE = """
transcript AS (
  SELECT sc.student_id, sc.cohort, sc.course_id, sc.faculty, sc.track, sc.course_name, sc.credits,
         sc.block_name, sc.block, sc.term, CAST(round(cl.score) AS INTEGER) AS grade
  FROM scope sc JOIN clean cl ON cl.student_id = sc.student_id AND cl.course_id = sc.course_id
)"""

STUDENT_TRANSCRIPT_SQL = f"WITH {CLEAN_ROWS_CTE}, {SCOPE_CTE}, {TRANSCRIPT_CTE} SELECT * FROM transcript"

NOT_TAKEN_COURSES_SQL = f"""WITH {CLEAN_ROWS_CTE}, {COURSE_STATS_CTE}, {FANOUT_CTE}, {DIFFICULTY_CTE},
{SCOPE_CTE}, {TRANSCRIPT_CTE},
levels AS (SELECT target_faculty, course_id, max(level) AS level FROM difficulty GROUP BY ALL)
SELECT sc.student_id, sc.course_id, sc.faculty, sc.track, sc.credits, sc.cohort, sc.term,
       coalesce(l.level, 0) AS level
FROM scope sc LEFT JOIN levels l ON l.target_faculty = sc.person_faculty AND l.course_id = sc.course_id
WHERE NOT EXISTS (
  SELECT 1 FROM transcript t WHERE t.student_id = sc.student_id AND t.course_id = sc.course_id
  AND t.faculty = sc.faculty AND t.track = sc.track AND t.credits = sc.credits)"""

NOT_TAKEN_LOOSE_SQL = f"""WITH {CLEAN_ROWS_CTE}, {SCOPE_CTE}
SELECT sc.student_id, sc.cohort, sc.course_id, sc.faculty, sc.track, sc.credits, sc.term
FROM scope sc WHERE NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.student_id = sc.student_id AND c.course_id = sc.course_id
  AND c.credits = sc.credits)"""

CREDIT_MISMATCH_SQL = f"""WITH {CLEAN_ROWS_CTE},
listed AS (
  SELECT cohort, course_id, list_sort(list(DISTINCT credits)) AS listed
  FROM curriculum WHERE credits IS NOT NULL GROUP BY ALL
)
SELECT c.course_id, s.cohort, c.credits AS transcript_credits, count(*) AS "rows", l.listed
FROM clean c JOIN students s ON s.student_id = c.student_id
JOIN listed l ON l.cohort = s.cohort AND l.course_id = c.course_id
WHERE c.credits IS NOT NULL AND NOT list_contains(l.listed, c.credits)
GROUP BY c.course_id, s.cohort, c.credits, l.listed"""

BLOCK_PROGRESS_SQL = f"""WITH {CLEAN_ROWS_CTE}, {SCOPE_CTE},
req AS (SELECT DISTINCT student_id, block, course_id, credits FROM scope WHERE term <> 0),
passed AS (SELECT DISTINCT student_id, course_id FROM clean WHERE student_id IS NOT NULL AND score > 4),
agg AS (
  SELECT r.student_id, r.block, CAST(sum(r.credits) AS BIGINT) AS required,
         CAST(sum(CASE WHEN p.course_id IS NOT NULL THEN r.credits ELSE 0 END) AS BIGINT) AS passed
  FROM req r LEFT JOIN passed p ON p.student_id = r.student_id AND p.course_id = r.course_id
  GROUP BY r.student_id, r.block
)
SELECT *, CASE WHEN required = 0 THEN NULL ELSE passed::DOUBLE / required END AS share FROM agg"""

CURRICULUM_VALIDATION_SQL = """
WITH per_course AS (
  SELECT cohort, course_id, count(*) AS n, count(DISTINCT credits) AS cv,
         count(DISTINCT (faculty, track)) AS pl
  FROM curriculum GROUP BY ALL
),
totals AS (
  SELECT (SELECT count(*) FROM curriculum) AS "rows",
         (SELECT count(*) FROM curriculum) - (SELECT count(*) FROM (SELECT DISTINCT * FROM curriculum)) AS exact_repeat,
         (SELECT count(*) FROM curriculum WHERE credits IS NULL) AS credits_null,
         (SELECT count(*) FROM curriculum WHERE course_name <> trim(course_name)) AS name_padded,
         (SELECT coalesce(sum(n), 0) FROM per_course WHERE cv > 1) AS credits_conflict,
         (SELECT coalesce(sum(n), 0) FROM per_course WHERE pl > 1) AS listed_twice
)
SELECT c AS "check", CAST(v AS BIGINT) AS "rows" FROM totals
UNPIVOT (v FOR c IN ("rows", exact_repeat, credits_null, name_padded, credits_conflict, listed_twice))"""
