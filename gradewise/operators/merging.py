"""Keyed upsert of grade exports into a table of one best row per (student, course).

One winner per key is picked under a total order, so the table depends only on
the set of rows: merging exports in any order gives the same table, and merging
an export again writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators.cleaning import typed_scored
from gradewise.sources.keyed_tables import BUCKETS, upsert

MERGE_KEYS = ["student_id", "course_id"]

MERGED_COLUMNS = (
    "student_id",
    "course_id",
    "score",
    "school_year",
    "semester",
    "credits",
    "faculty",
    "track",
    "source_file",
    "exported_at",
)
STORED_COLUMNS = MERGED_COLUMNS + ("course_name", "track_name", "class_name")

# Tie-breaks after best score and latest export: smallest value first, nulls last.
TIE_BREAK_COLUMNS = (
    "source_file",
    "school_year",
    "semester",
    "course_name",
    "credits",
    "faculty",
    "track",
    "track_name",
    "class_name",
)


def winner_order() -> list:
    """Best score, then latest export, then the tie-break columns ascending."""
    return [F.desc("score"), F.desc("exported_at")] + [F.asc_nulls_last(c) for c in TIE_BREAK_COLUMNS]


def mergeable_rows(raw: DataFrame) -> DataFrame:
    """Typed and scored export rows that can be merged (score and student id present)."""
    return (
        typed_scored(raw)
        .filter(F.col("score").isNotNull() & F.col("student_id").isNotNull())
        .select(*STORED_COLUMNS)
    )


def winners(rows: DataFrame) -> DataFrame:
    """One row per (student_id, course_id): the first under ``winner_order``."""
    w = Window.partitionBy(*MERGE_KEYS).orderBy(*winner_order())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 1).drop("_r")


def merge_exports(spark: SparkSession, table: str, raw_exports: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge raw export rows into the keyed table at ``table``; return the table.

    ``buckets`` is the number of folders of a new table, to be chosen by the size
    it will grow to.
    """
    order = Window.partitionBy(*MERGE_KEYS).orderBy(*winner_order(), "is_new")
    rows = winners(mergeable_rows(raw_exports))
    return upsert(spark, table, rows, MERGE_KEYS, F.row_number().over(order) == 1, buckets)


def merged_view(table: DataFrame) -> DataFrame:
    return table.select(*MERGED_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.


def _merge_sql() -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE

    return f"""WITH {CLEAN_ROWS_CTE}
SELECT student_id, course_id, score, school_year, semester, credits, faculty, track, source_file, exported_at
FROM scored_raw WHERE score IS NOT NULL AND student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY score DESC, exported_at DESC,
  source_file ASC NULLS LAST, school_year ASC NULLS LAST, semester ASC NULLS LAST, course_name ASC NULLS LAST,
  credits ASC NULLS LAST, faculty ASC NULLS LAST, track ASC NULLS LAST, track_name ASC NULLS LAST,
  class_name ASC NULLS LAST) = 1"""


MERGE_TRANSCRIPT_EXPORTS_SQL = _merge_sql()
