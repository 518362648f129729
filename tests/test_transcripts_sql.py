"""Batch queries over raw exports and curriculum, compared with DuckDB SQL.

Each case runs the Spark job on a whole table set and the equivalent DuckDB SQL kept
beside the operator, then compares all rows (floats to 1e-6).
"""

from __future__ import annotations

import pytest

from table_sets import assert_same_rows, duck, table_dir
from gradewise.operators import catalog, cleaning
from gradewise.plans import transcripts as jobs

CASES = [
    ("grade_ingest", jobs.run_grade_ingest, cleaning.GRADE_INGEST_SQL),
    ("clean_transcripts", jobs.run_clean_transcripts, cleaning.CLEAN_TRANSCRIPTS_SQL),
    ("ratings", jobs.run_ratings, cleaning.RATINGS_SQL),
    ("quarantine", jobs.run_quarantine_rejected_rows, cleaning.QUARANTINE_SQL),
    ("raw_validation_report", jobs.run_raw_validation_report, cleaning.RAW_VALIDATION_SQL),
    ("duplicate_export_rows", jobs.run_duplicate_export_rows, cleaning.DUPLICATE_EXPORT_ROWS_SQL),
    ("course_stats", jobs.run_course_stats, catalog.COURSE_STATS_SQL),
    ("curriculum_fanout", jobs.run_curriculum_fanout, catalog.CURRICULUM_FANOUT_SQL),
    ("course_difficulty", jobs.run_course_difficulty, catalog.COURSE_DIFFICULTY_SQL),
    ("level_mix", jobs.run_level_mix, catalog.LEVEL_MIX_SQL),
    ("curriculum_scope", jobs.run_curriculum_scope, catalog.CURRICULUM_SCOPE_SQL),
    ("student_transcript", jobs.run_student_transcript, catalog.STUDENT_TRANSCRIPT_SQL),
    ("not_taken_courses", jobs.run_not_taken_courses, catalog.NOT_TAKEN_COURSES_SQL),
    ("not_taken_loose", jobs.run_not_taken_loose, catalog.NOT_TAKEN_LOOSE_SQL),
    ("credit_mismatch", jobs.run_credit_mismatch, catalog.CREDIT_MISMATCH_SQL),
    ("block_progress", jobs.run_block_progress, catalog.BLOCK_PROGRESS_SQL),
    ("curriculum_validation_report", jobs.run_curriculum_validation_report, catalog.CURRICULUM_VALIDATION_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql):
    base = table_dir(tables)
    assert_same_rows(job(spark, base), duck(base), sql)
