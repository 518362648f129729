"""Jobs over raw grade exports: cleaning, ratings, statistics, data quality.

Each job takes the session and the folder holding the input tables, runs on
the whole tables and returns a DataFrame. Jobs that maintain a table write it
under the output root (see ``gradewise.sources.sinks``) and return the
written table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gradewise.operators import catalog, cleaning, merging
from gradewise.sources.sinks import output_path, reliable_checkpoint, write_csv_table, write_table
from gradewise.sources.tables import read_raw_transcripts, read_table
from gradewise.sources.workbooks import read_workbooks, typed_exports, workbook_rows


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean best-attempt transcript rows (not written)."""
    return cleaning.clean_transcripts(read_raw_transcripts(spark, base_dir))


def run_clean_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw exports and replace the clean transcript table."""
    clean = clean_rows(spark, base_dir)
    return write_table(clean, output_path(spark, "clean_transcripts"))


def clean_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Clean best-attempt rows of all grade workbooks uploaded to ``folder``."""
    return cleaning.clean_transcripts(typed_exports(read_workbooks(spark, folder)))


def store_uploads(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Clean the grade workbooks in ``files`` (path, content), keep the result as CSV, and return the stored rows."""
    rows = typed_exports(workbook_rows(files), name_files=False)
    return write_csv_table(cleaning.clean_transcripts(rows), output_path(spark, "uploaded_transcripts"))


def publish_difficulty(spark: SparkSession, files: DataFrame, clean: DataFrame) -> DataFrame:
    """Course difficulty of the curriculum workbooks in ``files`` (path, content), by the ``clean`` transcript.

    Each target faculty gets a folder of CSV files for its own readers; the stored rows are returned.
    """
    curriculum = catalog.typed_curriculum(workbook_rows(files, catalog.CURRICULUM_COLUMNS))
    # Read once: the targets and the rows of their views both come from the cells.
    difficulty = catalog.course_difficulty(clean, reliable_checkpoint(curriculum))
    return write_csv_table(difficulty, output_path(spark, "published_difficulty"), ("target_faculty",))


def run_grade_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.grade_ingest(read_raw_transcripts(spark, base_dir))


def ratings_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.ratings(clean_rows(spark, base_dir))


def materialized_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings checkpointed once, for jobs that read them in several branches.

    Without it each branch of such a plan rescans and re-ranks the raw exports
    (column pruning makes the branches differ, so Spark cannot reuse them).
    Rows are spread by student over twice the cluster's cores first, so
    CPU-heavy steps downstream never inherit a single coalesced partition.
    """
    parts = 2 * spark.sparkContext.defaultParallelism
    return reliable_checkpoint(ratings_rows(spark, base_dir).repartition(parts, "student_id"))


def run_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the rating fact and write it partitioned by faculty."""
    return write_table(
        ratings_rows(spark, base_dir), output_path(spark, "ratings"), partition_by=["faculty"]
    ).select("faculty", "student_id", "course_id", "score")


def run_quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rejected = cleaning.quarantine_rejected_rows(read_raw_transcripts(spark, base_dir))
    return write_table(rejected, output_path(spark, "quarantine"))


def run_raw_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = cleaning.raw_validation_report(
        read_raw_transcripts(spark, base_dir), read_table(spark, base_dir, "curriculum")
    )
    return write_table(report.coalesce(1), output_path(spark, "raw_validation_report"))


def run_duplicate_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.duplicate_export_rows(read_raw_transcripts(spark, base_dir))


def run_course_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.course_stats(clean_rows(spark, base_dir))


def run_course_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """All faculty views in one job, written one folder per target faculty."""
    difficulty = catalog.course_difficulty(
        clean_rows(spark, base_dir), read_table(spark, base_dir, "curriculum")
    )
    written = write_table(
        difficulty, output_path(spark, "course_difficulty"), partition_by=["target_faculty"]
    )
    return written.select("target_faculty", *[c for c in difficulty.columns if c != "target_faculty"])


def run_curriculum_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.curriculum_fanout(read_table(spark, base_dir, "curriculum"))


def run_level_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    difficulty = catalog.course_difficulty(
        clean_rows(spark, base_dir), read_table(spark, base_dir, "curriculum")
    )
    return catalog.level_mix(difficulty)


def run_curriculum_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    scope = catalog.student_scope(
        read_table(spark, base_dir, "students"), read_table(spark, base_dir, "curriculum")
    )
    return scope.select(
        "student_id", "cohort", "course_id", "faculty", "track", "course_name", "credits", "block", "term"
    )


def run_student_transcript(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-student transcript on the student's programme, written as a table."""
    rows = catalog.student_transcript(
        clean_rows(spark, base_dir),
        read_table(spark, base_dir, "students"),
        read_table(spark, base_dir, "curriculum"),
    )
    return write_table(rows, output_path(spark, "student_transcript"))


def run_not_taken_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-yet-taken in-scope courses of every student, written as a table."""
    clean = clean_rows(spark, base_dir).select("faculty", "student_id", "course_id", "score")
    rows = catalog.not_taken_courses(
        reliable_checkpoint(clean),
        read_table(spark, base_dir, "students"),
        read_table(spark, base_dir, "curriculum"),
    )
    return write_table(rows, output_path(spark, "not_taken_courses"))


def run_not_taken_loose(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.not_taken_loose(
        clean_rows(spark, base_dir),
        read_table(spark, base_dir, "students"),
        read_table(spark, base_dir, "curriculum"),
    )


def run_credit_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.credit_mismatch(
        clean_rows(spark, base_dir),
        read_table(spark, base_dir, "students"),
        read_table(spark, base_dir, "curriculum"),
    )


def run_block_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.block_progress(
        clean_rows(spark, base_dir),
        read_table(spark, base_dir, "students"),
        read_table(spark, base_dir, "curriculum"),
    )


def run_curriculum_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.curriculum_validation_report(read_table(spark, base_dir, "curriculum"))


def run_merge_transcript_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all exports into the keyed best-grade table of this input location.

    The table keeps one row per (student, course); running the job again, or
    after more exports arrive, merges into the existing table.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    table = output_path(spark, f"merged_grades/{digest}")
    merged = merging.merge_exports(spark, table, read_raw_transcripts(spark, base_dir))
    return merging.merged_view(merged)
