"""Keyed upsert of exports: chunked, repeated and one-shot merges agree with SQL."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_sets import assert_same_rows, duck, table_dir
from gradewise.operators import merging
from gradewise.plans.transcripts import run_merge_transcript_exports
from gradewise.sources.tables import read_raw_transcripts


def test_chunked_and_repeated_merges_equal_one_shot(spark):
    base = table_dir("odd")
    raw = read_raw_transcripts(spark, base)
    files = raw.groupBy("source_file").agg(F.min("exported_at").alias("first"))
    ranked = files.withColumn("chunk", F.ntile(3).over(Window.orderBy("first", "source_file")))
    tagged = raw.join(ranked.select("source_file", "chunk"), "source_file")
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "grades")
    for k in (1, 2, 1, 3, 2):
        merging.merge_exports(spark, table, tagged.filter(F.col("chunk") == k).drop("chunk"), buckets=8)
    got = merging.merged_view(spark.read.parquet(table))
    assert_same_rows(got, duck(base), merging.MERGE_TRANSCRIPT_EXPORTS_SQL)


def test_merge_job_is_repeat_safe(spark):
    base = table_dir("sf0.001")
    first = run_merge_transcript_exports(spark, base)
    assert_same_rows(first, duck(base), merging.MERGE_TRANSCRIPT_EXPORTS_SQL)
    again = run_merge_transcript_exports(spark, base)
    assert_same_rows(again, duck(base), merging.MERGE_TRANSCRIPT_EXPORTS_SQL)


def _files(table):
    return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_merge_writes_only_what_changes(spark):
    raw = read_raw_transcripts(spark, table_dir("sf0.001"))
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "grades")
    merging.merge_exports(spark, table, raw, buckets=8)
    first = _files(table)
    merging.merge_exports(spark, table, raw)
    assert _files(table) == first
    # A made-up row that no stored row can beat.
    one = merging.mergeable_rows(raw).where("score < 10").select("student_id", "course_id").first()
    better = raw.where((F.trim("student_id") == str(one.student_id)) & (F.col("course_id") == one.course_id)).limit(1)
    merging.merge_exports(spark, table, better.withColumn("grade", F.lit("10")).withColumn("exported_at", F.current_timestamp()))
    second = _files(table)
    assert second != first
    assert len({os.path.dirname(f) for f in first ^ second}) == 1
    assert len({os.path.dirname(f) for f in second}) == 8
