"""Progress, demand, request dictionaries, saved models, plans and exact codes."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gradewise.operators import analytics, factors, indexing
from gradewise.plans import analysis, models
from gradewise.plans.transcripts import ratings_rows
from gradewise.sources.sinks import write_table
from gradewise.sources.tables import read_grade_requests, read_table
from table_sets import table_dir


def test_progress_equals_a_recount_of_every_term(spark):
    raw = spark.read.parquet(f"{table_dir('odd')}/transcript_raw.parquet")
    typed = analytics.student_progress_by_term(raw)
    attempts = defaultdict(list)
    read = raw.select(
        analytics.long_text("student_id").alias("s"), analytics.int_text("school_year").alias("y"),
        analytics.int_text("semester").alias("t"), "course_id",
        analytics.ingest_score("grade").alias("g"), analytics.whole_number_text("credits").alias("c"),
    )
    for r in read.collect():
        if None not in (r.s, r.y, r.t, r.g):
            attempts[r.s].append(((r.y, r.t), r.course_id, r.g, r.c))
    want = {}
    for student, rows in attempts.items():
        before = None
        for term in sorted({r[0] for r in rows}):
            best, now, credits = {}, {}, {}
            for when, course, grade, c in rows:
                if when <= term:
                    best[course] = max(best.get(course, grade), grade)
                    credits[course] = max(credits.get(course, 0), c or 0)
                if when == term:
                    now[course] = max(now.get(course, grade), grade)
            total = sum(credits.values())
            of_term = sum(credits[k] for k in now)
            mean = sum(best[k] * credits[k] for k in best) / total if total else None
            want[(student, *term)] = (
                sum(now[k] * credits[k] for k in now) / of_term if of_term else None, mean,
                mean - before if None not in (mean, before) else None, total,
                sum(credits[k] for k in best if best[k] > 4),
            )
            before = mean
    got = {tuple(r)[:3]: tuple(r)[3:] for r in typed.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        for a, b in zip(got[key], row):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], row)


def test_demand_counts_each_student_once(spark):
    # Made-up students, programme rows and grades.
    students = spark.createDataFrame([(1, " Active", 3), (2, "active", 1), (3, "graduated", 8), (4, "ACTIVE", None)], "student_id long, status string, semester int")
    scope = spark.createDataFrame(
        [(i, c, t) for i in (1, 2, 3, 4) for c, t in (("A", 1), ("A", 3), ("B", 3), ("C", 0), ("D", None))],
        "student_id long, course_id string, term int",
    )
    clean = spark.createDataFrame([(1, "A", 3.0), (1, "A", 4.0), (2, "A", 9.0), (3, "B", 1.0)], "student_id long, course_id string, score double")
    got = {tuple(r) for r in analytics.course_demand(clean, scope, students).collect()}
    assert got == {("A", 0, 1, 1), ("B", 1, 0, 0)}
    assert analysis.run_course_demand(spark, table_dir("sf0.001")).count() > 0


def test_requests_find_their_students(spark):
    index = spark.createDataFrame([("CS", 5, 0), ("CS", 6, 1), ("EE", 7, 0)], "faculty string, student_id long, idx int")
    asked = spark.createDataFrame([(1, 6, "CS"), (2, 7, "CS"), (3, 7, "EE"), (4, 7, None), (5, 7, "XX")], "request_id long, student_id long, faculty string")
    got = {r.request_id: (r.idx, r.known) for r in indexing.request_student_index(asked, index).collect()}
    assert got == {1: (1, True), 2: (2, False), 3: (0, True), 4: (None, False), 5: (0, False)}
    reqs = read_grade_requests(spark, table_dir("sf0.001"))
    assert analysis.run_request_student_index(spark, table_dir("sf0.001")).count() == reqs.select("request_id").distinct().count()


def test_saved_model_predicts_alike_for_every_faculty(spark, scratch_dir):
    ratings = ratings_rows(spark, table_dir("sf0.001"))
    fm = factors.fit_factor_model(ratings, rank=6, max_iter=3)
    factors.save_factor_model(fm, f"{scratch_dir}/saved")
    loaded = factors.load_factor_model(spark, f"{scratch_dir}/saved")
    keys = ["faculty", "student_id", "course_id"]
    first = {tuple(r[k] for k in keys): r.prediction for r in fm.predict(ratings).collect()}
    again = {tuple(r[k] for k in keys): r.prediction for r in loaded.predict(ratings).collect()}
    assert len({k[0] for k in first}) > 1
    assert first == pytest.approx(again)


def test_recommendations_leave_out_taken_courses(spark):
    base = table_dir("sf0.01")
    got = models.run_als_recommend_topn(spark, base).cache()
    assert got.join(ratings_rows(spark, base), ["student_id", "course_id"]).count() == 0
    listed = got.select("student_id").distinct().count()
    assert listed == read_table(spark, base, "students").count()


def test_plan_skips_only_what_does_not_fit(spark):
    # Made-up lists of one request, and an older request of the same student.
    reqs = read_grade_requests(spark, table_dir("sf0.001")).limit(1).drop("request_id", "student_id", "semester", "submitted_at")
    reqs = reqs.crossJoin(spark.createDataFrame([(1, 9, 2, "2024-01-01"), (2, 9, 3, "2024-02-01")], "request_id long, student_id long, semester int, at string"))
    reqs = reqs.withColumn("submitted_at", F.col("at").cast("timestamp"))
    courses = [(3, 1, "A", 4), (3, 2, "B", None), (0, 1, "E1", 3), (0, 2, "E2", 6), (0, 3, "E3", 2), (4, 1, "Z", 1)]
    lists = spark.createDataFrame(
        [(r, 9, t, p, c, n, 5.0, 5) for r in (1, 2) for t, p, c, n in courses],
        "request_id long, student_id long, term int, position int, course_id string, credits int, prediction double, budget long",
    )
    plan = models.plan_semester(lists, reqs, credit_limit=9).collect()
    assert {(r.request_id, r.course_id, r.kind) for r in plan} == {
        (2, "A", "compulsory"), (2, "B", "compulsory"), (2, "E1", "elective"), (2, "E3", "elective")
    }


def test_codes_survive_partitioned_tables(spark, scratch_dir):
    rows = {("007", 1), ("", 2), (None, 3), ("CS", 4), ("1e1", 5)}
    frame = spark.createDataFrame(sorted(rows, key=str), "faculty string, n int")
    written = write_table(frame, f"{scratch_dir}/codes", ["faculty"])
    assert written.dtypes == frame.dtypes
    assert {tuple(r) for r in written.collect()} == rows


