"""Factor model, fold-in, learned heads, serving and planning: invariants."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from table_sets import table_dir
from gradewise.operators import catalog, factors, requests
from gradewise.plans import models
from gradewise.plans.transcripts import clean_rows, ratings_rows
from gradewise.sources.tables import GRADE_REQUEST_SCHEMA


def test_fold_in_reproduces_fitted_user_factors(spark):
    ratings = ratings_rows(spark, table_dir("sf0.001")).cache()
    fm = factors.fit_factor_model(ratings, rank=8, max_iter=10)
    sample = ratings.filter(F.col("faculty") == "CS").select("student_id").distinct().limit(5)
    grades = (
        ratings.join(sample, "student_id")
        .withColumn("request_id", F.col("student_id"))
        .select("request_id", "student_id", "faculty", "course_id", "score")
    )
    folded = {r["student_id"]: np.array(r["features"]) for r in factors.fold_in(grades, fm.course_factors()).collect()}
    fitted = {r["student_id"]: np.array(r["features"]) for r in fm.student_factors().join(sample, "student_id").collect()}
    assert folded and set(folded) == set(fitted)
    for sid, vec in folded.items():
        assert np.allclose(vec, fitted[sid], atol=1e-3), sid


def test_courses_of_a_faculty_share_a_block(spark):
    pairs = [(f, s, f"{f}{(s + k) % 9}", float(k)) for f in "ABCD" for s in range(12) for k in range(5)]
    ratings = spark.createDataFrame(pairs, "faculty string, student_id long, course_id string, score double")
    ids = factors.fit_factor_model(ratings, rank=2, max_iter=1, blocks=4).courses.collect()
    assert len({r.iid for r in ids}) == len(ids) == 36
    assert len({(r.faculty, r.iid % 4) for r in ids}) == len({r.iid % 4 for r in ids}) == 4


def test_open_courses_move_without_vectors(spark):
    vectors = spark.createDataFrame([("A", 1, [1.0, 2.0])], "faculty string, student_id long, features array<float>")
    courses = spark.createDataFrame([("A", "x", [1.0, 1.0])], "faculty string, course_id string, features array<float>")
    means = spark.createDataFrame([("A", "y", 4.0)], "faculty string, course_id string, mean double")
    open_courses = spark.createDataFrame([(1, "A", "x"), (1, "A", "y"), (2, "A", "z")], "student_id long, faculty string, course_id string")
    # Tables whose size Spark can't tell are joined by shuffles unless told otherwise.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        top = factors.recommend_topn(open_courses, vectors, courses, means)
        assert top._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") == 2
        found = {(r.student_id, r.position, r.course_id, r.prediction, r.source) for r in top.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {(1, 1, "y", 4.0, "course_mean"), (1, 2, "x", 3.0, "factors"), (2, 1, "z", 0.0, "none")}


def test_saved_model_serves_every_faculty_as_the_fitted_one(spark, tmp_path):
    base, path = table_dir("sf0.001"), str(tmp_path / "als")
    ratings = ratings_rows(spark, base).cache()
    fitted = factors.fit_factor_model(ratings, rank=8, max_iter=5)
    factors.save_factor_model(fitted, path)
    loaded = factors.load_factor_model(spark, path)
    keys = ["faculty", "student_id", "course_id"]
    before = {tuple(r[k] for k in keys): r["prediction"] for r in factors.als_predict(fitted, ratings).collect()}
    after = {tuple(r[k] for k in keys): r["prediction"] for r in factors.als_predict(loaded, ratings).collect()}
    assert before == after and len({faculty for faculty, _, _ in after}) > 1


def test_a_course_under_two_credit_values_is_planned_once(spark):
    lists = spark.createDataFrame(
        [(1, 7, 0, p, c, k, 5.0, 100) for p, c, k in [(1, "A", 10), (2, "A", 4), (3, "B", 10), (4, "C", 3), (5, "D", 4)]],
        "request_id long, student_id long, term int, position int, course_id string, credits int, prediction double, budget int",
    )
    sent = datetime(2024, 1, 1)
    reqs = spark.createDataFrame([(1, 7, "CS", "CSAA", None, 2, 128, sent, sent, [])], GRADE_REQUEST_SCHEMA)
    plan = models.plan_semester(lists, reqs, credit_limit=24).collect()
    assert sorted((r.course_id, r.credits) for r in plan) == [("A", 10), ("B", 10), ("C", 3)]


def test_taken_courses_are_not_recommended(spark):
    base = table_dir("odd")
    taken = clean_rows(spark, base).select("student_id", "course_id").distinct()
    got = models.run_als_recommend_topn(spark, base)
    assert got.count() > 0
    assert got.join(taken, ["student_id", "course_id"], "left_semi").count() == 0


def test_als_predictions_are_clipped_and_on_test_rows(spark):
    preds = models.run_als_predict(spark, table_dir("sf0.001"))
    stats = preds.agg(F.min("prediction"), F.max("prediction"), F.count(F.lit(1))).first()
    assert stats[2] > 0 and stats[0] >= 0.0 and stats[1] <= 10.0


def test_served_lists_are_contiguous_and_carry_the_budget(spark):
    base = table_dir("sf0.001")
    served = models.run_serve_recommendations(spark, base).cache()
    gaps = (
        served.groupBy("request_id", "term")
        .agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"), F.countDistinct("position").alias("d"))
        .filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d")))
        .count()
    )
    assert gaps == 0
    assert served.filter((F.col("prediction") < 0) | (F.col("prediction") > 10)).count() == 0
    from gradewise.sources.tables import read_grade_requests, read_table

    budget = requests.request_credit_budget(
        read_grade_requests(spark, base), read_table(spark, base, "students"), read_table(spark, base, "curriculum")
    ).select("request_id", F.col("budget").alias("expected"))
    mismatched = served.select("request_id", "budget").distinct().join(budget, "request_id").filter(
        F.col("budget") != F.col("expected")
    )
    assert mismatched.count() == 0


def test_semester_plan_stays_within_budget(spark):
    plan = models.run_plan_semester(spark, table_dir("sf0.001"))
    over = (
        plan.filter(F.col("kind") == "elective")
        .groupBy("request_id")
        .agg(F.sum("credits").alias("c"), F.first("budget").alias("b"))
        .filter(F.col("c") > F.col("b"))
    )
    assert over.count() == 0


def test_open_courses_of_a_programme(spark, tmp_path):
    """Made-up students: without a subtrack, without grades, and with all courses taken."""
    students = [(1, 2020, "A", "t", None), (2, 2020, "A", "t", "u"), (3, 2020, "A", "t", None), (4, 2021, "A", "t", None)]
    spark.createDataFrame(students, "student_id long, cohort int, faculty string, track string, subtrack string").write.parquet(
        f"{tmp_path}/students.parquet"
    )
    rows = [(2020, "x", "A", "t"), (2020, "x", "ALL", "ALL"), (2020, "y", "A", "u"), (2020, "z", "ALL", "t"), (2021, "x", "B", "t")]
    curriculum = spark.createDataFrame(rows, "cohort int, course_id string, faculty string, track string")
    others = {c: F.lit(None).cast("string") for c in catalog.CURRICULUM_COLUMNS if c not in curriculum.columns}
    curriculum.withColumns(others).write.parquet(f"{tmp_path}/curriculum.parquet")
    taken = spark.createDataFrame([(1, "x"), (1, "w"), (3, "x"), (3, "z"), (None, "y")], "student_id long, course_id string")
    found = models._open_courses(spark, str(tmp_path), taken)
    assert sorted(map(tuple, found.collect())) == [(1, "A", "z"), (2, "A", "x"), (2, "A", "y"), (2, "A", "z")]
    assert "SortMergeJoin LeftAnti" not in found._jdf.queryExecution().toString()
