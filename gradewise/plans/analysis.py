"""Jobs for requests, indexes, similarity, neighbours, evaluation and reports.

Every job reads the whole input tables under ``base_dir`` and returns a
DataFrame; jobs that maintain a table write it under the output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators import (
    analytics,
    backtest,
    catalog,
    course_order,
    course_search,
    evaluation,
    indexing,
    neighbours,
    requests,
    similarity,
)
from gradewise.plans.transcripts import clean_rows, materialized_ratings, ratings_rows
from gradewise.sources.sinks import output_path, reliable_checkpoint, write_table
from gradewise.sources.tables import read_grade_requests, read_raw_transcripts, read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_grade_requests(spark, base_dir)


def _students(spark, base_dir):
    return read_table(spark, base_dir, "students")


def _curriculum(spark, base_dir):
    return read_table(spark, base_dir, "curriculum")


# --- requests --------------------------------------------------------------


def run_grade_request(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.grade_request(_requests(spark, base_dir)).select(
        "request_id", "student_id", "pos", "course_id", "credits", "grade", "score"
    )


def run_typed_grade_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.typed_grade_check(_requests(spark, base_dir), read_raw_transcripts(spark, base_dir))


def run_request_grades_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_grades_clean(_requests(spark, base_dir))


def run_latest_request_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.latest_request_per_student(_requests(spark, base_dir))


def run_request_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_candidates(
        _requests(spark, base_dir), _students(spark, base_dir), _curriculum(spark, base_dir)
    )


def run_request_credit_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_credit_budget(
        _requests(spark, base_dir), _students(spark, base_dir), _curriculum(spark, base_dir)
    )


def _course_mean_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = _requests(spark, base_dir)
    cand = requests.request_candidates(reqs, _students(spark, base_dir), _curriculum(spark, base_dir))
    stats = catalog.course_stats(clean_rows(spark, base_dir)).select(
        "faculty", "course_id", F.col("avg_score").alias("prediction")
    )
    return requests.term_lists(cand, reqs, stats)


def run_term_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-term lists ranked by the course's mean clean score in the request's faculty."""
    return _course_mean_lists(spark, base_dir)


def run_first_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.first_list(_course_mean_lists(spark, base_dir))


# --- indexes ---------------------------------------------------------------


def run_course_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the per-faculty course dictionary and save it."""
    index = indexing.course_index(ratings_rows(spark, base_dir))
    return write_table(index, output_path(spark, "course_index"))


def run_student_index(spark: SparkSession, base_dir: str) -> DataFrame:
    index = indexing.student_index(ratings_rows(spark, base_dir))
    return write_table(index, output_path(spark, "student_index"))


def _request_grades_with_faculty(reqs: DataFrame) -> DataFrame:
    faculty = requests.distinct_requests(reqs).select("request_id", "faculty")
    return requests.request_grades_clean(reqs).join(faculty, "request_id")


def run_apply_index_keep(spark: SparkSession, base_dir: str) -> DataFrame:
    index = indexing.course_index(ratings_rows(spark, base_dir))
    rows = _request_grades_with_faculty(_requests(spark, base_dir))
    return indexing.apply_index_keep(rows, index).select("request_id", "pos", "course_id", "idx")


def run_extend_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extend every faculty's course dictionary with request and curriculum courses; save it."""
    index = indexing.course_index(ratings_rows(spark, base_dir))
    typed = _request_grades_with_faculty(_requests(spark, base_dir)).select("faculty", "course_id")
    listed = indexing.curriculum_labels_per_faculty(_curriculum(spark, base_dir), index.select("faculty"))
    extended = indexing.extend_index(index, typed.unionByName(listed))
    return write_table(extended, output_path(spark, "course_index_extended"))


# --- evaluation ------------------------------------------------------------


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.hash_split(materialized_ratings(spark, base_dir))


def run_hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(spark, base_dir)


def run_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    preds = evaluation.course_mean_predictions(split_rows(spark, base_dir))
    return evaluation.error_metrics(preds)


def run_item_knn_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.item_knn_predict(split_rows(spark, base_dir))


def run_user_knn_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.user_knn_predict(split_rows(spark, base_dir))


def run_neighbour_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.neighbour_lists(split_rows(spark, base_dir))


def run_clip_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.clip_predictions(neighbours.item_knn_predict(split_rows(spark, base_dir)))


def run_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and errors of the deterministic predictors; written as a table."""
    split = split_rows(spark, base_dir).cache()
    models = {
        "course_mean": evaluation.course_mean_predictions(split),
        "item_knn": neighbours.item_knn_predict(split),
        "user_knn": neighbours.user_knn_predict(split),
    }
    report = evaluation.model_report(split, models)
    written = write_table(report, output_path(spark, "model_report"))
    split.unpersist()
    return written


# --- similarity and neighbours --------------------------------------------


def run_course_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.course_similarity(materialized_ratings(spark, base_dir))


def run_course_neighbours_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.course_neighbours_topk(similarity.course_similarity(materialized_ratings(spark, base_dir)))


def run_backtest_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the deterministic predictors for each school year, known only the years before it."""
    return backtest.backtest_by_year(read_raw_transcripts(spark, base_dir))


def run_similar_courses_lsh(spark: SparkSession, base_dir: str) -> DataFrame:
    """About five most similar courses per course, found without comparing every pair."""
    return course_search.similar_courses(materialized_ratings(spark, base_dir))


def run_similar_courses_lsh_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the exact five most similar courses that the approximate search finds, per course and faculty."""
    ratings = materialized_ratings(spark, base_dir)
    return course_search.search_recall(course_search.similar_courses(ratings), similarity.course_similarity(ratings))


def run_student_neighbours_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.student_neighbours_topk(materialized_ratings(spark, base_dir))


def run_candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.candidate_pairs(ratings_rows(spark, base_dir))


def run_item_knn_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.item_knn_recommend(materialized_ratings(spark, base_dir))


def run_course_pair_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.course_pair_support(materialized_ratings(spark, base_dir))


# --- factor vectors --------------------------------------------------------


def run_l2_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.l2_normalise(read_table(spark, base_dir, "embeddings"))


def run_vector_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.vector_stats(read_table(spark, base_dir, "embeddings"))


def run_cosine_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.cosine_pairs(read_table(spark, base_dir, "embeddings"))


def run_product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.product_features(read_table(spark, base_dir, "embeddings"))


def run_concat_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.concat_features(read_table(spark, base_dir, "embeddings"))


# --- reports ---------------------------------------------------------------


def run_course_popularity_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.course_popularity_topk(ratings_rows(spark, base_dir))


def run_approx_distinct_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_students(clean_rows(spark, base_dir))


def run_approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_score_quantiles(clean_rows(spark, base_dir))


def run_faculty_term_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.faculty_term_summary(clean_rows(spark, base_dir))


def run_course_pass_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.course_pass_trend(clean_rows(spark, base_dir))


def run_retake_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.retake_outcomes(read_raw_transcripts(spark, base_dir))


def run_student_gpa(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.student_gpa(clean_rows(spark, base_dir))


def run_gpa_rank_in_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    gpa = analytics.student_gpa(clean_rows(spark, base_dir))
    return analytics.gpa_rank_in_cohort(gpa, _students(spark, base_dir))


def run_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.score_histogram(clean_rows(spark, base_dir))


def run_score_histogram_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.score_histogram_by_term(clean_rows(spark, base_dir))


def run_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.late_arrivals(read_raw_transcripts(spark, base_dir))


def run_students_without_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.students_without_grades(_students(spark, base_dir), clean_rows(spark, base_dir))


def run_student_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits passed, courses failed and credits remaining for every registered student."""
    return analytics.student_standing(clean_rows(spark, base_dir), _students(spark, base_dir))


def run_student_progress_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.student_progress_by_term(read_raw_transcripts(spark, base_dir))


def run_course_order_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    # Three branches read the first tries: block sizes, pairs and totals.
    return course_order.course_order_effect(
        reliable_checkpoint(course_order.first_tries(read_raw_transcripts(spark, base_dir)))
    )


def run_course_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    students = _students(spark, base_dir)
    scope = catalog.student_scope(students, _curriculum(spark, base_dir))
    return analytics.course_demand(clean_rows(spark, base_dir), scope, students)


def run_request_student_index(spark: SparkSession, base_dir: str) -> DataFrame:
    index = indexing.student_index(materialized_ratings(spark, base_dir))
    return indexing.request_student_index(requests.distinct_requests(_requests(spark, base_dir)), index)
