"""Model jobs: factor fits, learned heads, evaluation, serving and planning.

Every job reads the whole input tables under ``base_dir``. Fitted models and
dictionaries are saved under the output root. Serving jobs load a saved model
when its folder is given, and fit one otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.grades import clip_score
from gradewise.functions.vectors import dot
from gradewise.operators import (
    catalog,
    evaluation,
    factors,
    head_vectors,
    heads,
    indexing,
    neighbours,
    network_store,
    offset_factors,
    requests,
)
from gradewise.plans.analysis import split_rows
from gradewise.plans.transcripts import clean_rows, materialized_ratings
from gradewise.sources.sinks import output_path, reliable_checkpoint, write_table
from gradewise.sources.tables import read_grade_requests, read_table

# Credits a student can take in one semester.
SEMESTER_CREDITS = 24

SPLIT_COLUMNS = ["faculty", "student_id", "course_id", "score"]


def _train_test(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    split = split_rows(spark, base_dir)
    return (
        split.filter(F.col("part") == "train").select(*SPLIT_COLUMNS),
        split.filter(F.col("part") == "test").select(*SPLIT_COLUMNS),
    )


# --- factor model ----------------------------------------------------------


def run_als_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit ALS (rank 50, 15 iterations, reg 0.01) per faculty on train ratings; factor table."""
    train, _ = _train_test(spark, base_dir)
    fm = factors.fit_factor_model(train)
    return write_table(factors.factor_table(fm), output_path(spark, "als_factors"), ["faculty", "entity"])


def run_als_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the train-fitted factor model, clipped to 0..10."""
    train, test = _train_test(spark, base_dir)
    fm = factors.fit_factor_model(train)
    return factors.als_predict(fm, test)


def run_als_recommend_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered student, the 10 best-scored in-scope courses never taken before."""
    ratings = materialized_ratings(spark, base_dir)
    fm = factors.fit_factor_model(ratings)
    # Ratings lack the rows without a faculty; such a course is taken all the same.
    candidates = _open_courses(spark, base_dir, clean_rows(spark, base_dir))
    means = ratings.groupBy("faculty", "course_id").agg(F.avg("score").alias("mean"))
    return factors.recommend_topn(candidates, fm.student_factors(), fm.course_factors(), means, n=10)


def _request_grades(reqs: DataFrame) -> DataFrame:
    faculty = requests.distinct_requests(reqs).select("request_id", "faculty")
    return requests.request_grades_clean(reqs).join(faculty, "request_id")


def run_als_fold_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors for every grade request's student against the faculty's fixed course factors."""
    fm = factors.fit_factor_model(materialized_ratings(spark, base_dir))
    grades = _request_grades(read_grade_requests(spark, base_dir))
    return factors.fold_in(grades, fm.course_factors())


def run_fit_models_per_faculty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save, per faculty, the student and course dictionaries and the factor model.

    Returns one summary row per faculty (students, courses, ratings indexed).
    """
    ratings = materialized_ratings(spark, base_dir).cache()
    s_index = write_table(indexing.student_index(ratings), output_path(spark, "model/student_index"))
    c_index = write_table(indexing.course_index(ratings), output_path(spark, "model/course_index"))
    fm = factors.fit_factor_model(ratings)
    factors.save_factor_model(fm, output_path(spark, "model/als"))
    write_table(factors.factor_table(fm), output_path(spark, "model/factors"), ["faculty", "entity"])
    counts = ratings.groupBy("faculty").agg(F.count(F.lit(1)).alias("ratings"))
    ratings.unpersist()
    return (
        indexing.index_sizes(s_index).withColumnRenamed("n", "students")
        .join(indexing.index_sizes(c_index).withColumnRenamed("n", "courses"), "faculty")
        .join(counts, "faculty")
        .withColumn("rank", F.lit(factors.ALS_RANK))
    )


def run_choose_factor_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose rank and regularisation per faculty on validation rows, and save the chosen models for serving."""
    report, chosen = offset_factors.choose_settings(reliable_checkpoint(split_rows(spark, base_dir)))
    offset_factors.save_offset_factors(chosen, output_path(spark, "model/offset_factors"))
    return report


# --- learned heads ---------------------------------------------------------


def _head_predictions(spark: SparkSession, base_dir: str, head: str, candidates: DataFrame | None = None) -> DataFrame:
    train, test = _train_test(spark, base_dir)
    vectors = head_vectors.fit_vectors(train)
    trained = heads.train_heads(vectors.learning, [head])
    pairs = test if candidates is None else test.unionByName(candidates)
    return trained.predict(head_vectors.pair_features(pairs, vectors.students, vectors.courses), head)


def _open_courses(spark: SparkSession, base_dir: str, taken: DataFrame) -> DataFrame:
    """(student_id, faculty, course_id): courses of each student's programme without a row of the student in ``taken``."""
    students, curriculum = read_table(spark, base_dir, "students"), read_table(spark, base_dir, "curriculum")
    columns = ["cohort", "faculty", "track", "subtrack"]
    # Students share few programmes; their courses are found once per programme and kept in lists.
    programmes = students.select(*columns, F.struct(*columns).alias("programme")).distinct()
    listed = catalog.curriculum_scope(programmes, curriculum, "programme").groupBy("programme")
    known = taken.groupBy("student_id").agg(F.collect_set("course_id").alias("taken"))
    own = students.select("student_id", "faculty", F.struct(*columns).alias("programme"))
    return (
        own.join(F.broadcast(listed.agg(F.collect_set("course_id").alias("courses"))), "programme")
        .join(known, "student_id", "left")
        .withColumn("open", F.when(F.col("taken").isNull(), F.col("courses")).otherwise(F.array_except("courses", "taken")))
        .select("student_id", "faculty", F.explode("open").alias("course_id"))
    )


def run_gmf_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-interaction head (128, 64, 1) on factor vectors; held-out predictions."""
    return _head_predictions(spark, base_dir, "gmf")


def run_mlp_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perceptron head (256, 128, 64, 32, 1) on concatenated factors; held-out predictions."""
    return _head_predictions(spark, base_dir, "mlp")


def run_fused_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fused head (both branches) over factor-model vectors.

    Returns the held-out predictions, and those of every registered student's open
    courses, where ``score`` is null.
    """
    ratings = materialized_ratings(spark, base_dir)
    candidates = _open_courses(spark, base_dir, ratings).withColumn("score", F.lit(None).cast("double"))
    return _head_predictions(spark, base_dir, "fused", candidates)


def _networks_path(spark: SparkSession, base_dir: str) -> str:
    """Folder of the networks trained on the tables of ``base_dir``."""
    return output_path(spark, f"model/networks/{hashlib.md5(base_dir.encode()).hexdigest()}")


def run_network_training_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the fused network of every faculty; one row per faculty and epoch."""
    train, _ = _train_test(spark, base_dir)
    return network_store.train_networks(train, _networks_path(spark, base_dir))


def score_from_saved_models(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    """Scores of the test rows, and of every registered student's open courses (``score`` null).

    Models are loaded from ``model_dir``; only faculties without one are trained first,
    on the train rows. To train anew on changed tables, pass a new folder.
    """
    split = reliable_checkpoint(split_rows(spark, base_dir))
    train = split.filter(F.col("part") == "train").select(*SPLIT_COLUMNS)
    missing = train.filter(~F.col("faculty").isin(network_store.saved_faculties(spark, model_dir)))
    if not missing.isEmpty():
        network_store.train_networks(missing, model_dir)
    candidates = _open_courses(spark, base_dir, split).withColumn("score", F.lit(None).cast("double"))
    test = split.filter(F.col("part") == "test").select(*SPLIT_COLUMNS)
    return network_store.score_pairs(test.unionByName(candidates), model_dir)


def run_score_from_saved_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores by the networks saved for these tables, trained only where none is saved."""
    return score_from_saved_models(spark, base_dir, _networks_path(spark, base_dir))


# --- evaluation ------------------------------------------------------------


def run_evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, fit factor, neighbour and learned-head models; RMSE, MSE, MAE per model.

    One row per (model, faculty) plus an 'ALL' faculty row per model; written
    as a report table.
    """
    split = split_rows(spark, base_dir).cache()
    train = split.filter(F.col("part") == "train").select(*SPLIT_COLUMNS)
    test = split.filter(F.col("part") == "test").select(*SPLIT_COLUMNS)
    fm = factors.fit_factor_model(train)
    vectors = head_vectors.fit_vectors(train)
    trained = heads.train_heads(vectors.learning, list(heads.HEADS))
    test_f = head_vectors.pair_features(test, vectors.students, vectors.courses).cache()
    models = {
        "course_mean": evaluation.course_mean_predictions(split),
        "als": factors.als_predict(fm, test),
        "item_knn": neighbours.item_knn_predict(split),
        "user_knn": neighbours.user_knn_predict(split),
    }
    for head in heads.HEADS:
        models[head] = trained.predict(test_f, head)
    # Each model's predictions count per faculty and overall; compute them once.
    models = {name: preds.cache() for name, preds in models.items()}
    report = evaluation.model_report(split, models, overall=True)
    written = write_table(report, output_path(spark, "evaluation_report"))
    for frame in (split, test_f, *models.values()):
        frame.unpersist()
    return written


# --- serving ---------------------------------------------------------------


def serve_requests(reqs: DataFrame, students: DataFrame, curriculum: DataFrame, courses: DataFrame) -> DataFrame:
    """Recommendation lists for every request.

    Typed grades are cleaned and give the student's offset and factors; unseen in-scope
    courses are scored against ``courses`` of the faculty's model (means and factors)
    and clipped to 0..10. Without usable grades a course has its mean, without a mean 0.
    Courses are listed per term, and each row carries the request's elective credit budget.
    """
    folded = offset_factors.fold_in_students(_request_grades(reqs), courses).select("request_id", F.col("features").alias("_u"))
    faculty = requests.distinct_requests(reqs).select("request_id", "faculty")
    cand = (
        requests.request_candidates(reqs, students, curriculum)
        .select("request_id", "student_id", "course_id", "credits", "term")
        .distinct()
        .join(faculty, "request_id")
    )
    scored = cand.join(folded, "request_id", "left").join(
        courses.select("faculty", "course_id", "mean", offset_factors.with_constant("features").alias("_v")),
        ["faculty", "course_id"],
        "left",
    )
    above = F.when(F.col("_u").isNotNull() & F.col("_v").isNotNull(), dot("_u", "_v"))
    scored = scored.select(
        "request_id",
        "student_id",
        "term",
        "course_id",
        "credits",
        clip_score(F.coalesce(F.col("mean") + F.coalesce(above, F.lit(0.0)), F.lit(0.0))).alias("prediction"),
        F.when(above.isNotNull(), F.lit("factors"))
        .when(F.col("mean").isNotNull(), F.lit("course_mean"))
        .otherwise(F.lit("none"))
        .alias("source"),
    )
    lists = requests.rank_candidates(scored)
    budget = requests.request_credit_budget(reqs, students, curriculum).select(
        "request_id", "earned", "remaining", "total", "budget"
    )
    lowest = lists.groupBy("request_id").agg(F.min("term").alias("_lowest"))
    return (
        lists.join(budget, "request_id")
        .join(lowest, "request_id")
        .withColumn("first_list", F.col("term") == F.col("_lowest"))
        .drop("_lowest")
    )


def _serving_inputs(spark: SparkSession, base_dir: str, model_dir: str | None):
    if model_dir:
        model = offset_factors.load_offset_factors(spark, model_dir)
    else:
        model = offset_factors.fit_offset_factors(materialized_ratings(spark, base_dir))
    return (
        read_grade_requests(spark, base_dir),
        read_table(spark, base_dir, "students"),
        read_table(spark, base_dir, "curriculum"),
        model.courses,
    )


def serve_recommendations(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per-term recommendation lists with budgets for every grade request; written as a table.

    ``model_dir`` holds a model saved by ``save_offset_factors``; without it a model is
    fitted first.
    """
    out = serve_requests(*_serving_inputs(spark, base_dir, model_dir))
    return write_table(out, output_path(spark, "recommendations"))


def run_serve_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the factor model and answer every grade request with it."""
    return serve_recommendations(spark, base_dir)


def plan_semester(lists: DataFrame, reqs: DataFrame, credit_limit: int = SEMESTER_CREDITS) -> DataFrame:
    """Choose the coming semester's courses for each student from the latest request's lists.

    Open compulsory courses of the term the student is about to start come
    first, then electives (term 0), both in list order. A course is taken if it
    fits into what is left of ``credit_limit`` and, for an elective, of the
    elective budget; one that does not fit, or is already taken under another number of
    credits, is passed over and the next is tried.
    A student's lists are bounded by the catalogue.
    """
    latest = requests.latest_request_per_student(reqs).select("request_id", F.col("semester").alias("_sem"))
    rows = lists.join(latest, "request_id").filter((F.col("term") == F.col("_sem")) | (F.col("term") == 0))
    elective = F.col("term") == 0
    course = F.struct(
        elective.alias("elective"), "position", "course_id", F.coalesce("credits", F.lit(0)).alias("size"),
        "term", "credits", "prediction",
    )
    offered = rows.groupBy("request_id", "student_id", "budget").agg(F.array_sort(F.collect_list(course)).alias("offers"))

    def take(state, offer):
        fits = (state["total"] + offer["size"] <= credit_limit) & (
            ~offer["elective"] | (state["free"] + offer["size"] <= F.col("budget"))
        ) & ~F.array_contains(state["taken"]["course_id"], offer["course_id"])
        return F.when(
            fits,
            F.struct(
                (state["total"] + offer["size"]).alias("total"),
                (state["free"] + F.when(offer["elective"], offer["size"]).otherwise(0)).alias("free"),
                F.concat(state["taken"], F.array(offer)).alias("taken"),
            ),
        ).otherwise(state)

    none = F.filter("offers", lambda o: F.lit(False))
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("free"), none.alias("taken"))
    picked = offered.select(
        "request_id", "student_id", "budget", F.explode(F.aggregate("offers", start, take)["taken"]).alias("c")
    )
    return picked.select(
        "request_id", "student_id", F.when(F.col("c.elective"), F.lit("elective")).otherwise("compulsory").alias("kind"),
        "c.term", "c.position", "c.course_id", "c.credits", "c.prediction", "budget",
    )


def plan_semesters(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """A semester plan per student with a grade request; ``model_dir`` as for the recommendation lists."""
    inputs = _serving_inputs(spark, base_dir, model_dir)
    lists = serve_requests(*inputs)
    return plan_semester(lists, inputs[0])


def run_plan_semester(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the factor model and plan the coming semester of every student with it."""
    return plan_semesters(spark, base_dir)
