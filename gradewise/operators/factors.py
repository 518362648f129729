"""Explicit-feedback ALS factors per faculty, scoring, top-n and fold-in.

All faculties are fitted in one Spark ML ALS job: every faculty's students
and courses get a disjoint range of integer ids (the faculty's dense index
plus an offset), so the rating graph splits into one component per faculty.
ALS updates of one component never read factors of another, which makes the
single fit the same algorithm as one fit per faculty, without a loop of jobs
on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.grades import clip_score
from gradewise.functions.vectors import dot
from gradewise.operators.indexing import course_index, index_sizes, student_index
from gradewise.operators.tasks import ship_by_value
from gradewise.sources.sinks import checkpoint_dir

# Factor model settings: rank, iterations, regularisation, seed.
ALS_RANK = 50
ALS_MAX_ITER = 15
ALS_REG = 0.01
ALS_SEED = 42

ship_by_value(__name__)


def _offsets(index: DataFrame) -> DataFrame:
    """Per faculty, the first global id of its range (cumulative index sizes)."""
    sizes = index_sizes(index)
    w = Window.orderBy("faculty").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")


def global_ids(index: DataFrame, label: str, out: str) -> DataFrame:
    """(faculty, label, out): the faculty's dense idx shifted into its own id range."""
    offsets = _offsets(index)
    return index.join(offsets, "faculty").select(
        "faculty", label, (F.col("_offset") + F.col("idx")).cast("int").alias(out)
    )


def course_ids(index: DataFrame, blocks: int) -> DataFrame:
    """(faculty, course_id, iid): ids that keep a faculty's courses together in the model's ``blocks``.

    ALS puts id i into block i % blocks, and in every iteration sends a student's factors to
    each block with a course of the student. A faculty gets as many blocks as its share of
    the ratings needs, mostly one, so the factors are sent about once and not to all blocks.
    """
    before = Window.orderBy("faculty").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.groupBy("faculty").agg(F.count(F.lit(1)).alias("n"), F.sum("frequency").alias("ratings"))
    share = F.col("ratings") / F.sum("ratings").over(Window.partitionBy())
    own = sizes.withColumn("own", F.greatest(F.lit(1), F.round(share * blocks)).cast("int"))
    placed = own.select(
        "faculty", "own",
        F.coalesce(F.sum("own").over(before), F.lit(0)).alias("first"),
        F.coalesce(F.sum(F.ceil(F.col("n") / F.col("own"))).over(before), F.lit(0)).alias("row"),
    )
    row = F.col("row") + F.floor(F.col("idx") / F.col("own"))
    block = (F.col("first") + F.col("idx") % F.col("own")) % blocks
    return index.join(placed, "faculty").select("faculty", "course_id", (row * blocks + block).cast("int").alias("iid"))


class FactorModel:
    """A fitted ALS model with its id maps (per-faculty students and courses)."""

    def __init__(self, model: ALSModel, students: DataFrame, courses: DataFrame):
        self.model = model
        self.students = students
        self.courses = courses

    def student_factors(self) -> DataFrame:
        return self.students.join(
            self.model.userFactors.select(F.col("id").alias("uid"), "features"), "uid"
        ).select("faculty", "student_id", "features")

    def course_factors(self) -> DataFrame:
        return self.courses.join(
            self.model.itemFactors.select(F.col("id").alias("iid"), "features"), "iid"
        ).select("faculty", "course_id", "features")

    def with_ids(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.students, ["faculty", "student_id"]).join(
            self.courses, ["faculty", "course_id"]
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Scores of (faculty, student_id, course_id, ...) pairs; unseen students or courses dropped."""
        scored = self.model.transform(self.with_ids(pairs))
        return scored.drop("uid", "iid")


def fit_factor_model(
    ratings: DataFrame,
    rank: int = ALS_RANK,
    max_iter: int = ALS_MAX_ITER,
    reg: float = ALS_REG,
    seed: int = ALS_SEED,
    blocks: int | None = None,
) -> FactorModel:
    """Fit explicit ALS on (faculty, student_id, course_id, score) for all faculties at once.

    ``blocks`` (user and item blocks) defaults to the cluster's default
    parallelism (total executor cores), so every core owns one block.
    """
    spark = ratings.sparkSession
    checkpoint_dir(spark)
    nblocks = blocks or max(1, spark.sparkContext.defaultParallelism)
    students = global_ids(student_index(ratings), "student_id", "uid")
    courses = course_ids(course_index(ratings), nblocks)
    data = ratings.join(students, ["faculty", "student_id"]).join(
        courses, ["faculty", "course_id"]
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="uid",
        itemCol="iid",
        ratingCol="score",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=5,
        numUserBlocks=nblocks,
        numItemBlocks=nblocks,
    )
    model = als.fit(data.select("uid", "iid", "score"))
    return FactorModel(model, students, courses)


def save_factor_model(fm: FactorModel, path: str) -> None:
    """Save the model together with the id maps its factors are numbered by."""
    fm.model.write().overwrite().save(f"{path}/model")
    fm.students.write.mode("overwrite").parquet(f"{path}/students")
    fm.courses.write.mode("overwrite").parquet(f"{path}/courses")


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """A saved model, ready to predict without fitting again."""
    return FactorModel(
        ALSModel.load(f"{path}/model"), spark.read.parquet(f"{path}/students"), spark.read.parquet(f"{path}/courses")
    )


def factor_table(fm: FactorModel) -> DataFrame:
    """Both factor tables as (faculty, entity, key, features)."""
    s = fm.student_factors().select(
        "faculty", F.lit("student").alias("entity"), F.col("student_id").cast("string").alias("key"), "features"
    )
    c = fm.course_factors().select(
        "faculty", F.lit("course").alias("entity"), F.col("course_id").alias("key"), "features"
    )
    return s.unionByName(c)


def als_predict(fm: FactorModel, test: DataFrame) -> DataFrame:
    """Clipped predictions for held-out (faculty, student_id, course_id, score) rows."""
    return fm.predict(test).select(
        "faculty", "student_id", "course_id", "score", clip_score(F.col("prediction")).alias("prediction")
    )


def recommend_topn(
    candidates: DataFrame, student_factors: DataFrame, course_factors: DataFrame, means: DataFrame, n: int = 10
) -> DataFrame:
    """Per student, the n candidate courses with the highest clipped score.

    Scores come from the factors; where the student or the course has none,
    from ``means`` (faculty, course_id, mean), else 0. ``source`` names which.
    Courses are as few as the catalogue, so they are sent to the candidates: these
    never move with vectors attached.
    """
    sf = student_factors.select("faculty", "student_id", F.col("features").alias("_u"))
    cf = course_factors.select("faculty", "course_id", F.col("features").alias("_v"))
    scored = (
        candidates.join(sf, ["faculty", "student_id"], "left")
        .join(F.broadcast(cf), ["faculty", "course_id"], "left")
        .join(F.broadcast(means), ["faculty", "course_id"], "left")
    )
    by_factors = F.when(F.col("_u").isNotNull() & F.col("_v").isNotNull(), dot("_u", "_v"))
    source = F.when(by_factors.isNotNull(), F.lit("factors")).when(F.col("mean").isNotNull(), F.lit("course_mean"))
    scored = scored.select(
        "student_id", "faculty", "course_id",
        clip_score(F.coalesce(by_factors, F.col("mean"), F.lit(0.0))).alias("prediction"),
        F.coalesce(source, F.lit("none")).alias("source"),
    )
    w = Window.partitionBy("student_id").orderBy(F.desc("prediction"), F.asc("course_id"))
    return (
        scored.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("student_id", "faculty", "position", "course_id", "prediction", "source")
    )


FOLD_IN_SCHEMA = "request_id long, student_id long, faculty string, n_grades int, features array<float>"


def _fold_in_task(reg: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            solved = []
            for vectors, scores in zip(pdf["vectors"], pdf["scores"]):
                y = np.asarray(vectors, dtype=np.float64).reshape(len(scores), -1)
                a = y.T @ y + reg * len(scores) * np.eye(y.shape[1])
                solved.append(np.linalg.solve(a, y.T @ scores).astype(np.float32))
            yield pdf[["request_id", "student_id", "faculty", "n_grades"]].assign(features=solved)

    return run


def fold_in(grades: DataFrame, course_factors: DataFrame, reg: float = ALS_REG) -> DataFrame:
    """Factors for new students from typed grades against fixed course factors.

    Per request, solves (Y'Y + reg * n * I) x = Y'r over the n graded courses
    that have factors, the same normal equations ALS uses for a user.
    ``grades`` holds (request_id, student_id, faculty, course_id, score). A request
    becomes one row with its few grades, and a task solves requests batch by batch.
    """
    cf = course_factors.select("faculty", "course_id", "features")
    graded = (
        grades.join(cf, ["faculty", "course_id"])
        .groupBy("request_id", "student_id", "faculty")
        .agg(F.collect_list(F.struct("features", "score")).alias("g"))
    )
    rows = graded.select(
        "request_id", "student_id", "faculty", F.size("g").alias("n_grades"),
        F.flatten("g.features").alias("vectors"), F.col("g.score").alias("scores"),
    )
    return rows.mapInPandas(_fold_in_task(reg), FOLD_IN_SCHEMA)
