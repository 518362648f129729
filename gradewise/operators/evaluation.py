"""Held-out evaluation: hash split, baseline predictions, error metrics, reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.grades import clip_score

# Share of rating pairs held out for testing, in percent.
TEST_PERCENT = 10


def split_bucket(student_id, course_id):
    """First 8 hex digits of md5('<student_id>:<course_id>') as an unsigned number, mod 100."""
    text = F.concat(student_id.cast("string"), F.lit(":"), course_id)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100


def hash_split(ratings: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Tag each rating 'test' or 'train' by a hash of (student, course).

    The part depends only on the pair, so it is stable under any partitioning
    or re-execution, unlike a random split.
    """
    bucket = split_bucket(F.col("student_id"), F.col("course_id"))
    return ratings.withColumn(
        "part", F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))
    )


def course_mean_predictions(split: DataFrame) -> DataFrame:
    """Baseline: mean train score of the course in the faculty, else the faculty's mean, else 0."""
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    course_mean = train.groupBy("faculty", "course_id").agg(F.avg("score").alias("_cm"))
    faculty_mean = train.groupBy("faculty").agg(F.avg("score").alias("_fm"))
    joined = test.join(course_mean, ["faculty", "course_id"], "left").join(
        faculty_mean, "faculty", "left"
    )
    return joined.select(
        "faculty",
        "student_id",
        "course_id",
        "score",
        clip_score(F.coalesce("_cm", "_fm", F.lit(0.0))).alias("prediction"),
    )


def error_metrics(predictions: DataFrame, by: tuple[str, ...] = ("faculty",)) -> DataFrame:
    """n, MSE, RMSE, MAE of clipped prediction against clipped score, per group."""
    err = clip_score(F.col("prediction")) - clip_score(F.col("score"))
    agg = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae")


def clip_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "faculty", "student_id", "course_id", "prediction", clip_score(F.col("prediction")).alias("clipped")
    )


def model_report(split: DataFrame, models: dict[str, DataFrame], overall: bool = False) -> DataFrame:
    """Coverage and errors per (model, faculty) on the same held-out rows.

    ``models`` maps a model name to its predictions (faculty, student_id,
    course_id, prediction). Every faculty with test rows gets a row per
    model; errors are null when the model predicts none of its rows. With
    ``overall`` each model also has a row for faculty 'ALL' over all test rows.
    """
    test = split.filter(F.col("part") == "test")
    every = F.lit("ALL").alias("faculty")
    counted = test.select("faculty")
    if overall:
        counted = counted.unionByName(test.select(every))
    test_rows = counted.groupBy("faculty").agg(F.count(F.lit(1)).alias("test_rows"))
    parts = [
        preds.select("faculty", "student_id", "course_id", "prediction").withColumn("model", F.lit(name))
        for name, preds in models.items()
    ]
    allp = reduce(DataFrame.unionByName, parts)
    scored = allp.join(
        test.select("faculty", "student_id", "course_id", "score"),
        ["faculty", "student_id", "course_id"],
    )
    if overall:
        scored = scored.unionByName(scored.withColumn("faculty", every))
    metrics = error_metrics(scored, ("model", "faculty"))
    rows = reduce(
        DataFrame.unionByName,
        [test_rows.withColumn("model", F.lit(name)) for name in models],
    )
    out = rows.join(metrics, ["model", "faculty"], "left")
    return out.select(
        "model",
        "faculty",
        F.col("test_rows").cast("bigint").alias("test_rows"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("predicted"),
        "mse",
        "rmse",
        "mae",
    )


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over views named as the tables; the tests compare it with the jobs.

SPLIT_CTE = """
split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5(CAST(student_id AS VARCHAR) || ':' || course_id), 1, 8))::UBIGINT
                      % 100 < 10 THEN 'test' ELSE 'train' END AS part
  FROM ratings
),
train AS (SELECT * FROM split WHERE part = 'train'),
test AS (SELECT * FROM split WHERE part = 'test')"""

BASELINE_CTE = """
course_mean AS (SELECT faculty, course_id, avg(score) AS cm FROM train GROUP BY ALL),
faculty_mean AS (SELECT faculty, avg(score) AS fm FROM train GROUP BY ALL),
baseline AS (
  SELECT t.faculty, t.student_id, t.course_id, t.score,
         least(greatest(coalesce(c.cm, f.fm, 0.0), 0.0), 10.0) AS prediction
  FROM test t LEFT JOIN course_mean c ON c.faculty = t.faculty AND c.course_id = t.course_id
  LEFT JOIN faculty_mean f ON f.faculty = t.faculty
)"""

METRICS_SELECT = """
SELECT {keys}, count(*) AS n,
  avg(power(least(greatest(prediction, 0.0), 10.0) - least(greatest(score, 0.0), 10.0), 2)) AS mse,
  sqrt(avg(power(least(greatest(prediction, 0.0), 10.0) - least(greatest(score, 0.0), 10.0), 2))) AS rmse,
  avg(abs(least(greatest(prediction, 0.0), 10.0) - least(greatest(score, 0.0), 10.0))) AS mae
FROM {source} GROUP BY {keys}"""


def _split_sql(tail: str) -> str:
    from gradewise.operators.cleaning import CLEAN_ROWS_CTE

    return f"WITH {CLEAN_ROWS_CTE}, {SPLIT_CTE} {tail}"


HASH_SPLIT_SQL = _split_sql("SELECT faculty, student_id, course_id, score, part FROM split")
ERROR_METRICS_SQL = _split_sql(
    f", {BASELINE_CTE} " + METRICS_SELECT.format(keys="faculty", source="baseline")
)
