"""Blocked similarity and neighbour operators with many small blocks.

At test sizes a faculty fits in one block; these cases force several blocks
(and block pairs) and compare with the same DuckDB SQL as the default runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from table_sets import assert_same_rows, duck, table_dir
from gradewise.operators import similarity
from gradewise.plans.transcripts import ratings_rows
from gradewise.sources.tables import read_table


def test_cosine_pairs_in_many_blocks(spark):
    base = table_dir("sf0.001")
    got = similarity.cosine_pairs(read_table(spark, base, "embeddings"), block=37)
    assert_same_rows(got, duck(base), similarity.COSINE_PAIRS_SQL)


def test_course_gram_chunks_sum_to_one_chunk(spark):
    ratings = ratings_rows(spark, table_dir("sf0.001")).cache()
    many = similarity.course_gram(ratings, per_chunk=7).withColumnRenamed("dot", "d1").withColumnRenamed("common", "c1")
    one = similarity.course_gram(ratings, per_chunk=10**9)
    joined = many.join(one, ["faculty", "course_1", "course_2"], "full")
    bad = joined.filter(
        F.col("d1").isNull() | F.col("dot").isNull() | (F.abs(F.col("d1") - F.col("dot")) > 1e-9) | (F.col("c1") != F.col("common"))
    )
    assert one.count() > 0 and bad.count() == 0


def test_student_neighbours_in_many_blocks(spark):
    base = table_dir("sf0.001")
    got = similarity.student_neighbours_topk(ratings_rows(spark, base), per_block=9)
    assert_same_rows(got, duck(base), similarity.STUDENT_NEIGHBOURS_TOPK_SQL)


def test_blocks_are_packed_before_they_are_copied(spark):
    students = similarity.student_neighbours_topk(ratings_rows(spark, table_dir("sf0.001")), per_block=9)
    vectors = similarity.cosine_pairs(read_table(spark, table_dir("sf0.001"), "embeddings"), block=37)
    for pairs, copies in ((students, "inline("), (vectors, "explode(")):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "FlatMapGroupsInPandas" in plan[plan.index(copies) :]


def test_students_without_positive_similarity(spark):
    # Made-up scores: 1 and 3 have only a zero or a negative score, 4 shares no course with anybody.
    rows = [("F", 1, "A", 0.0), ("F", 2, "A", 5.0), ("F", 3, "A", -1.0), ("F", 4, "B", 5.0)]
    ratings = spark.createDataFrame(rows, "faculty string, student_id long, course_id string, score double")
    for per_block in (1, 10):
        found = similarity.student_neighbours_topk(ratings, 1, per_block).collect()
        got = {(r.student_1, r.student_2): (r.similarity, r["rank"]) for r in found}
        assert got == {(1, 2): (0.0, 1), (1, 3): (0.0, 1), (2, 1): (0.0, 1), (3, 1): (0.0, 1)}
