"""Approximate search for similar courses by MinHash buckets, and its measured recall.

Two courses can only be similar when many students took both. Every hash function
orders all students; a course goes into the bucket of its first student in that
order. Courses that share a bucket under any function are candidates, the more
likely the larger the share of students they have in common. Only candidates are
compared, by the exact cosine of their score vectors.

A bucket holds courses of one student, so it stays small at any scale, and a
course of very many students costs no more than its aggregated minima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.operators.neighbours import _blocks_of, _with_sim_per_block
from gradewise.operators.similarity import RANK_DECIMALS, cogroup_blocks, course_norms, unprefixed, with_home_block
from gradewise.operators.student_blocks import no_rows
from gradewise.operators.tasks import ship_by_value
from gradewise.sources.sinks import reliable_checkpoint

# Orders of the students. A pair whose students overlap to a share of j is missed with probability (1 - j) ** ORDERS.
ORDERS = 100
NEIGHBOURS = 5
# Students whose scores one task holds together.
STUDENTS_AT_ONCE = 8192

PRODUCT_SCHEMA = "faculty string, course_1 string, course_2 string, dot double"

ship_by_value(__name__)


def candidate_courses(ratings: DataFrame, orders: int = ORDERS) -> DataFrame:
    """(faculty, course_1, course_2), course_1 < course_2: pairs that share a bucket."""
    first = [F.min(F.xxhash64("student_id", F.lit(k))).alias(f"m{k}") for k in range(orders)]
    signed = reliable_checkpoint(ratings.groupBy("faculty", "course_id").agg(*first))
    buckets = signed.select(
        "faculty", "course_id", F.posexplode(F.array(*(f"m{k}" for k in range(orders)))).alias("order", "student")
    )
    other = buckets.withColumnRenamed("course_id", "course_2")
    return (
        buckets.withColumnRenamed("course_id", "course_1")
        .join(other, ["faculty", "order", "student"])
        .where("course_1 < course_2")
        .select("faculty", "course_1", "course_2")
        .distinct()
    )


def _products(scores: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Dot products of the candidates' score vectors over one block of students, left out where 0."""
    if scores.empty or pairs.empty:
        return no_rows(PRODUCT_SCHEMA)
    pairs = unprefixed(pairs)
    courses = pd.Index(pd.unique(pd.concat([scores["course_id"], pairs["course_1"], pairs["course_2"]])))
    student, ids = pd.factorize(scores["student_id"])
    table = np.zeros((len(ids), len(courses)))
    table[student, courses.get_indexer(scores["course_id"])] = scores["score"].to_numpy(np.float64)
    dots = np.zeros(len(pairs))
    others = courses.get_indexer(pairs["course_2"])
    for course, at in pairs.groupby("course_1").indices.items():
        own = table[:, courses.get_loc(course)]
        takers = np.nonzero(own)[0]
        dots[at] = own[takers] @ table[np.ix_(takers, others[at])]
    return pairs[["faculty", "course_1", "course_2"]].assign(dot=dots)[dots != 0]


def pair_similarity(ratings: DataFrame, pairs: DataFrame, per_block: int = STUDENTS_AT_ONCE) -> DataFrame:
    """``pairs`` with the exact cosine of both courses' score vectors, 0 without a common student.

    Every block of students gets the pairs of its faculty, which are no more than the
    catalogue allows, and adds up its part of their products. So ratings are shuffled
    once, however many pairs a student's courses are in.
    """
    scores = with_home_block(ratings.select("faculty", "student_id", "course_id", "score"), per_block)
    pairs = reliable_checkpoint(pairs)
    copies = _with_sim_per_block(pairs, _blocks_of(scores))
    products = (
        cogroup_blocks(scores.drop("_nb"), copies, ["faculty", "_b"], _products, PRODUCT_SCHEMA)
        .groupBy("faculty", "course_1", "course_2")
        .agg(F.sum("dot").alias("dot"))
    )
    norms = course_norms(ratings)
    for side in ("1", "2"):
        known = norms.select("faculty", F.col("course_id").alias(f"course_{side}"), F.col("norm").alias(f"norm_{side}"))
        pairs = pairs.join(known, ["faculty", f"course_{side}"])
    length = F.col("norm_1") * F.col("norm_2")
    cosine = F.when(F.col("dot").isNull() | (length == 0), 0.0).otherwise(F.col("dot") / length)
    return pairs.join(products, ["faculty", "course_1", "course_2"], "left").select(
        "faculty", "course_1", "course_2", cosine.alias("similarity")
    )


def similar_courses(ratings: DataFrame, k: int = NEIGHBOURS, orders: int = ORDERS) -> DataFrame:
    """(faculty, course_1, course_2, similarity): at most ``k`` courses found for every course.

    Similarities are exact; among equal ones the smaller course code comes first. A
    course that shares no student with another has no row.
    """
    scored = reliable_checkpoint(pair_similarity(ratings, candidate_courses(ratings, orders)))
    turned = scored.select("faculty", F.col("course_2").alias("course_1"), F.col("course_1").alias("course_2"), "similarity")
    best = Window.partitionBy("faculty", "course_1").orderBy(F.desc(F.round("similarity", RANK_DECIMALS)), "course_2")
    return scored.unionByName(turned).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def search_recall(found: DataFrame, similarity: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """How many of every course's ``k`` most similar courses the search found.

    One row per course of ``similarity`` (all exact pairs, both directions). A found
    course is a hit if its similarity reaches the k-th largest, ties included;
    ``faculty_recall`` is the share of wanted neighbours found in the whole faculty.
    """
    rounded = F.round("similarity", RANK_DECIMALS).alias("similarity")
    exact = similarity.select("faculty", "course_1", "course_2", rounded)
    order = Window.partitionBy("faculty", "course_1").orderBy(F.desc("similarity"))
    wanted = (
        exact.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k)
        .groupBy("faculty", "course_1")
        .agg(F.count(F.lit(1)).cast("int").alias("wanted"), F.min("similarity").alias("least"))
    )
    matched = found.select("faculty", "course_1", "course_2", F.col("similarity").alias("found_similarity")).join(
        exact, ["faculty", "course_1", "course_2"], "left"
    )
    per_course = (
        wanted.join(matched, ["faculty", "course_1"], "left")
        .groupBy("faculty", "course_1", "wanted")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("course_2").isNotNull(), F.struct(-F.col("found_similarity"), "course_2"))))[
                "course_2"
            ].alias("neighbours"),
            F.count_if(F.col("similarity") >= F.col("least")).cast("int").alias("hits"),
        )
    )
    faculty = Window.partitionBy("faculty")
    return per_course.select(
        "faculty", F.col("course_1").alias("course_id"), "neighbours", "wanted", "hits",
        (F.sum("hits").over(faculty) / F.sum("wanted").over(faculty)).alias("faculty_recall"),
    )
