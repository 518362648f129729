"""The approximate course search against all exact similarities."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from gradewise.operators import course_search, similarity
from gradewise.plans.transcripts import materialized_ratings
from table_sets import table_dir


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_recall_in_every_faculty(spark, name):
    ratings = materialized_ratings(spark, table_dir(name))
    exact = defaultdict(dict)
    for r in similarity.course_similarity(ratings).collect():
        exact[r.faculty, r.course_1][r.course_2] = r.similarity
    found = defaultdict(dict)
    searched = course_search.similar_courses(ratings)
    for r in searched.collect():
        assert r.course_1 != r.course_2
        assert math.isclose(r.similarity, exact[r.faculty, r.course_1].get(r.course_2, 0.0), abs_tol=1e-9)
        found[r.faculty, r.course_1][r.course_2] = r.similarity
    assert all(len(f) <= 5 for f in found.values())
    hits, wanted, rows = defaultdict(int), defaultdict(int), {}
    for (faculty, course), near in exact.items():
        if not near:
            continue
        least = sorted((round(s, 9) for s in near.values()), reverse=True)[:5][-1]
        own = found[faculty, course]
        hit = sum(c in near and round(near[c], 9) >= least for c in own)
        hits[faculty] += hit
        wanted[faculty] += min(5, len(near))
        rows[faculty, course] = (set(own), min(5, len(near)), hit)
    got = course_search.search_recall(searched, similarity.course_similarity(ratings)).collect()
    assert {(r.faculty, r.course_id): (set(r.neighbours), r.wanted, r.hits) for r in got} == rows
    for r in got:
        assert r.faculty_recall == pytest.approx(hits[r.faculty] / wanted[r.faculty])
        assert r.faculty_recall >= 0.9
    pairs = course_search.candidate_courses(ratings).count()
    courses = Counter(r.faculty for r in ratings.select("faculty", "course_id").distinct().collect())
    assert pairs < 0.5 * sum(n * (n - 1) / 2 for n in courses.values())


def test_courses_without_common_students(spark):
    rows = [("F", 1, "A", 5.0), ("F", 2, "B", 5.0), ("F", 3, "B", 0.0), ("F", 3, "C", 0.0)]
    ratings = spark.createDataFrame(rows, "faculty string, student_id long, course_id string, score double")
    got = {(r.course_1, r.course_2): r.similarity for r in course_search.similar_courses(ratings).collect()}
    assert got.get(("C", "B"), 0.0) == 0.0 and not any("A" in pair for pair in got)
    assert course_search.similar_courses(ratings.limit(0)).collect() == []


def test_ratings_are_not_joined_with_pairs_of_courses(spark):
    rows = [("F", s, f"C{c}", float((s * c) % 7)) for s in range(50) for c in range(8)]
    ratings = spark.createDataFrame(rows, "faculty string, student_id long, course_id string, score double")
    pairs = ratings.selectExpr("faculty", "course_id course_1", "'C7' course_2").where("course_1 < 'C7'").distinct()
    found = course_search.pair_similarity(ratings, pairs, per_block=9)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("Join" in line and "student_id" in line for line in plan.splitlines())
    exact = {r.course_1: r.similarity for r in similarity.course_similarity(ratings).where("course_2 = 'C7'").collect()}
    assert {r.course_1: r.similarity for r in found.collect()} == pytest.approx(exact)
