"""Sketch-based queries against exact values computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from table_sets import table_dir
from gradewise.plans import analysis
from gradewise.plans.transcripts import clean_rows


def test_distinct_students_within_five_percent(spark):
    base = table_dir("odd")
    est = analysis.run_approx_distinct_students(spark, base)
    exact = (
        clean_rows(spark, base)
        .filter(F.col("student_id").isNotNull())
        .groupBy("course_id")
        .agg(F.countDistinct("student_id").alias("exact"))
    )
    rows = est.join(exact, "course_id", "full").collect()
    assert rows
    for r in rows:
        assert r["students_estimate"] is not None and r["exact"] is not None, r
        if r["exact"] <= 100:
            assert r["students_estimate"] == r["exact"], r
        else:
            assert abs(r["students_estimate"] - r["exact"]) <= 0.05 * r["exact"], r


def test_quartiles_within_rank_error(spark):
    base = table_dir("odd")
    got = {(r["faculty"], r["course_id"]): r for r in analysis.run_approx_score_quantiles(spark, base).collect()}
    scores = (
        clean_rows(spark, base)
        .filter(F.col("faculty").isNotNull())
        .groupBy("faculty", "course_id")
        .agg(F.sort_array(F.collect_list("score")).alias("s"))
        .collect()
    )
    assert len(got) == len(scores)
    for r in scores:
        s, row = r["s"], got[(r["faculty"], r["course_id"])]
        n = len(s)
        assert row["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ok = {s[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert row[name] in ok, (r["faculty"], r["course_id"], name, row[name], target)
