"""Distributed positions, ranks and successors against brute force.

Built rows: one hot group spread over many range partitions, small groups,
a null group, and repeated values (ties).
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gradewise.operators.ordering import number_rows, rank_desc, with_successor


def _rows(n_hot=3000, seed=3):
    rng = random.Random(seed)
    rows = [("A", i, rng.randint(0, 40)) for i in range(n_hot)]
    rows += [("B", 10_000 + i, rng.randint(0, 3)) for i in range(25)]
    rows += [(None, 20_000 + i, rng.randint(0, 3)) for i in range(10)]
    rows += [("C", 30_000, 7)]
    return rows


def test_number_rows_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = number_rows(df, ["g"], [F.desc("v"), F.asc("id")], "pos", num_partitions=7)
    got = {r["id"]: r["pos"] for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({r[1]: k for k, r in enumerate(members)})
    assert got == want


def test_rank_desc_counts_strictly_greater(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {r["id"]: r["rank"] for r in rank_desc(df, ["g"], "v", [F.asc("id")]).collect()}
    for g, i, v in rows:
        assert got[i] == 1 + sum(1 for h, _, w in rows if h == g and w > v)


def test_successor_pairs_each_key_with_next_larger(spark):
    ids = random.Random(5).sample(range(100_000), 500)
    df = spark.createDataFrame([(i, i * 2) for i in ids], "k long, x long")
    got = {r["k"]: r["next_k"] for r in with_successor(df, "k").collect()}
    ordered = sorted(ids)
    assert got == dict(zip(ordered[:-1], ordered[1:]))
