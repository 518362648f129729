"""Groups of near duplicates against a comparison of all pairs."""

import random

import numpy as np
import pytest

from gradewise.llm.components import connected_components
from gradewise.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, shared_shingles, sketch


def sets_of(texts, words):
    out = {}
    for i, text in texts.items():
        own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            own = own.replace(space, " ")
        own = [w for w in own.split(" ") if w]
        out[i] = {tuple(own[k : k + words]) for k in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
    return out


def brute_force(texts, words, percent=80):
    sets, label = sets_of(texts, words), {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_texts():
    """Families of edited copies at similarities around the limit, and odd texts."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one\ttwo", "one two", "É é", "é é", "a b a b a b", "a b a b"]
    for family in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((12, 60, 200)))]
        for _ in range(16):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 9)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(3000)}"
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs(spark, words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words).collect()}
    assert got == brute_force(texts, words)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c", "x"), (2, "a b c", "y"), (9, None, "z")], "doc_id int, text string, lang string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]
    assert keep_one_of_each_group(docs.limit(0)).collect() == []


def test_corpus_groups(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 2).collect()}
    assert got == brute_force(texts, 2)


def test_sketch_fills_all_bins_and_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 2, 40, 5000):
        x = rng.integers(0, 2**63, size, dtype=np.uint64)
        assert sketch(x).max() < 2**63
    shared = rng.integers(0, 2**63, 900, dtype=np.uint64)
    a, b = (np.append(shared, rng.integers(0, 2**63, 50, dtype=np.uint64)) for _ in range(2))
    assert abs((sketch(a) == sketch(b)).mean() - 0.9) < 0.08


def test_shared_shingles():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, n, dtype=np.uint64)) for n in (1, 50, 3000, 8000)]
    got = shared_shingles(sets[:2], sets)
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:2]]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (100, 100), (101, 100)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_size_estimate_stays_small_over_many_turns(spark):
    """Joins multiply estimates; carried on from turn to turn they would fill the driver."""
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long"))
    assert len(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 12
