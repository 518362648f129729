"""Runs of periodic words against a search over every period and place."""

import random

from gradewise.llm.periodic_runs import collapse_runs, digest_runs, runs_of_texts


def all_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            if j > i and len(part) >= max(6, 4 * q) and not any(part[:-d] == part[d:] for d in range(1, q)):
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_text(rnd):
    """Made-up words of a small alphabet, stretches of them repeated."""
    words = []
    for _ in range(rnd.randint(0, 12)):
        words += [rnd.choice("abc"[: rnd.randint(1, 3)]) for _ in range(rnd.randint(1, 6))] * rnd.choice([1, 1, 2, 4, 5, 7])
    return words


def test_runs_equal_a_plain_search():
    rnd, total = random.Random(5), 0
    for _ in range(1500):
        texts = [periodic_text(rnd) for _ in range(rnd.randint(1, 4))]
        got = runs_of_texts([" ".join(t).encode() for t in texts])
        for i, words in enumerate(texts):
            assert got.get(i, []) == all_runs(words), words
            total += len(got.get(i, []))
    assert total > 1000


def test_odd_texts(spark):
    # Made-up texts; \x1c and the no-break space are parts of words.
    texts = [None, "", " \t\n", "one", "a\x1ca a\xa0a", "x " * 5, "x " * 6, "x\n" * 300_000 + "end", "go on and on and on and on and on now", "go on and on and on and on and on now"]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [got[i].n_words for i in range(10)] == [0, 0, 0, 1, 2, 5, 6, 300_001, 11, 11]
    assert [[tuple(r) for r in got[i].runs] for i in range(10)] == [
        [], [], [], [], [], [], [(0, 6, 1)], [(0, 300_000, 1)], [(1, 9, 2)], [(1, 9, 2)],
    ]
    assert [got[i].collapsed for i in (0, 2, 4, 6, 7, 8)] == ["", "", "a\x1ca a\xa0a", "x", "x end", "go on and now"]
    assert collapse_runs(docs.limit(0)).collect() == []


def test_best_run_of_equal_exponents(spark):
    text = "a b a b a b a b - c d c d c d c d - e e e e e e e"
    docs = spark.createDataFrame([(1, text), (2, text[:35]), (3, "plain")], "doc_id long, text string")
    got = {r.doc_id: r for r in digest_runs(collapse_runs(docs)).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 18, 7, 1, 7000)
    assert (got[2].n_runs, got[2].start, got[2].length, got[2].period, got[2].exponent_milli) == (2, 0, 8, 2, 4000)
    assert (got[3].n_runs, got[3].start, got[3].exponent_milli) == (0, None, None)
