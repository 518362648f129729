"""Quality models: exact counts, best labellings, held-out accuracy, odd texts."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewise.llm import boilerplate, compression_quality

NEUTRAL = boilerplate.LineField((0.0,) * 7, ((0.0, 0.0), (0.0, 0.0)))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list("ab #|\n\t\x0b\xa0é")), max_size=60))
def test_counts_equal_a_plain_recount(text):
    words = re.split(r"[\x20\x09-\x0D]+", text)
    words = [w for w in words if w]
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    got = boilerplate.measure_text(text, NEUTRAL)
    assert got[:5] == (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.floats(-3, 3), min_size=1, max_size=7), st.lists(st.floats(-2, 2), min_size=4, max_size=4))
def test_labelling_is_the_best_of_all(scores, c):
    change = ((c[0], c[1]), (c[2], c[3]))

    def value(labels):
        return sum(s for s, y in zip(scores, labels) if y) + sum(change[a][b] for a, b in zip(labels, labels[1:]))

    best = max(map(value, itertools.product((0, 1), repeat=len(scores))))
    assert value(boilerplate.best_labels(scores, change)) == pytest.approx(best)


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    return base, {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}


def test_rules_keep_good_documents(spark, labels):
    base, quality = labels
    rows = [r for r in boilerplate.run_quality_rules(spark, base).collect() if not r.base_failed and r.doc_id in quality]
    kept = {q: np.mean([r.kept for r in rows if quality[r.doc_id] == q]) for q in (0, 1)}
    assert kept[1] > 0.99
    assert kept[0] < 0.2


def test_scores_on_held_out_documents(spark, labels):
    base, quality = labels
    rows = [r for r in compression_quality.run_quality_scores(spark, base).collect() if r.held_out and r.doc_id in quality]
    right = {q: np.mean([r.predicted == q for r in rows if quality[r.doc_id] == q]) for q in (0, 1)}
    assert right[1] > 0.97
    assert right[0] > 0.9


def test_odd_texts(spark, data_dir):
    # Made-up texts; the extra columns clash with names that the operators use.
    rows = [(1, None, 1), (2, "", 2), (3, " \n\t", 3), (4, "word " * 60, 4), (5, "one two\n" * 40_000, 5)]
    rows += [(6, "", 6), (7, " ".join(f"w{i}" for i in range(80)), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    field = boilerplate.fit_line_field(spark, f"{data_dir}/sf0.01")
    kept = boilerplate.keep_content_documents(docs, field)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [7]
    model = compression_quality.fit_compression_model(spark, f"{data_dir}/sf0.01")
    scores = docs.select(compression_quality.measure_column(spark, docs["text"], model)["score"].alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert compression_quality.keep_good_documents(docs.limit(0), model).collect() == []


def test_no_labels(spark, tmp_path):
    spark.createDataFrame([(1, "some text")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert compression_quality.run_quality_scores(spark, str(tmp_path)).first().score == 0.5
    assert boilerplate.run_quality_rules(spark, str(tmp_path)).first().base_failed
