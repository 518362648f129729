"""Licence scan and exact top matches against plain comparisons."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from gradewise.llm import nearest
from gradewise.llm.licenses import TEMPLATES, TemplateIndex, full_texts, scan_licenses


def test_licenses_with_changed_words(spark):
    # Made-up texts around licence notices, with words changed, added and left out.
    gpl = TEMPLATES["GPL-3.0 notice"]
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nMore text."), (2, None), (3, ""), (4, "nothing here " * 500),
        (5, "x " * 30_000 + gpl.replace("modify it", "change it").replace("either ", "") + " the end " * 9),
        (6, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."), (7, "released UNDER the mit license"),
        (8, "The terms of a license, version two, under which all is released"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    found = {}
    for r in scan_licenses(docs).collect():
        found.setdefault(r.doc_id, []).append((r.template, dict(rows)[r.doc_id][r.start_char : r.end_char], r.coverage))
    assert found[1] == [("MIT", "Released under the MIT License", 1.0)]
    assert [f[0] for f in found[5]] == ["GPL-3.0 notice"] and 0.9 < found[5][0][2] < 1
    assert found[5][0][1].startswith("This program is free") and found[5][0][1].endswith("any later version")
    assert [f[0] for f in found[6]] == ["CC-BY-NC-4.0"] * 2
    assert set(found) == {1, 5, 6, 7}
    assert scan_licenses(docs.limit(0)).collect() == []


def test_licenses_are_told_apart():
    texts = full_texts()
    index = TemplateIndex(TEMPLATES | texts)
    names = lambda text: [m.template for m in index.find(text)]
    # Made-up sentences that differ in a name, variant or version only.
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    assert names(gnu.format("Lesser ", 3)) == ["LGPL-3.0"]
    assert names(gnu.format("", 2)) == ["GPL-2.0"]
    assert names(gnu.format("Affero ", 3)) == ["AGPL-3.0"]
    assert names(gnu.format("", 7)) == []
    assert names("Licensed under CC BY-ND 4.0") == ["CC-BY-ND-4.0"]
    assert names("Licensed under CC BY-NC-SA 4.0. Licensed under CC BY 4.0") == ["CC-BY-NC-SA-4.0", "CC-BY-4.0"]
    for name, text in TEMPLATES.items():
        assert names(f"Before. {text} After.") == [name]
    for name, text in texts.items():
        assert name in names(f"Before. {text} After.")
        assert names(f"{text}\n{text}").count(name) == 2


def test_notice_with_words_inserted():
    # A made-up insertion in the middle of a notice.
    notice = TEMPLATES["GPL-3.0 notice"].replace("as published by", "in the wording that was first published by")
    assert [(m.template, m.coverage > 0.9) for m in TemplateIndex(TEMPLATES).find(notice)] == [("GPL-3.0 notice", True)]


def longest_common_words(a, b):
    """Length of the longest common subsequence, by a plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_coverage_of_edited_full_texts():
    texts = full_texts()
    index, word = TemplateIndex(TEMPLATES | texts), re.compile(r"\w+")
    for name in ("Apache-2.0 text", "CC0-1.0 text", "GPL-2.0 text"):
        words = word.findall(texts[name].lower())
        rnd = random.Random(name)
        # Made-up edits after the title: every sixth word left out; words changed and added.
        edits = [
            [w for i, w in enumerate(words) if i < 20 or i % 6 != 5],
            words[:20] + [x for w in words[20:] for x in ([w] if rnd.random() > 0.1 else ["other", w] if rnd.random() > 0.5 else ["other"])],
        ]
        for edited in edits:
            text = "some words before " * 40 + " ".join(edited)
            match = next(m for m in index.find(text) if m.template == name)
            assert match.license == name.removesuffix(" text")
            assert match.matched_words == longest_common_words(words, word.findall(text)), name


def test_spans_after_letters_that_grow_in_lower_case():
    text = "İİİİİ Released under the MIT License."
    assert [text[m.start_char : m.end_char] for m in TemplateIndex(TEMPLATES).find(text)] == ["Released under the MIT License"]


def test_every_license_line_of_a_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    named = {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3."}
    found = scan_licenses(docs)
    for name, line in named.items():
        want = {r.doc_id for r in lines.where(F.col("line") == line).collect()}
        assert want and want == {r.doc_id for r in found.where(F.col("license") == name).collect()}


def plain_top(vectors, k):
    out = set()
    ids = [i for i, v in vectors.items() if v is not None]
    for q in ids:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], vectors[i])), i) for i in ids if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def test_top_matches_equal_all_pairs(spark, data_dir, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 5)
    rng = np.random.default_rng(5)
    rows = [(r.vec_id, list(r.embedding)) for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    # Far apart clusters, so that cells are left out; copies, and vectors that take no part.
    rows += [(10_000 + i, (rng.normal(0, 0.01, 64) + 9 * (i % 4 - 1)).tolist()) for i in range(200)]
    rows += [(20_000 + i, [0.5] * 64) for i in range(50)]
    rows += [(30_000, None), (30_020, [float("nan")] * 64), (30_040, [float("inf")] + [0.0] * 63), (30_060, [None] + [0.0] * 63), (30_080, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cell int")
    vectors = frame.select("vec_id", nearest.whole_components("embedding").alias("v"))
    got = nearest.top_matches(vectors, F.col("vec_id") % 20 == 0, 20)
    floor = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] if v and all(x is not None and np.isfinite(x) for x in v) else None for i, v in rows}
    assert {tuple(r) for r in got.collect()} == plain_top(floor, 20)
    assert nearest.top_matches(vectors.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    few = nearest.top_matches(vectors.where("vec_id IN (0, 1, 2)"), F.col("vec_id") % 20 == 0).collect()
    assert len(few) == 2


def test_cells_are_left_out():
    pivots = np.array([[100.0, 0.0], [0.0, 1.0], [-100.0, 0.0]])
    cells = {0: (50, 1.0), 1: (50, 1.0), 2: (50, 1.0)}
    assert nearest.needed_cells(pivots, cells, {0: (5, 1.0)}, 20) == {0: [0]}
    assert nearest.needed_cells(pivots, cells, {0: (5, 1.0)}, 60) == {0: [0, 1]}
