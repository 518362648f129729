"""Proofs of any leaves of a tree, and checks of copies with odd rows."""

import hashlib
import random

from pyspark.sql import functions as F

from gradewise.llm.merkle_manifest import (
    PROOF_TYPE,
    check_copies,
    expand,
    fold,
    grow_trees,
    missing_nodes,
    prove_leaves,
    tree_tops,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, digest string, root int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def test_any_leaves_are_proved_from_the_fewest_nodes():
    rnd = random.Random(3)
    for size in (1, 2, 3, 4, 9, 10, 28, 100, 244):
        levels = levels_of([digest(str(i)) for i in range(size)])
        for count in {1, size // 3 + 1, size}:
            places = sorted(rnd.sample(range(size), count))
            missing = missing_nodes(places, size)
            assert len(set(missing)) == len(missing)
            if count == size:
                assert missing == []
            # No missing node covers a leaf that is to be proved.
            assert not any(p // 3**level == place for level, place in missing for p in places)
            proofs = expand(places, [levels[0][p] for p in places], size, {m: levels[m[0]][m[1]] for m in missing})
            for place, proof in zip(places, proofs):
                folded = levels[0][place]
                for beside in proof:
                    folded = digest(beside["before"] + folded + beside["after"])
                assert folded == levels[-1][0]


def test_proofs_of_some_leaves_of_large_trees(spark):
    sizes = {"a": 5_000, "b": 1, "c": 729, "d": 730}
    levels = {tree: levels_of([digest(f"{tree}{i}") for i in range(n)]) for tree, n in sizes.items()}
    rows = [(tree, n, i, levels[tree][0][i], (i,)) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, size long, place long, digest string, payload struct<number: long>")
    nodes = grow_trees(leaves)
    got = {(r.tree, r.level, r.place): r.digest for r in nodes.collect()}
    assert got == {(t, k, i): d for t, ls in levels.items() for k, level in enumerate(ls) for i, d in enumerate(level)}
    top = tree_tops(nodes).select("tree", F.array().cast(PROOF_TYPE).alias("upper"), F.struct("top").alias("tops"))
    proved = prove_leaves(leaves.where("place % 7 = 0"), nodes, top)
    assert proved.where(fold(F.col("proof"), F.col("digest")) == F.col("tops.top")).count() == sum(-(-n // 7) for n in sizes.values())


def test_odd_documents(spark):
    # Made-up rows: missing values, repeated rows, one changed copy, one that turned from null to empty.
    rows = [
        (1, "s", "en", 3, "a\nb", "a\nb"), (1, "s", "en", 3, "a\nb", "a\nb"), (2, "s", "en", 3, "a\nb", "ab"),
        (None, None, None, None, None, None), (3, None, "en", 0, None, ""), (4, "", "en", 0, "", ""), (5, "é" * 9, None, 1, "x" * 2_000_000, "x" * 2_000_000),
    ]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    got = check_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (1, True), (1, True), (2, False), (3, False), (4, True), (5, True)]
    assert len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 4
    assert check_copies(docs.limit(0)).collect() == []
