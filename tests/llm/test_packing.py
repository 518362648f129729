"""Packing: every token in one place, sequences without holes, little padding."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradewise.llm.packing import load_encoding, pack_documents, plan_sequences, run_packed_sequences
from gradewise.llm.texts import vocabulary


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(0, 300), max_size=40))
def test_plan_uses_every_piece_once(counts):
    used = defaultdict(int)
    for tier, lengths, n in plan_sequences(counts, (64, 32, 16)):
        assert n > 0 and sum(lengths) <= tier
        assert tier == 64 or sum(lengths) == tier
        for length in lengths:
            used[length] += n
    assert dict(used) == {k: v for k, v in counts.items() if v}


def check(rows, texts, window):
    library = Tokenizer.from_str(vocabulary())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window
    return by_sequence


def test_odd_documents(spark):
    texts = {1: None, 2: "", 3: "one two three " * 3000, 4: "a", 5: "a", 6: "<|endoftext|> x", -7: "é" * 5000}
    docs = spark.createDataFrame([(k, v, 0, "t") for k, v in texts.items()], "doc_id long, text string, length int, tier string")
    check(pack_documents(docs, window=64, tiers=(64, 32, 16)).collect(), texts, 64)
    assert pack_documents(docs.limit(0)).collect() == []


def test_very_long_white_space(spark):
    texts = {1: " " * 2_000_000 + "end", 2: "a" + "\t" * 2_000_000, 3: "\n" * 2_000_000, 4: "one two\n" * 80_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(pack_documents(docs).collect(), texts, 1024)


def test_corpus_is_packed_with_little_padding(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    sequences = check(run_packed_sequences(spark, base).collect(), texts, 1024)
    sums = [sum(n for _, n in pieces) for pieces in sequences.values()]
    padding = sum(0 if s & (s - 1) == 0 else 1024 - s for s in sums)
    assert padding < 0.02 * sum(sums)


def test_encoding_equals_the_library():
    text = "It's   a\n\ntest<|endoftext|> à la carte 12 "
    want = Tokenizer.from_str(vocabulary()).encode(text, add_special_tokens=False).ids
    assert load_encoding(vocabulary()).encode(text, allowed_special="all") == want
