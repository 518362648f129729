"""Encoding by certain cuts against the tokenizers library, and the round trip."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradewise.llm.texts import vocabulary
from gradewise.llm.tokenization import BoundaryCoder, encode_documents, run_token_digests

# Made-up texts: white space runs, contractions, special token strings, long words.
TEXTS = [
    "", " ", "\n", "  a  b\n\n c", "It's we'll!'s x'S", "a  b  c à la  é\t\t\tz", "　　x  y",
    "x<|endoftext|>  y <|endoftext|><|endoftext|>", "<|endoftext", "日本語 テキスト 😀👩‍👩‍👧 \x1c \x1f a\x00b", "q" * 70_000,
    " " * 5_000 + "end", "\r\n\r\n1234567890 ٣٤٥ ½ a1b2", "Ñandú ÀÉÎ ß ſ ﻿​",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(vocabulary())


@pytest.fixture(scope="module")
def coder():
    return BoundaryCoder(vocabulary())


def test_ids_equal_the_library(coder, library):
    for text in TEXTS:
        want = library.encode(text, add_special_tokens=False).ids
        got = coder.encode(text)
        assert got.tolist() == want, repr(text[:40])
        assert coder.decode(got) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t\r\x85\xa0 'sltdrve!?.aàbÀé1²日<|>_-\x1d")), max_size=40))
def test_any_text_equals_the_library(text):
    coder, library = BOTH
    assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


BOTH = (BoundaryCoder(vocabulary()), Tokenizer.from_str(vocabulary()))


def test_digests_of_odd_documents(spark, library, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS])]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in run_token_digests(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs).collect() == []


def test_corpus_round_trip(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    coded = encode_documents(docs)
    assert docs.join(coded, "doc_id").where("coalesce(text, '') <> decoded").count() == 0
