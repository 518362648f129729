"""Byte-pair encoding of whole texts, cut at boundaries that no token crosses.

Two neighbouring bytes that stand next to each other inside no vocabulary
token can never be merged, so the text may be cut between them. Fragments
between such cuts are encoded on their own and their ids joined. The same
fragments come up again and again in a corpus, so each is encoded once per
task, whatever the length of the documents.

Cuts are made in two steps. A word followed by white space always ends a unit
of the split pattern, which gives fragments of the text that are looked up
directly. New fragments are divided by the split pattern and then at every
byte pair that occurs in no token; only the units left over are merged.

Null texts count as empty: no ids and an empty decoded text. Strings of
special tokens inside a text become that special token, as the tokenizers
library does by default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradewise.llm.texts import read_documents, vocabulary
from gradewise.operators.tasks import ship_by_value

# The split pattern of byte-level vocabularies: contractions, words, numbers and
# symbols with a leading blank, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Unicode white space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Fragments and units remembered per task before the memory is emptied.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [33 <= b <= 126 or (b >= 161 and b != 173) for b in range(256)]
    spare = iter(range(256, 512))
    return [chr(b) if seen else chr(next(spare)) for b, seen in enumerate(visible)]


class BoundaryCoder:
    """Encodes and decodes texts with one byte-level vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._merge = Tokenizer.from_str(tokenizer_json).model.tokenize
        characters = byte_characters()
        self._written = {b: c for b, c in enumerate(characters)}
        byte_of = {c: b for b, c in enumerate(characters)}
        tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        self._touching = np.zeros((256, 256), dtype=bool)
        for token in tokens.values():
            codes = np.frombuffer(token, np.uint8)
            self._touching[codes[:-1], codes[1:]] = True
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens |= {i: t.encode() for t, i in self._special.items()}
        self._surface = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")"
        )
        self._fragment = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
        self._words = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self._known = {t: i.to_bytes(4, "little") for t, i in self._special.items()}
        self._units: dict[bytes, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        if not any(map(text.__contains__, self._special)):
            return self._fragment.findall(text)
        parts: list[str] = []
        for part in self._special_pattern.split(text):
            parts += [part] if part in self._special else self._fragment.findall(part)
        return parts

    def _encode_unit(self, unit: bytes) -> bytes:
        merged = self._merge(unit.decode("latin-1").translate(self._written))
        self._units[unit] = ids = b"".join(t.id.to_bytes(4, "little") for t in merged)
        return ids

    def _learn(self, fragments: list[str]) -> None:
        """Encode fragments that have not been seen in this task."""
        words = [self._words.findall(f) for f in fragments]
        raw = [w.encode() for ws in words for w in ws]
        if not raw:
            return
        joined = b"".join(raw)
        codes = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(w) for w in raw])
        is_end = np.append(~self._touching[codes[:-1], codes[1:]], True)
        is_end[ends - 1] = True
        stops = np.flatnonzero(is_end) + 1
        known, encode = self._units.get, self._encode_unit
        starts = [0, *stops[:-1].tolist()]
        ids = [known(u) or encode(u) for u in (joined[a:b] for a, b in zip(starts, stops.tolist()))]
        last_word = np.cumsum([len(ws) for ws in words]) - 1
        last_unit = (np.searchsorted(stops, ends) + 1)[last_word].tolist()
        for fragment, a, b in zip(fragments, [0, *last_unit[:-1]], last_unit):
            self._known[fragment] = b"".join(ids[a:b])

    def encode(self, text: str) -> np.ndarray:
        """The ids of one whole text."""
        fragments = self._cut(text)
        new = set(fragments).difference(self._known)
        if new:
            if len(self._known) + len(self._units) > REMEMBERED:
                self._forget()
                new = set(fragments).difference(self._known)
            self._learn(list(new))
        return np.frombuffer(b"".join(map(self._known.__getitem__, fragments)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, special tokens written out."""
        return b"".join(map(self._surface.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_column(spark: SparkSession, text: Column, tokenizer_json: str | None = None) -> Column:
    """Column of ``struct<ids array<int>, decoded string>`` for a text column."""
    shared = spark.sparkContext.broadcast(tokenizer_json or vocabulary())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = BoundaryCoder(shared.value)
        for batch in batches:
            ids = [coder.encode(t or "") for t in batch.to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array(map(coder.decode, ids), pa.string()),
                ],
                ["ids", "decoded"],
            )

    return F.arrow_udf(encode, "struct<ids: array<int>, decoded: string>").asNondeterministic()(text)


def encode_documents(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every document; other columns are not read."""
    coded = encode_column(docs.sparkSession, docs["text"], tokenizer_json)
    return docs.select(docs["doc_id"], coded.alias("_coded")).select(
        "doc_id", "_coded.ids", "_coded.decoded"
    )


def run_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the decoded text."""
    coded = encode_documents(read_documents(spark, base_dir))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


ship_by_value(__name__)
