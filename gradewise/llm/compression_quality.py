"""Text quality from how well two dictionaries compress a document.

One zstandard dictionary is built from good documents, one from bad ones. A
text that shares words and patterns with good documents comes out smaller with
the good dictionary. The difference of the two sizes over their sum, together
with the share of the text that is left after compression, goes through a
logistic curve fitted on other labelled documents, so that the score is the
probability that the document is good.

Texts are compressed in blocks, because a dictionary only helps near the start
of what is compressed; all blocks of the whole text count. Empty and null texts
have difference 0 and get the score that the curve gives them. With no labelled
document of one kind, every score is the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.labels import held_out, labelled_sample
from gradewise.llm.texts import read_documents
from gradewise.operators.tasks import ship_by_value
from gradewise.sources.tables import read_table

SAMPLE_PER_CLASS = 6_000
DICTIONARY_BYTES = 1 << 18
BLOCK_BYTES = 2_000
ACCEPTED_SCORE = 0.7


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def blocks_of(data: bytes) -> list[bytes]:
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; with too few samples to train on, their plain content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


class SizeMeter:
    """Measures texts with both dictionaries."""

    def __init__(self, model: CompressionModel):
        self._compress = [
            zstandard.ZstdCompressor(
                level=3,
                dict_data=zstandard.ZstdCompressionDict(d),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for d in (model.good, model.bad)
        ]

    def measure(self, text: str | None) -> tuple[float, float]:
        """(size difference over size sum, logarithm of the share left)."""
        data = (text or "").encode()
        blocks = blocks_of(data)
        good, bad = (sum(map(len, map(compress, blocks))) for compress in self._compress)
        # The added bytes keep very short texts near neutral values.
        return (bad - good) / (bad + good + 1), float(np.log((good + bad + 20) / (2 * len(data) + 20)))


def probability(measures: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ np.array(weights[1:]) + weights[0], -35, 35)))


def fit_curve(measures: np.ndarray, good: np.ndarray, good_share: float) -> tuple[float, ...]:
    """Logistic regression by Newton's method; classes weighted to ``good_share``."""
    centre, spread = measures.mean(0), measures.std(0) + 1e-9
    x = np.column_stack([np.ones(len(good)), (measures - centre) / spread])
    weight = np.where(good, good_share / good.mean(), (1 - good_share) / (1 - good.mean()))
    penalty = 1e-4 * len(good) * np.eye(x.shape[1])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = probability(x[:, 1:], tuple(b))
        slope = x.T @ (weight * (p - good)) + penalty @ b
        b -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
    scaled = b[1:] / spread
    return (float(b[0] - scaled @ centre), *map(float, scaled))


def fit_compression_model(
    spark: SparkSession, base_dir: str, per_class: int = SAMPLE_PER_CLASS
) -> CompressionModel:
    """Fit dictionaries and curve on a bounded sample of labelled documents.

    At most ``per_class`` good and as many bad documents are read; half of them
    give all their blocks to the dictionaries, the other half fit the curve.
    """
    sample = labelled_sample(spark, base_dir, per_class)
    half = F.xxhash64("doc_id", F.lit(1)) % 2 == 0
    counts = dict(
        read_table(spark, base_dir, "labels").where(~held_out("doc_id") & F.col("quality").isin(0, 1))
        .groupBy(F.col("quality").cast("int")).count().collect()
    )
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5

    rows = sample.where(half).select("doc_id", "quality", "text").collect()
    rows.sort(key=lambda r: r.doc_id)
    blocks = [[block for r in rows if r.quality == q for block in blocks_of(r.text.encode())] for q in (1, 0)]
    share = min(max(share, 1e-6), 1 - 1e-6)
    constant = (float(np.log(share / (1 - share))), 0.0, 0.0)
    if not all(blocks):
        return CompressionModel(b" ", b" ", constant)
    model = CompressionModel(*map(build_dictionary, blocks), constant)
    measured = sample.where(~half).select("quality", measure_column(spark, F.col("text"), model).alias("m")).collect()
    good = np.array([r.quality == 1 for r in measured])
    if good.all() or not good.any():
        return model
    return model._replace(weights=fit_curve(np.array([tuple(r.m)[:2] for r in measured]), good, share))


def measure_column(spark: SparkSession, text: Column, model: CompressionModel) -> Column:
    """Column of ``struct<difference, left, score>`` for a text column."""
    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        meter = SizeMeter(shared.value)
        for batch in batches:
            m = np.array([meter.measure(t) for t in batch.to_pylist()]).reshape(-1, 2)
            columns = [m[:, 0], m[:, 1], probability(m, shared.value.weights)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["difference", "left", "score"])

    kind = "struct<difference: double, left: double, score: double>"
    return F.arrow_udf(measure, kind).asNondeterministic()(text)


def keep_good_documents(docs: DataFrame, model: CompressionModel, at_least: float = ACCEPTED_SCORE) -> DataFrame:
    """The documents, all columns kept, whose score reaches ``at_least``."""
    score = measure_column(docs.sparkSession, docs["text"], model)["score"]
    return docs.where(score >= at_least)


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from compression with learned dictionaries."""
    model = fit_compression_model(spark, base_dir)
    docs = read_documents(spark, base_dir)
    measured = docs.select("doc_id", measure_column(spark, docs["text"], model).alias("m"))
    return measured.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("m.score").alias("score"),
        (F.col("m.score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
        F.col("m.difference").alias("size_difference"),
    )


ship_by_value(__name__)
