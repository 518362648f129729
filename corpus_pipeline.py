"""From raw documents to packed training sequences.

Four stages run one after the other: documents that fail the quality rules go,
then those that the compression classifier rejects, then all but one of each
group of near duplicates; what is left is packed into training sequences. Every
stage but the last returns the columns of ``documents``. Each result is written
as Parquet to the cluster's shared checkpoint folder and read again, so a lost
executor never makes an earlier stage run again.

Null and empty texts fail the quality rules. Of near copies the smallest id stays;
in that stage, rows that share an id stay or go together. Further columns of
``documents`` are kept up to packing, whatever their names. Stages given no
documents return none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gradewise.llm import boilerplate, compression_quality, near_duplicates, packing
from gradewise.sources.sinks import checkpoint_dir
from gradewise.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return boilerplate.keep_content_documents(docs, boilerplate.fit_line_field(spark, sf_dir))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return compression_quality.keep_good_documents(docs, compression_quality.fit_compression_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
