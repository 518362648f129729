"""Labelled documents for the quality models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.texts import read_documents
from gradewise.sources.tables import read_table


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def labelled_sample(spark: SparkSession, base_dir: str, per_class: int) -> DataFrame:
    """(doc_id, text, quality) of at most ``per_class`` documents of either quality.

    The choice follows a hash of the id, so it is the same on every run and for
    every partitioning. Held-out, unlabelled and null rows take no part.
    """
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    chosen = [
        labels.where(F.col("quality") == quality)
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for quality in (0, 1)
    ]
    documents = read_documents(spark, base_dir).where("text IS NOT NULL")
    # At most 2 * per_class rows, whatever the size of the corpus.
    return documents.join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
