"""The whole preparation: stages take effect and keep the documents' columns."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, base).collect(), docs.schema)
        assert docs.columns == columns, name
        assert 0 < docs.count() < before, name
        before = docs.count()
    labels = spark.read.parquet(f"{base}/labels.parquet")
    assert docs.join(labels.where("quality = 0"), "doc_id").count() <= 3
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_tables(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_stages_take_empty_tables_nulls_and_clashing_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    clashing = {c: F.lit("mine") for c in ("kept", "score", "predicted", "n_words", "component_id", "sequence_id", "tokens")}
    docs = spark.read.parquet(f"{base}/documents.parquet")
    # Made-up rows: no values at all, and an empty text.
    odd = spark.createDataFrame([(None,) * 5, (-1, "", None, None, None)], docs.schema)
    docs = docs.unionByName(odd).withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0, name
        got = stage(spark, docs, base)
        assert got.count() > 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert got.columns == docs.columns and got.where("kept <> 'mine'").count() == 0, name
