"""The corpus pipeline keeps columns, takes odd tables and lets every stage take effect."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit(7) for c in ("label", "signature", "mixed_id", "near_copy_id")})
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        sizes.append(docs.count())
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns, name
    assert sizes[2] < sizes[1] <= sizes[0] and docs.where("label = 7").count() == docs.count() > 0
    assert docs.where("n_chars != length(text)").count() == 0


def test_stages_take_an_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
