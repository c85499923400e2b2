"""The pipeline from documents to tokens, over a stored table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_run_and_leave_tokens_of_distinct_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert rows.where((F.size("ids") != F.col("n_tokens")) | (F.col("n_tokens") == 0)).count() == 0
    assert rows.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
