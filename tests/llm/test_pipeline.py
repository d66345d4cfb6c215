"""The corpus pipeline on a small stored table set."""

import re

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        if name == "exact copies":
            texts = [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in docs.collect()]
            assert len(texts) == len(set(texts))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.selectExpr("count(distinct doc_id, piece) > 0", "max(offset + length) <= 2048").first() == (True, True)
