"""The corpus pipeline end to end."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows, now = docs.count(), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = corpus_pipeline.write_stage(stage(spark, now, sf01), name)
        assert now.columns == docs.columns
        assert rows * 0.5 < now.count() <= rows
        rows = now.count()
    last = corpus_pipeline.STAGES[-1][1](spark, now, sf01)
    assert last.count() == rows and last.where("n_tokens = 0").count() == 0
