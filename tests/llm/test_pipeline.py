import os

import corpus_pipeline


def test_stages_keep_columns_and_run_on_odd_rows(spark, data_root):
    for tables in ("sf0.001", "odd"):
        folder = os.path.join(data_root, tables)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        docs = docs.selectExpr("*", "'x' AS size", "1 AS id", "2 AS score")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, folder)
            assert out.columns == docs.columns, name
            kept = out.checkpoint()
            assert 0 < kept.count() <= 2 * docs.count()
            docs = kept
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs.limit(0), folder).count() == 0


def test_run(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert out.columns == ["doc_id", "source", "n_tokens", "ids"] and out.where("n_tokens * 4 <> octet_length(ids)").count() == 0
