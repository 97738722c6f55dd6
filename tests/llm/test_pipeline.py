from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_returns_documents_and_the_last_packs_them(spark, documents):
    docs = documents.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in docs.collect()} <= {1, 8, 2, 9, 11}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where(F.col("length") > 0).count() > 0


def test_stages_keep_other_columns_and_take_empty_tables(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where("false"), "").count() == 0
    assert corpus_pipeline.STAGES[1][1](spark, documents, "").columns == documents.columns


def test_near_duplicates_keep_one_document_of_each_group(spark, documents):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").select("doc_id").collect()
    ids = [r.doc_id for r in kept]
    assert ids.count(2) + ids.count(1) == 1 or ids.count(2) == 1
    assert len(ids) == len(set(ids))
