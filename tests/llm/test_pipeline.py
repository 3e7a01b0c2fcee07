import corpus_pipeline


def test_stages_on_odd_documents(spark, odd_documents, small_dir):
    """Each stage takes nulls, repeats and a clashing column; all but the last keep the columns."""
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_documents, small_dir)
        assert kept.columns == odd_documents.columns
        assert kept.count() <= odd_documents.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, odd_documents, small_dir)
    assert packed.where("piece = 0").count() == odd_documents.count()


def test_whole_run_packs_each_kept_document_once(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir).toPandas()
    assert 0 < found["doc_id"].nunique() <= spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert not found.duplicated(["doc_id", "piece"]).any()
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 2048
