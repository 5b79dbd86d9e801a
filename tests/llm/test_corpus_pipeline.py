import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == [*documents.columns, "copy"]
    kept = {r.doc_id for r in mixed.select("doc_id").collect()}
    assert 0 < len(kept) < documents.count()


def test_odd_rows(spark, odd):
    assert "doc_id" in corpus_pipeline.run(spark, odd).columns
