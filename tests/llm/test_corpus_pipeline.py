import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0.5 * left < docs.count() < left


def test_run_encodes_what_is_left(spark, data_root):
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert encoded.columns == ["doc_id", "ids", "n_tokens"]
    assert 0 < encoded.count() <= 200
    assert encoded.filter("octet_length(ids) != 4 * n_tokens OR n_tokens < 2").isEmpty()
