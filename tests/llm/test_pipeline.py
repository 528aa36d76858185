import corpus_pipeline


def test_all_stages_run_and_keep_the_columns(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, smallest)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, smallest).count() > 0
