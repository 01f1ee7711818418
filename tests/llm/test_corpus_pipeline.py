from corpus_pipeline import STAGES, run


def test_every_stage_keeps_the_columns_and_clean_documents(spark, small):
    docs = first = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = run(spark, small)
    assert packed.select("doc_id").distinct().count() == counts[-1]
