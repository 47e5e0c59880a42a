"""The corpus pipeline over small tables that the test builds."""

import corpus_pipeline


def test_all_stages(spark, scratch_dir):
    words = lambda k, n: " ".join(f"word{k * 1000 + i}" for i in range(n))
    copy = words(1, 80)
    rows = [(1, copy, "en", "a", 1, "x"), (2, copy + " end", "en", "b", 1, "x"), (3, "short", "en", "a", 1, "x"),
            (4, words(4, 60) + "\n" + words(5, 30), "en", "b", 1, "x"), (5, words(5, 30), "en", None, 1, "x"),
            (6, None, None, None, None, None), (7, words(7, 50), None, "c", 1, "x"), (7, words(7, 50), None, "c", 1, "x")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == schema.replace(",", "").split()[::2], name
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left[0] == [1, 2, 4, 5, 7, 7]
    assert left[1] == [1, 2, 4, 7, 7]  # all of 5 stands in 4
    assert left[2] == [1, 4, 7]
    assert set(left[3]) <= {1, 4, 7}
    result = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(r.doc_id for r in result.collect()) == left[3]
    assert all(r.ids for r in result.collect())


def test_empty_tables(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
