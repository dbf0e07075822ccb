import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose


def tables(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_out_its_own_and_keeps_clean_text(spark, tmp_path):
    leak, clean = prose(900, 30).replace("\n", " "), [prose(i, 120) for i in range(60)]
    texts = [*clean, clean[3] + " tail", prose(901, 60) + f"\n{leak}\n" + prose(902, 60),
             " ".join(w + "%%$#" for w in prose(903, 120).split())]
    folder = tables(spark, tmp_path, documents(spark, texts), [(i, 1, 0) for i in range(60)], [(1, leak)])
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert i == 4 or docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert 62 not in left[0] and 61 in left[2] and 61 not in left[3]
    assert len(left[4] & set(range(60))) >= 57


def test_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    folder = tables(spark, tmp_path / "odd", docs, [(7, 1, 0), (None, 1, None)], [(1, None)])
    assert corpus_pipeline.run(spark, folder).count() > 0
    folder = tables(spark, tmp_path / "empty", docs.limit(0), [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
