"""The pipeline's stages on odd rows."""

import corpus_pipeline


def test_every_stage_on_odd_documents(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    # Made up for the test.
    rows = [
        (1, f"{passage} the first text goes on by itself", "en", 5), (2, f"another beginning {passage} and another end of it " + "with more words " * 20, "en", None),
        (3, "write to someone@host.example.com today please", None, 1), (3, "write to someone@host.example.com today please", None, 1),
        (3, "quite another text under the same number", None, 1), (4, None, "en", 1), (5, "12 34", "en", 1), (None, "a text without a number of its own", "en", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string, n_chars long")
    docs = docs.withColumnRenamed("n_removed", "lang")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        path = str(tmp_path / name)
        out.write.parquet(path)
        docs = spark.read.parquet(path)
    left = {r.doc_id: r for r in docs.collect() if not r.text.startswith("quite")}
    assert docs.count() == 5 and set(left) == {1, 2, 3, None}
    assert "shared" not in left[2].text and left[1].text == rows[0][1]
    assert left[3].text == "write to <email> today please" and left[3].n_chars == len(left[3].text)
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.count() == 5 and corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_every_stage_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
