"""All stages one after another on the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == given.columns, name
        assert docs.select("doc_id").distinct().count() <= before.select("doc_id").distinct().count()
    assert docs.select("text").distinct().count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_a_row_delivered_twice_stays_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (3, "b"), (None, "c"), (None, "c"), (4, None), (4, ""), (5, "d"), (5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text or "") for r in found) == [
        ("1", "a"), ("3", "b"), ("4", ""), ("5", "d"), ("5", "e"), ("None", "c")]
