"""The whole way from documents to packed sequences."""

import corpus_pipeline
from lakeshore.session import new_workspace


def test_stages_drop_copies_and_pack_the_rest(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert 0 < packed.select("doc_id").distinct().count() < given
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").count() == 0


def test_a_text_that_shares_its_id_with_a_near_copy_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (2, long + " more"), (2, "a text of its own that nothing else resembles at all"), (None, long + " yet more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([rows[0][1], rows[2][1], rows[3][1]])


def test_empty_tables(spark, data_root):
    folder = new_workspace(spark, "empty")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
