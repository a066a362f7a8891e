"""The cuckoo index and the choice of one document for each text."""

import hashlib
import random

import pyarrow as pa

from lakeshore.llm.exact_duplicates import CuckooIndex, _merge_copies, exact_duplicates, update_index


def test_index_behaves_like_a_dictionary():
    rng, index, model = random.Random(5), CuckooIndex(buckets=2), {}
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for _ in range(12000):  # far more than two buckets hold, so the index grows many times
        key = rng.choice(keys)
        assert index.get(key) == model.get(key)
        if key in model:
            assert index.remove(key)
            del model[key]
        else:
            assert not index.remove(key)
            index.add(key, len(model))
            model[key] = len(model)
    assert dict(index.items()) == model


def test_removed_entries_are_used_again():
    index = CuckooIndex()
    for i in range(5000):
        key = hashlib.sha256(str(i).encode()).digest()
        index.add(key, i)
        assert index.remove(key)
    assert len(index.digests) == 1


def test_tasks_merge_the_copies_that_they_read():
    digests = [hashlib.sha256(str(i % 7).encode()).digest() for i in range(700)]
    batches = [pa.record_batch({"text_sha256": digests[at : at + 50], "doc_id": range(at, at + 50)}) for at in range(0, 700, 50)]
    entries = [row for batch in _merge_copies(iter(batches)) for row in batch.to_pylist()]
    assert sorted((r["keep_id"], r["group_size"]) for r in entries) == [(i, 100) for i in range(693, 700)]


def test_equal_fingerprints_are_told_apart():
    index = CuckooIndex(buckets=4)
    keys = [bytes(30) + bytes([i, 0]) for i in range(6)]  # all share a fingerprint and a bucket
    for i, key in enumerate(keys):
        index.add(key, i)
    assert [index.get(k) for k in keys] == list(range(6)) and index.get(bytes(29) + b"\1\1\1") is None


def test_one_document_of_each_text_stays(spark):
    rows = [(3, "a"), (9, "a"), (9, "a"), (4, "a "), (5, None), (6, ""), (None, "a"), (None, "b")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keep_id string")
    found = sorted(((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_duplicates(docs).collect()))
    assert found == [("3", "9", 4, False), ("4", "4", 1, True), ("5", "6", 2, False), ("6", "6", 2, True),
                     ("9", "9", 4, True), ("9", "9", 4, True), ("None", "9", 4, False), ("None", "None", 1, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_index_takes_removals_then_additions(spark):
    one = spark.createDataFrame([(b"a" * 32, 1), (b"b" * 32, 2), (b"a" * 32, 3)], "text_sha256 binary, doc_id long")
    index = update_index(None, added=one)
    after = update_index(index, added=one.filter("doc_id = 2"), removed=one.filter("doc_id = 1").select("text_sha256"))
    assert [(bytes(r.text_sha256)[:1], r.keep_id, r.group_size) for r in after.collect()] == [(b"b", 2, 2)]
