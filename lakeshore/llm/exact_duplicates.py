"""Exact duplicate texts, found through a cuckoo-filter index of text digests.

The index holds one live entry per distinct text. Each task first merges the
copies that it reads in an index of bounded size. What is left is dealt over
tasks by digest, where the entries of one text meet in the same way. An index
is a cuckoo filter of short fingerprints whose slots point at stored entries. A fingerprint that is found is checked against the
whole digest of its entry, so a chance match never merges two texts. Entries
can be taken out again, and a filter that overflows is built anew, twice as
large, from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

_SLOTS = 4
_MOVES = 200
#: Entries of an index before a reading task hands them on, and those that a task keeps, on average.
_HELD, _KEPT = 1 << 16, 1 << 19
_INDEX = "text_sha256 binary, keep_id long, group_size long"


class CuckooIndex:
    """Entries found by digest, with insertion and deletion."""

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes | None] = []
        self.values: list = []
        self.free: list[int] = []
        self._build(buckets)

    def _build(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * _SLOTS * buckets))
        self.entries = array("q", bytes(8 * _SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The fingerprint (never 0) and the two buckets that may hold it."""
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[8:16], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int:
        """Slot of the entry with this digest, or -1."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if self.prints[slot] == mark and self.digests[self.entries[slot]] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        """The value stored for a digest, or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self.values[self.entries[slot]]

    def add(self, digest: bytes, value) -> None:
        """Store a digest that is not in the index."""
        if self.free:
            entry = self.free.pop()
            self.digests[entry], self.values[entry] = digest, value
        else:
            entry = len(self.digests)
            self.digests.append(digest)
            self.values.append(value)
        if not self._place(digest, entry):
            self._grow()

    def remove(self, digest: bytes) -> bool:
        """Take a digest out; tells whether it was there."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.free.append(self.entries[slot])
        self.digests[self.entries[slot]] = self.values[self.entries[slot]] = None
        self.prints[slot] = 0
        return True

    def _place(self, digest: bytes, entry: int) -> bool:
        mark, first, second = self._places(digest)
        bucket = first
        for move in range(_MOVES):
            for at in (bucket, second) if not move else (bucket,):
                for slot in range(at * _SLOTS, at * _SLOTS + _SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.entries[slot] = mark, entry
                        return True
            slot = bucket * _SLOTS + (entry + move) % _SLOTS  # the one there moves to its other bucket
            mark, self.prints[slot] = self.prints[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        buckets = 2 * (self.mask + 1)
        while True:
            self._build(buckets)
            if all(self._place(d, i) for i, d in enumerate(self.digests) if d is not None):
                return
            buckets *= 2

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Live digests and their values."""
        return ((d, v) for d, v in zip(self.digests, self.values) if d is not None)


def _merge(index: CuckooIndex, digest: bytes, keep_id: int | None, copies: int) -> None:
    found = index.get(digest)
    if found is None:
        index.add(digest, [keep_id, copies])
    else:
        found[1] += copies
        if found[0] is None or keep_id is not None and keep_id > found[0]:
            found[0] = keep_id


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge additions and removals in the order they come in; yields the live entries."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if copies:
                _merge(index, digest, keep_id, copies)
            else:
                index.remove(digest)
    yield from _entries(index)


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies of a text among the rows of a task; yields entries, of which texts may have several."""
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None:
                _merge(index, digest, doc_id, 1)
            if len(index.digests) >= _HELD:
                yield from _entries(index)
                index = CuckooIndex()
    yield from _entries(index)


def _entries(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    live = list(index.items())
    for at in range(0, len(live), 10_000):
        some = live[at : at + 10_000]
        yield pa.record_batch({
            "text_sha256": pa.array([d for d, _ in some], pa.binary()),
            "keep_id": pa.array([v[0] for _, v in some], pa.int64()),
            "group_size": pa.array([v[1] for _, v in some], pa.int64()),
        })


def update_index(index: DataFrame | None, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """An index of live texts after removals and additions.

    ``added`` has (text_sha256, doc_id), a row per document; ``removed`` has
    text_sha256. Removals come first and take out the whole entry. Returns
    (text_sha256, keep_id, group_size): the largest id of each text, null if
    no copy has an id, and the number of its documents. Rows without a digest
    are ignored.
    """
    changes, rows = [], sum(df.count() for df in (index, added) if df is not None)
    if index is not None:
        changes.append(index.selectExpr("text_sha256", "keep_id", "group_size", "0 AS turn"))
    if removed is not None:
        changes.append(removed.selectExpr("text_sha256", "NULL", "0L", "1"))
    if added is not None:
        merged = added.select("text_sha256", F.col("doc_id").cast("long")).mapInArrow(_merge_copies, _INDEX)
        changes.append(merged.withColumn("turn", F.lit(2)))
    every = changes[0]
    for more in changes[1:]:
        every = every.union(more)
    every = every.filter("text_sha256 IS NOT NULL").repartition(1 + rows // _KEPT, "text_sha256").sortWithinPartitions("turn")
    return every.select("text_sha256", "keep_id", "group_size").mapInArrow(_apply, _INDEX)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row, which document stays of those with the same text.

    Returns ``doc_id``, ``keep_id`` (the largest id with that text),
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the UTF-8
    text). Texts are compared as they are; null counts as empty, and all empty
    texts are equal. Rows that repeat both id and text are all kept or all
    dropped. Rows without an id are kept only where no copy has one. Other
    columns are not looked at.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "exact-duplicates")
    docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)).alias("text_sha256"),
    ).write.parquet(path)
    digests = spark.read.parquet(path)
    return digests.join(update_index(None, added=digests), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the ``documents`` with equal texts stays."""
    return exact_duplicates(read_input(spark, sf_dir, "documents"))
