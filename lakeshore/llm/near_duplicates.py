"""Near-duplicate documents by SuperMinHash signatures.

Documents are linked when the sets of their word shingles have a Jaccard
similarity of at least ``similarity``; linked documents, also through others,
form a group.

1. Every distinct shingle set gets a signature. An element ranks all signature
   positions in an order of its own and each position keeps the element that
   ranks it lowest, so positions are correlated and estimates vary less than
   with independent hashes. Ranks are drawn one at a time for the whole batch
   and a set stops as soon as no later rank can change its signature.
2. Sets that agree on a band of the signature share a bucket. With the default
   42 bands of 5 positions, two sets at a similarity of 0.8 miss each other
   with a chance of 6e-8.
3. In every bucket one set, the hub, is compared with all others on their full
   shingles. A bucket never becomes a list of all its pairs.
4. Sets that the hub does not reach may still be similar to one another. They
   are found exactly by prefix filtering: with the shingles that the hub lacks
   in front, two similar sets must share one of their first shingles. These
   pairs, which are few, are confirmed on their full shingles too.
5. Union-find over the confirmed links gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lakeshore.llm.components import connected_components
from lakeshore.llm.tokens import blocks, hash_words, mix, shingle_hashes
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

#: Positions of a signature; a prime, so that steps through the positions reach all of them.
POSITIONS = 211
#: Positions that must agree for two sets to share a bucket.
BAND_ROWS = 5
#: Shingles that one task compares at once. Sets around a hub are dealt into parts of this size.
PART_SHINGLES = 1 << 20


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of sets of 64-bit hashes; one row of POSITIONS values a set.

    Element ``e`` visits the positions ``a + b * rank`` modulo a prime. With
    ``a`` and ``b`` drawn from its hash, any two ranks of an element are
    distributed as in a random permutation. An empty set keeps the largest
    value everywhere.
    """
    sets = len(bounds) - 1
    table = np.full(sets * POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets) * POSITIONS, np.diff(bounds))
    place = ((hashes >> np.uint64(32)) % np.uint64(POSITIONS)).astype(np.int64)
    step = 1 + ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(POSITIONS - 1)).astype(np.int64)
    for rank in range(POSITIONS):
        drawn = (mix(hashes + np.uint64(rank)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(table, owner + place, drawn)
        done = table.reshape(sets, POSITIONS).max(axis=1) < np.uint64((rank + 1) << 56)
        open_ = ~done[owner // POSITIONS]
        hashes, owner, step, place = hashes[open_], owner[open_], step[open_], place[open_]
        if not len(hashes):
            break
        place = (place + step) % POSITIONS
    return table.reshape(sets, POSITIONS)


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set; equal sets have equal ids."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(11)), dtype=np.uint64)])
    counts = np.diff(bounds).astype(np.uint64)
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _describe(width: int):
    """Rows of (doc_id, text, text_hash) to (doc_id, text_hash, n_shingles, set_id, buckets)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                hashes, bounds = shingle_hashes(hash_words(data, offsets), width)
                table = signatures(hashes, bounds)
                bands = np.zeros((len(table), POSITIONS // BAND_ROWS), dtype=np.uint64)
                bands += np.arange(bands.shape[1], dtype=np.uint64)
                for row in range(BAND_ROWS):
                    bands = mix(bands + table[:, row : bands.shape[1] * BAND_ROWS : BAND_ROWS])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "text_hash": batch.column("text_hash").slice(first, last - first),
                    "n_shingles": pa.array(np.diff(bounds).astype(np.int64)),
                    "set_id": pa.array(_set_ids(hashes, bounds)),
                    "buckets": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                })

    return describe


def _shingle_sets(width: int):
    """Rows of (doc_id, text) to (set_id, n, shingles); the shingles are sorted 64-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text")):
                hashes, bounds = shingle_hashes(hash_words(data, offsets), width)
                yield pa.record_batch({
                    "set_id": pa.array(_set_ids(hashes, bounds)),
                    "n": pa.array(np.diff(bounds).astype(np.int64)),
                    "shingles": pa.Array.from_buffers(
                        pa.binary(), len(bounds) - 1,
                        [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(hashes)],
                    ),
                })

    return collect


def _needed(n: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of these sizes must share to be linked."""
    return -(-(percent * (n + other)) // (100 + percent))


def _compare_part(hub: np.ndarray, members: list, whole: bool, smallest: int, percent: int):
    """Compare one hub with some members.

    ``members`` holds (set id, shingles). Returns the linked set ids and, for
    those whose partners the hub may not show, arrays of first shingles with
    the fields of ``_FIRST``. ``shared`` counts a set's shingles that the hub
    has; the bits of ``lacks`` say in which of 256 groups of the hub's shingles
    it lacks one, so two sets together lack at least as many as bits are set.
    """
    ids = np.array([m[0] for m in members], dtype=np.int64)
    sizes = np.array([len(m[1]) for m in members], dtype=np.int64)
    hashes = np.concatenate([m[1] for m in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    at = np.searchsorted(hub, hashes)
    in_hub = hub[np.minimum(at, len(hub) - 1)] == hashes
    groups = np.bincount(owner[in_hub] * 256 + at[in_hub] % 256, minlength=len(members) * 256).reshape(-1, 256)
    shared = groups.sum(axis=1)
    linked = shared >= _needed(sizes, np.int64(len(hub)), percent)
    if whole and linked.all():
        return ids[linked], None
    lacks = np.packbits(groups < np.bincount(np.arange(len(hub)) % 256, minlength=256), axis=1).view(np.int64)
    order = np.lexsort((hashes, in_hub, owner))
    hashes, owner, in_hub = hashes[order], owner[order], in_hub[order]
    position = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    partner = np.maximum(smallest, -(-sizes * percent // 100))  # the smallest set that can be similar
    first = position < (sizes - _needed(sizes, partner, percent) + 1)[owner]
    hashes, owner, position, in_hub = hashes[first], owner[first], position[first], in_hub[first]
    if whole:  # no one else can have a shingle that is here once
        _, back, seen = np.unique(hashes, return_inverse=True, return_counts=True)
        again = seen[back] > 1
        hashes, owner, position, in_hub = hashes[again], owner[again], position[again], in_hub[again]
    return ids[linked], (hashes.view(np.int64), ids[owner], sizes[owner], position, ~linked[owner], in_hub,
                         shared[owner], *lacks[owner].T)


_FIRST = pa.struct([
    ("shingle", pa.int64()), ("set_id", pa.int64()), ("n", pa.int64()), ("position", pa.int64()),
    ("stray", pa.bool_()), ("in_hub", pa.bool_()), ("shared", pa.int64()), *((f"lacks{i}", pa.int64()) for i in range(4)),
])
_COMPARED = StructType([
    StructField("hub", LongType()), StructField("hub_size", LongType()), StructField("linked", ArrayType(LongType())),
    StructField("first", ArrayType(from_arrow_type(_FIRST))),
])
#: Whether two sets can be similar if this is the first shingle they share; ``_2`` marks the second set. What
#: they share is at most what comes after it in either, and of the hub's shingles only those that neither lacks.
_POSSIBLE = """set_id != set_id_2 AND (n > n_2 OR n = n_2 AND set_id > set_id_2) AND (stray OR stray_2)
    AND least(n - position, n_2 - position_2) * {whole} >= {percent} * (n + n_2)
    AND (if(in_hub, 0, least(n - shared - position, n_2 - shared_2 - position_2))
        + least(shared, shared_2, hub_size - bit_count(lacks0 | lacks0_2) - bit_count(lacks1 | lacks1_2)
            - bit_count(lacks2 | lacks2_2) - bit_count(lacks3 | lacks3_2))) * {whole} >= {percent} * (n + n_2)"""


def _compare(percent: int):
    """Rows sorted by (hub, part), the hub's own first, to links and first shingles."""

    def finish(key, hub, members, smallest, whole):
        linked, first = _compare_part(hub, members, whole, smallest, percent)
        rows = pa.array([], _FIRST)
        if first is not None:
            rows = pa.StructArray.from_arrays([pa.array(x) for x in first], fields=list(_FIRST))
        return pa.record_batch({
            "hub": pa.array([key[0]], pa.int64()),
            "hub_size": pa.array([len(hub)], pa.int64()),
            "linked": pa.array([linked], pa.list_(pa.int64())),
            "first": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
        })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hub, members, smallest, whole = None, None, [], 0, True
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("hub", "part", "member", "smallest", "parts")]
            for i, (at, part, member, least, parts) in enumerate(zip(*columns)):
                shingles = np.frombuffer(batch.column("shingles")[i].as_buffer(), dtype=np.uint64)
                if (at, part) != key:
                    if members:
                        yield finish(key, hub, members, smallest, whole)
                    key, hub, members, smallest, whole = (at, part), None, [], least, parts == 1
                if member is None:
                    hub = shingles.copy()
                else:
                    members.append((member, shingles.copy()))
        if members:
            yield finish(key, hub, members, smallest, whole)

    return compare


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare pairs (hub, member) on their full shingles, hub by hub."""
    sized = pairs.join(sets.select(F.col("set_id").alias("member"), "n"), "member")
    parts = sized.groupBy("hub").agg(
        F.ceil(F.sum(F.col("n") + 64) / PART_SHINGLES).alias("parts"), F.min("n").alias("smallest")
    )
    dealt = sized.join(parts, "hub").select(
        "hub", "member", "parts", "smallest", F.expr("pmod(xxhash64(member), parts)").alias("part")
    )
    members = dealt.join(sets.withColumnRenamed("set_id", "member").drop("n"), "member")
    hubs = parts.join(sets.withColumnRenamed("set_id", "hub").drop("n"), "hub").select(
        "hub", F.lit(None).cast("long").alias("member"), "parts", "smallest",
        F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "shingles",
    )
    both = hubs.unionByName(members).repartition("hub", "part").sortWithinPartitions("hub", "part", "member")
    return both.mapInArrow(_compare(percent), _COMPARED)


def near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets are similar.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id of its group), ``text_hash`` (Spark's
    ``xxhash64`` of the text) and ``kept`` (whether it has that smallest id).
    Words are compared with A-Z in lower case. A text with fewer than ``width``
    words is one shingle; null, empty and blank texts have none and are in no
    group. Rows that repeat an id are documents of their own with that id. Rows
    without an id belong to the group of a row with an id and the same
    shingles; others have a null ``component_id``. They never name a group or
    link two. Other columns of ``docs`` are not looked at. ``similarity``
    counts in whole hundredths.
    """
    spark, percent = docs.sparkSession, round(similarity * 100)
    folder = new_workspace(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe(width), "doc_id long, text_hash long, n_shingles long, set_id long, buckets array<long>"), "described")

    found = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = found.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    once = found.join(first, ["set_id", "doc_id"], "left_semi").select("set_id", F.explode("buckets").alias("bucket"))
    once = once.repartition("bucket")
    crowded = once.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("sets"), F.min("set_id").alias("low"), F.max("set_id").alias("high")
    ).filter("low < high").select("bucket", "sets")
    shared = stored(once.join(crowded, "bucket"), "shared")
    support = shared.groupBy("set_id").agg(F.sum("sets").alias("support"))
    backed = shared.join(support, "set_id")
    hubs = backed.groupBy("bucket").agg(F.max(F.struct("support", "set_id")).alias("hub"))
    pairs = stored(shared.join(hubs, "bucket").select(
        F.col("hub.set_id").alias("hub"), F.col("set_id").alias("member")
    ).filter("hub != member").distinct(), "pairs")

    wanted = support.select("set_id").join(first, "set_id").select("doc_id").distinct()
    sets = texts.join(wanted, "doc_id").mapInArrow(_shingle_sets(width), "set_id long, n long, shingles binary")
    sets = stored(sets.filter("n > 0").dropDuplicates(["set_id"]), "sets")

    compared = stored(_confirm(pairs, sets, percent), "compared")
    links = compared.select(F.col("hub").alias("a"), F.explode("linked").alias("b"))
    one = compared.select("hub", "hub_size", F.explode("first").alias("x")).select("hub", "hub_size", "x.*")
    two = one.select("hub", "shingle", *(F.col(f.name).alias(f"{f.name}_2") for f in _FIRST if f.name != "shingle"))
    rest = one.join(two, ["hub", "shingle"]).filter(_POSSIBLE.format(whole=100 + percent, percent=percent))
    rest = rest.select(F.col("set_id").alias("hub"), F.col("set_id_2").alias("member")).distinct()
    rest = _confirm(stored(rest, "rest"), sets, percent)
    links = links.union(rest.select("hub", F.explode("linked")))

    groups = connected_components(links, f"{folder}/groups")
    named = first.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "root").select("set_id", "component_id")
    alone = F.col("n_shingles") == 0
    return described.select("doc_id", "text_hash", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "text_hash",
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 80 % of their four-word shingles."""
    return near_duplicates(read_input(spark, sf_dir, "documents"), width=4, similarity=0.8)
