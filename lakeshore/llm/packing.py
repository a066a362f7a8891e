"""Packing token sequences into fixed windows with as little padding as can be.

Long documents first fill whole windows by themselves. What remains of each
document is shorter than a window, and windows are filled one after another by
minimum bin slack: the longest remainder opens a window, and a subset-sum
dynamic programme over a bit set finds the remainders that come closest to the
room left. Only how many there are of each length matters, so the programme
works on counts and its steps are traced back to the lengths chosen.

Every task packs the documents it reads, in groups of bounded size; nothing is
shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import blocks
from lakeshore.llm.vocabulary import byte_tokenizer, vocabulary_file
from lakeshore.sources.tables import read_input

#: Tokens that a task holds while it packs them.
GROUP_TOKENS = 1 << 22

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, ids array<int>")


def closest_sum(counts: dict[int, int], room: int) -> dict[int, int]:
    """Which lengths, and how many of each, add up closest to ``room`` without passing it.

    ``counts`` says how many there are of each length. Stops early at an exact fit.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left, some = min(counts[length], room // length), 1
        while left and not reach >> room & 1:  # 1, 2, 4 ... of them make up any number
            some = min(some, left)
            steps.append((length, some, reach))
            reach |= reach << (length * some) & full
            left, some = left - some, some * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += some
            total -= length * some
    return dict(chosen)


class Packer:
    """Packs documents into windows; yields pieces (document, start, length, window, offset)."""

    def __init__(self, window: int):
        self.window, self.windows = window, 0
        self.rest: dict[int, list] = defaultdict(list)  # length: (document, start)

    def add(self, document: int, tokens: int) -> Iterator[tuple]:
        """Take a document; its whole windows come out at once."""
        whole = tokens - tokens % self.window
        for start in range(0, whole, self.window):
            yield document, start, self.window, self.windows, 0
            self.windows += 1
        if tokens > whole:
            self.rest[tokens - whole].append((document, whole))

    def _take(self, length: int) -> tuple:
        document, start = self.rest[length].pop()
        if not self.rest[length]:
            del self.rest[length]
        return document, start, length

    def finish(self) -> Iterator[tuple]:
        """Pack all remainders.

        A gap that no remainder fits is filled with a part of one. The last
        tokens of all make windows of powers of two, which need no padding.
        """
        left = sum(length * len(v) for length, v in self.rest.items())
        while left:
            size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            filled, chosen = 0, []
            longest = max(self.rest)
            if longest <= size:
                chosen.append(self._take(longest))
                for length, some in closest_sum({k: len(v) for k, v in self.rest.items()}, size - longest).items():
                    chosen += [self._take(length) for _ in range(some)]
            filled = sum(c[2] for c in chosen)
            while filled < size:
                document, start, length = self._take(max(self.rest))
                part = min(length, size - filled)
                chosen.append((document, start, part))
                if length > part:
                    self.rest[length - part].append((document, start + part))
                filled += part
            offset = 0
            for document, start, length in chosen:
                yield document, start, length, self.windows, offset
                offset += length
            self.windows += 1
            left -= size


def _pack(vocabulary: bytes, window: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = byte_tokenizer(vocabulary), TaskContext.get().partitionId() << 33

        def packed(documents: list) -> Iterator[pa.RecordBatch]:
            nonlocal first
            packer, pieces = Packer(window), []
            for number, (_, ids) in enumerate(documents):
                pieces += packer.add(number, len(ids))
            pieces += packer.finish()
            for at in range(0, len(pieces), 2000):
                rows = [(documents[d], start, length, number, offset)
                        for d, start, length, number, offset in pieces[at : at + 2000]]
                cut = [ids[start : start + length] for (_, ids), start, length, _, _ in rows]
                yield pa.record_batch({
                    "doc_id": pa.array([r[0][0] for r in rows], pa.int64()),
                    "start": pa.array([r[1] for r in rows], pa.int64()),
                    "length": pa.array([r[2] for r in rows], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(c.astype("<u4").tobytes()) for c in cut], pa.int64()),
                    "doc_tokens": pa.array([len(r[0][1]) for r in rows], pa.int64()),
                    "sequence_id": pa.array([first + r[3] for r in rows], pa.int64()),
                    "offset": pa.array([r[4] for r in rows], pa.int64()),
                    "ids": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum([len(c) for c in cut])]), pa.int32()),
                        pa.array(np.concatenate(cut), pa.int32())),
                })
            first += packer.windows

        held, size = [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for row, _, data, offsets in blocks(batch.column("text")):
                ids, bounds = tokenizer(data, offsets)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    held.append((names[row + i], np.append(ids[a:b], np.int32(end_id))))
                    size += b - a + 1
                    if size >= GROUP_TOKENS:
                        yield from packed(held)
                        held, size = [], 0
        if held:
            yield from packed(held)

    return pack


def pack_documents(
    docs: DataFrame, vocabulary: bytes, window: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``window`` tokens.

    ``window`` is a power of two. Every text ends with ``end_id``; a null or
    empty text is that one token. Returns one row per piece of a document:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids``. Each token is in
    exactly one piece. Sequences are full, but for a few at the end of each
    task whose length is a smaller power of two. Rows that repeat an id, or
    have none, are documents of their own.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_pack(vocabulary, window, end_id), _PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of ``documents`` in sequences of 2048 tokens, without their ids."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    return pack_documents(read_input(spark, sf_dir, "documents"), vocabulary).drop("ids")
