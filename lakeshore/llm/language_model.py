"""Interpolated modified Kneser-Ney model of a corpus, of any order, and its score of texts.

The corpus is counted once for each length of word sequence, the longest
first. Each task counts the sequences of the documents it reads; Spark deals
these counts over shards by hash, and one task merges each shard and stores it
as sorted arrays in the shared folder. Shards have a bounded size, so there are
more of them for a larger corpus, and a frequent word's sequences are spread
over all of them.

A shorter sequence needs to know how many different words come before and after
it. Tasks look up how often the corpus has each longer sequence and add the
inverse for each time they read it, so that each counts as one in the end, and
the many long sequences are never sent a second time.

Workers map the arrays into memory and search them, one shard at a time, so
their memory doesn't grow with the corpus. The driver only sees a few numbers
for each length. The shared folder must be mounted as a file system on all
machines.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import blocks, hash_words, mix
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

#: The tokens before and after every text; no word has these hashes but by chance.
START, END = np.uint64(0x57A7_10F7_0E0D_3B1D), np.uint64(0xE0D0_0F7E_0F7E_57A1)
#: Text bytes whose sequences make up a shard.
SHARD_BYTES = 1 << 23
#: Numbers about distinct sequences that a task holds before it hands them on.
HELD = 1 << 22

#: For each sequence: times the corpus has it, the distinct words before it, the sum of the counts of the
#: sequences that are longer by a word after it, and how many of these counts are one, two and more.
_FACTS = 6
#: The facts of a sequence that occurs once. They are not stored.
_ONCE = np.array([1, 1, 1, 1, 0, 0])
#: Stored keys lie in this many equal ranges of their shard; 32 bits tell them apart within one, so that a
#: sequence is taken for another with a chance of about 2**-26.
_RANGES = 1 << 15
#: Lets Spark delete a query's shuffle files once it has ended.
_CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

def mounted(folder: str) -> str:
    """The local path of a folder that all machines have mounted."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{folder}: the model's arrays are mapped into memory, so spark.checkpoint.dir must be mounted")
    return url.path


class Tokens:
    """Word hashes of some rows, with tokens before and after each row, and their sequences.

    ``at`` are the places of words and ends; ``bounds`` cuts ``at`` into rows.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, order: int):
        words = hash_words(data, offsets)
        self.bounds = words.bounds + np.arange(len(offsets))
        hashes = np.insert(words.hashes, words.bounds[1:], END)
        self.at = np.arange(len(hashes)) + (order - 1) * np.repeat(np.arange(1, len(offsets)), np.diff(self.bounds))
        padded = np.full(len(hashes) + (order - 1) * (len(offsets) - 1), START)
        padded[self.at] = hashes
        self.sequences = [padded]

    def ending(self, length: int) -> np.ndarray:
        """A hash of the ``length`` tokens up to each place."""
        while len(self.sequences) < length:
            back, longer = len(self.sequences), self.sequences[-1] * np.uint64(0x9E3779B97F4A7C15)
            longer[back:] += self.sequences[0][:-back]
            self.sequences.append(mix(longer))
        return self.sequences[length - 1]


def _tokens(texts: pa.Array, order: int) -> Iterator[tuple[int, int, Tokens]]:
    for first, last, data, offsets in blocks(texts):
        yield first, last, Tokens(data, offsets, order)


def _merge(keys: list, facts: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, with the sums of their facts; ``facts`` has a list of columns for each of ``keys``."""
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], [np.add.reduceat(np.concatenate(c)[order], first) if len(first) else np.empty(0) for c in zip(*facts)]


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on, which compresses well for sorted or small numbers."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: pa.Scalar, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view(kind)[:, 0]


def _deal(keys: np.ndarray, facts: list[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Sorted keys cut into shards, each an equal range of all hashes.

    Keys of which other tasks have a part come apart from the rest, whose
    small whole numbers then take up little space.
    """
    shared = np.logical_or.reduce([f != np.rint(f) for f in facts])
    for some in (~shared, shared):
        dealt = keys[some]
        found, starts = np.unique(shard_of(dealt, shards), return_index=True)
        cuts = list(zip(starts, np.append(starts[1:], len(dealt))))
        columns = [f[some] for f in facts]
        yield pa.record_batch({
            "shard": pa.array(found.astype(np.int64)),
            "keys": pa.array([_planes(dealt[a:b]) for a, b in cuts], pa.binary()),
            "facts": pa.array([_planes(np.concatenate([c[a:b] for c in columns])) for a, b in cuts], pa.binary()),
        })


def _scaled(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys times ``shards``: all bits from the 32nd on, and the 32 below."""
    low = (keys & np.uint64(0xFFFFFFFF)) * np.uint64(shards)
    return (keys >> np.uint64(32)) * np.uint64(shards) + (low >> np.uint64(32)), low & np.uint64(0xFFFFFFFF)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit hash; shards follow the order of hashes."""
    return _scaled(keys, shards)[0] >> np.uint64(32)


def _split(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each key within its shard, and the 32 bits that follow; both keep the order of keys."""
    high, low = _scaled(keys, shards)
    within = high & np.uint64(0xFFFFFFFF)
    bits = (within << np.uint64(15) | low >> np.uint64(17)) & np.uint64(0xFFFFFFFF)
    return (within >> np.uint64(17)).astype(np.int64), bits.astype(np.uint32)


class Keys:
    """Sorted keys of one shard: where each range starts, and 32 bits of each key."""

    def __init__(self, starts: np.ndarray, bits: np.ndarray):
        self.starts, self.bits = starts, bits

    def find(self, ranges: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and their places."""
        low, end = self.starts[ranges].astype(np.int64), self.starts[ranges + 1].astype(np.int64)
        high = end.copy()
        if not len(self.bits):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        for _ in range(int((end - low).max(initial=0)).bit_length()):
            middle = low + high >> 1
            less = (self.bits[np.minimum(middle, len(self.bits) - 1)] < bits) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        found = np.flatnonzero((low < end) & (self.bits[np.minimum(low, len(self.bits) - 1)] == bits))
        return found, low[found]


class Sequences:
    """The stored sequences of one length. Every shard has a file, so one that can't be found is an error."""

    def __init__(self, folder: str, length: int, shards: int, longest: bool):
        self.known, self.shards, self.files = 2 if longest else _FACTS, shards, f"{folder}/{length}-"

    def _mapped(self, shard: int) -> tuple[Keys, Keys, np.ndarray]:
        """Keys that occur once, all others, and the facts of these. They stay mapped while they are in use."""
        stored = np.asarray(np.memmap(f"{self.files}{shard}", np.uint32, "r"))
        once, more, wide = stored[:3].tolist()
        cuts = np.cumsum([3, _RANGES + 1, _RANGES + 1, once, more])
        starts, more_starts, bits, more_bits = (stored[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        facts = stored[cuts[-1] :]
        if wide:  # low and high halves
            facts = facts.reshape(2, -1)
            facts = facts[0].astype(np.int64) | facts[1].astype(np.int64) << 32
        return Keys(starts, bits), Keys(more_starts, more_bits), facts.reshape(more, -1) if more else facts

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The facts of sorted keys, a row for each; the longest sequences have the first two only."""
        out = np.zeros((len(keys), self.known), dtype=np.int64)
        cuts = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        ranges, bits = _split(keys, self.shards)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            once, more, facts = self._mapped(shard)
            some = slice(cuts[shard], cuts[shard + 1])
            found, _ = once.find(ranges[some], bits[some])
            out[found + cuts[shard]] = _ONCE[: self.known]
            found, at = more.find(ranges[some], bits[some])
            if len(found):
                out[found + cuts[shard]] = facts[at]
        return out


def _count(folder: str, length: int, order: int, shards: int):
    """Count the sequences of one length; all longer ones are stored."""

    def facts_of(tokens: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
        if length == order:
            keys, times = np.unique(tokens.ending(length)[tokens.at], return_counts=True)
            return keys, [times.astype(np.float64)]
        longer, first, times = np.unique(tokens.ending(length + 1)[tokens.at], return_index=True, return_counts=True)
        all_times, counts = Sequences(folder, length + 1, shards, length + 1 == order)(longer)[:, :2].T
        part, none = times / np.maximum(all_times, 1), np.zeros(len(longer))
        at = tokens.at[first]
        after = [counts * part, *(np.where(np.minimum(counts, 3) == n, part, 0) for n in (1, 2, 3))]
        keys = tokens.ending(length)
        return _merge([keys[at], keys[at - 1]], [[times.astype(np.float64), part, *[none] * 4], [none, none, *after]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, facts, held = [], [], 0
        for batch in batches:
            for _, _, tokens in _tokens(batch.column("text"), order):
                some, about = facts_of(tokens)
                keys.append(some)
                facts.append(about)
                held += len(some) * len(about)
                if held > HELD:
                    some, about = _merge(keys, facts)
                    keys, facts, held = [some], [about], len(some) * len(about)
                    if held > HELD // 2:
                        yield from _deal(some, about, shards)
                        keys, facts, held = [], [], 0
        if held:
            yield from _deal(*_merge(keys, facts), shards)

    return count


def _store(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays so that readers see all of them or nothing, however often a task runs."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        for array in arrays:
            array.astype(np.uint32).tofile(file)
    os.replace(part, f"{folder}/{name}")


def _store_sequences(folder: str, length: int, order: int, shards: int):
    """Store a shard of sequences; returns how many have a count of 1 to 4, and sums."""

    def store(table: pa.Table) -> pa.Table:
        keys = [_from_planes(k, np.uint64) for k in table.column("keys")]
        facts = [_from_planes(f, np.float64).reshape(1 if length == order else _FACTS, -1) for f in table.column("facts")]
        keys, facts = _merge(keys, facts)
        facts = [np.rint(f).astype(np.int64) for f in facts]
        times, counts = facts[0], facts[min(1, len(facts) - 1)]
        once = np.logical_and.reduce([f <= 1 for f in facts])
        ranges, bits = _split(keys, shards)
        starts = [np.searchsorted(ranges[some], np.arange(_RANGES + 1)) for some in (once, ~once)]
        about = np.stack([f[~once] for f in facts], axis=1)
        wide = about.max(initial=0) >= 1 << 32
        _store(folder, f"{length}-{table.column('shard')[0].as_py()}", [
            np.array([once.sum(), (~once).sum(), wide]), *starts, bits[once], bits[~once],
            about & 0xFFFFFFFF, *([about >> 32] if wide else [])])
        few = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        return pa.table({
            **{f"n{i}": [n] for i, n in enumerate(few, 1)},
            "size": [int((times > 0).sum())], "tokens": [int(times.sum())], "kinds": [int(counts.sum())]})

    return store


def discounts(few: list[int]) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from how many counts are 1, 2, 3 and 4.

    Corpora too small for the estimate get fixed values.
    """
    n1, n2, n3, n4 = few
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(float(min(max(d, 0.05), k - 0.05)) for k, d in enumerate(raw, 1))


@dataclass(frozen=True)
class KneserNey:
    """A counted model: where its arrays are, and the numbers that describe them.

    ``discounts`` has those of single words first. ``size`` is the number of
    distinct tokens, ``kinds`` that of distinct pairs, and ``word_few`` how
    many tokens come after one, two and more different ones.
    """

    folder: str
    order: int
    shards: int
    tokens: int
    size: int
    kinds: int
    word_few: tuple[int, int, int]
    discounts: tuple[tuple[float, float, float], ...]


def train(texts: DataFrame, order: int = 3) -> KneserNey:
    """Count the column ``text`` of a corpus in sequences of up to ``order`` words, two at least.

    A null text is empty. Each text ends with a token, and ``order - 1`` tokens
    come before it. The corpus is read ``order`` times and must stay the same.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = texts.sparkSession
    folder = mounted(new_workspace(spark, "language-model"))
    texts = texts.select("text")
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES

    off, before = [], spark.conf.get(_CLEAN, None)
    spark.conf.set(_CLEAN, "true")
    try:
        for length in range(order, 0, -1):
            counted = texts.mapInArrow(_count(folder, length, order, shards), "shard long, keys binary, facts binary").union(
                spark.range(shards).select("id", F.lit(b""), F.lit(b"")))  # so that every shard is stored
            numbers = ("n1", "n2", "n3", "n4", "size", "tokens", "kinds")
            stored = counted.groupBy("shard").applyInArrow(
                _store_sequences(folder, length, order, shards), ", ".join(f"{n} long" for n in numbers))
            *few, size, tokens, kinds = (x or 0 for x in stored.agg(*(F.sum(n) for n in numbers)).first())
            off.insert(0, discounts(few))
    finally:
        spark.conf.unset(_CLEAN) if before is None else spark.conf.set(_CLEAN, before)
    return KneserNey(folder, order, shards, tokens, size, kinds, (few[0], few[1], size - few[0] - few[1]), tuple(off))


class Scorer:
    """Looks up a model's arrays to score tokens."""

    def __init__(self, model: KneserNey):
        self.model = model
        self.off = [np.array([0.0, *d]) for d in model.discounts]

    def _facts(self, tokens: Tokens, length: int) -> np.ndarray:
        model = self.model
        keys, back = np.unique(tokens.ending(length), return_inverse=True)
        return Sequences(model.folder, length, model.shards, length == model.order)(keys)[back]

    def __call__(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after those before it, and how often the corpus has the token."""
        model, at = self.model, tokens.at
        before = self._facts(tokens, 1)
        known, follows = before[at, 0], before[at, 1]
        kinds = max(model.kinds, 1)
        spare = float(np.dot(self.off[0][1:], model.word_few)) / kinds if model.kinds else 1.0
        chance = np.maximum(follows - self.off[0][np.minimum(follows, 3)], 0) / kinds + spare / (model.size + 1)
        for length in range(2, model.order + 1):
            off, facts = self.off[length - 1], self._facts(tokens, length)
            count, context = facts[at, 1], before[at - 1]
            total = np.maximum(context[:, 2], 1)
            rest = np.where(context[:, 2] > 0, context[:, 3:] @ off[1:] / total, 1.0)
            chance = np.maximum(count - off[np.minimum(count, 3)], 0) / total + rest * chance
            before = facts
        return chance, known


@lru_cache(maxsize=2)
def _scorer(model: KneserNey) -> Scorer:
    return Scorer(model)


def _score(model: KneserNey):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for first, last, tokens in _tokens(batch.column("text"), model.order):
                (chance, known), bounds = scorer(tokens), tokens.bounds
                plain = np.log10((known + 1) / (model.tokens + model.size + 1))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "n_tokens": pa.array(np.diff(bounds).astype(np.int64)),
                    "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64), bounds[:-1])),
                    "base_score": pa.array(np.add.reduceat(plain, bounds[:-1])),
                    "score": pa.array(np.add.reduceat(np.log10(chance), bounds[:-1])),
                })

    return score


def score_texts(docs: DataFrame, model: KneserNey, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of whole texts, words in lower case.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` of them
    that the corpus has, ``base_score`` (add-one unigram) and ``score`` (the
    model), and ``perplexity``. Null and empty texts are only an end. Other
    columns are not looked at; repeated rows are scored each.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(_score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def fold(id_: Column, folds: int) -> Column:
    """A fixed part of the rows, from the checksum of the id as text."""
    return F.crc32(id_.cast("string").cast("binary")) % folds


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of ``documents`` by a model of six sevenths of them."""
    docs = read_input(spark, sf_dir, "documents")
    model = train(docs.filter(fold(F.col("doc_id"), 7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
