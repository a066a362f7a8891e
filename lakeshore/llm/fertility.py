"""Quality rules on how a public tokenizer splits a text.

A tokenizer that knows a language needs few tokens for it. Text that is
broken, mis-encoded or machine-made needs many, falls back to single bytes, or
repeats the same tokens. Languages differ, so each is held to its own bands,
which are set from all of its documents. The bands rest on medians, so broken
text does not widen them much while it is clearly less than half of a language,
and no band reaches beyond the fixed ``LIMITS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import SPACE, blocks, hash_spans, hash_words, mix
from lakeshore.llm.vocabulary import piece_lookup, vocabulary_file
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

#: The lowest and highest value that a text may have, for each measure. One beyond them is mostly single bytes, a few
#: tokens over and over, or long runs of one character. A limit doesn't hold for languages whose median lies beyond it,
#: as the vocabulary doesn't cover them.
LIMITS = {"chars_per_token": (0.5, 12.0), "byte_share": (0.0, 0.5), "token_entropy": (0.3, 1.0)}

_SCHEMA = ("doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, chars_per_token double, byte_share double, token_entropy double")


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between bounds."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (row, hash) pairs occur more than once, and which equal an earlier one."""
    _, first, back, counts = np.unique(
        mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
        return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), dtype=bool)
    later[first] = False
    return counts[back] > 1, later


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same row."""
    cut = np.unique(np.concatenate([np.flatnonzero(data == 0x0A) + 1, offsets[:-1][np.diff(offsets) > 0]]))
    cut = cut[cut < len(data)]
    ends = np.append(cut[1:], len(data))
    words = np.concatenate([[0], np.cumsum(~SPACE[data])])
    rows = np.searchsorted(offsets, cut, side="right") - 1
    ends = ends - (data[ends - 1] == 0x0A)
    full = words[ends] > words[cut]
    _, later = _repeated(rows[full], hash_spans(data, cut[full], ends[full]))
    return np.bincount(rows[full][later], minlength=len(offsets) - 1)


def _measure(model: bytes):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, single = piece_lookup(model)
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column("text")):
                n = last - first
                words = hash_words(data, offsets, lower=False)
                counts, rows = np.diff(words.bounds), words.rows()
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                word_chars = _per_row(chars[words.ends] - chars[words.starts], words.bounds)

                windows = np.flatnonzero(rows[2:] == rows[:-2]) if len(rows) > 2 else np.empty(0, np.int64)
                h = words.hashes
                triple = mix(mix(h[windows]) + mix(h[windows + 1] + np.uint64(1)) * np.uint64(3) + h[windows + 2])
                again, _ = _repeated(rows[windows], triple)
                covered = np.zeros(len(h), dtype=bool)
                for i in range(3):
                    covered[windows[again] + i] = True

                ids, per_word = lookup(data, words.starts, words.ends)
                tokens = _per_row(per_word, words.bounds)
                edges = np.concatenate([[0], np.cumsum(tokens)])
                owner = np.repeat(np.arange(n), tokens)
                kinds, times = np.unique(owner * len(single) + ids, return_counts=True)
                kinds //= len(single)
                some = np.maximum(tokens, 1)
                entropy = np.log2(some) - np.bincount(kinds, weights=times * np.log2(times), minlength=n) / some
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, n),
                    "language": batch.column("language").slice(first, n),
                    "n_words": pa.array(counts.astype(np.int64)),
                    "word_chars": pa.array(word_chars),
                    "n_symbols": pa.array(_per_row(_SYMBOLS[data], offsets)),
                    "n_dup_lines": pa.array(_duplicate_lines(data, offsets) if len(data) else np.zeros(n, np.int64)),
                    "n_repeat_words": pa.array(_per_row(covered, words.bounds)),
                    "chars_per_token": pa.array(word_chars / some),
                    "byte_share": pa.array(_per_row(single[ids], edges) / some),
                    "token_entropy": pa.array(entropy / np.maximum(np.log2(some), 1)),
                })

    return measure


#: Writing systems, by the names of their letters in Unicode.
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Han", "Hiragana", "Katakana", "Hangul", "Arabic", "Hebrew", "Devanagari", "Thai")


def language_or_script(language: Column, text: Column) -> Column:
    """The language where it is known, else the script that most letters belong to, or "other"."""
    counts = F.array(*(
        F.struct(F.regexp_count(text, F.lit(rf"\p{{Is{script}}}")).alias("letters"), F.lit(script).alias("script"))
        for script in SCRIPTS))
    most = F.array_max(counts)
    return F.coalesce(language, F.when(most["letters"] > 0, most["script"]), F.lit("other"))


def fertility_rules(
    docs: DataFrame, model: bytes, spread: float = 9.0, id_column: str = "doc_id", text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Measure every text with a tokenizer and judge it by the bands of its language.

    Returns ``doc_id``, ``language`` (or script), counts of words, their
    characters, symbols, repeated lines and words in repeated windows of
    three, then ``chars_per_token``, ``byte_share`` (tokens that are single
    bytes), ``token_entropy`` (1 when all tokens differ), and the verdicts
    ``base_failed`` and ``kept``. A band reaches ``spread`` median absolute
    deviations to either side of the language's median, but not beyond
    ``LIMITS``. ``base_failed`` marks texts under 50 words or with over half
    their words in repeated windows. Null and empty texts have zeros and fail.
    """
    spark = docs.sparkSession
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), language_or_script(F.col(language_column), text).alias("language"),
        text.alias("text"))
    path = new_workspace(spark, "fertility")
    rows.mapInArrow(_measure(model), _SCHEMA).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")).write.parquet(path)
    measured = spark.read.parquet(path)

    # Evenly spaced percentiles stand for all values, so one pass gives the median and the deviations from it.
    percentiles = measured.filter("NOT base_failed").groupBy("language").agg(*(
        F.percentile_approx(m, [i / 100 for i in range(1, 100)]).alias(m) for m in LIMITS))

    def band(measure: str, lowest: float, highest: float) -> tuple[Column, Column]:
        middle = F.col(measure)[49]
        reach = spread * F.array_sort(F.transform(measure, lambda x: F.abs(x - middle)))[49] + 0.02
        return (F.greatest(middle - reach, F.when(middle >= lowest, lowest)).alias(f"{measure}_low"),
                F.least(middle + reach, F.when(middle <= highest, highest)).alias(f"{measure}_high"))

    bands = percentiles.select("language", *(column for m, limits in LIMITS.items() for column in band(m, *limits)))
    bands.write.parquet(f"{path}-bands")
    bands = spark.read.parquet(f"{path}-bands")  # its size is known now; so small a table is sent to all tasks
    # Token entropy can only be too low, the share of single bytes only too high.
    inside = F.expr("""chars_per_token BETWEEN chars_per_token_low AND chars_per_token_high
        AND byte_share <= byte_share_high AND token_entropy >= token_entropy_low""")
    judged = measured.join(bands, "language", "left")
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return judged.withColumn("kept", kept).select(*measured.columns, "kept")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on ``documents`` from a 32,000-piece vocabulary with byte fallback."""
    return fertility_rules(read_input(spark, sf_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))
