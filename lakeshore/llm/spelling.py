"""Groups of spelling variants: words that differ by one letter, and the usual form of each.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words share their first or their last half, so each word is
dealt to the groups of both halves, and only words of one group are compared.

Inside a group the vocabulary is held as bit slices: for a position and a
letter, one bit for each word that has this letter there. Reading a word letter
by letter, three sets of bits follow all other words at once: those equal so
far, those with one letter replaced, and those with one letter more, whose
slices are taken a position later.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import new_workspace

#: A run of Latin letters. Only A to Z are put in lower case.
LETTERS = "A-Za-zÀ-ÿ"
#: Words whose bits are worked on together.
BLOCK_WORDS = 1024
#: Entries that a task gets; a word has up to four.
TASK_ENTRIES = 1 << 16


def latin_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """All runs of at least ``shortest`` letters in the column ``text``, as (doc_id, word); a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


def _letter_bits(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """For each letter of the alphabet, the bits of the words that have it; ``letters`` has one a word."""
    return np.packbits(letters == alphabet[:, None], axis=1, bitorder="little").view(np.uint64)


def one_letter_apart(asked: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that differ by exactly one letter, as row numbers of ``asked`` and ``words``.

    Both hold a word a row, as letters between 1 and 255 followed by zeros.
    Those asked for all fill their row but for the last place, so others can be
    as long or a letter longer.
    """
    length = asked.shape[1] - 1
    padded = np.zeros((-(-len(words) // 64) * 64, length + 1), dtype=np.uint8)
    padded[: len(words)] = words
    alphabet = np.unique(asked[:, :length])
    codes = np.searchsorted(alphabet, asked[:, :length])
    equal = np.full((len(asked), len(padded) // 64), ~np.uint64(0))
    replaced, longer = np.zeros_like(equal), equal
    here = _letter_bits(padded[:, 0], alphabet)
    for place in range(length):
        after = _letter_bits(padded[:, place + 1], alphabet)
        code = codes[:, place]
        same = here[code]
        replaced = replaced & same | equal & ~same
        equal = equal & same
        longer = longer & after[code] | equal
        here = after
    ends = np.packbits([padded[:, length - 1] == 0, padded[:, length] == 0], axis=1, bitorder="little").view(np.uint64)
    found = replaced & ~ends[0] & ends[1] | longer & ~ends[1]
    row, column = np.nonzero(found)
    hit, bit = np.nonzero(np.unpackbits(found[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hit], column[hit] * 64 + bit


def _compare_groups(table: pa.Table) -> pa.Table:
    """Count the near words of each entry and find the most frequent of them."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")])  # earlier rows win
    words = table.column("word").to_pylist()
    size, tail, key = (table.column(c).to_numpy() for c in ("size", "tail", "key"))
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    order = np.lexsort([key, tail, size])
    cuts = np.flatnonzero((np.diff(size[order]) != 0) | (np.diff(tail[order]) != 0)) + 1
    for rows in np.split(order, cuts):
        length, half = int(size[rows[0]]), int(size[rows[0]]) // 2
        letters = "".join(words[i].ljust(length + 1, "\0") for i in rows).encode("latin-1")
        letters = np.frombuffer(letters, np.uint8).reshape(len(rows), length + 1)
        groups, short = key[rows], letters[:, length] == 0
        for start in range(0, len(rows), BLOCK_WORDS):
            end = min(start + BLOCK_WORDS, len(rows))
            first, last = np.searchsorted(groups, groups[start]), np.searchsorted(groups, groups[end - 1], "right")
            asked = first + np.flatnonzero(short[first:last])
            for some in np.split(asked, range(BLOCK_WORDS, len(asked), BLOCK_WORDS)):
                if not len(some):
                    continue
                a, b = one_letter_apart(letters[some], letters[start:end])
                a, b = some[a], start + b
                new = groups[a] == groups[b]
                if tail[rows[0]]:  # those with the same first half are found there
                    new &= (letters[a, :half] != letters[b, :half]).any(axis=1)
                a, b = a[new], b[new]
                back = ~short[b]  # longer words don't ask for shorter ones
                to, near = rows[np.concatenate([a, b[back]])], rows[np.concatenate([b, a[back]])]
                count += np.bincount(to, minlength=len(words))
                np.minimum.at(best, to, near)
    near = pa.array(best, mask=best == len(words))
    return pa.table({
        "word": table.column("word"), "n": table.column("n"), "n_near": pa.array(count),
        "near_n": table.column("n").take(near), "near": table.column("word").take(near),
    })


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each word with its count ``n``, ``n_near`` and the near word that is most frequent, ``near`` with ``near_n``.

    ``vocabulary`` has distinct words of four Latin letters or more in
    ``word``, and ``n``. Of equally frequent words the first in the order of
    code points counts. A group of words of one length that share a half lies
    in one task; it can't outgrow the number of spellings of the other half.
    """
    length = F.length("word")

    def entry(size, tail: bool):
        half = F.floor(size / 2).cast("int")
        part = F.right("word", half) if tail else F.left("word", half)
        return F.struct(size.alias("size"), F.lit(tail).cast("byte").alias("tail"),
                        F.xxhash64(size, F.lit(tail), part).alias("key"))

    entries = vocabulary.select("word", "n", F.inline(F.array(
        *(entry(size, tail) for size in (length, length - 1) for tail in (False, True)))))
    tasks = 1 + 4 * vocabulary.count() // TASK_ENTRIES
    compared = entries.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInArrow(
        _compare_groups, "word string, n long, n_near long, near_n long, near string")
    found = compared.groupBy("word").agg(
        F.first("n").alias("n"), F.sum("n_near").alias("n_near"),
        F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near"))).alias("best"))
    return found.select("word", "n", "n_near", (-F.col("best.order")).alias("near_n"), "best.near")


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Follow (word, form) to the last form of each word; every round doubles the steps taken."""
    spark, turn = forms.sparkSession, 0
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        turn += 1


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of a corpus by their usual spelling.

    ``words`` has a row for each time a word of Latin letters occurs, in
    ``word``. Words of fewer than ``shortest`` letters (four at least), those that occur
    fewer than ``least`` times, and nulls are left out.

    Returns ``word``, ``n`` (its occurrences), ``n_near`` (words one letter
    apart), ``form`` (the most frequent of these, if it has at least ``ratio``
    times as many occurrences, otherwise null), ``form_n`` and ``root`` (where
    the forms lead in the end, or the word itself).
    """
    if shortest < 4 or ratio < 2:
        raise ValueError("words need four letters or more, and a usual form at least twice the occurrences")
    spark, folder = words.sparkSession, new_workspace(words.sparkSession, "spelling")
    counted = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted.filter(F.col("n") >= least).write.parquet(f"{folder}/vocabulary")
    usual = F.col("near_n") >= ratio * F.col("n")
    near_words(spark.read.parquet(f"{folder}/vocabulary")).select(
        "word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
    ).write.parquet(f"{folder}/near")
    found = spark.read.parquet(f"{folder}/near")
    roots = _last_forms(found.filter("form IS NOT NULL").select("word", "form"), f"{folder}/roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
