"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from lakeshore.llm.components import connected_components
from lakeshore.llm.near_duplicates import near_duplicates, signatures
from lakeshore.session import new_workspace

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, set_id string"


def shingles(text, width):
    words = WORD.findall((text or "").lower())
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def expected(rows, width, percent):
    """Smallest id of each row's group, over all pairs."""
    sets = [shingles(r[1], width) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {rows[i][0]: least[group[i]] for i in range(len(rows))}


def family(rng, start, copies, words=120):
    """A made-up text, copies with more and more words changed, and copies of those."""
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    out = [base]
    for i in range(copies):
        text = list(rng.choice(out) if i % 3 == 0 else base)
        for _ in range(rng.randrange(8)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        out.append(text[: words - rng.randrange(12)] if i % 4 == 0 else text)
    return [(start + i, " ".join(t)) for i, t in enumerate(out)]


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_all_pairs(spark, width):
    rng = random.Random(width)
    rows = family(rng, 1000, 150) + family(rng, 500, 40) + family(rng, 0, 3)
    rows += [(2000, ""), (2001, None), (2002, " \n"), (2003, "One two"), (2004, "one  two"), (2005, "ab " * 300)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)  # a column named like an inner one
    found = near_duplicates(docs, width=width, similarity=0.8).collect()
    assert {r.doc_id: r.component_id for r in found} == expected(rows, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, width)) for i, t in rows}


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f", ""), (1, "a b c d e f", ""), (None, "a b c d e f", ""), (None, "g h i j k l", ""), (7, None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [
        ("1", "1", True), ("1", "1", True), ("7", "7", True), ("None", "1", False), ("None", "None", True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for shared in (10, 200, 900):
        for _ in range(30):
            x = rng.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
            a, b = np.sort(x[:1000]), np.sort(x[1000 - shared :])
            two = signatures(np.concatenate([a, b]), np.array([0, 1000, 2000]))
            errors.append((two[0] == two[1]).mean() - shared / (2000 - shared))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), new_workspace(spark, "chain"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
