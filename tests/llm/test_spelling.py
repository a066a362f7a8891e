"""Spelling variants against a plain version that looks up every way to drop or blank one letter."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakeshore.llm.spelling import latin_words, spelling_variants


def plain_variants(words, shortest=7, least=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= least}
    patterns = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            patterns["replaced", word[:i] + "*" + word[i + 1 :]].add(word)
            patterns["dropped", word[:i] + word[i + 1 :]].add(word)
        patterns["dropped", word].add(word)
    near = defaultdict(set)
    for (kind, _), group in patterns.items():
        for a in group:
            near[a] |= {b for b in group if a != b and (kind == "replaced" or len(a) != len(b))}
    form = {}
    for word, n in counts.items():
        best = min(((-counts[other], other) for other in near[word]), default=(0, None))
        form[word] = best[1] if -best[0] >= ratio * n else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found_variants(words):
    rows = spelling_variants(words).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_variants_equal_a_plain_search(spark):
    draw = random.Random(3)
    words = []
    for _ in range(400):  # made up: few letters, so that many words are near, and chains of ever rarer ones
        word = "".join(draw.choice("abé") for _ in range(draw.randint(6, 9)))
        words += [word] * draw.choice((1, 2, 3, 25, 300))
    words += ["x" * 500 + "y"] * 2 + ["x" * 500] * 20
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 2)], "word string, n_near int")
    want = plain_variants(words)
    assert found_variants(rows) == want
    assert sum(form is not None for form, *_ in want.values()) > 20


def test_variants_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    words = latin_words(docs).select("word").cache()
    assert found_variants(words) == plain_variants([r[0] for r in words.collect()])
    words.unpersist()


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÜBERGANG abcdefg1hijklmno short"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in latin_words(docs).collect()] == [
        (1, "straßen"), (1, "Übergang"), (1, "abcdefg"), (1, "hijklmno")]


def test_no_words(spark):
    assert spelling_variants(spark.range(0).select(F.lit("").alias("word"))).collect() == []
