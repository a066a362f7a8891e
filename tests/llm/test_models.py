"""The language model against a plain one, the toxicity network's gradients and accuracy, and the text measures."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import lakeshore.llm.toxicity as toxicity
from lakeshore.llm import language_model
from lakeshore.llm.fertility import fertility_rules
from lakeshore.llm.vocabulary import vocabulary_file

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(["the ", "a ", "Bee ", f"w{rng.randrange(40)}\n", "of\t"]) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_model(spark, order):
    texts = {i: t for i, t in enumerate(made_up_texts(80))} | {100: None, 101: "", 102: "never seen the"}
    docs = spark.createDataFrame([(k, v, 0.0) for k, v in texts.items()], "doc_id long, text string, score double")
    model = language_model.train(docs.filter("doc_id < 60"), order)
    found = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}

    tokens = {k: [*WORD.findall((v or "").lower()), None] for k, v in texts.items()}
    once = Counter(w for k in range(60) for w in tokens[k])

    def sequences(words):
        padded = [0] * (order - 1) + words
        return [tuple(padded[i : i + order]) for i in range(len(words))]

    counts = {order: Counter(s for k in range(60) for s in sequences(tokens[k]))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(s[1:] for s in counts[n + 1])
    off = {n: (0, *language_model.discounts([sum(v == m for v in c.values()) for m in (1, 2, 3, 4)])) for n, c in counts.items()}
    total, rest = Counter(), Counter()
    for n, some in counts.items():
        for s, c in some.items():
            total[s[:-1]] += c
            rest[s[:-1]] += off[n][min(c, 3)]

    def chance(s):
        shorter = chance(s[1:]) if len(s) > 1 else 1 / (len(once) + 1)
        c, before = counts[len(s)][s], s[:-1]
        return (c - off[len(s)][min(c, 3)] + rest[before] * shorter) / total[before] if total[before] else shorter

    for before in (0, "the", "unknown"):
        context = (0,) * (order - 2) + (before,)
        assert sum(chance((*context, w)) for w in once) + chance((*context, "unknown")) == pytest.approx(1)
    for k, words in tokens.items():
        assert found[k].score == pytest.approx(sum(math.log10(chance(s)) for s in sequences(words)))
        assert found[k].base_score == pytest.approx(
            sum(math.log10((once[w] + 1) / (sum(once.values()) + len(once) + 1)) for w in words))
        assert (found[k].n_tokens, found[k].n_known) == (len(words), sum(once[w] > 0 for w in words))


def test_common_pairs_in_a_senseless_order_score_lower(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d b e")] * 20, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b e")], "doc_id long, text string")
    good, bad = (r.score for r in language_model.score_texts(asked, language_model.train(docs)).orderBy("doc_id").collect())
    assert good > bad + 0.5


def test_a_model_of_nothing_scores(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = language_model.train(docs.limit(0))
    assert language_model.score_texts(docs, model).first().score == pytest.approx(0)


def test_gradients():
    texts = [b"some Words here", b"", b" ".join(b"w%d" % i for i in range(70))]
    f = toxicity.features(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network().items()}
    keep, slope = {"heard": np.ones((len(f.word), 1))}, np.linspace(-1, 1, len(f.text))
    toxicity._forward(net, f, keep)
    for name, (rows, values) in toxicity._backward(net, f, keep, slope).items():
        grad = np.zeros_like(net[name])
        grad[rows] = values
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value, sides = net[name][at], []
        for step in (0.01, -0.01):
            net[name][at] = value + step
            sides.append(toxicity._forward(net, f) @ slope)
        net[name][at] = value
        assert grad[at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=1e-3)


def test_held_out_texts_are_told_apart(spark):
    # Made up: texts are toxic if they hold a word that begins with "grumb".
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        words = [f"{rng.choice('abcdefg')}{rng.randrange(3000)}" for _ in range(rng.randrange(5, 90))]
        labels.append(i % 3 == 0)
        if labels[-1]:
            words[rng.randrange(len(words))] = f"grumb{rng.choice('xyz')}{rng.randrange(9)}"
        texts.append(" ".join(words))
    net = toxicity.train(texts[:600], np.array(labels[:600]), steps=200)
    rows = [(i, texts[i], "x") for i in range(600, 900)] + [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, net).collect()}
    assert np.mean([(scores[i] >= 0.7) == labels[i] for i in range(600, 900)]) > 0.95
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    clean = toxicity.clean_texts(docs, net)
    assert {r.doc_id for r in clean.collect()} == {i for i, s in scores.items() if s < 0.7} and clean.columns == docs.columns


def test_text_measures_equal_plain_counts(spark):
    texts = made_up_texts(60, 4) + [None, "", "x", "é$ é$ é$\né$ é$ é$\n\n", "same line\nsame line\n \n \nsame line ", "漢字 " * 80]
    docs = spark.createDataFrame([(i, t, None, "y") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    found = {r.doc_id: r for r in fertility_rules(docs, vocabulary_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
    assert found[len(texts) - 1].language == "Han"


def test_junk_in_a_third_of_a_language_is_dropped(spark):
    # Made up: each language has 60 texts of common words and 30 that are broken in one way.
    rng = random.Random(6)
    common = ("the house river people water small under great school every night where light after think again "
              "world story learn plant between country father mother answer letter animal paper often together").split()
    junk = {
        "codes": lambda: rng.randbytes(rng.randrange(6, 12)).hex(),
        "bytes": lambda: "".join(chr(rng.randrange(0xE000, 0xF000)) for _ in range(rng.randrange(1, 4))) + " people",
        "few": lambda: rng.choice(common[:6]),
    }
    rows = [(i, " ".join(rng.choice(common) if i % 3 else broken() for _ in range(rng.randrange(60, 90))), lang)
            for lang, broken in junk.items() for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = fertility_rules(docs, vocabulary_file("piece_bpe_32k.model")).filter("NOT base_failed").collect()
    for lang in junk:
        assert {r.kept for r in found if r.language == lang and r.doc_id % 3} == {True}, lang
        assert {r.kept for r in found if r.language == lang and not r.doc_id % 3} == {False}, lang
