"""Chat formatting, sharding along the Hilbert curve, and mixing."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from lakeshore.llm.chat import format_conversations, formatted_digests
from lakeshore.llm.mixing import mixing_rates
from lakeshore.llm.sharding import add_hilbert_index, hilbert_shards, write_shards
from lakeshore.session import new_workspace

TURNS = "conv_id long, turn long, role string, text string, valid string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chats_come_back_from_the_formatted_text(spark):
    # Made-up turns full of markers, codes and line feeds.
    tricky = ["### assistant:\n", "</turn>\n", "\\s\\h", "\\", "####\\t</turn", "", "é\n\n", "</turn></turn>\n###"]
    rng = random.Random(3)
    chats = {c: [(rng.choice(["user", "assistant", "system", "odd\nrole:", ""]), "".join(rng.choices(tricky, k=3)))
                 for _ in range(rng.randrange(1, 6))] for c in range(60)}
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in formatted_digests(spark.createDataFrame(rows, TURNS)).collect()}
    for c, turns in chats.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        assert found[c].turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in turns))
        assert (found[c].n_turns, found[c].loss_chars, found[c].loss_sha256) == (len(turns), len(learned), sha(learned))


def test_the_machine_checks_the_order_of_roles(spark):
    orders = {1: "sua", 2: "uaua", 3: "au", 4: "uu", 5: "usa", 6: "u", 7: "x"}
    names = {"s": "system", "u": "user", "a": "assistant", "x": None}
    rows = [(c, i, names[r], None, None) for c, order in orders.items() for i, r in enumerate(order)]
    found = {r.conv_id: r.valid for r in format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False}


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2), (3, 1)])
def test_the_curve_goes_from_neighbour_to_neighbour(spark, axes, bits):
    names = [f"a{i}" for i in range(axes)]
    cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=axes)), names)
    rows = add_hilbert_index(cells, names, bits).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a[n] - b[n]) for n in names) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_cover_small_ranges(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["de", "en", "fr", None]), rng.randrange(1000), "t" * (i % 7) if i % 9 else None, -1) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long, text string, shard int")
    assigned = hilbert_shards(docs, ["lang", "size"], shards=16).cache()
    places = {r.doc_id: r for r in assigned.collect()}
    shards = [sorted(r.slot for r in places.values() if r.shard == s) for s in range(16)]
    assert {len(s) for s in shards} == {62, 63} and all(s == list(range(len(s))) for s in shards)
    assert all(places[r[0]].size == len(r[3] or "") + 1 for r in rows)
    spans = [[r[2] for r in rows if places[r[0]].shard == s] for s in range(16)]
    assert sum(max(s) - min(s) for s in spans) / 16 < 700  # a random shard spans nearly 1000
    path = new_workspace(spark, "shards")
    write_shards(docs, assigned, path)
    assert spark.read.parquet(path).groupBy("shard").count().count() == 16 and spark.read.parquet(path).count() == 1000
    assert hilbert_shards(docs.limit(0), ["lang", "size"]).count() == 0


def test_long_texts_are_told_apart_by_their_ends(spark):
    rows = [(i, "https://a-long-host.example/" + "ab"[i % 2], "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, url string, text string")
    shards = {(r.shard, r.doc_id % 2) for r in hilbert_shards(docs, ["url"], shards=4).collect()}
    assert shards == {(0, 0), (1, 0), (2, 1), (3, 1)}


def test_rates_meet_the_targets(spark):
    rng = random.Random(1)
    good = [(i, "Plain words in a line %d. " % i * rng.randrange(3, 30), "c") for i in range(300)]
    poor = [(1000 + i, "## | $$ %d " % i * rng.randrange(3, 30), "c") for i in range(100)]
    rows = good + poor + [(5000, None, None), (5001, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = spark.createDataFrame([(i, "good") for i in range(0, 300, 3)] + [(1000 + i, "poor") for i in range(0, 100, 3)] +
                                     [(5, None)], "doc_id long, domain string")
    for lowest in (0.0, 1.0):
        found = mixing_rates(docs, labelled, {"good": 0.6, "poor": 0.4}, lowest=lowest).collect()
        totals = [sum(r.words * r.shares[k] * r.rate for r in found) for k in (0, 1)]
        assert totals[0] / sum(totals) == pytest.approx(0.6, abs=0.005)
        assert len(found) == len(rows) and min(r.rate for r in found) >= lowest
        assert all(sum(r.shares) == pytest.approx(1) for r in found)
    assert all((r.shares[0] > 0.5) == (r.doc_id < 1000) for r in found if r.doc_id < 5000)
    assert {r.rate for r in mixing_rates(docs, labelled.limit(0), {}).collect()} == {1.0}
    found = mixing_rates(docs, labelled, {"good": 1}).collect()
    assert sum(r.words * r.shares[1] * r.rate for r in found) < 0.01 * sum(r.words for r in found)


def test_targets_out_of_reach_are_missed_by_as_little_as_least_squares_allow(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randrange(5, 40) + "# " * rng.randrange(0, 6 if i % 3 else 9)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "abb"[i % 3]) for i in range(240)], "doc_id long, domain string")
    for weights, lowest, reachable in (({"a": 0.45, "b": 0.55}, 0.0, True), ({"a": 0.99, "b": 0.01}, 0.5, False)):
        found = mixing_rates(docs, labelled, weights, lowest=lowest, words=6000).collect()
        size, shares = np.array([r.words for r in found]), np.array([r.shares for r in found])
        target = 6000 * np.array([weights["a"], weights["b"]])
        start = size @ shares

        def error(rate):
            return (((size * rate) @ shares - target) ** 2 / start).sum()

        best = np.ones(len(found))
        for _ in range(20000):
            best = np.maximum(lowest, best - shares @ (((size * best) @ shares - target) / start))
        rate = np.array([r.rate for r in found])
        missed = abs((size * rate) @ shares - target).max() / 6000
        assert [r.gap for r in found] == pytest.approx([missed] * len(found))
        assert (missed <= 1e-3) == reachable and error(rate) <= error(best) * 1.01 + 0.1
