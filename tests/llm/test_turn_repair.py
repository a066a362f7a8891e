"""Repair of conversations against a search through all edits, cheapest first."""

import heapq
import random
import re

from lakeshore.llm.turn_repair import apply_edits, block_tables, cheapest_edits, kind_of, repair_conversations


def searched_edits(turns):
    """Cheapest and first of all edits; a turn is (initial, must go, truncated)."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, done, roles = heapq.heappop(queue)
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles) or (done, roles[-1:]) in seen:
            continue
        seen.add((done, roles[-1:]))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", done, roles + role))
        if done < len(turns):
            initial, gone, truncated = turns[done]
            heapq.heappush(queue, (cost + 4, audit + "D", done + 1, roles))
            if not gone:
                heapq.heappush(queue, (cost + 3 * truncated, audit + "K", done + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + 3 * truncated, audit + "R", done + 1, roles + role))


def test_edits_equal_a_full_search():
    draw = random.Random(5)
    for _ in range(1500):  # made up: turns of any role in any order
        turns = [(draw.choice("suaxua"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randrange(11))]
        kinds = [0 if gone else kind_of(initial, truncated) for initial, gone, truncated in turns]
        assert cheapest_edits(kinds) == searched_edits(turns)


def test_few_vectors_exist():
    assert len(block_tables()[0]) < 50


def test_long_conversation_is_repaired():
    roles = ["user", "assistant"] * 5000
    del roles[5001]
    cost, audit = cheapest_edits([kind_of(role[0], False) for role in roles])
    repaired = apply_edits([(role, "x.") for role in roles], audit)
    assert cost == 3 and [role for role, _ in repaired] == ["user", "assistant"] * 5000


def test_faults_and_repaired_turns(spark):
    rows = [  # made up: one conversation with every fault, and odd rows
        (1, 1, "user", "Why?", 0), (1, 1, "user", "Why?", 0), (1, 2, "assistant", "Because", 0), (1, 5, "assistant", " \n", 0),
        (2, None, None, None, 0), (2, 3, "assistant", "Yes.", 0), (None, 0, "system", "Be kind.", 0), (3, None, "user", "Hm.", 0),
        (3, 0, "assistant", "Hm.", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (2, 1, 1, 1, 2, 11, "KDKD"), 2: (0, 1, 0, 0, 1, 7, "DIK"), None: (0, 0, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in found[1]["repaired"]] == [("user", "Why?"), ("assistant", "Because")]
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", ""), ("assistant", "Yes.")]
    assert repair_conversations(turns.limit(0)).collect() == []
