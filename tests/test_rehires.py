"""Returns under a new id, against a comparison of all people with each other."""

import datetime as dt
import random

from lakeshore.operators.rehires import candidates, returned_people

SCHEMA = "export_date date, employee_id long, first_name string, last_name string, hire_date date, phone_number string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_candidates(rows):
    first, last = {}, {}
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault(r[1], r)
        last[r[1]] = r
    found = []
    for a in last.values():
        for b in first.values():
            agree = any(a[i] is not None and a[i] == b[i] for i in (4, 5))
            names = [f"{r[2] or ''} {r[3] or ''}".lower() for r in (a, b)]
            if a[0] < b[0] and agree and edits(*names) <= 2:
                found.append((a[1], b[1], a[0], b[0], edits(*names)))
    return found


def plain_choice(pairs):
    taken = []
    for p in sorted(pairs, key=lambda p: (p[4], -p[2].toordinal(), p[0], p[1])):
        if all(p[0] != t[0] and p[1] != t[1] for t in taken):
            taken.append(p)
    return taken


def people(seed, n=300):
    """Made-up staff with few names, dates and numbers, so that many of them are alike."""
    rng = random.Random(seed)
    names = ["", None, "A", "Bo", "Ann", "Anna", "Hanna", "Jörg", "Joerg", "王小明", "Marianne", "Mariana", "O'Hara-Lindqvist"]
    rows = []
    for i in range(n):
        start = rng.randrange(8)
        who = (rng.choice(names), rng.choice(names), rng.choice([None, dt.date(2020, 1, 1), dt.date(2020, 1, 2)]),
               rng.choice([None, "1", "2", "3"]))
        rows += [(dt.date(2024, m + 1, 1), i, *who) for m in range(start, rng.randrange(start, 8) + 1)]
    return rows


def test_pairs_and_choice_equal_a_plain_comparison(spark):
    rows = people(1)
    snaps = spark.createDataFrame(rows, SCHEMA)
    want = plain_candidates(rows)
    assert sorted(map(tuple, candidates(snaps).collect())) == sorted(want) and len(want) > 200
    assert sorted(map(tuple, returned_people(snaps).collect())) == sorted(plain_choice(want))


def test_nobody_returns(spark):
    day = dt.date(2024, 1, 1)
    for rows in ([], [(day, 1, "Ann", "Lee", day, "1"), (day, 2, "Ann", "Lee", day, "1")]):
        assert returned_people(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_pieces_of_names_are_not_sent_to_every_task(spark):
    found = candidates(spark.createDataFrame(people(2, 50), SCHEMA))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
