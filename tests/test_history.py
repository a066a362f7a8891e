"""Snapshot history on hand-built exports: movements, validity ranges and tenure."""

import datetime as dt

from lakeshore.operators.history import completed_years, movement, validity_ranges

D1, D2, D3, D4 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)
# (export_date, employee_id, department_id): 1 stays, 2 leaves after D1 and returns at D3,
# 3 joins at D2, 4 moves department at D3 and leaves at D4
SNAPS = [
    (D1, 1, 10), (D2, 1, 10), (D3, 1, 10), (D4, 1, 10),
    (D1, 2, 10), (D3, 2, 10), (D4, 2, 10),
    (D2, 3, 20), (D3, 3, 20), (D4, 3, 20),
    (D1, 4, 20), (D2, 4, 20), (D3, 4, 30),
]


def test_movement(spark):
    df = spark.createDataFrame(SNAPS, "export_date date, employee_id bigint, department_id int")
    got = {r["export_date"]: tuple(r)[1:] for r in movement(df).collect()}
    assert got == {D1: (3, 3, 0, 0), D2: (3, 1, 1, 0), D3: (4, 1, 0, 1), D4: (3, 0, 1, 0)}


def test_validity_ranges(spark):
    df = spark.createDataFrame(SNAPS, "export_date date, employee_id bigint, department_id int")
    got = sorted(tuple(r) for r in validity_ranges(df, ["department_id"]).collect())
    assert got == [
        (1, 10, D1, None, True),
        (2, 10, D1, D2, False),
        (2, 10, D3, None, True),
        (3, 20, D2, None, True),
        (4, 20, D1, D3, False),
        (4, 30, D3, D4, False),
    ]


def test_completed_years(spark):
    cases = [
        (dt.date(2020, 2, 29), dt.date(2021, 2, 28), 1),
        (dt.date(2020, 2, 29), dt.date(2021, 2, 27), 0),
        (dt.date(2020, 2, 29), dt.date(2024, 2, 29), 4),
        (dt.date(2019, 6, 2), dt.date(2025, 6, 1), 5),
        (dt.date(2019, 6, 2), dt.date(2025, 6, 2), 6),
        (dt.date(2025, 12, 5), dt.date(2025, 12, 2), -1),
        (None, dt.date(2025, 12, 2), None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "h date, e date")
    got = [r[0] for r in df.select(completed_years("h", "e")).collect()]
    assert got == [c for _, _, c in cases]
