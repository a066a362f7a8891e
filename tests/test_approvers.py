"""Who answers for a change of manager, against a plain walk up both chains."""

import datetime as dt
import os

from lakeshore.plans import org
from lakeshore.plans.workforce import all_snapshots, manager_change_events


def walk(managers, start):
    chain = []
    while start is not None and start not in chain:
        chain.append(start)
        start = managers.get(start)
    return chain


def test_approvers_equal_a_plain_walk(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    days = {}
    for r in all_snapshots(spark, folder).select("export_date", "employee_id", "manager_id").collect():
        days.setdefault(r[0], {})[r[1]] = r[2]
    moves = {(r["employee_id"], r["export_date"]): (r["from_manager"], r["to_manager"]) for r in manager_change_events(
        spark, folder).collect() if r["from_manager"] is not None and r["to_manager"] is not None}
    managers, want = {}, {}
    for day in sorted(days):
        managers |= days[day]
        for (employee, date), (old, new) in moves.items():
            if date == day:
                up, other = walk(managers, old), walk(managers, new)
                found = next((m for m in up if m in other and m in days[day]), None)
                steps = (None, None) if found is None else (up.index(found), other.index(found))
                want[employee, date] = (old, new, found, *steps)
    rows = org.manager_change_approver(spark, folder).collect()
    assert {r[:2]: r[2:] for r in rows} == want and len(rows) == len(want) > 100


def test_long_chains_and_cycles(spark):
    day = dt.date(2024, 1, 1)
    rows = [(i, i + 1 if i < 60 else None) for i in range(61)] + [(100, 101), (101, 102), (102, 101), (200, 999)]
    snaps = spark.createDataFrame([(day, *r) for r in rows], "export_date date, employee_id long, manager_id long")
    chains = org.chains_upward(org.managers_as_of(snaps, snaps.select("export_date").distinct())).collect()
    found = {r["id"]: [m["id"] for m in r["chain"]] for r in chains}
    assert found == {m: walk(dict(rows), m) for m in {m for _, m in rows if m is not None}}
