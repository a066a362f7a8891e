"""Turnover from stored summaries, and survival by length of service."""

import datetime as dt
import os

from lakeshore.plans import turnover as P
from lakeshore.plans.medallion import typed
from oracle import duck_connection


def test_estimates_come_close_to_exact_counts(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r[:2]: r[2:] for r in duck_connection(folder).execute(P.EXACT_TURNOVER_SQL).fetchall()}
    found = {r[:2]: r[2:] for r in P.turnover_between_dates(spark, folder).collect()}
    assert len(found) == 24 * 23 // 2
    assert found == exact  # so few employees are counted exactly
    monkeypatch.setattr(P, "SKETCH_BITS", 10)
    rough = {r[:2]: r[2:] for r in P.turnover_between_dates(spark, folder).collect()}
    assert rough != exact
    assert all(abs(a - b) < 0.15 * sum(exact[pair]) for pair, row in rough.items() for a, b in zip(row, exact[pair]))


def test_a_new_export_adds_its_summary_only(spark, data_root, tmp_path):
    rows, path = typed(spark, os.path.join(data_root, "sf0.001")), f"{tmp_path}/summaries"
    P.add_export_summaries(rows.filter("export_date < '2025-06-01'"), path)
    before = set(os.listdir(path))
    P.add_export_summaries(rows, path)
    assert before < set(os.listdir(path)) | {"_SUCCESS", "._SUCCESS.crc"}
    assert spark.read.parquet(path).count() == 24
    P.add_export_summaries(rows, path)
    assert spark.read.parquet(path).count() == 24


def test_survival_of_made_up_employees(spark):
    day = dt.date(2024, 1, 1)

    def at(days):
        return day + dt.timedelta(days=days)

    spells = [  # entry, end and whether they left, in days since hiring
        (0, 30, True), (0, 60, False), (20, 30, True), (30, 60, True), (-5, 30, True)]
    rows = [(i, at(0), at(a), at(b), left) for i, (a, b, left) in enumerate(spells)] + [(9, None, at(0), at(30), True)]
    curve = P.survival_curve(spark.createDataFrame(rows, "employee_id long, hire_date date, start date, end date, has_left boolean"))
    assert [tuple(r) for r in curve.orderBy("tenure_days").collect()] == [(30, 3, 2, 1 - 2 / 3), (60, 2, 1, (1 - 2 / 3) / 2)]
