"""Reruns of the layer jobs and the merge-maintained silver table."""

import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.layers import snapshots
from lakeshore.plans import medallion, workforce
from lakeshore.plans.workforce import merge_exports, silver_from_state
from lakeshore.sources.exports import EXPORT_COLUMNS
from lakeshore.sources.releases import Release, superseded_parts
from lakeshore.sources.tables import publish_table, superseded_tables
from oracle import assert_same, duck_connection


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bronze_rerun_adds_no_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    path = tempfile.mkdtemp(prefix="bronze-") + "/bronze"
    first = medallion.bronze_export_ingest(spark, folder, path).count()
    second = medallion.bronze_export_ingest(spark, folder, path).count()
    assert first == second == medallion.landed(spark, folder).count()


def test_refresh_rerun_rewrites_the_same_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    schema = f"hr_{uuid.uuid4().hex[:8]}"
    exports = f"{folder}/staff_exports.parquet"
    out1 = medallion.refresh_medallion(spark, exports, schema)
    before = {k: _rows(spark.table(v)) for k, v in out1.items()}
    out2 = medallion.refresh_medallion(spark, exports, schema)
    after = {k: _rows(spark.table(v)) for k, v in out2.items()}
    assert before == after
    silver = sum(before["silver"].values())
    assert sum(n for (_, n), c in before["gold_department"].items() for _ in range(c)) == silver
    assert sum(n for (_, n), c in before["gold_manager"].items() for _ in range(c)) == silver


def test_merge_in_batches_equals_one_merge(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    snaps = snapshots(medallion.typed(spark, folder)).cache()
    dates = sorted(r[0] for r in snaps.select("export_date").distinct().collect())
    cut = dates[len(dates) // 2]
    whole = merge_exports(None, snaps)
    path = tempfile.mkdtemp(prefix="state-") + "/state"
    merge_exports(None, snaps.filter(F.col("export_date") <= cut)).write.parquet(path)
    state = spark.read.parquet(path)
    # the middle export again, then the rest: the repeat is ignored
    step = merge_exports(state, snaps.filter(F.col("export_date") >= cut))
    assert _rows(silver_from_state(step)) == _rows(silver_from_state(whole))
    assert _rows(silver_from_state(whole).drop("first_seen_export", "last_changed_export")) == _rows(
        workforce.current_employees(spark, folder)
    )


def test_failed_publish_leaves_the_previous_table(spark):
    schema = f"pub_{uuid.uuid4().hex[:8]}"
    name = publish_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), schema, "t")
    stored = [t for t in spark.catalog.listTables(schema) if t.name != "t"]
    assert [t.tableType for t in stored] == ["MANAGED"] and superseded_tables(spark, schema, "t") == []
    failing = spark.createDataFrame([(3, "c")], "k int, v string").select(
        "k", F.when(F.col("k") > 0, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v")
    )
    with pytest.raises(Exception, match="boom"):
        publish_table(spark, failing, schema, "t")
    assert _rows(spark.table(name)) == Counter({(1, "a"): 1, (2, "b"): 1})
    publish_table(spark, spark.createDataFrame([(5, "e", 1.5)], "k int, v string, added double"), schema, "t")
    assert _rows(spark.table(name)) == Counter({(5, "e", 1.5): 1})
    assert f"{schema}.{stored[0].name}" in superseded_tables(spark, schema, "t")


class _Stop(Exception):
    pass


def test_a_stopped_refresh_changes_no_table(spark, data_root, monkeypatch):
    """Stop the refresh before each of its writes; readers see the four tables of the refresh before."""
    schema, exports = f"hr_{uuid.uuid4().hex[:8]}", f"{data_root}/sf0.001/staff_exports.parquet"
    tables = medallion.refresh_medallion(spark, exports, schema, as_of="2024-06-30")
    before = {layer: _rows(spark.table(name)) for layer, name in tables.items()}
    write = Release._write
    for stop in range(4):
        calls = iter(range(9))

        def stopping(*args):
            if next(calls) == stop:
                raise _Stop
            return write(*args)

        monkeypatch.setattr(Release, "_write", stopping)
        with pytest.raises(_Stop):
            medallion.refresh_medallion(spark, exports, schema)
        assert {layer: _rows(spark.table(name)) for layer, name in tables.items()} == before
    monkeypatch.setattr(Release, "_write", write)
    medallion.refresh_medallion(spark, exports, schema)
    assert _rows(spark.table(tables["silver"])) == _rows(medallion.current_employees(spark, f"{data_root}/sf0.001"))
    assert {r["table"] for r in superseded_parts(spark, schema).collect()} == {
        "bronze_exports", "silver_employees", "gold_headcount_department", "gold_headcount_manager"}


def test_daily_refresh_goes_on_where_it_stopped(spark, data_root, tmp_path):
    folder, schema = f"{data_root}/sf0.001", f"hr_{uuid.uuid4().hex[:8]}"
    rows = medallion.landed(spark, folder)
    rows.filter("loaded_at < '2025-09-01'").write.parquet(f"{tmp_path}/staff_exports.parquet")
    first = medallion.medallion_daily_refresh(spark, str(tmp_path), schema).collect()
    assert_same(medallion.medallion_daily_refresh(spark, folder, schema), duck_connection(folder), medallion.DAILY_REFRESHES_SQL)
    days = medallion.medallion_daily_refresh(spark, folder, schema).collect()
    assert 0 < len(first) < len(days) and set(first) < set(days)
    headcount = 0
    for day in sorted(days):
        headcount += day["inserted"] - day["deleted"]
        assert day["headcount"] == headcount
    assert _rows(spark.table(f"{schema}.silver_employees")) == _rows(medallion.current_employees(spark, folder))
    assert _rows(spark.table(f"{schema}.bronze_exports")) == _rows(medallion.with_export_date(rows))
    assert sum(r["headcount"] for r in spark.table(f"{schema}.gold_headcount_manager").collect()) == headcount


def test_daily_refresh_writes_all_landed_days_in_one_pass(spark, data_root, monkeypatch):
    written, write = [], Release._write
    monkeypatch.setattr(Release, "_write", lambda self, table, *args: written.append(table) or write(self, table, *args))
    days = medallion.medallion_daily_refresh(spark, f"{data_root}/sf0.001").count()
    assert days > 1 and written.count("bronze_exports") == 1


# made-up exports; the second has a line break, a comma and quotes inside values, and lists 12 twice
_HEADER = ",".join(EXPORT_COLUMNS)
_MARCH = "11,Ude,Lorn,ULORN,-,02-FEB-10,LEAD,9100,-,-,3\n12,Bix,Aro,BARO,-,04-MAR-12,CLERK,4100,-,11,3\n"
_APRIL = (
    '12,Bix,"Aro, ""B""",BARO,-,04-MAR-12,CLERK,4200,-,11,3\n'
    '13,"Im\nre",Oss,IOSS,-,05-MAY-14,CLERK,3900,-,12,4\n12,Bix,Aro,BARO,-,04-MAR-12,CLERK,4300,-,11,4\n'
)


def test_refresh_from_csv_follows_the_folder(spark):
    schema = f"csv_{uuid.uuid4().hex[:8]}"
    both, first = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="exports-")
    for folder, name, lines in ((both, "20240301", _MARCH), (both, "20240401", _APRIL), (first, "20240301", _MARCH)):
        with open(f"{folder}/employees_{name}.csv", "w", encoding="utf-8") as f:
            f.write(f"{_HEADER}\n{lines}")
    out = medallion.refresh_medallion(spark, both, schema)
    silver = {r["employee_id"]: r for r in spark.table(out["silver"]).collect()}
    assert {e: (r["first_name"], r["salary"]) for e, r in silver.items()} == {12: ("Bix", 4300), 13: ("Im\nre", 3900)}
    bronze = spark.table(out["bronze"])
    assert sorted(r["line_no"] for r in bronze.filter("export_date = '2024-04-01'").collect()) == [2, 3, 4]
    assert _rows(spark.table(out["gold_manager"])) == Counter({(11, 1): 1, (12, 1): 1})
    # the April export is withdrawn
    assert medallion.refresh_medallion(spark, first, schema) == out
    assert sorted(r["employee_id"] for r in spark.table(out["silver"]).collect()) == [11, 12]
    assert spark.table(out["bronze"]).count() == 2
    assert _rows(spark.table(out["gold_department"])) == Counter({(3, 2): 1})
