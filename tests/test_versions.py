"""The versioned table: changes, time travel, schema enforcement and evolution."""

import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.versions import SchemaEnforcementError, VersionedTable
from lakeshore.plans.roster import command_log, command_outcomes, replay
from roster_model import replay_model

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
T0 = dt.datetime(2025, 1, 6, 9, 0)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_each_write_makes_a_readable_version(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    hour = dt.timedelta(hours=1)
    wide = "name string, id bigint, shift string"
    writes = [
        table.append(spark.createDataFrame([(40, "Ines"), (41, "Bo")], SCHEMA), T0, operation="INSERT"),
        table.append(spark.createDataFrame([("Kaj", 42, "late")], wide), T0 + hour, merge_schema=True),
        table.update(F.col("name") == "Bo", {"shift": F.lit("early")}, T0 + 2 * hour),
    ]
    with pytest.raises(SchemaEnforcementError):
        table.append(spark.createDataFrame([(43, 1)], "id bigint, floor int"), T0 + 3 * hour)
    writes.append(table.overwrite(spark.createDataFrame([(50, "Mo")], SCHEMA), T0 + 4 * hour))
    assert writes == [0, 1, 2, 3]
    assert _rows(table.read(version=0)) == Counter({(40, "Ines"): 1, (41, "Bo"): 1})
    assert _rows(table.read(version=2)) == Counter({(40, "Ines", None): 1, (41, "Bo", "early"): 1, (42, "Kaj", "late"): 1})
    assert _rows(table.read(timestamp=T0 + 1.5 * hour)) == _rows(table.read(version=1))
    assert [r["id"] for r in table.read().collect()] == [50]
    for missing in ({"timestamp": T0 - hour}, {"version": 9}):
        with pytest.raises(LookupError):
            table.read(**missing)
    assert [r["version"] for r in table.history().collect()] == [3, 2, 1, 0]


def test_update_edge_cases_and_duplicates(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    table.overwrite(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], SCHEMA), T0)
    table.update(F.col("name") == "zzz", {"name": F.lit("b")}, T0)  # matches nothing
    table.update(F.col("name") == "a", {"name": F.lit("b")}, T0)  # NULL predicate on row 2 changes nothing
    assert _rows(table.read()) == Counter({(1, "b"): 2, (2, None): 1})
    upd = spark.createDataFrame([(1, "c"), (1, "d"), (7, "x"), (None, "y")], SCHEMA)
    table.update_by_key(upd, "id", T0)
    assert _rows(table.read()) == Counter({(1, "d"): 2, (2, None): 1})
    last = table.history().first()
    assert (last["matched_rows"], last["unmatched_ids"]) == (2, 1)


def test_failed_write_leaves_no_version(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    table.overwrite(spark.createDataFrame([(1, "a")], SCHEMA), T0)
    failing = spark.createDataFrame([(2, "b")], SCHEMA).select(
        "id", F.when(F.col("id") > 0, F.raise_error(F.lit("boom"))).otherwise(F.col("name")).alias("name")
    )
    with pytest.raises(Exception):
        table.append(failing, T0)
    fresh = VersionedTable(spark, table.path, SCHEMA)
    assert fresh.latest_version() == 0
    assert _rows(fresh.read()) == Counter({(1, "a"): 1})
    fresh.append(spark.createDataFrame([(3, "c")], SCHEMA), T0)
    assert _rows(fresh.read()) == Counter({(1, "a"): 1, (3, "c"): 1})


def _model_rows(folder):
    c = duckdb.sql(f"SELECT * FROM '{folder}/roster_writes.parquet'")
    return [dict(zip([d[0] for d in c.description], r)) for r in c.fetchall()]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replay_matches_the_plain_model(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} absent")
    versions, outcomes = replay_model(_model_rows(folder))
    writes = spark.read.parquet(f"{folder}/roster_writes.parquet")
    path = tempfile.mkdtemp(prefix="roster-") + "/roster"
    table = replay(spark, writes, path)
    for v in versions:
        got = table.read(version=v["version"])
        assert got.columns == v["schema"]
        assert _rows(got) == Counter(v["rows"]), v["version"]
    history = {r["version"]: r for r in table.history().collect()}
    for v in versions:
        h = history[v["version"]]
        assert (h["source_seq"], h["operation"], h["batch_rows"]) == (v["write_seq"], v["operation"], v["batch_rows"])
        if v["operation"] == "UPDATE":
            assert (h["matched_rows"], h["unmatched_ids"]) == (v["matched"], v["unmatched"])
    got = {r["write_seq"]: (r["unknown_columns"], r["accepted"], r["version"])
           for r in command_outcomes(spark, table, command_log(writes)).collect()}
    assert got == outcomes
    replay(spark, writes, path)  # a rerun applies nothing twice
    assert VersionedTable(spark, path, SCHEMA).latest_version() == versions[-1]["version"]


def test_partitions_above_the_audit_are_ignored(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    table.overwrite(spark.createDataFrame([(1, "a")], SCHEMA), T0)
    # rows of a version whose audit row was never written, as a failed write leaves them
    stray = spark.createDataFrame([(1, "stray", 9, 9)], "id bigint, name string, _row_version int, _row_id bigint")
    stray.write.parquet(f"{table.path}/rows/_version=1")
    fresh = VersionedTable(spark, table.path, SCHEMA)
    assert _rows(fresh.read()) == Counter({(1, "a"): 1})
    fresh.update_by_key(spark.createDataFrame([(1, "b")], SCHEMA), "id", T0)
    assert _rows(fresh.read()) == Counter({(1, "b"): 1})
    assert fresh.history().first()["matched_rows"] == 1


def test_version_diff_counts_copies_with_nulls(spark):
    from lakeshore.plans.roster import version_diff

    a = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], SCHEMA)
    b = spark.createDataFrame([(1, "a", None), (2, None, None), (2, None, None), (4, "d", "US")],
                              "id bigint, name string, country string")
    got = sorted((r["change"], r["id"], r["name"], r["country"], r["copies"]) for r in version_diff(a, b).collect())
    assert got == [("added", 2, None, None, 1), ("added", 4, "d", "US", 1),
                   ("removed", 1, "a", None, 1), ("removed", 3, "c", None, 1)]


def test_schema_listing_per_version(spark, data_root):
    from lakeshore.plans.roster import roster_append_evolved

    folder = os.path.join(data_root, "sf0.001")
    versions, _ = replay_model(_model_rows(folder))
    got = {}
    for r in roster_append_evolved(spark, folder).collect():
        got.setdefault(r["version"], []).append((r["position"], r["column_name"], r["data_type"]))
    for v in versions:
        want = [(i + 1, c, "BIGINT" if c == "id" else "STRING") for i, c in enumerate(v["schema"])]
        assert sorted(got[v["version"]]) == want


def test_rows_of_a_failed_attempt_are_never_read(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA), T0, operation="INSERT")
    left = spark.createDataFrame([(1, "left over", 0, 0)], "id bigint, name string, _row_version int, _row_id bigint")
    left.write.parquet(f"{table.path}/rows/_version=1")  # an attempt at version 1 that failed before its audit row
    batch = spark.createDataFrame([(5, 99, "b")], "write_seq int, id bigint, name string")
    command = {"seq": 5, "operation": "UPDATE", "columns": ["id", "name"], "merge_schema": False, "written_at": T0, "batch_rows": 1}
    table.apply_log([command], batch)  # matches nothing
    assert table.latest_version() == 1 and _rows(table.read()) == Counter({(1, "a"): 1})


@pytest.mark.parametrize("operation,names", [("INSERT", ["a"]), ("UPDATE", [])])
def test_a_log_may_start_with_any_command(spark, operation, names):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/t", SCHEMA)
    assert table.read().count() == 0
    batch = spark.createDataFrame([(0, 1, "a")], "write_seq int, id bigint, name string")
    command = {"seq": 0, "operation": operation, "columns": ["id", "name"], "merge_schema": False, "written_at": T0, "batch_rows": 1}
    table.apply_log([command], batch)
    assert [r["name"] for r in table.read().collect()] == names


def test_the_plan_does_not_grow_with_the_commands(spark):
    """Applying 40 commands at once compiles the same plan as 4, whatever they are."""
    def plan_size(commands):
        sizes = []
        table = VersionedTable(spark, tempfile.mkdtemp(prefix="plan-") + "/t", T.StructType.fromDDL("id long, name string"))
        write = table._write_versions

        def sized(rows, written):
            sizes.append(rows._jdf.queryExecution().analyzed().toString().count("\n"))
            write(rows, written)

        table._write_versions = sized
        log = [{"seq": i, "operation": "UPDATE" if i % 2 else "APPEND", "columns": ["id", "name"], "merge_schema": False,
                "written_at": dt.datetime(2024, 1, 1) + dt.timedelta(days=i), "batch_rows": 1} for i in range(commands)]
        batches = spark.createDataFrame([(i, i // 2, f"n{i}") for i in range(commands)], "write_seq int, id long, name string")
        table.apply_log(log, batches)
        assert {r["id"]: r["name"] for r in table.read().collect()} == {i: f"n{2 * i + 1}" for i in range(commands // 2)}
        return sizes

    assert plan_size(4) == plan_size(40)
