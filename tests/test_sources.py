"""Raw CSV exports, inferred CSV reads and the file layout of a table."""

import datetime as dt
import os
import tempfile

from lakeshore.operators.layers import latest_export, typed_exports
from lakeshore.sources.exports import EXPORT_COLUMNS, read_csv, read_export_csv
from lakeshore.sources.tables import file_layout

HEADER = "EMPLOYEE_ID,FIRST_NAME,LAST_NAME,EMAIL,PHONE_NUMBER,HIRE_DATE,JOB_ID,SALARY,COMMISSION_PCT,MANAGER_ID,DEPARTMENT_ID"
# made-up export lines of a small ferry company; the padded dash and the bare dash are missing markers
WINTER = [
    "7,Ines,Okoro,IOKORO,+44 20 5550 17,03-JAN-19,CAPTAIN,61000,0.1, - ,520",
    "12,Bo,Lindqvist,BLINDQ, - ,21-JUN-20,MATE,38250, - ,7,520",
    "15,Mary Jo,O'Dea,MODEA,+44 20 5550 23,30-sep-22,COOK,29900.75,-,12,530",
    "31,Tariq,Haddad,THADDAD,+44 20 5550 40,12-DEC-23,PURSER,33100,-,7,530",
]
SPRING = [WINTER[0], WINTER[3], "44,Łucja,王芳,LWANG,-,15-feb-24,MATE,36500.50, - ,31,540"]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]))


def test_raw_csv_exports_keep_text_and_type_later(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    _write(folder, "employees_20230115.csv", WINTER)
    _write(folder, "employees_20240320.csv", SPRING)
    raw = read_export_csv(spark, folder)
    assert raw.columns == ["source_file", "line_no", "loaded_at", *EXPORT_COLUMNS]
    rows = raw.collect()
    assert len(rows) == 7
    assert {r["commission_pct"] for r in rows} == {"0.1", " - ", "-"}
    assert all(r["source_file"].endswith((".csv")) for r in rows)
    current = latest_export(typed_exports(raw)).collect()
    assert sorted(r["employee_id"] for r in current) == [7, 31, 44]
    mate = [r for r in current if r["employee_id"] == 44][0]
    assert mate["hire_date"] == dt.date(2024, 2, 15) and mate["commission_pct"] is None
    assert mate["export_date"] == dt.date(2024, 3, 20) and mate["last_name"] == "王芳"


def test_records_are_numbered_while_they_are_read(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    _write(folder, "employees_20230115.csv", WINTER)
    _write(folder, "employees_20240320.csv", SPRING)
    raw = read_export_csv(spark, folder)
    assert "Exchange" not in raw._jdf.queryExecution().executedPlan().toString()
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")  # a file's records come in several batches
    try:
        places = sorted((r["source_file"][-12:], r["line_no"], r["employee_id"]) for r in raw.collect())
    finally:
        spark.conf.set(size, before)
    assert places == [("20230115.csv", n, e) for n, e in enumerate(("7", "12", "15", "31"), 2)] + [
        ("20240320.csv", n, e) for n, e in enumerate(("7", "31", "44"), 2)]


def test_an_export_without_valid_ids_is_not_the_latest(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    _write(folder, "employees_20230115.csv", WINTER)
    _write(folder, "employees_20240320.csv", ["?" + line for line in SPRING])
    current = latest_export(typed_exports(read_export_csv(spark, folder))).collect()
    assert sorted(r["employee_id"] for r in current) == [7, 12, 15, 31]


def test_inferred_csv_read_keeps_dash_columns_as_text(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    _write(folder, "employees_20230115.csv", WINTER)
    df = read_csv(spark, folder)
    types = dict(df.dtypes)
    assert types["EMPLOYEE_ID"] == "int" and types["MANAGER_ID"] == "string" and types["HIRE_DATE"] == "string"


def test_file_layout_counts_rows_per_file(spark):
    path = tempfile.mkdtemp(prefix="layout-") + "/t"
    spark.range(0, 1000, numPartitions=4).write.parquet(path)
    layout = file_layout(spark, path).collect()
    assert sum(r["rows"] for r in layout) == 1000
    assert len(layout) == 4 and all(r["file_bytes"] > 0 for r in layout)
