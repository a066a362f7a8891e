"""Cleaning and typing of raw export text, on hand-written values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeshore.functions.cleaning import (
    clean_text,
    export_date_from_path,
    parse_day_month_year,
    parse_decimal,
    parse_integer,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_markers_and_padding(spark):
    got = _one(spark, [" - ", "-", "", None, "Ann ", "\tO'Neil\t", " Mary Jo ", "伟艳"], clean_text)
    assert got == [None, None, None, None, "Ann", "O'Neil", "Mary Jo", "伟艳"]


def test_integers(spark):
    got = _one(spark, ["0123", "100", "12a", "1.0", "-5", "99999999999999999999", None], lambda c: parse_integer(c))
    assert got == [123, 100, None, None, None, None, None]
    assert _one(spark, ["3000000000"], lambda c: parse_integer(c, "int")) == [None]


def test_money(spark):
    got = _one(spark, ["5200", "5200.00", "4500.50", "4500.5", "12.345", "n/a", "1e3", "12345678901", None],
               lambda c: parse_decimal(c, 12, 2))
    assert got == [Decimal("5200.00"), Decimal("5200.00"), Decimal("4500.50"), Decimal("4500.50"), None, None,
                   None, None, None]


def test_day_month_year(spark):
    got = _one(
        spark,
        ["17-JUN-03", "17-jun-03", "17-Jun-03", "31-FEB-19", "29-FEB-20", "29-FEB-19", "01-JAN-68", "01-JAN-69",
         "2019-01-05", "TBD", "1-JAN-03", "17-JUNE-03", None],
        parse_day_month_year,
    )
    assert got == [
        dt.date(2003, 6, 17), dt.date(2003, 6, 17), dt.date(2003, 6, 17), None, dt.date(2020, 2, 29), None,
        dt.date(2068, 1, 1), dt.date(1969, 1, 1), None, None, None, None, None,
    ]


def test_export_date_from_file_name(spark):
    got = _one(
        spark,
        ["/landing/r000/employees_20250601.csv", "employees_20240229.csv", "/2024/01/employees.csv", "/x/employees_20241301.csv"],
        export_date_from_path,
    )
    assert got == [dt.date(2025, 6, 1), dt.date(2024, 2, 29), None, None]


def test_values_before_a_final_line_feed_are_not_numbers(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "01-JAN-20\n")], "i string, d string, t string").select(
        parse_integer("i"), parse_decimal("d", 8), parse_day_month_year("t")).first()
    assert tuple(row) == (None, None, None)
