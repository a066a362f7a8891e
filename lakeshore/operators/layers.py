"""Bronze -> silver -> gold building blocks for employee exports.

* bronze keeps every landed row as text and adds the export date read from
  the file name;
* silver cleans missing markers and padding, types the values, and picks one
  row per employee of one export (a snapshot);
* gold counts employees of the latest snapshot.

Every export is a full snapshot, so "current employees" means the rows of the
latest export only, never the newest row per employee across exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.cleaning import (
    DEFAULT_PIVOT_YEAR,
    clean_text,
    export_date_from_path,
    parse_day_month_year,
    parse_decimal,
    parse_integer,
)
from lakeshore.sources.exports import EXPORT_COLUMNS, LANDING_COLUMNS

# The ten attributes of an employee in a snapshot, in export order.
ATTRIBUTE_COLUMNS = EXPORT_COLUMNS[1:]

SILVER_COLUMNS = ("export_date", *EXPORT_COLUMNS)

def pick_order() -> list[Column]:
    """Order that picks the surviving row when an employee is listed twice in one export.

    Latest delivery first, then the later line, then the greater path.
    """
    return [F.col("loaded_at").desc(), F.col("line_no").desc(), F.col("source_file").desc()]


def with_export_date(landed: DataFrame) -> DataFrame:
    """Bronze: every landed row unchanged, keyed by the export date in its file name."""
    return landed.select(
        export_date_from_path("source_file").alias("export_date"),
        *LANDING_COLUMNS,
        *EXPORT_COLUMNS,
    )


def normalize_missing(landed: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Strip blanks from text values and turn missing markers into NULL."""
    return landed.withColumns({c: clean_text(c) for c in columns})


def typed_columns(pivot_year: int = DEFAULT_PIVOT_YEAR) -> dict[str, Column]:
    """Silver typing of cleaned export text; values that fail become NULL."""
    return {
        "employee_id": parse_integer("employee_id", "bigint"),
        "hire_date": parse_day_month_year("hire_date", pivot_year),
        "salary": parse_decimal("salary", 12, 2),
        "commission_pct": parse_decimal("commission_pct", 4, 2),
        "manager_id": parse_integer("manager_id", "bigint"),
        "department_id": parse_integer("department_id", "int"),
    }


def cast_silver(cleaned: DataFrame, pivot_year: int = DEFAULT_PIVOT_YEAR) -> DataFrame:
    """Type cleaned rows: dates, money and integer ids; never fails on a bad value."""
    typed = cleaned.withColumns(typed_columns(pivot_year))
    if "export_date" not in cleaned.columns:
        typed = typed.withColumn("export_date", export_date_from_path("source_file"))
    return typed.select("export_date", *LANDING_COLUMNS, *EXPORT_COLUMNS)


def typed_exports(landed: DataFrame, pivot_year: int = DEFAULT_PIVOT_YEAR) -> DataFrame:
    """Landed rows -> cleaned and typed silver rows, one per landed row."""
    return cast_silver(normalize_missing(landed), pivot_year)


def snapshots(typed: DataFrame) -> DataFrame:
    """One row per (export_date, employee_id): the surviving row of each export.

    Rows without an employee id are dropped. The window is partitioned by the
    snapshot key, so it spreads over the whole cluster, and the ``rank = 1``
    filter lets Spark keep only the top row per key before the shuffle.
    """
    w = Window.partitionBy("export_date", "employee_id").orderBy(*pick_order())
    return (
        typed.filter(F.col("employee_id").isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select(*SILVER_COLUMNS)
    )


def snapshot_dates(typed: DataFrame) -> DataFrame:
    """The export dates that have a snapshot: dates with a row carrying an employee id.

    Equal to the dates of :func:`snapshots`, without its de-duplication.
    """
    return typed.filter(F.col("employee_id").isNotNull()).select("export_date").distinct()


def latest_export_files(typed: DataFrame, as_of=None) -> tuple[object, list[str]]:
    """The greatest export date (at most ``as_of``) with a valid employee, and the files that carry it.

    An export without any valid employee id never hides the one before it.
    Only the latest date's file paths come to the driver.
    """
    files = typed.filter("employee_id IS NOT NULL AND export_date IS NOT NULL").select("source_file", "export_date")
    if as_of is not None:
        files = files.filter(F.col("export_date") <= F.lit(as_of).cast("date"))
    by_date = files.groupBy("export_date").agg(F.collect_set("source_file").alias("files"))
    last = by_date.orderBy(F.desc("export_date")).first()
    return (last["export_date"], sorted(last["files"])) if last else (None, [])


def latest_export(typed: DataFrame, as_of=None) -> DataFrame:
    """Current employees: the snapshot of the latest export date (at most ``as_of``).

    The filter names the latest export's files, so Parquet skips the row
    groups of every other export.
    """
    latest, files = latest_export_files(typed, as_of)
    if latest is None:
        return snapshots(typed.limit(0))
    current = typed.filter(F.col("source_file").isin(files)).filter(
        F.col("export_date") == F.lit(latest)
    )
    return snapshots(current)


def headcount(df: DataFrame, by: str | Sequence[str], name: str = "headcount", type_name: str = "bigint") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast(type_name).alias(name))

