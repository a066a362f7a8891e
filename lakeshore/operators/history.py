"""Employee history from full snapshots.

A snapshot is one export date's employees (one row each). Two orders matter:

* the export calendar - all snapshot dates in order, with the preceding and
  following date of each;
* an employee's own sequence - the snapshots containing that employee, so
  "previous snapshot" is the latest earlier one containing them.

The calendar holds one row per export date (24 for two years of monthly
exports), so ordering it in one partition is cheap; everything per employee
is partitioned by ``employee_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.layers import ATTRIBUTE_COLUMNS


def export_calendar(dated: DataFrame) -> DataFrame:
    """Distinct export dates of ``dated`` with ``prev_date``, ``next_date`` and a 1-based ``seq``.

    Pass the cheapest frame that carries the snapshot dates, e.g.
    :func:`lakeshore.operators.layers.snapshot_dates`, rather than the
    de-duplicated snapshots themselves.
    """
    dates = dated.select("export_date").distinct()
    # One row per export date: a single ordered partition is intended here.
    w = Window.orderBy("export_date")
    return dates.select(
        "export_date",
        F.lag("export_date").over(w).alias("prev_date"),
        F.lead("export_date").over(w).alias("next_date"),
        F.row_number().over(w).alias("seq"),
    )


def employee_sequence(snaps: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add the employee's previous and next snapshot dates and previous values of ``columns``."""
    w = Window.partitionBy("employee_id").orderBy("export_date")
    extra = {
        "emp_prev_date": F.lag("export_date").over(w),
        "emp_next_date": F.lead("export_date").over(w),
    }
    for c in columns:
        extra[f"prev_{c}"] = F.lag(c).over(w)
    return snaps.withColumns(extra)


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, NULL counting as a value."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return ~a.eqNullSafe(b)


def movement(snaps: DataFrame, cal: DataFrame | None = None) -> DataFrame:
    """Per export date: headcount, joiners, leavers and returners against the preceding export.

    One pass over the snapshots: every employee row counts towards its own
    export date (headcount, joiner, returner) and, when the employee is gone
    from the next export, towards that next date as a leaver. Both kinds of
    event go through a single aggregation, so the snapshots are computed once.
    """
    cal = export_calendar(snaps) if cal is None else cal
    seq = employee_sequence(snaps.select("export_date", "employee_id")).join(cal, "export_date")
    joined_now = F.col("emp_prev_date").isNull() | (F.col("emp_prev_date") != F.col("prev_date"))
    returned = F.col("emp_prev_date").isNotNull() & (F.col("emp_prev_date") != F.col("prev_date"))
    gone = F.col("next_date").isNotNull() & (
        F.col("emp_next_date").isNull() | (F.col("emp_next_date") != F.col("next_date"))
    )

    def event(day, here, joiner, returner, leaver):
        return F.struct(
            day.alias("export_date"),
            here.cast("int").alias("h"),
            joiner.cast("int").alias("j"),
            returner.cast("int").alias("r"),
            leaver.cast("int").alias("l"),
        )

    events = seq.select(
        F.inline(
            F.array(
                event(F.col("export_date"), F.lit(1), joined_now, returned, F.lit(0)),
                event(F.col("next_date"), F.lit(0), F.lit(0), F.lit(0), gone),
            )
        )
    ).filter(F.col("export_date").isNotNull())
    per_date = events.groupBy("export_date").agg(
        F.sum("h").alias("headcount"), F.sum("j").alias("joiners"), F.sum("l").alias("leavers"), F.sum("r").alias("returners")
    )
    return per_date.filter(F.col("headcount") > 0).select(
        "export_date",
        F.col("headcount").cast("bigint"),
        F.col("joiners").cast("bigint"),
        F.col("leavers").cast("bigint"),
        F.col("returners").cast("bigint"),
    )


def validity_ranges(
    snaps: DataFrame, attributes: Sequence[str] = ATTRIBUTE_COLUMNS, cal: DataFrame | None = None
) -> DataFrame:
    """Slowly-changing history: one row per run of unchanged, consecutive snapshots.

    A run breaks when an attribute changes (NULL equal to NULL) or when the
    employee is absent from the preceding snapshot. ``valid_to`` is the date
    of the snapshot right after the run, NULL when the run reaches the last
    snapshot.
    """
    cal = export_calendar(snaps) if cal is None else cal
    seq = employee_sequence(snaps, attributes).join(cal.select("export_date", "prev_date", "next_date"), "export_date")
    changed = F.lit(False)
    for c in attributes:
        changed = changed | null_safe_differs(c, f"prev_{c}")
    starts = (
        F.col("emp_prev_date").isNull()
        | (F.col("emp_prev_date") != F.col("prev_date"))
        | changed
    )
    w = Window.partitionBy("employee_id").orderBy("export_date").rowsBetween(Window.unboundedPreceding, 0)
    runs = seq.withColumn("_run", F.sum(F.when(starts, 1).otherwise(0)).over(w))
    grouped = runs.groupBy("employee_id", "_run").agg(
        F.min_by(F.struct(*attributes), F.col("export_date")).alias("a"),
        F.min("export_date").alias("valid_from"),
        F.max_by("next_date", F.col("export_date")).alias("valid_to"),
    )
    return grouped.select(
        "employee_id",
        *[F.col(f"a.{c}").alias(c) for c in attributes],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from ``start`` to ``end``; a year completes on the same month and day.

    ``add_months`` puts the anniversary of 29 February on 28 February in
    other years. Negative when ``start`` is after ``end``.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    years = F.year(end) - F.year(start)
    return F.when(F.add_months(start, years * 12) > end, years - 1).otherwise(years).cast("int")
