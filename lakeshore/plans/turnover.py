"""How many people stay, join and leave: between any two exports, and by length of service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.history import employee_sequence
from lakeshore.plans.export_sql import EXPORT_LAYERS_SQL
from lakeshore.plans.medallion import typed
from lakeshore.plans.workforce import all_snapshots, calendar
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_if_exists

#: Each summary keeps up to 2**SKETCH_BITS hashed ids (half a megabyte). Fewer employees are counted exactly; above,
#: estimates deviate by 0.4 % of the employees of both dates (one standard deviation).
SKETCH_BITS = 16


def add_export_summaries(rows: DataFrame, path: str) -> None:
    """Store a summary of the employees of each export date that ``path`` doesn't have yet.

    ``rows`` are typed export rows. Those of a stored date are left alone; to
    add a late file, pass its rows to :func:`summarise` and append the result.
    """
    stored = read_if_exists(rows.sparkSession, path)
    if stored is not None:
        dates = [r[0] for r in stored.select("export_date").distinct().collect()]
        rows = rows.filter(~F.col("export_date").isin(dates))
    summarise(rows).write.mode("append").parquet(path)


def summarise(rows: DataFrame) -> DataFrame:
    """A sketch of the distinct employees of each export date; its size doesn't grow with their number."""
    known = rows.filter("employee_id IS NOT NULL AND export_date IS NOT NULL")
    return known.groupBy("export_date").agg(F.theta_sketch_agg("employee_id", SKETCH_BITS).alias("employees"))


def turnover(summaries: DataFrame) -> DataFrame:
    """Employees who stayed, joined and left between every two export dates, from their summaries alone."""
    dates = summaries.groupBy("export_date").agg(F.theta_union_agg("employees", SKETCH_BITS).alias("employees"))
    before = dates.select(F.col("export_date").alias("from_date"), F.col("employees").alias("old"))
    after = dates.select(F.col("export_date").alias("to_date"), F.col("employees").alias("new"))
    pairs = before.join(after, F.col("from_date") < F.col("to_date"))  # a row per export date on both sides

    def count(sketch) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "from_date", "to_date", count(F.theta_intersection("old", "new")).alias("stayed"),
        count(F.theta_difference("new", "old")).alias("joined"), count(F.theta_difference("old", "new")).alias("left_company"))


def turnover_between_dates(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Summarise new export dates, then estimate turnover between all dates from the stored summaries."""
    path = path or new_workspace(spark, "turnover") + "/summaries"
    add_export_summaries(typed(spark, sf_dir), path)
    return turnover(spark.read.parquet(path))


#: Exact counts, which the estimates come close to.
EXACT_TURNOVER_SQL = (
    "WITH " + EXPORT_LAYERS_SQL
    + ", e AS (SELECT DISTINCT export_date AS d, employee_id AS id FROM typed WHERE employee_id IS NOT NULL), "
    "n AS (SELECT d, count(*) AS n FROM e GROUP BY d), "
    "same AS (SELECT a.d AS from_date, b.d AS to_date, count(*) AS stayed FROM e a JOIN e b ON a.id = b.id AND a.d < b.d GROUP BY ALL) "
    "SELECT a.d AS from_date, b.d AS to_date, coalesce(stayed, 0) AS stayed, b.n - coalesce(stayed, 0) AS joined, "
    "a.n - coalesce(stayed, 0) AS left_company FROM n a JOIN n b ON a.d < b.d LEFT JOIN same s ON s.from_date = a.d AND s.to_date = b.d"
)


# --------------------------------------------------------------------------- length of service


def employment_spells(snaps: DataFrame, exports: DataFrame) -> DataFrame:
    """Unbroken runs of snapshots with an employee: (employee_id, hire_date, start, end, has_left).

    ``end`` is the snapshot right after the spell, or the last one there is.
    ``hire_date`` is the first that is known.
    """
    own = Window.partitionBy("employee_id")
    so_far = own.orderBy("export_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = employee_sequence(snaps.select("employee_id", "export_date", "hire_date")).join(exports, "export_date")
    starts = ~F.col("emp_prev_date").eqNullSafe(F.col("prev_date")) | F.col("emp_prev_date").isNull()
    rows = rows.select(
        "employee_id", "export_date", "emp_next_date", "next_date",
        F.min_by("hire_date", F.when(F.col("hire_date").isNotNull(), F.col("export_date"))).over(own).alias("hire_date"),
        F.last(F.when(starts, F.col("export_date")), ignorenulls=True).over(so_far).alias("start"))
    last = F.col("emp_next_date").isNull() | (F.col("emp_next_date") != F.col("next_date"))
    return rows.filter(last).select(
        "employee_id", "hire_date", "start", F.coalesce("next_date", "export_date").alias("end"),
        F.col("next_date").isNotNull().alias("has_left"))


def survival_curve(spells: DataFrame) -> DataFrame:
    """Share of employees still employed after each length of service at which someone left (Kaplan-Meier).

    People count from the service they had when first seen, and those who are
    still employed count until now, so neither group distorts the shares. Spells
    are counted per day of service first; the running totals go over these days
    only, of which even a century has few.
    """
    known = spells.filter("hire_date <= start")
    entry, end = F.datediff("start", "hire_date"), F.datediff("end", "hire_date")
    counts = ("entered", "ended", "left")

    def change(day, *numbers) -> F.Column:
        return F.struct(day.alias("day"), *(n.cast("int").alias(c) for n, c in zip(numbers, counts)))

    none, one = F.lit(0), F.lit(1)
    changes = known.select(F.inline(F.array(change(entry, one, none, none), change(end, none, one, F.col("has_left")))))
    days = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in counts))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.coalesce(F.sum(F.col("entered") - F.col("ended")).over(before), F.lit(0))
    leaving = days.withColumn("at_risk", at_risk).filter("left > 0")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return leaving.select(
        F.col("day").alias("tenure_days"), "at_risk", F.col("left").alias("leavers"),
        F.product(1 - F.col("left") / F.col("at_risk")).over(so_far).alias("survival"))


def employee_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of employees still employed after any length of service."""
    return survival_curve(employment_spells(all_snapshots(spark, sf_dir), calendar(spark, sf_dir)))


EMPLOYEE_SURVIVAL_CURVE_SQL = (
    "WITH " + EXPORT_LAYERS_SQL
    + ", cal AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS n, lead(export_date) OVER (ORDER BY export_date) "
    "AS next_date FROM (SELECT DISTINCT export_date FROM snap)), "
    "h AS (SELECT employee_id, arg_min(hire_date, export_date) FILTER (hire_date IS NOT NULL) AS hired FROM snap GROUP BY employee_id), "
    "r AS (SELECT employee_id, export_date, next_date, n - row_number() OVER (PARTITION BY employee_id ORDER BY export_date) AS run "
    "FROM snap JOIN cal USING (export_date)), "
    "s AS (SELECT min(export_date) - any_value(hired) AS entry, coalesce(arg_max(coalesce(next_date, DATE '9999-01-01'), export_date), "
    "NULL) AS after, max(export_date) AS seen, any_value(hired) AS hired FROM r JOIN h USING (employee_id) GROUP BY employee_id, run), "
    "t AS (SELECT entry, (CASE WHEN after = DATE '9999-01-01' THEN seen ELSE after END) - hired AS fin, after <> DATE '9999-01-01' AS gone "
    "FROM s WHERE entry >= 0), d AS (SELECT fin AS day, count(*) AS leavers FROM t WHERE gone GROUP BY fin), "
    "k AS (SELECT day, leavers, (SELECT count(*) FROM t WHERE entry < day AND day <= fin) AS at_risk FROM d) "
    "SELECT CAST(day AS INTEGER) AS tenure_days, at_risk, leavers, product(1 - leavers / at_risk) OVER (ORDER BY day) AS survival FROM k"
)
