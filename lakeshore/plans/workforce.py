"""Workforce analytics over employee snapshots: trends, movements, history and pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.history import (
    completed_years,
    employee_sequence,
    export_calendar,
    movement,
    null_safe_differs,
    validity_ranges,
)
from lakeshore.operators.layers import ATTRIBUTE_COLUMNS, headcount, snapshot_dates, snapshots
from lakeshore.plans.export_sql import EXPORT_LAYERS_SQL
from lakeshore.plans.medallion import current_employees, typed
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input, write_parquet

_W = "WITH " + EXPORT_LAYERS_SQL
_CAL_SQL = (
    ", cal AS (SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS prev_date, "
    "lead(export_date) OVER (ORDER BY export_date) AS next_date FROM (SELECT DISTINCT export_date FROM snap))"
)


def all_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every export's snapshot: one row per (export_date, employee_id)."""
    return snapshots(typed(spark, sf_dir))


def _snapshot_date_list(spark: SparkSession, sf_dir: str) -> list:
    """The snapshot dates, collected (one row per export date) from a two-column scan."""
    return sorted(r[0] for r in snapshot_dates(typed(spark, sf_dir)).collect() if r[0] is not None)


def latest_snapshot_date(spark: SparkSession, sf_dir: str):
    """The greatest export date that has a snapshot, or None."""
    dates = _snapshot_date_list(spark, sf_dir)
    return dates[-1] if dates else None


def calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export calendar as a small local table.

    The snapshot dates (one row per export date) are collected in one job
    that reads only the file path and employee id columns, so the queries
    that join the calendar carry no second scan of the exports.
    """
    dates = _snapshot_date_list(spark, sf_dir)
    return export_calendar(spark.createDataFrame([(d,) for d in dates], "export_date date"))


# --------------------------------------------------------------------------- trends and movements


def headcount_trend_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headcount per department at every export date."""
    return headcount(all_snapshots(spark, sf_dir), ["export_date", "department_id"])


HEADCOUNT_TREND_DEPARTMENT_SQL = _W + " SELECT export_date, department_id, count(*) AS headcount FROM snap GROUP BY ALL"


def joiners_leavers_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per export date: headcount, joiners, leavers and returners against the preceding export."""
    return movement(all_snapshots(spark, sf_dir), calendar(spark, sf_dir))


JOINERS_LEAVERS_MONTHLY_SQL = (
    _W + _CAL_SQL
    + ", j AS (SELECT c.export_date, c.prev_date, s.employee_id, p.employee_id IS NULL AS is_joiner "
    "FROM cal c JOIN snap s USING (export_date) "
    "LEFT JOIN snap p ON p.export_date = c.prev_date AND p.employee_id = s.employee_id), "
    "r AS (SELECT export_date, count(*) AS headcount, count(*) FILTER (WHERE is_joiner) AS joiners, "
    "count(*) FILTER (WHERE is_joiner AND EXISTS (SELECT 1 FROM snap e WHERE e.employee_id = j.employee_id "
    "AND e.export_date < j.prev_date)) AS returners FROM j GROUP BY export_date), "
    "lv AS (SELECT c.export_date, count(*) AS leavers FROM cal c JOIN snap p ON p.export_date = c.prev_date "
    "LEFT JOIN snap n ON n.export_date = c.export_date AND n.employee_id = p.employee_id "
    "WHERE n.employee_id IS NULL GROUP BY c.export_date) "
    "SELECT r.export_date, headcount, joiners, coalesce(leavers, 0) AS leavers, returners "
    "FROM r LEFT JOIN lv USING (export_date)"
)


def department_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every move of an employee between two non-NULL departments across exports."""
    seq = employee_sequence(
        all_snapshots(spark, sf_dir).select("employee_id", "export_date", "department_id"), ["department_id"]
    )
    moved = (
        F.col("prev_department_id").isNotNull()
        & F.col("department_id").isNotNull()
        & (F.col("prev_department_id") != F.col("department_id"))
    )
    return seq.filter(moved).select(
        "employee_id",
        "export_date",
        F.col("prev_department_id").alias("from_department"),
        F.col("department_id").alias("to_department"),
    )


DEPARTMENT_TRANSFERS_SQL = (
    _W
    + ", s AS (SELECT employee_id, export_date, department_id, lag(department_id) OVER "
    "(PARTITION BY employee_id ORDER BY export_date) AS prev FROM snap) "
    "SELECT employee_id, export_date, prev AS from_department, department_id AS to_department FROM s "
    "WHERE prev IS NOT NULL AND department_id IS NOT NULL AND prev <> department_id"
)


def manager_change_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change of an employee's manager between exports; NULL counts as a value."""
    seq = employee_sequence(
        all_snapshots(spark, sf_dir).select("employee_id", "export_date", "manager_id"), ["manager_id"]
    )
    changed = F.col("emp_prev_date").isNotNull() & null_safe_differs("manager_id", "prev_manager_id")
    return seq.filter(changed).select(
        "employee_id",
        "export_date",
        F.col("prev_manager_id").alias("from_manager"),
        F.col("manager_id").alias("to_manager"),
    )


MANAGER_CHANGE_EVENTS_SQL = (
    _W
    + ", s AS (SELECT employee_id, export_date, manager_id, lag(manager_id) OVER w AS prev, "
    "row_number() OVER w AS rn FROM snap WINDOW w AS (PARTITION BY employee_id ORDER BY export_date)) "
    "SELECT employee_id, export_date, prev AS from_manager, manager_id AS to_manager FROM s "
    "WHERE rn > 1 AND prev IS DISTINCT FROM manager_id"
)


def salary_change_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salary changes between an employee's consecutive snapshots, with the percentage change."""
    seq = employee_sequence(all_snapshots(spark, sf_dir).select("employee_id", "export_date", "salary"), ["salary"])
    old, new = F.col("prev_salary"), F.col("salary")
    changed = old.isNotNull() & new.isNotNull() & (old != new)
    pct = F.when(
        old != 0, (new.cast("double") - old.cast("double")) / old.cast("double") * F.lit(100.0)
    )
    return seq.filter(changed).select(
        "employee_id", "export_date", old.alias("old_salary"), new.alias("new_salary"), pct.alias("change_pct")
    )


SALARY_CHANGE_EVENTS_SQL = (
    _W
    + ", s AS (SELECT employee_id, export_date, salary, lag(salary) OVER (PARTITION BY employee_id "
    "ORDER BY export_date) AS prev FROM snap) "
    "SELECT employee_id, export_date, prev AS old_salary, salary AS new_salary, "
    "CASE WHEN prev = 0 THEN NULL ELSE (CAST(salary AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100 END "
    "AS change_pct FROM s WHERE prev IS NOT NULL AND salary IS NOT NULL AND prev <> salary"
)


def employee_history(snaps: DataFrame, cal: DataFrame | None = None) -> DataFrame:
    """Slowly-changing employee history with validity ranges."""
    return validity_ranges(snaps, ATTRIBUTE_COLUMNS, cal)


def employee_history_scd2(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Write the employee history table (one row per unchanged run) and return it."""
    path = path or new_workspace(spark, "history") + "/employee_history"
    write_parquet(employee_history(all_snapshots(spark, sf_dir), calendar(spark, sf_dir)), path)
    return spark.read.parquet(path)


_ATTR_CHANGED_SQL = " OR ".join(f"p_{c} IS DISTINCT FROM {c}" for c in ATTRIBUTE_COLUMNS)
EMPLOYEE_HISTORY_SCD2_SQL = (
    _W + _CAL_SQL
    + ", s AS (SELECT snap.*, cal.prev_date, lag(snap.export_date) OVER w AS ep, "
    + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in ATTRIBUTE_COLUMNS)
    + " FROM snap JOIN cal USING (export_date) WINDOW w AS (PARTITION BY employee_id ORDER BY snap.export_date)), "
    f"f AS (SELECT *, sum(CASE WHEN ep IS NULL OR ep <> prev_date OR {_ATTR_CHANGED_SQL} THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY employee_id ORDER BY export_date ROWS UNBOUNDED PRECEDING) AS run FROM s), "
    "g AS (SELECT employee_id, run, "
    + ", ".join(f"any_value({c}) AS {c}" for c in ATTRIBUTE_COLUMNS)
    + ", min(export_date) AS valid_from, max(export_date) AS last_date FROM f GROUP BY employee_id, run) "
    "SELECT g.employee_id, "
    + ", ".join(f"g.{c}" for c in ATTRIBUTE_COLUMNS)
    + ", g.valid_from, cal.next_date AS valid_to, cal.next_date IS NULL AS is_current "
    "FROM g JOIN cal ON cal.export_date = g.last_date"
)


def attrition(snaps: DataFrame, cal: DataFrame | None = None) -> DataFrame:
    """Yearly leavers per department over the department's mean headcount in that year.

    One pass over the snapshots: every employee row adds one to its
    department's headcount total for the year of its export, and, when the
    employee is gone from the next export, one leaver to that department in
    the year of the next export. The mean headcount is the total over the
    number of exports in the year (a department absent from an export adds 0).
    """
    cal = export_calendar(snaps) if cal is None else cal
    per_year = cal.groupBy(F.year("export_date").alias("year")).agg(F.count(F.lit(1)).alias("snapshots"))
    seq = employee_sequence(snaps.select("employee_id", "export_date", "department_id")).join(
        cal.select("export_date", "next_date"), "export_date"
    )
    gone = F.col("next_date").isNotNull() & (
        F.col("emp_next_date").isNull() | (F.col("emp_next_date") != F.col("next_date"))
    )

    def event(day, present, leaver):
        return F.struct(
            F.col("department_id").alias("department_id"),
            F.year(day).alias("year"),
            present.cast("int").alias("present"),
            leaver.cast("int").alias("leaver"),
        )

    events = seq.select(
        F.inline(F.array(event(F.col("export_date"), F.lit(1), F.lit(0)), event(F.col("next_date"), F.lit(0), gone)))
    ).filter(F.col("year").isNotNull())
    totals = events.groupBy("department_id", "year").agg(
        F.sum("present").alias("total"), F.sum("leaver").alias("leavers")
    )
    joined = totals.filter(F.col("total") > 0).join(per_year, "year")
    avg = F.col("total") / F.col("snapshots")
    return joined.select(
        "department_id",
        F.col("year").cast("int").alias("year"),
        F.col("leavers").cast("bigint").alias("leavers"),
        avg.cast("double").alias("avg_headcount"),
        (F.col("leavers") / avg).alias("attrition_rate"),
    )


def attrition_rate_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly attrition per department: leavers over average headcount across that year's exports."""
    return attrition(all_snapshots(spark, sf_dir), calendar(spark, sf_dir))


ATTRITION_RATE_DEPARTMENT_SQL = (
    _W + _CAL_SQL
    + ", hc AS (SELECT export_date, department_id, count(*) AS h FROM snap GROUP BY ALL), "
    "ny AS (SELECT year(export_date) AS y, count(*) AS n FROM cal GROUP BY 1), "
    "av AS (SELECT department_id, year(export_date) AS y, sum(h) / any_value(ny.n) AS avg_headcount "
    "FROM hc JOIN ny ON year(hc.export_date) = ny.y GROUP BY department_id, year(export_date)), "
    "lv AS (SELECT p.department_id, year(c.export_date) AS y, count(*) AS leavers FROM cal c "
    "JOIN snap p ON p.export_date = c.prev_date LEFT JOIN snap n ON n.export_date = c.export_date "
    "AND n.employee_id = p.employee_id WHERE n.employee_id IS NULL GROUP BY p.department_id, year(c.export_date)) "
    "SELECT av.department_id, CAST(av.y AS INTEGER) AS year, coalesce(lv.leavers, 0) AS leavers, "
    "CAST(av.avg_headcount AS DOUBLE) AS avg_headcount, coalesce(lv.leavers, 0) / av.avg_headcount AS attrition_rate "
    "FROM av LEFT JOIN lv ON av.department_id IS NOT DISTINCT FROM lv.department_id AND av.y = lv.y "
    "WHERE av.avg_headcount > 0"
)


def hire_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hiring year: employees ever seen, those still employed at the latest export, and the ratio."""
    snaps = all_snapshots(spark, sf_dir)
    latest = F.lit(latest_snapshot_date(spark, sf_dir)).cast("date")
    per_employee = snaps.groupBy("employee_id").agg(
        F.min_by("hire_date", F.when(F.col("hire_date").isNotNull(), F.col("export_date"))).alias("hire_date"),
        F.max("export_date").alias("last_seen"),
    )
    return (
        per_employee.groupBy(F.year("hire_date").cast("int").alias("hire_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("seen"),
            F.count(F.when(F.col("last_seen") == latest, 1)).cast("bigint").alias("retained"),
        )
        .withColumn("retention", F.col("retained").cast("double") / F.col("seen").cast("double"))
    )


HIRE_COHORT_RETENTION_SQL = (
    _W
    + ", e AS (SELECT employee_id, arg_min(hire_date, export_date) FILTER (WHERE hire_date IS NOT NULL) AS hire_date, "
    "max(export_date) AS last_seen FROM snap GROUP BY employee_id) "
    "SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS seen, "
    "count(*) FILTER (WHERE last_seen = (SELECT max(export_date) FROM snap)) AS retained, "
    "CAST(count(*) FILTER (WHERE last_seen = (SELECT max(export_date) FROM snap)) AS DOUBLE) / count(*) AS retention "
    "FROM e GROUP BY ALL"
)


# --------------------------------------------------------------------------- current employees


def salary_stats_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per department: employees, salaries, range, mean and exact median of current salaries."""
    cur = current_employees(spark, sf_dir)
    return cur.groupBy("department_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count("salary").cast("bigint").alias("salaries"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.median("salary").cast("double").alias("median_salary"),
    )


SALARY_STATS_DEPARTMENT_SQL = (
    _W
    + " SELECT department_id, count(*) AS employees, count(salary) AS salaries, min(salary) AS min_salary, "
    "max(salary) AS max_salary, CAST(avg(salary) AS DOUBLE) AS avg_salary, "
    "CAST(quantile_cont(CAST(salary AS DOUBLE), 0.5) AS DOUBLE) AS median_salary FROM latest GROUP BY department_id"
)


def tenure_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees by completed years of service at the latest export."""
    cur = current_employees(spark, sf_dir)
    return headcount(cur.select(completed_years("hire_date", "export_date").alias("tenure_years")), "tenure_years", "employees")


_LEAP = "((year(export_date) % 4 = 0 AND year(export_date) % 100 <> 0) OR year(export_date) % 400 = 0)"
TENURE_DISTRIBUTION_SQL = (
    _W
    + ", t AS (SELECT CASE WHEN hire_date IS NULL THEN NULL ELSE CAST(year(export_date) - year(hire_date) - "
    "CASE WHEN month(export_date) * 100 + day(export_date) < month(hire_date) * 100 + "
    f"CASE WHEN month(hire_date) = 2 AND day(hire_date) = 29 AND NOT {_LEAP} THEN 28 ELSE day(hire_date) END "
    "THEN 1 ELSE 0 END AS INTEGER) END AS tenure_years FROM latest) "
    "SELECT tenure_years, count(*) AS employees FROM t GROUP BY tenure_years"
)


def headcount_department_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current headcount for every listed department (0 when empty), plus unlisted ones found in silver."""
    counts = headcount(current_employees(spark, sf_dir), "department_id")
    depts = read_input(spark, sf_dir, "departments").select("department_id", "department_name")
    joined = depts.join(counts, depts["department_id"] == counts["department_id"].cast("bigint"), "full_outer")
    return joined.select(
        F.coalesce(depts["department_id"], counts["department_id"].cast("bigint")).alias("department_id"),
        depts["department_name"],
        F.coalesce(counts["headcount"], F.lit(0)).cast("bigint").alias("headcount"),
    )


HEADCOUNT_DEPARTMENT_NAMED_SQL = (
    _W
    + ", h AS (SELECT CAST(department_id AS BIGINT) AS department_id, count(*) AS headcount FROM latest GROUP BY 1) "
    "SELECT d.department_id, d.department_name, coalesce(h.headcount, 0) AS headcount FROM departments d "
    "LEFT JOIN h ON h.department_id = d.department_id "
    "UNION ALL SELECT h.department_id, NULL, h.headcount FROM h "
    "WHERE h.department_id IS NULL OR h.department_id NOT IN (SELECT department_id FROM departments)"
)


def duplicate_email_handles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail handles (compared in upper case) shared by two or more current employees."""
    cur = current_employees(spark, sf_dir).filter(F.col("email").isNotNull())
    return (
        cur.groupBy(F.upper("email").alias("email"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("employees"))
        .filter(F.col("employees") >= 2)
    )


DUPLICATE_EMAIL_HANDLES_SQL = (
    _W + " SELECT upper(email) AS email, count(*) AS employees FROM latest WHERE email IS NOT NULL "
    "GROUP BY upper(email) HAVING count(*) >= 2"
)


def orphaned_manager_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees whose manager is not a current employee."""
    cur = current_employees(spark, sf_dir)
    ids = cur.select(F.col("employee_id").alias("manager_id"))
    return (
        cur.filter(F.col("manager_id").isNotNull())
        .join(ids, "manager_id", "left_anti")
        .select("employee_id", "manager_id", "department_id")
    )


ORPHANED_MANAGER_REFS_SQL = (
    _W + " SELECT employee_id, manager_id, department_id FROM latest WHERE manager_id IS NOT NULL "
    "AND manager_id NOT IN (SELECT employee_id FROM latest)"
)


def headcount_by_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current headcount and mean salary per job code."""
    cur = current_employees(spark, sf_dir)
    return cur.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.avg("salary").cast("double").alias("avg_salary"),
    )


HEADCOUNT_BY_JOB_SQL = (
    _W + " SELECT job_id, count(*) AS employees, CAST(avg(salary) AS DOUBLE) AS avg_salary FROM latest GROUP BY job_id"
)


def snapshot_diff(snaps: DataFrame, a, b) -> DataFrame:
    """Employees who joined, left or changed attributes between export dates ``a`` and ``b``."""
    left = snaps.filter(F.col("export_date") == F.lit(a).cast("date")).alias("a")
    right = snaps.filter(F.col("export_date") == F.lit(b).cast("date")).alias("b")
    joined = left.join(right, F.col("a.employee_id") == F.col("b.employee_id"), "full_outer")
    names = F.concat_ws(
        ",",
        *[F.when(null_safe_differs(F.col(f"a.{c}"), F.col(f"b.{c}")), F.lit(c)) for c in ATTRIBUTE_COLUMNS],
    )
    change = (
        F.when(F.col("a.employee_id").isNull(), F.lit("joined"))
        .when(F.col("b.employee_id").isNull(), F.lit("left"))
        .when(names != "", F.lit("changed"))
    )
    return (
        joined.select(
            F.coalesce("a.employee_id", "b.employee_id").alias("employee_id"),
            change.alias("change"),
            F.when(change == "changed", names).alias("changed_columns"),
        )
        .filter(F.col("change").isNotNull())
    )


def snapshot_diff_employees(spark: SparkSession, sf_dir: str, a=None, b=None) -> DataFrame:
    """Compare two export dates employee by employee (default: the two latest exports)."""
    snaps = all_snapshots(spark, sf_dir)
    if a is None or b is None:
        dates = [r[0] for r in calendar(spark, sf_dir).orderBy(F.desc("export_date")).limit(2).collect()]
        b = b if b is not None else dates[0]
        a = a if a is not None else dates[-1]
    return snapshot_diff(snaps, a, b)


SNAPSHOT_DIFF_EMPLOYEES_SQL = (
    _W
    + ", bd AS (SELECT max(export_date) AS d FROM snap), "
    "ad AS (SELECT max(export_date) AS d FROM snap WHERE export_date < (SELECT d FROM bd)), "
    "a AS (SELECT * FROM snap WHERE export_date = (SELECT d FROM ad)), "
    "b AS (SELECT * FROM snap WHERE export_date = (SELECT d FROM bd)), "
    "x AS (SELECT coalesce(a.employee_id, b.employee_id) AS employee_id, a.employee_id IS NULL AS only_b, "
    "b.employee_id IS NULL AS only_a, nullif(concat_ws(',', "
    + ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in ATTRIBUTE_COLUMNS)
    + "), '') AS cols FROM a FULL OUTER JOIN b ON a.employee_id = b.employee_id) "
    "SELECT employee_id, CASE WHEN only_b THEN 'joined' WHEN only_a THEN 'left' ELSE 'changed' END AS change, "
    "CASE WHEN only_a OR only_b THEN NULL ELSE cols END AS changed_columns FROM x "
    "WHERE only_a OR only_b OR cols IS NOT NULL"
)


# --------------------------------------------------------------------------- approximate statistics


def approx_distinct_employees_department(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees ever seen per department (HyperLogLog++), and exact row counts.

    The sketch is merged map-side, so a department holding a large share of
    all rows costs no more shuffle than a small one.
    """
    rows = typed(spark, sf_dir).filter(F.col("employee_id").isNotNull())
    return rows.groupBy("department_id").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("approx_employees"),
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
    )


def approx_salary_quantiles_department(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated salary quartiles per department for current employees (rank error about 1/accuracy)."""
    cur = current_employees(spark, sf_dir).filter(F.col("salary").isNotNull())
    q = F.percentile_approx(F.col("salary").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return cur.groupBy("department_id").agg(F.count(F.lit(1)).cast("bigint").alias("salaries"), q.alias("q")).select(
        "department_id",
        "salaries",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


# --------------------------------------------------------------------------- silver maintained by merge

UPSERT_STATE_COLUMNS = (
    "export_date",
    "employee_id",
    *ATTRIBUTE_COLUMNS,
    "first_seen_export",
    "last_changed_export",
    "is_current",
)


def merge_exports(state: DataFrame | None, new_snaps: DataFrame, newest=None) -> DataFrame:
    """Merge one or more new exports, in export_date order, into the silver merge state.

    The state keeps one row per employee ever seen: the values of the last
    export containing them, ``first_seen_export``, ``last_changed_export`` and
    ``is_current`` (present in the newest merged export). Leavers stay in the
    state with ``is_current = false``, so an employee who returns keeps the
    earliest ``first_seen_export`` and is compared with their last values.
    Exports at or before the newest merged date are ignored, so merging an
    export twice changes nothing. Per employee this is a window over the
    previous state row plus the new snapshots, partitioned by employee_id.
    """
    if state is not None:
        merged_until = state.select(F.max("export_date")).first()[0]
        if merged_until is not None:
            new_snaps = new_snaps.filter(F.col("export_date") > F.lit(merged_until))
        prior = state.select(
            "export_date", "employee_id", *ATTRIBUTE_COLUMNS, "first_seen_export", "last_changed_export",
            F.lit(True).alias("_prior"),
        )
    else:
        prior = None
    incoming = new_snaps.select(
        "export_date", "employee_id", *ATTRIBUTE_COLUMNS,
        F.lit(None).cast("date").alias("first_seen_export"),
        F.lit(None).cast("date").alias("last_changed_export"),
        F.lit(False).alias("_prior"),
    )
    rows = incoming if prior is None else prior.unionByName(incoming)
    if newest is None:
        newest = rows.select(F.max("export_date")).scalar()
    w = Window.partitionBy("employee_id").orderBy("export_date")
    seq = rows.withColumns({f"prev_{c}": F.lag(c).over(w) for c in ATTRIBUTE_COLUMNS}).withColumn(
        "_has_prev", F.lag("export_date").over(w).isNotNull()
    )
    changed = F.lit(False)
    for c in ATTRIBUTE_COLUMNS:
        changed = changed | null_safe_differs(c, f"prev_{c}")
    event = F.when(~F.col("_prior") & F.col("_has_prev") & changed, F.col("export_date"))
    per_employee = seq.groupBy("employee_id").agg(
        F.max_by(F.struct("export_date", *ATTRIBUTE_COLUMNS), F.col("export_date")).alias("last"),
        F.min(F.coalesce("first_seen_export", "export_date")).alias("first_seen_export"),
        F.max(event).alias("_changed_at"),
        F.max("last_changed_export").alias("_prior_changed"),
    )
    return per_employee.select(
        F.col("last.export_date").alias("export_date"),
        "employee_id",
        *[F.col(f"last.{c}").alias(c) for c in ATTRIBUTE_COLUMNS],
        "first_seen_export",
        F.coalesce("_changed_at", "_prior_changed", "first_seen_export").alias("last_changed_export"),
        (F.col("last.export_date") == F.lit(newest)).alias("is_current"),
    )


def silver_from_state(state: DataFrame) -> DataFrame:
    """Current silver rows of the merge state (leavers removed)."""
    return state.filter(F.col("is_current")).drop("is_current")


def silver_employee_upsert(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Maintain silver by merging the exports in date order; return the current rows."""
    path = path or new_workspace(spark, "upsert") + "/silver_state"
    newest = latest_snapshot_date(spark, sf_dir)
    state = merge_exports(None, all_snapshots(spark, sf_dir), newest)
    write_parquet(state, path)
    return silver_from_state(spark.read.parquet(path))


SILVER_EMPLOYEE_UPSERT_SQL = (
    _W
    + ", s AS (SELECT snap.*, row_number() OVER w AS rn, "
    + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in ATTRIBUTE_COLUMNS)
    + " FROM snap WINDOW w AS (PARTITION BY employee_id ORDER BY export_date)), "
    f"e AS (SELECT employee_id, min(export_date) AS first_seen_export, max(export_date) FILTER (WHERE rn > 1 AND "
    f"({_ATTR_CHANGED_SQL})) AS changed_at FROM s GROUP BY employee_id) "
    "SELECT latest.*, e.first_seen_export, coalesce(e.changed_at, e.first_seen_export) AS last_changed_export "
    "FROM latest JOIN e USING (employee_id)"
)


# --------------------------------------------------------------------------- cost centres


def headcount_by_cost_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current headcount rolled up from departments to their cost centres.

    One row per cost centre of the department list, with its number of
    listed departments and current employees (0 if none), plus one row with
    a NULL cost centre for employees whose department is NULL or not listed.
    Employees are counted per department first, so the join is between two
    department-sized tables.
    """
    counts = headcount(current_employees(spark, sf_dir), "department_id")
    counts = counts.select(F.col("department_id").cast("bigint").alias("department_id"), "headcount")
    depts = read_input(spark, sf_dir, "departments").select("department_id", "cost_center")
    joined = depts.join(counts, depts["department_id"] == counts["department_id"], "full_outer").select(
        depts["cost_center"], depts["department_id"].alias("listed"), F.coalesce(counts["headcount"], F.lit(0)).alias("h")
    )
    return joined.groupBy("cost_center").agg(
        F.count("listed").cast("bigint").alias("departments"),
        F.sum("h").cast("bigint").alias("headcount"),
    )


HEADCOUNT_BY_COST_CENTER_SQL = (
    _W
    + ", h AS (SELECT CAST(department_id AS BIGINT) AS department_id, count(*) AS n FROM latest GROUP BY 1) "
    "SELECT cost_center, count(DISTINCT d.department_id) AS departments, coalesce(sum(h.n), 0) AS headcount "
    "FROM departments d LEFT JOIN h ON h.department_id = d.department_id GROUP BY cost_center "
    "UNION ALL SELECT NULL, 0, sum(n) FROM h WHERE department_id IS NULL OR department_id NOT IN "
    "(SELECT department_id FROM departments) HAVING count(*) > 0"
)


# --------------------------------------------------------------------------- returns after an absence


def rehire_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every return of an employee after missing one or more exports.

    One row per (employee_id, returned_at): ``left_after`` is the last export
    containing the employee before the gap, ``returned_at`` the export they
    reappear in, and ``exports_missed`` the number of exports between them.
    Uses the per-employee sequence and the export calendar's running number.
    """
    cal = calendar(spark, sf_dir)
    seq = employee_sequence(all_snapshots(spark, sf_dir).select("employee_id", "export_date"))
    numbered = seq.join(cal.select("export_date", "prev_date", F.col("seq").alias("n")), "export_date").join(
        cal.select(F.col("export_date").alias("emp_prev_date"), F.col("seq").alias("prev_n")), "emp_prev_date"
    )
    returned = F.col("emp_prev_date") != F.col("prev_date")
    return numbered.filter(returned).select(
        "employee_id",
        F.col("emp_prev_date").alias("left_after"),
        F.col("export_date").alias("returned_at"),
        (F.col("n") - F.col("prev_n") - 1).cast("int").alias("exports_missed"),
    )


REHIRE_GAPS_SQL = (
    _W
    + ", d AS (SELECT export_date, row_number() OVER (ORDER BY export_date) AS n FROM (SELECT DISTINCT export_date FROM snap)), "
    "s AS (SELECT employee_id, export_date, lag(export_date) OVER (PARTITION BY employee_id ORDER BY export_date) AS prev "
    "FROM snap) "
    "SELECT s.employee_id, s.prev AS left_after, s.export_date AS returned_at, CAST(a.n - b.n - 1 AS INTEGER) AS exports_missed "
    "FROM s JOIN d a ON a.export_date = s.export_date JOIN d b ON b.export_date = s.prev WHERE a.n - b.n > 1"
)
