"""Bronze, silver and gold jobs over the landed employee exports.

Each job takes the folder that holds the input tables (``staff_exports`` and
friends) and returns a DataFrame. Jobs that maintain a table return what they
wrote.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.cleaning import DEFAULT_PIVOT_YEAR
from lakeshore.operators.layers import (
    ATTRIBUTE_COLUMNS,
    SILVER_COLUMNS,
    headcount,
    latest_export,
    latest_export_files,
    normalize_missing,
    snapshots,
    typed_exports,
    with_export_date,
)
from lakeshore.plans.export_sql import EXPORT_LAYERS_SQL
from lakeshore.session import new_schema_name, new_workspace
from lakeshore.sources.exports import (
    EXPORT_COLUMNS,
    LANDED_SCHEMA,
    LANDING_COLUMNS,
    read_export_csv,
    read_landed_exports,
    table_path,
)
from lakeshore.sources.releases import Release
from lakeshore.sources.tables import file_layout, publish_table, write_parquet

BRONZE_SCHEMA = T.StructType([T.StructField("export_date", T.DateType()), *LANDED_SCHEMA.fields])


def landed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed export rows of an input folder."""
    return read_landed_exports(spark, table_path(sf_dir, "staff_exports"))


#: Session setting that names the schema with typed exports stored by :func:`store_typed_exports`.
STORED_EXPORTS = "lakeshore.typed_exports.schema"


def store_typed_exports(spark: SparkSession, sf_dir: str, schema: str) -> str:
    """Store the cleaned and typed exports as a table, so that jobs needn't type them again; returns its name.

    Only deliveries that landed since the last call are read and added. Set
    ``STORED_EXPORTS`` to ``schema`` to let all jobs over ``sf_dir`` read the
    table instead of the raw text.
    """
    release, source, rows = Release(spark, schema), table_path(sf_dir, "staff_exports"), landed(spark, sf_dir)
    if release.note:
        stored = json.loads(release.note)
        if stored["source"] != source:
            raise ValueError(f"{schema} holds the exports of {stored['source']}")
        rows = rows.filter(F.col("loaded_at") > F.lit(dt.datetime.fromisoformat(stored["until"])).cast("timestamp_ntz"))
    newest = rows.agg(F.max("loaded_at")).first()[0]
    if newest is not None:
        until = F.lit(newest).cast("timestamp_ntz")
        release.add("typed_exports", typed_exports(rows.filter(F.col("loaded_at") <= until)), ["export_date"])
        release.publish(json.dumps({"source": source, "until": newest.isoformat()}))
    return f"{schema}.typed_exports"


def typed(spark: SparkSession, sf_dir: str, pivot_year: int = DEFAULT_PIVOT_YEAR) -> DataFrame:
    """Cleaned and typed export rows of an input folder, from the stored table if the session names one for it."""
    schema = spark.conf.get(STORED_EXPORTS, None)
    if schema and pivot_year == DEFAULT_PIVOT_YEAR:
        note = Release(spark, schema).note
        if note and json.loads(note)["source"] == table_path(sf_dir, "staff_exports"):
            return spark.table(f"{schema}.typed_exports")
    return typed_exports(landed(spark, sf_dir), pivot_year)


def current_employees(spark: SparkSession, sf_dir: str, as_of=None) -> DataFrame:
    """Silver: the latest whole export, one row per employee."""
    return latest_export(typed(spark, sf_dir), as_of)


# --------------------------------------------------------------------------- bronze


def write_bronze(landed_rows: DataFrame, bronze_path: str) -> None:
    """Write landed rows to the bronze table, partitioned by export date.

    Only the export dates present in the input are replaced, so running the
    job again over the same input leaves the same rows, never twice as many.
    """
    write_parquet(with_export_date(landed_rows), bronze_path, ["export_date"], dynamic=True)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the bronze table in its declared column order."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).select(*BRONZE_SCHEMA.names)


def bronze_export_ingest(spark: SparkSession, sf_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Load every landed export row into the bronze table keyed by export date."""
    bronze_path = bronze_path or new_workspace(spark, "bronze") + "/bronze"
    write_bronze(landed(spark, sf_dir), bronze_path)
    return read_bronze(spark, bronze_path)


BRONZE_EXPORT_INGEST_SQL = (
    f"SELECT CAST(try_strptime(nullif(regexp_extract(source_file, '([0-9]{{8}})[^/]*$', 1), ''), '%Y%m%d') AS DATE) "
    f"AS export_date, {', '.join(LANDING_COLUMNS + EXPORT_COLUMNS)} FROM staff_exports"
)


# --------------------------------------------------------------------------- silver


def silver_missing_markers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export text with padding stripped and missing markers as NULL."""
    return normalize_missing(landed(spark, sf_dir))


SILVER_MISSING_MARKERS_SQL = (
    "WITH " + EXPORT_LAYERS_SQL + f" SELECT {', '.join(LANDING_COLUMNS + EXPORT_COLUMNS)} FROM clean"
)


def silver_typed_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned export rows with silver types; values that fail become NULL."""
    return typed(spark, sf_dir)


SILVER_TYPED_CAST_SQL = "WITH " + EXPORT_LAYERS_SQL + " SELECT * FROM typed"


def silver_latest_export(spark: SparkSession, sf_dir: str, as_of=None) -> DataFrame:
    """Current employees: the latest whole export (at most ``as_of``), one row per employee."""
    return current_employees(spark, sf_dir, as_of)


SILVER_LATEST_EXPORT_SQL = "WITH " + EXPORT_LAYERS_SQL + " SELECT * FROM latest"


def export_file_read(spark: SparkSession, sf_dir: str, export_date=None) -> DataFrame:
    """Raw rows of one dated export (default: the greatest date in any file name).

    Every file and delivery of that date is kept, repeats included. The
    date's files are named in the scan filter (from the one-row-per-file
    list), so Parquet skips the row groups of other exports.
    """
    bronze = with_export_date(landed(spark, sf_dir))
    files = bronze.select("source_file", "export_date").filter(F.col("export_date").isNotNull()).distinct()
    if export_date is None:
        latest, names = latest_export_files(bronze)
    else:
        latest = F.lit(export_date).cast("date")
        names = sorted(r[0] for r in files.filter(F.col("export_date") == latest).collect())
    if not names:
        return bronze.limit(0).select(*LANDING_COLUMNS, *EXPORT_COLUMNS)
    return (
        bronze.filter(F.col("source_file").isin(names))
        .filter(F.col("export_date") == latest)
        .select(*LANDING_COLUMNS, *EXPORT_COLUMNS)
    )


EXPORT_FILE_READ_SQL = (
    f"SELECT {', '.join(LANDING_COLUMNS + EXPORT_COLUMNS)} FROM staff_exports WHERE "
    f"CAST(try_strptime(nullif(regexp_extract(source_file, '([0-9]{{8}})[^/]*$', 1), ''), '%Y%m%d') AS DATE) = "
    f"(SELECT max(CAST(try_strptime(nullif(regexp_extract(source_file, '([0-9]{{8}})[^/]*$', 1), ''), '%Y%m%d') AS DATE)) "
    f"FROM staff_exports)"
)


# --------------------------------------------------------------------------- gold


def department_headcount(silver: DataFrame) -> DataFrame:
    """Gold: current employees per department (NULL department is one group)."""
    return headcount(silver, "department_id", type_name="int")


def manager_headcount(silver: DataFrame) -> DataFrame:
    """Gold: current direct reports per manager (NULL manager is one group)."""
    return headcount(silver, "manager_id", type_name="int")


def _publish_gold(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return spark.table(publish_table(spark, df, new_schema_name("gold"), table))


def gold_headcount_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count current employees per department and store it as a gold table."""
    return _publish_gold(spark, department_headcount(current_employees(spark, sf_dir)), "headcount_department")


GOLD_HEADCOUNT_DEPARTMENT_SQL = (
    "WITH " + EXPORT_LAYERS_SQL
    + " SELECT department_id, CAST(count(*) AS INTEGER) AS headcount FROM latest GROUP BY department_id"
)


def gold_headcount_manager(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count current direct reports per manager and store it as a gold table."""
    return _publish_gold(spark, manager_headcount(current_employees(spark, sf_dir)), "headcount_manager")


GOLD_HEADCOUNT_MANAGER_SQL = (
    "WITH " + EXPORT_LAYERS_SQL
    + " SELECT manager_id, CAST(count(*) AS INTEGER) AS headcount FROM latest GROUP BY manager_id"
)


# --------------------------------------------------------------------------- the whole refresh


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Landed export rows from a Parquet landing table, or else from a folder of CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return read_landed_exports(spark, path)
    return read_export_csv(spark, path)


def refresh_medallion(spark: SparkSession, exports_path: str, target_schema: str, as_of=None) -> dict[str, str]:
    """Refresh bronze, silver and both gold tables from all exports now at ``exports_path``.

    ``exports_path`` is a Parquet landing table (``*.parquet``) or a folder of
    CSV exports. Bronze is written whole, so an export that was withdrawn
    leaves every layer; the later layers are derived from that bronze table.
    All four change in one step once they are written: a run that fails or
    stops before leaves the previous ones. Returns the table names.
    """
    release = Release(spark, target_schema)
    # a CSV file is read by one task and has one export date
    files = not exports_path.rstrip("/").endswith(".parquet")
    release.replace("bronze_exports", with_export_date(read_exports(spark, exports_path)), ["export_date"], files)
    _replace_employees(release, latest_export(typed_exports(release.table("bronze_exports")), as_of))
    return _layer_names(release.publish())


_LAYERS = {
    "bronze": "bronze_exports",
    "silver": "silver_employees",
    "gold_department": "gold_headcount_department",
    "gold_manager": "gold_headcount_manager",
}


def _layer_names(tables: dict[str, str]) -> dict[str, str]:
    return {layer: tables[table] for layer, table in _LAYERS.items() if table in tables}


def _replace_employees(release: Release, current: DataFrame) -> None:
    """Write silver, and both gold tables from it."""
    release.replace("silver_employees", current)
    employees = release.table("silver_employees")
    release.replace("gold_headcount_department", department_headcount(employees))
    release.replace("gold_headcount_manager", manager_headcount(employees))


def medallion_refresh(spark: SparkSession, sf_dir: str, target_schema: str | None = None) -> DataFrame:
    """Run the whole refresh and return the silver table it wrote."""
    target_schema = target_schema or new_schema_name("hr")
    out = refresh_medallion(spark, table_path(sf_dir, "staff_exports"), target_schema)
    return spark.table(out["silver"]).select(*SILVER_COLUMNS)


MEDALLION_REFRESH_SQL = SILVER_LATEST_EXPORT_SQL


# --------------------------------------------------------------------------- daily refresh

REFRESHES_SCHEMA = "landing_day date, export_date date, headcount long, inserted long, updated long, deleted long"


def _changes(before: DataFrame | None, after: DataFrame) -> tuple[int, int, int, int]:
    """Employees now, and those inserted, updated and deleted since ``before``."""
    if before is None:
        count = after.count()
        return count, count, 0, 0
    row = F.struct(*ATTRIBUTE_COLUMNS)
    both = before.select("employee_id", row.alias("old")).join(after.select("employee_id", row.alias("new")), "employee_id", "full")
    return both.agg(
        F.count("new"), F.expr("count_if(old IS NULL)"), F.expr("count_if(old != new)"), F.expr("count_if(new IS NULL)")).first()


def refresh_day(release: Release, staged: str, landing_day: dt.date, landed_export: dt.date | None) -> None:
    """Bring the four tables up to date with the rows that landed on one day.

    The day's rows, staged before, are added to bronze. Silver and gold only change if these
    reach ``landed_export``, their latest export with employees: then it is read
    from bronze and replaces them, so leavers are gone. What changed is noted
    with the release.
    """
    release.add_staged("bronze_exports", staged, landing_day)
    before, last = release.table("silver_employees"), json.loads(release.note) if release.note else {}
    shown, counts = last.get("export_date"), (last.get("headcount", 0), 0, 0, 0)
    if landed_export is not None and (shown is None or landed_export.isoformat() >= shown):
        shown = landed_export.isoformat()
        export = release.table("bronze_exports").filter(F.col("export_date") == F.lit(landed_export))
        _replace_employees(release, snapshots(typed_exports(export)))
        counts = _changes(before, release.table("silver_employees"))
    elif before is None:
        _replace_employees(release, snapshots(typed_exports(release.table("bronze_exports")).limit(0)))
    numbers = dict(zip(("headcount", "inserted", "updated", "deleted"), counts))
    release.publish(json.dumps({"landing_day": landing_day.isoformat(), "export_date": shown, **numbers}))


def medallion_daily_refresh(spark: SparkSession, sf_dir: str, target_schema: str | None = None) -> DataFrame:
    """Refresh all four tables after each day on which exports landed, and return what each refresh changed.

    Goes on after the last day that ``target_schema`` has seen; only rows that
    landed since are read from the exports. They are written to bronze in one pass,
    where no reader sees a day's rows before its refresh is complete.
    """
    release = Release(spark, target_schema or new_schema_name("hr"))
    rows = landed(spark, sf_dir)
    if release.note:
        next_day = dt.date.fromisoformat(json.loads(release.note)["landing_day"]) + dt.timedelta(days=1)
        rows = rows.filter(F.col("loaded_at") >= F.lit(next_day).cast("timestamp_ntz"))
    valid = F.when(F.col("employee_id").isNotNull(), F.col("export_date"))
    days = typed_exports(rows).groupBy(F.col("loaded_at").cast("date").alias("day")).agg(F.max(valid)).orderBy("day").collect()
    if days:
        dated = with_export_date(rows).withColumn("landing_day", F.col("loaded_at").cast("date"))
        staged = release.stage("bronze_exports", dated, "landing_day", ["export_date"])
    for day, export in days:
        refresh_day(release, staged, day, export)
    return spark.table(f"{release.schema}.releases").select(F.inline(F.array(F.from_json("note", REFRESHES_SCHEMA))))


DAILY_REFRESHES_SQL = (
    "WITH " + EXPORT_LAYERS_SQL + ", days AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS day FROM typed), "
    "shown AS (SELECT day, max(export_date) AS export_date FROM days LEFT JOIN typed ON CAST(loaded_at AS DATE) <= day "
    "AND employee_id IS NOT NULL GROUP BY day), "
    "silver AS (SELECT day, t.* FROM shown s JOIN typed t ON t.export_date = s.export_date AND CAST(loaded_at AS DATE) <= day "
    "AND employee_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY day, employee_id "
    "ORDER BY loaded_at DESC, line_no DESC, source_file DESC) = 1), "
    "steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days), "
    "old AS (SELECT s.day AS next, o.* FROM steps s JOIN silver o ON o.day = s.before), "
    f"compared AS (SELECT coalesce(n.day, o.next) AS day, n.day IS NOT NULL AS is_new, o.next IS NOT NULL AS is_old, "
    f"({', '.join('n.' + c for c in ATTRIBUTE_COLUMNS)}) IS DISTINCT FROM ({', '.join('o.' + c for c in ATTRIBUTE_COLUMNS)}) AS differs "
    "FROM silver n FULL JOIN old o ON n.day = o.next AND n.employee_id = o.employee_id) "
    "SELECT s.day AS landing_day, any_value(export_date) AS export_date, count(*) FILTER (is_new) AS headcount, "
    "count(*) FILTER (is_new AND NOT is_old) AS inserted, count(*) FILTER (is_new AND is_old AND differs) AS updated, "
    "count(*) FILTER (is_old AND NOT is_new) AS deleted FROM shown s LEFT JOIN compared c ON c.day = s.day GROUP BY s.day"
)


def table_file_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files behind the bronze table written from the exports: rows and bytes per file."""
    bronze_path = new_workspace(spark, "layout") + "/bronze"
    write_bronze(landed(spark, sf_dir), bronze_path)
    return file_layout(spark, bronze_path)


__all__ = [
    "bronze_export_ingest",
    "silver_missing_markers",
    "silver_typed_cast",
    "silver_latest_export",
    "export_file_read",
    "gold_headcount_department",
    "gold_headcount_manager",
    "medallion_refresh",
    "medallion_daily_refresh",
    "table_file_layout",
    "snapshots",
]
