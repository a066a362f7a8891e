"""Versioned roster table: replay of recorded write commands, time travel and history.

``roster_writes`` is a log of write commands: one row per row of a command's
batch, with the command's number, time, operation, batch columns and whether
it asked for schema evolution. Replaying it applies every command, in order,
to a :class:`~lakeshore.operators.versions.VersionedTable`; commands that
carry unknown columns without evolution are rejected and make no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.versions import VersionedTable
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_if_exists, read_input

ROSTER_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

# Every column a roster command may carry, in the order results list them.
ROSTER_COLUMNS = ("id", "name", "country", "bad_column")

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("write_seq", T.IntegerType()),
        T.StructField("operation", T.StringType()),
        T.StructField("merge_schema", T.BooleanType()),
        T.StructField("unknown_columns", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("version", T.IntegerType()),
    ]
)


def command_log(writes: DataFrame) -> list:
    """One row per command (number, time, operation, columns, evolution flag, batch size), in order.

    This is the table's commit log: one small row per command, read on the
    driver to drive the replay. The batch rows themselves stay on executors.
    """
    rows = (
        writes.groupBy("write_seq")
        .agg(
            F.first("written_at").alias("written_at"),
            F.first("operation").alias("operation"),
            F.first("batch_columns").alias("batch_columns"),
            F.first("merge_schema").alias("merge_schema"),
            F.count(F.lit(1)).alias("batch_rows"),
        )
        .collect()
    )
    return sorted(rows, key=lambda r: r["write_seq"])


def stage_commands(writes: DataFrame, path: str) -> DataFrame:
    """Store the command rows partitioned by command number, so each command reads only its rows."""
    writes.hint("rebalance", "write_seq").write.mode("overwrite").partitionBy("write_seq").parquet(path)
    return writes.sparkSession.read.schema(writes.schema).parquet(path)


REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("write_seq", T.IntegerType()),
        T.StructField("operation", T.StringType()),
        T.StructField("merge_schema", T.BooleanType()),
        T.StructField("unknown_columns", T.StringType()),
    ]
)


def rejections(spark: SparkSession, table_path: str) -> DataFrame:
    """Commands rejected by schema enforcement at ``table_path``."""
    df = read_if_exists(spark, f"{table_path}/_rejected")
    return df if df is not None else spark.createDataFrame([], REJECTION_SCHEMA)


def applied_commands(spark: SparkSession, table: VersionedTable) -> set[int]:
    """Command numbers already applied (audited versions) or rejected at the table."""
    accepted = {r["source_seq"] for r in table.history().select("source_seq").collect()}
    rejected = {r["write_seq"] for r in rejections(spark, table.path).select("write_seq").collect()}
    return accepted | rejected


def command_outcomes(spark: SparkSession, table: VersionedTable, commands: list) -> DataFrame:
    """Every command: operation, evolution flag, unknown columns, accepted or not, and its version.

    Accepted commands come from the table's audit (the columns a version
    added are its unknown columns); rejected ones from the rejection log.
    """
    history = table.history()
    names = F.from_json(F.col("schema_json"), "struct<fields: array<struct<name: string>>>")["fields"]["name"]
    # One row per version: ordering the audit in one partition is intended.
    before = F.lag(names).over(Window.orderBy("version"))
    initial = F.array(*[F.lit(n) for n in ROSTER_SCHEMA.names])
    added = F.array_except(names, F.coalesce(before, initial))
    flags = spark.createDataFrame(
        [(int(c["write_seq"]), bool(c["merge_schema"])) for c in commands], "write_seq int, merge_schema boolean"
    )
    accepted = history.select(
        F.col("source_seq").alias("write_seq"),
        "operation",
        F.when(F.size(added) > 0, F.concat_ws(",", added)).alias("unknown_columns"),
        F.lit(True).alias("accepted"),
        F.col("version").cast("int").alias("version"),
    ).join(flags, "write_seq", "left")
    rejected = rejections(spark, table.path).select(
        "write_seq",
        "operation",
        "unknown_columns",
        F.lit(False).alias("accepted"),
        F.lit(None).cast("int").alias("version"),
        "merge_schema",
    )
    return accepted.unionByName(rejected).select(*OUTCOME_SCHEMA.names)


def replay(spark: SparkSession, writes: DataFrame, table_path: str, stage: bool = True) -> VersionedTable:
    """Apply the commands of ``writes`` in order to the versioned table at ``table_path``.

    Commands the table has already applied (audited) or rejected are
    skipped, so running the replay again applies no command twice. The
    pending commands are decided on the driver from the command log; the
    rejections are recorded first and the new versions are written with a
    fixed number of jobs, their audit rows last, so a failed run leaves no
    command applied in part. With ``stage`` the pending rows are first stored
    partitioned by command number, so the apply step reads each command's
    rows by partition pruning; callers whose rows are already stored pass
    ``stage=False``.
    """
    table = VersionedTable(spark, table_path, ROSTER_SCHEMA)
    done = applied_commands(spark, table)
    pending = [c for c in command_log(writes) if c["write_seq"] not in done]
    if not pending:
        return table
    commands = [
        {
            "seq": int(c["write_seq"]),
            "operation": c["operation"],
            "columns": list(c["batch_columns"]),
            "merge_schema": bool(c["merge_schema"]),
            "written_at": c["written_at"],
            "batch_rows": int(c["batch_rows"]),
        }
        for c in pending
    ]
    plan, outcomes = table.plan_log(commands, writes.schema)
    by_seq = {c["seq"]: c for c in commands}
    rejected = [
        (seq, by_seq[seq]["operation"], by_seq[seq]["merge_schema"], unknown)
        for seq, version, unknown in outcomes
        if version is None
    ]
    if rejected:
        spark.createDataFrame(rejected, REJECTION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{table_path}/_rejected"
        )
    if plan:
        rows = writes.filter(F.col("write_seq").isin([p["seq"] for p in plan]))
        if stage:
            folder = f"{table_path}/_staged/{pending[0]['write_seq']}-{pending[-1]['write_seq']}"
            rows = stage_commands(rows, folder)
        table.apply_plan(plan, rows, key="id", seq_col="write_seq")
    return table


def replayed(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> VersionedTable:
    """Replay the roster write log of an input folder into a fresh (or given) table."""
    table_path = table_path or new_workspace(spark, "roster") + "/roster"
    return replay(spark, read_input(spark, sf_dir, "roster_writes"), table_path)


# --------------------------------------------------------------------------- queries


def roster_versioned_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The roster after every accepted command, as written by the replay."""
    return replayed(spark, sf_dir).read()


def roster_current_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The roster at its newest version, ordered by id."""
    return replayed(spark, sf_dir).read().orderBy("id")


def roster_overwrite_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The roster exactly as its latest accepted overwrite wrote it."""
    table = replayed(spark, sf_dir)
    last = table.history().filter(F.col("operation") == "OVERWRITE").select(F.max("version")).first()[0]
    return table.read(version=last)


def roster_update_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per accepted update: rows it changed and batch ids that matched nothing."""
    history = replayed(spark, sf_dir).history()
    return history.filter(F.col("operation") == "UPDATE").select(
        "version", F.col("source_seq").alias("write_seq"), "matched_rows", "unmatched_ids"
    )


def columns_of(schema_json_col: str = "schema_json"):
    """The column names of a recorded schema, joined by ","."""
    parsed = F.from_json(F.col(schema_json_col), "struct<fields: array<struct<name: string, type: string>>>")
    return F.concat_ws(",", parsed["fields"]["name"])


def roster_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted writes, newest first: operation, time, batch size and the schema after each."""
    history = replayed(spark, sf_dir).history()
    return history.select(
        "version",
        F.col("source_seq").alias("write_seq"),
        "written_at",
        "operation",
        "batch_rows",
        columns_of().alias("columns_after"),
    ).orderBy(F.desc("version"))


def roster_as_of_version(spark: SparkSession, sf_dir: str, version: int = 0) -> DataFrame:
    """The roster as it was at a version (default: the first one)."""
    return replayed(spark, sf_dir).read(version=version)


def roster_as_of_timestamp(spark: SparkSession, sf_dir: str, ts=None) -> DataFrame:
    """The roster as it was at a time (default: halfway between the first and last write)."""
    table = replayed(spark, sf_dir)
    if ts is None:
        bounds = table.history().agg(F.min("written_at"), F.max("written_at")).first()
        ts = bounds[0] + (bounds[1] - bounds[0]) / 2
    return table.read(timestamp=ts)


def roster_append_enforced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every write command: accepted or rejected by schema enforcement, with the unknown columns."""
    writes = read_input(spark, sf_dir, "roster_writes")
    table = replay(spark, writes, new_workspace(spark, "roster") + "/roster")
    return command_outcomes(spark, table, command_log(writes))


def roster_append_evolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The roster schema at every version: one row per (version, column) in schema order."""
    history = replayed(spark, sf_dir).history()
    parsed = F.from_json(F.col("schema_json"), "struct<fields: array<struct<name: string, type: string>>>")
    return history.select("version", F.posexplode(parsed["fields"]).alias("pos", "field")).select(
        "version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("field.name").alias("column_name"),
        F.upper(F.regexp_replace(F.col("field.type"), "^long$", "bigint")).alias("data_type"),
    )


def version_diff(a_rows: DataFrame, b_rows: DataFrame, columns=ROSTER_COLUMNS) -> DataFrame:
    """Distinct rows whose count differs between two versions, with the difference.

    Missing columns are NULL; NULL equals NULL. One aggregation over both
    versions' rows, so no join on nullable columns is needed.
    """

    def full(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            *[(F.col(c) if c in df.columns else F.lit(None).cast("bigint" if c == "id" else "string")).alias(c) for c in columns],
            F.lit(side).alias("_side"),
        )

    both = full(a_rows, 0).unionByName(full(b_rows, 1))
    counts = both.groupBy(*columns).agg(
        F.sum(F.when(F.col("_side") == 0, 1).otherwise(0)).alias("_a"),
        F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_b"),
    )
    return counts.filter(F.col("_a") != F.col("_b")).select(
        F.when(F.col("_b") > F.col("_a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *columns,
        F.abs(F.col("_b") - F.col("_a")).cast("bigint").alias("copies"),
    )


def roster_version_diff(spark: SparkSession, sf_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Rows added and removed between two versions (default: the newest and the one before)."""
    table = replayed(spark, sf_dir)
    latest = table.latest_version()
    b = latest if b is None else b
    a = max(b - 1, 0) if a is None else a
    return version_diff(table.read(version=a), table.read(version=b))

