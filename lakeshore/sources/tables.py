"""Stored tables: reading the input tables, publishing managed tables, file layout."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import ensure_schema


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when nothing was written at ``path`` yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write a DataFrame as Parquet; ``dynamic`` replaces only the partitions written.

    A partitioned write first rebalances the rows by the partition columns,
    so each table partition gets a few large files instead of one small file
    per task; adaptive execution still splits an oversized partition over
    several tasks, so a hot partition value does not land on one task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def publish_table(
    spark: SparkSession, df: DataFrame, schema: str, table: str, partition_by: list[str] | None = None
) -> str:
    """Create or replace ``schema.table``; returns that name.

    The rows go to a new managed table, ``<table>__<suffix>``, and the name is a
    view of it that changes in one step. So readers always find a table, and a
    failed write leaves the previous one. Superseded tables stay until their
    owner drops them; :func:`superseded_tables` lists them.
    """
    ensure_schema(spark, schema)
    name, rows = f"{schema}.{table}", f"{schema}.{table}__{uuid.uuid4().hex[:12]}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.format("parquet").partitionBy(*partition_by or []).saveAsTable(rows)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{table}` AS SELECT {columns} FROM {rows}")
    return name


def superseded_tables(spark: SparkSession, schema: str, table: str) -> list[str]:
    """Managed tables with earlier rows of ``schema.table``, and those of failed writes."""
    about = spark.sql(f"DESCRIBE EXTENDED `{schema}`.`{table}`").filter("col_name = 'View Text'").first()
    names = [t.name for t in spark.catalog.listTables(schema) if t.name.startswith(f"{table}__")]
    return [f"{schema}.{name}" for name in names if not about["data_type"].endswith(name)]


def file_layout(spark: SparkSession, path: str) -> DataFrame:
    """Files behind a stored table: rows and bytes per file.

    Reads only the hidden ``_metadata`` columns, so no data column is decoded.
    """
    df = spark.read.parquet(path)
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_bytes"),
    ).agg(F.count(F.lit(1)).alias("rows"))
