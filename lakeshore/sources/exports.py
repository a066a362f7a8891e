"""Readers for landed employee exports.

Exports arrive as CSV files named ``employees_yyyyMMdd.csv``; each file is a
full snapshot of staff on that date. The landing table keeps one row per data
line of a delivered file, with the file's path, the line number and the time
the delivery landed. Every export column is text exactly as delivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven export columns, in file order.
EXPORT_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "hire_date",
    "job_id",
    "salary",
    "commission_pct",
    "manager_id",
    "department_id",
)

# Columns that describe where a landed row came from.
LANDING_COLUMNS = ("source_file", "line_no", "loaded_at")

EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        *EXPORT_TEXT_SCHEMA.fields,
    ]
)


def table_path(base: str, name: str) -> str:
    """Path of a stored table ``name`` under a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing table of export rows with its declared all-text schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def _with_line_no(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the records of each file (``_file``) from 2; a file's records come one after the other."""
    file, last = None, 1
    for batch in batches:
        runs, start, places = pc.run_end_encode(batch.column("_file")), 0, [np.empty(0, "int32")]
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            first = last + 1 if name == file else 2
            places.append(np.arange(first, first + end - start, dtype="int32"))
            file, last, start = name, first + end - start - 1, end
        numbered = {"line_no": pa.array(np.concatenate(places))}
        columns = [numbered[c] if c in numbered else batch.column(c) for c in LANDED_SCHEMA.names]
        yield pa.RecordBatch.from_arrays(columns, names=LANDED_SCHEMA.names)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export CSV files as landed rows with a declared all-text schema.

    Quoted values may hold commas, doubled quotes and line breaks. ``line_no``
    is the record's place in its file, the header being 1. ``source_file`` is
    the file's path and ``loaded_at`` its modification time, unless the folders
    state them (``source_file=.../loaded_at=.../``).
    """
    files = (
        spark.read.schema(EXPORT_TEXT_SCHEMA)
        .options(header=True, multiLine=True, escape='"', mode="PERMISSIVE")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    source = "source_file" if "source_file" in files.columns else "_metadata.file_path"
    landing = "loaded_at" if "loaded_at" in files.columns else "_metadata.file_modification_time"
    rows = files.select(
        F.col(source).cast("string").alias("source_file"),
        F.col(landing).cast("timestamp_ntz").alias("loaded_at"),
        *EXPORT_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
    )
    # such a file is read whole by one task, so its records are numbered as they are read
    return rows.mapInArrow(_with_line_no, LANDED_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header; infer the types unless a schema is given.

    Inference costs an extra pass over the data, so jobs pass a schema.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
