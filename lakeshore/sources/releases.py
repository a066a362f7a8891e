"""Managed tables that change together.

The rows of a table ``t`` lie in the managed table ``t_rows``, partitioned by
the part they were written as. One more table, ``releases``, lists for each
release the parts that every table consists of, and ``t`` is a view of the parts
of the newest release. So a release becomes visible in all tables at the moment
its one row appears; readers always find the tables, and a run that stops
earlier leaves parts that no reader sees.

A release can keep the parts of the one before it, so a table that only grows is
never copied and a table without changes isn't written. One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import ensure_schema

PART, _KEY = "_part", "_part_key"
_RELEASES = "number int, published_at timestamp_ntz, parts map<string, array<string>>, note string"


def _create_releases(spark: SparkSession, schema: str) -> str:
    ensure_schema(spark, schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{schema}`.releases ({_RELEASES}) USING parquet")
    return f"{schema}.releases"


class Release:
    """The next release of the tables in ``schema``; nothing is visible before ``publish``.

    ``note`` is what the writer noted about the newest release.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark, self.schema, self._log = spark, schema, _create_releases(spark, schema)
        newest = spark.table(self._log).orderBy(F.desc("number")).first()
        self.number = newest["number"] + 1 if newest else 1
        self._parts = dict(newest["parts"]) if newest else {}
        self.note = newest["note"] if newest else None
        self._columns: dict[str, list[str]] = {}

    def replace(self, table: str, rows: DataFrame, partition_by: Sequence[str] = (), gathered: bool = False) -> None:
        """Let ``table`` have these rows only.

        ``gathered`` says that few tasks hold rows of the same partition, so they are written as they lie.
        """
        self._parts[table] = [self._write(table, rows, partition_by, gathered)]

    def add(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add rows to those that ``table`` has."""
        self._parts[table] = [*self._parts.get(table, ()), self._write(table, rows, partition_by)]

    def stage(self, table: str, rows: DataFrame, key: str, partition_by: Sequence[str] = ()) -> str:
        """Write rows for several releases to come in one pass, a part for each value of ``key``; see ``add_staged``."""
        return self._write(table, rows.withColumnRenamed(key, _KEY), partition_by)

    def add_staged(self, table: str, staged: str, value: object) -> None:
        """Add the rows that ``stage`` wrote for one value of its key."""
        self._parts[table] = [*self._parts.get(table, ()), f"{staged}-{value}"]

    def _write(self, table: str, rows: DataFrame, partition_by: Sequence[str], gathered: bool = False) -> str:
        part, name = f"{self.number}-{uuid.uuid4().hex[:12]}", f"{self.schema}.{table}_rows"
        label = F.lit(part)
        if _KEY in rows.columns:
            rows = rows.withColumn(PART, F.concat(label, F.lit("-"), F.col(_KEY).cast("string"))).drop(_KEY)
            label = F.col(PART)
        if not self.spark.catalog.tableExists(f"{self.schema}.{table}"):
            self._columns[table] = [c for c in rows.columns if c != PART]
        if partition_by and not gathered:
            rows = rows.hint("rebalance", *partition_by)
        rows = rows.withColumn(PART, label)
        if self.spark.catalog.tableExists(name):  # adds the new partitions only
            rows.select(self.spark.table(name).columns).write.mode("append").insertInto(name)
        else:
            rows.write.format("parquet").partitionBy(PART, *partition_by).saveAsTable(name)
        return part

    def table(self, table: str) -> DataFrame | None:
        """What ``table`` will hold, or None if it was never written."""
        if table not in self._parts:
            return None
        return self.spark.table(f"{self.schema}.{table}_rows").filter(F.col(PART).isin(self._parts[table])).drop(PART)

    def publish(self, note: str | None = None) -> dict[str, str]:
        """Make the release visible and start the next one; returns the name of each table."""
        for table, columns in self._columns.items():
            names = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{self.schema}`.`{table}` AS SELECT {names} FROM `{self.schema}`.`{table}_rows` "
                f"WHERE array_contains((SELECT max_by(parts['{table}'], number) FROM `{self.schema}`.releases), {PART})")
        row = (self.number, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), self._parts, note)
        self.spark.createDataFrame([row], _RELEASES).coalesce(1).write.mode("append").insertInto(self._log)
        self.number, self.note, self._columns = self.number + 1, note, {}
        return {table: f"{self.schema}.{table}" for table in self._parts}


def superseded_parts(spark: SparkSession, schema: str) -> DataFrame:
    """Parts that the newest release doesn't show, as (table, part): earlier copies, which their owner may drop."""
    release = Release(spark, schema)
    found = [
        spark.table(f"{schema}.{table}_rows").filter(~F.col(PART).isin(parts)).select(
            F.lit(table).alias("table"), F.col(PART).alias("part")).distinct()
        for table, parts in release._parts.items()]
    none = spark.createDataFrame([], "table string, part string")
    for parts in found:
        none = none.union(parts)
    return none
