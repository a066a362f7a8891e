"""A versioned table on plain Parquet: overwrite, append, update, history, time travel.

Layout under the table's folder:

* ``rows/_version=<v>/`` - the rows written by version ``v``. Every row carries
  a row key (``_row_version``, ``_row_id``): the version that inserted it and
  an id unique within that write. An update writes only the rows it changes,
  under their existing keys.
* ``_audit/`` - one row per committed version: time, operation, sizes and the
  table schema after the write.

A write first replaces its version's folder (clearing anything a failed
attempt left), then appends its audit row. Readers only use audited
versions, so a failed write leaves no readable version. This assumes one
writer at a time; it is not a transactional storage engine.

Reading version ``v``: find the last overwrite ``b <= v``, scan the partitions
``b..v`` (partition pruning) with the schema recorded for ``v``, and keep the
newest row per row key; the last step, and its shuffle, is skipped when no
update lies in ``b+1..v``.
"""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.sources.tables import read_if_exists

ROW_KEY = ("_row_version", "_row_id")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
        T.StructField("source_seq", T.IntegerType()),
        T.StructField("batch_rows", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("matched_rows", T.LongType()),
        T.StructField("unmatched_ids", T.LongType()),
        T.StructField("schema_json", T.StringType()),
    ]
)


class SchemaEnforcementError(ValueError):
    """A write carries columns the table does not have and evolution was not requested."""

    def __init__(self, unknown: Sequence[str]):
        super().__init__(f"columns not in the table schema: {', '.join(unknown)}")
        self.unknown = list(unknown)


class VersionedTable:
    """A table whose every committed write is a readable version."""

    def __init__(self, spark: SparkSession, path: str, initial_schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.initial_schema = initial_schema
        self._known_log: list | None = None

    # ------------------------------------------------------------------ log

    def history(self) -> DataFrame:
        """One row per committed version, newest first."""
        audit = read_if_exists(self.spark, f"{self.path}/_audit")
        if audit is None:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return audit.orderBy(F.desc("version"))

    def _log(self) -> list:
        """The audit rows in version order (one small row per write).

        Read once per table object and then kept up to date by its own
        commits (the table has a single writer).
        """
        if self._known_log is None:
            audit = read_if_exists(self.spark, f"{self.path}/_audit")
            self._known_log = [] if audit is None else sorted(audit.collect(), key=lambda r: r["version"])
        return self._known_log

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process wrote to the table."""
        self._known_log = None

    def latest_version(self) -> int | None:
        log = self._log()
        return log[-1]["version"] if log else None

    def schema(self, version: int | None = None) -> T.StructType:
        """The table schema at a version (default: the newest)."""
        log = self._log()
        if not log:
            return self.initial_schema
        entry = log[-1] if version is None else self._entry(log, version)
        return T.StructType.fromJson(json.loads(entry["schema_json"]))

    @staticmethod
    def _entry(log: list, version: int):
        for r in log:
            if r["version"] == version:
                return r
        raise LookupError(f"version {version} does not exist")

    # ------------------------------------------------------------------ reads

    def version_at(self, ts) -> int:
        """The newest version written at or before ``ts``."""
        log = self._log()
        ts = _as_timestamp(ts)
        found = [r["version"] for r in log if r["written_at"] <= ts]
        if not found:
            raise LookupError(f"no version was written at or before {ts}")
        return max(found)

    def read(self, version: int | None = None, timestamp=None) -> DataFrame:
        """The table's rows at a version or time (default: the newest), with that version's schema."""
        log = self._log()
        if not log and version is None and timestamp is None:
            return self.spark.createDataFrame([], self.initial_schema)
        if timestamp is not None:
            version = self.version_at(timestamp)
        if version is None:
            version = log[-1]["version"]
        entry = self._entry(log, version)
        schema = T.StructType.fromJson(json.loads(entry["schema_json"]))
        base = max((r["version"] for r in log if r["version"] <= version and r["operation"] == "OVERWRITE"), default=0)
        updated = any(r["operation"] == "UPDATE" for r in log if base < r["version"] <= version)
        full = self._storage_schema(log, version)
        rows = self._stored(full).filter(F.col("_version").between(base, version))
        if updated:
            w = Window.partitionBy(*ROW_KEY).orderBy(F.desc("_version"))
            rows = rows.withColumn("_newest", F.row_number().over(w)).filter(F.col("_newest") == 1)
        return rows.select(*schema.names)

    def _stored(self, schema: T.StructType) -> DataFrame:
        """Stored rows of all versions, without the marker rows of :meth:`_write_versions`."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows").filter(F.col("_row_id").isNotNull())

    def _storage_schema(self, log: list, version: int) -> T.StructType:
        fields: dict[str, T.StructField] = {}
        for r in log:
            if r["version"] > version:
                break
            for f in T.StructType.fromJson(json.loads(r["schema_json"])).fields:
                fields.setdefault(f.name, f)
        return T.StructType(
            [
                *fields.values(),
                T.StructField("_row_version", T.IntegerType()),
                T.StructField("_row_id", T.LongType()),
                T.StructField("_version", T.IntegerType()),
            ]
        )

    # ------------------------------------------------------------------ writes

    def check_schema(self, batch: DataFrame, merge_schema: bool) -> T.StructType:
        """The schema after writing ``batch``; raises on unknown columns without evolution.

        Column names compare case-insensitively, as Spark resolves them.
        Existing columns keep their types; a batch column of another type
        fails. New columns are appended in the batch's order.
        """
        current = self.schema()
        by_name = {f.name.lower(): f for f in current.fields}
        unknown = [f for f in batch.schema.fields if f.name.lower() not in by_name]
        for f in batch.schema.fields:
            known = by_name.get(f.name.lower())
            if known is not None and known.dataType != f.dataType and not isinstance(f.dataType, T.NullType):
                clash = f"{f.name} ({f.dataType.simpleString()} vs {known.dataType.simpleString()})"
                raise SchemaEnforcementError([clash])
        if unknown and not merge_schema:
            raise SchemaEnforcementError([f.name for f in unknown])
        return T.StructType([*current.fields, *[T.StructField(f.name, f.dataType) for f in unknown]])

    def _aligned(self, batch: DataFrame, schema: T.StructType) -> DataFrame:
        names = {c.lower(): c for c in batch.columns}
        cols = []
        for f in schema.fields:
            src = names.get(f.name.lower())
            cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
        return batch.select(*cols)

    def _commit(
        self,
        rows: DataFrame,
        schema: T.StructType,
        operation: str,
        written_at,
        source_seq: int | None,
        batch_rows: int | None,
        unmatched_ids: int | None = None,
    ) -> int:
        """Write the version's rows, then its audit row; an update's matched rows are the rows it wrote."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        folder = f"{self.path}/rows/_version={version}"
        rows.write.mode("overwrite").parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).count()
        entry = (
            version,
            _as_timestamp(written_at) if written_at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            operation,
            source_seq,
            batch_rows,
            written,
            written if operation == "UPDATE" else None,
            unmatched_ids,
            schema.json(),
        )
        self.spark.createDataFrame([entry], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_audit"
        )
        self._log().append(Row(**dict(zip(AUDIT_SCHEMA.names, entry))))
        return version

    def _new_rows(self, batch: DataFrame, schema: T.StructType, version: int) -> DataFrame:
        return self._aligned(batch, schema).withColumns(
            {"_row_version": F.lit(version).cast("int"), "_row_id": F.monotonically_increasing_id()}
        )

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def overwrite(self, batch: DataFrame, written_at=None, merge_schema: bool = False, source_seq: int | None = None,
                  batch_rows: int | None = None) -> int:
        """Replace all rows; earlier versions stay readable. Returns the new version."""
        if self.latest_version() is not None or merge_schema:
            schema = self.check_schema(batch, merge_schema)
        else:
            schema = self._first_schema(batch)
        rows = self._new_rows(batch, schema, self._next_version())
        return self._commit(rows, schema, "OVERWRITE", written_at, source_seq, batch_rows)

    def _first_schema(self, batch: DataFrame) -> T.StructType:
        by_name = {f.name.lower() for f in self.initial_schema.fields}
        unknown = [c for c in batch.columns if c.lower() not in by_name]
        if unknown:
            raise SchemaEnforcementError(unknown)
        return self.initial_schema

    def append(self, batch: DataFrame, written_at=None, merge_schema: bool = False, operation: str = "APPEND",
               source_seq: int | None = None, batch_rows: int | None = None) -> int:
        """Add rows; omitted columns are NULL, unknown columns fail unless ``merge_schema``."""
        schema = self.check_schema(batch, merge_schema)
        rows = self._new_rows(batch, schema, self._next_version())
        return self._commit(rows, schema, operation, written_at, source_seq, batch_rows)

    def update(self, condition: Column, assignments: dict[str, Column], written_at=None) -> int:
        """Assign new values where ``condition`` is true; a NULL condition changes nothing.

        Every assignment sees the old values of the row.
        """
        schema = self.schema()
        current = self._current_with_keys()
        changed = current.filter(F.coalesce(condition, F.lit(False)))
        unknown = [c for c in assignments if c.lower() not in {n.lower() for n in schema.names}]
        if unknown:
            raise SchemaEnforcementError(unknown)
        rows = changed.select(
            *[assignments.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields], *ROW_KEY
        )
        return self._commit(rows, schema, "UPDATE", written_at, None, None, None)

    def update_by_key(self, batch: DataFrame, key: str = "id", written_at=None, merge_schema: bool = False,
                      source_seq: int | None = None, batch_rows: int | None = None) -> int:
        """Set the batch's other columns on every row whose ``key`` matches a batch row.

        Several batch rows for one key give each column its greatest value
        (NULL lowest); keys that match nothing change nothing. Records how
        many table rows matched and how many batch keys matched nothing.
        """
        schema = self.check_schema(batch, merge_schema)
        set_cols = [c for c in batch.columns if c.lower() != key.lower()]
        per_key = (
            batch.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.max(c).alias(f"_new_{c}") for c in set_cols])
        )
        current = self._current_with_keys(schema)
        matched = current.join(per_key, key, "inner")
        lowered = {c.lower(): c for c in set_cols}
        rows = matched.select(
            *[
                (F.col(f"_new_{lowered[f.name.lower()]}") if f.name.lower() in lowered else F.col(f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema.fields
            ],
            *ROW_KEY,
        )
        unmatched = per_key.join(current.select(key).distinct(), key, "left_anti").count()
        return self._commit(rows, schema, "UPDATE", written_at, source_seq, batch_rows, unmatched)

    def _current_with_keys(self, schema: T.StructType | None = None) -> DataFrame:
        """The newest audited version's rows with their row keys, in ``schema`` (NULL for new columns).

        Partitions above the newest audited version (being written, or left by
        a failed attempt) are never read.
        """
        log = self._log()
        if not log:
            keys = [T.StructField("_row_version", T.IntegerType()), T.StructField("_row_id", T.LongType())]
            return self.spark.createDataFrame([], T.StructType([*(schema or self.initial_schema).fields, *keys]))
        version = log[-1]["version"]
        base = max((r["version"] for r in log if r["operation"] == "OVERWRITE"), default=0)
        updated = any(r["operation"] == "UPDATE" for r in log if r["version"] > base)
        full = self._storage_schema(log, version)
        if schema is not None:
            extra = [f for f in schema.fields if f.name not in full.names]
            full = T.StructType([*extra, *full.fields])
        rows = self._stored(full).filter(F.col("_version").between(base, version))
        if updated:
            w = Window.partitionBy(*ROW_KEY).orderBy(F.desc("_version"))
            rows = rows.withColumn("_newest", F.row_number().over(w)).filter(F.col("_newest") == 1)
        target = schema or T.StructType.fromJson(json.loads(log[-1]["schema_json"]))
        return rows.select(*target.names, *ROW_KEY)

    # ------------------------------------------------------------------ many commands at once

    def apply_log(self, commands: Sequence[dict], batches: DataFrame, key: str = "id",
                  seq_col: str = "write_seq") -> list[tuple[int, int | None, str | None]]:
        """Apply logged write commands in order; see :meth:`plan_log` and :meth:`apply_plan`."""
        plan, outcomes = self.plan_log(commands, batches.schema)
        self.apply_plan(plan, batches, key, seq_col)
        return outcomes

    def plan_log(self, commands: Sequence[dict], batch_schema: T.StructType) -> tuple[list[dict], list]:
        """Decide schema enforcement and versions for logged commands, on the driver.

        ``commands`` are dicts with ``seq``, ``operation`` (OVERWRITE, INSERT,
        APPEND or UPDATE), ``columns`` (the batch's columns), ``merge_schema``,
        ``written_at`` and ``batch_rows`` (one small row per command). The
        decisions are those of applying the commands one by one with
        :meth:`overwrite`, :meth:`append` and :meth:`update_by_key`.

        Returns the accepted commands with their versions and schemas, and
        (seq, version or None if rejected, unknown columns joined by ",") per command.
        """
        log = self._log()
        latest = log[-1]["version"] if log else None
        schema = self.schema()
        types = {f.name.lower(): f.dataType for f in batch_schema.fields}
        plan, outcomes = [], []
        next_version = 0 if latest is None else latest + 1
        for cmd in commands:
            cols = list(cmd["columns"])
            current = {f.name.lower(): f for f in schema.fields}
            unknown = [c for c in cols if c.lower() not in current]
            unknown_text = ",".join(unknown) if unknown else None
            clash = [c for c in cols if c.lower() in current and current[c.lower()].dataType != types[c.lower()]]
            if clash or (unknown and not cmd["merge_schema"]):
                outcomes.append((cmd["seq"], None, unknown_text))
                continue
            schema = T.StructType([*schema.fields, *[T.StructField(c, types[c.lower()]) for c in unknown]])
            plan.append({**cmd, "version": next_version, "schema": schema, "columns": cols})
            outcomes.append((cmd["seq"], next_version, unknown_text))
            next_version += 1
        return plan, outcomes

    def apply_plan(self, plan: list[dict], batches: DataFrame, key: str = "id", seq_col: str = "write_seq") -> None:
        """Write the versions of planned commands with a fixed number of Spark jobs.

        * the rows of all inserting commands are written in one job;
        * all updates are resolved in one pass: every live row is joined with
          the per-key assignments of the updates that reach it (after its
          insertion, before the next overwrite), and a window per row key
          carries each assigned column forward in version order;
        * the audit rows of all new versions are written last, in one job,
          so a failure before that leaves no new readable version.
        """
        if not plan:
            return
        log = self._log()
        latest = log[-1]["version"] if log else None
        schema = plan[-1]["schema"]
        stored = self._storage_schema(log, latest).fields[:-3] if log else list(self.initial_schema.fields)
        names = {f.name.lower() for f in stored}
        for f in schema.fields:
            if f.name.lower() not in names:
                stored.append(f)
                names.add(f.name.lower())
        full = T.StructType(stored)
        overwrites = [p["version"] for p in plan if p["operation"] == "OVERWRITE"]
        commands = self.spark.createDataFrame([
            (int(p["seq"]), p["version"], p["operation"] == "UPDATE", [c.lower() for c in p["columns"]],
             _next_after(overwrites, p["version"])) for p in plan
        ], "_seq long, _of int, _updates boolean, _columns array<string>, _until int")
        # the driver already holds a row per command, so their table is small enough to go to every task
        batches = batches.join(F.broadcast(commands), F.col(seq_col) == F.col("_seq"))

        inserts = not all(p["operation"] == "UPDATE" for p in plan)
        if inserts:
            new_rows = batches.filter("NOT _updates").select(
                *[_carried(f).alias(f.name) for f in full.fields],
                F.col("_of").alias("_row_version"),
                F.monotonically_increasing_id().alias("_row_id"),
                F.col("_of").alias("_version"),
            )
            self._write_versions(new_rows, commands.filter("NOT _updates"))

        metrics: dict[int, tuple[int, int]] = {}
        if any(p["operation"] == "UPDATE" for p in plan):
            until = _next_after(overwrites, -1 if latest is None else latest)
            metrics = self._resolve_updates(batches.filter("_updates"), commands, full, key, latest, until, inserts)

        entries = []
        for p in plan:
            matched, unmatched = metrics.get(p["version"], (None, None))
            written = matched if p["operation"] == "UPDATE" else int(p["batch_rows"])
            entries.append((
                p["version"], _as_timestamp(p["written_at"]), p["operation"], int(p["seq"]), int(p["batch_rows"]),
                written, matched, unmatched, p["schema"].json(),
            ))
        self.spark.createDataFrame(entries, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_audit"
        )
        self._log().extend(Row(**dict(zip(AUDIT_SCHEMA.names, e))) for e in entries)

    def _write_versions(self, rows: DataFrame, commands: DataFrame) -> None:
        """Write rows into their ``_version`` partitions, replacing those of all ``commands``.

        Each version gets a marker row without a row id, so a version without
        rows also replaces what a failed attempt at it may have left.
        Rows are rebalanced by version first: few files per version, and a
        large version is still spread over several tasks.
        """
        rows = rows.unionByName(commands.select(F.col("_of").alias("_version")), allowMissingColumns=True)
        writer = rows.hint("rebalance", "_version").write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("_version").parquet(
            f"{self.path}/rows"
        )

    def _resolve_updates(self, batches: DataFrame, commands: DataFrame, full: T.StructType, key: str,
                         latest: int | None, until: int, inserts: bool) -> dict[int, tuple[int, int]]:
        """Write every update's changed rows; return {version: (matched rows, unmatched keys)}.

        ``batches`` are the updates' rows joined with their commands; ``until``
        is the first new version that doesn't have the rows stored before, and
        ``inserts`` tells whether some commands were inserting ones.
        """
        value_cols = [f for f in full.fields if f.name.lower() != key.lower()]
        rows_schema = T.StructType([*full.fields, T.StructField("_row_version", T.IntegerType()),
                                    T.StructField("_row_id", T.LongType()), T.StructField("_version", T.IntegerType())])

        def written(updates: bool) -> DataFrame:
            some = commands.filter(F.col("_updates") == updates).select(F.col("_of").alias("_version"), "_until")
            return self._stored(rows_schema).join(F.broadcast(some), "_version")

        before = -1 if latest is None else latest
        existing = self._current_with_keys(full).withColumns({"_from": F.lit(before), "_until": F.lit(until)})
        alive = existing
        if inserts:
            alive = existing.unionByName(written(updates=False).withColumnRenamed("_version", "_from"))

        per_key = batches.filter(F.col(key).isNotNull()).groupBy("_of", F.col(key).alias("_k")).agg(
            F.first("_columns").alias("_columns"), *[F.max(f.name).alias(f.name) for f in value_cols])
        assign = per_key.select(F.col("_of").alias("_u"), "_k", *[
            F.when(F.array_contains("_columns", f.name.lower()), F.struct(F.col(f.name).cast(f.dataType).alias("v"))).alias(
                f"_a_{f.name}") for f in value_cols])
        reach = (F.col(key) == F.col("_k")) & (F.col("_u") > F.col("_from")) & (F.col("_u") < F.col("_until"))
        events = alive.join(assign, reach, "inner")
        w = Window.partitionBy(*ROW_KEY).orderBy("_u").rowsBetween(Window.unboundedPreceding, 0)
        filled = events.select(
            *[
                F.coalesce(F.last(f"_a_{f.name}", ignorenulls=True).over(w), F.struct(F.col(f.name).alias("v")))["v"]
                .cast(f.dataType)
                .alias(f.name)
                if f in value_cols
                else F.col(f.name)
                for f in full.fields
            ],
            *ROW_KEY,
            F.col("_u").alias("_version"),
        )
        self._write_versions(filled, commands.filter("_updates"))
        matched = {r["_version"]: r["count"] for r in written(updates=True).groupBy("_version").count().collect()}
        missing = (
            assign.join(alive, reach, "left_anti").groupBy("_u").agg(F.count(F.lit(1)).alias("n")).collect()
        )
        unmatched = {r["_u"]: int(r["n"]) for r in missing}
        return {r["_of"]: (matched.get(r["_of"], 0), unmatched.get(r["_of"], 0))
                for r in commands.filter("_updates").select("_of").collect()}


def _carried(f: T.StructField) -> Column:
    """The value of a column where the row's command carries it, otherwise NULL."""
    return F.when(F.array_contains("_columns", f.name.lower()), F.col(f.name)).cast(f.dataType)


def _next_after(versions: Sequence[int], version: int) -> int:
    """The first of the ascending ``versions`` after ``version``, or a number beyond all versions."""
    at = bisect_right(versions, version)
    return versions[at] if at < len(versions) else 2**31 - 1


def _as_timestamp(ts) -> dt.datetime:
    if isinstance(ts, dt.datetime):
        return ts.replace(tzinfo=None)
    if isinstance(ts, dt.date):
        return dt.datetime(ts.year, ts.month, ts.day)
    return dt.datetime.fromisoformat(str(ts))
