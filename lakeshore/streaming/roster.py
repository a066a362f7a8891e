"""Apply roster write commands arriving as a stream to the versioned roster table.

Command rows arrive in command order, but one command's rows may be spread
over several micro-batches. Each micro-batch is first stored in a staging
table under its batch id (replacing any earlier attempt of the same batch).
A command is applied once a row of a later command has arrived, so it is
known to be whole; the last command is applied when the source is finished
(:func:`finish_roster_stream`). Applying goes through the same replay as the
batch job, which skips commands the table has already applied or rejected,
so a restart from the checkpoint applies no command twice and none in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators.versions import VersionedTable
from lakeshore.plans.roster import ROSTER_SCHEMA, replay
from lakeshore.sources.tables import read_if_exists

ROSTER_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("write_seq", T.IntegerType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
        T.StructField("batch_columns", T.ArrayType(T.StringType())),
        T.StructField("merge_schema", T.BooleanType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bad_column", T.StringType()),
    ]
)


def _staged(spark: SparkSession, staging_path: str) -> DataFrame | None:
    df = read_if_exists(spark, staging_path)
    return None if df is None else df.select(*ROSTER_WRITES_SCHEMA.names)


def _last_settled(spark: SparkSession, table_path: str) -> int:
    """The greatest command number already applied (-1 if none); all before it are settled.

    Rejections don't count: they are recorded before the commands around them
    are applied, and a failure in between must not hide those. The replay
    skips rejected commands by itself.
    """
    table = VersionedTable(spark, table_path, ROSTER_SCHEMA)
    applied = table.history().select(F.max("source_seq")).first()[0]
    return -1 if applied is None else applied


def apply_roster_batch(batch: DataFrame, batch_id: int, staging_path: str, table_path: str) -> None:
    """Stage one micro-batch, then apply every command known to be whole.

    Only staged rows after the last settled command are looked at, so the
    work per micro-batch does not grow with the length of the stream.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{staging_path}/batch_id={batch_id}")
    settled = _last_settled(spark, table_path)
    open_rows = _staged(spark, staging_path).filter(F.col("write_seq") > F.lit(settled))
    newest = open_rows.select(F.max("write_seq")).first()[0]
    if newest is None:
        return
    whole = open_rows.filter(F.col("write_seq") < F.lit(newest))
    if whole.take(1):
        replay(spark, whole, table_path, stage=False)


def finish_roster_stream(spark: SparkSession, staging_path: str, table_path: str) -> VersionedTable:
    """Apply the commands still waiting once the source has no more rows."""
    staged = _staged(spark, staging_path)
    if staged is not None:
        settled = _last_settled(spark, table_path)
        replay(spark, staged.filter(F.col("write_seq") > F.lit(settled)), table_path, stage=False)
    return VersionedTable(spark, table_path, ROSTER_SCHEMA)


def roster_stream(
    spark: SparkSession,
    landing_dir: str,
    staging_path: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply roster write commands from landed files of command rows as they arrive."""
    reader = spark.readStream.schema(ROSTER_WRITES_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: apply_roster_batch(df, batch_id, staging_path, table_path)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
