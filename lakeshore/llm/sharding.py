"""Shards that follow a Hilbert curve through several metadata columns.

Each column is cut into ranges with about equally many rows. A row's ranges
are a cell of a grid, and the Hilbert curve visits all cells so that
neighbours on the curve are neighbours in the grid. Rows are sorted along it
and cut into runs of equal length, so each shard covers a small region of
every column and readers can skip the files of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

#: Rows of one cell that are put in order together. Larger cells are cut by a hash of the id.
PART_ROWS = 100_000


def add_hilbert_index(cells: DataFrame, axes: list[str], bits: int, name: str = "place") -> DataFrame:
    """Add the place on the Hilbert curve of cells with these coordinates, each of ``bits`` bits.

    From the highest bit down, the axes are rotated and reflected below each
    level of the curve; the Gray code of what results, its bits interleaved,
    is the place.
    """
    n = len(axes)
    steps = F.array(*(F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)))
    levels = F.array(*(F.lit(1 << b) for b in range(bits - 1, -1, -1)))

    def turn(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        own = F.get(x, i)
        marked = own.bitwiseAND(q) != 0
        flip = F.when(marked, q - 1).otherwise(F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(q - 1))
        return F.transform(x, lambda v, k: F.when((k == 0) | (k == i) & ~marked, v.bitwiseXOR(flip)).otherwise(v))

    start = F.array(*(F.col(a).cast("int") for a in axes))
    out = cells.withColumn("_axes", F.aggregate(steps, start, turn) if bits > 1 else start)
    out = out.withColumn("_gray", F.transform("_axes", lambda _, k: F.aggregate(
        F.slice("_axes", F.lit(1), k + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v))))
    out = out.withColumn("_flip", F.aggregate(levels, F.lit(0), lambda t, q: F.when(
        F.get("_gray", F.lit(n - 1)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t)))
    place = F.aggregate(levels, F.lit(0).cast("long"), lambda whole, q: F.aggregate(
        "_gray", whole, lambda o, v: o * 2 + F.when(v.bitwiseXOR(F.col("_flip")).bitwiseAND(q) != 0, 1).otherwise(0)))
    return out.withColumn(name, place).drop("_axes", "_gray", "_flip")


def _range_starts(values: DataFrame, ranges: int) -> list:
    """Values at which at most ``ranges`` runs of about equally many rows begin, but for the first.

    Works for text of any length. Equal values are counted before they are dealt.
    """
    counted = values.dropna().groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    dealt = counted.repartitionByRange(4 * ranges, "value").groupBy(F.spark_partition_id().alias("at")).agg(
        F.min("value").alias("start"), F.sum("rows").alias("rows"))
    runs = sorted(((row["start"], row["rows"]) for row in dealt.collect()), key=lambda run: run[0].encode())
    total, before, starts = sum(rows for _, rows in runs), 0, []
    for start, rows in runs:
        if before * ranges >= (len(starts) + 1) * total:
            starts.append(start)
        before += rows
    return starts


def _number(df: DataFrame, name: str, ranges: int) -> Column:
    """A column as a number in the same order; text counts by the range that it lies in."""
    if isinstance(df.schema[name].dataType, T.StringType):
        starts = _range_starts(df.select(F.col(name).alias("value")), ranges)
        code = sum((F.when(F.col(name) >= s, 1).otherwise(0) for s in starts), F.lit(0))
        return F.when(F.col(name).isNotNull(), code).cast("double")
    if isinstance(df.schema[name].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_seconds(F.col(name).cast("timestamp")).cast("double")
    return F.col(name).cast("double")


def hilbert_shards(
    docs: DataFrame, dimensions: list[str], shards: int = 16, bits: int = 4,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Assign every row to one of ``shards`` runs along the curve.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1 more),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard from
    0 without gaps. The shards' row counts differ by one at most. Null
    metadata comes before all other values, a null text counts as empty, and
    rows that repeat an id are rows like others. Equal rows are interchangeable.
    """
    if bits * len(dimensions) > 16:
        raise ValueError("at most 16 bits in all: the table of cells is broadcast")
    numbers = [f"number_{i}" for i in range(len(dimensions))]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *(_number(docs, d, 1 << bits).alias(n) for d, n in zip(dimensions, numbers)),
    )
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*(F.percentile_approx(n, share, 1000).alias(n) for n in numbers)).first()
    codes = []
    for name in numbers:  # the number of cuts below the value
        below = [F.when(F.col(name) > c, 1).otherwise(0) for c in sorted(set(cuts[name] or []))]
        codes.append(sum(below, F.lit(0)).alias(f"code_{name}"))
    names = [f"code_{n}" for n in numbers]
    coded = rows.select("doc_id", "size", "text_crc32", *codes)

    cells = coded.groupBy(*names).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    path = new_workspace(docs.sparkSession, "hilbert-cells")
    add_hilbert_index(cells, names, bits).write.parquet(path)
    cells = docs.sparkSession.read.parquet(path)
    placed = coded.join(F.broadcast(cells), names).withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    along = Window.orderBy("place", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))  # a row per PART_ROWS rows or cell
    before = counts.select("place", "part", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    inside = Window.partitionBy("place", "part").orderBy("doc_id", "text_crc32", "size")
    ranked = placed.withColumn("row", F.row_number().over(inside)).join(before, ["place", "part"]).withColumn(
        "rank", F.col("before") + F.col("row") - 1)
    shard = F.floor(F.col("rank") * shards / F.lit(max(total, 1)).cast("decimal(20,0)"))
    first = F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards)
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write documents as one folder per shard, in curve order within each.

    ``docs`` needs unique ids. Columns of ``docs`` called shard or slot are
    replaced.
    """
    places = assigned.select(F.col("doc_id").alias(id_column), "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, id_column)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """16 shards of ``documents`` along language, source and length."""
    assigned = hilbert_shards(read_input(spark, sf_dir, "documents"), ["lang", "source", "n_chars"])
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
