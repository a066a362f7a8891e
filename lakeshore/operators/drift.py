"""How far the values of columns move from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import new_workspace


def _long(columns: Sequence[str], **fields) -> F.Column:
    """One row per column, with its name and the given expressions of it."""
    return F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), *(make(c).alias(name) for name, make in fields.items())) for c in columns)))


def mean_shifts(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Counts of each period and of all earlier ones, and the distance of their means in standard deviations.

    The deviation is that of the earlier values; the first period has none.
    """
    parts = df.groupBy(period).agg(*(
        f(c).alias(f"{c}_{name}") for c in columns
        for name, f in (("values", F.count), ("mean", F.avg), ("spread", F.var_pop)))).select(period, _long(
            columns, values=lambda c: F.col(f"{c}_values"), mean=lambda c: F.col(f"{c}_mean"), spread=lambda c: F.col(f"{c}_spread")))
    every = Window.partitionBy("column_name")
    before = every.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    # means are taken relative to one value per column, so that no digits are lost when they are large
    n, mean = F.col("values"), F.col("mean") - F.col("center")
    sums = parts.withColumn("center", F.avg("mean").over(every)).select(
        period, "column_name", n, mean.alias("mean"), F.coalesce(F.sum(n).over(before), F.lit(0)).alias("earlier_values"),
        (F.sum(n * mean).over(before)).alias("total"), F.sum(n * (F.col("spread") + mean * mean)).over(before).alias("squares"))
    earlier = F.try_divide("total", "earlier_values")
    variance = F.try_divide(F.col("squares") - F.col("total") * earlier, F.col("earlier_values") - 1)
    deviation = F.when(variance > 1e-18 * F.col("squares"), F.sqrt(variance))
    return sums.select(period, "column_name", n, "earlier_values", ((F.col("mean") - earlier) / deviation).alias("mean_shift"))


def distribution_distances(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance between each period's values and all earlier ones, as (period, column_name, ks).

    Equal values are counted first. The distinct ones are dealt in order over
    tasks, and each task counts on from the totals of the tasks before it, so
    the values of a column never meet in one place. ``period`` should have few
    values.
    """
    spark = df.sparkSession
    periods = [row[0] for row in df.select(period).distinct().orderBy(period).collect()]
    names = [f"n{i}" for i in range(len(periods))]
    values = df.select(period, _long(columns, value=F.col)).filter("value IS NOT NULL")
    counted = values.groupBy("column_name", "value").agg(*(
        F.count(F.when(F.col(period) == p, 1)).alias(n) for p, n in zip(periods, names)))
    path = f"{new_workspace(spark, 'drift')}/counts"
    counted.repartitionByRange("column_name", "value").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    counted = spark.read.parquet(path)

    every = Window.partitionBy("column_name")
    before = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted.groupBy("column_name", "slice").agg(*(F.sum(n).alias(n) for n in names)).select(
        "column_name", "slice", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in names),
        *(F.sum(n).over(every).alias(f"{n}_all") for n in names))
    so_far = Window.partitionBy("column_name", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.join(slices, ["column_name", "slice"]).select(
        "column_name", *(f"{n}_all" for n in names), *((F.col(f"{n}_before") + F.sum(n).over(so_far)).alias(n) for n in names))
    earlier = list(accumulate(F.col(n) for n in names))
    earlier_all = list(accumulate(F.col(f"{n}_all") for n in names))
    distances = reached.groupBy("column_name").agg(*(
        F.max(F.abs(F.try_divide(F.col(n), F.col(f"{n}_all")) - F.try_divide(earlier[i], earlier_all[i]))).alias(n)
        for i, n in enumerate(names[1:])), F.count(F.lit(1)).alias("distinct"))
    return distances.select("column_name", F.inline(F.array(*(
        F.struct(F.lit(p).alias(period), F.col(n).alias("ks")) for p, n in zip(periods[1:], names[1:])))))
