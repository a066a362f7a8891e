"""Elastic-net regression on Spark: feature table, split, fit, metrics, registry.

The model minimises, over the n training rows,

    ||y - Xw - b||^2 / (2n) + alpha * l1_ratio * ||w||_1 + alpha * (1 - l1_ratio) * ||w||^2 / 2

with an unpenalised intercept and the features as given (no scaling).
Spark's ``LinearRegression`` scales the label by its standard deviation
``sigma`` internally, so the parameters are converted:

    regParam = alpha * l1_ratio + alpha * (1 - l1_ratio) * sigma
    elasticNetParam = alpha * l1_ratio / regParam
    standardization = False

The ``normal`` solver takes ``sigma`` as the population standard deviation.
It computes the Gram matrix of the features in one distributed pass and then
solves a problem of the size of the feature count, so fitting reads the
training rows once, whatever their number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.hashing import hash_bucket
from lakeshore.sources.tables import read_if_exists

FEATURES = ("age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6")
LABEL = "progression"
KEY = "sample_id"


def usable_samples(raw: DataFrame, key: str = KEY, columns: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """Exact repeats count once; a key carrying two different rows is dropped entirely.

    One aggregation by key keeps only the smallest and the greatest row of
    each key (combined map-side, so a key with very many rows costs two rows
    of state): the key's rows are all equal exactly when those two are equal,
    NULL equal to NULL.
    """
    row = F.struct(*columns)
    grouped = raw.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, *[F.col("_lo")[c].alias(c) for c in columns])


def feature_table(raw: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Labelled feature table with ``complete`` (all features present) and ``labelled`` flags."""
    usable = usable_samples(raw, key, (*features, label))
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    return usable.withColumns({"complete": complete, "labelled": F.col(label).isNotNull()})


def assign_split(df: DataFrame, key: str = KEY, seed: int = 42, train_percent: int = 75) -> DataFrame:
    """Add ``bucket`` (0-99, from the key's hash) and ``split`` ("train" below ``train_percent``)."""
    bucket = hash_bucket(key, seed, 100)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def converted_params(alpha: float, l1_ratio: float, sigma: float) -> tuple[float, float]:
    """(regParam, elasticNetParam) for Spark that give the objective in the module docstring."""
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * sigma
    if reg == 0.0:
        return 0.0, 0.0
    return reg, alpha * l1_ratio / reg


def fit_elastic_net(
    train: DataFrame,
    alpha: float = 0.05,
    l1_ratio: float = 0.05,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> PipelineModel:
    """Fit the elastic net on rows with a label and every feature."""
    rows = train.filter(F.col(label).isNotNull())
    for c in features:
        rows = rows.filter(F.col(c).isNotNull())
    sigma = rows.select(F.stddev_pop(label)).first()[0] or 0.0
    reg, mix = converted_params(alpha, l1_ratio, float(sigma))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        solver="normal",
        standardization=False,
        fitIntercept=True,
        regParam=reg,
        elasticNetParam=mix,
        maxIter=1000,
        tol=1e-12,
    )
    return Pipeline(stages=[assembler, lr]).fit(rows)


def coefficients(model: PipelineModel, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """(term, value) for every feature and the intercept."""
    lr = model.stages[-1]
    out = [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]
    out.append(("intercept", float(lr.intercept)))
    return out


def score(model: PipelineModel, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``prediction``; NULL when any feature is NULL."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(df)
    return scored.withColumn("prediction", F.when(complete, F.col("prediction"))).drop("features")


def regression_metrics(scored: DataFrame, label: str = LABEL, by: str = "split") -> DataFrame:
    """Per group: rows, MSE, RMSE, MAE and R squared over rows with a label and a prediction.

    R squared is NULL for a group whose labels are all equal (no variance to explain).
    """
    rows = scored.filter(F.col(label).isNotNull() & F.col("prediction").isNotNull())
    e = F.col(label) - F.col("prediction")
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        by,
        "rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
    )


# --------------------------------------------------------------------------- model registry

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("l1_ratio", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("train_rmse", T.DoubleType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("train_r2", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
    ]
)


def _runs(spark: SparkSession, registry: str) -> DataFrame | None:
    return read_if_exists(spark, f"{registry}/runs")


def next_version(spark: SparkSession, registry: str, model_name: str) -> int:
    """Version number for the next run of ``model_name`` (1 for the first)."""
    runs = _runs(spark, registry)
    if runs is None:
        return 1
    latest = runs.filter(F.col("model_name") == model_name).select(F.max("version")).first()[0]
    return 1 if latest is None else int(latest) + 1


def record_run(
    spark: SparkSession,
    registry: str,
    model_name: str,
    model: PipelineModel,
    params: dict[str, float],
    metrics: dict[str, float | int | None],
    example: DataFrame,
) -> dict:
    """Save the model under its name and a new version, its input example and a run row."""
    version = next_version(spark, registry, model_name)
    path = f"{registry}/models/{model_name}/v{version}"
    model.write().overwrite().save(f"{path}/model")
    example.write.mode("overwrite").parquet(f"{path}/input_example")
    row = {
        "model_name": model_name,
        "version": version,
        "trained_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "model_path": path,
        **params,
        **metrics,
    }
    spark.createDataFrame([tuple(row[f.name] for f in RUNS_SCHEMA.fields)], RUNS_SCHEMA).write.mode("append").parquet(
        f"{registry}/runs"
    )
    return row


def load_model(spark: SparkSession, registry: str, model_name: str, version: int | None = None) -> PipelineModel:
    """Load a recorded model by name (the newest version unless one is given)."""
    runs = _runs(spark, registry)
    if runs is None:
        raise LookupError(f"no model recorded in {registry}")
    mine = runs.filter(F.col("model_name") == model_name)
    if version is not None:
        mine = mine.filter(F.col("version") == version)
    row = mine.orderBy(F.desc("version")).select("model_path").first()
    if row is None:
        raise LookupError(f"model {model_name!r} version {version} is not recorded")
    return PipelineModel.load(f"{row['model_path']}/model")
