"""Progression regression jobs: feature table, split, fit, metrics, training run, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.drift import distribution_distances, mean_shifts
from lakeshore.operators.moments import fit_moments, group_moments, squared_error, total
from lakeshore.operators.regression import (
    FEATURES,
    KEY,
    LABEL,
    assign_split,
    coefficients,
    feature_table,
    fit_elastic_net,
    load_model,
    record_run,
    regression_metrics,
    score,
)
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input, read_if_exists, write_parquet

ALPHA = 0.05
L1_RATIO = 0.05
SEED = 42
MODEL_NAME = "progression_elastic_net"


def samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "progression_samples")


def progression_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per usable sample: the ten features, the label, and complete/labelled flags."""
    return feature_table(samples(spark, sf_dir))


_COLS = ", ".join((*FEATURES, LABEL))
_USABLE_SQL = (
    f"WITH d AS (SELECT DISTINCT sample_id, {_COLS} FROM progression_samples), "
    "u AS (SELECT * FROM d WHERE sample_id IN (SELECT sample_id FROM d GROUP BY sample_id HAVING count(*) = 1))"
)
PROGRESSION_FEATURE_TABLE_SQL = (
    _USABLE_SQL
    + f" SELECT sample_id, {_COLS}, ("
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    + ") AS complete, progression IS NOT NULL AS labelled FROM u"
)


def progression_split(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Reproducible 75/25 assignment of every usable sample to train or test."""
    return assign_split(feature_table(samples(spark, sf_dir)), KEY, seed).select(KEY, "bucket", "split")


_BUCKET_SQL = f"CAST(CAST(('0x' || substr(sha256('{SEED}:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS INTEGER)"
PROGRESSION_SPLIT_SQL = (
    _USABLE_SQL
    + f" SELECT sample_id, {_BUCKET_SQL} AS bucket, CASE WHEN {_BUCKET_SQL} < 75 THEN 'train' ELSE 'test' END AS split FROM u"
)


def split_features(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    return assign_split(feature_table(samples(spark, sf_dir)), KEY, seed)


def elastic_net_fit(spark: SparkSession, sf_dir: str, alpha: float = ALPHA, l1_ratio: float = L1_RATIO) -> DataFrame:
    """Fit the elastic net on the training part; one row per term with its coefficient."""
    data = split_features(spark, sf_dir)
    model = fit_elastic_net(data.filter(F.col("split") == "train"), alpha, l1_ratio)
    return spark.createDataFrame(coefficients(model), "term string, coefficient double")


def _evaluate(model, data: DataFrame) -> DataFrame:
    return regression_metrics(score(model, data.filter(F.col("complete") & F.col("labelled"))))


def progression_metrics(spark: SparkSession, sf_dir: str, alpha: float = ALPHA, l1_ratio: float = L1_RATIO) -> DataFrame:
    """MSE, RMSE, MAE and R squared of the fitted model on its training and test parts."""
    data = split_features(spark, sf_dir).cache()
    model = fit_elastic_net(data.filter(F.col("split") == "train"), alpha, l1_ratio)
    metrics = _evaluate(model, data)
    rows = metrics.collect()  # one row per part
    data.unpersist()
    return spark.createDataFrame(rows, metrics.schema)


def train_and_record(
    spark: SparkSession,
    sf_dir: str,
    registry: str,
    model_name: str = MODEL_NAME,
    alpha: float = ALPHA,
    l1_ratio: float = L1_RATIO,
) -> dict:
    """Fit, evaluate and record a named model with parameters, metrics and an input example."""
    data = split_features(spark, sf_dir).cache()
    model = fit_elastic_net(data.filter(F.col("split") == "train"), alpha, l1_ratio)
    metrics = {r["split"]: r for r in _evaluate(model, data).collect()}

    def m(split: str, name: str):
        r = metrics.get(split)
        return None if r is None else r[name]

    example = (
        data.filter((F.col("split") == "train") & F.col("complete") & F.col("labelled"))
        .orderBy(KEY)
        .limit(5)
        .select(KEY, *FEATURES, LABEL)
    )
    run = record_run(
        spark,
        registry,
        model_name,
        model,
        {"alpha": float(alpha), "l1_ratio": float(l1_ratio)},
        {
            "train_rows": m("train", "rows") or 0,
            "test_rows": m("test", "rows") or 0,
            "train_rmse": m("train", "rmse"),
            "test_rmse": m("test", "rmse"),
            "train_r2": m("train", "r2"),
            "test_r2": m("test", "r2"),
        },
        example,
    )
    data.unpersist()
    return run


def progression_training_run(
    spark: SparkSession, sf_dir: str, model_name: str = MODEL_NAME, registry: str | None = None
) -> DataFrame:
    """Train, evaluate and record a named model; one row describing the run."""
    registry = registry or new_workspace(spark, "registry")
    train_and_record(spark, sf_dir, registry, model_name)
    runs = read_if_exists(spark, f"{registry}/runs")
    latest = runs.filter(F.col("model_name") == model_name).orderBy(F.desc("version")).limit(1)
    return latest.select(
        "model_name", "alpha", "l1_ratio", "train_rows", "test_rows", "train_rmse", "test_rmse", "train_r2", "test_r2"
    )


def progression_batch_score(
    spark: SparkSession,
    sf_dir: str,
    model_name: str = MODEL_NAME,
    registry: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Apply the recorded model to every usable sample, labelled or not; write the scores.

    With no registry given, a fresh one is made and the model trained into it first.
    """
    if registry is None:
        registry = new_workspace(spark, "registry")
        train_and_record(spark, sf_dir, registry, model_name)
    model = load_model(spark, registry, model_name)
    scored = score(model, feature_table(samples(spark, sf_dir))).select(KEY, "prediction")
    path = path or new_workspace(spark, "scores") + "/progression_scores"
    write_parquet(scored, path)
    return spark.read.parquet(path)


def feature_stats(df: DataFrame, columns=(*FEATURES, LABEL)) -> DataFrame:
    """Per column: non-NULL and NULL counts, mean, sample standard deviation, min and max.

    One aggregation pass computes every statistic of every column; the
    single result row is then turned into one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__non_null"),
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__non_null").cast("bigint").alias("non_null"),
                F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).cast("bigint").alias("nulls"),
                F.col(f"{c}__mean").cast("double").alias("mean"),
                F.col(f"{c}__stddev").cast("double").alias("stddev"),
                F.col(f"{c}__min").cast("double").alias("min"),
                F.col(f"{c}__max").cast("double").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def progression_feature_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feature and the label over the usable samples."""
    return feature_stats(feature_table(samples(spark, sf_dir)))


PROGRESSION_FEATURE_STATS_SQL = _USABLE_SQL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM u"
    for c in (*FEATURES, LABEL)
)


# --------------------------------------------------------------------------- over time


def dated_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable samples with a date, and the first day of its quarter; the earliest collection counts."""
    dates = read_input(spark, sf_dir, "sample_collections").groupBy(KEY).agg(F.min("collected_on").alias("collected_on"))
    return feature_table(samples(spark, sf_dir)).join(dates.filter("collected_on IS NOT NULL"), KEY).withColumn(
        "quarter_start", F.trunc("collected_on", "quarter"))


def progression_backtest(spark: SparkSession, sf_dir: str, alpha: float = ALPHA, l1_ratio: float = L1_RATIO) -> DataFrame:
    """How well the model would have served: each quarter's samples scored by a fit over all earlier ones.

    One pass collects the moments of each quarter. Added up over time, they
    give every quarter's model without reading its training rows again.
    """
    data = dated_samples(spark, sf_dir).filter("complete AND labelled")
    models, earlier = [], None
    for quarter, moments in group_moments(data, (*FEATURES, LABEL), "quarter_start").items():
        if earlier is not None:
            weights, intercept = fit_moments(earlier, alpha, l1_ratio)
            models.append((quarter, earlier.rows, weights.tolist(), intercept))
        earlier = moments if earlier is None else earlier + moments
    fitted = spark.createDataFrame(models, "quarter_start date, train_rows long, weights array<double>, intercept double")
    prediction = sum((F.col("weights")[i] * F.col(c) for i, c in enumerate(FEATURES)), F.col("intercept"))
    scored = data.join(F.broadcast(fitted), "quarter_start").withColumn("prediction", prediction)  # a row per quarter
    return regression_metrics(scored, by="quarter_start").join(fitted, "quarter_start").select(
        "quarter_start", "train_rows", F.col("rows").alias("test_rows"), "rmse", "mae", "r2")


def progression_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each feature and the label have moved in each quarter from all earlier samples."""
    data, columns = dated_samples(spark, sf_dir), (*FEATURES, LABEL)
    shifts = mean_shifts(data, "quarter_start", columns)
    first = F.min("quarter_start").over(Window.partitionBy("column_name"))
    later = shifts.withColumn("first", first).filter("quarter_start > first")
    return later.join(distribution_distances(data, "quarter_start", columns), ["quarter_start", "column_name"], "left").select(
        "quarter_start", "column_name", F.col("values").alias("quarter_values"), "earlier_values", "ks", "mean_shift")


PROGRESSION_DRIFT_SQL = (
    _USABLE_SQL
    + ", dates AS (SELECT sample_id, min(collected_on) AS day FROM sample_collections GROUP BY sample_id), "
    "dated AS (SELECT u.*, CAST(date_trunc('quarter', day) AS DATE) AS quarter FROM u JOIN dates USING (sample_id) WHERE day IS NOT NULL), "
    "long AS (" + " UNION ALL ".join(f"SELECT quarter, '{c}' AS name, {c} AS x FROM dated" for c in (*FEATURES, LABEL)) + "), "
    "quarters AS (SELECT DISTINCT quarter FROM dated WHERE quarter > (SELECT min(quarter) FROM dated)), "
    "compared AS (SELECT q.quarter, name, x, l.quarter = q.quarter AS now FROM quarters q JOIN long l ON l.quarter <= q.quarter), "
    "sums AS (SELECT quarter, name, count(x) FILTER (now) AS n, count(x) FILTER (NOT now) AS m, avg(x) FILTER (now) AS mean, "
    "avg(x) FILTER (NOT now) AS earlier, stddev_samp(x) FILTER (NOT now) AS deviation FROM compared GROUP BY ALL), "
    "steps AS (SELECT quarter, name, x, sum(count(*) FILTER (now)) OVER w AS a, sum(count(*) FILTER (NOT now)) OVER w AS b "
    "FROM compared WHERE x IS NOT NULL GROUP BY quarter, name, x WINDOW w AS (PARTITION BY quarter, name ORDER BY x)), "
    "ks AS (SELECT quarter, name, max(abs(a / n - b / m)) AS ks FROM steps JOIN sums USING (quarter, name) "
    "WHERE n > 0 AND m > 0 GROUP BY quarter, name) "
    "SELECT quarter AS quarter_start, name AS column_name, n AS quarter_values, m AS earlier_values, ks, "
    "CASE WHEN deviation > 0 THEN (mean - earlier) / deviation END AS mean_shift FROM sums LEFT JOIN ks USING (quarter, name)"
)

# --------------------------------------------------------------------------- choice of penalties

ALPHAS = (0.005, 0.05, 0.5, 5.0)
L1_RATIOS = (0.05, 0.5, 0.95)
FOLDS = 5


def progression_tuning(
    spark: SparkSession, sf_dir: str, model_name: str = "progression_tuned", registry: str | None = None
) -> DataFrame:
    """Choose the penalties by cross-validation over the training part, and record the chosen model by name.

    The moments of each fold and of the test part come from one pass; every
    fit and every error of the search is computed from them.
    """
    data = split_features(spark, sf_dir).filter("complete AND labelled")
    part = F.when(F.col("split") == "train", F.col("bucket") % FOLDS).otherwise(-1)
    folds = group_moments(data.withColumn("part", part), (*FEATURES, LABEL), "part")
    test = folds.pop(-1, None)
    train = total(list(folds.values()))
    rows = []
    for alpha in ALPHAS:
        for l1_ratio in L1_RATIOS:
            error = 0.0
            for fold, moments in folds.items():
                others = [m for other, m in folds.items() if other != fold]
                error += squared_error(moments, *fit_moments(total(others), alpha, l1_ratio))
            unseen = test and (squared_error(test, *fit_moments(train, alpha, l1_ratio)) / test.rows) ** 0.5
            rows.append((alpha, l1_ratio, (error / train.rows) ** 0.5, unseen))
    alpha, l1_ratio, _, _ = best = min(rows, key=lambda row: row[2])
    train_and_record(spark, sf_dir, registry or new_workspace(spark, "registry"), model_name, alpha, l1_ratio)
    return spark.createDataFrame(
        [(*row, row is best) for row in rows],
        "alpha double, l1_ratio double, cv_rmse double, test_rmse double, chosen boolean")
