"""Elastic net on Spark against an exact NumPy solver, the split, metrics and the registry."""

import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from elastic_net_exact import elastic_net
from lakeshore.operators.regression import (
    FEATURES,
    LABEL,
    coefficients,
    fit_elastic_net,
    load_model,
    regression_metrics,
    score,
    usable_samples,
)
from lakeshore.plans import progression as P


def _train(spark, folder):
    return P.split_features(spark, folder).filter("split = 'train' AND complete AND labelled")


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_fit_matches_exact_solution(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} absent")
    data = _train(spark, folder).toPandas()
    w, b = elastic_net(data[list(FEATURES)].to_numpy(float), data[LABEL].to_numpy(float), 0.05, 0.05)
    got = {r["term"]: r["coefficient"] for r in P.elastic_net_fit(spark, folder).collect()}
    for term, want in list(zip(FEATURES, w)) + [("intercept", b)]:
        assert abs(got[term] - want) <= max(1e-4 * abs(want), 1e-6), term


def test_other_penalties_match_too(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    data = _train(spark, folder)
    pdf = data.toPandas()
    for alpha, ratio in [(0.5, 0.5), (0.01, 0.9), (1.0, 0.0)]:
        model = fit_elastic_net(data, alpha, ratio)
        w, b = elastic_net(pdf[list(FEATURES)].to_numpy(float), pdf[LABEL].to_numpy(float), alpha, ratio)
        got = dict(coefficients(model))
        for term, want in list(zip(FEATURES, w)) + [("intercept", b)]:
            assert abs(got[term] - want) <= max(1e-4 * abs(want), 1e-6), (alpha, ratio, term)


def test_split_depends_only_on_seed_and_key(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r["sample_id"]: (r["bucket"], r["split"]) for r in P.progression_split(spark, folder).collect()}
    for key, (bucket, split) in list(got.items())[:50]:
        want = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) % 100
        assert bucket == want and split == ("train" if want < 75 else "test")
    share = sum(1 for b, _ in got.values() if b < 75) / len(got)
    assert 0.65 < share < 0.85


def test_usable_samples_drop_conflicting_keys(spark):
    rows = [(1, 1.0), (1, 1.0), (2, 2.0), (2, 3.0), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "sample_id bigint, x double")
    got = sorted(tuple(r) for r in usable_samples(df, "sample_id", ["x"]).collect())
    assert got == [(1, 1.0), (3, None)]


def test_metrics_formulas(spark):
    rows = [("a", 1.0, 1.5), ("a", 2.0, 1.0), ("a", 4.0, 4.0), ("b", 3.0, 2.0)]
    df = spark.createDataFrame(rows, "split string, progression double, prediction double")
    got = {r["split"]: r for r in regression_metrics(df).collect()}
    y, p = np.array([1.0, 2.0, 4.0]), np.array([1.5, 1.0, 4.0])
    e = y - p
    assert got["a"]["rows"] == 3
    assert got["a"]["mse"] == pytest.approx((e**2).mean())
    assert got["a"]["rmse"] == pytest.approx(np.sqrt((e**2).mean()))
    assert got["a"]["mae"] == pytest.approx(np.abs(e).mean())
    assert got["a"]["r2"] == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum())


def test_recorded_model_scores_with_its_coefficients(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    registry = tempfile.mkdtemp(prefix="registry-")
    run = P.train_and_record(spark, folder, registry, "m")
    assert run["version"] == 1 and run["train_rows"] > 0
    assert P.train_and_record(spark, folder, registry, "m")["version"] == 2
    model = load_model(spark, registry, "m")
    coef = dict(coefficients(model))
    scored = score(model, P.split_features(spark, folder)).collect()
    for r in scored[:100]:
        if any(r[f] is None for f in FEATURES):
            assert r["prediction"] is None
        else:
            want = coef["intercept"] + sum(coef[f] * r[f] for f in FEATURES)
            assert r["prediction"] == pytest.approx(want, rel=1e-9, abs=1e-9)
    example = spark.read.parquet(f"{run['model_path']}/input_example")
    assert example.count() == 5
    out = P.progression_batch_score(spark, folder, "m", registry)
    assert out.count() == P.progression_feature_table(spark, folder).count()
    assert out.filter(F.col("prediction").isNull()).count() > 0


def test_r2_is_null_without_label_variance(spark):
    df = spark.createDataFrame([("b", 3.0, 2.0), ("b", 3.0, 3.5)], "split string, progression double, prediction double")
    row = regression_metrics(df).first()
    assert row["r2"] is None and row["mse"] == pytest.approx(0.625)


def test_one_feature_fit_matches_the_closed_form(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    data = _train(spark, folder)
    pdf = data.toPandas()
    x, y = pdf["bmi"].to_numpy(float), pdf[LABEL].to_numpy(float)
    for alpha, ratio in [(0.05, 0.05), (2.0, 0.5)]:
        c = ((x - x.mean()) * (y - y.mean())).mean()
        w = np.sign(c) * max(abs(c) - alpha * ratio, 0.0) / (x.var() + alpha * (1 - ratio))
        b = y.mean() - w * x.mean()
        got = dict(coefficients(fit_elastic_net(data, alpha, ratio, features=["bmi"]), features=["bmi"]))
        assert got["bmi"] == pytest.approx(w, rel=1e-6)
        assert got["intercept"] == pytest.approx(b, rel=1e-6)
