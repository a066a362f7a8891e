"""Backtest, drift and choice of penalties against plain fits over rows."""

import os
from collections import defaultdict

import numpy as np
import pytest

from elastic_net_exact import elastic_net
from lakeshore.operators.drift import distribution_distances, mean_shifts
from lakeshore.operators.moments import fit_moments, group_moments, squared_error, total
from lakeshore.operators.regression import FEATURES, LABEL, load_model
from lakeshore.plans import progression as P


def test_backtest_equals_a_fit_per_quarter(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    data = P.dated_samples(spark, folder).filter("complete AND labelled").toPandas()
    found = {r["quarter_start"]: r for r in P.progression_backtest(spark, folder).collect()}
    quarters = sorted(set(data["quarter_start"]))
    assert sorted(found) == quarters[1:] and len(quarters) == 8
    for quarter in quarters[1:]:
        train, test = data[data["quarter_start"] < quarter], data[data["quarter_start"] == quarter]
        w, b = elastic_net(train[list(FEATURES)].to_numpy(float), train[LABEL].to_numpy(float), 0.05, 0.05, tol=1e-9)
        y = test[LABEL].to_numpy(float)
        error = y - test[list(FEATURES)].to_numpy(float) @ w - b
        row = found[quarter]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["rmse"] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
        assert row["mae"] == pytest.approx(np.abs(error).mean(), rel=1e-6)
        assert row["r2"] == pytest.approx(1 - (error**2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-6)


def test_later_samples_leave_earlier_quarters_alone(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    last = P.dated_samples(spark, folder).agg({"quarter_start": "max"}).first()[0]
    for name in ("progression_samples", "sample_collections"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    late = P.dated_samples(spark, folder).filter(f"quarter_start = '{last}'").select("sample_id").limit(5)
    rows = spark.read.parquet(f"{folder}/progression_samples.parquet").join(late, "sample_id").withColumn(LABEL, P.F.lit(1e6))
    rows = rows.withColumn("sample_id", P.F.col("sample_id") + 10**9)
    rows.select(P.samples(spark, folder).columns).write.mode("append").parquet(f"{tmp_path}/progression_samples.parquet")
    rows.selectExpr("sample_id", f"DATE '{last}' AS collected_on", "'X' AS clinic").write.mode("append").parquet(
        f"{tmp_path}/sample_collections.parquet")
    before, after = ({r[0]: r[1:] for r in P.progression_backtest(spark, f).collect()} for f in (folder, str(tmp_path)))
    assert before.pop(last) != after.pop(last)
    assert before.keys() == after.keys()
    assert all(row == pytest.approx(after[quarter]) for quarter, row in before.items())


def test_moments_of_groups_add_up(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(1e4, 3, (60, 3))
    df = spark.createDataFrame([(i % 3, *map(float, r)) for i, r in enumerate(x)] + [(9, None, 1.0, 1.0)], "g int, a double, b double, y double")
    parts = group_moments(df, ["a", "b", "y"], "g")
    every = total(list(parts.values()))
    assert list(parts) == [0, 1, 2] and every.rows == 60
    assert np.allclose(every.products, np.cov(x.T, bias=True) * 60) and np.allclose(every.means, x.mean(axis=0))
    for alpha, ratio in [(0.1, 0.5), (5.0, 0.95), (0.0, 0.0)]:
        w, b = fit_moments(every, alpha, ratio)
        want, start = elastic_net(x[:, :2], x[:, 2], alpha, ratio)
        assert np.allclose(w, want, atol=1e-7) and b == pytest.approx(start, rel=1e-6)
        assert squared_error(every, w, b) == pytest.approx(((x[:, 2] - x[:, :2] @ w - b) ** 2).sum())


def test_drift_equals_a_plain_comparison(spark):
    draw = np.random.default_rng(4)
    rows = [(int(p), float(np.round(draw.normal(p * 0.3, 1), 1)), None if p == 2 else 5.0) for p in draw.integers(0, 4, 500)]
    df = spark.createDataFrame(rows, "period int, x double, flat double").repartition(7)
    values = defaultdict(list)
    for p, x, _ in rows:
        values[p].append(x)
    distances = {(r["period"], r["column_name"]): r["ks"] for r in distribution_distances(df, "period", ["x", "flat"]).collect()}
    shifts = {(r["period"], r["column_name"]): r["mean_shift"] for r in mean_shifts(df, "period", ["x", "flat"]).collect()}
    for p in (1, 2, 3):
        now, earlier = np.array(values[p]), np.concatenate([values[q] for q in range(p)])
        points = np.unique([*now, *earlier])
        want = max(abs((now <= v).mean() - (earlier <= v).mean()) for v in points)
        assert distances[p, "x"] == pytest.approx(want)
        assert shifts[p, "x"] == pytest.approx((now.mean() - earlier.mean()) / earlier.std(ddof=1))
        assert distances[p, "flat"] == (None if p == 2 else 0) and shifts[p, "flat"] is None


def test_penalties_are_chosen_without_the_test_part(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    rows = P.progression_tuning(spark, folder, "m", str(tmp_path)).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 12 and len(chosen) == 1 and chosen[0]["cv_rmse"] == min(r["cv_rmse"] for r in rows)
    data = P.split_features(spark, folder).filter("complete AND labelled AND split = 'train'").toPandas()
    x, y, fold = data[list(FEATURES)].to_numpy(float), data[LABEL].to_numpy(float), data["bucket"].to_numpy() % 5
    error = np.zeros(len(y))
    for f in range(5):
        w, b = elastic_net(x[fold != f], y[fold != f], 0.5, 0.5, tol=1e-9)
        error[fold == f] = y[fold == f] - x[fold == f] @ w - b
    assert next(r for r in rows if r[:2] == (0.5, 0.5))["cv_rmse"] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
    known = {r["split"]: r["rmse"] for r in P.progression_metrics(spark, folder).collect()}
    assert next(r for r in rows if r[:2] == (0.05, 0.05))["test_rmse"] == pytest.approx(known["test"], rel=1e-5)
    assert load_model(spark, str(tmp_path), "m") is not None
