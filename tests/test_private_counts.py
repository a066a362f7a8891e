"""Headcounts with noise: its distribution, the budget and repeated releases."""

import math
import uuid
from collections import Counter

import pytest

from lakeshore.plans import privacy
from lakeshore.plans.medallion import current_employees


def test_noise_has_the_stated_distribution(spark):
    for epsilon in (1.0, 0.25):
        rows = spark.range(200_000).select(privacy.geometric_noise(epsilon).alias("k")).groupBy("k").count().collect()
        found, ratio = {r["k"]: r["count"] / 200_000 for r in rows}, math.exp(-epsilon)
        for k in range(-5, 6):
            assert found[k] == pytest.approx((1 - ratio) / (1 + ratio) * ratio ** abs(k), abs=0.005)


def test_release_keeps_to_its_budget(spark, data_root):
    folder, schema = f"{data_root}/sf0.001", f"private_{uuid.uuid4().hex[:8]}"
    first = {r[0]: r[1] for r in privacy.private_headcount_release(spark, folder, 1.0, 2.5, schema).collect()}
    exact = Counter(r[0] for r in current_employees(spark, folder).select("department_id").collect())
    listed = {r[0] for r in spark.read.parquet(f"{folder}/departments.parquet").select("department_id").collect()}
    assert set(first) == listed | {None}
    assert all(abs(first[d] - exact[d]) <= 40 for d in listed)
    assert any(first[d] != exact[d] for d in listed) and any(n < 0 for n in first.values())
    other = {r[0]: r[1] for r in privacy.private_headcount_release(spark, folder, 1.5, 2.5, schema).collect()}
    assert other != first
    for _ in range(2):  # released before, so it costs nothing and shows nothing new
        assert {r[0]: r[1] for r in privacy.private_headcount_release(spark, folder, 1.0, 2.5, schema).collect()} == first
    with pytest.raises(PermissionError):
        privacy.private_headcount_release(spark, folder, 0.5, 2.5, schema)
    assert {r[0]: r[1] for r in spark.table(f"{schema}.private_headcount").collect()} == other
