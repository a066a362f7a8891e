"""Jobs that read the stored typed exports give the same results as from raw text."""

import uuid
from collections import Counter

import pytest

from lakeshore.plans import medallion
from lakeshore.plans.medallion import store_typed_exports


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_new_deliveries_are_added(spark, data_root, tmp_path):
    rows, schema = medallion.landed(spark, f"{data_root}/sf0.001"), f"typed_{uuid.uuid4().hex[:8]}"
    path = f"{tmp_path}/staff_exports.parquet"
    rows.filter("loaded_at < '2025-06-01'").write.parquet(path)
    store_typed_exports(spark, str(tmp_path), schema)
    parts = {r[0] for r in spark.table(f"{schema}.typed_exports_rows").select("_part").distinct().collect()}
    rows.filter("loaded_at >= '2025-06-01'").write.mode("append").parquet(path)
    for _ in range(2):
        table = store_typed_exports(spark, str(tmp_path), schema)
        assert _rows(spark.table(table)) == _rows(medallion.typed_exports(rows))
        counts = spark.table(f"{schema}.typed_exports_rows").groupBy("_part").count().collect()
        assert len(counts) == 2 and parts < {r[0] for r in counts}
