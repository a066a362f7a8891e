"""Approximate statistics stay within their stated error of the exact values."""

import os

from lakeshore.plans import workforce
from oracle import duck_connection


def test_approximate_queries_within_their_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duck_connection(folder)
    exact = dict(con.execute(
        workforce._W + " SELECT department_id, count(DISTINCT employee_id) FROM typed WHERE employee_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    for r in workforce.approx_distinct_employees_department(spark, folder).collect():
        want = exact[r["department_id"]]
        assert abs(r["approx_employees"] - want) <= 0.05 * want
    salaries = {}
    current = workforce._W + " SELECT department_id, CAST(salary AS DOUBLE) FROM latest WHERE salary IS NOT NULL"
    for dept, sal in con.execute(current).fetchall():
        salaries.setdefault(dept, []).append(sal)
    for r in workforce.approx_salary_quantiles_department(spark, folder).collect():
        values = sorted(salaries[r["department_id"]])
        n = len(values)
        assert r["salaries"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1) + 1
