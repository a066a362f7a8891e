"""Reporting chains and spans of control, checked against a brute-force walk."""

from lakeshore.operators.hierarchy import chain_to_top, managing, span_of_control

# employee -> manager; 7 reports to 99 who is no employee; 20-21-22 form a cycle
# with 23 hanging below it; 30 manages itself.
EDGES = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 5), (7, 99), (8, 7),
         (20, 21), (21, 22), (22, 20), (23, 20), (30, 30), (31, 30)]


def _brute_chain(edges):
    manager = dict(edges)
    out = {}
    for e in manager:
        seen, cur, steps = {e}, e, 0
        while True:
            m = manager[cur]
            if m is None or m not in manager:
                out[e] = (steps, cur)
                break
            if m in seen:
                out[e] = (None, None)
                break
            seen.add(m)
            cur, steps = m, steps + 1
    return out


def _brute_span(edges):
    manager = dict(edges)
    out = {}
    for m in {m for _, m in edges if m is not None}:
        direct = sum(1 for _, x in edges if x == m)
        below = set()
        frontier = [e for e, x in edges if x == m]
        while frontier:
            e = frontier.pop()
            if e in below or e == m:
                continue
            below.add(e)
            frontier += [c for c, x in edges if x == e]
        out[m] = (direct, len(below))
    return out


def test_chain_to_top(spark):
    df = spark.createDataFrame(EDGES, "employee_id bigint, manager_id bigint")
    got = {r["employee_id"]: (r["depth"], r["top_id"]) for r in chain_to_top(df).collect()}
    assert got == _brute_chain(EDGES)
    assert got[6] == (4, 1) and got[8] == (1, 7) and got[23] == (None, None)


def test_span_of_control(spark):
    df = spark.createDataFrame(EDGES, "employee_id bigint, manager_id bigint")
    got = {r["manager_id"]: (r["direct_reports"], r["total_reports"]) for r in span_of_control(df).collect()}
    assert got == _brute_span(EDGES)
    assert got[1] == (2, 5) and got[20] == (2, 3) and got[30] == (2, 1)


def test_only_employees_with_reports_take_part_in_the_rounds(spark):
    df = spark.createDataFrame(EDGES, "employee_id bigint, manager_id bigint")
    got = {r["employee_id"]: r["direct_reports"] for r in managing(df).collect()}
    assert got == {1: 2, 2: 1, 4: 1, 5: 1, 7: 1, 20: 2, 21: 1, 22: 1, 30: 2}


def test_long_chains_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 3001)]  # 0 is no employee
    ring = [(10_000 + n, 10_000 + (n + 1) % 7) for n in range(7)] + [(20_000, 10_003), (20_001, 20_000)]
    df = spark.createDataFrame(chain + ring, "employee_id bigint, manager_id bigint")
    got = {r["manager_id"]: (r["direct_reports"], r["total_reports"]) for r in span_of_control(df).collect()}
    expected = {n: (1, 3000 - n) for n in range(3000)} | {n: (1, 8) for n in range(10_000, 10_007)}
    assert got == expected | {10_003: (2, 8), 20_000: (1, 1)}
    depth = {r["employee_id"]: r["depth"] for r in chain_to_top(df).collect()}
    assert depth[3000] == 2999 and depth[20_001] is None


def test_no_employees(spark):
    none = spark.createDataFrame([], "employee_id bigint, manager_id bigint")
    assert span_of_control(none).count() == chain_to_top(none).count() == 0
