"""Random command logs applied to the versioned table equal the plain-Python replay."""

import datetime as dt
import tempfile
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from lakeshore.plans.roster import command_log, command_outcomes, replay
from roster_model import replay_model

SCHEMA = ("write_seq int, written_at timestamp_ntz, operation string, batch_columns array<string>, "
          "merge_schema boolean, id bigint, name string, country string, bad_column string")
T0 = dt.datetime(2025, 1, 6, 9, 0)

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "Zoë", "", "us", "US"]))
column_sets = st.sampled_from([
    ["id", "name"], ["name", "id"], ["id", "name", "country"], ["id", "country"], ["id", "bad_column"],
    ["id", "name", "bad_column"], ["country", "id", "name"],
])


@st.composite
def command(draw, seq):
    op = draw(st.sampled_from(["OVERWRITE", "INSERT", "APPEND", "UPDATE"]) if seq else st.just("OVERWRITE"))
    cols = draw(column_sets if seq else st.just(["id", "name"]))
    merge = draw(st.booleans())
    n = draw(st.integers(min_value=1, max_value=4))
    rows = []
    for _ in range(n):
        values = {"id": draw(ids), "name": draw(texts), "country": draw(texts), "bad_column": draw(texts)}
        rows.append(values)
    if n > 1 and draw(st.booleans()):
        rows.append(dict(rows[0]))  # an exact repeat
    return [
        {"write_seq": seq, "written_at": T0 + dt.timedelta(days=3 * seq), "operation": op, "batch_columns": cols,
         "merge_schema": merge, **{c: (r[c] if c in cols else None) for c in ("id", "name", "country", "bad_column")}}
        for r in rows
    ]


@st.composite
def logs(draw):
    n = draw(st.integers(min_value=1, max_value=7))
    out = []
    for seq in range(n):
        out += draw(command(seq))
    return out


@given(rows=logs(), cut=st.integers(min_value=0, max_value=7))
def test_random_logs_match_the_model(spark, rows, cut):
    versions, outcomes = replay_model(rows)
    df = spark.createDataFrame([tuple(r[c] for c in ("write_seq", "written_at", "operation", "batch_columns",
                                                      "merge_schema", "id", "name", "country", "bad_column"))
                                for r in rows], SCHEMA)
    path = tempfile.mkdtemp(prefix="roster-prop-") + "/t"
    # apply in two runs (a restart between commands), then once more (nothing new)
    replay(spark, df.filter(df.write_seq < cut), path)
    table = replay(spark, df, path)
    replay(spark, df, path)
    for v in versions:
        got = table.read(version=v["version"])
        assert got.columns == v["schema"]
        assert Counter(tuple(r) for r in got.collect()) == Counter(v["rows"])
    history = {r["version"]: r for r in table.history().collect()}
    assert sorted(history) == [v["version"] for v in versions]
    for v in versions:
        if v["operation"] == "UPDATE":
            assert (history[v["version"]]["matched_rows"], history[v["version"]]["unmatched_ids"]) == (
                v["matched"], v["unmatched"])
    got = {r["write_seq"]: (r["unknown_columns"], r["accepted"], r["version"])
           for r in command_outcomes(spark, table, command_log(df)).collect()}
    assert got == outcomes
