"""Cleaning and typing expressions against plain-Python versions of the same rules."""

import calendar
import datetime as dt
import re
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from lakeshore.functions.cleaning import MONTHS, clean_text, parse_day_month_year, parse_decimal, parse_integer

MONTH_SPELLINGS = [m for m in MONTHS] + [m.lower() for m in MONTHS] + [m.title() for m in MONTHS] + ["Sept", "XYZ", "ju"]


def clean_model(v):
    if v is None:
        return None
    t = v.strip(" \t")
    return None if t in ("", "-") else t


def integer_model(v):
    if v is None or not re.fullmatch(r"[0-9]+", v):
        return None
    n = int(v)
    return n if n < 2**63 else None


def decimal_model(v):
    if v is None or not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", v):
        return None
    d = Decimal(v)
    return d.quantize(Decimal("0.01")) if d < Decimal(10) ** 10 else None


def date_model(v):
    if v is None or not re.fullmatch(r"[0-9]{2}-[A-Za-z]{3}-[0-9]{2}", v):
        return None
    day, mon, yy = int(v[:2]), v[3:6].upper(), int(v[7:9])
    if mon not in MONTHS:
        return None
    year = 1900 + yy if yy >= 69 else 2000 + yy
    month = MONTHS.index(mon) + 1
    if not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    return dt.date(year, month, day)


pads = st.sampled_from(["", " ", "  ", "\t", " \t"])
digits = st.text(alphabet="0123456789", min_size=1, max_size=22)
dates = st.builds(
    lambda d, m, y: f"{d:02d}-{m}-{y:02d}",
    st.integers(min_value=0, max_value=32),
    st.sampled_from(MONTH_SPELLINGS),
    st.integers(min_value=0, max_value=99),
)
decimals = st.builds(lambda a, b: f"{a}.{b}", digits, st.text(alphabet="0123456789", min_size=0, max_size=3))
cores = st.one_of(digits, dates, decimals, st.sampled_from(["-", "", "n/a", "TBD", "2019-01-05", "+5", "1e3"]),
                  st.text(max_size=8))
values = st.one_of(st.none(), st.builds(lambda a, c, b: a + c + b, pads, cores, pads))


@given(st.lists(values, min_size=1, max_size=60))
def test_expressions_match_the_rules(spark, raw):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, v string")
    c = clean_text("v")
    got = df.select(
        "i", c.alias("c"), parse_integer(c).alias("n"), parse_decimal(c, 12, 2).alias("d"),
        parse_day_month_year(c).alias("h"),
    ).orderBy("i").collect()
    for v, r in zip(raw, got):
        cleaned = clean_model(v)
        assert r["c"] == cleaned, v
        assert r["n"] == integer_model(cleaned), v
        assert r["d"] == decimal_model(cleaned), v
        assert r["h"] == date_model(cleaned), v
