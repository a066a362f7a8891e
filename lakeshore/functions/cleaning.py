"""Column expressions that clean and type raw export text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail a job on a bad value: anything that does not
parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw text value: space and tab.
BLANKS = " \t"

# Values that mean "missing" once surrounding blanks are stripped.
MISSING_MARKERS = ("", "-")

# English month abbreviations in calendar order (the reference SQL compares them in upper case).
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Two-digit years at or above this value are read as 19yy, below it as 20yy.
DEFAULT_PIVOT_YEAR = 69


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Strip blanks from both ends; NULL for missing markers and NULL input."""
    trimmed = F.btrim(_col(c), F.lit(BLANKS))
    return F.when(~trimmed.isin(*markers), trimmed)


def parse_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Decimal digits (leading zeros allowed) as an integer; else NULL.

    Values outside the target type's range are NULL as well.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(type_name))


def parse_decimal(c: str | Column, precision: int, scale: int = 2) -> Column:
    """A plain decimal number with at most ``scale`` fraction digits; else NULL."""
    c = _col(c)
    pattern = f"^[0-9]+(\\.[0-9]{{1,{scale}}})?\\z"
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def parse_day_month_year(c: str | Column, pivot_year: int = DEFAULT_PIVOT_YEAR) -> Column:
    """Parse ``dd-MMM-yy`` with an English month in any letter case.

    Two-digit years from ``pivot_year`` to 99 are 19yy, the others 20yy.
    Impossible dates (31-FEB-19) and any other layout give NULL. The parts are
    put together as yyyy-MM-dd, which Spark casts several times faster than it
    parses a pattern.
    """
    c = _col(c)
    ok = c.rlike("^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\\z")
    numbers = F.create_map(*[F.lit(v) for n, name in enumerate(MONTHS, 1) for v in (name, f"-{n:02d}-")])
    year = c.substr(8, 2)
    century = F.when(year.try_cast("int") >= pivot_year, "19").otherwise("20")
    return F.when(ok, F.concat(century, year, numbers[F.upper(c.substr(4, 3))], c.substr(1, 2)).try_cast("date"))


def export_date_from_path(c: str | Column) -> Column:
    """The ``yyyyMMdd`` date written in the file-name part of a path."""
    name = F.substring_index(_col(c), "/", -1)
    digits = F.regexp_extract(name, "[0-9]{8}", 0)
    date = F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)).try_cast("date")
    return F.when(digits > "0001", date)  # there is no year 0
