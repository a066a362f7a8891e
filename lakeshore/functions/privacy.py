"""Column expressions for de-identification: salted tokens and value bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary band edges (lower bound inclusive) and the five labels they make.
# The middle labels use an en dash, U+2013.
SALARY_BAND_EDGES = (3000, 5000, 8000, 12000)
SALARY_BAND_LABELS = ("< 3000", "3000–4999", "5000–7999", "8000–11999", "12000+")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_token(c: str | Column, salt: str) -> Column:
    """64 lower-case hex digits of SHA-256 over UTF-8 ``salt || value``.

    A NULL value gives a NULL token (the empty string does not).
    """
    if salt is None:
        raise ValueError("a salt is required")
    return F.sha2(F.concat(F.lit(salt), _col(c).cast("string")), 256)


def band(
    c: str | Column,
    edges: Sequence[float] = SALARY_BAND_EDGES,
    labels: Sequence[str] = SALARY_BAND_LABELS,
) -> Column:
    """Generalise a number into labelled bands; each edge opens the next band.

    NULL input gives a NULL band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be ascending")
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
