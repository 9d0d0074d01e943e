"""Column expressions for statistics that stay defined on awkward data.

Spark runs with ANSI semantics, where ``1/0`` and ``corr`` of a constant column raise.
Every ratio here goes through ``try_divide`` so an undefined value becomes NULL, and
correlation is built from the ``regr_*`` aggregates, which see only complete pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a, b)


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-Infinity become NULL)."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL for fewer than two pairs or a constant side."""
    a, b = col(a), col(b)
    # regr_* take (y, x); the symmetric formula does not care which is which
    sxy = F.regr_sxy(a, b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, div(sxy, denom))


def sqrt_or_null(c: Column) -> Column:
    return F.when(c >= 0, F.sqrt(c))


def count_null(c: str | Column) -> Column:
    return F.count_if(col(c).isNull())


def safe_pow(a: str | Column, b: str | Column) -> Column:
    """a ** b, NULL where the result is not a finite real number."""
    return finite(F.pow(col(a), col(b)))
