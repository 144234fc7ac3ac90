"""Aggregate expressions for the six summary statistics.

Every statistic ignores nulls. All of them are plain Spark aggregates, so a
``groupBy(...).agg(...)`` holding them runs with partial (map-side)
aggregation: a hot group is pre-combined on every executor before the
shuffle, and only one small buffer per group and partition crosses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statistic names, in the order of the standard report.
STATS = ("count", "average", "variance", "median", "min", "max")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_variance(x: str | Column) -> Column:
    """Population variance of an integral measure, exact until the last step where 38 digits suffice.

    ``(n * sum(x^2) - sum(x)^2) / n^2``, with the numerator in 38-digit
    decimals, so only the final conversion and division round. Where a step would
    overflow, the floating-point variance takes its place. One value gives 0.0, no
    value gives null.
    """
    v = _col(x)
    d = v.cast("decimal(38,0)")
    n = F.count(v).cast("decimal(38,0)")
    squares = F.try_multiply(n, F.try_sum(F.try_multiply(d, d)))
    total = F.sum(d)
    numerator = F.try_subtract(squares, F.try_multiply(total, total)).cast("double")
    # try_sum skips the squares that overflowed, so one too large a value rules the exact form out.
    fits = F.max(F.abs(v.cast("double"))) < 1e18
    exact = F.when(fits, numerator / (F.count(v).cast("double") * F.count(v).cast("double")))
    return F.coalesce(exact, F.var_pop(v))


def statistic(name: str, x: str | Column, *, integral: bool = True) -> Column:
    """One named statistic of ``x``.

    ``count`` counts non-null values; ``average`` is the arithmetic mean;
    ``variance`` is the population variance (divides by n); ``median`` is the
    exact median, the mean of the two middle values for an even count;
    ``median_int`` is that median truncated toward zero; ``min`` and ``max``
    keep the measure's type.
    """
    v = _col(x)
    if name == "count":
        return F.count(v)
    if name == "average":
        return F.avg(v)
    if name == "variance":
        return exact_variance(v) if integral else F.var_pop(v)
    if name == "median":
        return F.median(v)
    if name == "median_int":
        return F.median(v).cast("long")
    if name == "min":
        return F.min(v)
    if name == "max":
        return F.max(v)
    raise ValueError(f"unknown statistic {name!r}")


def summary(
    x: str | Column,
    stats: tuple[str, ...] | list[str] = STATS,
    *,
    names: dict[str, str] | None = None,
    integral: bool = True,
) -> list[Column]:
    """The chosen statistics of ``x`` as aliased aggregate columns.

    ``names`` renames any output column, for example ``{"count": "sessions"}``.
    """
    names = names or {}
    return [statistic(s, x, integral=integral).alias(names.get(s, s)) for s in stats]
