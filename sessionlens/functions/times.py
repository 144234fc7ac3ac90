"""Column expressions for integer millisecond times.

All event times in this library are 64-bit integers counting milliseconds
since 1970-01-01 UTC. The helpers below stay in plain long arithmetic so they
never overflow and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_positive(name: str, value: int) -> int:
    """Reject a non-positive width or gap before any plan is built."""
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive whole number of milliseconds, got {value!r}")
    return value


def bucket_floor(c: str | Column, width_ms: int) -> Column:
    """Lower bound of the ``width_ms`` bucket holding ``c``: ``c - c % width_ms``.

    ``%`` is the truncating remainder, so the bucket keeps the sign of the
    value: 9,999 and -1 fall in bucket 0 and -15,000 in bucket -10,000.
    A null time gives a null bucket. The result always lies between 0 and
    ``c``, so it cannot overflow.
    """
    require_positive("width_ms", width_ms)
    x = _col(c)
    return x - x % F.lit(width_ms)


def floor_div(c: str | Column, n: int) -> Column:
    """Floor division of a long column by a positive constant, overflow free.

    Used to cut a key's time line into contiguous slices, so negative times
    must round down, not toward zero.
    """
    require_positive("n", n)
    x = _col(c)
    truncated = F.call_function("div", x, F.lit(n))
    return truncated - F.when(x % F.lit(n) < 0, F.lit(1)).otherwise(F.lit(0))


def millis(df: DataFrame, column: str) -> Column:
    """The column as whole milliseconds since 1970-01-01, by its type.

    * integral columns are taken as milliseconds already;
    * ``timestamp_ntz`` is read as wall-clock UTC with no time-zone shift,
      truncating sub-millisecond digits;
    * ``timestamp`` (with local time zone) uses its instant.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.col(column).cast("long")
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(
            f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)"
        )
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col(column))
    raise TypeError(f"column {column!r} of type {dtype.simpleString()} is not a time")
