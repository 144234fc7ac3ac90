"""Reference SQL (DuckDB dialect) for session reports, used to test the plans.

The statements read tables registered as views under their own names and
state each result without Spark: sessions by window functions (a new session
where the gap to the previous event exceeds the gap), then plain aggregates.
Variance uses the same exact integer formula as the library, so the two
agree to the last bit.
"""

from __future__ import annotations


def sessions_cte(source: str, key: str, time: str, gap_ms: int) -> str:
    """CTEs ending in ``sessions(key, start_ms, end_ms, event_count, duration_ms)``.

    ``source`` is a query or table yielding ``key`` and ``time`` columns.
    """
    return f"""
ev AS (SELECT {key} AS k, {time} AS t FROM ({source}) src WHERE {time} IS NOT NULL),
flagged AS (
  SELECT k, t,
         CASE WHEN t - lag(t) OVER (PARTITION BY k ORDER BY t) <= {gap_ms} THEN 0 ELSE 1 END AS brk
  FROM ev),
numbered AS (
  SELECT k, t, sum(brk) OVER (PARTITION BY k ORDER BY t
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM flagged),
sessions AS (
  SELECT k AS {key}, min(t) AS start_ms, max(t) AS end_ms, count(*) AS event_count,
         max(t) - min(t) AS duration_ms
  FROM numbered GROUP BY k, sno)"""


def stat_sql(name: str, x: str) -> str:
    """One statistic of ``x`` in DuckDB, matching ``functions.stats.statistic``."""
    n = f"count({x})"
    if name == "count":
        return f"{n}::BIGINT"
    if name == "average":
        return f"sum({x})::DOUBLE / {n}"
    if name == "variance":
        return (
            f"CASE WHEN {n} > 0 THEN CAST({n}::HUGEINT * sum({x}::HUGEINT * {x}) "
            f"- sum({x}::HUGEINT) * sum({x}::HUGEINT) AS DOUBLE) / ({n}::DOUBLE * {n}::DOUBLE) END"
        )
    if name == "median":
        return f"median({x})::DOUBLE"
    if name == "median_int":
        return f"trunc(median({x})::DOUBLE)::BIGINT"
    if name in ("min", "max"):
        return f"{name}({x})"
    raise ValueError(name)


def report_sql(
    source: str,
    key: str,
    time: str,
    gap_ms: int,
    width_ms: int,
    stats: tuple[str, ...] = ("count", "average", "variance", "median", "min", "max"),
    names: dict[str, str] | None = None,
) -> str:
    """Per duration bucket, the chosen statistics of events per session."""
    names = names or {}
    cols = ",\n       ".join(f'{stat_sql(s, "event_count")} AS "{names.get(s, s)}"' for s in stats)
    return f"""WITH {sessions_cte(source, key, time, gap_ms)}
SELECT duration_ms - duration_ms % {width_ms} AS bucket_ms,
       {cols}
FROM sessions GROUP BY 1"""
