"""Sessionization and gaps between consecutive events of a key.

A key's events form one session as long as each event follows the previous
one by at most ``gap_ms``; a larger gap starts a new session. Exactly
``gap_ms`` stays in the session. Equal times all count, a lone event is a
session of duration 0, negative and zero times are ordinary values, and a
session has no length cap. Rows with a null time are skipped and all null
keys form one group.

Plan. Rows of ordinary keys are hash-partitioned by key and numbered into
sessions with window functions (lag, then a running sum of break flags), then
aggregated with no further shuffle. Rows of hot keys (see ``skew``) are cut
into time slices of ``hot_slice_ms``; each (key, slice) is sessionized
independently, and only the sessions that touch a slice edge closely enough
to continue across it (at most two per slice) are merged in a second, small
step. Everything stays in long arithmetic, so no timestamp range limits the
input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.times import floor_div, millis, require_positive
from sessionlens.operators.skew import DEFAULT_MAX_KEYS, DEFAULT_MIN_ROWS, HotKeys, split_hot
from sessionlens.operators.spans import merge_spans

DEFAULT_GAP_MS = 60_000
DEFAULT_HOT_SLICE_MS = 60_000

_T = "_sl_t"
_SLICE = "_sl_slice"
_PREV = "_sl_prev"
_NEXT = "_sl_next"
_BRK = "_sl_brk"
_SNO = "_sl_sno"
_S = "_sl_start"
_E = "_sl_end"
_N = "_sl_n"
_FIRST = "_sl_first"
_LAST = "_sl_last"
_MKEY = "_sl_mkey"


def _break(cur, prev, gap_ms: int):
    """1 where a new session starts: no previous row, or a gap above gap_ms.

    ``try_subtract`` yields null only when the gap exceeds the long range,
    which is certainly a break.
    """
    return F.coalesce(F.try_subtract(cur, prev) > F.lit(gap_ms), F.lit(True)).cast("int")


def _events(df: DataFrame, key: str, time: str) -> DataFrame:
    return df.select(F.col(key), millis(df, time).alias(_T)).where(F.col(_T).isNotNull())


def _plain_sessions(ev: DataFrame, key: str, gap_ms: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(_T)
    numbered = ev.withColumn(_BRK, _break(F.col(_T), F.lag(_T).over(w), gap_ms)).withColumn(
        _SNO, F.sum(_BRK).over(w)
    )
    return numbered.groupBy(key, _SNO).agg(
        F.min(_T).alias(_S), F.max(_T).alias(_E), F.count(F.lit(1)).alias(_N)
    )


def _sliced_sessions(ev: DataFrame, key: str, gap_ms: int, slice_ms: int) -> DataFrame:
    sliced = ev.withColumn(_SLICE, floor_div(_T, slice_ms))
    w = Window.partitionBy(key, _SLICE).orderBy(_T)
    numbered = (
        sliced.withColumn(_PREV, F.lag(_T).over(w))
        .withColumn(_NEXT, F.lead(_T).over(w))
        .withColumn(_BRK, _break(F.col(_T), F.col(_PREV), gap_ms))
        .withColumn(_SNO, F.sum(_BRK).over(w))
    )
    parts = numbered.groupBy(key, _SLICE, _SNO).agg(
        F.min(_T).alias(_S),
        F.max(_T).alias(_E),
        F.count(F.lit(1)).alias(_N),
        F.max(F.col(_PREV).isNull()).alias(_FIRST),
        F.max(F.col(_NEXT).isNull()).alias(_LAST),
    )
    # A slice's first session may continue one from an earlier slice only if
    # it starts within gap_ms of the slice's lower edge; its last session may
    # continue into a later slice only if it ends within gap_ms of the upper
    # edge. Those parts share the merge group (null); every other part is
    # final and keeps its slice as its group.
    near_lower = F.col(_FIRST) & (F.pmod(F.col(_S), F.lit(slice_ms)) <= F.lit(gap_ms))
    near_upper = F.col(_LAST) & (F.pmod(F.col(_E), F.lit(slice_ms)) >= F.lit(slice_ms - 1 - gap_ms))
    grouped = parts.withColumn(
        _MKEY, F.when(near_lower | near_upper, F.lit(None)).otherwise(F.col(_SLICE))
    )
    w2 = Window.partitionBy(key, _MKEY).orderBy(_S)
    merged = grouped.withColumn(_BRK, _break(F.col(_S), F.lag(_E).over(w2), gap_ms)).withColumn(
        _SNO, F.sum(_BRK).over(w2)
    )
    return merged.groupBy(key, _MKEY, _SNO).agg(
        F.min(_S).alias(_S), F.max(_E).alias(_E), F.sum(_N).alias(_N)
    )


OUTPUTS = ("start_ms", "end_ms", "event_count", "duration_ms")


def _sessions_of_spans(df: DataFrame, key: str, time: str, end: str, sums: Sequence[str], gap_ms: int) -> DataFrame:
    spans = df.select(key, millis(df, time).alias(_S), millis(df, end).alias(_E), F.lit(1).cast("long").alias(_N), *sums)
    known = spans.where(F.col(_S).isNotNull() & F.col(_E).isNotNull())
    return merge_spans(known, [key], start=_S, end=_E, gap_ms=gap_ms, sums=[_N, *sums])


def sessionize(
    df: DataFrame,
    *,
    key: str = "sid",
    time: str = "time",
    end: str | None = None,
    sums: Sequence[str] = (),
    names: Mapping[str, str] | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
    hot_slice_ms: int = DEFAULT_HOT_SLICE_MS,
    max_hot_keys: int = DEFAULT_MAX_KEYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """One row per session: ``key, start_ms, end_ms, event_count, duration_ms``.

    ``time`` may be a long in milliseconds or a timestamp (see
    ``functions.times.millis``). ``start_ms`` and ``end_ms`` are the first and
    last event times, ``duration_ms`` their difference. The result does not
    depend on input order or partitioning. ``hot`` passes hot keys estimated
    elsewhere (see ``skew.hot_keys``); by default they are estimated from ``df``.

    With ``end``, rows are spans from ``time`` to ``end``, such as sessions found before, and the
    gap is counted from the latest end so far. ``sums`` names columns of such rows to add up, which
    follow the others. ``names`` renames output columns, so that the operator can run on its own output.
    """
    require_positive("gap_ms", gap_ms)
    require_positive("hot_slice_ms", hot_slice_ms)
    if sums and end is None:
        raise ValueError("sums are for spans: give end as well")
    named = {c: c for c in OUTPUTS} | dict(names or {})
    if set(named) != set(OUTPUTS):
        raise ValueError(f"names may rename {OUTPUTS}, got {sorted(named)}")
    cols = [
        F.col(key),
        F.col(_S).alias(named["start_ms"]),
        F.col(_E).alias(named["end_ms"]),
        F.col(_N).alias(named["event_count"]),
        (F.col(_E) - F.col(_S)).alias(named["duration_ms"]),
    ]
    if end is not None:
        return _sessions_of_spans(df, key, time, end, sums, gap_ms).select(*cols, *sums)
    ordinary, heavy = split_hot(
        _events(df, key, time), key, min_rows=hot_min_rows, max_keys=max_hot_keys, hot=hot
    )
    plain = _plain_sessions(ordinary, key, gap_ms)
    sliced = _sliced_sessions(heavy, key, gap_ms, hot_slice_ms)
    return plain.select(*cols).unionByName(sliced.select(*cols))


def _gaps(df: DataFrame, key: str, cur: str) -> DataFrame:
    """Rows that have a previous event, with the gap to it (null only past the long range)."""
    return df.where(F.col(_PREV).isNotNull()).select(
        key, F.try_subtract(F.col(cur), F.col(_PREV)).alias("gap_ms")
    )


def event_gaps(
    df: DataFrame,
    *,
    key: str = "sid",
    time: str = "time",
    hot_min_rows: int = DEFAULT_MIN_ROWS,
    hot_slice_ms: int = DEFAULT_HOT_SLICE_MS,
    max_hot_keys: int = DEFAULT_MAX_KEYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """One row per event but a key's first: ``key, gap_ms`` to the previous event.

    Events of a key are ordered by time; tied times give a gap of 0. Hot keys
    take the gap across a slice edge from a per-slice summary (first and last
    time of each slice), so no task holds all of a hot key's rows.
    """
    require_positive("hot_slice_ms", hot_slice_ms)
    plain, heavy = split_hot(
        _events(df, key, time), key, min_rows=hot_min_rows, max_keys=max_hot_keys, hot=hot
    )

    w = Window.partitionBy(key).orderBy(_T)
    plain_gaps = _gaps(plain.select(key, _T, F.lag(_T).over(w).alias(_PREV)), key, _T)

    hot = heavy.withColumn(_SLICE, floor_div(_T, hot_slice_ms))
    ws = Window.partitionBy(key, _SLICE).orderBy(_T)
    inner = _gaps(hot.select(key, _T, F.lag(_T).over(ws).alias(_PREV)), key, _T)
    slices = hot.groupBy(key, _SLICE).agg(F.min(_T).alias(_S), F.max(_T).alias(_E))
    wk = Window.partitionBy(key).orderBy(_SLICE)
    across = _gaps(slices.select(key, _S, F.lag(_E).over(wk).alias(_PREV)), key, _S)
    return plain_gaps.unionByName(inner).unionByName(across)
