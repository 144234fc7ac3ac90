"""Sessions from spans of time: single events, parts of sessions, or whole sessions again.

Spans of a key belong together as long as each starts at most ``gap_ms`` after the latest end
before it. All that start in the same ``gap_ms`` of the clock do so in any case. They are
combined first, before the shuffle, so a key costs one row per ``gap_ms`` however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.times import floor_div, require_positive

_CELL = "_sl_cell"
_NO = "_sl_no"


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *, start: str, end: str, gap_ms: int, sums: Sequence[str] = ()
) -> DataFrame:
    """One row per run of connected spans of a key: ``keys, start, end, sums``.

    ``start`` and ``end`` are long columns without nulls, ``sums`` are added up. Equal keys are one
    group, nulls included. Any order and any split of the input gives the same result, and
    merging a result again changes nothing.
    """
    require_positive("gap_ms", gap_ms)
    totals = [F.sum(c).alias(c) for c in sums]
    bounds = [F.min(start).alias(start), F.max(end).alias(end)]
    cells = spans.groupBy(*keys, floor_div(start, gap_ms).alias(_CELL)).agg(*bounds, *totals)
    order = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # The difference is null for the first span, and where it exceeds the long range.
    starts_new = F.coalesce(F.try_subtract(start, reached) > gap_ms, F.lit(True)).cast("int")
    numbered = cells.withColumn(_NO, starts_new).withColumn(_NO, F.sum(_NO).over(order))
    return numbered.groupBy(*keys, _NO).agg(*bounds, *totals).drop(_NO)
