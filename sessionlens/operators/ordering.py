"""Per-key ordered scans: numbering rows within a group and looking back one row.

Both are window functions over ``partitionBy(key).orderBy(...)`` for ordinary
keys. For hot keys (see ``skew``) the ordering is cut into slices by a
caller-supplied slice column that never decreases along the ordering; each
(key, slice) is scanned in parallel and a per-slice summary, one row per
slice, carries what crosses a slice edge: the row count for numbering, the
last value for look-back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.times import floor_div
from sessionlens.operators.skew import DEFAULT_MAX_KEYS, DEFAULT_MIN_ROWS, HotKeys, split_hot

_SLICE = "_sl_slice"
_LPOS = "_sl_lpos"
_CNT = "_sl_cnt"
_OFF = "_sl_off"
_OSLICE = "_sl_oslice"
_LAST = "_sl_lastv"
_PREVSLICE = "_sl_prev_slice_v"
_LOCALPREV = "_sl_local_prev"
_K = "_sl_k"
_KNULL = "_sl_knull"
_OK = "_sl_ok"
_OKNULL = "_sl_oknull"
_SKEY = "_sl_skey"
_UPSLICE = "_sl_up_slice"
_UPLAST = "_sl_up_last"


def _surrogate(df: DataFrame, key: str) -> DataFrame:
    """Add a non-null stand-in for the key plus a null flag.

    Windows, aggregates and joins of the hot branch all use the same plain
    columns ``(_sl_k, _sl_knull, _sl_slice)``, so the join that carries values
    across slices lines up with the partitioning of the window before it and
    does not shuffle the hot rows a second time. (A null-safe join on the key
    would be planned on rewritten keys and force that second shuffle.)
    """
    default = F.lit(0).cast(df.schema[key].dataType)
    return df.withColumn(_K, F.coalesce(F.col(key), default)).withColumn(_KNULL, F.col(key).isNull())


def _on(left: DataFrame, right: DataFrame) -> Column:
    return (
        (left[_K] == right[_OK])
        & (left[_KNULL] == right[_OKNULL])
        & (left[_SLICE] == right[_OSLICE])
    )


def slices_with_undated(time: str, text: str, slice_ms: int, *, nulls_last: bool) -> Column:
    """Slices of an order by ``time``, then ``text``, that also divide a key's rows without a time.

    Dated rows are sliced by ``slice_ms`` of the clock, the others by how their text begins. Nulls
    come last or first in both columns.
    """
    edge = F.lit((1 << 63) - 1 if nulls_last else -(1 << 63))
    undated, begins = F.col(time).isNull(), F.coalesce(F.left(text, F.lit(8)), F.lit(""))
    side = F.col(text).isNull() if nulls_last else F.col(text).isNotNull()
    return F.struct(
        F.coalesce(floor_div(F.col(time).cast("long"), slice_ms), edge).alias("time"),
        (undated & side).alias("side"),
        F.when(undated, begins).otherwise("").alias("text"),
    )


def number_within_group(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[Column],
    slice_by: Column,
    out: str = "pos",
    hot_min_rows: int = DEFAULT_MIN_ROWS,
    max_hot_keys: int = DEFAULT_MAX_KEYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Append ``out``: 1, 2, ... within each key in the given order.

    ``slice_by`` must not decrease along ``order`` and must not be null; it
    is only evaluated on rows of hot keys.
    """
    ordinary, heavy = split_hot(df, key, min_rows=hot_min_rows, max_keys=max_hot_keys, hot=hot)
    cols = list(df.columns)

    plain = ordinary.withColumn(
        out, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")
    )

    sliced = _surrogate(heavy.withColumn(_SLICE, slice_by), key)
    local = sliced.withColumn(
        _LPOS, F.row_number().over(Window.partitionBy(_K, _KNULL, _SLICE).orderBy(*order))
    )
    counts = sliced.groupBy(_K, _KNULL, _SLICE).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.partitionBy(_K, _KNULL).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        F.col(_K).alias(_OK),
        F.col(_KNULL).alias(_OKNULL),
        F.col(_SLICE).alias(_OSLICE),
        F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF),
    )
    numbered = local.join(offsets, _on(local, offsets)).withColumn(
        out, (F.col(_OFF) + F.col(_LPOS)).cast("long")
    )
    return plain.select(*cols, out).unionByName(numbered.select(*cols, out))


def previous_in_group(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    value: str,
    slice_by: Column,
    coarser_slices: Sequence[Column] = (),
    out: str = "prev",
    hot_min_rows: int = DEFAULT_MIN_ROWS,
    max_hot_keys: int = DEFAULT_MAX_KEYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Append ``out``: ``value`` of the previous row of the same key in ``order``.

    The first row of a key gets null. ``order`` should identify rows uniquely
    within a key so that "previous" is well defined.

    For a hot key, each slice's first row takes its previous value from a
    summary with one row per slice (the slice's last value). That summary is
    itself a look-back over slices, so when ``coarser_slices`` are given
    (each constant within a finer slice and non-decreasing along ``order``,
    such as a file's hour for files) it goes through this function again,
    sliced by the next coarser column. A key spread over very many slices
    then never puts all of them in one task.
    """
    ordinary, heavy = split_hot(df, key, min_rows=hot_min_rows, max_keys=max_hot_keys, hot=hot)
    cols = list(df.columns)

    plain = ordinary.withColumn(
        out, F.lag(value).over(Window.partitionBy(key).orderBy(*order))
    )

    coarse = [f"_sl_coarse{i}" for i in range(len(coarser_slices))]
    sliced = _surrogate(heavy.withColumn(_SLICE, slice_by), key)
    sliced = sliced.withColumns(dict(zip(coarse, coarser_slices)))
    ws = Window.partitionBy(_K, _KNULL, _SLICE).orderBy(*order)
    local = sliced.withColumn(_LOCALPREV, F.lag(value).over(ws)).withColumn(
        _LPOS, F.row_number().over(ws)
    )
    slices = sliced.groupBy(_K, _KNULL, _SLICE).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(_LAST),
        *[F.min(c).alias(c) for c in coarse],
    )
    if coarse:
        # The summary gets its own column names, so the inner call's working
        # columns never overwrite the ones this level joins on.
        up = [f"_sl_up_c{i}" for i in range(len(coarse))]
        summary = slices.select(
            F.when(~F.col(_KNULL), F.col(_K)).alias(_SKEY),
            F.col(_SLICE).alias(_UPSLICE),
            F.col(_LAST).alias(_UPLAST),
            *[F.col(c).alias(u) for c, u in zip(coarse, up)],
        )
        stepped = previous_in_group(
            summary,
            key=_SKEY,
            order=[_UPSLICE],
            value=_UPLAST,
            slice_by=F.col(up[0]),
            coarser_slices=[F.col(u) for u in up[1:]],
            out=_PREVSLICE,
            hot_min_rows=hot_min_rows,
            max_hot_keys=max_hot_keys,
        )
        default = F.lit(0).cast(df.schema[key].dataType)
        carried = stepped.select(
            F.coalesce(F.col(_SKEY), default).alias(_OK),
            F.col(_SKEY).isNull().alias(_OKNULL),
            F.col(_UPSLICE).alias(_OSLICE),
            F.col(_PREVSLICE),
        )
    else:
        wk = Window.partitionBy(_K, _KNULL).orderBy(_SLICE)
        carried = slices.select(
            F.col(_K).alias(_OK),
            F.col(_KNULL).alias(_OKNULL),
            F.col(_SLICE).alias(_OSLICE),
            F.lag(_LAST).over(wk).alias(_PREVSLICE),
        )
    joined = local.join(carried, _on(local, carried)).withColumn(
        out, F.when(F.col(_LPOS) == 1, F.col(_PREVSLICE)).otherwise(F.col(_LOCALPREV))
    )
    return plain.select(*cols, out).unionByName(joined.select(*cols, out))
