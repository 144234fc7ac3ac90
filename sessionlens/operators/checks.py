"""Data checks that return offending rows, or raise instead.

Each check returns a DataFrame of the rows that break a rule. With
``raise_on_problem=True`` the same DataFrame raises an error as soon as an
offending row is computed, so a pipeline can stop on bad data without a
separate counting pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.ordering import previous_in_group
from sessionlens.operators.skew import DEFAULT_MAX_KEYS, DEFAULT_MIN_ROWS, HotKeys


def _maybe_raise(df: DataFrame, raise_on_problem: bool, message: Column, always: Column) -> DataFrame:
    """Raise on the first row; ``always`` is a condition true on every row of ``df``.

    The error sits in a filter over a data column, so the optimizer can neither
    fold it away nor prune it with unused columns.
    """
    if not raise_on_problem:
        return df
    return df.where(F.when(always, F.raise_error(message)).otherwise(F.lit(True)))


def check_time_order(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    time: str,
    slice_by: Column | None = None,
    coarser_slices: Sequence[Column] = (),
    prev: str = "prev_time",
    raise_on_problem: bool = False,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
    max_hot_keys: int = DEFAULT_MAX_KEYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Rows whose ``time`` is earlier than that of the previous row of the same key.

    "Previous" follows ``order`` (the arrival order, such as file then line
    number), not time. Equal times pass and a key's first row passes. Rows
    with a null time are skipped. Returns the input columns plus ``prev``.

    ``slice_by`` cuts a hot key's arrival order into parallel slices; it must
    not decrease along ``order`` (the default is the first order column).
    ``coarser_slices`` group those slices in turn (see
    ``ordering.previous_in_group``).
    """
    rows = df.where(F.col(time).isNotNull())
    slicer = slice_by if slice_by is not None else F.col(order[0])
    with_prev = previous_in_group(
        rows,
        key=key,
        order=order,
        value=time,
        slice_by=slicer,
        coarser_slices=coarser_slices,
        out=prev,
        hot_min_rows=hot_min_rows,
        max_hot_keys=max_hot_keys,
        hot=hot,
    )
    found = with_prev.where(F.col(time) < F.col(prev))
    message = F.concat(
        F.lit("time order check failed: "),
        F.to_json(F.struct(*[F.col(c) for c in found.columns])),
    )
    return _maybe_raise(found, raise_on_problem, message, F.col(prev).isNotNull())


def check_group_counts(
    summaries: DataFrame,
    details: DataFrame,
    *,
    key: str,
    stated: str,
    actual: str = "actual",
    problem: str = "problem",
    raise_on_problem: bool = False,
) -> DataFrame:
    """Reconcile each group's stated row count with its detail rows.

    Summaries are de-duplicated per key (re-sent identical copies count
    once). One row per key with a problem: ``missing`` (stated, no details;
    ``actual`` 0), ``unannounced`` (details, no summary; ``stated`` null) or
    ``count_mismatch``. Keys that agree are not reported.

    Both sides are aggregated by key before the full outer join, so the join
    reuses their partitioning and handles one row per key.
    """
    stated_df = summaries.groupBy(key).agg(F.max(stated).alias(stated), F.lit(True).alias("_sl_s"))
    counted = details.groupBy(key).agg(F.count(F.lit(1)).alias(actual))
    joined = stated_df.join(counted, on=key, how="full")
    kind = (
        F.when(F.col("_sl_s").isNull(), F.lit("unannounced"))
        .when(F.col(actual).isNull(), F.lit("missing"))
        .when(~F.col(stated).eqNullSafe(F.col(actual)), F.lit("count_mismatch"))
    )
    found = joined.select(
        key,
        F.col(stated),
        F.coalesce(F.col(actual), F.lit(0)).cast("long").alias(actual),
        kind.alias(problem),
    ).where(F.col(problem).isNotNull())
    message = F.concat(
        F.lit("group count check failed: "), F.to_json(F.struct(*[F.col(c) for c in found.columns]))
    )
    return _maybe_raise(found, raise_on_problem, message, F.col(problem).isNotNull())
