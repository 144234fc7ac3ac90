"""Bucketed and grouped summary statistics.

``bucketed_stats`` appends the bucket of a time column and summarises a
measure per bucket; the session reports are that operator applied to the
session table with ``duration_ms`` as the time and ``event_count`` as the
measure. Buckets with no row give no output row.

All statistics are ordinary aggregates, so Spark combines them map-side
before the shuffle: a bucket holding almost every session (short sessions
land in bucket 0) costs one small buffer per partition, not one task with
all its rows. The exact median keeps one count per distinct value of the
measure in each group, which is small for counts of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.stats import STATS, summary
from sessionlens.functions.times import bucket_floor, require_positive
from sessionlens.sources.tables import checkpoint_root

DEFAULT_WIDTH_MS = 10_000

# Column order of the scripted report: integer median before the variance.
INT_MEDIAN_ORDER = ("count", "average", "median_int", "variance", "min", "max")


def time_bucket(df: DataFrame, *, time: str, width_ms: int, out: str = "bucket_ms") -> DataFrame:
    """Append ``out = time - time % width_ms``, the bucket's lower bound.

    The remainder keeps the sign of ``time``: -1 goes to 0, -15,000 to
    -10,000. A null time gives a null bucket; a width of 0 or less is rejected.
    """
    require_positive("width_ms", width_ms)
    return df.withColumn(out, bucket_floor(time, width_ms))


def bucketed_stats(
    df: DataFrame,
    *,
    time: str,
    measure: str | Column,
    width_ms: int,
    bucket: str = "bucket_ms",
    by: Sequence[str | Column] = (),
    stats: Sequence[str] = STATS,
    names: dict[str, str] | None = None,
    integral: bool = True,
) -> DataFrame:
    """Per bucket of ``time`` (and optional leading ``by`` keys), the statistics of ``measure``.

    Output columns: ``*by, bucket, *stats`` (renamed through ``names``).
    """
    require_positive("width_ms", width_ms)
    keyed = df.select(
        *[_as_col(b) for b in by],
        bucket_floor(time, width_ms).alias(bucket),
        _as_col(measure).alias("_sl_m"),
    )
    keys = [k for k in keyed.columns if k != "_sl_m"]
    return keyed.groupBy(*keys).agg(*summary("_sl_m", tuple(stats), names=names, integral=integral))


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_report(
    sessions: DataFrame,
    *,
    width_ms: int = DEFAULT_WIDTH_MS,
    stats: Sequence[str] = STATS,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Per ``width_ms`` bucket of session duration, statistics of events per session.

    ``bucket_ms, count, average, variance, median, min, max`` by default.
    """
    return bucketed_stats(
        sessions,
        time="duration_ms",
        measure="event_count",
        width_ms=width_ms,
        stats=stats,
        names=names,
    )


def int_median_report(sessions: DataFrame, *, width_ms: int = DEFAULT_WIDTH_MS) -> DataFrame:
    """The report in the scripted shape.

    ``bucket_ms, count, average, median, variance, min, max`` where the median
    is truncated toward zero to a long and min and max are doubles.
    """
    report = session_report(
        sessions, width_ms=width_ms, stats=INT_MEDIAN_ORDER, names={"median_int": "median"}
    )
    return report.withColumn("min", F.col("min").cast("double")).withColumn(
        "max", F.col("max").cast("double")
    )


def group_stats(
    df: DataFrame,
    *,
    by: Sequence[str],
    measure: str,
    stats: Sequence[str] = STATS,
    names: dict[str, str] | None = None,
    integral: bool = True,
) -> DataFrame:
    """The statistics of ``measure`` per group of ``by``; null keys form one group."""
    return df.groupBy(*by).agg(*summary(measure, tuple(stats), names=names, integral=integral))


def approx_median_stats(
    df: DataFrame,
    *,
    time: str,
    measure: str,
    width_ms: int,
    bucket: str = "bucket_ms",
    relative_error: float = 0.001,
) -> DataFrame:
    """Per bucket: exact ``count`` and ``average`` and an approximate median.

    The median is a value of the bucket whose rank is within
    ``relative_error * count`` of the middle rank. It needs a fixed-size
    sketch per bucket and partition instead of one count per distinct value,
    for measures (such as durations in milliseconds) that take many values.
    """
    require_positive("width_ms", width_ms)
    if not 0 < relative_error < 1:
        raise ValueError("relative_error must lie between 0 and 1")
    accuracy = int(round(1 / relative_error))
    return (
        df.select(bucket_floor(time, width_ms).alias(bucket), F.col(measure).alias("_sl_m"))
        .groupBy(bucket)
        .agg(
            F.count("_sl_m").alias("count"),
            F.avg("_sl_m").alias("average_ms"),
            F.percentile_approx("_sl_m", 0.5, accuracy).alias("approx_median_ms"),
        )
    )


def positional_median(
    df: DataFrame,
    *,
    group: str,
    order: Sequence[str],
    measure: str,
    out: str = "median",
) -> DataFrame:
    """Per group, the median taken by position in arrival order, not by rank.

    Rows of a group are taken in ``order`` (which should identify a row within
    its group). For n rows the value at position (n + 1) / 2 is the median
    when n is odd, and the mean of positions n / 2 and n / 2 + 1 when it is
    even, whatever the values: 9, 1, 5 gives 1. This reproduces summaries
    computed by walking a group in the order its rows arrive.

    Plan: a range-partitioned sort on (group, order) spreads even a group
    holding most rows over many tasks; each row's position is its offset in
    its partition (saved, so that all uses agree) plus the number of the group's rows in earlier partitions,
    taken from a per-(group, partition) count table that holds at most one
    row per group and partition.
    """
    pid, rid, cnt, first, off, n, pos = (
        "_sl_pid", "_sl_rid", "_sl_cnt", "_sl_first", "_sl_off", "_sl_n", "_sl_pos",
    )
    ordered = (
        df.select(group, *order, measure)
        .repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(rid, F.monotonically_increasing_id())
    )
    # Saved once: computed again, the range boundaries and so the positions could differ.
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint()
    spans = ordered.groupBy(group, pid).agg(F.count(F.lit(1)).alias(cnt), F.min(rid).alias(first))
    before = Window.partitionBy(group).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col(group).alias("_sl_g"),
        F.col(pid).alias("_sl_p"),
        F.col(first),
        F.coalesce(F.sum(cnt).over(before), F.lit(0)).alias(off),
        F.sum(cnt).over(Window.partitionBy(group)).alias(n),
    )
    ranked = ordered.join(
        spans, ordered[group].eqNullSafe(spans["_sl_g"]) & (ordered[pid] == spans["_sl_p"])
    ).withColumn(pos, F.col(off) + (F.col(rid) - F.col(first)) + 1)
    middle = F.when(
        F.col(n) % 2 == 1, F.col(pos) == (F.col(n) + 1) / 2
    ).otherwise((F.col(pos) == F.col(n) / 2) | (F.col(pos) == F.col(n) / 2 + 1))
    return ranked.where(middle).groupBy(group).agg(F.avg(measure).alias(out))
