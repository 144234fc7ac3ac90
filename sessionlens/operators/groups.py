"""Grouping into collections, collections back into rows, and tagged merges.

``group_rows`` pages a heavy key's collection over several rows of bounded
size. ``cogroup`` holds every row of a key in one array per side, so it
suits keys of bounded size such as log files. The other operators here are
row-wise or use ordinary aggregates and scale with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.stats import summary
from sessionlens.functions.times import floor_div
from sessionlens.operators.ordering import number_within_group, slices_with_undated
from sessionlens.operators.skew import DEFAULT_MIN_ROWS

_SALT = "_sl_salt"
_SKEY = "_sl_skey"
_POS = "_sl_pos"
_PAGE = "_sl_page"
DEFAULT_MAX_ITEMS = 1_000


def group_rows(
    df: DataFrame,
    *,
    key: str,
    fields: Sequence[str],
    out: str = "events",
    max_items: int = DEFAULT_MAX_ITEMS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Every row's ``fields`` as structs, in pages of ``max_items`` per key: ``key, page, out``.

    Repeated rows and nulls are kept. A key's rows are ordered by the fields in
    turn, ascending with nulls first (strings compare as binary), and page 0 holds
    the first ``max_items``, page 1 the next, and so on. The rule is the same for
    every key, so no array, task or group has to hold all rows of a heavy key.
    Positions come from ``number_within_group``, which slices heavy keys by
    ``fields[0]``, and where that is null by the text in ``fields[1]``.
    """
    item = F.struct(*[F.col(f) for f in fields])
    if max_items < 1:
        raise ValueError("max_items must be at least 1")
    rows = df.select(key, *fields)
    first = rows.schema[fields[0]].dataType
    whole = isinstance(first, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if whole and len(fields) > 1 and isinstance(rows.schema[fields[1]].dataType, T.StringType):
        slicer = slices_with_undated(fields[0], fields[1], 60_000, nulls_last=False)
    elif whole:
        slicer = F.coalesce(floor_div(F.col(fields[0]).cast("long"), 60_000), F.lit(-(1 << 63)))
    elif isinstance(first, (T.DoubleType, T.FloatType, T.DecimalType)):
        slicer = F.coalesce(F.col(fields[0]).cast("double"), F.lit(float("-inf")))
    else:
        slicer = F.coalesce(F.col(fields[0]).cast("string"), F.lit(""))
    numbered = number_within_group(
        rows,
        key=key,
        order=[F.col(f).asc_nulls_first() for f in fields],
        slice_by=slicer,
        out=_POS,
        hot_min_rows=hot_min_rows,
    )
    paged = numbered.withColumn(_PAGE, F.call_function("div", F.col(_POS) - 1, F.lit(max_items)).cast("long"))
    return paged.groupBy(key, _PAGE).agg(F.sort_array(F.collect_list(item)).alias(out)).withColumnRenamed(_PAGE, "page")


def project_bag(df: DataFrame, *, bag: str, field: str, out: str, drop_nulls: bool = False) -> DataFrame:
    """Replace the array of structs ``bag`` by the array of one of its fields.

    The order of the array is kept; with ``drop_nulls`` null values are left out.
    """
    values = F.col(bag).getField(field)
    if drop_nulls:
        values = F.filter(values, lambda v: v.isNotNull())
    keep = [c for c in df.columns if c != bag]
    return df.select(*keep, values.alias(out))


def flatten_bag(df: DataFrame, *, bag: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the array of structs ``bag``, its fields as columns.

    The ``keep`` columns repeat on every row; an empty or null bag gives no row.
    """
    return df.select(*keep, F.inline(F.col(bag)))


def cogroup(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_value: str,
    right_value: str,
    left_out: str,
    right_out: str,
) -> DataFrame:
    """One row per key present on either side, with one sorted array per side.

    Each side is grouped on its own (map-side combined), then the two grouped
    sides are full-outer joined on the key; both are already partitioned by
    it, so the join adds no shuffle. A side without rows gives an empty array,
    never null. Null values are left out of the arrays.
    """
    lg = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_out))
    rg = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_out))
    joined = lg.join(rg, on=key, how="full")
    empty_l = F.array().cast(T.ArrayType(left.schema[left_value].dataType))
    empty_r = F.array().cast(T.ArrayType(right.schema[right_value].dataType))
    return joined.select(
        key,
        F.coalesce(F.col(left_out), empty_l).alias(left_out),
        F.coalesce(F.col(right_out), empty_r).alias(right_out),
    )


def insert_constants(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Append literal columns: ``{name: (value, type)}``; a None value is a typed null."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in values.items()})


def tagged_union(
    summary_rows: DataFrame,
    detail_rows: DataFrame,
    *,
    tag: str = "tag",
    summary_tag: int = 0,
    detail_tag: int = 1,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Summary rows tagged ``summary_tag`` and detail rows tagged ``detail_tag`` in one table.

    Columns missing on one side are null-padded; duplicates are kept.
    ``columns`` fixes the output order.
    """
    s = summary_rows.withColumn(tag, F.lit(summary_tag).cast("int"))
    d = detail_rows.withColumn(tag, F.lit(detail_tag).cast("int"))
    merged = s.unionByName(d, allowMissingColumns=True)
    return merged.select(*columns) if columns else merged


def attach_group_stats(
    df: DataFrame,
    *,
    key: str,
    measure: str,
    stats: Sequence[str] = ("count", "average", "min", "max"),
    prefix: str = "group_",
    salts: int | None = None,
) -> DataFrame:
    """Append to every row the statistics of ``measure`` over its ``key`` group.

    Output columns are the input's, then ``prefix + stat``. Null keys join
    like any other value.

    Plan: the per-group summary is an ordinary aggregate. To join it back
    without sending a heavy group's rows to one task, detail rows get one of
    ``salts`` sub-keys (as many as shuffle partitions by default) from a hash of the row, and each summary row (one per
    group) is copied to every sub-key.
    """
    if salts is None:
        salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if salts < 1:
        raise ValueError("salts must be at least 1")
    names = {s: prefix + s for s in stats}
    summ = df.groupBy(key).agg(*summary(measure, tuple(stats), names=names))
    copies = summ.select(
        F.col(key).alias(_SKEY),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias(_SALT + "_r"),
        *[F.col(n) for n in names.values()],
    )
    detail = df.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
    cond: Column = detail[key].eqNullSafe(copies[_SKEY]) & (
        detail[_SALT] == copies[_SALT + "_r"]
    )
    joined = detail.join(copies, cond, "inner")
    return joined.select(*df.columns, *names.values())
