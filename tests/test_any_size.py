"""Results that must not depend on how many rows, partitions or digits there are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.stats import exact_variance
from sessionlens.operators.groups import group_rows
from sessionlens.operators.stats import positional_median


def test_positional_median_over_many_partitions(spark):
    rows = [(g, i, (i * 7919 + g) % 101) for g in range(40) for i in range(1 + g * 5)]
    df = spark.createDataFrame(rows, "g int, i int, v int").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.g: r["median"] for r in positional_median(df, group="g", order=["i"], measure="v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected = {}
    for g in range(40):
        v = [x for h, _, x in rows if h == g]
        n = len(v)
        expected[g] = float(v[n // 2]) if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2
    assert got == expected


@pytest.mark.parametrize("hot_min_rows", [1, 1_000])
def test_pages_of_doubles_are_in_value_order(spark, hot_min_rows):
    df = spark.createDataFrame([("a", float(x)) for x in (100, 9, 2, 11, 10, -3)] + [("a", None)], "k string, v double")
    pages = group_rows(df, key="k", fields=["v"], max_items=3, hot_min_rows=hot_min_rows).orderBy("page").collect()
    assert [[e.v for e in p.events] for p in pages] == [[None, -3.0, 2.0], [9.0, 10.0, 11.0], [100.0]]


def test_variance_of_very_large_values(spark):
    big = 5 * 10**18
    df = spark.createDataFrame([(big,), (big,), (-big,), (-big,)], "v long")
    assert df.select(exact_variance("v")).first()[0] == pytest.approx(float(big) ** 2)
    assert df.where(F.lit(False)).select(exact_variance("v")).first()[0] is None
