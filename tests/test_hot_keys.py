"""The sliced path for hot keys gives exactly the plain result on real data.

A low threshold makes the busiest sids (including the shared broken client)
hot, so their rows take the sliced path while the rest take the plain one.
"""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from helpers import duck_on, rows_of
from sessionlens.operators.ordering import number_within_group, slices_with_undated
from sessionlens.operators.skew import hot_keys
from sessionlens.plans import logs, reports

CASES = [
    (reports, "sessionize", {"hot_min_rows": 300}),
    (reports, "gap_histogram", {"hot_min_rows": 300}),
    (reports, "sort_within_group", {"hot_min_rows": 300, "hot_slice_ms": 600_000}),
    (logs, "check_time_order", {"hot_min_rows": 100}),
]


def test_threshold_selects_the_busy_sids(spark, data_root):
    hot = hot_keys(reports.query_log(spark, f"{data_root}/sf0.01"), "sid", min_rows=300)
    assert "5EC0FFEE0B0771ED" in hot.values
    assert 0 < len(hot.values) < 60


@pytest.mark.parametrize("module,name,kw", CASES, ids=[c[1] for c in CASES])
def test_hot_path_matches_reference_sql(spark, data_root, module, name, kw):
    folder = f"{data_root}/sf0.01"
    df = getattr(module, name)(spark, folder, **kw)
    rel = duck_on(folder).sql(getattr(module, name.upper() + "_SQL"))
    assert rows_of(df.collect()) == rows_of(rel.fetchall())


@pytest.mark.parametrize("nulls_last", [True, False])
def test_undated_rows_of_a_hot_key_are_spread(spark, nulls_last):
    # Rows made up for the test: one sid whose clock is mostly missing.
    rows = [("hot", None, f"{n % 97:03d} query") for n in range(900)] + [("hot", None, None)] * 5 + [("hot", n * 10**5, "x") for n in range(-20, 20)]
    df = spark.createDataFrame(rows, "sid string, time long, words string")
    order = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in ("time", "words")]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        slices = slices_with_undated("time", "words", 60_000, nulls_last=nulls_last)
        numbered = number_within_group(df, key="sid", order=order, slice_by=slices, hot_min_rows=100)
        got = numbered.select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tasks = [r.task for r in got if r.time is None]
    assert max(tasks.count(t) for t in set(tasks)) < 400
    rank = lambda v: (v is None) == nulls_last
    ordered = sorted(rows, key=lambda r: (rank(r[1]), r[1] or 0, rank(r[2]), r[2] or ""))
    assert [tuple(r)[:3] for r in sorted(got, key=lambda r: r.pos)] == ordered and {r.pos for r in got} == set(range(1, len(rows) + 1))


def test_check_time_order_with_nested_slices(spark):
    from sessionlens.operators.checks import check_time_order

    # Arrival order made up for the test: files within hours, times mostly rising.
    rows = []
    for h in range(3):
        for f in range(4):
            for n in range(5):
                t = h * 1000 + f * 100 + n * 10 - (7 if (f + n) % 4 == 0 else 0)
                rows.append((f"2025-06-02/0{h}/host-{f}.tsv", n + 1, "hot" if n % 2 else None, t))
    rows += [("2025-06-02/00/host-0.tsv", 9, "cold", 5), ("2025-06-02/01/host-0.tsv", 1, "cold", 3)]
    df = spark.createDataFrame(rows, "file string, line_no long, sid string, time long")

    def brute():
        last, found = {}, []
        for file, line_no, sid, t in sorted(rows, key=lambda r: (r[0], r[1])):
            if sid in last and t < last[sid]:
                found.append((file, line_no, sid, t, last[sid]))
            last[sid] = t
        return sorted(found, key=repr)

    for hot in (10**6, 1):
        got = check_time_order(
            df, key="sid", order=["file", "line_no"], time="time",
            slice_by=df["file"], coarser_slices=[df["file"].substr(1, 13)], hot_min_rows=hot,
        )
        assert rows_of(got.collect()) == brute()
