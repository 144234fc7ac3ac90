"""Small hand-made cases with known answers for each operator.

Both sessionizer paths are exercised: the plain one, and the hot-key path
forced by a threshold of one row with slices much shorter than the gap.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from sessionlens.functions.stats import summary
from sessionlens.functions.times import bucket_floor
from sessionlens.operators.checks import check_group_counts, check_time_order
from sessionlens.operators.groups import (
    cogroup,
    flatten_bag,
    group_rows,
    insert_constants,
    project_bag,
    tagged_union,
)
from sessionlens.operators.sessions import event_gaps, sessionize
from sessionlens.operators.stats import int_median_report, positional_median, session_report
from sessionlens.sources.logs import bad_lines, parse_log, scan_log

PATHS = [
    pytest.param({}, id="plain"),
    pytest.param({"hot_min_rows": 1, "hot_slice_ms": 7}, id="hot-fine-slices"),
    pytest.param({"hot_min_rows": 1, "hot_slice_ms": 60_000}, id="hot-gap-slices"),
]


def sessions_of(spark, rows, **kw):
    df = spark.createDataFrame(rows, "sid string, time long")
    out = sessionize(df, **kw).select("sid", "event_count", "duration_ms").collect()
    return sorted((tuple(r) for r in out), key=repr)


@pytest.mark.parametrize("kw", PATHS)
def test_sessions_of_one_key(spark, kw):
    times = [1999999, 2000000, 2060001, 2061000, 2062000, 3000000]
    got = sessions_of(spark, [("k", t) for t in times], **kw)
    assert got == sorted([("k", 2, 1), ("k", 3, 1999), ("k", 1, 0)], key=repr)


@pytest.mark.parametrize("kw", PATHS)
@pytest.mark.parametrize(
    "times,expected",
    [
        ([0, 60000], [(2, 60000)]),
        ([0, 60001], [(1, 0), (1, 0)]),
        ([0, 60000, 120000, 180001], [(3, 120000), (1, 0)]),
        ([5, 5, 5], [(3, 0)]),
        ([-1, 0, 10], [(3, 11)]),
        ([None, 5], [(1, 0)]),
    ],
)
def test_session_boundaries(spark, kw, times, expected):
    got = sessions_of(spark, [("a", t) for t in times], **kw)
    assert sorted((c, d) for _, c, d in got) == sorted(expected)


@pytest.mark.parametrize("kw", PATHS)
def test_null_keys_form_one_group(spark, kw):
    assert sessions_of(spark, [(None, 1), (None, 2)], **kw) == [(None, 2, 1)]


def test_empty_input_gives_empty_report(spark):
    df = spark.createDataFrame([], "sid string, time long")
    assert session_report(sessionize(df)).collect() == []


def test_gap_and_width_must_be_positive(spark):
    df = spark.createDataFrame([("a", 1)], "sid string, time long")
    with pytest.raises(ValueError):
        sessionize(df, gap_ms=0)
    with pytest.raises(ValueError):
        session_report(sessionize(df), width_ms=-5)


@pytest.mark.parametrize(
    "values,average,variance,median,median_int",
    [
        ([2], 2.0, 0.0, 2.0, 2),
        ([1, 2], 1.5, 0.25, 1.5, 1),
        ([-2, -1], -1.5, 0.25, -1.5, -1),
        ([9, 1, 5], 5.0, 10.666667, 5.0, 5),
        ([10, 1, 2, 20], 8.25, 58.1875, 6.0, 6),
        ([1, 1, 1, 4], 1.75, 1.6875, 1.0, 1),
        ([50, 150], 100.0, 2500.0, 100.0, 100),
    ],
)
def test_statistics(spark, values, average, variance, median, median_int):
    df = spark.createDataFrame([(v,) for v in values], "value long")
    row = df.agg(*summary("value", ("count", "average", "variance", "median", "median_int", "min", "max"))).first()
    assert row["count"] == len(values)
    assert row["average"] == pytest.approx(average)
    assert row["variance"] == pytest.approx(variance, abs=1e-6)
    assert row["median"] == median and row["median_int"] == median_int
    assert (row["min"], row["max"]) == (min(values), max(values))


def test_statistics_ignore_nulls_and_empty_groups_are_null(spark):
    df = spark.createDataFrame([("a", None), ("a", 3), ("b", None)], "g string, value long")
    rows = {r["g"]: r for r in df.groupBy("g").agg(*summary("value")).collect()}
    assert rows["a"]["count"] == 1 and rows["a"]["variance"] == 0.0
    assert rows["b"]["count"] == 0 and rows["b"]["average"] is None and rows["b"]["variance"] is None


def test_positional_median_follows_arrival_order(spark):
    rows = [("g", i, v) for i, v in enumerate([9, 1, 5])] + [("h", i, v) for i, v in enumerate([10, 1, 2, 20])]
    df = spark.createDataFrame(rows, "g string, seq long, v long")
    got = dict(tuple(r) for r in positional_median(df, group="g", order=["seq"], measure="v").collect())
    assert got == {"g": 1.0, "h": 1.5}


def test_time_buckets_keep_sign(spark):
    df = spark.createDataFrame([(t,) for t in [0, 9999, 10000, 20000, -1, -15000]], "t long")
    got = [r[0] for r in df.select(bucket_floor("t", 10_000)).collect()]
    assert got == [0, 0, 10000, 20000, 0, -10000]


def log_rows(spark):
    rows = [("A", 10, "word1 word2"), ("B", 10, "word1"), ("B", 20, "word2"), ("C", 30, "word3"), ("C", 20030, "word4")]
    return spark.createDataFrame(rows, "sid string, time long, words string")


def test_log_to_report(spark):
    got = rows_of(session_report(sessionize(log_rows(spark))).collect())
    assert got == [(0, 2, 1.5, 0.25, 1.5, 1, 2), (20000, 1, 2.0, 0.0, 2.0, 2, 2)]
    wide = rows_of(session_report(sessionize(log_rows(spark)), width_ms=30_000).collect())
    assert len(wide) == 1 and wide[0][:2] == (0, 3) and wide[0][4:] == (2.0, 1, 2)
    assert wide[0][2] == pytest.approx(1.666667, abs=1e-6) and wide[0][3] == pytest.approx(0.222222, abs=1e-6)


def test_log_to_scripted_report(spark):
    report = int_median_report(sessionize(log_rows(spark)))
    assert report.columns == ["bucket_ms", "count", "average", "median", "variance", "min", "max"]
    assert rows_of(report.collect()) == [(0, 2, 1.5, 1, 0.25, 1.0, 2.0), (20000, 1, 2.0, 2, 0.0, 2.0, 2.0)]


# Log lines made up for the test, one per rule.
LINES = [
    ("A\t10\t\"new york\" hotel", ("A", 10, '"new york" hotel', False)),
    ("B\t20\t\"open", ("B", 20, '"open', False)),
    ("C\t30\t", ("C", 30, None, False)),
    ("\t60\tz", (None, 60, "z", False)),
    ("D\tabc\tx", ("D", None, "x", True)),
    ("H\t\tw", ("H", None, "w", True)),
    ("E\t40", ("E", 40, None, True)),
    ("F\t50\ta\tb", ("F", 50, "a", True)),
    ("G\t+5\tq", ("G", None, "q", True)),
    ("I\t 5\tq", ("I", None, "q", True)),
    ("J\t99999999999999999999\tq", ("J", None, "q", True)),
    ("K\t-9223372036854775808\t  spaced  ", ("K", -9223372036854775808, "  spaced  ", False)),
]


def lines_df(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_parse_policies(spark):
    nulls = parse_log(lines_df(spark), on_error="null").orderBy("line_no").collect()
    assert [(r.sid, r.time, r.words, r.bad) for r in nulls] == [e for _, e in LINES]
    dropped = parse_log(lines_df(spark), on_error="drop")
    good = [e[:3] for _, e in LINES if not e[3]]
    assert [(r.sid, r.time, r.words) for r in dropped.orderBy("line_no").collect()] == good
    # the rows kept do not depend on the columns selected afterwards
    assert dropped.select("line_no").count() == len(good)
    assert dropped.select("file").distinct().count() == 1
    with pytest.raises(Exception, match="bad log line"):
        parse_log(lines_df(spark), on_error="fail").select("line_no").collect()
    with pytest.raises(ValueError):
        parse_log(lines_df(spark), on_error="skip")


def test_quarantine_and_scan_cover_every_line(spark):
    bad = {r.line_no: r.reason for r in bad_lines(lines_df(spark)).collect()}
    assert bad == {5: "bad_time", 6: "bad_time", 7: "field_count", 8: "field_count", 9: "bad_time", 10: "bad_time", 11: "bad_time"}
    scanned = {r.line_no: (r.time, r.n_fields) for r in scan_log(lines_df(spark)).collect()}
    assert scanned[6] == (None, 3) and scanned[7] == ("40", 2) and scanned[10] == (" 5", 3)


def test_time_order_check(spark):
    rows = [("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("b", 1, 1), (None, 1, 3), (None, 2, 2)]
    df = spark.createDataFrame(rows, "sid string, seq long, time long")
    for hot in ({}, {"hot_min_rows": 1}):
        got = rows_of(check_time_order(df, key="sid", order=["seq"], time="time", **hot).collect())
        assert got == rows_of([("a", 3, 5, 10), (None, 2, 2, 3)])
    with pytest.raises(Exception, match="time order check failed"):
        check_time_order(df, key="sid", order=["seq"], time="time", raise_on_problem=True).collect()


def test_group_count_check(spark):
    summaries = spark.createDataFrame([("a", 2), ("b", 3), ("c", 1), ("c", 1)], "key string, count long")
    details = spark.createDataFrame([("a",), ("a",), ("b",), ("d",)], "key string")
    got = rows_of(check_group_counts(summaries, details, key="key", stated="count").collect())
    assert got == [("b", 3, 1, "count_mismatch"), ("c", 1, 0, "missing"), ("d", None, 1, "unannounced")]
    with pytest.raises(Exception, match="group count check failed"):
        check_group_counts(summaries, details, key="key", stated="count", raise_on_problem=True).collect()


def test_collections(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", None, "y"), ("a", 1, None), ("a", 1, "b"), (None, 2, "z")],
        "sid string, time long, words string",
    )
    grouped = {r.sid: [tuple(e) for e in r.events] for r in group_rows(df, key="sid", fields=["time", "words"]).collect()}
    assert grouped["a"] == [(None, "y"), (1, None), (1, "b"), (3, "x")]
    times = project_bag(group_rows(df, key="sid", fields=["time"]), bag="events", field="time", out="times", drop_nulls=True)
    assert {r.sid: r.times for r in times.collect()} == {"a": [1, 1, 3], None: [2]}
    flat = flatten_bag(group_rows(df, key="sid", fields=["time", "words"]), bag="events", keep=["sid"])
    assert flat.count() == 5 and flat.columns == ["sid", "time", "words"]


def test_cogroup_fills_missing_sides(spark):
    left = spark.createDataFrame([("f1", 3), ("f1", 3), ("f2", 1)], "file string, n long")
    right = spark.createDataFrame([("f1", 2), ("f1", 1), ("f3", 1)], "file string, line_no long")
    got = {r.file: (r.a, r.b) for r in cogroup(left, right, key="file", left_value="n", right_value="line_no", left_out="a", right_out="b").collect()}
    assert got == {"f1": ([3, 3], [1, 2]), "f2": ([1], []), "f3": ([], [1])}


def test_tagged_union_shape(spark):
    summary_rows = spark.createDataFrame([(0, 2, 100.0, 50, 150)], "k long, count long, average double, min long, max long")
    details = spark.createDataFrame([(0, 50), (0, 150), (0, 150)], "k long, value long")
    merged = tagged_union(summary_rows, details, columns=["k", "tag", "value", "count", "average", "min", "max"])
    assert rows_of(merged.collect()) == rows_of(
        [(0, 0, None, 2, 100.0, 50, 150), (0, 1, 50, None, None, None, None), (0, 1, 150, None, None, None, None), (0, 1, 150, None, None, None, None)]
    )
    consts = insert_constants(details, {"tag": (1, "int"), "count": (None, "bigint")})
    assert consts.schema["tag"].dataType.simpleString() == "int"
    assert consts.schema["count"].dataType.simpleString() == "bigint"


@pytest.mark.parametrize("kw", PATHS)
def test_gaps(spark, kw):
    df = spark.createDataFrame([("a", t) for t in [0, 5, 5, 70000]] + [("b", 1)], "sid string, time long")
    got = sorted(r.gap_ms for r in event_gaps(df, **kw).collect())
    assert got == [0, 5, 69995]


def test_events_time_is_truncated_wall_clock_millis(spark):
    from sessionlens.sources.tables import events_as_log

    df = spark.sql("SELECT 1L AS user_id, TIMESTAMP_NTZ'2024-01-01 00:00:00.0019' AS ts")
    assert events_as_log(df).first().time == 1704067200001
    assert df.withColumn("x", F.lit(1)).count() == 1


@pytest.mark.parametrize("hot", [{}, {"hot_min_rows": 1}])
def test_heavy_key_collections_are_paged_in_order(spark, hot):
    rows = [("a", t % 7 if t % 5 else None, f"w{t % 3}") for t in range(40)] + [("b", 1, "x"), (None, 2, None)]
    df = spark.createDataFrame(rows, "sid string, time long, words string")
    whole = {r.sid: [tuple(e) for e in r.events] for r in group_rows(df, key="sid", fields=["time", "words"], max_items=100).collect()}
    pages = group_rows(df, key="sid", fields=["time", "words"], max_items=6, **hot).collect()
    assert max(len(p.events) for p in pages) == 6
    rebuilt: dict = {}
    order = lambda e: (e[0] is not None, e[0] or 0, e[1] is not None, e[1] or "")
    for p in sorted(pages, key=lambda p: (str(p.sid), order(tuple(p.events[0])))):
        rebuilt.setdefault(p.sid, []).extend(tuple(e) for e in p.events)
    assert rebuilt == whole
    assert sum(1 for p in pages if p.sid == "a") == 7
