"""Randomised checks of the sessionizer against a direct Python version.

Each example builds a small table (keys including null, repeated and tied
times, negative times) and checks both sessionizer paths, the session laws
and the report laws.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionlens.operators.sessions import event_gaps, sessionize
from sessionlens.operators.stats import session_report

KEYS = st.sampled_from(["a", "b", "c", None])
TIMES = st.one_of(st.none(), st.integers(-200_000, 400_000), st.sampled_from([0, 60_000, 120_000, 120_001]))
ROWS = st.lists(st.tuples(KEYS, TIMES), min_size=0, max_size=40)


def brute_sessions(rows, gap):
    by_key = defaultdict(list)
    for k, t in rows:
        if t is not None:
            by_key[k].append(t)
    out = []
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n, prev - start))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n, prev - start))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, gap=st.sampled_from([1, 1000, 60_000]))
def test_sessionize_matches_direct_version(spark, rows, gap):
    df = spark.createDataFrame(rows, "sid string, time long").repartition(3)
    expected = brute_sessions(rows, gap)
    for kw in ({}, {"hot_min_rows": 1, "hot_slice_ms": 7_919}):
        got = sorted((tuple(r) for r in sessionize(df, gap_ms=gap, **kw).collect()), key=repr)
        assert got == expected
    # laws: counts sum to the events with a time; a key's sessions are more than gap apart
    assert sum(s[3] for s in expected) == sum(1 for _, t in rows if t is not None)
    by_key = defaultdict(list)
    for k, s, e, *_ in expected:
        by_key[k].append((s, e))
    for spans in by_key.values():
        spans.sort()
        assert all(b[0] - a[1] > gap for a, b in zip(spans, spans[1:]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_report_laws(spark, rows):
    df = spark.createDataFrame(rows, "sid string, time long")
    report = session_report(sessionize(df)).collect()
    assert sum(r["count"] for r in report) == len(brute_sessions(rows, 60_000))
    for r in report:
        assert r["min"] <= r["median"] <= r["max"]
        assert r["variance"] >= 0
    gaps = event_gaps(df, hot_min_rows=1, hot_slice_ms=3_001).count()
    with_time = [(k, t) for k, t in rows if t is not None]
    assert gaps == len(with_time) - len({k for k, _ in with_time})


SEQ_ROWS = st.lists(
    st.tuples(KEYS, st.integers(0, 60), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=SEQ_ROWS)
def test_ordered_scans_match_direct_version(spark, rows):
    from pyspark.sql import functions as F

    from sessionlens.operators.ordering import number_within_group, previous_in_group

    df = spark.createDataFrame(rows, "sid string, seq long, v long").repartition(3)
    by_key = defaultdict(list)
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        by_key[k].append((seq, v))
    prev = {(k, s): (vals[i - 1][1] if i else None) for k, vals in by_key.items() for i, (s, _) in enumerate(vals)}
    pos = {(k, s): i + 1 for k, vals in by_key.items() for i, (s, _) in enumerate(vals)}
    for hot in (10**6, 1):
        got = previous_in_group(
            df, key="sid", order=["seq"], value="v", slice_by=F.floor(F.col("seq") / 10),
            coarser_slices=[F.floor(F.col("seq") / 30)], hot_min_rows=hot,
        ).collect()
        assert {(r.sid, r.seq): r.prev for r in got} == prev
        numbered = number_within_group(
            df, key="sid", order=[F.col("seq")], slice_by=F.floor(F.col("seq") / 7), hot_min_rows=hot
        ).collect()
        assert {(r.sid, r.seq): r.pos for r in numbered} == pos


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([0, 7, None]), st.one_of(st.none(), st.integers(-100_000, 300_000))),
        max_size=30,
    )
)
def test_numeric_keys_including_null_and_zero(spark, rows):
    from pyspark.sql import functions as F

    from sessionlens.operators.ordering import number_within_group

    df = spark.createDataFrame(rows, "user_id long, time long")
    expected = brute_sessions(rows, 60_000)
    for kw in ({}, {"hot_min_rows": 1, "hot_slice_ms": 50_000}):
        got = sorted((tuple(r) for r in sessionize(df, key="user_id", **kw).collect()), key=repr)
        assert got == expected
    # the null key and the key 0 must stay apart on the sliced path
    numbered = number_within_group(
        df.where(F.col("time").isNotNull()),
        key="user_id",
        order=[F.col("time")],
        slice_by=F.floor(F.col("time") / 50_000),
        hot_min_rows=1,
    ).collect()
    for k in (0, 7, None):
        positions = sorted(r.pos for r in numbered if r.user_id == k)
        assert positions == list(range(1, len(positions) + 1))
