"""Queries without reference SQL, checked against direct Python versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sessionlens.plans import reports


def test_approx_median_rank_is_close(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r.bucket_ms: r for r in reports.bucketed_stats_approx(spark, folder).collect()}
    sessions = reports.query_sessions(spark, folder).select("start_ms", "duration_ms").collect()
    by_bucket: dict[int, list[int]] = {}
    for s in sessions:
        by_bucket.setdefault(s.start_ms - int(math.fmod(s.start_ms, 3_600_000)), []).append(s.duration_ms)
    assert set(by_bucket) == set(approx)
    for bucket, values in by_bucket.items():
        values.sort()
        row = approx[bucket]
        assert row["count"] == len(values)
        assert abs(row.average_ms - sum(values) / len(values)) < 1e-6
        target = math.ceil(len(values) / 2)
        lo = values.index(row.approx_median_ms) + 1
        hi = len(values) - values[::-1].index(row.approx_median_ms)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_positional_median_report_against_direct_version(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.bucket_ms: r for r in reports.session_stats_positional_median(spark, folder).collect()}
    exact = {r.bucket_ms: r for r in reports.session_stats(spark, folder).collect()}
    sessions = reports.query_sessions(spark, folder).select("sid", "start_ms", "event_count", "duration_ms").collect()
    arrival = sorted(sessions, key=lambda s: (s.sid is not None, s.sid or "", s.start_ms))
    by_bucket: dict[int, list[int]] = {}
    for s in arrival:
        by_bucket.setdefault(s.duration_ms - int(math.fmod(s.duration_ms, 10_000)), []).append(s.event_count)
    assert set(got) == set(by_bucket) == set(exact)
    for bucket, values in by_bucket.items():
        n = len(values)
        expected = float(values[(n + 1) // 2 - 1]) if n % 2 else (values[n // 2 - 1] + values[n // 2]) / 2
        assert got[bucket].median == expected
        assert (got[bucket]["count"], got[bucket].average, got[bucket].variance, got[bucket]["min"], got[bucket]["max"]) == (
            exact[bucket]["count"], exact[bucket].average, exact[bucket].variance, exact[bucket]["min"], exact[bucket]["max"]
        )


def test_bag_round_trip_on_sessions(spark, data_root):
    from sessionlens.operators.groups import flatten_bag, group_rows

    folder = f"{data_root}/sf0.01"
    sessions = reports.query_sessions(spark, folder).select(
        "sid", F.col("event_count").alias("record_count"), F.col("duration_ms").alias("session_time")
    )
    bags = group_rows(sessions, key="sid", fields=["record_count", "session_time"], out="bag", max_items=50)
    flat = flatten_bag(bags, bag="bag").collect()
    assert sorted(tuple(r) for r in flat) == sorted(tuple(r) for r in reports.flatten_bag(spark, folder).collect())
