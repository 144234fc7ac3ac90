"""Streams over log files arriving one at a time, restarted after every file.

Each file is written, the stream drains what has arrived and stops, and the
next run resumes from the checkpoint: so every batch boundary is also a
restart. The events are made up for the test; the last file holds a
far-future event that closes every other session.
"""

from __future__ import annotations

import os

import pytest

from helpers import rows_of
from sessionlens.sources.versions import VersionedParts
from sessionlens.streaming.live import start_live_sessions
from sessionlens.streaming.logs import read_ingested, start_log_ingest
from sessionlens.streaming.sessions import (
    _add_batch,
    finish_stream_sessions,
    read_stream_report,
    run_session_stats_stream,
    start_stream_bucket_stats,
    start_stream_sessionize,
)
from sessionlens.streaming.traffic import start_traffic

BATCHES = [
    [("a", 1000000)],
    [("a", 1060000)],
    [("a", 1120001)],
    [("b", 5000000)],
    [("b", 5000001)],
    [("a", 1000001), ("c", 4980000)],
    [("z", 9000000)],
]


def arrive(folder: str, i: int, rows) -> None:
    path = os.path.join(folder, f"2025-06-02/00/host-{i:03d}.tsv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(f"{sid or ''}\t{t}\tq\n" for sid, t in rows))
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def drain(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_stream_sessions_and_report_across_restarts(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    for i, rows in enumerate(BATCHES):
        arrive(src, i, rows)
        drain(
            start_stream_sessionize(
                spark, src, f"{work}/sessions", f"{work}/cp", available_now=True, delay_ms=10_000,
                max_files_per_trigger=1,
            )
        )
    sessions = spark.read.parquet(f"{work}/sessions").select("sid", "event_count", "duration_ms")
    assert rows_of(sessions.collect()) == [("a", 1, 0), ("a", 2, 60000), ("b", 2, 1), ("c", 1, 0)]

    drain(start_stream_bucket_stats(spark, f"{work}/sessions", f"{work}/report", f"{work}/rcp", available_now=True))
    # A later report that was cut off while it was written, made up for the test, is not read.
    os.makedirs(f"{work}/report/batch-999999999999")
    report = rows_of(read_stream_report(spark, f"{work}/report").collect())
    assert [r[:2] for r in report] == [(0, 3), (60000, 1)]
    assert report[0][2] == pytest.approx(4 / 3) and report[0][3] == pytest.approx(2 / 9)
    assert report[0][4:] == (1.0, 1, 2) and report[1][2:] == (2.0, 0.0, 2.0, 2, 2)


def test_stream_job_in_one_run(spark, scratch):
    src = os.path.join(scratch, "in")
    for i, rows in enumerate(BATCHES):
        arrive(src, i, rows)
    layout, _ = run_session_stats_stream(
        spark,
        src,
        os.path.join(scratch, "job"),
        max_files_per_trigger=1,
        state_partitions=2,
        output_partitions=1,
        available_now=True,
    )
    assert [r[:2] for r in rows_of(read_stream_report(spark, layout.report_dir).collect())] == [(0, 3), (60000, 1)]
    written = [f for _, _, files in os.walk(layout.sessions_dir) for f in files if f.endswith(".parquet")]
    assert 0 < len(written) <= len(BATCHES) + 1


def test_ingest_is_exactly_once_across_a_restart(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    for i, rows in enumerate(BATCHES[:3]):
        arrive(src, i, rows)
    arrive(src, 99, [("x", "12ab")])
    args = (spark, src, f"{work}/table", f"{work}/bad", f"{work}/cp")
    drain(start_log_ingest(*args, available_now=True, max_files_per_trigger=2))
    for i, rows in enumerate(BATCHES[3:], start=3):
        arrive(src, i, rows)
    drain(start_log_ingest(*args, available_now=True, max_files_per_trigger=2))
    drain(start_log_ingest(*args, available_now=True, max_files_per_trigger=2))
    table = read_ingested(spark, f"{work}/table").select("sid", "time")
    assert rows_of(table.collect()) == rows_of(r for b in BATCHES for r in b)
    bad = spark.read.parquet(f"{work}/bad").select("file", "line_no", "reason").collect()
    assert rows_of(bad) == [("2025-06-02/00/host-099.tsv", 1, "bad_time")]


def test_very_early_and_very_late_times_are_valid(spark, tmp_path):
    logs, out, state = (str(tmp_path / n) for n in ("logs", "out", "state"))
    arrive(logs, 0, [("a", -70_000), ("a", -65_000)])
    arrive(logs, 1, [("z", 9223372036854775807)])
    arrive(logs, 2, [("y", 5)])
    drain(start_stream_sessionize(spark, logs, out, state, max_files_per_trigger=1, available_now=True))
    assert rows_of(spark.read.parquet(out).select("sid", "event_count", "duration_ms").collect()) == [("a", 2, 5000)]


def test_sessions_at_both_ends_of_the_range(spark, tmp_path):
    logs, out, state = (str(tmp_path / n) for n in ("logs", "out", "state"))
    low, far, high = -(1 << 63), 5 * 10**15, (1 << 63) - 1
    arrive(logs, 0, [("a", low), ("a", low + 60_000), ("a", low + 120_001), ("a", -far), ("a", -far - 10**15), ("b", 7)])
    arrive(logs, 1, [("a", far), ("a", far + 10**15), ("a", far + 10**15 + 60_000), ("a", high - 60_001), ("a", high), (None, high)])
    drain(start_stream_sessionize(spark, logs, out, state, max_files_per_trigger=1, available_now=True))
    closed = [("a", low, 2), ("a", low + 120_001, 1), ("a", -far, 1), ("a", -far - 10**15, 1), ("b", 7, 1), ("a", far, 1), ("a", far + 10**15, 2)]
    still_open = [("a", high - 60_001, 1), ("a", high, 1), (None, high, 1)]
    columns = ["sid", "start_ms", "event_count"]
    assert rows_of(spark.read.parquet(out).select(*columns).collect()) == rows_of(closed)
    for _ in range(2):
        finish_stream_sessions(spark, out, state)
        assert rows_of(spark.read.parquet(out).select(*columns).collect()) == rows_of(closed + still_open)
    with pytest.raises(ValueError, match="finished"):
        start_stream_sessionize(spark, logs, out, state, available_now=True)


def test_a_batch_that_is_run_again_writes_its_sessions_once(spark, tmp_path):
    out, state = str(tmp_path / "out"), VersionedParts(spark, str(tmp_path / "state"))
    batches = [[("a", 0), ("b", 5)], [("a", 50_000), ("z", 900_000)], [("a", 840_000), ("a", 830_000), ("z", 2_000_000)]]
    for number, rows in enumerate(batches):
        lines = spark.createDataFrame([(f"{sid}\t{time}\tq",) for sid, time in rows], "line string")
        for _ in range(2):
            _add_batch(state, lines, number, out, 60_000, 10_000, None)
    got = spark.read.parquet(out).select("sid", "start_ms", "event_count", "duration_ms")
    assert rows_of(got.collect()) == rows_of([("a", 0, 2, 50_000), ("b", 5, 1, 0), ("a", 840_000, 1, 0), ("z", 900_000, 1, 0)])


def test_many_small_files_in_one_batch_are_late_file_by_file(spark, tmp_path):
    files = [[("a", 1_000_000)], [("b", 5_000_000)], [("a", 1_000_001), ("c", 4_980_000)], [("b", 4_930_000), ("b", 4_930_001)], [("z", 9_000_000)]]
    for i, rows in enumerate(files):
        arrive(str(tmp_path / "logs"), i, rows)
    found = []
    for name, limits in {"single": {"max_files_per_trigger": 1}, "together": {"max_bytes_per_trigger": 1 << 20, "late_by_file": True}}.items():
        out, state = str(tmp_path / name), str(tmp_path / f"{name}-state")
        drain(start_stream_sessionize(spark, str(tmp_path / "logs"), out, state, available_now=True, **limits))
        assert len(VersionedParts(spark, f"{state}/open-sessions").versions()) == (5 if name == "single" else 1)
        finish_stream_sessions(spark, out, state)
        found.append(rows_of(spark.read.parquet(out).select("sid", "start_ms", "end_ms", "event_count").collect()))
    assert found[0] == found[1]
    assert found[1] == rows_of([("a", 1_000_000, 1_000_000, 1), ("b", 4_930_001, 4_930_001, 1), ("b", 5_000_000, 5_000_000, 1), ("c", 4_980_000, 4_980_000, 1), ("z", 9_000_000, 9_000_000, 1)])


@pytest.mark.parametrize("start", [start_live_sessions, start_traffic])
def test_a_batch_can_be_limited_by_bytes(spark, tmp_path, start):
    for i in range(6):
        arrive(str(tmp_path / "logs"), i, [("a", i)])
    args = (spark, str(tmp_path / "logs"), str(tmp_path / "table"), str(tmp_path / "state"))
    drain(start(*args, available_now=True, max_bytes_per_trigger=1 << 20))
    assert list(VersionedParts(spark, str(tmp_path / "table")).versions()) == [0]
    with pytest.raises(ValueError, match="not both"):
        start(*args, max_bytes_per_trigger=1, max_files_per_trigger=1)


def test_ingest_takes_many_small_files_in_one_batch(spark, tmp_path):
    for i in range(6):
        arrive(str(tmp_path / "logs"), i, [("a", i), ("b", i)])
    table = str(tmp_path / "table")
    drain(start_log_ingest(spark, str(tmp_path / "logs"), table, str(tmp_path / "bad"), str(tmp_path / "state"), available_now=True, max_bytes_per_trigger=1 << 20))
    assert [f for f in os.listdir(table) if f.startswith("batch_id=")] == ["batch_id=0"]
    assert read_ingested(spark, table).count() == 12


def test_a_table_without_a_version_costs_no_tasks(spark, tmp_path):
    nothing = VersionedParts(spark, str(tmp_path)).read([], "sid string, end_ms long")
    assert nothing._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation <empty>")
    assert nothing.columns == ["sid", "end_ms"] and nothing.count() == 0
