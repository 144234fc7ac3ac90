"""The live sessions table against sessions computed from all lines at once. All log lines are made up."""

from __future__ import annotations

import os
import random

from helpers import rows_of
from sessionlens.sources.versions import VersionedParts
from sessionlens.streaming.live import add_to_live_sessions, read_live_sessions, start_live_sessions

HOUR = 3_600_000
LONG_MAX = (1 << 63) - 1


def sessions_of(events: list[tuple[str | None, int]], gap: int = 60_000) -> list[tuple]:
    """(sid, start, end, count, duration) by walking each sid's sorted times."""
    found: list[list] = []
    for sid, time in sorted(events, key=lambda e: (e[0] or "", e[1])):
        if found and found[-1][0] == sid and time - found[-1][2] <= gap:
            found[-1][2] = time
            found[-1][3] += 1
        else:
            found.append([sid, time, time, 1])
    return rows_of((*f, f[2] - f[1]) for f in found)


def log_events(seed: int) -> list[tuple[str | None, int]]:
    """Events close to the gap, to hours' edges, around 0 and at both ends of the range."""
    pick = random.Random(seed)
    events: list[tuple[str | None, int]] = []
    for sid in ("a", "b", "c", None):
        time = pick.choice([-2 * HOUR, 480_000 * HOUR - 600_000])
        for _ in range(150):
            time += pick.choice([0, 1, 30_000, 60_000, 60_000, 60_001, 200_000])
            events.append((sid, time))
        events += [(sid, HOUR * 500_000 - 1), (sid, HOUR * 500_000 + 59_999), (sid, -LONG_MAX - 1), (sid, LONG_MAX - 5), (sid, LONG_MAX)]
    return events + events[:40]


def write(folder: str, name: str, events, mtime: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(folder, exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(f"{sid or ''}\t{time}\tq\n" for sid, time in events) + "x\t12ab\tbad\nshort line\n")
    os.utime(path, (1_700_000_000 + mtime,) * 2)


def test_late_files_and_restarts(spark, scratch):
    events = log_events(1)
    random.Random(2).shuffle(events)
    args = (spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint")
    for run in range(4):
        for part in range(3):
            n = run * 3 + part
            write(f"{scratch}/in", f"{n}.tsv", events[n::12], (n * 7) % 12)
        query = start_live_sessions(*args, available_now=True, max_files_per_trigger=run + 1)
        query.awaitTermination()
        assert query.exception() is None
        so_far = [e for n in range(run * 3 + 3) for e in events[n::12]]
        assert rows_of(read_live_sessions(spark, f"{scratch}/table").collect()) == sessions_of(so_far)


def lines_of(spark, events):
    return spark.createDataFrame([(f"{sid}\t{time}\tq",) for sid, time in events], "line string")


def test_repeated_and_cut_off_batches(spark, scratch):
    table = VersionedParts(spark, scratch)
    assert read_live_sessions(spark, scratch).collect() == []
    first, second = [("a", 0), ("a", 100_000)], [("a", 50_000), ("b", 3 * HOUR)]
    add_to_live_sessions(table, lines_of(spark, first), 0)
    for _ in range(2):
        add_to_live_sessions(VersionedParts(spark, scratch), lines_of(spark, second), 1)
        assert rows_of(read_live_sessions(spark, scratch).collect()) == [("a", 0, 100_000, 3, 100_000), ("b", 3 * HOUR, 3 * HOUR, 1, 0)]
    with open(f"{scratch}/versions/000000000000002-cut-off.json.new", "w") as fh:
        fh.write('{"483')
    assert read_live_sessions(spark, scratch).count() == 2
    add_to_live_sessions(table, spark.createDataFrame([("bad line",)], "line string"), 2)
    assert read_live_sessions(spark, scratch).count() == 2


def test_replaced_parts_are_removed_after_ten_versions(spark, scratch):
    table = VersionedParts(spark, scratch)
    for n in range(13):
        add_to_live_sessions(table, lines_of(spark, [("a", n)]), n)
    assert rows_of(read_live_sessions(spark, scratch).collect()) == [("a", 0, 12, 13, 12)]
    hours = [f for _, folders, _ in os.walk(f"{scratch}/data") for f in folders if f.startswith("part=")]
    assert len(hours) == 11
