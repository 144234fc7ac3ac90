"""The live traffic table against counts over all lines. All log lines are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from sessionlens.sources.versions import VersionedParts
from sessionlens.streaming.traffic import add_to_traffic, read_traffic, start_traffic

HOUR, DAY = 3_600_000, 86_400_000


def test_traffic_of_late_and_repeated_batches(spark, scratch):
    pick = random.Random(3)
    events = [(pick.choice([None, f"u{pick.randint(0, 900)}"]), pick.choice([-DAY, 0, 500 * DAY]) + pick.randint(-3 * HOUR, 30 * HOUR)) for _ in range(6000)]
    events += [("late", 9 * 10**18), ("early", -9 * 10**18), (None, 800 * DAY)]
    pick.shuffle(events)
    table = VersionedParts(spark, f"{scratch}/table")
    for number in (0, 1, 1, 2):
        lines = [(f"{sid or ''}\t{time}\tq",) for sid, time in events[number::3]] + [("bad line",)]
        add_to_traffic(table, spark.createDataFrame(lines, "line string"), number)
    searches, users = defaultdict(int), defaultdict(set)
    for sid, time in events:
        for span in (HOUR, DAY):
            start = time - (abs(time) % span) * (1 if time > 0 else -1)
            searches[span, start] += 1
            users[span, start] |= {sid} - {None}
    got = {(r.span_ms, r.start_ms): r for r in read_traffic(spark, f"{scratch}/table").collect()}
    assert {k: r.searches for k, r in got.items()} == searches
    assert all(abs(r.sids - len(users[k])) <= max(1, 0.05 * len(users[k])) for k, r in got.items())


def test_traffic_stream_resumes(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    for n in range(2):
        with open(f"{scratch}/in/{n}.tsv", "w") as fh:
            fh.write(f"a\t{n}\tq\nb\t{HOUR}\tq\n")
        query = start_traffic(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(tuple(r) for r in read_traffic(spark, f"{scratch}/table").collect())
    assert got == [(HOUR, 0, 2, 1), (HOUR, HOUR, 2, 1), (DAY, 0, 4, 2)]
