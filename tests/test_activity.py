"""Visits, open sessions and suggested gaps at the edges of their rules. Events outside the sample log are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from helpers import duck_on, rows_of
from sessionlens.operators.sessions import sessionize
from sessionlens.operators.spans import merge_spans
from sessionlens.plans.activity import best_pause_split, best_session_gap, open_sessions_by_hour

LONG_MAX = (1 << 63) - 1
HOUR = 3_600_000


def test_open_sessions_equal_a_count_at_every_millisecond(spark):
    pick = random.Random(4)
    spans = []
    for base in (-2 * HOUR, -HOUR, 0, HOUR, 5 * HOUR):
        for _ in range(12):
            start = base + pick.randint(-20, 20)
            spans.append((start, start + pick.choice([0, 0, 1, 5, 17])))
    spans += [(7 * HOUR - 3, 9 * HOUR), (LONG_MAX, LONG_MAX), (-LONG_MAX - 1, -LONG_MAX - 1)]

    hours: dict[int, dict[int, int]] = {}
    ids: dict[int, set[int]] = {}
    for n, (start, end) in enumerate(spans):
        # A long session is looked at where counts can change: near its ends and near the hours' edges.
        for t in range(start, end + 1) if end - start < 100 else [start, *range(7 * HOUR - 2, 7 * HOUR + 2), 8 * HOUR, end]:
            hour = t - (abs(t) % HOUR) * (1 if t > 0 else -1)
            hours.setdefault(hour, {}).setdefault(t, 0)
            hours[hour][t] += 1
            ids.setdefault(hour, set()).add(n)
    expected = []
    for hour, counts in hours.items():
        peak = max(counts.values())
        expected.append((hour, len(ids[hour]), peak, min(t for t, n in counts.items() if n == peak)))
    got = open_sessions_by_hour(spark.createDataFrame(spans, "start_ms long, end_ms long"))
    assert rows_of(got.collect()) == rows_of(expected)


def test_sessionize_runs_on_its_own_output(spark):
    events = spark.createDataFrame([("a", 0), ("a", 50), ("a", 200), ("a", 1000), (None, 5), ("b", None)], "user string, at long")
    names = {"start_ms": "x", "end_ms": "y", "event_count": "n", "duration_ms": "d"}
    inner = sessionize(events, key="user", time="at", gap_ms=100, names=names)
    assert inner.columns == ["user", "x", "y", "n", "d"]
    outer = sessionize(inner, key="user", time="x", end="y", sums=["n", "d"], gap_ms=150)
    assert outer.columns == ["user", "start_ms", "end_ms", "event_count", "duration_ms", "n", "d"]
    assert rows_of(outer.collect()) == rows_of([("a", 0, 200, 2, 200, 3, 50), ("a", 1000, 1000, 1, 0, 1, 0), (None, 5, 5, 1, 0, 1, 0)])
    with pytest.raises(ValueError, match="give end"):
        sessionize(events, key="user", time="at", sums=["at"])
    with pytest.raises(ValueError, match="may rename"):
        sessionize(events, key="user", time="at", names={"start": "x"})


def test_merged_spans_do_not_depend_on_how_the_input_was_split(spark):
    pick = random.Random(9)
    rows = [(pick.choice(["a", None]), s := pick.randint(-500, 500), s + pick.choice([0, 3, 40]), 1) for _ in range(120)]
    args = {"start": "s", "end": "e", "gap_ms": 5, "sums": ["n"]}
    whole, first, rest = (spark.createDataFrame(r, "k string, s long, e long, n long") for r in (rows, rows[:50], rows[50:]))
    whole = merge_spans(whole, ["k"], **args)
    parts = merge_spans(merge_spans(first, ["k"], **args).unionByName(rest), ["k"], **args)
    expected = []
    for key in ("a", None):
        for s, e, n in sorted(r[1:] for r in rows if r[0] == key):
            if expected and expected[-1][0] == key and s - expected[-1][2] <= 5:
                expected[-1][2:] = [max(e, expected[-1][2]), expected[-1][3] + n]
            else:
                expected.append([key, s, e, n])
    assert rows_of(whole.collect()) == rows_of(parts.collect()) == rows_of(expected)


def split_errors(pauses: list[int]) -> dict[int, float]:
    """The error of every split, from sums over the sorted logarithms in exact fractions of 2^-60."""
    scale = 1 << 60
    logs = [(p, int(math.log(p) * scale)) for p in sorted(pauses)]
    n, total, squares = len(logs), sum(x for _, x in logs), sum(x * x for _, x in logs)
    errors, so_far = {}, 0
    for i, (pause, x) in enumerate(logs[:-1], 1):
        so_far += x
        if pause < logs[i][0]:
            parts = squares * i * (n - i) - so_far * so_far * (n - i) - (total - so_far) ** 2 * i
            errors[pause] = parts / (i * (n - i)) / scale**2
    return errors


def check_split(row, pauses: list[int]) -> None:
    errors = split_errors(pauses)
    assert errors[row.gap_ms] <= min(errors.values()) * (1 + 1e-6)
    short, long = ([p for p in pauses if (p <= row.gap_ms) == side] for side in (True, False))
    assert (row.pauses, row.short_pauses) == (len(pauses), len(short))
    for got, part in ((row.short_ms, short), (row.long_ms, long)):
        assert got == pytest.approx(math.exp(math.fsum(map(math.log, part)) / len(part)), rel=1e-9)


def test_best_pause_split(spark):
    pick = random.Random(3)
    cases = [
        [1, 2],
        [1000] * 500 + [1001],
        [5_000_000, 5_000_001, 5_000_003, 5_000_004] * 3,
        [1, LONG_MAX, LONG_MAX - 1],
        [int(pick.lognormvariate(9, 1)) + 1 for _ in range(3000)] + [int(pick.lognormvariate(16, 2)) + 1 for _ in range(500)],
    ]
    for pauses in cases:
        rows = best_pause_split(spark.createDataFrame([(p,) for p in [*pauses, 0, 0, None]], "pause long")).collect()
        assert len(rows) == 1
        check_split(rows[0], pauses)
    for pauses in ([], [0, 0], [7, 7, 0]):
        assert best_pause_split(spark.createDataFrame([(p,) for p in pauses], "pause long")).isEmpty()


@pytest.mark.parametrize("hot_min_rows", [100, 1_000_000])
def test_best_session_gap(spark, data_root, hot_min_rows):
    folder = f"{data_root}/sf0.01"
    times = defaultdict(list)
    for sid, time in duck_on(folder).sql("SELECT sid, time FROM query_log WHERE time IS NOT NULL ORDER BY time").fetchall():
        times[sid].append(time)
    pauses = [b - a for t in times.values() for a, b in zip(t, t[1:]) if b > a]
    row = best_session_gap(spark, folder, hot_min_rows).first()
    check_split(row, pauses)
    log = spark.read.parquet(f"{folder}/query_log.parquet")
    assert sessionize(log, gap_ms=row.gap_ms).count() == len(times) + row.pauses - row.short_pauses
