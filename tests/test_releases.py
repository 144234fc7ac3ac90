"""A released log keeps the rows' structure, and neither ids nor rare texts."""

from __future__ import annotations

from collections import defaultdict

from helpers import rows_of
from sessionlens.functions.texts import folded_text
from sessionlens.operators.sessions import sessionize
from sessionlens.operators.stats import session_report
from sessionlens.plans.releases import read_release, release_log
from sessionlens.sources.tables import read_table


def test_release_of_the_sample_log(spark, data_root, scratch):
    log = read_table(spark, f"{data_root}/odd", "query_log")
    release_log(log, f"{scratch}/out")
    got = read_release(spark, f"{scratch}/out").collect()
    rows = log.select("sid", "time", folded_text(log.words).alias("words")).collect()
    users = defaultdict(set)
    for r in rows:
        users[r.words] |= {r.sid} - {None}
    public = lambda w: w if w and len(users[w]) >= 5 else None
    assert rows_of((r.time, r.words, r.sid is None) for r in got) == rows_of((r.time, public(r.words), r.sid is None) for r in rows)
    assert len({r.sid for r in got}) == len({r.sid for r in rows}) and not {r.sid for r in got} & ({r.sid for r in rows} - {None})
    reports = [session_report(sessionize(df)).collect() for df in (log, read_release(spark, f"{scratch}/out"))]
    assert rows_of(reports[0]) == rows_of(reports[1])


def test_every_release_has_its_own_ids(spark, scratch):
    # Rows made up for the test.
    log = spark.createDataFrame([(f"u{n % 6}", n, " Same  TEXT") for n in range(12)] + [("u1", None, "rare")] * 9, "sid string, time long, words string")
    ids = []
    for name in "ab":
        release_log(log, f"{scratch}/{name}")
        rows = read_release(spark, f"{scratch}/{name}").collect()
        assert {r.words for r in rows} == {"same text", None} and len(rows) == 21
        ids.append({r.sid for r in rows})
    assert len(ids[0]) == len(ids[1]) == 6 and not ids[0] & ids[1]
