"""Query-text reports against plain Python over the sample log, and folding of odd texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from unicodedata import normalize

import pytest

from helpers import duck_on, rows_of
from sessionlens.functions.texts import folded_text, one_typing_error
from sessionlens.plans import searches

SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE = re.compile(f"[{''.join(map(chr, SPACES))}]+")


def fold(text: str) -> str:
    return SPACE.sub(" ", normalize("NFC", normalize("NFD", text).casefold())).strip(" ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = duck_on(folder).sql("SELECT sid, time, words FROM query_log WHERE time IS NOT NULL AND words IS NOT NULL").fetchall()
    return folder, [(sid, time, query) for sid, time, words in rows if (query := fold(words))]


def test_folded_text(spark):
    texts = ["  Two  Words ", "STRASSE", "Straße", normalize("NFD", "été"), "ÉTÉ", "ΣΊΣΥΦΟΣ", "İ", chr(0xFB01), chr(0x212A), "", None]
    texts += [f"a{chr(c)}{chr(c)}b{chr(c)}" for c in [*SPACES, 0x1F, 0x200B, 0x180E, 0xFEFF]]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select("t", folded_text(df.t)).collect()]
    assert got == [(t, None if t is None else fold(t)) for t in texts]


def test_popular_queries(spark, sample):
    folder, rows = sample
    searched, users = Counter(), defaultdict(set)
    for sid, time, query in rows:
        day = time - (abs(time) % 86_400_000) * (1 if time > 0 else -1)
        searched[day, query] += 1
        users[day, query] |= {sid} - {None}
    days = defaultdict(list)
    for (day, query), n in searched.items():
        days[day].append((-len(users[day, query]), -n, query))
    expected = [(day, rank, q, -n, -s) for day, found in days.items() for rank, (s, n, q) in enumerate(sorted(found)[:100], 1)]
    assert rows_of(searches.popular_queries(spark, folder).collect()) == rows_of(expected)


@pytest.mark.parametrize("hot_min_rows", [100, 1_000_000])
def test_next_queries(spark, sample, hot_min_rows):
    folder, rows = sample
    pairs = defaultdict(Counter)
    ordered = sorted(r for r in rows if r[0] is not None)
    for (sid, time, query), (sid2, time2, query2) in zip(ordered, ordered[1:]):
        if sid == sid2 and time2 - time <= 60_000 and query != query2:
            pairs[query, query2][sid] += 1
    nexts = defaultdict(list)
    for (query, query2), sids in pairs.items():
        nexts[query].append((-len(sids), -sids.total(), query2))
    expected = [(q, rank, n, -s, -t) for q, found in nexts.items() for rank, (s, t, n) in enumerate(sorted(found)[:5], 1)]
    assert rows_of(searches.next_queries(spark, folder, hot_min_rows).collect()) == rows_of(expected)


def one_error_away(text: str, letters: str) -> set[str]:
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    found = {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found - {text}


def corrections(users: dict[str, int]) -> list[tuple]:
    letters = "".join(sorted(set("".join(users))))
    best: dict[str, tuple] = {}
    for text, n in users.items():
        for wrong in one_error_away(text, letters) if n >= 5 else ():
            if len(wrong) >= 5 and n >= 5 * users.get(wrong, n):
                best[wrong] = min(best.get(wrong, (0, "")), (-n, text))
    return [(wrong, users[wrong], text, -n) for wrong, (n, text) in best.items()]


def test_query_corrections(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        users = defaultdict(set)
        for sid, words in duck_on(folder).sql("SELECT sid, words FROM query_log WHERE sid IS NOT NULL AND words IS NOT NULL").fetchall():
            users[fold(words)].add(sid)
        expected = corrections({text: len(sids) for text, sids in users.items() if text})
        assert rows_of(searches.query_corrections(spark, folder).collect()) == rows_of(expected)


def test_corrections_of_made_up_texts(spark):
    """Every kind of error at every place, ties, a chain, characters beyond 16 bits, and a very long text."""
    smile, long = chr(0x1F600), "lorem ipsum " * 20_000
    users = {"weather": 100, "wether": 20, "wethr": 4, "abcd": 50, "abcde": 10, f"a{smile}bcd": 30, f"{smile}abcd": 2, long: 5, long[1:]: 1}
    users |= {t: 20 - i % 3 for i, t in enumerate(sorted(one_error_away("weather", "wx"))) if t not in users}
    users |= {"tie one": 10, "tie one a": 9, "tie onea": 1, "tie onez": 10, "aaaaa": 1, "aaaaaa": 5, "aaaa": 5}
    texts = spark.createDataFrame(list(users.items()), "query string, sids long")
    short = {t: n for t, n in users.items() if len(t) < 100}
    assert rows_of(searches.corrected_texts(texts).collect()) == rows_of([*corrections(short), (long[1:], 1, long, 5)])
    assert searches.corrected_texts(texts.limit(0)).isEmpty()


def test_one_typing_error(spark):
    texts = ["", "a", "b", "ab", "ba", "abc", "acb", "cab", "aab", "aba", "bca"]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    got = {(r.a, r.b) for r in pairs.where(one_typing_error(pairs.a, pairs.b)).collect()}
    assert got == {(a, b) for a in texts for b in one_error_away(a, "abc") if b in texts}


def test_rows_missing_one_value(spark):
    # Rows made up for the test: chance matches, several originals, two missing values, texts that differ in case.
    rows = [("a", 1, "x")] * 2 + [("b", 1, "x"), ("a", 2, "x"), ("a", 2, "X"), (None, 1, "x"), (None, 2, "x"), (None, 2, "x")]
    rows += [("a", None, "X"), ("a", None, "x"), ("a", 1, None), ("a", None, None), ("c", 1, None), ("a", 2, ""), (None, 2, "")]
    got = searches.rows_missing_one_value(spark.createDataFrame(rows, "sid string, time long, words string"))
    assert rows_of(got.collect()) == rows_of([
        (None, 1, "x", "sid", 1, 2, None),
        (None, 2, "x", "sid", 2, 1, "a"),
        (None, 2, "", "sid", 1, 1, "a"),
        ("a", None, "X", "time", 1, 1, "2"),
        ("a", None, "x", "time", 1, 2, None),
        ("a", 1, None, "words", 1, 1, "x"),
    ])


def test_complete_rows_are_shuffled_for_the_joins_only(spark):
    rows = spark.createDataFrame([("a", 1, "x")] * 3 + [("a", 2, "x"), ("a", None, "x"), (None, 1, "x")], "sid string, time long, words string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = searches.rows_missing_one_value(rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert rows_of(found.collect()) == rows_of([("a", None, "x", "time", 1, 2, None), (None, 1, "x", "sid", 1, 1, "a")])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 6  # one for each side of the three joins
