"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from sessionlens.llm.spelling import letter_runs, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """All strings one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(uses: list[str | None]) -> list[tuple]:
    words = {w: n for w, n in Counter(u for u in uses if u and len(u) >= 7).items() if n >= 2}
    letters = "".join(sorted(set("".join(words))))
    forms, near = {}, {}
    for word, n in words.items():
        near[word] = [w for w in edits(word, letters) if w in words]
        best = min(near[word], key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best is not None and words[best] >= 10 * n else None
    rows = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, n, len(near[word]), forms[word], words.get(forms[word]), root))
    return sorted(rows, key=repr)


def test_variants_equal_brute_force(spark):
    pick = random.Random(7)
    uses: list[str | None] = [None, "", "short", "ab" * 128, "ab" * 128, "ab" * 128 + "c"] + ["ab" * 127 + "ac"] * 2 + ["ab" * 128 + "d"] * 3
    for _ in range(40):
        base = "".join(pick.choice("abcdeéÿ") for _ in range(pick.randint(6, 12)))
        uses += [base] * pick.choice([2, 30, 500])
        for _ in range(25):
            one = pick.choice(sorted(edits(base, "abcé")))
            uses += [one] * pick.choice([1, 2, 3, 25]) + [pick.choice(sorted(edits(one, "ab")))] * 2
    got = spelling_variants(spark.createDataFrame([(u, 1) for u in uses], "word string, n int").repartition(4))
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    expected = brute_force(uses)
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert any(r[3] and r[5] != r[3] for r in expected) and len(expected) > 500


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straße-Nummer ÉCOLEélève x2abcdefg Łódźwords"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Écoleélève"), (1, "abcdefg")]
    assert sorted(r.word for r in letter_runs(docs, least=5).collect()) == sorted(["straße", "nummer", "Écoleélève", "abcdefg", "words"])


def test_very_long_words(spark):
    word = "ab" * 40_000
    uses = [word] * 20 + [word + "c"] * 2 + ["c" + word] * 3 + [word[:-1] + "c"] * 4 + [word + "cc"] * 5
    got = spelling_variants(spark.createDataFrame([(u,) for u in uses], "word string")).collect()
    near = {word: 3, word + "c": 3, "c" + word: 1, word[:-1] + "c": 2, word + "cc": 1}
    assert {r.word: r.n_near for r in got} == near
    assert {r.word for r in got if r.root == word} == {word, word + "c"}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
