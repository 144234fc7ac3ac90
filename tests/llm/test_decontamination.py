"""Benchmark passages against a full alignment of every passage with every text. All texts are made up."""

from __future__ import annotations

import random

import pytest

from sessionlens.llm import decontamination
from sessionlens.llm.decontamination import BenchmarkIndex, find_benchmark_passages, plain, text_matches

LETTERS = "abcdefghijklmnop     "


def prose(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choice(LETTERS) for _ in range(n)).split())


def edited(pick: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = pick.randrange(1, len(text) - 1)
        text = text[:at] + pick.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def fewest_edits(item: str, text: str) -> int:
    """Edits between the item and the part of the text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("seed", range(4))
def test_found_passages_equal_full_alignment(seed):
    pick = random.Random(seed)
    opening = prose(pick, 45)
    items = [f"{opening} {prose(pick, pick.randint(10, 120))}" for _ in range(4)] + [prose(pick, pick.randint(24, 90)) for _ in range(4)]
    index = BenchmarkIndex(list(enumerate(items)))
    found = 0
    for item in items:
        most = int(0.08 * len(item))
        text = f"{prose(pick, 60)} {edited(pick, item, pick.randint(0, most + 2))} {prose(pick, 40)} {opening} {prose(pick, 30)}"
        text = " ".join(text.split())
        expected = {}
        for n, other in enumerate(items):
            edits = fewest_edits(other, text)
            if edits <= min(int(0.08 * len(other)), (len(other) - 10) // 10):
                expected[n] = edits
        assert {n: edits for n, (edits, _) in text_matches(text, index).items()} == expected
        found += len(expected)
    assert found >= 3


def test_a_shared_opening_is_not_aligned_with_every_passage(monkeypatch):
    pick = random.Random(5)
    opening = "which of the following statements is true about the"
    index = BenchmarkIndex([(n, f"{opening} {prose(pick, 130)}") for n in range(1000)])
    aligned = []
    align = decontamination.align
    monkeypatch.setattr(decontamination, "align", lambda *a: aligned.append(1) or align(*a))
    text = " ".join(f"{opening} {prose(pick, 20)}" for _ in range(20))
    assert text_matches(text, index) == {} and len(aligned) < 20
    leaked = "".join(map(chr, index.items[7][1]))
    assert list(text_matches(text + " " + leaked, index)) == [7]


def test_short_passages_and_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, "Capital of Peru?"), (2, None), (3, "..."), (4, "capital of peru"), (5, "two\nlines")], "item_id long, text string")
    docs = [(1, "capital of Peru"), (2, "A list:\n- the capital of Peru\n* Capital  of PERU!\n"), (3, "the capital of Peru is Lima"), (4, None), (5, ""), (6, "Two lines"), (1, "capital of Peru")]
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    rows = sorted(map(tuple, got.collect()))
    start = len(plain("A list:\n- the capital of Peru\n"))
    assert rows == sorted([(1, 1, 0, 0), (1, 4, 0, 0)] * 2 + [(2, 1, 0, start), (2, 4, 0, start), (6, 5, 0, 0)])
    assert find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).collect() == []
