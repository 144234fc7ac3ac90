"""Loading delivered log files: complete ones once, others not at all. Files and lines are made up."""

from __future__ import annotations

import os

from helpers import rows_of
from sessionlens.plans.loads import load_logs

DAY = 86_400_000


def deliver(folder: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def files_under(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs}


def test_complete_files_are_loaded_once(spark, scratch):
    logs, table = f"{scratch}/logs", f"{scratch}/table"
    announced = spark.createDataFrame(
        [("d/a.tsv", 4), ("d/a.tsv", 4), ("d/b.tsv", 3), ("d/lost.tsv", 1), ("d/c.tsv", 1)], "file string, stated_lines long"
    )
    deliver(logs, {
        "d/a.tsv": ["A\t5\tx", "A\t05\tx", "no query", "\t-1\tcafé "],
        "d/b.tsv": ["A\t5\tx", f"B\t{DAY}\t"],
        "d/unknown.tsv": ["C\t1\ty"],
    })
    loaded = load_logs(spark, logs, announced, table)
    first = [("d/a.tsv", 1, "A", 5, "x", 2, 0), ("d/a.tsv", 4, None, -1, "café ", 1, 0)]
    assert rows_of(loaded.queries().collect()) == rows_of(first)
    assert rows_of(loaded.bad_lines().collect()) == [("d/a.tsv", 3, "no query", "field_count")]
    held = [("d/b.tsv", 3, 2, "count_mismatch"), ("d/c.tsv", 1, 0, "missing"), ("d/lost.tsv", 1, 0, "missing"), ("d/unknown.tsv", None, 1, "unannounced")]
    assert rows_of(loaded.held_back().collect()) == rows_of(held)

    before = files_under(table)
    assert rows_of(load_logs(spark, logs, announced, table).queries().collect()) == rows_of(first)
    assert files_under(table) == before

    # The rest of a file arrives.
    late = 9_000_000_000_000_000_000
    deliver(logs, {"d/b.tsv": ["A\t5\tx", f"B\t{DAY}\t", f"B\t{late}\tz"], "d/c.tsv": ["\t-1\tcafé "]})
    loaded = load_logs(spark, logs, announced, table)
    assert rows_of(loaded.queries().collect()) == rows_of([
        ("d/a.tsv", 1, "A", 5, "x", 3, 0),
        ("d/a.tsv", 4, None, -1, "café ", 2, 0),
        ("d/b.tsv", 2, "B", DAY, None, 1, DAY),
        ("d/b.tsv", 3, "B", late, "z", 1, late - late % DAY),
    ])
    assert rows_of(loaded.held_back().collect()) == rows_of([held[2], held[3]])
    assert rows_of(loaded.loaded_files().collect()) == [("d/a.tsv",), ("d/b.tsv",), ("d/c.tsv",)]
