"""Shards against one-by-one best-fit decreasing, and their promises on odd rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from sessionlens.llm.sharding import best_fit_decreasing, level_shards, shard_documents


def one_by_one(sizes: list[int], capacity: int) -> list[int]:
    """The filled bytes of each shard when every group is placed by itself."""
    filled: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [(capacity - used, i) for i, used in enumerate(filled) if capacity - used >= size]
        if fits:
            filled[min(fits)[1]] += size
        else:
            filled.append(size)
    return filled


@pytest.mark.parametrize("seed", range(5))
def test_runs_of_equal_sizes_are_placed_like_single_groups(seed):
    pick = random.Random(seed)
    sizes = [pick.choice([pick.randint(1, 9), pick.randint(1, 100), 37]) for _ in range(500)]
    counts = Counter(sizes)
    filled = defaultdict(int)
    for size, first, end, shard in best_fit_decreasing(counts, 120):
        filled[shard] += size * (end - first)
        counts[size] -= end - first
    assert not any(counts.values())
    assert sorted(filled.values()) == sorted(one_by_one(sizes, 120))


def test_level_shards_are_near_equal_beside_giant_groups():
    pick = random.Random(3)
    sizes = [200_000, 90_000] + [pick.randint(1, 900) for _ in range(2_000)]
    filled, placed = defaultdict(int), defaultdict(set)
    for size, first, end, shard in level_shards(Counter(sizes), 16):
        filled[shard] += size * (end - first)
        assert not placed[size] & set(range(first, end))
        placed[size] |= set(range(first, end))
    assert {s: len(p) for s, p in placed.items()} == Counter(sizes)
    rest = sorted(filled.values())[:-2]
    assert sorted(filled.values())[-2:] == [90_000, 200_000] and len(rest) == 14
    assert max(rest) - min(rest) < 0.01 * max(rest)


@pytest.fixture(scope="module")
def docs(spark):
    """A text that a third of the rows repeat, null, empty and long ones, and clashing column names."""
    pick = random.Random(1)
    rows = [(i, "copy" if i % 3 == 0 else "x" * pick.randint(0, 3000) + str(i)) for i in range(600)]
    rows += [(None, None), (None, ""), (5, None), (5, "copy"), (700, "é" * 20_000)]
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, shard int, size int").repartition(5)


def check(docs, got) -> dict[int, int]:
    """Every row is there once, equal texts share a shard, slots have no gaps; returns bytes by shard."""
    data = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    rows = got.collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in data)
    homes, slots, filled = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        homes[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return filled


def test_shards_of_near_equal_size(docs):
    filled = check(docs, shard_documents(docs, shards=8))
    assert set(filled) == set(range(8)) and max(filled.values()) < 1.02 * min(filled.values())


def test_shards_of_fixed_capacity(docs):
    filled = check(docs, shard_documents(docs, capacity=30_000))
    assert sorted(filled.values())[-1] == 40_001 and sorted(filled.values())[-2] <= 30_000
    assert len(filled) <= 2 + sum(filled.values()) // 30_000


def test_no_documents_and_wrong_arguments(docs):
    assert shard_documents(docs.limit(0), shards=4).collect() == []
    for wrong in ({}, {"shards": 0}, {"shards": 2, "capacity": 5}):
        with pytest.raises(ValueError):
            shard_documents(docs, **wrong)
