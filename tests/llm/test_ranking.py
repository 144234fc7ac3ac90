"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from sessionlens.llm import ranking
from sessionlens.llm.ranking import Queries, Ranker, Statistics, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, queries, k):
    """(query, rank, id, score) by scoring every document for every query."""
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    total = sum(1 for _, c in found if c)
    length = sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    rows = []
    for query, text in queries:
        scores = []
        for doc, counts in found:
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))):
                if counts[term]:
                    m = 10 + 90 * sum(counts.values()) * total // length
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def texts(n: int, seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents with a few very common and many rare words."""
    pick = random.Random(seed)
    words = [f"w{int(pick.paretovariate(0.6)) % 900}" for _ in range(20_000)]
    rows = [(i, " ".join(pick.choice(words) for _ in range(pick.randint(1, 60)))) for i in range(n)]
    return rows + [(n + i, rows[i][1]) for i in range(20)]


def test_ranking_equals_brute_force(spark):
    docs = texts(300, 1)
    docs += [(None, docs[0][1]), (900, None), (901, ""), (902, " \n-"), (5, docs[6][1]), (903, "Érable ÉRABLE w1_W2\x7fw3 " + "w7 " * 5000)]
    queries = [(i, docs[i * 7][1]) for i in range(12)] + [(50, None), (51, "..."), (52, "nothing matches"), (53, "Érable w2 w2")]
    docs_df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    queries_df = spark.createDataFrame(queries, "item_id long, text string")
    got = rank_documents(docs_df, queries_df, k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, 5)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_early_stop_loses_nothing(monkeypatch, k):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", 2_000)
    monkeypatch.setattr(ranking, "PIECE_BYTES", 20)
    docs = texts(2_000, k)
    asked = [(i, docs[i * 31][1]) for i in range(20)]
    queries = Queries.of(t for _, t in asked)
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in docs]), pa.array([t for _, t in docs])], ["id", "text"])
    blocks = list(ranking._blocks([batch], queries.vocabulary))
    assert len(blocks) > 5
    holders = sum(ranking.np.bincount(b.terms, minlength=len(queries.vocabulary)) for b in blocks)
    ranker = Ranker(queries, Statistics(len(docs), sum(int(b.lengths.sum()) for b in blocks), holders), k)
    for block in blocks:
        ranker.add(block)
    got = [(q, r, i, -s) for q, best in enumerate(ranker.best) for r, (s, i) in enumerate(best, 1)]
    assert got == brute_force(docs, asked, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(docs, queries).collect() == []
    assert rank_documents(queries.toDF("doc_id", "text"), queries.limit(0)).collect() == []
