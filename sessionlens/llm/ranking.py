"""Ranked search: the best documents for each of a set of queries, by exact BM25-style scores.

Documents stay where they are. Each task inverts a block of documents at a time and works
through a query's terms from the rarest to the most common, adding to one accumulator per
document. Once the terms left cannot lift a new document to the k-th best score so far, no
more accumulators are opened; those that can still reach it are finished exactly. Only the
k best documents of each query leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import column

MAX_QUERY_BYTES = 8_000_000  # text of the queries answered in one pass over the documents
BLOCK_POSTINGS = 4_000_000
PIECE_BYTES = 1_000_000

# What each byte becomes: ASCII letters in lower case, digits and all of UTF-8 beyond ASCII as they are, else a blank.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists from about ``PIECE_BYTES`` of it each."""
    plain = (text or b"").translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


@dataclass(frozen=True)
class Queries:
    """The distinct terms of each query, as places in ``vocabulary``."""

    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        terms = []
        for text in texts:
            found = {t for piece in term_pieces(text and text.encode()) for t in piece}
            terms.append(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in sorted(found)], np.int64))
        return cls(vocabulary, terms)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all their terms, and how many documents hold each query term."""

    documents: int
    length: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * int(df) + 1))) for df in self.holders], np.int64)


@dataclass
class Block:
    """Postings of some documents, in order of (term, document), with the terms' counts."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


def _blocks(batches: Iterable[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[Block]:
    """The documents (id, text) of all batches as blocks of at most about ``BLOCK_POSTINGS`` matching terms."""
    ids, lengths, keys, size = [], [], [], 0

    def block() -> Block:
        found, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
        return Block(np.array(ids, object), np.array(lengths, object), found >> 32, found & 0xFFFFFFFF, counts)

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            length = 0
            for piece in term_pieces(text.as_py()):
                length += len(piece)
                known = np.fromiter(map(vocabulary.get, piece, repeat(-1)), np.int64, len(piece))
                keys.append((known[known >= 0] << 32) + len(ids))
                size += len(keys[-1])
            ids.append(doc)
            lengths.append(length)
            if size >= BLOCK_POSTINGS:
                yield block()
                ids, lengths, keys, size = [], [], [], 0
    if ids:
        yield block()


class Ranker:
    """The k best documents of every query among the blocks seen so far."""

    def __init__(self, queries: Queries, statistics: Statistics, k: int):
        self.statistics, self.k = statistics, k
        self.weights = statistics.weights()
        self.terms = [t[np.argsort(statistics.holders[t], kind="stable")] for t in queries.terms]  # rarest first
        self.best: list[list[tuple[int, int]]] = [[] for _ in self.terms]  # (-score, id), best first

    def add(self, block: Block) -> None:
        stats = self.statistics
        norm = np.array([10 + 90 * n * stats.documents // max(1, stats.length) for n in block.lengths], np.int64)
        parts = self.weights[block.terms] * (1_000_000_000 * block.counts // (1000 * block.counts + 8 * norm[block.docs]))
        starts = np.searchsorted(block.terms, np.arange(len(self.weights) + 1))
        bounds = np.zeros(len(self.weights), np.int64)
        held = starts[:-1] < starts[1:]
        if held.any():
            bounds[held] = np.maximum.reduceat(parts, starts[:-1][held])
        named = np.array([i is not None for i in block.ids], bool)
        for query, terms in enumerate(self.terms):
            terms = terms[held[terms]]
            best = self.best[query]
            least = -best[-1][0] if len(best) == self.k else 1
            postings = [(block.docs[a:b], parts[a:b]) for a, b in zip(starts[terms], starts[terms + 1])]
            docs, scores = self._accumulate(postings, bounds[terms], len(named), least)
            good = (scores >= least) & named[docs]
            found = [(-int(s), int(i)) for s, i in zip(scores[good], block.ids[docs[good]])]
            self.best[query] = sorted(best + found)[: self.k]

    def _accumulate(self, postings: list, bounds: np.ndarray, n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of all that may score ``least`` and be among the k best."""
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # the most that the terms from here on can add
        sums = np.zeros(n_docs, np.int64)
        at = 0
        while at < len(postings) and left[at] >= least:
            docs, parts = postings[at]
            sums[docs] += parts
            at += 1
            if left[0] - left[at] > left[at] and n_docs > self.k:
                least = max(least, int(np.partition(sums, -self.k)[-self.k]))
        docs = np.flatnonzero(sums)
        scores = sums[docs]
        for at in range(at, len(postings)):
            alive = scores + left[at] >= least
            docs, scores = docs[alive], scores[alive]
            held, parts = postings[at]
            place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[place] == docs, parts[place], 0)
        return docs, scores


def _statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """One pass over all documents; each task sends one row per query term it met."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared.value), np.int64)
        n_docs = length = 0
        for block in _blocks(batches, shared.value):
            holders += np.bincount(block.terms, minlength=len(holders))
            n_docs += int((block.lengths > 0).sum())
            length += int(block.lengths.sum())
        met = np.flatnonzero(holders)
        term = np.concatenate([[-2, -1], met]).astype(np.int64)
        n = np.concatenate([[n_docs, length], holders[met]]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])

    totals = {r.term: r.n for r in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    holders = np.array([totals.get(t, 0) for t in range(len(queries.vocabulary))], np.int64)
    return Statistics(totals.get(-2, 0), totals.get(-1, 0), holders)


def _best(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query, rank, id, score`` of each query's k best documents."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, _statistics(docs, queries)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics = shared.value
        ranker = Ranker(queries, statistics, k)
        for block in _blocks(batches, queries.vocabulary):
            ranker.add(block)
        rows = [(query, doc, -score) for query, best in enumerate(ranker.best) for score, doc in best]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = docs.mapInArrow(rank, "query long, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """Each query's ``k`` best documents: ``<query_id>, rank, doc_id, score``, equal scores by ascending id.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII; only A to Z
    are lower-cased. Rare terms and short documents count for more, repeats for ever less.
    Document ids are whole numbers. A document without an id counts in the statistics but is not
    ranked; rows that repeat an id are ranked one by one. Null and empty texts, as documents or as
    queries, match nothing. Queries of any number are answered in blocks, with two passes over the
    documents each; rows that repeat a query's id are queries of their own.
    """
    plain = docs.select(column(doc_id).cast("long").alias("id"), column(text).cast("string").alias("text"))
    asked = queries.select(column(query_id).alias("id"), column(query_text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // MAX_QUERY_BYTES) or 1
    result = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(n, r.id) for n, r in enumerate(rows)], f"query long, name {dict(asked.dtypes)['id']}")
        best = _best(plain, Queries.of(r.text for r in rows), k).join(F.broadcast(names), "query")
        named = best.select(F.col("name").alias(query_id), "rank", F.col("id").alias("doc_id"), "score")
        result = named if result is None else result.unionByName(named)
    return result
