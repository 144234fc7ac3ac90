"""Benchmark passages in documents, found by q-gram counts and checked by alignment.

If a document holds a passage of m characters with at most e edits, the two share
at least m + 1 - q - q * e character q-grams (the q-gram lemma), and those lie on
diagonals at most e apart. So shared q-grams are counted in overlapping bands of
diagonals, each twice as wide as the edit budget. A phrase that many passages share can
reach that bound alone, so the bands that do are counted again with short pieces that
do not overlap: each edit spoils one at most. What remains is aligned, inside the band
only. No passage within the budget is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import BASE
from sessionlens.llm.tables import column, free_name
from sessionlens.llm.texts import BATCH_CHARS, plain_codes

Q = 10
PIECE = 6
MAX_LOOKUPS = 8_000_000
EDIT_RATE = 0.08
MAX_INDEX_BYTES = 8_000_000


def plain(text: str) -> np.ndarray:
    """Lower-case code points with every run of other characters than letters and digits as one blank."""
    codes = plain_codes()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    return codes[keep]


def pieces(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``PIECE`` characters from each position."""
    if len(codes) < PIECE:
        return np.zeros(0, np.uint64)
    found = np.zeros(len(codes) - PIECE + 1, np.uint64)
    for i in range(PIECE):
        found = found * np.uint64(BASE) + codes[i : i + len(found)]
    return found


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each position."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    power = [np.uint64(pow(BASE, size, 1 << 64)) for size in (1, 2, 4)]
    one = codes.astype(np.uint64)
    two = one[:-1] * power[0] + one[1:]
    four = two[:-2] * power[1] + two[2:]
    eight = four[:-4] * power[2] + four[4:]
    return eight[:-2] * power[1] + two[8:]


class BenchmarkIndex:
    """The q-grams of a bounded set of passages: a small filter table, then exact positions."""

    def __init__(self, items: list[tuple[object, str]]):
        texts = [(i, plain(t.strip())) for i, t in items if t]
        long = [(i, c) for i, c in texts if len(c) >= 2 * Q]
        short = [(i, c) for i, c in texts if len(c) < 2 * Q and (c != 32).any()]
        self.items = long + short
        self.short: dict[bytes, list[int]] = {}
        for item, (_, c) in enumerate(short, len(long)):
            self.short.setdefault(_trimmed(c), []).append(item)
        self.budgets = np.array([min(int(EDIT_RATE * len(c)), (len(c) - Q) // Q) for _, c in long], np.int64)
        self.sizes = np.array([len(c) for _, c in long], np.int64)
        self.bounds = self.sizes + 1 - Q - Q * self.budgets
        self.pieces = [pieces(c)[::PIECE] for _, c in long]
        grams = [qgrams(c) for _, c in long]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.keys >> np.uint64(42)] = True

    def matches(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, start, edits) for every band of ``codes`` that holds an item within its edit budget."""
        grams = qgrams(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint64(42)])
        if not len(at) or not len(self.keys):
            return []
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        many = high - low
        pos = np.repeat(at, many)
        entry = np.arange(len(pos)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        item = self.item[entry]
        diagonal = pos - self.place[entry] + self.sizes[item]  # never negative
        band = diagonal // (self.budgets[item] + 1) + 1
        wide = len(codes) + int(self.sizes.max()) + 3
        # Each band reaches over two steps, so a match's diagonals lie together in one of them.
        found, counts = np.unique(np.concatenate([item * wide + band, item * wide + band - 1]), return_counts=True)
        strong = found[counts >= self.bounds[found // wide]]
        if not len(strong):
            return []
        items, bands = strong // wide, strong % wide
        whole = self._enough_pieces(codes, items, bands)
        result = []
        for i, b in zip(items[whole].tolist(), bands[whole].tolist()):
            step = int(self.budgets[i]) + 1
            first = (b - 1) * step - int(self.sizes[i])
            hit = align(self.items[i][1], codes, first, 2 * step, step - 1)
            if hit is not None:
                result.append((i, *hit))
        return result


    def _enough_pieces(self, codes: np.ndarray, items: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Whether each band holds as many pieces of its item as an alignment within the budget leaves whole."""
        order = np.argsort(text := pieces(codes), kind="stable")
        first = np.append(True, text[order][1:] != text[order][:-1])
        distinct, wide = text[order][first], len(codes) + 1
        places = (np.cumsum(first) - 1) * wide + order  # of all pieces of the text, in order of piece and place
        ranks = {}
        for item in np.unique(items).tolist():
            at = np.minimum(np.searchsorted(distinct, self.pieces[item]), len(distinct) - 1)
            known = np.flatnonzero(distinct[at] == self.pieces[item])
            ranks[item] = at[known] * wide, known * PIECE
        enough = np.zeros(len(items), bool)
        sizes = np.array([len(ranks[i][0]) for i in items.tolist()], np.int64)
        for chunk in np.split(np.arange(len(items)), np.searchsorted(np.cumsum(sizes), np.arange(MAX_LOOKUPS, sizes.sum(), MAX_LOOKUPS))):
            if not len(chunk) or not sizes[chunk].any():
                continue
            base, place = (np.concatenate([ranks[i][k] for i in items[chunk].tolist()]) for k in (0, 1))
            owner = np.repeat(np.arange(len(chunk)), sizes[chunk])
            step = self.budgets[items[chunk]] + 1
            low = ((bands[chunk] - 1) * step - self.sizes[items[chunk]])[owner] + place
            high = low + 2 * step[owner] - 1
            near = np.searchsorted(places, base + np.clip(low, 0, wide - 1))
            held = (high >= 0) & (low < wide) & (near < len(places)) & (places[np.minimum(near, len(places) - 1)] <= base + np.clip(high, 0, wide - 1))
            whole = np.bincount(owner[held], minlength=len(chunk))
            enough[chunk] = whole >= self.sizes[items[chunk]] // PIECE - self.budgets[items[chunk]]
        return enough


def _trimmed(codes: np.ndarray) -> bytes:
    kept = np.flatnonzero(codes != 32)
    return codes[kept[0] : kept[-1] + 1].tobytes() if len(kept) else b""


def short_matches(text: str, index: BenchmarkIndex) -> dict[int, tuple[int, int]]:
    """Passages of under twenty characters that are a whole line or all of the text. Inside a line they tell no leak."""
    found: dict[int, tuple[int, int]] = {}
    if index.short:
        start = 0
        for line in text.split("\n"):
            for item in index.short.get(_trimmed(plain(line)), ()):
                found.setdefault(item, (0, len(plain(text[:start]))))
            start += len(line) + 1
        for item in index.short.get(_trimmed(plain(text)), ()):
            found.setdefault(item, (0, 0))
    return found


def align(item: np.ndarray, text: np.ndarray, first: int, width: int, budget: int) -> tuple[int, int] | None:
    """Start and edits of the best alignment of all of ``item`` with part of ``text``, or None beyond ``budget`` edits.

    Only cells on diagonals from ``first - budget`` to ``first + width + budget`` are computed.
    """
    low, n = first - budget, width + 2 * budget + 1
    padded = np.full(n + len(item), 0xFFFFFFFF, np.uint32)
    a, b = max(0, low), min(len(text), low + len(padded))
    if a >= b:
        return None
    padded[a - low : b - low] = text[a:b]
    steps = np.arange(n)
    best, origin = np.zeros(n, np.int64), low + steps
    for i, char in enumerate(item):
        cross = best + (padded[i : i + n] != char)
        down = np.append(best[1:], len(item)) + 1
        start = np.where(down < cross, np.append(origin[1:], 0), origin)
        reach = np.minimum(cross, down) - steps
        best = np.minimum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == best, steps, 0))
        best, origin = best + steps, start[source]
        if best.min() > budget:
            return None
    end = int(best.argmin())
    return max(0, int(origin[end])), int(best[end])


def text_matches(text: str | None, index: BenchmarkIndex) -> dict[int, tuple[int, int]]:
    """The best match (edits, start) of each item found in a text of any length."""
    if not text:
        return {}
    found = short_matches(text, index)
    if not len(index.sizes):
        return found
    overlap = 2 * int(index.sizes.max())
    codes = plain(text)
    for begin in range(0, max(1, len(codes) - overlap), BATCH_CHARS):
        for item, start, edits in index.matches(codes[begin : begin + BATCH_CHARS + overlap]):
            found[item] = min(found.get(item, (edits, begin + start)), (edits, begin + start))
    return found


def benchmark_matches(docs: DataFrame, index: BenchmarkIndex, text: str = "text") -> Column:
    """Per text an array of (item, edits, start): items by their place in the index, starts in plain characters."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item:int,edits:int,start:long>>")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [
                    [{"item": i, "edits": e, "start": s} for i, (e, s) in sorted(text_matches(t, shared.value).items())]
                    for t in texts
                ],
                dtype=object,
            )

    return match(column(text))


def benchmark_indexes(benchmark: DataFrame, *, item_id: str = "item_id", text: str = "text") -> Iterator[BenchmarkIndex]:
    """Indexes over all passages, each over at most about ``MAX_INDEX_BYTES`` of text.

    A benchmark of any size is thus searched in blocks, one pass over the documents each.
    """
    items = benchmark.select(column(item_id).alias("id"), column(text).alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // MAX_INDEX_BYTES) or 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        yield BenchmarkIndex([tuple(r) for r in block.orderBy("id", "text").collect()])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row ``doc_id, item_id, edits, start`` per document and passage found in it.

    Texts are compared by their letters and digits, whatever the case. Null and empty texts
    hold nothing, repeated rows are searched one by one, and without documents or passages there
    are no rows. A passage of under twenty characters counts where it is a whole line or text.
    """
    result = None
    for index in benchmark_indexes(benchmark):
        ids = docs.sparkSession.createDataFrame(
            [(n, i) for n, (i, _) in enumerate(index.items)], f"item int, item_id {dict(benchmark.dtypes)['item_id']}"
        )
        hit = docs.select(column(doc_id).alias("doc_id"), F.inline(benchmark_matches(docs, index, text)))
        rows = hit.join(F.broadcast(ids), "item").select("doc_id", "item_id", "edits", "start")
        result = rows if result is None else result.unionByName(rows)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage; null and empty texts stay."""
    for index in benchmark_indexes(benchmark):
        found = free_name(docs, "found__")
        docs = docs.withColumn(found, F.size(benchmark_matches(docs, index, text))).where(F.col(found) == 0).drop(found)
    return docs
