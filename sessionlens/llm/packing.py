"""Best-fit packing of documents into training sequences, with conflicts.

A sequence holds at most one document of a source and one of a duplicate
cluster, so that its parts do not repeat each other. Documents are dealt at random
into shards of bounded size, packed independently; only ids, lengths and group
keys travel. Within a shard the open sequences are kept ordered by the room they
have left and carry one bitmap of sources and one of clusters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import column, saved

SHARD_ROWS = 16_384


def _codes(groups: pd.Series) -> np.ndarray:
    """A number for every group with two members or more; -1 for single and missing ones, which never conflict."""
    codes, _ = pd.factorize(groups)
    sizes = np.bincount(codes[codes >= 0], minlength=1)
    numbers = np.where(sizes > 1, np.cumsum(sizes > 1) - 1, -1)
    return np.where(codes >= 0, numbers[codes], -1)


def best_fit(
    sizes: np.ndarray, capacity: int, groups: list[pd.Series]
) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, packing the largest items first.

    Each item goes to the bin with the least sufficient room that holds no item of
    equal value in any of ``groups``, else to a new bin. ``sizes`` are at most ``capacity``.
    """
    coded = [_codes(g) for g in groups]
    maps = [np.zeros((len(sizes), max(0, c.max(initial=-1)) // 64 + 1), np.uint64) for c in coded]
    room = np.zeros(len(sizes) + 1, np.int64)  # of open bins in order: room left << 32 | bin
    n_open = n_bins = 0
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        marks = [(m, int(c[item]) >> 6, np.uint64(1 << (int(c[item]) & 63))) for m, c in zip(maps, coded) if c[item] >= 0]
        at, width, target = int(np.searchsorted(room[:n_open], size << 32)), 16, -1
        while at < n_open:
            near = room[at : min(at + width, n_open)] & 0xFFFFFFFF
            free = np.ones(len(near), bool)
            for bitmap, word, bit in marks:
                free &= (bitmap[near, word] & bit) == 0
            if free.any():
                at += int(free.argmax())
                target = int(room[at] & 0xFFFFFFFF)
                break
            at, width = at + width, width * 2
        if target < 0:
            target, left = n_bins, capacity
            n_bins += 1
        else:
            left = int(room[at] >> 32)
            room[at : n_open - 1] = room[at + 1 : n_open]
            n_open -= 1
        bins[item], offsets[item] = target, capacity - left
        for bitmap, word, bit in marks:
            bitmap[target, word] |= bit
        if left > size:
            key = (left - size) << 32 | target
            at = int(np.searchsorted(room[:n_open], key))
            room[at + 1 : n_open + 1] = room[at:n_open]
            room[at] = key
            n_open += 1
    return bins, offsets


def pack_documents(
    items: DataFrame, *, doc_id: str, size: str, source: str, cluster: str, capacity: int
) -> DataFrame:
    """Where each document goes: ``doc_id, piece, start, length, bin, offset``.

    A document longer than ``capacity`` is cut: its full pieces fill bins of their own and
    the rest is packed like any other document. ``start`` is the piece's place in the
    document, ``offset`` its place in the bin. An empty document (size 0 or null) gets one
    piece of length 0. Null sources and clusters conflict with nothing. Repeated rows are
    packed once each.
    """
    slim = saved(
        items.select(
            column(doc_id).alias("doc_id"),
            F.greatest(F.coalesce(column(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
            F.when(column(source).isNotNull(), F.xxhash64(column(source))).cast("string").alias("source"),
            column(cluster).cast("string").alias("cluster"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "packing-items",
    )
    shards = max(1, math.ceil(slim.count() / SHARD_ROWS))
    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        total = rows["size"].to_numpy()
        full = np.maximum(0, -(-total // capacity) - 1)  # pieces before the last
        bins, offsets = best_fit(total - full * capacity, capacity, [rows.source, rows.cluster])
        owner = np.repeat(np.arange(len(rows)), full + 1)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(full + 1) - full - 1, full + 1)
        last = piece == full[owner]
        own = bins.max(initial=-1) + np.cumsum(~last)
        base = int(rows["shard"].iloc[0]) << 32
        return pd.DataFrame({
            "doc_id": rows.doc_id.to_numpy()[owner],
            "piece": piece,
            "start": piece * capacity,
            "length": np.where(last, (total - full * capacity)[owner], capacity),
            "bin": base + np.where(last, bins[owner], own),
            "offset": np.where(last, offsets[owner], 0),
        })

    kind = dict(slim.dtypes)["doc_id"]
    return slim.select("*", shard).groupBy("shard").applyInPandas(
        pack, f"doc_id {kind}, piece long, start long, length long, bin long, offset long"
    )
