"""Removal of long passages that an earlier document already holds, exact to the byte.

A repeat is a string of ``WIDTH`` bytes that also starts in a document with a smaller
id. Documents are cut into blocks in the order of their ids, and those into pieces that
fit a task's memory many times. Sorted hashes of windows take the place of suffix arrays:
they need no text beside them to be compared, so they can be split over many tasks.
Each piece is a batch for a logarithmic family of such tables: its hashes are looked up
in the levels of all earlier pieces, then join the family, where levels of like size are
merged, so an entry is moved a logarithmic number of times.
The family is split by fingerprint over many tasks, each piece sends an entry once
however often it occurs there, and what comes back is one bit per entry.

A suffix at every byte would be many times the text, so three rounds narrow them down:

1. Neighbouring windows of ``WIDTH`` bytes whose least ``GRAM``-byte part is the same form a
   run. Equal windows have equal least parts, so only runs whose part occurs in
   another document go on.
2. A run that an earlier document holds whole is a repeat from end to end. Inside a
   long passage all runs are.
3. What remains lies at the edges of passages. There every single window is looked up.

Fingerprints have 64 bits; those of the first step, which only narrows down, have fewer.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import BASE, SliceHashes, distinct, mix
from sessionlens.llm.tables import column, saved
from sessionlens.sources.tables import scratch_path

WIDTH = 50
GRAM = 32  # a power of two
BLOCK_BYTES = 16_000_000  # one stored file each
PIECE_CHARS = 2_000_000
SEGMENT = 262_144
SHARDS_PER_GB = 64


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, by doubling."""
    level, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        level = level[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + level[size:]
        size *= 2
    return mix(level)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position, by doubling."""
    size = 1
    n = len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


@dataclass
class Runs:
    """Runs of neighbouring windows in the joined bytes of a piece's documents."""

    start: np.ndarray
    count: np.ndarray
    part: np.ndarray
    doc: np.ndarray


def cut_block(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """A block's documents in the order of their ids, in pieces of about ``PIECE_CHARS``; equal ids stay together."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    sizes = np.array([len(t) if t else 0 for t in rows.text], np.int64)
    first = np.unique(rows.doc_id.to_numpy(), return_index=True, return_inverse=True)
    piece = (np.cumsum(sizes) - sizes)[first[1]][first[2]] // PIECE_CHARS
    return [rows.iloc[at] for at in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(piece)) + 1)]


class Piece:
    """The documents of a piece, joined in the order of their ids; equal ids count as one document."""

    def __init__(self, rows: pd.DataFrame, part_bits: int = 64):
        self.part_bits = part_bits
        self.rows = rows
        texts = [t.encode("utf-8", "surrogatepass") if t else b"" for t in self.rows.text]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.rank = np.unique(self.rows.doc_id.to_numpy(), return_inverse=True)[1]
        self.runs = self._find_runs()

    def _find_runs(self) -> Runs:
        parts = []
        owner = np.repeat(np.arange(len(self.ends), dtype=np.int32), np.diff(self.ends, prepend=0))
        for begin in range(0, max(0, len(self.data) - WIDTH + 1), SEGMENT):
            piece = self.data[begin : begin + SEGMENT + WIDTH - 1]
            least = _least(_gram_hashes(piece), WIDTH - GRAM + 1)
            place = np.arange(begin, begin + len(least))
            doc = owner[begin : begin + len(least)]
            inside = place + WIDTH <= self.ends[doc]
            first = np.ones(len(least), bool)
            first[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(first & inside)
            # A run ends before the next one starts, or where windows would leave the document.
            until = np.minimum(np.append(np.flatnonzero(first), len(least))[np.cumsum(first)[at]] + begin, self.ends[doc[at]] - WIDTH + 1)
            # Least values are small ones, so they are spread again before they choose a shard.
            part = mix(least[at]) >> np.uint64(64 - self.part_bits)
            parts.append((place[at], until - place[at], part, doc[at]))
        if not parts:
            none = np.zeros(0, np.int64)
            return Runs(none, none, none.astype(np.uint64), none)
        start, count, part, doc = (np.concatenate(x) for x in zip(*parts))
        return Runs(start, count, part, self.rank[doc])

    @cached_property
    def hashes(self) -> SliceHashes:
        return SliceHashes(self.data)

    def keys(self, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The entries to look up after ``answers`` of earlier rounds: key, document, first window, windows."""
        runs = self.runs
        chosen = np.arange(len(runs.start))
        if answers:
            chosen = chosen[known(runs.part, runs.doc, answers[0], anywhere=True)]
        start, count, doc = runs.start[chosen], runs.count[chosen], runs.doc[chosen]
        if not answers:
            return runs.part, doc, start, count
        whole = self.hashes.of(start, count + WIDTH - 1)
        if len(answers) == 1:
            return whole, doc, start, count
        edge = ~known(whole, doc, answers[1])
        start, count, doc = start[edge], count[edge], doc[edge]
        each = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.hashes.of(each, WIDTH), np.repeat(doc, count), each, np.ones(len(each), np.int64)

    def repeats(self, answers: list[np.ndarray]) -> np.ndarray:
        """True for every byte to remove."""
        change = np.zeros(len(self.data) + 1, np.int64)
        for k in (1, 2):
            key, doc, start, count = self.keys(answers[:k])
            found = known(key, doc, answers[k])
            np.add.at(change, start[found], 1)
            np.add.at(change, start[found] + count[found] + WIDTH - 1, -1)
        return np.cumsum(change[:-1]) > 0


def known(keys: np.ndarray, doc: np.ndarray, answer: np.ndarray, anywhere: bool = False) -> np.ndarray:
    """Whether an earlier document (or, ``anywhere``, any other one) holds each key.

    ``answer`` says it of other pieces, by the order of the distinct keys; ``doc`` is not decreasing.
    """
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    earlier = doc > doc[first][group]
    if anywhere:
        shared = answer.copy()
        shared[group[earlier]] = True
        return shared[group]
    return earlier | answer[group]


def holds(level: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Which entries of a sorted ``batch`` the sorted ``level`` holds."""
    if not len(level):
        return np.zeros(len(batch), bool)
    return level[np.minimum(np.searchsorted(level, batch), len(level) - 1)] == batch


class LevelFamily:
    """Sorted arrays of fingerprints whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def scan(self, batch: np.ndarray) -> np.ndarray:
        """Which entries of a sorted batch the family holds."""
        found = np.zeros(len(batch), bool)
        for level in self.levels:
            found |= holds(level, batch)
        return found

    def add(self, batch: np.ndarray) -> None:
        """Take in a sorted batch, which must not be empty, merging levels of like size."""
        while self.levels and len(self.levels[-1]) <= 2 * len(batch):
            batch = np.sort(np.concatenate([self.levels.pop(), batch]), kind="stable")
        self.levels.append(batch)


def _scan_shard(anywhere: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "piece"], ignore_index=True)
        family, results = LevelFamily(), []
        batches = [np.frombuffer(k, np.uint32 if anywhere else np.uint64) for k in rows["keys"]]
        for batch in batches:
            results.append(family.scan(batch))
            if not results[-1].all():
                family.add(batch[~results[-1]])
        if anywhere:
            shared = distinct(np.concatenate([b[r] for b, r in zip(batches, results)]))
            results = [holds(shared, b) for b in batches]
        return pd.DataFrame({
            "block": rows.block, "piece": rows.piece, "round": rows["round"], "shard": rows["shard"],
            "size": [len(b) for b in batches], "bits": [np.packbits(r).tobytes() for r in results],
        })

    return scan


def _answers(rows: pd.DataFrame, piece: int, rounds: int) -> list[np.ndarray]:
    """A piece's flags of each finished round, in the order of its distinct keys; none where it looked nothing up."""
    rows = rows[rows.piece == piece].sort_values("shard")
    result = []
    for number in range(rounds):
        part = rows[rows["round"] == number]
        flags = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(part.bits, part["size"])]
        result.append(np.concatenate([np.zeros(0, np.uint8), *flags]).astype(bool))
    return result


def remove_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed``.

    Every byte covered by a string of ``WIDTH`` bytes that also starts in a document with a smaller id
    is removed; ``removed`` lists the removed runs as (start, end) bytes. A null text counts as
    empty. Documents without an id are left whole and are no source of repeats. Rows that share an id
    count as one document.
    """
    spark = docs.sparkSession
    slim = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    shards = 1 << max(2, math.ceil(math.log2(SHARDS_PER_GB * size / 1e9 + 1)))
    shard_bits = int(math.log2(shards))
    # The first round only narrows down, so there 32 bits tell the entries of a shard apart.
    part_bits = min(64, 32 + shard_bits)
    # Bucketed by block, so the rounds read the text where it lies and only answers are shuffled.
    table = f"passage_blocks_{uuid.uuid4().hex}"
    (
        slim.where("doc_id is not null")
        .repartitionByRange(blocks, "doc_id")
        .withColumn("block", F.spark_partition_id())
        .write.bucketBy(min(blocks, 4096), "block")
        .option("path", scratch_path(spark, "passage-blocks"))
        .saveAsTable(table)
    )
    stored = spark.table(table).groupBy("block")
    schema = "block int, piece int, round int, shard int, size long, bits binary"
    answers = spark.createDataFrame([], schema)

    def look_up(number: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        def entries(rows: pd.DataFrame, known_so_far: pd.DataFrame) -> pd.DataFrame:
            sent = []
            for n, piece in enumerate(cut_block(rows)):
                found = distinct(Piece(piece, part_bits).keys(_answers(known_so_far, n, number))[0])
                shard = (found >> np.uint64((64 if number else part_bits) - shard_bits)).astype(np.int64)
                found = found if number else found.astype(np.uint32)
                first = np.flatnonzero(np.diff(shard, prepend=-1))
                for at, keys in zip(first, np.split(found, first[1:])):
                    sent.append((rows.block.iloc[0], n, number, shard[at], keys.tobytes()))
            return pd.DataFrame(sent, columns=["block", "piece", "round", "shard", "keys"])

        return entries

    for number in range(3):
        entries = stored.cogroup(answers.groupBy("block")).applyInPandas(
            look_up(number), "block int, piece int, round int, shard int, keys binary"
        )
        scanned = entries.groupBy("shard").applyInPandas(_scan_shard(anywhere=number == 0), schema)
        answers = answers.unionByName(saved(scanned, "passage-answers"))

    def finish(rows: pd.DataFrame, known_so_far: pd.DataFrame) -> pd.DataFrame:
        result = []
        for n, part in enumerate(cut_block(rows)):
            piece = Piece(part, part_bits)
            gone = piece.repeats(_answers(known_so_far, n, 3))
            for name, begin, end in zip(piece.rows.doc_id, np.append(0, piece.ends), piece.ends):
                mask = gone[begin:end]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))).reshape(-1, 2)
                kept = hashlib.sha256(piece.data[begin:end][~mask].tobytes()).hexdigest()
                result.append((name, end - begin, int(mask.sum()), len(edges), kept, edges.tolist()))
        return pd.DataFrame(result, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    kind = dict(slim.dtypes)["doc_id"]
    result = stored.cogroup(answers.groupBy("block")).applyInPandas(
        finish,
        f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>",
    )
    whole = F.coalesce("text", F.lit(""))
    nameless = slim.where("doc_id is null").select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(whole.cast("binary"), 256).alias("kept_sha256"),
        F.array().cast("array<array<long>>").alias("removed"))
    result = saved(result.unionByName(nameless), "passage-result")
    spark.sql(f"DROP TABLE {table}")
    return result
