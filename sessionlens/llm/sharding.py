"""Shards of bounded or near equal size, from groups that must stay together.

Best-fit decreasing: the groups, largest first, each enter the shard with the least room
that still holds them. Groups of one size are alike, so whole runs of them are placed at a
time from a table of sizes, whose length does not grow with the documents. Spark counts the
sizes, numbers the groups of each size and looks up their shards.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import column, saved

SIZE_BITS = 12  # sizes are rounded up to so many leading bits: at most 110,000 different ones up to 2 ** 63

Run = tuple[int, int, int, int]  # size, first and last-plus-one group of that size, shard


def best_fit_decreasing(counts: dict[int, int], capacity: int, most: int | None = None) -> list[Run] | None:
    """Shards for ``counts[size]`` groups of each size, or None if over ``most`` shards are needed.

    The open shards are kept in order of the room they have left and searched by halving.
    A group beyond ``capacity`` gets a shard of its own.
    """
    room: list[tuple[int, int]] = []
    runs: list[Run] = []
    opened = 0
    for size in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[size]:
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, shard = room.pop(at)
            else:
                left, shard = max(capacity, size), opened
                opened += 1
                if most is not None and opened > most:
                    return None
            # The tightest shard stays the tightest until it holds no further group of this size.
            take = min(counts[size] - placed, left // size)
            runs.append((size, placed, placed + take, shard))
            placed += take
            insort(room, (left - take * size, shard))
    return runs


def level_shards(counts: dict[int, int], shards: int) -> list[Run]:
    """The groups in ``shards`` shards, by the least capacity for which best-fit decreasing needs no more.

    A group of at least the fair share of what is left gets a shard of its own first.
    """
    rest, total = dict(counts), sum(size * n for size, n in counts.items())
    alone: list[Run] = []
    while rest and max(rest) * (shards - len(alone)) >= total and len(alone) < shards - 1:
        size = max(rest)
        alone.append((size, counts[size] - rest[size], counts[size] - rest[size] + 1, len(alone)))
        total -= size
        rest[size] -= 1
        if not rest[size]:
            del rest[size]
    left = shards - len(alone)
    low = -(-total // left)
    high = low + max(rest, default=0)  # always enough
    best = best_fit_decreasing(rest, high, left)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        runs = best_fit_decreasing(rest, middle, left)
        if runs is None:
            low = middle + 1
        else:
            best, high = runs, middle
    shift = {size: counts[size] - n for size, n in rest.items()}
    return alone + [(size, a + shift[size], b + shift[size], shard + len(alone)) for size, a, b, shard in best]


def _size_class(size: Column) -> Column:
    """``size`` rounded up to ``SIZE_BITS`` leading bits."""
    step = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0)))
    return F.call_function("div", size + step - 1, step) * step


def number_rows(table: DataFrame, by: str, name: str) -> DataFrame:
    """``table`` with each row's place, from 0 and without gaps, among the rows of equal ``by``.

    ``table`` must be a saved table: rows are numbered inside each of its files, then moved up
    by what earlier files hold, so no task sorts all rows of a value.
    """
    meta = table.metadataColumn("_metadata")
    placed = table.select("*", meta["file_path"].alias("file__"), meta["row_index"].alias("row__"))
    counts = placed.groupBy(by, "file__").agg(F.count(F.lit(1)).alias("n__"))
    earlier = Window.partitionBy(by).orderBy("file__").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(by, "file__", F.coalesce(F.sum("n__").over(earlier), F.lit(0)).alias("before__"))
    inside = F.row_number().over(Window.partitionBy(by, "file__").orderBy("row__")) - 1
    numbered = placed.select(*table.columns, "file__", inside.alias("inside__")).join(before, [by, "file__"])
    return numbered.select(*table.columns, (F.col("inside__") + F.col("before__")).alias(name))


def shard_documents(
    docs: DataFrame, *, shards: int | None = None, capacity: int | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's place: ``doc_id, size, text_crc32, shard, slot``; equal texts share a shard.

    Give either ``shards``, for that many shards as equal as the groups allow, or ``capacity``, for
    as few shards of so many bytes as best-fit decreasing finds. A row's size is the bytes of its
    text plus 1. Slots number a shard's rows from 0. Null and empty texts are one group, ids are
    only passed on, so they may be null or repeated. Of no documents nothing is returned.
    """
    if (shards is None) == (capacity is None) or (capacity if shards is None else shards) < 1:
        raise ValueError("give one of shards and capacity, at least 1")
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = saved(
        docs.select(
            column(doc_id).alias("doc_id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body).alias("group"),
        ),
        "shard-rows",
    )
    groups = saved(rows.groupBy("group").agg(_size_class(F.sum("size")).alias("class")), "shard-groups")
    counts = {r["class"]: r["count"] for r in groups.groupBy("class").count().collect()}
    runs = best_fit_decreasing(counts, capacity) if shards is None else level_shards(counts, shards)
    table = docs.sparkSession.createDataFrame(runs, "class long, first long, end long, shard int")
    at = F.col("place")
    placed = number_rows(groups, "class", "place").join(F.broadcast(table), "class").where((at >= F.col("first")) & (at < F.col("end")))
    sharded = saved(rows.join(placed.select("group", "shard"), "group").drop("group"), "shard-places")
    return number_rows(sharded, "shard", "slot")
