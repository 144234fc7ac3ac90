"""Near-duplicate texts by a chosen-path similarity join over word shingles.

Texts are sets of five-word shingles; two are linked if their Jaccard similarity
is 0.8 or more. To find candidates, sets are split recursively on sampled shared
tokens: the least shingles under independent hash functions, which two sets share
as often as they are similar. Small buckets are compared by brute force, and
independent runs repeat the splitting until the target recall is reached. Links
are then counted on the whole shingle sets, candidate group by candidate group.

Texts with equal sets are one node from the start, and in a bucket a set stands for
those nearly equal to it. What is linked to a bucket's first set is connected already,
so of a crowded bucket only the other sets are compared, in groups of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from sessionlens.llm.components import connected_components
from sessionlens.llm.hashing import SliceHashes, distinct, mix
from sessionlens.llm.tables import column, saved
from sessionlens.llm.texts import plain_codes, text_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 64  # sampled per set
FIRST_SPLITS = 2  # tokens that two sets must share to meet in a bucket
RECALL = 0.998
BRUTE_FORCE = 500
BLOCK = 1500
BLOCK_BYTES = 32_000_000  # of text
LEVELS = 6  # of further splits of a crowded bucket
MAX_BROADCAST_NODES = 300_000
CANDIDATE, NEARLY_EQUAL = 0.6, 0.95  # shares of equal sampled tokens

_RANDOM = np.random.default_rng(20_240_607)
_FACTORS = _RANDOM.integers(1 << 31, size=TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(1 << 32, size=TOKENS, dtype=np.uint32)
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**FIRST_SPLITS))
_PATHS = np.array([_RANDOM.choice(TOKENS, FIRST_SPLITS, replace=False) for _ in range(RUNS)])


def text_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 32-bit hashes, and the text that each belongs to.

    Words are runs of letters and digits, in lower case. A text of one to four words has one
    shingle, all of it; one without words has none.
    """
    lower = [(t or "").lower() for t in texts]
    codes = plain_codes()[np.frombuffer(("\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)]
    edges = np.diff((codes != 32).view(np.int8), prepend=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in lower]), start, side="right")
    words = SliceHashes(codes).of(start, end - start)
    runs = SliceHashes(words)
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    at = np.arange(len(words))
    long = at + SHINGLE_WORDS <= (first + count)[text]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    hashes = np.concatenate([runs.of(at[long], SHINGLE_WORDS), runs.of(first[short], count[short])]) >> np.uint64(32)
    owner = np.concatenate([text[long], short]).astype(np.uint64)
    both = distinct(owner << np.uint64(32) | hashes)
    return both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


def set_hashes(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set of distinct hashes; the sets start at ``begin``."""
    return mix(np.add.reduceat(mix(hashes.astype(np.uint64) + np.uint64(1)), begin)).view(np.int64)


def signatures(texts: list[str | None]) -> pd.DataFrame:
    """Per text its ``node``, the hash of its whole shingle set, its sampled ``tokens`` and its ``paths``, one per run.

    A sampled token is the low half of the least shingle under one hash function. Texts
    without words have nulls.
    """
    hashes, owner = text_shingles(texts)
    found, begin = np.unique(owner, return_index=True)
    tokens = np.zeros((len(found), TOKENS), np.uint16)
    result = pd.DataFrame({"node": None, "tokens": None, "paths": None}, index=range(len(texts)), dtype=object)
    if not len(found):
        return result
    for k in range(TOKENS):
        least = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], begin)
        tokens[:, k] = (least ^ (least >> np.uint32(16))).astype(np.uint16)
    nodes = set_hashes(hashes, begin)
    paths = (tokens[:, _PATHS].astype(np.int64) * 65_536 ** np.arange(FIRST_SPLITS)).sum(2) * 64 + np.arange(RUNS)
    result.loc[found, "node"] = nodes
    result.loc[found, "tokens"] = pd.Series([t.tobytes() for t in tokens], index=found)
    result.loc[found, "paths"] = pd.Series(list(paths), index=found)
    return result


@F.pandas_udf(
    StructType([StructField("node", LongType()), StructField("tokens", BinaryType()), StructField("paths", ArrayType(LongType()))])
)
def _signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.concat([signatures(g) for g in text_groups(texts)], ignore_index=True)


@F.pandas_udf(StructType([StructField("node", LongType()), StructField("shingles", BinaryType())]))
def _shingles(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for group in text_groups(texts):
            hashes, owner = text_shingles(group)
            for one in np.split(hashes, np.searchsorted(owner, np.arange(1, len(group)))):
                rows.append((int(set_hashes(one, np.array([0]))[0]) if len(one) else None, one.tobytes()))
        yield pd.DataFrame(rows, columns=["node", "shingles"], dtype=object)


# Otherwise a filter on its result would compute every text's shingles a second time.
_shingles = _shingles.asNondeterministic()


def _matrix(tokens: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(tokens), np.uint16).reshape(-1, TOKENS)


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series((_matrix(a) == _matrix(b)).mean(1))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups of every pair ``a[i], b[i]``; a label is its group's least row."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def bucket_groups(tokens: np.ndarray, seed: int = 0, depth: int = 0) -> np.ndarray:
    """For each row the least row of its group, where groups connect all candidates in a bucket.

    A bucket above ``BRUTE_FORCE`` sets is split again on two sampled tokens, each set going
    down one path per token. A part that keeps half of the bucket is compared as it is.
    """
    n = len(tokens)
    labels = np.arange(n)
    if n > BRUTE_FORCE and depth < 8:
        for token in np.random.default_rng([seed, depth, n]).choice(TOKENS, 2, replace=False):
            order = np.argsort(tokens[:, token], kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(tokens[order, token])) + 1):
                if len(part) > 1:
                    part = np.sort(part)
                    deeper = depth + 1 if len(part) < 0.5 * n else 8
                    labels = merge_labels(labels, part, part[bucket_groups(tokens[part], seed, deeper)])
        return labels
    left = np.arange(n)
    while len(left) > 1:
        first, left = left[0], left[1:]
        alike = (tokens[left] == tokens[first]).mean(1)
        near = left[alike >= CANDIDATE]
        near = near[labels[near] != labels[first]]
        if len(near):
            labels = merge_labels(labels, np.full(len(near), first), near)
        left = left[alike < NEARLY_EQUAL]  # what is linked to those links to the first as well
    return labels


def bounded_buckets(rows: DataFrame, most: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` to the first set of each bucket, and groups in which all other candidates meet.

    ``rows`` has ``node, tokens, path``. Groups have the key ``path, part, block`` and about twice
    ``most`` sets at the most. Two sets that are both linked to the first one need not meet, so a
    bucket without far ones, which are not linked to it, is settled. In a crowded bucket the far ones
    meet all others block by block; while they are many themselves, it is split again on two sampled tokens.
    """
    links, groups = [], []
    order = np.random.default_rng(TOKENS).permutation(TOKENS)
    for level in range(LEVELS + 1):
        heads = rows.groupBy("path").agg(F.count("*").alias("n"), F.min_by(F.struct("node", "tokens"), "node").alias("head"))
        met = rows.join(heads.where("n > 1"), "path").where(F.col("node") != F.col("head.node"))
        near = saved(met.select("path", "node", "tokens", F.col("head.node").alias("head"),
                                _agreement("tokens", "head.tokens").alias("alike")), "join-buckets")
        links.append(near.where(F.col("alike") >= CANDIDATE).select(F.col("head").alias("a"), F.col("node").alias("b")))
        rest = near.where(F.col("alike") < NEARLY_EQUAL).withColumn("far", F.col("alike") < CANDIDATE)
        sizes = rest.groupBy("path").agg(F.count("*").alias("n"), F.count_if("far").alias("n_far"))
        unsettled = saved(sizes.where("n > 1 and n_far > 0"), "join-unsettled")
        rest = rest.join(unsettled, "path")
        split = (F.col("n_far") > most) & F.lit(level < LEVELS)
        groups.append(_block_pairs(rest.where((F.col("n") > most) & ~split), most))
        groups.append(rest.where(F.col("n") <= most).select("path", F.lit(0).alias("part"), F.lit(0).alias("block"), "node", "tokens"))
        if unsettled.where(split).isEmpty():
            break
        deeper = [F.xxhash64("path", F.lit(int(k)), F.substring("tokens", 2 * int(k) + 1, 2)) for k in order[2 * level : 2 * level + 2]]
        rows = saved(rest.where(split).select("node", "tokens", F.explode(F.array(*deeper)).alias("path")), "join-paths")
    return reduce(DataFrame.unionByName, links), reduce(DataFrame.unionByName, groups)


def _block_pairs(rows: DataFrame, most: int) -> DataFrame:
    """Each part of a bucket's far sets together with each block of all its sets."""
    parts, blocks = (F.ceil(F.col(n) / most).cast("int") for n in ("n_far", "n"))
    part, block = (F.pmod(F.xxhash64("node"), n).cast("int") for n in (parts, blocks))
    every = rows.select("path", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), block.alias("block"), "node", "tokens")
    far = rows.where("far").select(
        "path", part.alias("part"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "node", "tokens"
    )
    return every.unionByName(far)


def candidate_edges(sets: DataFrame, most: int = BLOCK) -> DataFrame:
    """``a, b`` pairs of nodes that connect every two similar sets; ``sets`` has ``node, tokens, paths``."""
    rows = saved(sets.select("node", "tokens", F.explode("paths").alias("path")), "join-paths")
    links, groups = bounded_buckets(rows, most)

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.drop_duplicates("node").sort_values("node", ignore_index=True)
        nodes = bucket.node.to_numpy()
        first = nodes[bucket_groups(_matrix(bucket.tokens))]
        return pd.DataFrame({"a": first, "b": nodes})[first != nodes]

    return links.unionByName(groups.groupBy("path", "part", "block").applyInPandas(compare, "a long, b long"))


def similar_pairs(left: list[bytes], right: list[bytes] | None = None) -> np.ndarray:
    """Boolean matrix of the shingle sets with a Jaccard similarity of ``SIMILARITY`` or more."""
    every = [np.frombuffer(s, np.uint32) for s in (left if right is None else left + right)]
    sizes = np.array([len(s) for s in every])
    owner = np.repeat(np.arange(len(every)), sizes)
    codes, values = pd.factorize(np.concatenate(every))
    shared = np.bincount(codes, minlength=len(values)) > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)[codes]
    n = len(left)
    common = np.zeros((n, len(every) - n if right is not None else n), np.float32)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for begin in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(place, [begin, begin + 2048])
        table = np.zeros((len(every), 2048), np.float32)
        table[owner[a:b], place[a:b] - begin] = 1
        common += table[:n] @ (table[:n] if right is None else table[n:]).T
    other = sizes[:n] if right is None else sizes[n:]
    union = sizes[:n, None] + other[None, :] - common
    return common >= SIMILARITY * union - 1e-6 * union


def group_links(groups: DataFrame) -> DataFrame:
    """Links inside each candidate group: ``node, links, a``, where ``a`` is a linked node that keeps classes connected.

    ``groups`` has ``component, blocks, node, copies, shingles``. A large group is cut into ``blocks``
    blocks, and every two blocks are compared in a task of their own; no pair is ever a row.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = groups.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
        nodes, copies = rows.node.to_numpy(), rows.copies.to_numpy()
        first = (rows.own == rows.low).to_numpy()
        if rows.low.iloc[0] == rows.high.iloc[0]:
            linked = similar_pairs(list(rows.shingles))
            np.fill_diagonal(linked, False)
        else:
            linked = np.zeros((len(rows), len(rows)), bool)
            if first.any() and not first.all():
                part = similar_pairs(list(rows.shingles[first]), list(rows.shingles[~first]))
                linked[np.ix_(first, ~first)], linked[np.ix_(~first, first)] = part, part.T
        root = np.arange(len(rows))
        while True:  # the least row reachable over links
            lower = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(1, initial=len(rows)))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"node": nodes, "links": linked @ copies, "a": nodes[root], "high": rows.high})

    found = dealt.groupBy("component", "low", "high").applyInPandas(link, "node long, links long, a long, high int")
    return saved(found, "group-links")


def near_duplicate_classes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``n_links`` is the number of other documents with a similarity of 0.8 or more, copies
    included. A class is a connected set of links and named by its smallest id. Texts without a word are
    alone in their class, as are documents without an id. Rows that share an id and a text are
    copies of each other.
    """
    named = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    size = F.octet_length("text").cast("long").alias("size")
    signed = named.select("doc_id", size, F.when(F.col("doc_id").isNotNull(), _signature("text")).alias("s"))
    members = saved(signed.select("doc_id", "size", "s.*"), "join-members")
    nodes = saved(
        members.where("node is not null").groupBy("node").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("owner"), F.max("size").alias("size"),
            F.first("tokens").alias("tokens"), F.first("paths").alias("paths")),
        "join-nodes",
    )
    found = connected_components(candidate_edges(nodes))
    found = found.join(nodes.select("node", "copies", "owner", "size"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)).cast("int")
    groups = found.drop("size").join(found.groupBy("component").agg(blocks.alias("blocks")), "component")
    groups = saved(groups, "join-groups")
    # Only candidates' texts are read again: few enough go to every executor, else the texts are shuffled.
    few = groups.count() <= MAX_BROADCAST_NODES
    whole = named.join(F.broadcast(groups) if few else groups, F.col("owner") == F.col("doc_id"))
    whole = whole.select("component", "blocks", "node", "copies", _shingles("text").alias("s")).where("node = s.node")
    links = group_links(whole.select("component", "blocks", "node", "copies", "s.shingles"))
    # A group compared in one task has its classes already; only blocks have to be put together.
    classes = links.select("node", F.col("a").alias("component"))
    if not links.where("high > 0").isEmpty():
        classes = connected_components(links.select("a", F.col("node").alias("b")).where("a <> b"))
    total = links.groupBy("node").agg(F.sum("links").alias("links"))
    every = (
        nodes.select("node", "copies", "owner")
        .join(total, "node", "left")
        .join(classes, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    every = saved(every, "join-classes")
    first = every.groupBy("component").agg(F.min("owner").alias("class_id"))
    result = every.join(first, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return members.select("doc_id", "node").join(result, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each_class(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that are near duplicates of one with a smaller id.

    Rows with the same id stay or go together; rows without an id stay.
    """
    classes = near_duplicate_classes(docs, doc_id=doc_id, text=text)
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(copies, doc_id, "left_anti").select(*(column(c) for c in docs.columns))
