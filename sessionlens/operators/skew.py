"""Hot-key detection for per-key ordered operators.

Sessionization, gaps between events, in-group numbering and order checks all
need each key's rows in order. Partitioning by the key alone puts every row
of a key on one task, and one key (a broken client, the null key) may hold a
large share of all rows. These operators therefore treat *hot* keys
differently: their rows are cut into contiguous slices of the ordering, the
slices are processed in parallel, and only a few boundary rows per slice take
a second, small step that stitches the slices together.

A key is hot when a Bernoulli sample estimates it at half of ``min_rows``
rows or more; the margin keeps keys right at the threshold from slipping
through on sampling noise. Sampling only steers the plan; results never
depend on it, because the sliced path and the plain path compute the same
thing. The hot-key list is
capped at ``max_keys`` by a top-k, so it has a proven size bound; keys beyond
the cap take the plain, exact path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected sample hits for a key holding exactly ``min_rows`` rows.
SAMPLE_HITS = 256
DEFAULT_MIN_ROWS = 1_000_000
DEFAULT_MAX_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """The keys to slice: at most ``max_keys`` values, plus whether the null key is hot."""

    values: tuple
    null_is_hot: bool = False

    def condition(self, key: str) -> Column:
        """True on rows of a hot key (never null)."""
        hit = F.col(key).isin(list(self.values)) if self.values else F.lit(False)
        if self.null_is_hot:
            hit = hit | F.col(key).isNull()
        return F.coalesce(hit, F.lit(False))


def hot_keys(
    df: DataFrame,
    key: str,
    *,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_keys: int = DEFAULT_MAX_KEYS,
    seed: int = 7,
    key_expr: Column | None = None,
) -> HotKeys:
    """Keys estimated from a sample to hold about ``min_rows`` rows or more.

    Runs one small job: a Bernoulli sample of the rows, counted per key, of
    which the top ``max_keys`` are brought to the driver. That bound makes
    the list safe to hold and to ship inside the plan as a literal set.

    ``key_expr`` computes the key from the sampled rows of ``df`` (for
    example the first field of a raw log line), so only the sample pays for
    it, not every row.
    """
    if min_rows < 1 or max_keys < 1:
        raise ValueError("min_rows and max_keys must be at least 1")
    fraction = min(1.0, SAMPLE_HITS / min_rows)
    needed = max(1, int(fraction * min_rows) // 2)
    rows = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    sample = rows.select((F.col(key) if key_expr is None else key_expr).alias(key))
    top = (
        sample.groupBy(key)
        .count()
        .where(F.col("count") >= needed)
        .orderBy(F.desc("count"))
        .limit(max_keys)
        .collect()
    )
    values = tuple(r[0] for r in top if r[0] is not None)
    return HotKeys(values, any(r[0] is None for r in top))


def split_hot(
    df: DataFrame,
    key: str,
    *,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_keys: int = DEFAULT_MAX_KEYS,
    hot: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of ordinary keys and those of hot keys.

    The split is a filter on a literal set of at most ``max_keys`` keys (a
    hash lookup in generated code), so neither half is shuffled by it. When
    no key is hot the optimizer removes the hot half from the plan. ``hot``
    passes keys estimated elsewhere, for example from the raw input.
    """
    if hot is None:
        hot = hot_keys(df, key, min_rows=min_rows, max_keys=max_keys)
    is_hot = hot.condition(key)
    return df.where(~is_hot), df.where(is_hot)
