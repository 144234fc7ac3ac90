"""Removal of boilerplate lines by their frequency within a site.

A line that stands on many different pages of one site is navigation, a licence
or a banner there, however rare it is elsewhere. Lines are counted by hash, and
near copies of a page count once, both for a line and for its site. So a page that
was copied many times neither turns its own content into boilerplate nor hides the menu.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.jaccard_join import near_duplicate_classes
from sessionlens.llm.tables import column, free_name, saved

MAX_BROADCAST_LINES = 2_000_000
RATIO = 0.02  # one-word lines that repeat by chance stay below it
MIN_PAGES = 3  # two pages may share a line by chance at any size of a site


def _line_key(line: Column) -> Column:
    """The hash of a line without the white space around it; null for a blank line."""
    bare = F.trim(F.translate(line, "\t\r", "  "))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(
    pages: DataFrame, *, host: str, text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per host, the hashes ``lines`` of those on over ``ratio`` of its pages and on ``min_pages`` at least.

    A host has at most (mean lines per page) / ratio of them. Null hosts form one site. Only
    pages with a line that is frequent among all texts are searched for near copies.
    """
    lines = F.array_compact(F.array_distinct(F.transform(F.split(column(text), "\n"), _line_key)))
    page = F.xxhash64(column(text)).alias("page")
    each = saved(pages.select(column(host).alias("host"), page, lines.alias("lines")), "site-lines")
    totals = each.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    stands = each.select("host", "page", F.explode("lines").alias("line"))
    enough = (F.col("n") >= min_pages) & (F.col("n") > ratio * F.col("pages"))
    counts = stands.groupBy("host", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages)
    frequent = counts.alias("c").join(totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host"))).where(enough)
    frequent = saved(frequent.select("c.host", "line", "pages"), "site-frequent-lines")
    same = F.col("s.host").eqNullSafe(F.col("f.host")) & (F.col("s.line") == F.col("f.line"))
    found = stands.alias("s").join(frequent.alias("f"), same).select("s.host", "s.line", "page", "pages").distinct()
    found = saved(found, "site-frequent-pages")
    held = found.select("page").distinct()
    held = F.broadcast(held) if held.count() <= MAX_BROADCAST_LINES else held
    texts = pages.select(page, column(text).alias("text")).join(held, "page", "left_semi")
    texts = saved(texts.withColumn("row", F.monotonically_increasing_id()), "site-frequent-texts")
    classes = near_duplicate_classes(texts, doc_id="row").withColumnRenamed("doc_id", "row")
    classes = texts.select("row", "page").join(classes, "row").groupBy("page").agg(F.min("class_id").alias("class_id"))
    found = saved(found.join(classes, "page"), "site-frequent-classes")
    sites = found.select("host", "page", "class_id").distinct().groupBy("host")
    copies = sites.agg((F.count("*") - F.count_distinct("class_id")).alias("copies")).where("copies > 0")
    counts = found.groupBy("host", "line", "pages").agg(F.count_distinct("class_id").alias("n"))
    counts = counts.alias("c").join(copies.alias("k"), F.col("c.host").eqNullSafe(F.col("k.host")), "left")
    return (
        counts.select("c.host", "line", "n", (F.col("pages") - F.coalesce("copies", F.lit(0))).alias("pages"))
        .where(enough)
        .groupBy("host")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    *,
    host: str,
    text: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
    dropped: str | None = None,
) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text``; every row and column stays.

    A text of nothing but boilerplate becomes empty; a null text stays null. ``dropped``
    names an optional new column with the number of lines taken out. The lines found go to
    every executor while there are few of them, else both sides are joined by host.
    """
    found = saved(
        boilerplate_lines(pages, host=host, text=text, ratio=ratio, min_pages=min_pages), "boilerplate-lines"
    )
    site, lines, kept = (free_name(pages, n) for n in ("site__", "lines__", "kept__"))
    found = found.select(F.col("host").alias(site), F.col("lines").alias(lines))
    if (found.agg(F.sum(F.size(lines))).first()[0] or 0) <= MAX_BROADCAST_LINES:
        found = F.broadcast(found)
    joined = pages.join(found, column(host).eqNullSafe(F.col(site)), "left")
    split = F.split(column(text), "\n")
    clean = F.filter(split, lambda x: ~F.coalesce(F.array_contains(F.col(lines), _line_key(x)), F.lit(False)))
    joined = joined.withColumn(kept, F.when(F.col(lines).isNull(), split).otherwise(clean))
    columns = [F.array_join(kept, "\n").alias(c) if c == text else column(c) for c in pages.columns]
    if dropped:
        columns.append(F.coalesce(F.size(split) - F.size(kept), F.lit(0)).alias(dropped))
    return joined.select(*columns)
