"""Allow and block rules for urls, joined by a sort-merge sweep over reversed host names.

A host with its labels reversed and a dot after each, ``org.example.``, is a
prefix of the keys of all its subdomains, so a rule's host covers one interval
of the sorted keys and nested rules have nested intervals. A sweep in key order
only has to know the rule hosts whose intervals are open. That stack is
stored with each rule host, so the last rule host passed gives it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import column


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels reversed, with a dot after each."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its ``key``, and as ``stack`` the rules of that host and the hosts above it.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule given twice counts once; of two
    verdicts for the same host and path, block wins.
    """
    one = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", host_key(F.col("host")))
    entry = F.struct("key", "host", "path", "verdict").alias("rule")
    labels = F.split(F.col("key"), r"\.")
    above = (
        one.select("key").distinct()
        .withColumn("above", F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels) - 1),
            lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))))
    )
    held = one.select(F.col("key").alias("above"), entry)
    return above.join(held, "above").groupBy("key").agg(F.collect_list("rule").alias("stack"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow", slices: int | None = None
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each url; no row is lost or repeated.

    A rule fits its host and all subdomains where the url's path starts with the
    rule's path. The longest fitting rule decides; of equally long ones, the last in
    text order. Without one, ``rule`` is null and ``verdict`` is ``default``. Columns of
    ``pages`` with these four names are replaced.

    The sweep runs per top-level label and slice of the pages, so a host with any
    share of the pages is spread over all tasks. Rules are repeated once per slice.
    """
    spark = pages.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    where = column(url)
    packed = pages.select(
        F.struct(*(column(c) for c in kept)).alias("row") if kept else F.lit(None).alias("row"),
        url_host(where).alias("host"),
        url_path(where).alias("path"),
    ).withColumn("key", host_key(F.col("host")))
    top = F.substring_index("key", ".", 1).alias("top")
    spread = F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice")
    swept = packed.select("key", top, spread, F.lit(1).alias("page"), F.lit(None).alias("stack"), "row", "host", "path")
    opens = rule_stacks(rules).select(
        "key", top, F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(0).alias("page"), "stack"
    )
    order = Window.partitionBy("top", "slice").orderBy("key", "page").rowsBetween(Window.unboundedPreceding, 0)
    both = opens.unionByName(swept, allowMissingColumns=True)
    fits = F.filter(
        F.col("open"), lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"])
    )
    named = F.transform(fits, lambda r: F.struct(
        F.char_length(F.concat(r["host"], r["path"])).alias("n"), F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict")))
    best = (
        both.withColumn("open", F.last("stack", ignorenulls=True).over(order))
        .where("page = 1")
        .withColumn("best", F.array_max(named))
    )
    return best.select(
        *(F.col("row").getField(c).alias(c) for c in kept),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def rules_table(like: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a DataFrame in the session of ``like``."""
    return like.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
