"""Reports on what users search for: popular and next queries, corrections, and rows that lost a value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.texts import folded_text, one_typing_error, typing_error_keys
from sessionlens.functions.times import MS_PER_DAY, MS_PER_HOUR, bucket_floor, floor_div
from sessionlens.operators.ordering import previous_in_group
from sessionlens.operators.sessions import DEFAULT_GAP_MS
from sessionlens.operators.skew import DEFAULT_MIN_ROWS, hot_keys
from sessionlens.sources.tables import checkpoint_root, read_table

POPULAR = 100
SUGGESTIONS = 5
MIN_CORRECTED = 5  # characters; in shorter texts one error makes too many other words
CORRECTION_RATIO = 5


def _query_texts(log: DataFrame) -> DataFrame:
    """``sid, time, query`` of the rows with a time and a query text that is not blank."""
    known = log.where(F.col("time").isNotNull() & F.col("words").isNotNull())
    return known.select("sid", "time", folded_text(F.col("words")).alias("query")).where(F.col("query") != "")


def popular_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's 100 query texts that most users searched for: ``day_ms, rank, query, searches, sids``.

    Texts that differ only in case, spacing or the encoding of accents are one. Equal numbers of
    users are ranked by searches, then by text. Searches are combined per user before users are
    counted, and only each task's best texts of a day are brought together to be ranked.
    """
    texts = _query_texts(read_table(spark, base_dir, "query_log"))
    by_user = texts.groupBy(bucket_floor("time", MS_PER_DAY).alias("day_ms"), "query", "sid").agg(F.count(F.lit(1)).alias("n"))
    counted = by_user.groupBy("day_ms", "query").agg(F.sum("n").alias("searches"), F.count("sid").alias("sids"))
    best = Window.partitionBy("day_ms").orderBy(F.desc("sids"), F.desc("searches"), "query")
    ranked = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= POPULAR)
    return ranked.select("day_ms", "rank", "query", "searches", "sids")


def next_queries(spark: SparkSession, base_dir: str, hot_min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Suggestions: for each query text, the five that most users search next in the same session.

    ``query, rank, next_query, sids, times``: the users with that pair and how often it occurs.
    A pair is two different texts in a row, at most 60 seconds apart. Texts are compared as in
    ``popular_queries``. Users with very many rows are split by the hour.
    """
    log = read_table(spark, base_dir, "query_log")
    texts = _query_texts(log.where(F.col("sid").isNotNull())).withColumn("search", F.struct("time", "query"))
    followed = previous_in_group(
        texts,
        key="sid",
        order=["time", "query"],
        value="search",
        slice_by=floor_div("time", MS_PER_HOUR),
        out="before",
        hot=hot_keys(log.where(F.col("sid").isNotNull()), "sid", min_rows=hot_min_rows),
    )
    near = F.try_subtract("time", "before.time") <= DEFAULT_GAP_MS
    pairs = followed.where(near & (F.col("query") != F.col("before.query"))).select(
        "sid", F.col("before.query").alias("query"), F.col("query").alias("next_query")
    )
    by_user = pairs.groupBy("query", "next_query", "sid").agg(F.count(F.lit(1)).alias("n"))
    counted = by_user.groupBy("query", "next_query").agg(F.count("sid").alias("sids"), F.sum("n").alias("times"))
    best = Window.partitionBy("query").orderBy(F.desc("sids"), F.desc("times"), "next_query")
    ranked = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTIONS)
    return ranked.select("query", "rank", "next_query", "sids", "times")


def corrected_texts(texts: DataFrame, *, min_length: int = MIN_CORRECTED, ratio: int = CORRECTION_RATIO) -> DataFrame:
    """The distinct ``texts`` (``query, sids``) that are a typing error away from a far more popular one.

    ``query, sids, correction, correction_sids``: of all texts one error away that at least ``ratio`` times
    as many users searched for, the one with the most, of equals the first by code point. Texts meet
    by the hashes of what is left without one character, which only few texts share, and travel as
    ids until then. Only texts with ``ratio`` users or more can correct any.
    """
    checkpoint_root(texts.sparkSession)
    known = texts.select("query", "sids", F.xxhash64("query").alias("id")).checkpoint()
    keyed = known.select("id", "sids", F.length("query").alias("length"), "query")
    wrong = keyed.where(F.col("length") >= min_length)
    right = keyed.where((F.col("sids") >= ratio) & (F.col("length") >= min_length - 1))
    wrong, right = (
        side.select(F.explode(typing_error_keys("query")).alias("key"), *(F.col(c).alias(f"{c}_{n}") for c in ("id", "sids")))
        for side, n in ((wrong, "a"), (right, "b"))
    )
    met = wrong.join(right, "key").where(F.col("sids_b") >= ratio * F.col("sids_a")).select("id_a", "id_b").distinct()
    a = known.select(F.col("id").alias("id_a"), "query", "sids")
    b = known.select(F.col("id").alias("id_b"), F.col("query").alias("near"), F.col("sids").alias("near_sids"))
    pairs = met.join(a, "id_a").join(b, "id_b").where(F.col("near_sids") >= ratio * F.col("sids"))
    best = F.min(F.struct((-F.col("near_sids")).alias("less"), "near")).alias("best")
    found = pairs.where(one_typing_error(F.col("query"), F.col("near"))).groupBy("query", "sids").agg(best)
    return found.select("query", "sids", F.col("best.near").alias("correction"), (-F.col("best.less")).alias("correction_sids"))


def query_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling corrections: for each query text, the far more popular text that is one typing error away.

    Texts are compared as in ``popular_queries``, and each user counts once per text.
    """
    log = read_table(spark, base_dir, "query_log").where("sid is not null and words is not null")
    texts = log.select("sid", folded_text(F.col("words")).alias("query")).where(F.col("query") != "").distinct()
    return corrected_texts(texts.groupBy("query").agg(F.count("sid").alias("sids")))


NEAR_DUPLICATE_ROWS_SQL = """WITH rows AS (SELECT sid, time, words, count(*) AS copies FROM query_log GROUP BY ALL),
full_rows AS (SELECT * FROM rows WHERE sid IS NOT NULL AND time IS NOT NULL AND words IS NOT NULL),
fits AS (
  SELECT r.sid, r.time, r.words, 'sid' AS missing, r.copies, f.sid AS lost
  FROM rows r JOIN full_rows f ON r.sid IS NULL AND r.time = f.time AND r.words = f.words
  UNION ALL
  SELECT r.sid, r.time, r.words, 'time', r.copies, f.time::VARCHAR
  FROM rows r JOIN full_rows f ON r.time IS NULL AND r.sid = f.sid AND r.words = f.words
  UNION ALL
  SELECT r.sid, r.time, r.words, 'words', r.copies, f.words
  FROM rows r JOIN full_rows f ON r.words IS NULL AND r.sid = f.sid AND r.time = f.time)
SELECT sid, time, words, missing, any_value(copies) AS copies, count(*) AS originals,
       CASE WHEN count(*) = 1 THEN min(lost) END AS restored
FROM fits GROUP BY sid, time, words, missing"""


def rows_missing_one_value(rows: DataFrame) -> DataFrame:
    """The distinct rows with one null whose other values equal those of a complete row.

    The columns of ``rows``, then ``missing`` (the name of the null column), ``copies`` (equal
    rows), ``originals`` (distinct complete rows that fit) and ``restored``, the lost value as text
    if exactly one fits. A null matches anything, which no equality join can say, so each column
    gets its own join on all the others. Complete rows are most of the input: they are shuffled for
    the joins only, and equal ones count once where they meet a damaged row.
    """
    columns = rows.columns
    nulls = reduce(lambda a, b: a + b, (F.col(c).isNull().cast("int") for c in columns))
    complete = rows.where(nulls == 0)
    found = []
    for lost in columns:
        rest = [c for c in columns if c != lost]
        damaged = rows.where((nulls == 1) & F.col(lost).isNull()).groupBy(*rest).agg(F.count(F.lit(1)).alias("copies"))
        fits = damaged.join(complete, rest).groupBy(*rest, "copies")
        counted = fits.agg(F.count_distinct(lost).alias("originals"), F.min(lost).cast("string").alias("only"))
        found.append(
            counted.select(
                *(F.lit(None).cast(rows.schema[c].dataType).alias(c) if c == lost else F.col(c) for c in columns),
                F.lit(lost).alias("missing"),
                "copies",
                "originals",
                F.when(F.col("originals") == 1, F.col("only")).alias("restored"),
            )
        )
    return reduce(DataFrame.unionByName, found)


def near_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated log rows that differ from their original only where a value went missing."""
    return rows_missing_one_value(read_table(spark, base_dir, "query_log").select("sid", "time", "words"))
