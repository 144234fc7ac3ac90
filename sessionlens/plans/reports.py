"""Reports over the typed search log ``query_log (sid, time, words)``.

Every function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. Sessions follow one rule throughout: per sid (all
null sids are one group), ordered by time, a new session starts where an
event comes more than the gap after the previous one; rows with a null time
are skipped and repeated rows each count. Next to each query is the reference
SQL that states its result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.stats import STATS
from sessionlens.functions.times import MS_PER_DAY, MS_PER_HOUR, bucket_floor, require_positive
from sessionlens.operators.groups import attach_group_stats as attach_stats
from sessionlens.operators.groups import group_rows, project_bag
from sessionlens.operators.groups import tagged_union as tagged_union_op
from sessionlens.operators.ordering import number_within_group, slices_with_undated
from sessionlens.operators.sessions import DEFAULT_GAP_MS, event_gaps
from sessionlens.operators.sessions import sessionize as sessionize_op
from sessionlens.operators.skew import DEFAULT_MIN_ROWS
from sessionlens.operators.stats import (
    DEFAULT_WIDTH_MS,
    approx_median_stats,
    bucketed_stats as bucketed_stats_op,
    group_stats,
    int_median_report,
    positional_median,
    session_report,
    time_bucket as time_bucket_op,
)
from sessionlens.plans.sessions_sql import report_sql, sessions_cte, stat_sql
from sessionlens.sources.logs import read_tsv_lines, write_tsv
from sessionlens.sources.tables import checkpoint_root, read_table, scratch_path

WIDE_GAP_MS = 6 * MS_PER_HOUR
WIDE_WIDTH_MS = MS_PER_HOUR


def query_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_log")


def query_sessions(
    spark: SparkSession,
    base_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Sessions of the search log: ``sid, start_ms, end_ms, event_count, duration_ms``.

    Sids estimated to hold ``hot_min_rows`` rows or more are sessionized in
    time slices (see ``operators.sessions``); the result is the same.
    """
    return sessionize_op(
        query_log(spark, base_dir), key="sid", time="time", gap_ms=gap_ms, hot_min_rows=hot_min_rows
    )


# --- sessions ---------------------------------------------------------------

SESSIONIZE_SQL = f"WITH {sessions_cte('SELECT sid, time FROM query_log', 'sid', 'time', DEFAULT_GAP_MS)}\nSELECT * FROM sessions"


def sessionize(
    spark: SparkSession,
    base_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """One row per search session, with its first and last time, size and length."""
    require_positive("gap_ms", gap_ms)
    return query_sessions(spark, base_dir, gap_ms, hot_min_rows)


FLATTEN_BAG_SQL = f"""WITH {sessions_cte('SELECT sid, time FROM query_log', 'sid', 'time', DEFAULT_GAP_MS)}
SELECT event_count AS record_count, duration_ms AS session_time FROM sessions"""


def flatten_bag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions as bare ``(record_count, session_time)`` pairs, keys dropped; a multiset."""
    s = query_sessions(spark, base_dir)
    return s.select(
        F.col("event_count").alias("record_count"), F.col("duration_ms").alias("session_time")
    )


# --- the session report and its single-statistic parts -------------------------

_QL = "SELECT sid, time FROM query_log"
SESSION_STATS_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS)
SESSION_STATS_WIDE_SQL = report_sql(_QL, "sid", "time", WIDE_GAP_MS, WIDE_WIDTH_MS)
SESSION_STATS_INT_MEDIAN_SQL = f"""SELECT bucket_ms, count, average, median, variance,
       min::DOUBLE AS min, max::DOUBLE AS max
FROM ({report_sql(_QL, 'sid', 'time', DEFAULT_GAP_MS, DEFAULT_WIDTH_MS,
                  ('count', 'average', 'median_int', 'variance', 'min', 'max'), {'median_int': 'median'})})"""
GROUP_COUNT_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("count",))
GROUP_AVERAGE_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("average",))
GROUP_MIN_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("min",))
GROUP_MAX_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("max",))
GROUP_VARIANCE_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("variance",))
GROUP_MEDIAN_SQL = report_sql(_QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("median",))
GROUP_MEDIAN_INT_SQL = report_sql(
    _QL, "sid", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS, ("median_int",), {"median_int": "median"}
)


def session_stats(
    spark: SparkSession,
    base_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    width_ms: int = DEFAULT_WIDTH_MS,
) -> DataFrame:
    """Per 10 s bucket of session duration: count of sessions and the mean,
    population variance, median, min and max of queries per session."""
    require_positive("gap_ms", gap_ms)
    require_positive("width_ms", width_ms)
    return session_report(query_sessions(spark, base_dir, gap_ms), width_ms=width_ms)


def session_stats_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session report with a 6-hour gap and 1-hour buckets: long, many-query sessions."""
    return session_stats(spark, base_dir, gap_ms=WIDE_GAP_MS, width_ms=WIDE_WIDTH_MS)


def session_stats_int_median(
    spark: SparkSession, base_dir: str, width_ms: int = DEFAULT_WIDTH_MS
) -> DataFrame:
    """The report in the scripted shape: integer median before the variance, min and max as doubles."""
    return int_median_report(query_sessions(spark, base_dir), width_ms=width_ms)


def _one_stat(spark: SparkSession, base_dir: str, stat: str, name: str | None = None) -> DataFrame:
    sessions = query_sessions(spark, base_dir)
    return session_report(sessions, stats=(stat,), names={stat: name or stat})


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sessions per 10 s duration bucket."""
    return _one_stat(spark, base_dir, "count")


def group_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean queries per session per 10 s duration bucket."""
    return _one_stat(spark, base_dir, "average")


def group_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest queries in a session per 10 s duration bucket."""
    return _one_stat(spark, base_dir, "min")


def group_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most queries in a session per 10 s duration bucket."""
    return _one_stat(spark, base_dir, "max")


def group_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population variance of queries per session per 10 s duration bucket."""
    return _one_stat(spark, base_dir, "variance")


def group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of queries per session per 10 s duration bucket, interpolated for even counts."""
    return _one_stat(spark, base_dir, "median")


def group_median_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of queries per session per duration bucket, truncated to a whole number."""
    return _one_stat(spark, base_dir, "median_int", "median")


# --- other groupings of sessions -------------------------------------------------

GROUP_SUMMARY_SQL = f"""WITH {sessions_cte(_QL, 'sid', 'time', DEFAULT_GAP_MS)}
SELECT sid, {', '.join(f'{stat_sql(s, "event_count")} AS "{s}"' for s in STATS)}
FROM sessions GROUP BY sid"""


def group_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sid, the six statistics of queries per session: a per-user session profile."""
    return group_stats(query_sessions(spark, base_dir), by=["sid"], measure="event_count")


BUCKETED_STATS_SQL = f"""WITH {sessions_cte(_QL, 'sid', 'time', DEFAULT_GAP_MS)}
SELECT start_ms - start_ms % {MS_PER_HOUR} AS bucket_ms,
       {', '.join(f'{stat_sql(s, "event_count")} AS "{s}"' for s in STATS)}
FROM sessions GROUP BY 1"""


def bucketed_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions bucketed by the clock hour of their start, with the six statistics
    of queries per session: the generic bucketing operator on another time column."""
    return bucketed_stats_op(
        query_sessions(spark, base_dir), time="start_ms", measure="event_count", width_ms=MS_PER_HOUR
    )


def bucketed_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clock hour of session start: sessions, mean duration and an approximate
    median duration (rank within 0.1% of the middle), for measures too varied for
    an exact median."""
    return approx_median_stats(
        query_sessions(spark, base_dir),
        time="start_ms",
        measure="duration_ms",
        width_ms=MS_PER_HOUR,
        relative_error=0.001,
    )


DAILY_SESSION_STATS_SQL = f"""WITH {sessions_cte(_QL, 'sid', 'time', DEFAULT_GAP_MS)}
SELECT start_ms - start_ms % {MS_PER_DAY} AS day_ms,
       duration_ms - duration_ms % {DEFAULT_WIDTH_MS} AS bucket_ms,
       {', '.join(f'{stat_sql(s, "event_count")} AS "{s}"' for s in STATS)}
FROM sessions GROUP BY 1, 2"""


def daily_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session report per UTC day of session start; sessions crossing
    midnight belong to their start day."""
    return bucketed_stats_op(
        query_sessions(spark, base_dir),
        time="duration_ms",
        measure="event_count",
        width_ms=DEFAULT_WIDTH_MS,
        by=[bucket_floor("start_ms", MS_PER_DAY).alias("day_ms")],
    )


ATTACH_GROUP_STATS_SQL = f"""WITH {sessions_cte(_QL, 'sid', 'time', DEFAULT_GAP_MS)},
b AS (SELECT *, duration_ms - duration_ms % {DEFAULT_WIDTH_MS} AS bucket_ms FROM sessions)
SELECT sid, start_ms, event_count, duration_ms, bucket_ms,
       count(*) OVER w AS bucket_count,
       sum(event_count) OVER w::DOUBLE / count(*) OVER w AS bucket_average,
       min(event_count) OVER w AS bucket_min, max(event_count) OVER w AS bucket_max
FROM b WINDOW w AS (PARTITION BY bucket_ms)"""


def attach_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session with its duration bucket's session count, mean, min and max of queries."""
    s = query_sessions(spark, base_dir).withColumn(
        "bucket_ms", bucket_floor("duration_ms", DEFAULT_WIDTH_MS)
    )
    s = s.select("sid", "start_ms", "event_count", "duration_ms", "bucket_ms")
    return attach_stats(s, key="bucket_ms", measure="event_count", prefix="bucket_")


TAGGED_UNION_SQL = f"""WITH {sessions_cte(_QL, 'sid', 'time', DEFAULT_GAP_MS)},
b AS (SELECT *, duration_ms - duration_ms % {DEFAULT_WIDTH_MS} AS bucket_ms FROM sessions)
SELECT bucket_ms, 0 AS tag, NULL::BIGINT AS value, count(*) AS count,
       sum(event_count)::DOUBLE / count(*) AS average, min(event_count) AS min, max(event_count) AS max
FROM b GROUP BY bucket_ms
UNION ALL
SELECT bucket_ms, 1, event_count, NULL, NULL, NULL, NULL FROM b"""


def tagged_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bucket summary rows (tag 0) and per-session detail rows (tag 1) in one
    null-padded table, duplicates kept: the merged input of a summary-then-details
    statistics pass."""
    s = query_sessions(spark, base_dir).withColumn(
        "bucket_ms", bucket_floor("duration_ms", DEFAULT_WIDTH_MS)
    )
    summary_rows = session_report(s, stats=("count", "average", "min", "max"))
    detail_rows = s.select("bucket_ms", F.col("event_count").alias("value"))
    return tagged_union_op(
        summary_rows,
        detail_rows,
        columns=["bucket_ms", "tag", "value", "count", "average", "min", "max"],
    )


# --- time gaps and raw-row statistics -------------------------------------------

GAP_HISTOGRAM_SQL = """WITH g AS (
  SELECT time - lag(time) OVER (PARTITION BY sid ORDER BY time) AS gap
  FROM query_log WHERE time IS NOT NULL)
SELECT gap - gap % 10000 AS gap_bucket_ms, count(*) AS gaps FROM g WHERE gap IS NOT NULL GROUP BY 1"""


def gap_histogram(
    spark: SparkSession,
    base_dir: str,
    width_ms: int = DEFAULT_WIDTH_MS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """How many times a sid's consecutive searches are 0-10 s, 10-20 s, ... apart:
    the evidence for choosing the session gap."""
    gaps = event_gaps(query_log(spark, base_dir), key="sid", time="time", hot_min_rows=hot_min_rows)
    return (
        gaps.select(bucket_floor("gap_ms", width_ms).alias("gap_bucket_ms"))
        .groupBy("gap_bucket_ms")
        .agg(F.count(F.lit(1)).alias("gaps"))
    )


QUERY_LENGTH_BY_HOUR_SQL = f"""SELECT time - time % {MS_PER_HOUR} AS bucket_ms,
       {', '.join(f'{stat_sql(s, "length(words)")} AS "{s}"' for s in STATS)}
FROM query_log WHERE time IS NOT NULL GROUP BY 1"""


def query_length_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clock hour, the six statistics of query length in Unicode code points
    (verbatim text; a null query gives no value)."""
    rows = query_log(spark, base_dir).where(F.col("time").isNotNull())
    return bucketed_stats_op(
        rows, time="time", measure=F.char_length("words"), width_ms=MS_PER_HOUR
    )


# --- row-wise operators on the log ------------------------------------------------

COMPUTED_COLUMN_SQL = """SELECT sid, time, words, CAST(trunc(time / 1000) AS BIGINT) AS time_s,
       time - CAST(trunc(time / 1000) AS BIGINT) * 1000 AS ms_part FROM query_log"""


def computed_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row with its time in whole seconds (truncated toward zero) and the
    millisecond remainder, so that ``time_s * 1000 + ms_part = time``."""
    q = query_log(spark, base_dir)
    time_s = F.call_function("div", F.col("time"), F.lit(1000))
    return q.select(
        "sid", "time", "words", time_s.alias("time_s"), (F.col("time") - time_s * 1000).alias("ms_part")
    )


INSERT_CONSTANTS_SQL = """SELECT sid, time, 1::INTEGER AS tag, NULL::BIGINT AS count,
       NULL::DOUBLE AS average FROM query_log"""


def insert_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row with a literal tag 1 and typed null count and average: the
    detail side of a tagged union."""
    from sessionlens.operators.groups import insert_constants as insert

    q = query_log(spark, base_dir).select("sid", "time")
    return insert(q, {"tag": (1, "int"), "count": (None, "bigint"), "average": (None, "double")})


PROJECT_RENAME_SQL = "SELECT time AS time_ms, sid AS session_id, words AS query FROM query_log"


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log's fields selected, reordered and renamed: time_ms, session_id, query."""
    q = query_log(spark, base_dir)
    return q.select(
        F.col("time").alias("time_ms"), F.col("sid").alias("session_id"), F.col("words").alias("query")
    )


TIME_BUCKET_SQL = f"SELECT sid, time, words, time - time % {DEFAULT_WIDTH_MS} AS bucket_ms FROM query_log"


def time_bucket(spark: SparkSession, base_dir: str, width_ms: int = DEFAULT_WIDTH_MS) -> DataFrame:
    """Each row with the lower bound of its 10 s time bucket (sign-keeping remainder)."""
    return time_bucket_op(query_log(spark, base_dir), time="time", width_ms=width_ms)


TEXT_SINK_SQL = """SELECT concat_ws(chr(9), coalesce(sid, ''), coalesce(CAST(time AS VARCHAR), ''),
       coalesce(words, '')) AS line FROM query_log"""


def text_sink(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the log as tab-separated text part files (no quoting or trimming,
    nulls as empty fields) into a new folder and return the lines read back.

    Writing fails if the folder exists. Without ``path``, a fresh folder under
    the session's checkpoint folder is used.
    """
    out = path or scratch_path(spark, "text-sink")
    write_tsv(query_log(spark, base_dir), out, ["sid", "time", "words"])
    return read_tsv_lines(spark, out)


# --- collections and in-group order ------------------------------------------------

SID_EVENT_PAGES_SQL = """SELECT sid, (pos - 1) // 1000 AS page,
       list(struct_pack(time := time, words := words) ORDER BY pos) AS events
FROM (SELECT *, row_number() OVER (PARTITION BY sid
                ORDER BY time ASC NULLS FIRST, words ASC NULLS FIRST) AS pos FROM query_log)
GROUP BY sid, page"""


def sid_event_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sid's rows as sorted collections of (time, words), 1,000 to a page."""
    return group_rows(query_log(spark, base_dir), key="sid", fields=["time", "words"], max_items=1_000)


SID_TIMES_SQL = """WITH numbered AS (
  SELECT sid, time, (row_number() OVER (PARTITION BY sid ORDER BY time NULLS FIRST, words NULLS FIRST) - 1) // 1000 AS page
  FROM query_log)
SELECT sid, page, coalesce(list(time ORDER BY time) FILTER (time IS NOT NULL), []::BIGINT[]) AS times
FROM numbered GROUP BY sid, page"""


def sid_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sid's event times in order, projected from its pages of rows; rows without a time are left out."""
    return project_bag(sid_event_pages(spark, base_dir), bag="events", field="time", out="times", drop_nulls=True)


SORT_WITHIN_GROUP_SQL = """SELECT sid, time, words, row_number() OVER (PARTITION BY sid
       ORDER BY time ASC NULLS LAST, words ASC NULLS LAST) AS pos FROM query_log"""


def sort_within_group(
    spark: SparkSession,
    base_dir: str,
    hot_slice_ms: int = 60_000,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Each row numbered 1, 2, ... within its sid by time, then query text
    (nulls last): the sorted input of sessionization."""
    q = query_log(spark, base_dir)
    return number_within_group(
        q,
        key="sid",
        order=[F.col("time").asc_nulls_last(), F.col("words").asc_nulls_last()],
        slice_by=slices_with_undated("time", "words", hot_slice_ms, nulls_last=True),
        out="pos",
        hot_min_rows=hot_min_rows,
    )


def session_stats_positional_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session report with the median taken by arrival position in each
    bucket instead of by rank.

    Sessions arrive grouped by sid in key order and by start time within a
    sid, the order in which a reducer sessionizing sorted keys emits them.
    The middle position's value (or the mean of the two middle ones) is the
    median, whether or not the values are sorted.
    """
    # The sessions feed three passes (the report, the range partitioner's
    # sample and the positional pick), so they are written once to the shared
    # checkpoint folder instead of being sessionized three times.
    checkpoint_root(spark)
    s = (
        query_sessions(spark, base_dir)
        .withColumn("bucket_ms", bucket_floor("duration_ms", DEFAULT_WIDTH_MS))
        .checkpoint()
    )
    report = session_report(s, stats=("count", "average", "variance", "min", "max"))
    median = positional_median(s, group="bucket_ms", order=["sid", "start_ms"], measure="event_count")
    return report.join(median, on="bucket_ms").select(
        "bucket_ms", "count", "average", "variance", "median", "min", "max"
    )


# --- log quality ---------------------------------------------------------------

TOP_SIDS_LIMIT = 100

TOP_SIDS_SQL = f"""WITH c AS (SELECT sid, count(*) AS queries FROM query_log GROUP BY sid),
t AS (SELECT sum(queries) AS total FROM c)
SELECT sid, queries, queries::DOUBLE / total AS share
FROM c, t ORDER BY queries DESC, sid ASC NULLS FIRST LIMIT {TOP_SIDS_LIMIT}"""


def top_sids(spark: SparkSession, base_dir: str, limit: int = TOP_SIDS_LIMIT) -> DataFrame:
    """The ``limit`` session ids with the most rows, and their share of all rows.

    A broken client that shares one id across users shows up at the top with
    a large share; such keys are what the sessionizer's hot-key path is for.
    The null sid counts as one id. Ties are broken by sid, nulls first.
    """
    log = query_log(spark, base_dir)
    counts = log.groupBy("sid").agg(F.count(F.lit(1)).alias("queries"))
    total = log.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.desc("queries"), F.asc_nulls_first("sid")).limit(limit)
    return top.select("sid", "queries", (F.col("queries") / total).alias("share"))


DUPLICATE_ROWS_SQL = """SELECT sid, time, words, count(*) AS copies FROM query_log
GROUP BY sid, time, words HAVING count(*) > 1"""


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows that occur more than once (double submits, re-sent batches),
    with how many copies there are; nulls compare equal."""
    return (
        query_log(spark, base_dir)
        .groupBy("sid", "time", "words")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
