"""Queries over raw log lines ``log_lines (file, line_no, line)`` and the
delivery manifest ``log_manifest``.

Raw lines are split, typed and checked with the rules in
``functions.lines``; the same rules drive the file-based jobs and the
streams, so batch, job and stream agree on which lines are good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.operators.checks import check_group_counts as check_group_counts_op
from sessionlens.operators.checks import check_time_order as check_time_order_op
from sessionlens.operators.groups import cogroup as cogroup_op
from sessionlens.operators.sessions import DEFAULT_GAP_MS
from sessionlens.operators.sessions import sessionize as sessionize_op
from sessionlens.operators.skew import DEFAULT_MIN_ROWS
from sessionlens.operators.stats import group_stats
from sessionlens.plans.sessions_sql import sessions_cte
from sessionlens.sources.logs import bad_lines, line_hot_keys, parse_log, scan_log
from sessionlens.sources.tables import read_table, scratch_path

# DuckDB: each log line split at every tab, with its fields and time check.
PARSED_LINES_CTE = """parsed AS (
  SELECT file, line_no, line, len(f)::INTEGER AS n_fields,
         nullif(f[1], '') AS sid, nullif(f[2], '') AS time_text, nullif(f[3], '') AS words,
         coalesce(regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL,
                  false) AS time_ok
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM log_lines) s),
good AS (
  SELECT file, line_no, sid, CAST(time_text AS BIGINT) AS time, words
  FROM parsed WHERE n_fields = 3 AND time_ok)"""


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


LOG_SCAN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file, line_no, sid, time_text AS time, words, n_fields FROM parsed"""


def log_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line split at every tab into text fields sid, time and words,
    verbatim and untyped, with the number of fields."""
    return scan_log(log_lines(spark, base_dir))


TYPED_LOG_SCAN_SQL = f"WITH {PARSED_LINES_CTE}\nSELECT * FROM good"


def typed_log_scan(spark: SparkSession, base_dir: str, on_error: str = "drop") -> DataFrame:
    """The log with declared types (time as a 64-bit integer), bad lines dropped.

    ``on_error="fail"`` raises on this input instead, since it holds bad lines.
    """
    return parse_log(log_lines(spark, base_dir), on_error=on_error)


TYPED_LOG_SCAN_NULLS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file, line_no, sid, CASE WHEN time_ok THEN CAST(time_text AS BIGINT) END AS time, words,
       NOT (n_fields = 3 AND time_ok) AS bad
FROM parsed"""


def typed_log_scan_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line typed under the 'null' policy: unparsable values nulled, bad lines flagged."""
    return parse_log(log_lines(spark, base_dir), on_error="null")


BAD_LOG_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file, line_no, line, CASE WHEN n_fields <> 3 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM parsed WHERE NOT (n_fields = 3 AND time_ok)"""


def bad_log_lines(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine: write the lines that cannot be loaded, with the reason, to a
    parquet table and return it as read back.

    Without ``path`` the table goes to a fresh folder under the session's
    checkpoint folder; writing fails if the folder exists.
    """
    out = path or scratch_path(spark, "quarantine")
    bad_lines(log_lines(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CHECK_TIME_ORDER_SQL = f"""WITH {PARSED_LINES_CTE},
o AS (SELECT file, line_no, sid, time,
             lag(time) OVER (PARTITION BY sid ORDER BY file, line_no) AS prev_time FROM good)
SELECT * FROM o WHERE time < prev_time"""


def check_time_order(
    spark: SparkSession,
    base_dir: str,
    raise_on_problem: bool = False,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Good log lines whose time is earlier than the previous good line of the
    same sid in arrival order (file name, then line number)."""
    lines = log_lines(spark, base_dir)
    good = parse_log(lines, on_error="drop").select("file", "line_no", "sid", "time")
    return check_time_order_op(
        good,
        key="sid",
        order=["file", "line_no"],
        time="time",
        slice_by=F.col("file"),
        # File names start with their UTC hour (YYYY-MM-DD/HH/...), so the hour
        # groups a hot sid's files in arrival order.
        coarser_slices=[F.substring("file", 1, 13)],
        prev="prev_time",
        raise_on_problem=raise_on_problem,
        hot_min_rows=hot_min_rows,
        hot=line_hot_keys(lines, min_rows=hot_min_rows),
    )


CHECK_GROUP_COUNTS_SQL = """WITH m AS (SELECT file, max(stated_lines) AS stated_lines FROM log_manifest GROUP BY file),
l AS (SELECT file, count(*) AS actual_lines FROM log_lines GROUP BY file)
SELECT coalesce(m.file, l.file) AS file, m.stated_lines, coalesce(l.actual_lines, 0) AS actual_lines,
       CASE WHEN m.file IS NULL THEN 'unannounced' WHEN l.file IS NULL THEN 'missing'
            ELSE 'count_mismatch' END AS problem
FROM m FULL JOIN l ON m.file = l.file
WHERE m.file IS NULL OR l.file IS NULL OR m.stated_lines IS DISTINCT FROM l.actual_lines"""


def check_group_counts(
    spark: SparkSession, base_dir: str, raise_on_problem: bool = False
) -> DataFrame:
    """Reconcile announced line counts with delivered lines: files missing,
    unannounced, or delivered with a different number of lines."""
    return check_group_counts_op(
        read_table(spark, base_dir, "log_manifest").select("file", "stated_lines"),
        log_lines(spark, base_dir).select("file"),
        key="file",
        stated="stated_lines",
        actual="actual_lines",
        problem="problem",
        raise_on_problem=raise_on_problem,
    )


COGROUP_SQL = """WITH m AS (SELECT file, list(stated_lines ORDER BY stated_lines) AS announced
           FROM log_manifest GROUP BY file),
l AS (SELECT file, list(line_no ORDER BY line_no) AS line_nos FROM log_lines GROUP BY file)
SELECT coalesce(m.file, l.file) AS file, coalesce(announced, []::BIGINT[]) AS announced,
       coalesce(line_nos, []::BIGINT[]) AS line_nos
FROM m FULL JOIN l ON m.file = l.file"""


def cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, every announced line count (copies included) and every delivered
    line number, as two sorted collections; a side without rows is empty."""
    return cogroup_op(
        read_table(spark, base_dir, "log_manifest"),
        log_lines(spark, base_dir),
        key="file",
        left_value="stated_lines",
        right_value="line_no",
        left_out="announced",
        right_out="line_nos",
    )


LOG_SESSIONIZE_SQL = f"""WITH {PARSED_LINES_CTE},
{sessions_cte('SELECT sid, time FROM good', 'sid', 'time', DEFAULT_GAP_MS)}
SELECT * FROM sessions"""


def log_sessionize(spark: SparkSession, base_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Batch sessions of the good raw log lines: the result a streaming
    sessionizer must reproduce for on-time data."""
    lines = log_lines(spark, base_dir)
    good = parse_log(lines, on_error="drop")
    return sessionize_op(good, key="sid", time="time", gap_ms=gap_ms, hot=line_hot_keys(lines))


LATE_LINES_SQL = f"""WITH {PARSED_LINES_CTE},
files AS (SELECT DISTINCT file FROM log_lines),
maxes AS (SELECT f.file, max(g.time) AS m FROM files f LEFT JOIN good g USING (file) GROUP BY f.file),
marks AS (SELECT file, max(m) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 10000 AS watermark_ms FROM maxes)
SELECT g.file, g.line_no, g.sid, g.time, marks.watermark_ms
FROM good g JOIN marks USING (file) WHERE g.time + 60000 <= marks.watermark_ms"""


def late_lines(
    spark: SparkSession,
    base_dir: str,
    gap_ms: int = DEFAULT_GAP_MS,
    delay_ms: int = 10_000,
) -> DataFrame:
    """Good log lines that a stream reading one file per batch, in file-name
    order, would drop as late: those whose time plus the gap is at or behind
    the watermark, the largest time of all earlier files minus ``delay_ms``.
    Use it to size the delay, or to explain where streamed sessions differ
    from batch ones.

    The watermark is a running maximum over files in name order. It is
    computed in two levels so that no task holds every file: per UTC hour
    (the first 13 characters of a file name, ``YYYY-MM-DD/HH``) and then per
    file within its hour.
    """
    good = parse_log(log_lines(spark, base_dir), on_error="drop")
    # The maximum per file is combined before its shuffle. Files without a good
    # line never move the watermark and have nothing to flag, so they can be left out.
    per_file = (
        good.groupBy("file")
        .agg(F.max("time").alias("_sl_m"))
        .withColumn("_sl_hour", F.substring("file", 1, 13))
    )
    hours = per_file.groupBy("_sl_hour").agg(F.max("_sl_m").alias("_sl_hm"))
    before_hour = hours.select(
        "_sl_hour",
        F.max("_sl_hm")
        .over(Window.orderBy("_sl_hour").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_sl_prior_hours"),
    )
    within = Window.partitionBy("_sl_hour").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.withColumn("_sl_prior_files", F.max("_sl_m").over(within)).join(
        before_hour, "_sl_hour"
    )
    marks = marks.select(
        F.col("file").alias("_sl_file"),
        (F.greatest("_sl_prior_hours", "_sl_prior_files") - F.lit(delay_ms)).alias("watermark_ms"),
    )
    return (
        good.join(marks, F.col("file") == F.col("_sl_file"))
        .where(F.col("time") + F.lit(gap_ms) <= F.col("watermark_ms"))
        .select("file", "line_no", "sid", "time", "watermark_ms")
    )


DELIVERY_LAG_SQL = f"""WITH {PARSED_LINES_CTE},
m AS (SELECT file, max(host) AS host, max(epoch_ms(hour_start)) AS hour_ms,
             min(epoch_us(sent_at) // 1000) AS sent_ms
      FROM log_manifest GROUP BY file),
f AS (SELECT file, min(time) AS first_ms FROM good GROUP BY file),
lags AS (SELECT host, hour_ms, sent_ms - first_ms AS lag_ms FROM m JOIN f USING (file))
SELECT host, hour_ms, count(*) AS files, sum(lag_ms)::DOUBLE / count(*) AS average_ms,
       median(lag_ms)::DOUBLE AS median_ms, min(lag_ms) AS min_ms, max(lag_ms) AS max_ms
FROM lags GROUP BY host, hour_ms"""


def delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and UTC hour of its files, how long after a file's earliest
    query its announcement was sent: files, mean, median, min and max lag in ms.

    Only files that were both announced and delivered with at least one good
    line count; re-sent identical announcements count once (the earliest).
    Late lines pull a file's earliest query back and so show up as a longer
    lag.
    """
    manifest = read_table(spark, base_dir, "log_manifest").groupBy("file").agg(
        F.max("host").alias("host"),
        F.max(F.unix_millis("hour_start")).alias("hour_ms"),
        F.min(F.unix_millis("sent_at")).alias("_sl_sent"),
    )
    good = parse_log(log_lines(spark, base_dir), on_error="drop")
    first = good.groupBy("file").agg(F.min("time").alias("_sl_first"))
    lags = manifest.join(first, "file").select(
        "host", "hour_ms", (F.col("_sl_sent") - F.col("_sl_first")).alias("lag_ms")
    )
    return group_stats(
        lags,
        by=["host", "hour_ms"],
        measure="lag_ms",
        stats=("count", "average", "median", "min", "max"),
        names={"count": "files", "average": "average_ms", "median": "median_ms", "min": "min_ms", "max": "max_ms"},
    )
