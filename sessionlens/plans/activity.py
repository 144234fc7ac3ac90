"""Reports on when users search: visits, sessions open at once, and the pause that ends a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.times import MS_PER_HOUR, bucket_floor
from sessionlens.operators.sessions import DEFAULT_GAP_MS, event_gaps, sessionize
from sessionlens.operators.skew import DEFAULT_MIN_ROWS
from sessionlens.plans.reports import query_sessions
from sessionlens.plans.sessions_sql import sessions_cte
from sessionlens.sources.tables import checkpoint_root, read_table

VISIT_GAP_MS = 30 * 60_000
BINS = 1000  # per unit of the natural logarithm, so 64-bit lengths have at most 43,669 bins

VISITS_SQL = f"""WITH gaps AS (
  SELECT sid, time, time - lag(time) OVER (PARTITION BY sid ORDER BY time) AS gap
  FROM query_log WHERE time IS NOT NULL),
numbered AS (
  SELECT sid, time,
         count(*) FILTER (gap IS NULL OR gap > {VISIT_GAP_MS}) OVER w AS visit,
         count(*) FILTER (gap IS NULL OR gap > {DEFAULT_GAP_MS}) OVER w AS session
  FROM gaps WINDOW w AS (PARTITION BY sid ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
searches AS (
  SELECT sid, visit, min(time) AS a, max(time) AS b, count(*) AS n FROM numbered GROUP BY sid, visit, session)
SELECT sid, min(a) AS visit_start_ms, max(b) AS visit_end_ms, count(*) AS sessions,
       sum(n)::BIGINT AS queries, sum(b - a)::BIGINT AS search_ms
FROM searches GROUP BY sid, visit"""


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's search sessions grouped into visits at pauses of over 30 minutes.

    A visit has its first and last time, its number of sessions and queries, and the time spent
    in sessions.
    """
    searches = sessionize(
        read_table(spark, base_dir, "query_log"),
        names={"start_ms": "from_ms", "end_ms": "to_ms", "event_count": "queries", "duration_ms": "search_ms"},
    )
    found = sessionize(
        searches,
        time="from_ms",
        end="to_ms",
        sums=["queries", "search_ms"],
        gap_ms=VISIT_GAP_MS,
        names={"start_ms": "visit_start_ms", "end_ms": "visit_end_ms", "event_count": "sessions"},
    )
    return found.drop("duration_ms")


PEAK_OPEN_SESSIONS_SQL = f"""WITH {sessions_cte('SELECT sid, time FROM query_log', 'sid', 'time', DEFAULT_GAP_MS)},
hours AS (
  SELECT start_ms, end_ms, unnest(generate_series(
    start_ms - start_ms % {MS_PER_HOUR}, end_ms - end_ms % {MS_PER_HOUR}, {MS_PER_HOUR})) AS hour_ms FROM sessions),
changes AS (
  SELECT hour_ms, greatest(start_ms, CASE WHEN hour_ms > 0 THEN hour_ms ELSE hour_ms - {MS_PER_HOUR - 1} END) AS t, 1 AS d FROM hours
  UNION ALL
  SELECT hour_ms, least(end_ms, CASE WHEN hour_ms < 0 THEN hour_ms ELSE hour_ms + {MS_PER_HOUR - 1} END) + 1, -1 FROM hours),
counted AS (
  SELECT hour_ms, t, sum(d) OVER (PARTITION BY hour_ms ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
  FROM changes)
SELECT c.hour_ms, any_value(h.sessions) AS sessions, max(n) AS peak, arg_max(t, (n, -t)) AS peak_ms
FROM counted c JOIN (SELECT hour_ms, count(*) AS sessions FROM hours GROUP BY 1) h USING (hour_ms)
GROUP BY c.hour_ms"""


def open_sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """``hour_ms, sessions, peak, peak_ms``: the sessions open in each clock hour, and the most at one millisecond.

    A session (``start_ms, end_ms``) is open from its first to its last millisecond. Each hour is
    counted by itself: sessions begun earlier are open at its first millisecond. Sessions that start
    or end together are combined before the shuffle, so a task never has more rows than an hour
    has milliseconds. Times that are equally busy give the earliest.
    """
    first, last = bucket_floor("start_ms", MS_PER_HOUR), bucket_floor("end_ms", MS_PER_HOUR)
    pieces = sessions.select("start_ms", "end_ms", F.explode(F.sequence(first, last, F.lit(MS_PER_HOUR))).alias("hour_ms"))
    # The hour around 0 reaches to both sides, as remainders keep the sign. Bounds beyond the long range are null and ignored.
    width = F.lit(MS_PER_HOUR - 1)
    low = F.when(F.col("hour_ms") > 0, F.col("hour_ms")).otherwise(F.try_subtract("hour_ms", width))
    high = F.when(F.col("hour_ms") < 0, F.col("hour_ms")).otherwise(F.try_add("hour_ms", width))
    begin = F.struct(F.greatest("start_ms", low).alias("t"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    end = F.struct(F.least("end_ms", high).alias("t"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    changes = pieces.select("hour_ms", F.inline(F.array(begin, end)))
    moments = changes.groupBy("hour_ms", "t").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("hour_ms").orderBy("t")
    # A session that ends at t is still open at t.
    is_open = F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed")
    busiest = F.min(F.struct((-F.col("open")).alias("less"), "t")).alias("busiest")
    hours = moments.withColumn("open", is_open).groupBy("hour_ms").agg(F.sum("opened").alias("sessions"), busiest)
    return hours.select("hour_ms", "sessions", (-F.col("busiest.less")).alias("peak"), F.col("busiest.t").alias("peak_ms"))


def peak_open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Front-end load: per clock hour, the most search sessions open at the same moment, and when that was."""
    return open_sessions_by_hour(query_sessions(spark, base_dir))


def best_pause_split(pauses: DataFrame) -> DataFrame:
    """The pause length that best parts ``pauses`` (``pause`` in ms) into short and long ones, as one row.

    ``gap_ms, pauses, short_pauses, short_ms, long_ms``: the longest short pause, all pauses, the short ones,
    and the geometric mean of each part. The split has the least sum of squared distances between
    the logarithms and the mean of their part. Pauses of 0 or null do not count. There is no row unless
    two pauses differ.

    Every length is tried. Equal pauses are combined first, and lengths are dealt into narrow bins whose
    number is bounded, so that running totals need one task for the bins only and go on within each.
    """
    checkpoint_root(pauses.sparkSession)
    counted = pauses.where("pause > 0").groupBy("pause").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    log = F.log("pause")
    total = counted.agg(F.sum("n").alias("n"), (F.sum(log * F.col("n")) / F.sum("n")).alias("mean"), F.max("pause").alias("longest")).first()
    # Distances from the overall mean are small numbers, whose sums lose little to rounding.
    mean = F.lit(total["mean"]).cast("double")
    lengths = counted.select("pause", "n", ((log - mean) * F.col("n")).alias("x"), F.floor(log * BINS).alias("bin"))
    earlier = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = lengths.groupBy("bin").agg(F.sum("n").alias("bin_n"), F.sum("x").alias("bin_x"))
    before = [F.coalesce(F.sum(f"bin_{c}").over(earlier), F.lit(0)).alias(f"{c}_before") for c in "nx"]
    bins = bins.select("bin", *before, F.sum("bin_x").over(Window.partitionBy()).alias("x_all"))
    within = Window.partitionBy("bin").orderBy("pause")
    so_far = [(F.sum(c).over(within) + F.col(f"{c}_before")).alias(f"{c}_short") for c in "nx"]
    splits = lengths.join(F.broadcast(bins), "bin").select("pause", "x_all", *so_far).where(F.col("pause") < F.lit(total["longest"]))
    n_long, x_long = F.lit(total["n"]) - F.col("n_short"), F.col("x_all") - F.col("x_short")
    # The squared distances add up to a constant less this, the part that the two means explain.
    explained = F.col("x_short") * F.col("x_short") / F.col("n_short") + x_long * x_long / n_long
    best = splits.select("pause", "n_short", "x_short", n_long.alias("n_long"), x_long.alias("x_long"), explained.alias("explained"))
    best = best.agg(F.max_by(F.struct("*"), F.struct("explained", -F.col("pause"))).alias("s")).where("s is not null").select("s.*")
    return best.select(
        F.col("pause").alias("gap_ms"),
        F.lit(total["n"]).cast("long").alias("pauses"),
        F.col("n_short").alias("short_pauses"),
        F.exp(mean + F.col("x_short") / F.col("n_short")).alias("short_ms"),
        F.exp(mean + F.col("x_long") / F.col("n_long")).alias("long_ms"),
    )


def best_session_gap(spark: SparkSession, base_dir: str, hot_min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """The session gap that the log itself suggests: it best parts pauses within sessions from those between.

    Sessions cut at ``gap_ms`` are as many as the users plus the long pauses. Pauses beyond 64 bits
    count as the longest that fits.
    """
    gaps = event_gaps(read_table(spark, base_dir, "query_log"), hot_min_rows=hot_min_rows)
    return best_pause_split(gaps.select(F.coalesce("gap_ms", F.lit((1 << 63) - 1)).alias("pause")))
