"""The session reports and checks applied to generic shared tables.

``events (event_id, ts, user_id, event_type, value, props)`` stands in for a
search log: ``user_id`` is the session key and ``ts`` in whole milliseconds is
the time. ``orders`` exercises the arrival-order check with customers as keys
and order keys as the arrival sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.times import MS_PER_HOUR, floor_div
from sessionlens.operators.checks import check_time_order
from sessionlens.operators.sessions import DEFAULT_GAP_MS
from sessionlens.operators.sessions import sessionize as sessionize_op
from sessionlens.operators.stats import DEFAULT_WIDTH_MS, session_report
from sessionlens.plans.sessions_sql import report_sql, sessions_cte
from sessionlens.sources.tables import events_as_log, read_table

_EVENTS = "SELECT user_id, epoch_us(ts) // 1000 AS time FROM events"
# Arrival-order slices for customers with very many orders: 100,000 order keys each.
ORDER_KEY_SLICE = 100_000


def events_sessions(spark: SparkSession, base_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    log = events_as_log(read_table(spark, base_dir, "events"))
    return sessionize_op(log, key="user_id", time="time", gap_ms=gap_ms)


EVENTS_SESSIONIZE_SQL = f"WITH {sessions_cte(_EVENTS, 'user_id', 'time', DEFAULT_GAP_MS)}\nSELECT * FROM sessions"


def events_sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of the events table, one row per user session, 60 s gap."""
    return events_sessions(spark, base_dir)


EVENTS_SESSION_STATS_SQL = report_sql(_EVENTS, "user_id", "time", DEFAULT_GAP_MS, DEFAULT_WIDTH_MS)
EVENTS_SESSION_STATS_WIDE_SQL = report_sql(_EVENTS, "user_id", "time", 6 * MS_PER_HOUR, MS_PER_HOUR)


def events_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session report on the events table (60 s gap, 10 s buckets)."""
    return session_report(events_sessions(spark, base_dir), width_ms=DEFAULT_WIDTH_MS)


def events_session_stats_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session report on the events table with a 6-hour gap and 1-hour buckets."""
    return session_report(events_sessions(spark, base_dir, 6 * MS_PER_HOUR), width_ms=MS_PER_HOUR)


ORDERS_CHECK_TIME_ORDER_SQL = """WITH o AS (
  SELECT o_custkey, o_orderkey, o_orderdate,
         lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderkey) AS prev_orderdate
  FROM orders WHERE o_orderdate IS NOT NULL)
SELECT * FROM o WHERE o_orderdate < prev_orderdate"""


def orders_check_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders dated earlier than the same customer's previous order by order key."""
    orders = read_table(spark, base_dir, "orders").select("o_custkey", "o_orderkey", "o_orderdate")
    return check_time_order(
        orders,
        key="o_custkey",
        order=["o_orderkey"],
        time="o_orderdate",
        slice_by=floor_div(F.col("o_orderkey"), ORDER_KEY_SLICE),
        prev="prev_orderdate",
    )
