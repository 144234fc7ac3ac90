"""A sessions table that stays right while log files arrive, however late their lines are.

No line is too late and no session has to close: after each micro-batch the table holds the
sessions of all lines so far. It is stored in parts, one per hour of the clock, each with the
hour's piece of every session. A batch rewrites only the hours that it has lines for and then
publishes them together as one version. Pieces that may go on in another hour are joined when
the table is read.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionlens.functions.times import MS_PER_HOUR, floor_div, require_positive
from sessionlens.operators.sessions import DEFAULT_GAP_MS
from sessionlens.operators.spans import merge_spans
from sessionlens.sources.logs import parse_log
from sessionlens.sources.versions import VersionedParts
from sessionlens.streaming.logs import apply_trigger, read_line_stream

PIECES = T.StructType(
    [
        T.StructField("sid", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("event_count", T.LongType()),
    ]
)
_SPAN = {"start": "start_ms", "end": "end_ms", "sums": ["event_count"]}
LAST_HOUR = 130 * 365 * 24  # about the year 2100


def _hour(time: str | Column) -> Column:
    """The hour of a time. All before 1970 and all after ``LAST_HOUR`` count as one hour each, so broken clocks add no parts."""
    return F.greatest(F.least(floor_div(time, MS_PER_HOUR), F.lit(LAST_HOUR)), F.lit(-1)).cast("long")


def add_to_live_sessions(table: VersionedParts, lines: DataFrame, version: int, gap_ms: int = DEFAULT_GAP_MS) -> None:
    """Publish ``version``: the latest version below it with the good lines of ``lines`` added.

    Adding the same lines under the same number again gives the same table.
    """
    good = parse_log(lines, on_error="drop").withColumnsRenamed({"time": "start_ms"})
    events = good.select("sid", _hour("start_ms").alias("hour"), "start_ms", F.col("start_ms").alias("end_ms"), F.lit(1).cast("long").alias("event_count"))
    fresh = merge_spans(events, ["sid", "hour"], gap_ms=gap_ms, **_SPAN).persist()
    try:
        hours = [r.hour for r in fresh.select("hour").distinct().collect()]
        if not hours:
            return
        stored = table.parts(before=version)
        old = table.read([stored[str(h)] for h in hours if str(h) in stored], PIECES)
        pieces = merge_spans(old.unionByName(fresh), ["sid", "hour"], gap_ms=gap_ms, **_SPAN)
        table.publish(version, table.write(pieces.withColumn("part", F.col("hour")), hours, order="sid"))
    finally:
        fresh.unpersist()


def read_live_sessions(spark: SparkSession, table_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The current sessions: ``sid, start_ms, end_ms, event_count, duration_ms``, open ones included.

    ``gap_ms`` is the gap that the table was written with. Only the pieces within it of an hour's
    edge, at most two per sid and hour, are shuffled.
    """
    table = VersionedParts(spark, table_dir)
    pieces = table.read(list(table.parts().values()), PIECES)
    earlier = _hour(F.coalesce(F.try_subtract("start_ms", F.lit(gap_ms)), "start_ms"))
    later = _hour(F.coalesce(F.try_add("end_ms", F.lit(gap_ms)), "end_ms"))
    at_edge = (earlier != F.col("hour")) | (later != F.col("hour"))
    joined = merge_spans(pieces.where(at_edge), ["sid"], gap_ms=gap_ms, **_SPAN)
    sessions = pieces.where(~at_edge).drop("hour").unionByName(joined)
    return sessions.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))


def start_live_sessions(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    gap_ms: int = DEFAULT_GAP_MS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Follow ``source_dir`` and keep the sessions table in ``table_dir`` right after every micro-batch.

    Files may be of any size and arrive in any order. Bad lines are dropped, repeated ones count.
    After a stop the query goes on from ``checkpoint_dir``; a batch that was cut off is added again
    to the version it began with, so no file is lost or counted twice.
    """
    require_positive("gap_ms", gap_ms)
    table = VersionedParts(spark, table_dir)
    lines = read_line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    writer = lines.select("line").writeStream.foreachBatch(lambda batch, number: add_to_live_sessions(table, batch, number, gap_ms))
    return apply_trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m sessionlens.streaming.live SOURCE WORK [--trigger "1 minute"]``."""
    parser = argparse.ArgumentParser(description="Keep a table of all sessions in arriving log files.")
    parser.add_argument("source_dir")
    parser.add_argument("work_dir", help="folder for the table (sessions) and its progress (checkpoint)")
    parser.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    parser.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--gap-ms", type=int, default=DEFAULT_GAP_MS)
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("live-sessions").getOrCreate()
    work = args.work_dir.rstrip("/")
    start_live_sessions(
        spark,
        args.source_dir,
        f"{work}/sessions",
        f"{work}/checkpoint",
        gap_ms=args.gap_ms,
        max_files_per_trigger=args.max_files_per_trigger,
        available_now=args.available_now,
        processing_time=None if args.available_now else args.trigger,
    ).awaitTermination()


if __name__ == "__main__":
    main()
