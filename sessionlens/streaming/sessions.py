"""Streaming sessionization and a continuously updated duration report.

Two queries with a table between them:

1. ``start_stream_sessionize`` keeps open sessions between micro-batches and writes each
   session once, when no further line can change it. The watermark of a batch is the
   largest event time of earlier batches minus ``delay_ms``; an event is late, and
   ignored, when its time plus the gap is at or behind it. The sessions written are
   those of all other events by the batch rule (a gap over ``gap_ms`` splits).
   ``finish_stream_sessions`` writes the sessions still open when the log has ended.
2. ``start_stream_bucket_stats`` reads that table as a stream and keeps the
   per-duration-bucket report in state, writing a new report after
   every micro-batch (complete output). Buckets are few, so the state stays
   small.

Both resume from their checkpoints after a stop, and neither loses nor repeats data.
All times are 64-bit integers. A batch's events are combined per user and minute before
they are shuffled, so a user with very many events costs no more than others.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionlens.functions.times import require_positive
from sessionlens.operators.sessions import DEFAULT_GAP_MS
from sessionlens.operators.spans import merge_spans
from sessionlens.operators.stats import DEFAULT_WIDTH_MS, session_report
from sessionlens.sources.logs import parse_log
from sessionlens.sources.tables import folder_exists, make_folder, move_folder, remove_folder
from sessionlens.sources.versions import VersionedParts
from sessionlens.streaming.logs import apply_trigger, read_line_stream

DEFAULT_DELAY_MS = 10_000
KEPT_REPORTS = 10
LONG_MIN = -(1 << 63)

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("sid", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)


_SPAN = {"start": "start_ms", "end": "end_ms", "sums": ["event_count"]}
_OPEN = "sid string, start_ms long, end_ms long, event_count long"
_FINISHED = "finished"


def _open_sessions(spark: SparkSession, checkpoint_dir: str) -> VersionedParts:
    return VersionedParts(spark, f"{checkpoint_dir.rstrip('/')}/open-sessions")


def _publish_closed(spark: SparkSession, written: str, sessions_dir: str, batch_id: int) -> None:
    """Add the closed sessions in ``written`` as the batch's folder. A batch that is run again finds it and leaves it."""
    target = f"{sessions_dir.rstrip('/')}/batch_id={batch_id}"
    if folder_exists(spark, written) and not folder_exists(spark, target):
        move_folder(spark, written, target)


def _earlier_files(latest: DataFrame, before: int | None) -> DataFrame:
    """Per file (``uri``) the latest time ``before`` it: of files earlier by name and of earlier batches."""
    # One short row per file of the batch. A URI is encoded, so it sorts differently from the name.
    by_name = Window.orderBy(F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))).rowsBetween(Window.unboundedPreceding, -1)
    return latest.select("uri", F.greatest(F.max("latest").over(by_name), F.lit(before).cast("long")).alias("before"))


def _add_batch(
    state: VersionedParts,
    lines: DataFrame,
    batch_id: int,
    sessions_dir: str,
    gap_ms: int,
    delay_ms: int,
    output_partitions: int | None,
    late_by_file: bool = False,
) -> None:
    """Bring the open sessions up to date with a batch of lines and write those that are closed now.

    The session with the latest event is always open, so the watermark follows from the open sessions.
    """
    before = state.parts(before=batch_id)
    stored = state.read([before["open"]] if "open" in before else [], _OPEN)
    good = parse_log(lines if late_by_file else lines.select("line", F.lit("").alias("uri")), on_error="drop")
    earlier = stored.agg(F.max("end_ms")).first()[0]
    events = good.select("uri", "sid", "time").persist()
    files = events.groupBy("uri").agg(F.max("time").alias("latest")).coalesce(1).persist()
    try:
        latest = max((t for t in (earlier, files.agg(F.max("latest")).first()[0]) if t is not None), default=None)
        if latest is None:
            return
        on_time = F.coalesce(F.col("time") > F.try_subtract("before", F.lit(delay_ms + gap_ms).cast("long")), F.lit(True))
        kept = events.join(F.broadcast(_earlier_files(files, earlier)), "uri").where(on_time)
        spans = kept.select("sid", F.col("time").alias("start_ms"), F.col("time").alias("end_ms"), F.lit(1).cast("long").alias("event_count"))
        _write_batch(state, stored, spans, latest, batch_id, sessions_dir, gap_ms, delay_ms, output_partitions)
    finally:
        files.unpersist()
        events.unpersist()


def _write_batch(
    state: VersionedParts,
    stored: DataFrame,
    events: DataFrame,
    latest: int,
    batch_id: int,
    sessions_dir: str,
    gap_ms: int,
    delay_ms: int,
    output_partitions: int | None,
) -> None:
    """Merge a batch's events into the open sessions; write those closed by the ``latest`` time and keep the others."""
    # Lines to come are later than the next watermark less the gap. They cannot reach a session that ended a gap before.
    bound = latest - delay_ms - 2 * gap_ms
    closed = F.col("end_ms") <= bound if bound >= LONG_MIN else F.lit(False)
    sessions = merge_spans(stored.unionByName(events), ["sid"], gap_ms=gap_ms, **_SPAN)
    rows = sessions.select("*", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), closed.alias("closed"))
    if output_partitions is not None:
        rows = rows.coalesce(output_partitions)
    folder = state.new_folder()
    rows.write.partitionBy("closed").parquet(folder)
    _publish_closed(state.spark, f"{folder}/closed=true", sessions_dir, batch_id)
    state.publish(batch_id, {"open": f"{folder}/closed=false"})


def start_stream_sessionize(
    spark: SparkSession,
    source_dir: str,
    sessions_dir: str,
    checkpoint_dir: str,
    *,
    gap_ms: int = DEFAULT_GAP_MS,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    late_by_file: bool = False,
    output_partitions: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Sessionize good lines of arriving log files into a parquet sessions table.

    Bad lines are dropped. Output: ``sid, start_ms, end_ms, event_count,
    duration_ms``, written once per closed session (``read_ingested`` reads the table).
    Which lines are late depends on how files are grouped into batches:
    ``max_files_per_trigger=1`` makes every file its own batch, the default takes all
    that has arrived. With ``late_by_file`` it does not: each file counts as a batch of its own, by
    name inside a micro-batch, so that one micro-batch can take many small files.
    ``output_partitions`` sets how many files each micro-batch adds at most, which keeps small batches from leaving many small files. ``sessions_dir`` and
    ``checkpoint_dir`` must be in the same store.
    """
    require_positive("gap_ms", gap_ms)
    if delay_ms < 0:
        raise ValueError("delay_ms must not be negative")
    state = _open_sessions(spark, checkpoint_dir)
    if _FINISHED in state.parts():
        raise ValueError(f"the sessions of {checkpoint_dir} are finished; later files need a new table")
    make_folder(spark, sessions_dir)
    lines = read_line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    writer = lines.writeStream.foreachBatch(
        lambda batch, number: _add_batch(state, batch, number, sessions_dir, gap_ms, delay_ms, output_partitions, late_by_file)
    )
    return apply_trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()


def finish_stream_sessions(spark: SparkSession, sessions_dir: str, checkpoint_dir: str) -> None:
    """Write the sessions that are still open, when the stream has stopped and no more files will come.

    Doing it again changes nothing, and the stream cannot be started again on this table.
    """
    state = _open_sessions(spark, checkpoint_dir)
    parts = state.parts()
    if not parts or _FINISHED in parts:
        return
    last = max(state.versions()) + 1
    folder = state.new_folder()
    state.read([parts["open"]], f"{_OPEN}, duration_ms long").write.parquet(folder)
    _publish_closed(spark, folder, sessions_dir, last)
    state.publish(last, {_FINISHED: parts["open"]})


def _partitions(state_partitions: int | None) -> dict[str, str]:
    if state_partitions is None:
        return {}
    if state_partitions < 1:
        raise ValueError("state_partitions must be at least 1")
    return {"spark.sql.shuffle.partitions": str(state_partitions)}


@contextmanager
def _session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply settings while a query starts, then restore the session's values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_stream_bucket_stats(
    spark: SparkSession,
    sessions_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    *,
    width_ms: int = DEFAULT_WIDTH_MS,
    state_partitions: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the duration-bucket report of a growing sessions table up to date.

    Every micro-batch writes the whole report into a folder of its own, and
    ``read_stream_report`` reads the newest complete one, so a reader never meets
    a half-written report. Of the folders written since the query started the
    last ``KEPT_REPORTS`` stay. The result equals the batch report over the
    sessions read so far, whatever the batches.
    """
    require_positive("width_ms", width_ms)
    # Each batch of sessions is a folder of its own; its name is not part of the data.
    sessions = spark.readStream.schema(SESSION_SCHEMA).option("recursiveFileLookup", "true").parquet(sessions_dir)
    report = session_report(sessions, width_ms=width_ms)
    written: list[str] = []

    def write_report(batch: DataFrame, batch_id: int) -> None:
        target = f"{report_dir.rstrip('/')}/batch-{batch_id:012d}"
        batch.write.mode("overwrite").parquet(target)
        written.append(target)
        if len(written) > KEPT_REPORTS:
            remove_folder(spark, written.pop(0))

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(write_report)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _session_conf(spark, _partitions(state_partitions)):
        return apply_trigger(writer, available_now, processing_time).start()


def read_stream_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The newest complete report that ``start_stream_bucket_stats`` wrote under ``report_dir``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{report_dir.rstrip('/')}/batch-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    complete = [mark.getPath().getParent().toString() for mark in found or []]
    if not complete:
        raise FileNotFoundError(f"no complete report in {report_dir}")
    return spark.read.parquet(max(complete))


@dataclass
class SessionStatsStream:
    """Locations of the streaming job's tables and checkpoints under one folder."""

    root: str

    @property
    def sessions_dir(self) -> str:
        return f"{self.root}/sessions"

    @property
    def report_dir(self) -> str:
        return f"{self.root}/report"

    @property
    def sessions_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/sessions"

    @property
    def report_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/report"


def run_session_stats_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    *,
    gap_ms: int = DEFAULT_GAP_MS,
    width_ms: int = DEFAULT_WIDTH_MS,
    delay_ms: int = DEFAULT_DELAY_MS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    late_by_file: bool = False,
    state_partitions: int | None = None,
    output_partitions: int | None = None,
    available_now: bool = False,
    end_of_log: bool = False,
    processing_time: str | None = None,
) -> tuple[SessionStatsStream, list[StreamingQuery]]:
    """The whole streaming job: follow a log folder, write closed sessions to a
    table and keep the duration report current from that table.

    With ``available_now`` both stages drain what has arrived and stop, the
    sessions stage first; otherwise both run continuously. Restarting with
    the same ``work_dir`` resumes from the checkpoints. ``end_of_log``, with
    ``available_now``, also reports the sessions still open: no more files will come.
    """
    if end_of_log and not available_now:
        raise ValueError("end_of_log needs available_now")
    layout = SessionStatsStream(work_dir.rstrip("/"))
    first = start_stream_sessionize(
        spark,
        source_dir,
        layout.sessions_dir,
        layout.sessions_checkpoint,
        gap_ms=gap_ms,
        delay_ms=delay_ms,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
        late_by_file=late_by_file,
        output_partitions=output_partitions,
        available_now=available_now,
        processing_time=processing_time,
    )
    if available_now:
        first.awaitTermination()
        if first.exception() is not None:
            raise first.exception()
        if end_of_log:
            finish_stream_sessions(spark, layout.sessions_dir, layout.sessions_checkpoint)
    second = start_stream_bucket_stats(
        spark,
        layout.sessions_dir,
        layout.report_dir,
        layout.report_checkpoint,
        width_ms=width_ms,
        state_partitions=state_partitions,
        available_now=available_now,
        processing_time=processing_time,
    )
    if available_now:
        second.awaitTermination()
    return layout, [first, second]


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m sessionlens.streaming.sessions SOURCE WORK [--trigger "1 minute"]``.

    Runs the whole streaming job until stopped; ``--available-now`` drains the
    files that have arrived and exits.
    """
    import argparse

    parser = argparse.ArgumentParser(description="Keep the session report of arriving log files current.")
    parser.add_argument("source_dir")
    parser.add_argument("work_dir")
    parser.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    parser.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--end-of-log", action="store_true", help="with --available-now: report open sessions too, no more files will come")
    parser.add_argument("--gap-ms", type=int, default=DEFAULT_GAP_MS)
    parser.add_argument("--width-ms", type=int, default=DEFAULT_WIDTH_MS)
    parser.add_argument("--delay-ms", type=int, default=DEFAULT_DELAY_MS)
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--state-partitions", type=int, default=None)
    parser.add_argument("--output-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("session-stats-stream").getOrCreate()
    _, queries = run_session_stats_stream(
        spark,
        args.source_dir,
        args.work_dir,
        gap_ms=args.gap_ms,
        width_ms=args.width_ms,
        delay_ms=args.delay_ms,
        max_files_per_trigger=args.max_files_per_trigger,
        state_partitions=args.state_partitions,
        output_partitions=args.output_partitions,
        available_now=args.available_now,
        end_of_log=args.end_of_log,
        processing_time=None if args.available_now else args.trigger,
    )
    if not args.available_now:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
