"""Streaming reads of arriving log files and exactly-once typed ingest.

New files under a folder are picked up in arrival (modification time) order;
``max_files_per_trigger=1`` makes each file its own micro-batch. A batch has a
fixed cost, so many small files are better limited by ``max_bytes_per_trigger``. Every file
is split into numbered lines exactly as the batch reader does, so stream and
batch agree line for line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sessionlens.sources.logs import bad_lines, file_lines, parse_log


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _file_stream(spark: SparkSession, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """A reader of arriving files whose micro-batches end at a number of files or at about ``max_bytes``.

    Spark looks up every file of a batch again, by default in a task of its own. Unless the session says
    otherwise, a few tasks per core share them. Running streams read this setting from the session, so it stays.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    if max_files is not None and max_bytes is not None:
        raise ValueError("limit a micro-batch by files or by bytes, not both")
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader


def read_log_stream(
    spark: SparkSession, source_dir: str, *, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw lines ``file, line_no, line`` from files arriving under ``source_dir``."""
    reader = _file_stream(spark, max_files_per_trigger, max_bytes_per_trigger)
    return file_lines(reader.text(source_dir.rstrip("/"), wholetext=True), source_dir)


def read_line_stream(
    spark: SparkSession, source_dir: str, *, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of lines: ``line`` and the ``uri`` of its file, not numbered; several tasks read one large file."""
    reader = _file_stream(spark, max_files_per_trigger, max_bytes_per_trigger)
    text = reader.text(source_dir.rstrip("/"), lineSep="\n")
    return text.select(F.col("value").alias("line"), F.input_file_name().alias("uri"))


def apply_trigger(writer, available_now: bool, processing_time: str | None):
    """``available_now`` drains what has arrived and stops; otherwise run continuously."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_log_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append good lines to a typed parquet table and bad lines to a quarantine table.

    Each micro-batch writes into a folder named by its batch id in both
    tables, replacing it if it exists. A batch that is re-run after a failure
    or a restart (the checkpoint records which files form it) therefore
    rewrites the same folders: no file is lost or loaded twice. Readers use
    ``read_ingested``.
    """
    lines = read_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    table = table_dir.rstrip("/")
    quarantine = quarantine_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parse_log(batch, on_error="drop").write.mode("overwrite").parquet(
                f"{table}/batch_id={batch_id}"
            )
            bad_lines(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        lines.writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return apply_trigger(writer, available_now, processing_time).start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table without its batch-id folder column."""
    return spark.read.parquet(table_dir).drop("batch_id")
