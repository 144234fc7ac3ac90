"""Named parquet tables in a folder, and adapters to the search-log shape.

A data folder holds one parquet dataset per table, named ``<table>.parquet``.
Reading selects columns lazily, so Spark prunes the scan to the columns a
query uses and pushes its filters into the parquet reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sessionlens.functions.times import millis


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def events_as_log(events: DataFrame) -> DataFrame:
    """Generic event rows in the search-log shape ``user_id, time``.

    ``time`` is ``ts`` as whole milliseconds since 1970-01-01, read as UTC
    wall-clock time with no time-zone shift and truncated.
    """
    return events.select("user_id", millis(events, "ts").alias("time"))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode if missing.

    Jobs that must materialise output (sinks, quarantine tables, streaming
    checkpoints, ``DataFrame.checkpoint``) write under ``spark.checkpoint.dir``,
    which a cluster points at shared storage. Only a local-mode session without
    that setting gets a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        import tempfile

        base = tempfile.mkdtemp(prefix="sessionlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that Spark would write it to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` with its parents if it is not there."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder that the caller wrote in this run its final name, in the same store."""
    source, to = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, target))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, to):
        raise OSError(f"could not move {path} to {target}")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file that appears under its name only when it is complete."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    hidden, target = to_path(f"{path}.new"), to_path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(hidden, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not store.rename(hidden, target):
        raise OSError(f"could not write {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    source = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = source.getFileSystem(spark._jsc.hadoopConfiguration()).open(source)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
