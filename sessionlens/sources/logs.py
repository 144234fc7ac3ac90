"""Search logs as raw lines, as text fields, as typed rows, and back to text.

Raw lines are ``(file, line_no, line)``. They come either from a table that
already holds them or from a folder of log files (``read_log_files``). Lines
are split at every tab with no quote handling, so double quotes, leading and
trailing spaces and any Unicode pass through verbatim.

Bad lines (see ``functions.lines``) are handled by a policy:

* ``"fail"`` raises on the first bad line met while the result is computed;
* ``"drop"`` leaves bad lines out;
* ``"null"`` keeps every line, nulls what does not parse and flags it.

The policy is a filter over the line text itself, so which rows are kept
never depends on which columns a caller selects afterwards.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.lines import bad_reason, field, is_good, n_fields, parsed_time, split_fields
from sessionlens.operators.skew import DEFAULT_MIN_ROWS, HotKeys, hot_keys
from sessionlens.sources.tables import folder_exists, remove_folder, scratch_path

POLICIES = ("fail", "drop", "null")
MAX_BROADCAST_FILES = 100_000  # one short row per file part goes to every executor


def read_log_files(spark: SparkSession, path: str, *, keep: bool = False) -> DataFrame:
    """Raw lines of every log file under ``path``: ``file, line_no, line``.

    Files are headerless tab-separated text with no quote character. ``file``
    is the path relative to ``path``; ``line_no`` is 1-based. A large file is
    read in parts by several tasks: a line's number is its place in its part
    plus the number of lines in earlier parts, which a first pass counts. Only
    ``\\n`` ends a line, a carriage return is ordinary text; a final line break does
    not start an extra line.

    Opening a small file costs more than reading it. With ``keep`` every file is opened once, now,
    and its lines are kept as Parquet in the session's scratch folder for all later passes.
    """
    root = path.rstrip("/")
    text = spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
    # Row ids are consecutive inside a part, as both passes read the same parts.
    placed = text.select(
        _relative_name(root).alias("file"),
        F.input_file_block_start().alias("_sl_part"),
        F.monotonically_increasing_id().alias("_sl_row"),
        F.col("value").alias("line"),
    )
    if keep:
        kept = scratch_path(spark, "log-lines")
        placed.write.parquet(kept)
        placed = spark.read.schema(placed.schema).parquet(kept)
    parts = placed.groupBy("file", "_sl_part").agg(F.min("_sl_row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("_sl_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    shifts = parts.select("file", "_sl_part", (before - F.col("first") + 1).alias("_sl_shift"))
    if len(text._jdf.inputFiles()) <= MAX_BROADCAST_FILES:
        shifts = F.broadcast(shifts)
    # Every part has a row in ``shifts``. As an outer join it is left out of plans that need no line numbers.
    return placed.join(shifts, ["file", "_sl_part"], "left").select(
        "file", (F.col("_sl_row") + F.col("_sl_shift")).alias("line_no"), "line"
    )


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """Explode whole-file rows (``value`` plus the file's path) into numbered lines.

    Works on batch and streaming reads of ``text(..., wholetext=True)``.
    """
    relative = _relative_name(root)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(relative.alias("file"), F.posexplode(lines).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def _relative_name(root: str) -> Column:
    """The path of the file being read, relative to ``root``.

    Spark reports a file as a URI ("file:/x", "file:///x", "hdfs://nn/x"), so
    the scheme, the authority and the root folder are dropped.
    """
    root_prefix = r"\A[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?\Q" + _root_path(root) + r"\E/"
    full = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(full, root_prefix, "")


def _root_path(root: str) -> str:
    """The path part of a folder given as a plain path or a URI, without a final slash."""
    if "://" in root or root.startswith("file:"):
        path = urlparse(root).path
    else:
        path = os.path.abspath(root)
    return path.rstrip("/")


_FIELDS = "_sl_fields"


def _with_fields(lines: DataFrame, line: str) -> DataFrame:
    """Split each line once; later expressions read the fields from the array."""
    return lines.withColumn(_FIELDS, split_fields(F.col(line)))


def scan_log(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """Text fields of each line, untyped: ``..., sid, time, words, n_fields``.

    Fields 1 to 3 are kept verbatim as strings; an empty or absent field is
    null; fields after the third are ignored. ``n_fields`` is the number of
    tabs plus one. Other columns of ``lines`` (such as ``file, line_no``) are
    kept in front.
    """
    text, arr = F.col(line), F.col(_FIELDS)
    keep = [c for c in lines.columns if c != line]
    return _with_fields(lines, line).select(
        *keep,
        field(text, 1, fields=arr).alias("sid"),
        field(text, 2, fields=arr).alias("time"),
        field(text, 3, fields=arr).alias("words"),
        n_fields(text, fields=arr).alias("n_fields"),
    )


def _fail_message(lines: DataFrame, line: str, reason: Column) -> Column:
    where = [F.col(c).cast("string") for c in ("file", "line_no") if c in lines.columns]
    place = F.concat_ws(":", *where) if where else F.col(line)
    return F.concat(F.lit("bad log line "), place, F.lit(" ("), reason, F.lit(")"))


def parse_log(lines: DataFrame, *, on_error: str = "fail", line: str = "line") -> DataFrame:
    """Typed rows ``..., sid string, time long, words string`` under a bad-line policy.

    With ``on_error="null"`` every line is kept, ``time`` is null unless it is
    valid, and a boolean ``bad`` column flags lines with the wrong field count
    or an invalid time.
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}, got {on_error!r}")
    text, arr = F.col(line), F.col(_FIELDS)
    keep = [c for c in lines.columns if c != line]
    typed = [
        field(text, 1, fields=arr).alias("sid"),
        parsed_time(field(text, 2, fields=arr)).alias("time"),
        field(text, 3, fields=arr).alias("words"),
    ]
    reason = bad_reason(text, fields=arr)
    split = _with_fields(lines, line)
    if on_error == "null":
        return split.select(*keep, *typed, reason.isNotNull().alias("bad"))
    if on_error == "drop":
        return split.where(is_good(text, fields=arr)).select(*keep, *typed)
    checked = split.where(
        F.when(reason.isNotNull(), F.raise_error(_fail_message(lines, line, reason))).otherwise(
            F.lit(True)
        )
    )
    return checked.select(*keep, *typed)


def bad_lines(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """The lines that cannot be loaded, text unchanged, with a ``reason``.

    Together with ``parse_log(on_error="drop")`` this holds every line once.
    """
    reason = bad_reason(F.col(line), fields=F.col(_FIELDS))
    return (
        _with_fields(lines, line)
        .where(~is_good(F.col(line), fields=F.col(_FIELDS)))
        .select(*lines.columns, reason.alias("reason"))
    )


def line_hot_keys(lines: DataFrame, *, line: str = "line", min_rows: int = DEFAULT_MIN_ROWS) -> HotKeys:
    """Hot sids of raw log lines, estimated from a sample of the raw lines.

    Only the sampled lines are split, so the estimate costs a scan of the
    line column, not a parse of every line. Bad lines count too, which only
    makes the estimate a little higher.
    """
    return hot_keys(lines, "sid", key_expr=field(F.col(line), 1), min_rows=min_rows)


def tsv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the columns as text joined by single tabs.

    A null becomes an empty field; nothing is quoted, escaped or trimmed.
    """
    cols = list(columns or df.columns)
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(F.concat_ws("\t", *text).alias("line"))


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    mode: str = "errorifexists",
) -> None:
    """Write rows as tab-separated text part files (see ``tsv_lines``).

    The default mode fails if ``path`` already exists.
    """
    tsv_lines(df, columns).write.mode(mode).text(path)


def write_named_files(lines: DataFrame, path: str, *, file: str, order: Sequence[str]) -> list[str]:
    """Write ``line`` as one text file per value of ``file``, in ``order``; returns the values, sorted.

    ``path`` must not exist yet. A value is the file's path under it, so it may hold folders. As a
    file has one writer, each is sorted and written by one task, on disk if memory is short, and
    different files are written in parallel.
    """
    spark = lines.sparkSession
    if folder_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    written = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex}"  # beside it, as files cannot be moved between stores
    placed = lines.repartition(file).sortWithinPartitions(file, *order).select(F.col(file).alias("file"), "line")
    placed.write.partitionBy("file").text(written, lineSep="\n")
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    store = to_path(written).getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(to_path(path))
    folders = {unquote(s.getPath().getName())[len("file=") :]: s.getPath() for s in store.listStatus(to_path(written)) if s.isDirectory()}
    for name, folder in folders.items():
        (part,) = store.listStatus(folder)
        target = to_path(f"{path.rstrip('/')}/{name}")
        store.mkdirs(target.getParent())
        if not store.rename(part.getPath(), target):
            raise OSError(f"could not move {part.getPath()} to {target}")
    remove_folder(spark, written)
    return sorted(folders)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of written part files, as a single ``line`` column."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
