"""File-to-file batch jobs: a folder of search logs in, a text report out.

``run_session_stats_job`` reads every log file under an input folder, loads
the good lines with types, quarantines the bad ones (file, line number,
reason), sessionizes per sid and writes the per-duration-bucket report as
tab-separated text, sorted by bucket. ``run_int_median_job`` is the scripted
variant: a bucket width in seconds, the integer median before the variance
and min and max as doubles.

Both refuse to write into a folder that already exists (the report is
written first, so an existing report folder stops the job before anything is
written) and return the report as read back from the written text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sessionlens.functions.times import MS_PER_SECOND, require_positive
from sessionlens.operators.sessions import DEFAULT_GAP_MS, sessionize
from sessionlens.operators.stats import DEFAULT_WIDTH_MS, int_median_report, session_report
from sessionlens.sources.logs import bad_lines, line_hot_keys, parse_log, read_log_files, write_tsv
from sessionlens.sources.tables import folder_exists

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("bucket_ms", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("min", T.LongType()),
        T.StructField("max", T.LongType()),
    ]
)

INT_MEDIAN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("bucket_ms", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("median", T.LongType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def default_quarantine_path(output_path: str) -> str:
    return output_path.rstrip("/") + "_bad_lines"


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written report, typed by ``schema`` (tab-separated, no header, no quoting)."""
    return spark.read.schema(schema).csv(path, sep="\t", quote="", header=False, mode="FAILFAST")


def _run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None,
    gap_ms: int,
    build,
    schema: T.StructType,
) -> DataFrame:
    quarantine_path = quarantine_path or default_quarantine_path(output_path)
    for path in (output_path, quarantine_path):
        if folder_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")
    lines = read_log_files(spark, input_path, keep=True)
    good = parse_log(lines, on_error="drop")
    sessions = sessionize(good, key="sid", time="time", gap_ms=gap_ms, hot=line_hot_keys(lines))
    report = build(sessions).orderBy("bucket_ms")
    write_tsv(report, output_path, schema.fieldNames())
    bad_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return read_report(spark, output_path, schema)


def run_session_stats_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
    width_ms: int = DEFAULT_WIDTH_MS,
) -> DataFrame:
    """Log folder to report: ``bucket_ms, count, average, variance, median, min, max``.

    Bad lines go to a parquet quarantine table (``file, line_no, line,
    reason``), by default next to the report as ``<output>_bad_lines``.
    """
    require_positive("gap_ms", gap_ms)
    require_positive("width_ms", width_ms)
    return _run(
        spark,
        input_path,
        output_path,
        quarantine_path,
        gap_ms,
        lambda s: session_report(s, width_ms=width_ms),
        REPORT_SCHEMA,
    )


def run_int_median_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    width_s: int = 10,
    quarantine_path: str | None = None,
    gap_ms: int = DEFAULT_GAP_MS,
) -> DataFrame:
    """The scripted job: buckets ``width_s`` seconds wide, written as
    ``bucket_ms, count, average, median, variance, min, max`` with an integer
    median and min and max as doubles."""
    require_positive("width_s", width_s)
    width_ms = width_s * MS_PER_SECOND
    return _run(
        spark,
        input_path,
        output_path,
        quarantine_path,
        gap_ms,
        lambda s: int_median_report(s, width_ms=width_ms),
        INT_MEDIAN_REPORT_SCHEMA,
    )


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m sessionlens.plans.jobs INPUT OUTPUT [--width-s N] [--int-median]``."""
    parser = argparse.ArgumentParser(description="Session statistics from a folder of search logs.")
    parser.add_argument("input_path")
    parser.add_argument("output_path")
    parser.add_argument("--width-s", type=int, default=10, help="bucket width in seconds")
    parser.add_argument("--gap-ms", type=int, default=DEFAULT_GAP_MS, help="session gap in ms")
    parser.add_argument("--int-median", action="store_true", help="the scripted report shape")
    parser.add_argument("--quarantine", default=None, help="folder for bad lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("session-stats").getOrCreate()
    if args.int_median:
        run_int_median_job(
            spark,
            args.input_path,
            args.output_path,
            width_s=args.width_s,
            quarantine_path=args.quarantine,
            gap_ms=args.gap_ms,
        )
    else:
        run_session_stats_job(
            spark,
            args.input_path,
            args.output_path,
            quarantine_path=args.quarantine,
            gap_ms=args.gap_ms,
            width_ms=args.width_s * MS_PER_SECOND,
        )


if __name__ == "__main__":
    main()
