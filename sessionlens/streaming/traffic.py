"""A live table of searches and users per hour and per day, kept current while log files arrive.

Users are counted by sketches of fixed size that can be merged, so an hour costs the same
however busy it was, and a day's users follow from its hours. Late lines are added to their hour
whenever they come. A micro-batch rewrites only the days that it has lines for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionlens.functions.times import MS_PER_DAY, MS_PER_HOUR, bucket_floor
from sessionlens.sources.logs import parse_log
from sessionlens.sources.versions import VersionedParts
from sessionlens.streaming.logs import apply_trigger, read_line_stream

HOURS = "hour_ms long, searches long, users binary"
SKETCH_BITS = 14  # a standard error of 0.8 %
LAST_DAY_MS = 130 * 365 * MS_PER_DAY  # about the year 2100


def add_to_traffic(table: VersionedParts, lines: DataFrame, version: int) -> None:
    """Publish ``version``: the latest version below it with the good lines of ``lines`` added.

    Adding the same lines under the same number again gives the same table. Days before 1970 and
    after 2100, from broken clocks, are stored in one place.
    """
    good = parse_log(lines, on_error="drop").groupBy(bucket_floor("time", MS_PER_HOUR).alias("hour_ms"))
    fresh = good.agg(F.count(F.lit(1)).alias("searches"), F.hll_sketch_agg("sid", SKETCH_BITS).alias("users")).persist()
    try:
        day = bucket_floor("hour_ms", MS_PER_DAY)
        part = F.when(day.between(0, LAST_DAY_MS), day).otherwise(-1).alias("part")
        days = [r.part for r in fresh.select(part).distinct().collect()]
        if days:
            stored = table.parts(before=version)
            old = table.read([stored[str(d)] for d in days if str(d) in stored], HOURS)
            both = old.unionByName(fresh).groupBy("hour_ms")
            hours = both.agg(F.sum("searches").alias("searches"), F.hll_union_agg("users").alias("users"))
            table.publish(version, table.write(hours.select("*", part), days, order="hour_ms"))
    finally:
        fresh.unpersist()


def read_traffic(spark: SparkSession, table_dir: str) -> DataFrame:
    """``span_ms, start_ms, searches, sids`` of every hour and day with a search; ``sids`` is an estimate."""
    table = VersionedParts(spark, table_dir)
    hours = table.read(list(table.parts().values()), HOURS)
    days = hours.groupBy(bucket_floor("hour_ms", MS_PER_DAY).alias("start_ms")).agg(
        F.sum("searches").alias("searches"), F.hll_union_agg("users").alias("users")
    )
    spans = hours.select(F.lit(MS_PER_HOUR).cast("long").alias("span_ms"), F.col("hour_ms").alias("start_ms"), "searches", "users")
    both = spans.unionByName(days.withColumn("span_ms", F.lit(MS_PER_DAY).cast("long")))
    return both.select("span_ms", "start_ms", "searches", F.hll_sketch_estimate("users").alias("sids"))


def start_traffic(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Follow ``source_dir``, with files of any size, and bring the table up to date after every micro-batch."""
    table = VersionedParts(spark, table_dir)
    lines = read_line_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    writer = lines.select("line").writeStream.foreachBatch(lambda batch, number: add_to_traffic(table, batch, number))
    return apply_trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, processing_time).start()
