"""A copy of the search log for outside researchers, with new session ids and without rare query texts.

New ids are keyed hashes. The key is drawn at random for each release, lives in the job's memory
only and is never part of a query plan, which Spark may log. So nobody can compute an old id's
new one afterwards, and no table links the two. A query text stays if enough users searched for it.
"""

from __future__ import annotations

import argparse
import secrets
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionlens.functions.texts import folded_text
from sessionlens.sources.logs import read_tsv_lines, scan_log, write_tsv
from sessionlens.sources.tables import read_table, scratch_path

MIN_USERS = 5


def _new_ids(sid: Column, key: bytes) -> Column:
    @F.pandas_udf(StringType())
    def replace(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: blake2b(i.encode(), key=key, digest_size=16).hexdigest(), na_action="ignore")

    return replace(sid)


def release_log(log: DataFrame, path: str, min_users: int = MIN_USERS) -> None:
    """Write one line ``sid TAB time TAB words`` per row of ``log`` to the new folder ``path``.

    Equal ids get equal new ids, different ones different ids; times stay. ``words`` is the query
    text without differences in case, spacing and accent encoding. It is empty unless at least
    ``min_users`` different users searched for it. Nulls become empty fields.
    """
    texts = log.select("sid", "time", folded_text(F.col("words")).alias("words"))
    users = texts.where(F.col("sid").isNotNull() & (F.col("words") != "")).select("words", "sid").distinct()
    common = users.groupBy("words").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_users)
    marked = texts.join(common, "words", "left")
    words = F.when(F.col("users").isNotNull(), F.col("words")).alias("words")
    write_tsv(marked.select(_new_ids(F.col("sid"), secrets.token_bytes(32)).alias("sid"), "time", words), path)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """``sid, time, words`` of a written release; empty fields are null."""
    return scan_log(read_tsv_lines(spark, path)).select("sid", F.col("time").cast("long").alias("time"), "words")


def released_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release the search log into a fresh folder and return it as read back."""
    path = scratch_path(spark, "log-release")
    release_log(read_table(spark, base_dir, "query_log"), path)
    return read_release(spark, path)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m sessionlens.plans.releases LOG RELEASE``."""
    parser = argparse.ArgumentParser(description="Write a copy of the search log that names no user and no rare query.")
    parser.add_argument("log", help="Parquet table with sid, time and words")
    parser.add_argument("release", help="a folder that does not exist yet")
    parser.add_argument("--min-users", type=int, default=MIN_USERS)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("log-release").getOrCreate()
    release_log(spark.read.parquet(args.log), args.release, args.min_users)


if __name__ == "__main__":
    main()
