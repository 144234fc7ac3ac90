"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.compression import compression_score, train_compression_model
from sessionlens.llm.decontamination import find_benchmark_passages
from sessionlens.llm.jaccard_join import near_duplicate_classes
from sessionlens.llm.line_dedup import drop_boilerplate_lines
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.quality_rules import quality_report
from sessionlens.llm.ranking import rank_documents
from sessionlens.llm.sharding import shard_documents
from sessionlens.llm.suffix_dedup import remove_repeated_passages
from sessionlens.llm.tables import held_out, saved
from sessionlens.llm.token_counts import token_count
from sessionlens.llm.toxicity import toxicity_score, train_toxicity_model
from sessionlens.llm.url_rules import apply_url_rules, rules_table
from sessionlens.sources.tables import read_table

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def tokenizer_file() -> str:
    """The tokenizer of the training runs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by ``URL_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules_table(pages, URL_RULES)).drop("url")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and its verdict by weak supervision."""
    return quality_report(read_table(spark, data_dir, "documents"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by compression, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_compression_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), compression_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and in tokens of the tokenizer file in ``TOKENIZER_DIR``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer_file()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 1024)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and the number of lines dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, host="source", dropped="n_dropped")


def _words() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")


def _pack(items: DataFrame, capacity: int, size: str = "words") -> DataFrame:
    return pack_documents(items, doc_id="doc_id", size=size, source="source", cluster="cluster", capacity=capacity)


def pack_by_tokens(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Documents without near duplicates packed into sequences of at most ``capacity`` tokens.

    Tokens are those of the file ``tokenizer``; null and empty texts have none. Texts that are equal
    up to case, punctuation and spacing form a duplicate cluster.
    """
    plain = F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " "))
    tokens = token_count(docs.sparkSession, F.coalesce("text", F.lit("")), tokenizer)
    items = docs.select("doc_id", "source", tokens.alias("tokens"), F.xxhash64(plain).alias("cluster"))
    return _pack(items, capacity, size="tokens")


def pack_apart(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Documents packed into sequences of at most ``capacity`` words, near duplicates never in the same one."""
    rows = saved(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), "packing-texts")
    classes = near_duplicate_classes(rows, doc_id="row").select(F.col("doc_id").alias("row"), F.col("class_id").alias("cluster"))
    return _pack(rows.select("row", "doc_id", "source", _words()).join(classes, "row"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 words."""
    return pack_apart(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its number of edits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents hold."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("removed")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return rank_documents(docs, read_table(spark, data_dir, "benchmark"), k=10)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 of near equal size, and its place there."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
