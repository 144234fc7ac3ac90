"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept and is written out before
the next begins, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.decontamination import drop_contaminated
from sessionlens.llm.jaccard_join import keep_one_of_each_class
from sessionlens.llm.line_dedup import drop_boilerplate_lines
from sessionlens.llm.quality_rules import keep_good_texts
from sessionlens.llm.queries import pack_by_tokens, tokenizer_file
from sessionlens.llm.tables import saved
from sessionlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the weighed votes of all rules reject."""
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's boilerplate lines out of its documents; ``n_chars`` follows the text."""
    clean = drop_boilerplate_lines(docs, host="source")
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document, whole, in training sequences of 1,024 tokens."""
    return pack_by_tokens(docs, tokenizer_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``; returns the places in the sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
