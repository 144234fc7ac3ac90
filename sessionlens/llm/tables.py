"""Saved intermediate tables, free column names and bounded labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.sources.tables import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the session's shared checkpoint folder, and reread.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def column(name: str) -> Column:
    """The column with exactly this name, also when the name holds dots or backquotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """True for the documents whose labels no model may learn from.

    The fold is the CRC-32 of the id's decimal text modulo ``folds``; a null id is held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str,
    per_class: dict[int, int],
    max_bytes: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """A bounded training sample ``(id, text, label)``, saved as a small table.

    Takes at most ``per_class[c]`` labelled documents of each class ``c``, in
    the order of a hash of their id, never from the held-out fold and never
    with over ``max_bytes`` of text. Only the chosen ids, whose number those
    bounds fix, are sent to all executors.
    """
    usable = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where(
        ~held_out(F.col("id"))
    )
    chosen = None
    for value, most in per_class.items():
        one = usable.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most)
        chosen = one if chosen is None else chosen.unionByName(one)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(
        F.octet_length("text") <= max_bytes
    )
    return saved(texts.join(F.broadcast(chosen), "id"), "labelled-sample")
