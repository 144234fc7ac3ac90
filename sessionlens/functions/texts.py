"""Query texts compared regardless of case, spacing, how accents are encoded, and typing errors."""

from __future__ import annotations

from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

# Any odd base has an inverse in 64-bit arithmetic.
HASH_BASE = 0x9E3779B97F4A7C15


@F.pandas_udf(StringType())
def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: normalize("NFC", normalize("NFD", text).casefold()), na_action="ignore")


def folded_text(text: Column) -> Column:
    """``text`` in full Unicode case folding and composed form (NFC), with single spaces and none outside.

    Spark has neither case folding nor normal forms, so texts beyond ASCII go through Python in
    batches. All others are only lower-cased. Null stays null.
    """
    is_ascii = text.rlike(r"\A[\x00-\x7F]*\z")
    folded = F.when(is_ascii, F.lower(text)).otherwise(_fold(F.when(~is_ascii, text)))
    return F.btrim(F.regexp_replace(folded, r"\p{IsWhite_Space}+", " "))


def _one_left_out(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(codes), HASH_BASE, np.uint64)
    powers[:1] = 1
    ends = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(powers), dtype=np.uint64)])
    # What follows the character left out moves one place forward.
    shorter = ends[:-1] + (ends[-1] - ends[1:]) * np.uint64(pow(HASH_BASE, -1, 1 << 64))
    return np.unique(np.append(shorter, ends[-1])).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def typing_error_keys(texts: pd.Series) -> pd.Series:
    """Hashes of a text and of all that remains of it when one character is left out; null for null.

    Two texts that are one typing error apart have a hash in common. Few others do, as the texts
    behind one hash differ in a single place. All hashes of a text take time that grows with its length.
    """
    return texts.map(_one_left_out, na_action="ignore")


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether one character added, left out or replaced, or two neighbours swapped, turn ``a`` into ``b``.

    Only what follows the first difference is compared, so the time grows with the length of the texts.
    """
    differs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differs, True).cast("int")
    rest = lambda text, skipped: F.substring(text, at + skipped, F.length(text))
    one = lambda text, skipped: F.substring(text, at + skipped, F.lit(1))
    swapped = (one(a, 0) == one(b, 1)) & (one(a, 1) == one(b, 0)) & (rest(a, 2) == rest(b, 2))
    return (
        F.when(a == b, False)
        .when(F.length(a) == F.length(b), (rest(a, 1) == rest(b, 1)) | swapped)
        .when(F.length(a) == F.length(b) + 1, rest(a, 1) == rest(b, 0))
        .when(F.length(a) + 1 == F.length(b), rest(a, 0) == rest(b, 1))
        .otherwise(False)
    )
