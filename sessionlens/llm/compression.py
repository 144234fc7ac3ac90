"""Quality scores from compression with two dictionaries.

One Zstandard dictionary is built from good labelled text and one from bad. A
text resembles the class whose dictionary compresses it better. The difference
of the two compressed sizes, divided by their sum, is calibrated to a
probability with labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.calibration import fit_logistic, logistic
from sessionlens.llm.tables import labelled_sample

CHUNK_BYTES = 4096
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights that turn a text's compressed sizes into log-odds."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def compressed_sizes(text: str | None, good: bytes, bad: bytes) -> tuple[float, float]:
    """The normalised size difference and how far the text compresses at all.

    The first value is (bad size - good size) / (bad size + good size). The
    second is the logarithm of the smaller size over the text's own size,
    which is low for text that repeats itself, whichever dictionary is used.
    Both are 0 for a null or empty text.

    The text is compressed in pieces of ``CHUNK_BYTES``, all of them counted,
    so a long text leans on the dictionaries as much as a short one.
    """
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0, 0.0
    by_good, by_bad = _compressor(good), _compressor(bad)
    g = b = 0
    for start in range(0, len(data), CHUNK_BYTES):
        piece = data[start : start + CHUNK_BYTES]
        g += len(by_good.compress(piece))
        b += len(by_bad.compress(piece))
    return (b - g) / (b + g), math.log(min(1.0, min(g, b) / len(data)))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary trained on pieces of the texts; their plain content where they are too few to train on."""
    pieces = [t[i : i + 2048].encode("utf-8", "replace") for t in texts for i in range(0, len(t), 2048)]
    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(pieces)[-size:] or b"\n"


def train_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    per_class: int = 2000,
    max_bytes: int = 32_768,
    dictionary_bytes: int = 112_640,
) -> CompressionModel:
    """Fit the model on at most ``per_class`` labelled texts a class, each of at most ``max_bytes``.

    Both classes give equally many. Two thirds of them build the dictionaries, the rest calibrate. Without
    labelled texts of both classes every score is 0.5.
    """
    sample = labelled_sample(
        docs, labels, label=label, per_class={0: per_class, 1: per_class}, max_bytes=max_bytes
    ).toPandas()
    per_class = int(sample.label.value_counts().reindex([0, 1], fill_value=0).min())
    sample = sample.sort_values("id", kind="stable").groupby("label").head(per_class).reset_index(drop=True)
    fits = sample.index % 3 == 0
    build = sample[~fits]
    good = _dictionary(list(build.text[build.label == 1]), dictionary_bytes)
    bad = _dictionary(list(build.text[build.label == 0]), dictionary_bytes)
    rest = sample[fits]
    if build.label.nunique() < 2 or rest.label.nunique() < 2:
        return CompressionModel(good, bad, (0.0, 0.0, 0.0))
    x = np.array([compressed_sizes(t, good, bad) for t in rest.text])
    return CompressionModel(good, bad, fit_logistic(x, rest.label.to_numpy()))


def compression_score(text: Column, model: CompressionModel) -> Column:
    """Probability that a text is good; null and empty texts get the score of sizes 0 and 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([compressed_sizes(t, model.good, model.bad) for t in texts]).reshape(-1, 2)
            yield pd.Series(logistic(x @ np.array(model.weights[:-1]) + model.weights[-1]))

    return score(text)
