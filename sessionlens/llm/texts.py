"""Texts as arrays of code points, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BATCH_CHARS = 1_000_000


@lru_cache(maxsize=1)
def plain_codes() -> np.ndarray:
    """Each code point, or a blank for those that are neither letter nor number."""
    return np.array([c if chr(c).isalnum() else 32 for c in range(0x110000)], np.uint32)


def text_groups(texts: Iterable[str | None], most: int = BATCH_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of at most ``most`` characters; a longer text is alone in its list."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        if group and size + len(text or "") > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group
