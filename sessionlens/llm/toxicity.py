"""Toxicity scores from a weighted lexicon, matched after folding disguised spellings.

The lexicon is learnt: of all word beginnings, those are taken that together cover
the toxic texts of a labelled sample and hardly occur in its other texts. An
Aho-Corasick automaton finds them in one pass over a text whose look-alike
letters and digits have been folded. Exception phrases, such as a set expression
that holds a listed word, void the matches inside them. The summed weights,
normalised by the number of words, are calibrated to a probability.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.calibration import fit_logistic, logistic
from sessionlens.llm.tables import labelled_sample

# Digits and signs that stand for letters, and the Cyrillic and Greek letters that look like Latin ones.
DIGITS = ("013457@$", "oieastas")
CYRILLIC = ("авекмнорстухіјѕԁԛԝ", "abekmhopctyxijsdqw")
GREEK = ("αβεικνορτυχ", "abeiknoptux")
FOLD = str.maketrans({a: b for old, new in (DIGITS, CYRILLIC, GREEK) for a, b in zip(old, new, strict=True)})
NOT_A_WORD = re.compile(r"[^\w]+|_+")
LENGTHS = range(4, 13)


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with their weights, exception phrases, and the weights of the two features."""

    lexicon: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    weights: tuple[float, ...]


def folded_words(text: str | None) -> list[str]:
    """The lower-case words of a text with look-alike letters and digits folded; numbers stay as they are."""
    words = NOT_A_WORD.sub(" ", (text or "").lower().replace("@", "a").replace("$", "s")).split()
    return [w if w.isascii() and (w.isalpha() or w.isdigit()) else w.translate(FOLD) for w in words]


@lru_cache(maxsize=2)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for word, weight in lexicon:
        automaton.add_word(" " + word, (len(word) + 1, weight))
    for phrase in exceptions:
        words = " ".join(folded_words(phrase))
        automaton.add_word(f" {words} ", (len(words) + 2, None))
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def outside(found: dict[int, float], spans: list[tuple[int, int]]) -> Iterator[tuple[int, float]]:
    """The items of ``found`` whose place no span holds (its end not included), in one pass over both in order."""
    spans = sorted(spans, reverse=True)
    covered = -1
    for place in sorted(found):
        while spans and spans[-1][0] <= place:
            covered = max(covered, spans.pop()[1])
        if place >= covered:
            yield place, found[place]


def toxic_weight(text: str | None, model: ToxicityModel) -> tuple[float, float]:
    """The summed weight of a text's matches, as log(1 + sum) and per hundred words; both 0 for an empty text.

    A word counts once, by its heaviest entry, and not at all inside an exception phrase.
    """
    automaton = _automaton(model.lexicon, model.exceptions)
    words = folded_words(text)
    if automaton is None or not words:
        return 0.0, 0.0
    found: dict[int, float] = {}
    excepted = []
    for end, (length, weight) in automaton.iter(" " + " ".join(words) + " "):
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        else:
            found[start] = max(weight, found.get(start, 0.0))
    total = sum(weight for _, weight in outside(found, excepted))
    return math.log1p(total), 100 * total / (len(words) + 20)


def learn_lexicon(toxic: Sequence[str], clean: Sequence[str], *, size: int = 500) -> tuple[tuple[str, float], ...]:
    """At most ``size`` word beginnings that mark toxic texts, each with its log-odds as weight.

    One in so few texts that chance may explain it is left out. The rest are picked
    greedily by how many toxic texts they cover that fewer than five picked ones cover
    so far, so what merely comes with a listed word in copied text stays out.
    """
    toxic, clean = sorted(set(toxic)), sorted(set(clean))
    beginnings = lambda text: {w[:n] for w in set(folded_words(text)) for n in LENGTHS if len(w) >= n}
    where = defaultdict(list)
    for i, text in enumerate(toxic):
        for start in beginnings(text):
            where[start].append(i)
    share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
    least = max(3, len(toxic) // 100, math.ceil(math.log(1e-6) / math.log(share)))
    where = {w: np.array(ids) for w, ids in where.items() if len(ids) >= least}
    other = Counter(w for text in clean for w in beginnings(text) if w in where)
    ratio = len(clean) / max(1, len(toxic))
    where = {w: ids for w, ids in where.items() if other[w] <= 0.05 * ratio * len(ids)}
    covered = np.zeros(len(toxic), int)
    heap = [(-len(ids), -len(w), w) for w, ids in where.items()]
    heapq.heapify(heap)
    picked: list[tuple[str, float]] = []
    while heap and len(picked) < size:
        gain, length, word = heapq.heappop(heap)
        left = int((covered[where[word]] < 5).sum())
        if left < max(3, least // 3):
            continue
        if left < -gain:
            heapq.heappush(heap, (-left, length, word))
        elif not any(word.startswith(w) or w.startswith(word) for w, _ in picked):
            covered[where[word]] += 1
            odds = (len(where[word]) + 0.5) / (len(toxic) + 1) * (len(clean) + 1) / (other[word] + 0.5)
            picked.append((word, math.log(odds)))
    return tuple(picked)


def learn_exceptions(
    clean: Sequence[str], toxic: Sequence[str], lexicon: tuple[tuple[str, float], ...]
) -> tuple[str, ...]:
    """Two-word phrases with a listed word that three or more clean texts and no toxic one hold."""
    starts = tuple(w for w, _ in lexicon)
    if not starts:
        return ()

    def phrases(text: str) -> set[str]:
        words = folded_words(text)
        return {f"{a} {b}" for a, b in zip(words, words[1:]) if a.startswith(starts) or b.startswith(starts)}

    seen = Counter(p for text in set(clean) for p in phrases(text))
    toxic_phrases = {p for text in set(toxic) for p in phrases(text)}
    return tuple(sorted(p for p, n in seen.items() if n >= 3 and p not in toxic_phrases))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    toxic_texts: int = 2000,
    clean_texts: int = 4000,
    max_bytes: int = 16_384,
    exceptions: Sequence[str] = (),
) -> ToxicityModel:
    """Learn from at most so many labelled texts a class, each of at most ``max_bytes``.

    Two thirds give the lexicon and its exceptions, to which ``exceptions`` are added; the
    rest calibrate. Without labelled texts of both classes every score is 0.5.
    """
    sample = labelled_sample(
        docs, labels, label=label, per_class={0: clean_texts, 1: toxic_texts}, max_bytes=max_bytes
    ).toPandas()
    sample = sample.sort_values(["label", "id"], kind="stable").reset_index(drop=True)
    fits = sample.index % 3 == 0
    build, rest = sample[~fits], sample[fits]
    toxic, clean = (list(build.text[build.label == c]) for c in (1, 0))
    lexicon = learn_lexicon(toxic, clean)
    model = ToxicityModel(lexicon, (*exceptions, *learn_exceptions(clean, toxic, lexicon)), (0.0, 0.0, 0.0))
    x = np.array([toxic_weight(t, model) for t in rest.text]).reshape(-1, 2)
    return ToxicityModel(model.lexicon, model.exceptions, fit_logistic(x, rest.label.to_numpy()))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without matches."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([toxic_weight(t, model) for t in texts]).reshape(-1, 2)
            yield pd.Series(logistic(x @ np.array(model.weights[:-1]) + model.weights[-1]))

    return score(text)
