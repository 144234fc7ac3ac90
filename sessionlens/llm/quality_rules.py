"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated from the corpus.

Each rule looks at a few counts of a text and votes good, bad or abstains.
No rule is trusted outright. Expectation-maximisation over the votes of all
texts estimates how often each rule votes bad on good and on bad texts, and a
text's posterior probability of being good replaces an all-rules-must-pass
filter. Everything runs as DataFrame expressions; only the number of texts per
combination of votes reaches the driver, at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import column, free_name, saved

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measure_texts(docs: DataFrame, into: str, *, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into`` that holds the counts the rules look at.

    Words are the runs between spaces and the control characters 9 to 13. The
    struct has ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_lines``, the lines with a word; ``n_dup_lines``, those equal
    to an earlier line; ``n_repeat_words``, the words inside three-word windows that
    occur twice or more in the text; ``n_upper``, the upper-case letters;
    ``n_marks``, the exclamation marks; ``n_other``, the characters that are neither
    letters, digits nor space; and ``n_ends``, the sentence ends. A null text counts as empty:
    all zeros.
    """
    whole, words, windows, ordered, hits, split = (
        free_name(docs, n) for n in ("text__", "words__", "windows__", "ordered__", "hits__", "lines__")
    )
    t, w, h, s, p = (F.col(n) for n in (whole, words, windows, ordered, hits))
    without = lambda chars: F.char_length(t) - F.char_length(F.translate(t, chars, ""))
    lines = F.filter(F.split(t, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    frame = docs.withColumn(whole, F.coalesce(column(text), F.lit("")))
    frame = frame.withColumn(words, F.filter(F.split(t, SPACE + "+"), lambda x: x != ""))
    frame = frame.withColumn(
        windows,
        F.when(
            F.size(w) >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - 3),
                lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Only texts with a repeated window pay for sorting their windows by content.
    frame = frame.withColumn(
        ordered,
        F.when(
            F.size(F.array_distinct(h)) < F.size(h),
            F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    frame = frame.withColumn(
        hits,
        F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"])),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
    frame = frame.withColumn(split, lines)
    measures = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        F.size(F.col(split)).cast("long").alias("n_lines"),
        (F.size(F.col(split)) - F.size(F.array_distinct(F.col(split)))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, x: a + x).cast("long").alias("n_repeat_words"),
        F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        (F.char_length(t) - F.char_length(F.replace(t, F.lit("!")))).cast("long").alias("n_marks"),
        F.regexp_count(t, F.lit(r"[^\p{L}\p{M}\p{N}\p{Z}\p{Cc}]")).cast("long").alias("n_other"),
        F.regexp_count(t, F.lit(r"\p{L}[.!?。](?=\s|$)")).cast("long").alias("n_ends"),
    )
    return frame.withColumn(into, measures).drop(whole, words, windows, ordered, hits, split)


def base_failed(m: Column) -> Column:
    """True for texts too short to judge, or with over half of their words in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: 1 good, 0 bad, null when it abstains.

    Every kind of junk is covered by two rules at least: a rule that no other ever
    confirms can't be told from a noisy one.
    """

    def vote(good: Column, bad: Column) -> Column:
        return F.when(m["n_words"] == 0, None).when(bad, 0).when(good, 1)

    def at_most(value: Column, good: float, bad: float) -> Column:
        return vote(value <= good, value > bad)

    length = m["word_chars"] / F.greatest(m["n_words"], F.lit(1))
    per_word = lambda name: m[name] / F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols": at_most(per_word("n_symbols"), 0.02, 0.1),
        "repeats": at_most(per_word("n_repeat_words"), 0.1, 0.3),
        "lines": at_most(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.05, 0.3),
        "capitals": at_most(m["n_upper"] / F.greatest(m["word_chars"], F.lit(1)), 0.15, 0.4),
        "marks": at_most(per_word("n_marks"), 0.05, 0.2),
        "letters": at_most(m["n_other"] / F.greatest(m["word_chars"], F.lit(1)), 0.06, 0.1),
        "sentences": vote(per_word("n_ends").between(0.02, 0.4), per_word("n_ends") < 0.005),
        "lengths": vote(length.between(3, 10), (length < 2) | (length > 15)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and each rule's chance of a bad vote on a good and on a bad text."""

    good: float
    bad_vote: tuple[tuple[float, float], ...]


def fit_votes(patterns: list[tuple[tuple[int | None, ...], int]], rules: int, steps: int = 100) -> VoteModel:
    """Estimate the rules' accuracies by expectation-maximisation.

    ``patterns`` has each combination of votes and its number of texts. A few
    imagined votes keep every rule better than chance where data are thin, so
    without any texts the starting values stay.
    """
    start, weight = (0.02, 0.4), 20.0
    model = VoteModel(0.8, (start,) * rules)
    for _ in range(steps):
        good = total = 0.0
        bad = [[start[0] * weight, start[1] * weight] for _ in range(rules)]
        seen = [[weight, weight] for _ in range(rules)]
        for votes, n in patterns:
            odds = sum(_log_odds(model, k, v) for k, v in enumerate(votes) if v is not None)
            p = _sigmoid(odds + math.log(model.good / (1 - model.good)))
            good, total = good + n * p, total + n
            for k, v in enumerate(votes):
                if v is not None:
                    for c, share in enumerate((p, 1 - p)):
                        seen[k][c] += n * share
                        bad[k][c] += n * share * (v == 0)
        rates = tuple(
            (min(bad[k][0] / seen[k][0], 0.5), max(bad[k][1] / seen[k][1], bad[k][0] / seen[k][0], 0.001))
            for k in range(rules)
        )
        model = VoteModel((good + 0.8 * weight) / (total + weight), rates)
    return model


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def _log_odds(model: VoteModel, rule: int, vote: int) -> float:
    on_good, on_bad = (min(max(r, 1e-6), 1 - 1e-6) for r in model.bad_vote[rule])
    return math.log(on_good / on_bad) if vote == 0 else math.log((1 - on_good) / (1 - on_bad))


def judge_quality(measured: DataFrame, measures: str, into: str) -> DataFrame:
    """``measured`` with the posterior probability that each text is good, as column ``into``.

    ``measured`` is read twice, once to estimate the rules' accuracies, so it
    should be a saved table. A text on which every rule abstains gets the share of
    good texts.
    """
    votes = rule_votes(column(measures))
    counted = measured.select(*(v.alias(k) for k, v in votes.items())).groupBy(*votes).count().collect()
    model = fit_votes([(tuple(row[:-1]), row[-1]) for row in counted], len(votes))
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for k, vote in enumerate(votes.values()):
        odds += F.when(vote == 0, _log_odds(model, k, 0)).when(vote == 1, _log_odds(model, k, 1)).otherwise(0.0)
    return measured.withColumn(into, 1 / (1 + F.exp(-odds)))


def keep_good_texts(docs: DataFrame, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are good with probability ``threshold`` or more.

    Rows and columns are otherwise unchanged; null and empty texts go, and
    repeated rows are judged alike.
    """
    measures, score = free_name(docs, "measures"), free_name(docs, "quality")
    measured = saved(measure_texts(docs, measures, text=text), "measured-texts")
    judged = judge_quality(measured, measures, score)
    return judged.where(~base_failed(F.col(measures)) & (F.col(score) >= threshold)).drop(measures, score)


def quality_report(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Per document its counts, whether the base rules reject it, its score and whether it is kept."""
    slim = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    measured = saved(measure_texts(slim, "m").drop("text"), "measured-texts")
    judged = judge_quality(measured, "m", "score")
    fails = base_failed(F.col("m"))
    return judged.select(
        "doc_id",
        *(F.col("m")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        fails.alias("base_failed"),
        (~fails & (F.col("score") >= threshold)).alias("kept"),
        "score",
    )
