"""Spelling variants: words that differ from a far more frequent one by a single character.

A word's letters are a multiset, seen as a set of dimensions. Replacing a character changes at
most two of them, adding or leaving one out changes one. So the letters are partitioned into
classes, and one signature is enumerated for every choice of as many classes as must stay
untouched. One edit also leaves the first or the second half of the word as it is, which goes
into the signature too. Words with an equal signature meet in an ordinary join and are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import column, saved

RUN = r"[A-Za-zÀ-ÿ]"
LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
REPLACED = (4, 2)  # classes of letters, and classes that a replaced letter may touch
ADDED = (2, 1)
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
LONG = 256  # longer words are compared in time that grows with their length, not with its square


def letter_runs(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, word`` for every run of at least ``least`` Latin letters; only A to Z are lower-cased."""
    runs = F.regexp_extract_all(column(text), F.lit(RUN + f"{{{least},}}"), F.lit(0))
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return docs.select(column(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower())
    )


def _signatures(kind: str, classes: tuple[int, int], shorter: Column, skipped: int) -> list[Column]:
    """Hashes of the word's letters in each choice of untouched classes, with either half of the word.

    ``shorter`` is the length of the shorter word of a pair, and ``skipped`` is how many characters
    this word has more, so that both words of a pair cut their halves at the same place.
    """
    n, touched = classes
    half = F.call_function("div", shorter, F.lit(2)).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", half + 1 + skipped, F.length("word"))]
    found = []
    for gone in combinations(range(n), touched):
        letters = "".join(c for c in LETTERS if ord(c) % n in gone)
        left = F.translate("letters", letters, "")
        name = f"{kind}{gone}"
        found += [F.xxhash64(F.lit(f"{name}{side}"), shorter, part, left) for side, part in enumerate(halves)]
    return found


def _one_edit(a: Column, b: Column) -> Column:
    """Whether ``b``, as long as ``a`` or one longer, has exactly one character replaced or added."""
    differ = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y)
    at = F.coalesce(F.nullif(F.array_position(differ, True), F.lit(0)), F.length(b)).cast("int")
    replaced = (F.length(a) == F.length(b)).cast("int")
    return F.substring(a, at + replaced, F.length(a)) == F.substring(b, at + 1, F.length(b))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of the distinct ``words`` (``word, n``) that are one character apart."""
    length = F.length("word")
    sorted_letters = F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")
    base = words.select("word", "n", sorted_letters)
    same = _signatures("replaced", REPLACED, length, 0)
    shorter = same + _signatures("added", ADDED, length, 0)
    longer = same + _signatures("added", ADDED, length - 1, 1)
    a = base.select(F.explode(F.array(*shorter)).alias("signature"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = base.select(F.explode(F.array(*longer)).alias("signature"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    usual = a.where(F.length("a") <= LONG), b.where(F.length("b") <= LONG + 1), F.levenshtein("a", "b", 1) == 1
    long = a.where(F.length("a") > LONG), b.where(F.length("b") > LONG), _one_edit(F.col("a"), F.col("b"))
    met = [x.join(y, (x.signature == y.signature) & once & near).select("a", "a_n", "b", "b_n") for x, y, near in (usual, long)]
    pairs = saved(met[0].unionByName(met[1]).distinct(), "near-words")
    there = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    return there.unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``: where the forms lead to in the end, the word itself if it has none.

    Each round doubles the steps taken. Counts grow at every step, so few rounds are needed.
    """
    roots = saved(words.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if moved.where("next is not null").isEmpty():
            return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        roots = moved.drop("next")


def spelling_variants(occurrences: DataFrame, *, word: str = "word") -> DataFrame:
    """Each frequent enough word with the word it is a variant of: ``word, n, n_near, form, form_n, root``.

    ``occurrences`` has a row per use of a word. Words of at least ``MIN_LENGTH`` characters used at
    least ``MIN_COUNT`` times (``n``) count. ``n_near`` of them are one character apart. The most
    frequent of these (of equals the first by code point) is the word's ``form`` if it is used
    ``FORM_RATIO`` times as often. ``root`` follows the forms to the last one. Null and short words are
    left out, whatever other columns there are, and of no words nothing is returned.
    """
    used = occurrences.select(column(word).cast("string").alias("word")).where(F.length("word") >= MIN_LENGTH)
    words = saved(used.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT), "words")
    # The least of (-n, word) is the most frequent near word, and of equals the first.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    chosen = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(saved(formed, "word-forms"))
