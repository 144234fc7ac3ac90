"""Training-data operators against plain Python on sample tables, and learnt scores on texts they did not see."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

import corpus_pipeline
from helpers import duck_on
from sessionlens.llm import jaccard_join
from sessionlens.llm.compression import compression_score, train_compression_model
from sessionlens.llm.jaccard_join import near_duplicate_classes
from sessionlens.llm.line_dedup import drop_boilerplate_lines
from sessionlens.llm.queries import URL_RULES, rule_quality, url_verdicts
from sessionlens.llm.toxicity import outside, toxicity_score, train_toxicity_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(seed: int, n: int, syllables: str = "ka lo mi ter sun pol ra ben dis tu vor nix gal") -> list[str]:
    pick, parts = random.Random(seed), syllables.split()
    return ["".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(n)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_url_verdicts(spark, data_root, folder):
    expected = []
    for page, url in duck_on(f"{data_root}/{folder}").sql("SELECT page_id, url FROM pages").fetchall():
        host = path = ""
        if "://" in (url or ""):
            rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
            host, slash, path = rest.partition("/")
            host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
        fits = [(len(h), len(p), h + p, v) for h, p, v in URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected.append((page, host, path, *(max(fits)[2:] if fits else (None, "allow"))))
    got = url_verdicts(spark, f"{data_root}/{folder}").select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quality_counts(spark, data_root, folder):
    expected = {}
    for doc, text in duck_on(f"{data_root}/{folder}").sql("SELECT doc_id, text FROM documents").fetchall():
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines.total() - len(lines), len(repeated))
        expected[doc] = (*counts, failed)
    got = rule_quality(spark, f"{data_root}/{folder}").collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in got} == expected
    assert not any(r.kept and r.base_failed for r in got)


def test_matches_outside_exception_phrases():
    pick = random.Random(8)
    for _ in range(300):
        found = {pick.randrange(60): 1.0 for _ in range(15)}
        spans = [(a := pick.randrange(60), a + pick.randrange(12)) for _ in range(pick.randrange(6))]
        assert dict(outside(found, spans)) == {s: w for s, w in found.items() if not any(a <= s < b for a, b in spans)}


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of two made-up languages; a third of the worse ones holds made-up insults."""
    rows = []
    for i in range(600):
        bad = i % 2
        words = made_up_words(i, 120, "zu qe xo wrr pfi gno" if bad else "ka lo mi ter sun pol ra ben")
        if bad:
            words[10:100:12] = ["grumblewort"] * 8
        rows.append((i, " ".join(words), 1 - bad, bad))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize(
    ("train", "score", "label"),
    [(train_compression_model, compression_score, "quality"), (train_toxicity_model, toxicity_score, "toxic")],
)
def test_scores_of_unseen_texts(spark, labelled, train, score, label):
    unseen = "crc32(cast(doc_id AS string)) % 3 = 1"
    model = train(labelled.select("doc_id", "text"), labelled)
    wrong = labelled.selectExpr("doc_id", f"IF({unseen}, 1 - {label}, {label}) AS {label}")
    assert train(labelled.select("doc_id", "text"), wrong) == model  # labels of the held-out fold are never read
    scored = labelled.select("doc_id", label, score(labelled.text, model).alias("score")).where(unseen).collect()
    assert scored and all(crc32(str(r.doc_id).encode()) % 3 == 1 for r in scored)
    assert sum((r.score >= 0.5) == r[label] for r in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("x" * 3_000_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score(odd.text, model)).collect())


def test_menu_goes_from_a_site_of_near_copies(spark):
    article = made_up_words(1, 80)
    pages = ["menu of the site\n" + " ".join([*article, str(i)]) for i in range(300)]
    pages += ["menu of the site\n" + " ".join(made_up_words(50 + i, 40)) for i in range(4)]
    rows = spark.createDataFrame([("a", p) for p in pages], "host string, text string")
    got = [r.text for r in drop_boilerplate_lines(rows, host="host").collect()]
    assert sorted(got) == sorted(p.removeprefix("menu of the site\n") for p in pages)


def test_pairs_near_the_threshold_are_found(spark):
    """1,500 pairs of texts with a similarity just above 0.8, nothing else linking them."""
    rows = []
    for i in range(1500):
        words = made_up_words(i, 200)
        other = [*words[:-21], "other", *made_up_words(10_000 + i, 20)]
        a, b = ({tuple(w[k : k + 5]) for k in range(196)} for w in (words, other))
        assert 0.8 <= len(a & b) / len(a | b) < 0.82
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sum(r.class_id == r.doc_id - 1 for r in classes if r.doc_id % 2)
    assert found >= 0.99 * 1500


def test_groups_of_long_texts_are_compared_in_blocks(spark, monkeypatch):
    base = made_up_words(5, 150)
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 10_000)
    assert {(r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect()} == {(0, 59)}


def test_pipeline_on_odd_and_empty_tables(spark, data_root, scratch):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd").toPandas()
    assert len(packed) and packed.groupby("bin").length.sum().max() <= 1024
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
