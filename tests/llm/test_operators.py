"""Training-data operators against brute force on small made-up texts, with nulls, empties and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from sessionlens.llm.components import connected_components
from sessionlens.llm.decontamination import drop_contaminated, find_benchmark_passages
from sessionlens.llm.jaccard_join import (
    TOKENS,
    bounded_buckets,
    candidate_edges,
    keep_one_of_each_class,
    near_duplicate_classes,
)
from sessionlens.llm.line_dedup import drop_boilerplate_lines
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.quality_rules import keep_good_texts, quality_report
from sessionlens.llm.queries import pack_apart
from sessionlens.llm.suffix_dedup import remove_repeated_passages
from sessionlens.llm.token_counts import count_tokens
from sessionlens.llm.toxicity import ToxicityModel, toxic_weight
from sessionlens.llm.url_rules import apply_url_rules, rules_table

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "pol") for b in ("ra", "ben", "dis", "tu", "vor", "nix", "gal")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Base texts, a copy, near copies, a shared passage, and odd rows; a column clashes with inner names."""
    shared = prose(99, 30)
    rows = [(i, prose(i, 120) + ".", "a") for i in range(12)]
    rows += [(20, prose(0, 120) + ".", "b"), (21, prose(1, 120).replace("kara", "karo", 1) + " end", None)]
    rows += [(30 + i, f"{prose(40 + i, 60)} {shared} {prose(60 + i, 60)}", "b") for i in range(4)]
    rows += [(50, None, "a"), (51, "", "a"), (52, "  \n", "b"), (53, "one", "a"), (None, prose(2, 120), "a"), (0, rows[0][1], "a")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, `text__` string")


def test_passages_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.where("doc_id is not null").collect()]
    first: dict[bytes, int] = {}
    for doc, data in sorted(rows):
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    expected = []
    for doc, data in rows:
        gone = {j for i in range(len(data) - 49) if first[data[i : i + 50]] < doc for j in range(i, i + 50)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(1 for i in gone if i - 1 not in gone)
        expected.append((doc, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeated_passages(docs).drop("removed").where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(e[2] for e in expected) > 500


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\W_]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    got = {r.doc_id: r for r in near_duplicate_classes(docs).where("doc_id is not null").collect()}
    for a, x in sets.items():
        links = [b for b, y in sets.items() if b != a and x and len(x & y) >= 0.8 * len(x | y)]
        assert got[a].class_id == min([a, *links])
        assert got[a].n_links == len(links) + (a in (0, 20))  # the row of document 0 is there twice
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(sets) - {20, 21} | {None}


def test_crowded_buckets_are_compared_in_bounded_groups(spark):
    """Two masses of sets that are about 85 % alike, and a chain that leads away from the first."""
    pick = np.random.default_rng(5)
    centres = pick.integers(1 << 16, size=(2, TOKENS), dtype=np.uint16)
    centres[1, :30] = centres[0, :30]
    rows = []
    for i in range(600):
        tokens = centres[i % 2].copy()
        tokens[pick.choice(np.arange(2, TOKENS), 5, replace=False)] = pick.integers(1 << 16, size=5)
        rows.append((i, tokens.tobytes(), [7]))
    chain = centres[0].copy()
    for i in range(4):
        chain[2 + 12 * i : 14 + 12 * i] = pick.integers(1 << 16, size=12)
        rows.append((600 + i, chain.tobytes(), [7]))
    sets = spark.createDataFrame(rows, "node long, tokens binary, paths array<long>")
    _, groups = bounded_buckets(sets.selectExpr("node", "tokens", "explode(paths) path"), most=50)
    assert groups.groupBy("path", "part", "block").count().agg({"count": "max"}).first()[0] <= 150
    found = {r.node: r.component for r in connected_components(candidate_edges(sets, most=50)).collect()}
    assert found == {i: i % 2 if i < 600 else 0 for i in range(604)}


def test_benchmark_passages_with_edits(spark, docs):
    text = docs.where("doc_id = 5").first().text
    item = text[100:300]
    benchmark = spark.createDataFrame([(1, item), (2, item[:50] + "qq" + item[53:]), (3, prose(777, 40)), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(5, 1), (5, 2)} and found[5, 1] == 0 and 0 < found[5, 2] <= 3
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1


def test_boilerplate_lines_go_per_site(spark):
    rows = [("a", f"menu\n{prose(i, 5)}") for i in range(20)] + [("b", f"menu {i}\nmenu\n{i}" if i < 2 else str(i)) for i in range(40)]
    pages = spark.createDataFrame([*rows, ("a", None), (None, "menu")], "host string, text string")
    got = [r.text for r in drop_boilerplate_lines(pages, host="host", ratio=0.5, min_pages=5).collect()]
    assert sorted(map(str, got)) == sorted(str(t).removeprefix("menu\n") if h == "a" else str(t) for h, t in [*rows, ("a", None), (None, "menu")])


def test_boilerplate_goes_from_a_site_of_few_pages(spark):
    pages = spark.createDataFrame([("a", f"menu\n{prose(i, 20)}") for i in range(6)], "host string, text string")
    assert not drop_boilerplate_lines(pages, host="host").where("text like 'menu%'").count()


def test_boilerplate_is_rare_and_copies_keep_their_content(spark):
    article = [prose(70 + i, 40) for i in range(4)]
    copies = ["\n".join([*article[:3], article[3] + f" {i}"]) for i in range(4)]
    rows = [("small", f"menu\n{prose(i, 20)}") for i in range(4)] + [("small", c) for c in copies]
    rows += [("large", f"{'licence' if i < 8 else i}\n{prose(100 + i, 20)}") for i in range(150)]
    pages = spark.createDataFrame(rows, "host string, text string")
    got = sorted(r.text for r in drop_boilerplate_lines(pages, host="host").collect())
    assert got == sorted(t.removeprefix("menu\n").removeprefix("licence\n") for _, t in rows)


def test_near_copies_of_different_sources_are_packed_apart(spark):
    texts = [prose(i // 4, 100) + f" {i}" for i in range(40)]
    docs = spark.createDataFrame([(i, f"s{i}", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = pack_apart(docs).toPandas()
    assert sorted(got.doc_id) == list(range(40))
    assert not got.assign(text=got.doc_id // 4).duplicated(["bin", "text"]).any()


def test_packing_keeps_all_and_respects_conflicts(spark):
    rows = [(i, (i * 37) % 250, f"s{i % 3}" if i % 7 else None, i // 2) for i in range(300)] + [(900, None, "s1", None), (901, 0, "s1", 5)]
    items = spark.createDataFrame(rows, "id long, n long, source string, cluster long")
    got = pack_documents(items, doc_id="id", size="n", source="source", cluster="cluster", capacity=100).toPandas()
    sizes = {r[0]: r[1] or 0 for r in rows}
    assert got.groupby("doc_id").length.sum().to_dict() == sizes
    assert got.groupby("bin").length.sum().max() <= 100
    for key in (2, 3):
        values = got.assign(v=got.doc_id.map({r[0]: r[key] for r in rows})).dropna(subset="v").drop_duplicates(["bin", "doc_id"])
        assert not values.duplicated(["bin", "v"]).any()
    ordered = got.sort_values(["bin", "offset", "length"])
    ends = ordered.groupby("bin")[["offset", "length"]].apply(lambda b: ((b.offset + b.length).shift(fill_value=0) == b.offset).all())
    assert ends.all()


def test_url_rules_longest_match(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?x", "http://org/", "http://x.com/fr/#a", "ftp://b.net", "nothing", None, "", "http://xexample.org/es/"]
    pages = spark.createDataFrame([(u, "mine") for u in urls + urls[:1]], "url string, host string")
    rules = rules_table(pages, [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")])
    got = sorted((str(r.url), r.rule, r.verdict) for r in apply_url_rules(pages, rules, slices=3).collect())
    want = ["example.org/es/", "example.org/en/1", "org/", "com/fr/", None, None, None, None, "org/", "example.org/es/"]
    assert got == sorted((str(u), w, "block" if w and w.startswith("example") else "allow") for u, w in zip(urls + urls[:1], want))


def test_quality_counts_and_empty_table(docs):
    row = {r.doc_id: r for r in quality_report(docs).collect()}
    assert (row[50].n_words, row[50].kept, row[53].n_words, row[53].base_failed) == (0, False, 1, True)
    assert row[3].kept and row[3].n_words == 120
    assert keep_good_texts(docs.limit(0)).columns == docs.columns


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    pick = random.Random(1)
    parts = ["'s", "'re", "'l", "'", " ", "  ", "\n", "a", "the", "1", "é", "漢", "😀", "!", "<|endoftext|>", "\0", "ing"]
    texts = [None, "", *("".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(2000))]
    library = Tokenizer.from_file(path)
    assert count_tokens(texts, spec).tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_toxic_words_are_folded_and_excepted():
    model = ToxicityModel((("trash", 3.0),), ("trash can",), (1.0, 1.0, 0.0))
    hit = toxic_weight("you are trash", model)
    assert hit == toxic_weight("you are tr4sh", model) == toxic_weight("you are trаsh", model) and hit[0] > 0
    assert toxic_weight("the trash can", model) == toxic_weight(None, model) == toxic_weight("", model) == (0.0, 0.0)


def test_quality_filter_keeps_every_column(spark):
    columns = ["doc_id", "text", "text__", "text__l", "words__", "lines__"]
    rows = spark.createDataFrame([(1, prose(1, 80) + ".", *"abcd"), (2, None, *"abcd")], columns)
    kept = keep_good_texts(rows)
    assert kept.columns == columns and all(r.lines__ == "d" and r.text__l == "b" for r in kept.collect())
