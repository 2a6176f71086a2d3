"""The text operators against plain Python versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from timberline.llm import (
    blocks,
    contamination,
    language_model,
    licenses,
    near_duplicates,
    nearest,
    packing,
    page_text,
    preferences,
    quality,
)
from timberline.llm.tokens import BlockTokenizer

SCHEMA = "doc_id long, text string, score double, key string"


def _texts() -> dict[int, str | None]:
    """Made-up prose with exact and near copies, shared passages, nulls, short, empty and long texts."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeioustrlnéß", k=draw.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, base = prose(60), prose(150).split()
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "one two three", 5: "ONE two\nthree", 6: "ab " * 4000}
    for i in range(7, 40):
        docs[i] = prose(draw.randint(5, 200))
    for i in range(40, 70):
        own = list(base)
        for _ in range(draw.randint(0, 8)):
            own[draw.randrange(len(own))] = draw.choice(vocabulary)
        docs[i] = " ".join(own)
    for i in range(70, 80):
        docs[i] = f"{prose(20)} {passage} {prose(20)}"
    return docs | {80: docs[10], 81: docs[10], 82: passage}


@pytest.fixture(scope="module")
def docs() -> dict[int, str | None]:
    return _texts()


@pytest.fixture(scope="module")
def table(spark, docs):
    # Columns named like the operators' own, and a row without an id.
    rows = [(i, t, 0.5, "x") for i, t in docs.items()] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 80)])
def test_near_duplicates_are_the_components_of_all_pairs(table, docs, size, percent):
    found = {x.doc_id: x for x in near_duplicates.near_duplicates(table, size, percent).collect()}
    assert {i: x.component_id for i, x in found.items()} == brute.components(docs, size, percent)
    assert {i: x.n_shingles for i, x in found.items()} == {i: len(brute.shingles(t, size)) for i, t in docs.items()}


def test_links_between_components_are_found_in_pieces(table, docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 4)
    found = near_duplicates.near_duplicates(table, 4)
    assert {x.doc_id: x.component_id for x in found.collect()} == brute.components(docs, 4, 80)


def test_items_are_found_where_enough_of_their_shingles_are(spark, table, docs):
    items = {1: docs[82], 2: docs[70][:150], 3: "never seen in any of these texts at all", 4: "", 5: None, 6: "one"}
    found = contamination.contaminated(table, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    sets = {i: brute.shingles(t, 5) for i, t in docs.items()}
    want = set()
    for j, text in items.items():
        own = brute.shingles(text, 5)
        want |= {(i, j, len(own & s)) for i, s in sets.items() if own and len(own & s) >= 0.8 * len(own)}
    assert {(x.doc_id, x.item_id, x.shared) for x in found.collect()} == want


def test_packing_places_every_token_once(table, docs):
    tokenizer = BlockTokenizer(packing.default_tokenizer()).tokenizer
    rows = packing.pack(table, packing.default_tokenizer(), 64).collect()
    for i, text in docs.items():
        pieces = sorted((x for x in rows if x.doc_id == i), key=lambda x: x.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert b"".join(bytes(x.ids) for x in pieces) == np.array(ids, "<u4").tobytes()
        assert [x.start for x in pieces] == list(np.cumsum([0, *(x.length for x in pieces)])[:-1])
    for sequence in {x.sequence_id for x in rows}:
        own = sorted((x.offset, x.length) for x in rows if x.sequence_id == sequence)
        ends = np.cumsum([n for _, n in own])
        assert [a for a, _ in own] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


def test_block_tokens_equal_those_of_single_texts():
    draw = random.Random(2)
    parts = ["'s", "'", "'re", "t", " ", "  ", "\n", "é", "Z", "9", "½", "!", "<|endoftext|>", "　", "😀", "\r\n", "\x85"]
    own = BlockTokenizer(packing.default_tokenizer())
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(500)]
    ids, ends = own.encode(texts)
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_forward_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(1)
    start, steps = draw.dirichlet(np.ones(2)), draw.dirichlet(np.ones(2), 2)
    model = language_model.HiddenMarkov(start, steps, draw.random((5, 2)) + 0.1)
    groups = np.array([0, 3, 4, 2, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2):
        p = start[path[0]] * model.ratios[0, path[0]]
        for before, now, group in zip(path, path[1:], (3, 4), strict=False):
            p *= steps[before, now] * model.ratios[group, now]
        total += p
    found = language_model.log10_likelihood(model, groups, np.array([3, 2]))
    assert found[0] == pytest.approx(np.log10(total))


def test_language_model_shuffles_some_of_its_blocks_at_a_time(spark, monkeypatch):
    sizes, join = [], blocks.with_answers

    def counted(texts, *others):
        sizes.append(texts.count())
        return join(texts, *others)

    monkeypatch.setattr(blocks, "with_answers", counted)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 10)
    rows = spark.createDataFrame([(i, f"word{i} and others " * 60) for i in range(64)], "doc_id long, text string")
    scores = language_model.score(rows, states=2, rounds=2)
    assert scores.count() == 64
    # Counting, the second round and scoring each visit every block once.
    assert sum(sizes) == 3 * 64
    assert max(sizes) < 64 / 2


def test_language_model_beats_corpus_shares_on_held_out_texts(spark, docs):
    # Made-up texts in two word sets, so that states have something to learn.
    draw = random.Random(3)
    sets = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    rows = [(i, " ".join(draw.choices(sets[i % 2], k=80))) for i in range(300)] + [(300, None)]
    found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), states=3).collect()
    assert len(found) == 301
    held = [x for x in found if x.held_out and x.n_tokens > 1]
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 7 == 2) for x in found)
    assert sum(x.score for x in held) > 0.95 * sum(x.base_score for x in held)


def test_every_word_has_its_own_likelihood_in_each_state():
    # Expected counts of two states: steps, first states, all tokens, then three words of which the last is unseen.
    sums = np.array([[5, 1], [1, 5], [1, 1], [6, 6], [6, 2], [0, 4], [0, 0]], np.float32)
    totals = np.array([8, 4, 0], np.uint64)
    model = language_model.next_model(sums, totals)
    shares = (totals + 1.0) / (12 + 2 + 1)
    assert model.ratios[0, 0] > 1 > model.ratios[1, 0]
    assert model.ratios[2] == pytest.approx([1, 1])
    assert shares @ model.ratios == pytest.approx([1, 1])


def test_quality_model_learns_held_out_labels(spark):
    # Made-up good and bad texts: plain words against words with marks.
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("aeioustrln", k=draw.randint(2, 8)))
    rows = [(i, " ".join(word() + ("" if i % 2 else "$$$") for _ in range(40)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(401, None)], "doc_id long, quality int")
    found = {x.doc_id: x.score for x in quality.score(docs, quality.fit_on_labels(docs, labels)).collect()}
    assert len(found) == 401
    assert all((found[i] > 0.5) == bool(q) for i, _, q in rows)
    nothing = quality.fit_on_labels(docs, labels.where("false"))
    assert {x.score for x in quality.score(docs, nothing).collect()} == {0.5}


def test_nearest_vectors_equal_a_full_sort(spark):
    draw = np.random.default_rng(6)
    vectors = {i: draw.integers(-2, 3, 4) / 4 for i in range(120)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(200, None), (201, [None, 1.0]), (202, [float("nan")] * 4)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5)
    got = {}
    for x in found.orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    whole = {i: np.floor(64 * v).astype(int) for i, v in vectors.items()}
    for q in range(0, 120, 20):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]


def test_the_search_for_nearest_vectors_is_spread_over_tasks(spark):
    rows = [(i, [i / 100, 1.0]) for i in range(100)]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [dims" in plan and "BroadcastHashJoin [dims" not in plan


def test_license_notices_are_found_whatever_surrounds_them(spark):
    rows = [(1, "x " * 50 + "Released under the MIT License. " + "y " * 90), (2, "Released under the"), (3, None), (4, "")]
    rows.append((5, "This work is licensed under the GNU General Public License, version 3.\n" * 3))
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(x.doc_id, x.license) for x in found} == {(1, "MIT"), (5, "GPL-3.0")}


def test_licenses_and_versions_are_told_apart(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as"
        " published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "GPL-2.0": header.format("General Public", 2),
        "GPL-3.0": header.format("General Public", 3),
        "LGPL-3.0": header.format("Lesser General Public", 3) + " You should have a copy of the GNU General Public License too.",
        "AGPL-3.0": header.format("Affero General Public", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "ISC": "Released under the ISC License.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    rows = [(name, i, "x " * 30 + text + " y" * 30) for i, (name, text) in enumerate(texts.items())]
    rows.append(("GPL-2.0", 90, "It is licensed under the GNU General Public License, version 2."))
    found = licenses.license_notices(spark.createDataFrame([x[1:] for x in rows], "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.license) for x in found) == [(i, name) for name, i, _ in rows]


def test_preference_pairs_share_their_common_turns(spark):
    # Made-up conversations.
    schema = "pair_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, None, None)]
    chosen = spark.createDataFrame([*shared, *shared, (1, 2, "user", "why?"), (1, 3, "assistant", "so")], schema)
    rejected = spark.createDataFrame([*shared, (1, 2, "user", "why?"), (1, 3, "assistant", "no"), (1, 4, "user", "ok")], schema)
    found = preferences.preference_parts(chosen, rejected).collect()
    assert {(x.pair_id, x.part, x.turn, x.body, x.trained) for x in found} == {
        (1, "prompt", 0, "hi", False),
        (1, "prompt", 1, "hello", False),
        (1, "prompt", 2, "why?", False),
        (1, "chosen", 3, "so", True),
        (1, "rejected", 3, "no", True),
        (1, "rejected", 4, "ok", False),
        (2, "prompt", 0, "", False),
    }


def test_different_turns_with_one_number_all_stay(spark):
    # Made-up conversations.
    schema = "pair_id long, turn long, role string, text string"
    shared = [(1, None, "user", "a"), (1, None, "user", "b"), (1, 0, "user", ""), (1, 0, "user", "real"), (1, 0, "user", "real")]
    chosen = spark.createDataFrame([*shared, (1, 1, "assistant", "yes"), (1, 1, "user", "why?")], schema)
    rejected = spark.createDataFrame([*shared, (1, 1, "assistant", "no"), (1, 1, "user", "why?")], schema)
    found = preferences.preference_parts(chosen, rejected).orderBy("part", "turn", "header", "body").collect()
    assert [(x.part, x.turn, x.body) for x in found] == [
        ("chosen", 1, "yes"),
        ("chosen", 1, "why?"),
        ("prompt", -1, "a"),
        ("prompt", -1, "b"),
        ("prompt", 0, ""),
        ("prompt", 0, "real"),
        ("rejected", 1, "no"),
        ("rejected", 1, "why?"),
    ]


def test_main_text_is_the_part_that_varies(spark):
    # Made-up pages of one host, without any telling element.
    page = (
        "<body><div class=top>Our site</div><div class=menu><a href=/>Home</a></div><div class=text><h2>Title {0}</h2>"
        "<p>Some  words {0} &amp; more<p>of <b>page</b> {0} with a long line of text</div><div class=comments>Nice {0}</div>"
    )
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)] + [(7, None, None), (8, "odd", "")]
    found = {x.page_id: x.text for x in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nSome words 3 & more\nof page 3 with a long line of text"
    assert found[7] == found[8] == ""


def test_titles_and_leads_beside_the_body_belong_to_the_main_text(spark):
    # Made-up pages whose title and lead stand outside the element with most text.
    page = (
        "<body><div class=top>Our site &copy;</div><div class=post><h1>Title {0}</h1><p>Lead {0}</p>"
        "<div class=body><p>Always so</p><p>A much longer line of text with number {0}, and more of it for page {0}</p></div></div>"
    )
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)]
    rows += [(10 + i, "http://b.example/x", page.format(i).replace("<div class=post>", "")) for i in range(6)]
    found = {x.page_id: x.text for x in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Title 3\nLead 3\nAlways so\nA much longer line of text with number 3, and more of it for page 3"
    assert found[3] == found[13] == want


def test_each_template_of_a_host_is_learned_whatever_its_first_page(spark):
    # Made-up pages of one host: an empty one and a stub, then two templates without telling names.
    long = "a long line of text with number {0} and more of it for page {0}"
    first = "<body><div class=top>Our site</div><div class=x><h1>Title {0}</h1><p>Always so</p><p>" + long + "</div>"
    second = "<body><section class=top>Our shop</section><section class=y><p>Always so</p><p>" + long + "</section>"
    rows = [(0, ""), (1, "<body><p>Moved</p>"), *((i, (first if i % 2 else second).format(i)) for i in range(2, 14))]
    table = spark.createDataFrame([(i, "http://a.example/x", x) for i, x in rows], "page_id long, url string, html string")
    found = {x.page_id: x.text for x in page_text.page_texts(table).collect()}
    assert len(found) == 14
    assert found[0] == ""
    assert found[1] == "Moved"
    assert found[3] == "Title 3\nAlways so\n" + long.format(3)
    assert found[4] == "Always so\n" + long.format(4)
