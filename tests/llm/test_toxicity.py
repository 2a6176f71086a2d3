"""The compression classifier on held-out invented texts."""

from __future__ import annotations

import random

import pytest

from timberline.llm import toxicity as T

# Made-up stand-ins for insults, so that the test needs no real ones.
RUDE = ["grumblewort", "snotmuffin", "bilgebrain", "fustycloth"]


def _texts(count: int, seed: int = 4) -> list[tuple[int, str, int]]:
    """Invented prose; every fourth text has a few rude words in it."""
    draw = random.Random(seed)
    syllables = ["ta", "ri", "mo", "len", "sha", "vu", "pel", "on", "dri", "ka"]
    vocabulary = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(3000)]
    out = []
    for i in range(count):
        words = draw.choices(vocabulary, k=draw.randint(20, 200))
        if i % 4 == 0:
            for _ in range(draw.randint(1, 5)):
                words.insert(draw.randrange(len(words)), draw.choice(RUDE).capitalize())
        out.append((i, " ".join(words), int(i % 4 == 0)))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rows = _texts(1600)
    docs = spark.createDataFrame([(i, t, 0.1, "x") for i, t, _ in rows], "doc_id long, text string, score double, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return docs.repartition(3), labels


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    model = T.fit_on_labels(docs, labels)
    scored = T.score(docs, model).where(T.held_out()).collect()
    right = [(r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in scored]
    assert len(right) > 400 and sum(right) > 0.97 * len(right)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_odd_texts(spark, tables):
    model = T.fit_on_labels(*tables)
    long = " ".join(t for _, t, y in _texts(1200, seed=4) if not y)
    rows = [(1, None), (2, ""), (3, " \n"), (4, long + " snotmuffin bilgebrain " + long), (4, long), (5, "x" * 3_000_000), (None, "x")]
    got = [(r["doc_id"], r["score"]) for r in T.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()]
    assert sorted(i for i, _ in got) == [1, 2, 3, 4, 4, 5]
    low = {i: s for i, s in got if i != 4}
    assert low[1] == low[2] == low[3] == min(s for _, s in got) and max(low.values()) < 0.5
    assert max(s for i, s in got if i == 4) >= 0.7


def test_without_labels_and_without_documents(spark, tables):
    docs, labels = tables
    none = T.fit_on_labels(docs, labels.where("toxic = 0"))
    assert {r["score"] for r in T.score(docs, none).collect()} == {0.5}
    empty = docs.limit(0)
    assert T.fit_on_labels(empty, labels) is None
    assert T.score(empty, T.fit_on_labels(docs, labels)).collect() == []
