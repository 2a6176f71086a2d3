"""Periodic runs against a plain search over all periods, on small invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm import brute
from timberline.llm.periodic_runs import periodic_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, start long, n_runs int"


def _texts() -> dict[int, str | None]:
    """Made-up loops of a few words, some cut short or nested, between words that come once."""
    draw = random.Random(11)
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a", 4: "a a a a a a", 5: " a a\ta a a ", 6: "A a " * 6}
    for i in range(7, 90):
        own: list[str] = []
        while len(own) < draw.randint(5, 90):
            own += [draw.choice("abc") for _ in range(draw.randint(1, 6))] * draw.randint(1, 8)
            own = own[: len(own) - draw.randint(0, 2)] + [str(draw.random())] * draw.randint(0, 1)
        docs[i] = " ".join(own)
    return docs


def _found(df) -> dict:
    return {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in df.collect()}


def test_runs_and_remaining_text(spark):
    docs = _texts()
    rows = [(i, t, "x", 1, 2) for i, t in docs.items()] + [(None, "a a a a a a a", None, None, None)]
    got = _found(periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)))
    assert set(got) == set(docs)
    for i, text in docs.items():
        words = (text or "").split()
        runs = brute.runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(words) if k not in gone)), text


def test_a_long_loop_in_one_text(spark):
    text = " ".join(str(i % 3001) for i in range(30_000)) + " end" * 9
    got = _found(periodic_runs(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")))
    assert got[1][0] == [(0, 30_000, 3001), (30_000, 9, 1)]
    assert got[1][1].split() == [*map(str, range(3001)), "end"]


def test_strongest_run_and_digests(spark):
    # Both loops hold their period five times; the first one counts.
    rows = [(1, "x a b a b a b a b a b y c c c d c c c d c c c d c c c d c c c d z"), (2, "no loop"), (3, None)]
    got = {r["doc_id"]: r for r in run_digests(periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert tuple(got[1])[1:6] == (2, 1, 10, 2, 5000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    expected = spark.range(1).select(F.sha2(F.lit("1,10,2\n12,20,4\n"), 256), F.sha2(F.lit("x a b y c c c d z"), 256), F.sha2(F.lit(""), 256)).first()
    assert (got[1]["runs_sha256"], got[1]["collapsed_sha256"]) == tuple(expected)[:2]
    assert got[2]["runs_sha256"] == got[3]["collapsed_sha256"] == expected[2]


def test_no_rows(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], SCHEMA))).collect() == []
