"""Column functions: species vocabulary and display names."""

from __future__ import annotations

from timberline.functions.names import display_name
from timberline.functions.species import normalize_species_column


def test_normalize_species(spark):
    names = ["GRAN", "Contortatall", "Övrigt löv", "Ek", None, " Gran", "Björk", "Björk", "contorta", "TALL "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_species_column("n")).collect()]
    assert got == ["gran", "tall", "löv", "unknown", "unknown", "gran", "björk", "unknown", "contorta", "tall"]


def test_normalize_without_vocabulary_keeps_names(spark):
    df = spark.createDataFrame([("Gran",), (None,)], "n string")
    assert [r[0] for r in df.select(normalize_species_column("n", None)).collect()] == ["Gran", "unknown"]


def test_display_name(spark):
    ids = [None, "", "  ", "\t\n", "A", " A"]
    df = spark.createDataFrame([(i,) for i in ids], "i string")
    got = [r[0] for r in df.select(display_name("i")).collect()]
    assert got == ["No name", "No name", "No name", "No name", "A", " A"]
