"""K-Means, nearest-centre scoring and cluster reports."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from timberline.operators import clustering as C
from timberline.operators import features as FE
from timberline.operators.classification import balanced_folds
from timberline.plans import learning


@pytest.fixture(scope="module")
def blobs(spark):
    """Three far-apart groups; the label is the group's name (made-up points)."""
    rows = []
    for i in range(300):
        g = i % 3
        rows.append((f"g{g}", [1000.0 * g + (i % 16) / 16, 500.0 * g + (i % 32) / 32]))
    return spark.createDataFrame(rows, "label string, f array<double>").select(
        "label", array_to_vector("f").alias("features")
    )


def test_kmeans_finds_separated_groups(blobs):
    model = C.fit_kmeans(blobs, 3, 20, 12345)
    centres = C.sorted_centres(model)
    assert [round(c[0], -2) for c in centres] == [0.0, 1000.0, 2000.0]
    scored = C.NearestCentreModel(centres=centres).transform(blobs)
    counts = {(r["label"], r["prediction"]): r["count"] for r in C.cluster_label_counts(scored).collect()}
    assert counts == {("g0", 0): 100, ("g1", 1): 100, ("g2", 2): 100}
    acc = C.percent_correct(scored).first()
    assert (acc["correct"], acc["total"], acc["accuracy"]) == (300, 300, 1.0)


def test_nearest_centre_ties_go_to_lowest(spark):
    df = spark.createDataFrame([([1.0],), ([3.0],), ([2.0],)], "features array<double>")
    model = C.NearestCentreModel(centres=[[2.0], [0.0], [4.0]])
    got = [r["prediction"] for r in model.transform(df).collect()]
    assert got == [0, 0, 0]


def test_cluster_report_zero_fills(spark):
    preds = spark.createDataFrame([("a", 0), ("b", 0), ("a", 2)], "label string, prediction int")
    rows = C.cluster_report(preds, [[0.0], [1.0]], 3).collect()
    assert [r["cluster"] for r in rows] == [0, 1, 2]
    assert [r["instances"] for r in rows] == [2, 0, 1]
    assert rows[1]["label_counts"] == {"a": 0, "b": 0}
    assert rows[2]["centroid"] is None
    assert all(r["total"] == 3 and list(r["labels"]) == ["a", "b"] for r in rows)


def test_model_save_and_load_scores_the_same(spark, blobs, tmp_path):
    model = C.NearestCentreModel(centres=[[0.0, 0.0], [1000.0, 500.0], [2000.0, 1000.0]])
    path = str(tmp_path / "m")
    model.save(path)
    loaded = C.NearestCentreModel.load(path)
    a = model.transform(blobs).select("prediction").collect()
    b = loaded.transform(blobs).select("prediction").collect()
    assert a == b


def test_split_is_complete_and_reproducible(spark):
    points = spark.range(2000).select(F.lit("x").alias("label"), array_to_vector(F.array(F.col("id").cast("double"))).alias("features"))
    a = FE.train_test_split(points, 0.77, 12345)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == 2000
    assert abs(counts["train"] / 2000 - 0.77) < 3 * (0.77 * 0.23 / 2000) ** 0.5 + 0.002
    assert a.collect() == FE.train_test_split(points, 0.77, 12345).collect()


def test_keyed_split_threshold(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "worksite_id string, stem_key long").withColumn(
        "SpeciesGroupName", F.lit("Gran")
    )
    got = FE.keyed_train_test_split(df).collect()
    import hashlib

    for r in got:
        digest = hashlib.md5(f"12345:{r['worksite_id']}:{r['stem_key']}".encode()).hexdigest()[:8]
        assert r["split"] == ("train" if digest < "c51eb851" else "test")


def test_balanced_folds(spark):
    df = spark.range(1001)
    sizes = sorted(r["count"] for r in balanced_folds(df, 3).groupBy("fold").count().collect())
    assert sizes == [333, 334, 334]


def test_prepare_features_uses_numeric_columns_in_order(spark):
    df = spark.createDataFrame(
        [(900, 0.375, None, "GRAN"), (None, None, 100, None)],
        "Length long, Volume double, DBH long, SpeciesGroupName string",
    )
    got = FE.features_as_array(FE.prepare_features(df)).collect()
    assert [(r["label"], list(r["features"])) for r in got] == [
        ("gran", [900.0, 0.375, 0.0]),
        ("unknown", [0.0, 0.0, 100.0]),
    ]
    unlabelled = FE.prepare_features(df.drop("SpeciesGroupName"), label="SpeciesGroupName")
    assert {r["label"] for r in unlabelled.collect()} == {""}


def test_cross_validation_scores_every_row_once(spark, sf0001):
    rows = learning.cross_validate_tree(spark, sf0001).collect()
    sizes = [r["rows"] for r in sorted(rows, key=lambda r: r["fold"])]
    assert [r["fold"] for r in rows] == [0, 1, 2] and max(sizes) - min(sizes) <= 1
    assert sum(sizes) == learning.prepare_features(spark, sf0001).count()
    assert all(r["accuracy"] > 0.3 for r in rows)
