"""A whole clustering run: features, split, fit, score and report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.operators import clustering as C
from timberline.operators.features import prepare_features, train_test_split


@dataclass
class ClusteringRun:
    """Result of :func:`run_clustering`: the report and the renumbered model."""

    report: DataFrame
    model: C.NearestCentreModel
    predictions: DataFrame


def clustering_input(
    df: DataFrame,
    label: str | None = "SpeciesGroupName",
    ratio: float = 0.77,
    seed: int | None = 12345,
    use_train: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Labelled points split into ``(train, test)``, checkpointed once.

    With ``use_train`` both parts are all points. The points (with their
    split) are checkpointed to the shared checkpoint folder, so every fit and
    report reads one stable input that survives lost executors.
    """
    points = prepare_features(df, label)
    if use_train:
        split = points.checkpoint()
        return split, split
    if not 0.0 < ratio <= 1.0:
        raise ValueError(f"split ratio must be in (0, 1], not {ratio}")
    split = train_test_split(points, ratio, seed).checkpoint()
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def fit_and_report(
    train: DataFrame, test: DataFrame, k: int = 3, iterations: int = 20, centroid_seed: int | None = 12345
) -> ClusteringRun:
    """Fit K-Means on ``train`` and report the clusters of ``test``."""
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    if train.isEmpty():
        raise ValueError("the training part is empty")
    fitted = C.fit_kmeans(train, k, iterations, centroid_seed)
    model = C.renumbered_model(fitted)
    predictions = model.transform(test.select("label", "features"))
    report = C.cluster_report(predictions, model.getCentres(), k)
    return ClusteringRun(report=report, model=model, predictions=predictions)


def run_clustering(
    df: DataFrame,
    label: str | None = "SpeciesGroupName",
    k: int = 3,
    iterations: int = 20,
    ratio: float = 0.77,
    seed: int | None = 12345,
    centroid_seed: int | None = 12345,
    use_train: bool = False,
) -> ClusteringRun:
    """Fit K-Means on a training part and report clusters on the test part.

    With ``use_train`` it fits and reports on all rows.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    train, test = clustering_input(df, label, ratio, seed, use_train)
    return fit_and_report(train, test, k, iterations, centroid_seed)
