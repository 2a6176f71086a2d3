"""K-Means clustering and cluster reports.

Fitting uses MLlib's ``KMeans`` (k-means|| start). Cluster ids are then
renumbered by ascending centroid, so results do not depend on the order the
library returns centres in. Points are scored by :class:`NearestCentreModel`,
a small MLlib model whose scoring is a Spark array expression (no Python per
row) and which saves and loads like any MLlib stage.

Reports aggregate predictions to one row per (cluster, label) before anything
is gathered, so their cost does not depend on how many points there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class NearestCentreModel(
    Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Assigns each point the index of its nearest centre (Euclidean; ties to the lowest).

    Features may be an MLlib vector or an ``array<double>``.
    """

    centres = Param(
        Params._dummy(),
        "centres",
        "cluster centres, one list of coordinates per cluster",
        typeConverter=TypeConverters.toListListFloat,
    )

    @keyword_only
    def __init__(
        self,
        *,
        centres: Sequence[Sequence[float]] | None = None,
        featuresCol: str = "features",
        predictionCol: str = "prediction",
    ) -> None:
        super().__init__()
        self._setDefault(centres=[], featuresCol="features", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def getCentres(self) -> list[list[float]]:
        return self.getOrDefault(self.centres)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres = self.getCentres()
        if not centres:
            raise ValueError("the model has no centres")
        feats = F.col(self.getFeaturesCol())
        if isinstance(dataset.schema[self.getFeaturesCol()].dataType, VectorUDT):
            feats = vector_to_array(feats)
        return dataset.withColumn(self.getPredictionCol(), nearest_centre(feats, centres))


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an ``array<double>`` to a fixed point."""
    point = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(
        F.zip_with(features, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x
    )


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; ties go to the lowest index."""
    d = F.array(*[squared_distance(features, c) for c in centres])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def fit_kmeans(
    points: DataFrame, k: int = 3, iterations: int = 20, seed: int | None = 12345
) -> KMeansModel:
    """MLlib K-Means with k-means|| initialisation."""
    km = KMeans(k=k, maxIter=iterations, initMode="k-means||", featuresCol="features")
    if seed is not None:
        km = km.setSeed(seed)
    return km.fit(points)


def sorted_centres(model: KMeansModel) -> list[list[float]]:
    """The model's centres in ascending order, compared element by element."""
    return sorted([[float(v) for v in c] for c in model.clusterCenters()])


def renumbered_model(model: KMeansModel) -> NearestCentreModel:
    """A nearest-centre model whose cluster ids follow ascending centroids."""
    return NearestCentreModel(centres=sorted_centres(model))


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``(cluster, centroid)`` rows for a list of centres."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>")


def cluster_sizes(predictions: DataFrame) -> DataFrame:
    """Points per predicted cluster."""
    return predictions.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def cluster_label_counts(predictions: DataFrame) -> DataFrame:
    """Points per label and predicted cluster."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def cluster_label_shares(counts: DataFrame) -> DataFrame:
    """Each label's share of its cluster, from label counts."""
    total = F.sum("count").over(Window.partitionBy("prediction"))
    return counts.filter(F.col("count") > 0).select(
        "prediction", "label", "count", (F.col("count") / total).alias("share")
    )


def percent_correct(predictions: DataFrame) -> DataFrame:
    """Accuracy when each cluster predicts its majority label (ties: smallest label)."""
    counts = cluster_label_counts(predictions)
    order = Window.partitionBy("prediction").orderBy(F.col("count").desc(), F.col("label").asc())
    majority = counts.withColumn("rn", F.row_number().over(order))
    return majority.agg(
        F.coalesce(F.sum(F.when(F.col("rn") == 1, F.col("count"))), F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
    ).select(
        "correct",
        "total",
        F.when(F.col("total") > 0, F.col("correct") / F.col("total")).alias("accuracy"),
    )


def cluster_report(
    predictions: DataFrame, centres: Sequence[Sequence[float]], k: int | None = None
) -> DataFrame:
    """One row per cluster ``0..k-1``: size, centre and zero-filled label counts.

    ``k`` defaults to the number of centres; clusters without a centre get a
    null centroid, clusters without points get zero counts. ``labels`` lists
    every label seen, sorted, and ``label_counts`` maps each of them to the
    cluster's count. A null label is reported as ``unknown``.
    """
    spark = predictions.sparkSession
    k = len(centres) if k is None else k
    labelled = predictions.withColumn("label", F.coalesce(F.col("label"), F.lit("unknown")))
    counts = cluster_label_counts(labelled)
    per_cluster = counts.groupBy(F.col("prediction").alias("cluster")).agg(
        F.sum("count").cast("bigint").alias("instances"),
        F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("seen"),
        F.collect_list("label").alias("cluster_labels"),
    )
    clusters = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    everyone = Window.partitionBy()
    report = (
        clusters.join(per_cluster, "cluster", "left")
        .join(centres_frame(spark, list(centres)[:k]), "cluster", "left")
        .withColumn(
            "labels",
            F.array_sort(
                F.array_distinct(
                    F.flatten(F.collect_list(F.coalesce("cluster_labels", F.array().cast("array<string>"))).over(everyone))
                )
            ),
        )
        .withColumn("total", F.coalesce(F.sum("instances").over(everyone), F.lit(0)).cast("bigint"))
    )
    filled = F.transform(
        "labels", lambda lab: F.coalesce(F.try_element_at(F.col("seen"), lab), F.lit(0).cast("bigint"))
    )
    return report.select(
        "cluster",
        F.lit(k).cast("int").alias("k"),
        "total",
        "labels",
        F.coalesce("instances", F.lit(0)).cast("bigint").alias("instances"),
        "centroid",
        F.map_from_arrays("labels", filled).alias("label_counts"),
    ).orderBy("cluster")


def fitted_centroids(points: DataFrame, model: KMeansModel) -> DataFrame:
    """Non-empty clusters of a fit, numbered by ascending centroid, with sizes."""
    centres = sorted_centres(model)
    scored = NearestCentreModel(centres=centres).transform(points)
    sizes = {r["prediction"]: r["count"] for r in cluster_sizes(scored).collect()}
    kept = [c for i, c in enumerate(centres) if sizes.get(i, 0) > 0]
    rows = [(i, c, int(sizes[centres.index(c)])) for i, c in enumerate(kept)]
    return points.sparkSession.createDataFrame(rows, "cluster int, centroid array<double>, size bigint")


def kmeans_cost_by_k(points: DataFrame, ks: Sequence[int] = range(2, 9), iterations: int = 20, seed: int = 12345) -> DataFrame:
    """Within-cluster sum of squared distances of a K-Means fit for each ``k``."""
    rows = []
    for k in ks:
        model = fit_kmeans(points, k, iterations, seed)
        summary = model.summary
        rows.append((int(k), float(summary.trainingCost), len(model.clusterCenters()), int(summary.numIter)))
    return points.sparkSession.createDataFrame(
        rows, "k int, cost double, centres int, iterations int"
    )
