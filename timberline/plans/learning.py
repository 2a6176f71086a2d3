"""Machine-learning jobs over the stem dataset: features, splits, clustering, trees."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.species import normalize_species_column
from timberline.operators import classification as CL
from timberline.operators import clustering as C
from timberline.operators import datasets as D
from timberline.operators import features as FE
from timberline.operators import many_clusterings as MC
from timberline.operators import requests as RQ
from timberline.operators.c45 import c45_tree
from timberline.operators.runs import run_clustering
from timberline.plans import stored
from timberline.session import work_dir
from timberline.sources.tables import read_harvest_reports, read_table

# A fixed three-cluster model over (Length, Volume, DBH): short thin stems,
# medium stems and long thick stems.
FIXED_CENTRES = [[1200.0, 0.2, 180.0], [2000.0, 0.5, 250.0], [2800.0, 1.0, 330.0]]

# The clustering form's defaults.
DEFAULTS = {"k": 3, "iterations": 20, "ratio": 0.77, "seed": 12345, "centroid_seed": 12345}

# Worksite whose stems the saved model scores.
SCORED_WORKSITE = "Älvhöjden 3:12"


def _dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.stem_dataset(spark, tables_dir)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.prepare_features(_dataset(spark, tables_dir))


def _assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = C.NearestCentreModel(centres=FIXED_CENTRES)
    return model.transform(_points(spark, tables_dir))


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points of the stem dataset, features as an array."""
    return FE.features_as_array(_points(spark, tables_dir)).select("label", "features")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points tagged train (about 77%) or test, seed 12345."""
    split = FE.train_test_split(_points(spark, tables_dir), DEFAULTS["ratio"], DEFAULTS["seed"])
    return FE.features_as_array(split).select("label", "features", "split")


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached stems split 77/23 by a hash of their key."""
    attached = stored.attached_stems(spark, tables_dir)
    return FE.keyed_train_test_split(attached, DEFAULTS["ratio"], str(DEFAULTS["seed"]))


def kmeans_fit_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-Means centres (k=3, 20 iterations, seed 12345) of the stem dataset, with sizes."""
    points = _points(spark, tables_dir).checkpoint()
    model = C.fit_kmeans(points, DEFAULTS["k"], DEFAULTS["iterations"], DEFAULTS["centroid_seed"])
    return C.fitted_centroids(points, model)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point with the index of its nearest fixed centre."""
    return FE.features_as_array(_assigned(spark, tables_dir)).select("features", "prediction", "label")


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per fixed cluster."""
    return C.cluster_sizes(_assigned(spark, tables_dir))


def cluster_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per label and fixed cluster."""
    return C.cluster_label_counts(_assigned(spark, tables_dir))


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the fixed clusters over all points."""
    return C.cluster_report(_assigned(spark, tables_dir), FIXED_CENTRES, 3)


def cluster_label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's share of its fixed cluster."""
    return C.cluster_label_shares(C.cluster_label_counts(_assigned(spark, tables_dir)))


def percent_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority-label accuracy of the fixed clusters."""
    return C.percent_correct(_assigned(spark, tables_dir))


def run_kmeans_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run: fit on a 77% training part, report on the test part."""
    return run_clustering(_dataset(spark, tables_dir), "SpeciesGroupName", **DEFAULTS).report


def run_kmeans_clustering_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training-set run: fit and report on every row."""
    return run_clustering(
        _dataset(spark, tables_dir), "SpeciesGroupName", **DEFAULTS, use_train=True
    ).report


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fixed-centre model, reload it and score one worksite's stems."""
    model = C.NearestCentreModel(centres=FIXED_CENTRES)
    path = work_dir(spark, "models") + "/fixed_centres"
    model.save(path)
    loaded = C.NearestCentreModel.load(path)
    if loaded.getCentres() != model.getCentres():
        raise RuntimeError("the reloaded model differs from the saved one")
    points = FE.prepare_features(stored.stem_dataset(spark, tables_dir, worksites=[SCORED_WORKSITE]))
    return FE.features_as_array(loaded.transform(points)).select("features", "prediction", "label")


def _stem_key(df: DataFrame) -> Column:
    return F.concat_ws(":", F.col("worksite_id"), F.col("stem_key").cast("string"))


def decision_tree_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 entropy tree predicting species from length, volume and DBH.

    Trained on the keyed training side, scored on the keyed test side.
    """
    attached = stored.attached_stems(spark, tables_dir)
    tagged = attached.withColumn("split", FE.keyed_split(_stem_key(attached)))
    points = FE.prepare_features(tagged.select(*D.DATASET_COLUMNS, "split"), keep=["split"])
    points = points.checkpoint()
    train = points.filter(F.col("split") == "train")
    test = points.filter(F.col("split") == "test")
    model = CL.fit_decision_tree(train, max_depth=5)
    return CL.label_accuracy(CL.predict_labels(model, test))


def c45_species_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of a pruned C4.5 tree predicting species from length, volume and DBH, with their results on the keyed test side."""
    attached = stored.attached_stems(spark, tables_dir)
    measures = ["Length", "Volume", "DBH"]
    values = [F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in measures]
    trained = (FE.keyed_split(_stem_key(attached)) == "train").alias("trained")
    return c45_tree(attached.select(normalize_species_column("SpeciesGroupName").alias("label"), trained, *values), measures)


def cross_validate_tree(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Accuracy of the depth-5 entropy tree on each of three balanced folds."""
    points = CL.balanced_folds(_points(spark, tables_dir).checkpoint(), folds)
    results = []
    for fold in range(folds):
        train = points.filter(F.col("fold") != fold)
        test = points.filter(F.col("fold") == fold)
        model = CL.fit_decision_tree(train, max_depth=5)
        scored = CL.predict_labels(model, test)
        results.append(
            scored.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("label") == F.col("predicted_label")).alias("correct"),
            ).select(
                F.lit(fold).cast("int").alias("fold"),
                "rows",
                F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def kmeans_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-Means (k=10) over the embedding vectors, reported per cluster."""
    emb = read_table(spark, tables_dir, "embeddings")
    width = emb.agg(F.max(F.size("embedding"))).first()[0] or 0
    values = F.coalesce(
        F.transform("embedding", lambda x: F.coalesce(x.cast("double"), F.lit(0.0))),
        F.array_repeat(F.lit(0.0), width),
    )
    points = emb.select(
        F.coalesce(F.col("label").cast("string"), F.lit("unknown")).alias("label"),
        array_to_vector(values).alias("features"),
    ).checkpoint()
    fitted = C.fit_kmeans(points, 10, 20, 12345)
    model = C.renumbered_model(fitted)
    return C.cluster_report(model.transform(points), model.getCentres(), 10)


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training cost of K-Means fits for k = 2..8 on the stem dataset."""
    points = _points(spark, tables_dir).checkpoint()
    return C.kmeans_cost_by_k(points, range(2, 9), 20, 12345)


_RUN_SCHEMA = (
    "run_id bigint, dataset_name string, status string, reason string, cluster int, k int, "
    "total bigint, instances bigint, centroid array<double>, label_counts map<string,bigint>"
)


def _parse_seed(value: object) -> int | None:
    """A seed as typed: blank or missing means none; otherwise an integer."""
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        return int(value)
    text = str(value).strip()
    if not text:
        return None
    return int(text)


def _check_ml_request(r, datasets: set[str]) -> tuple[str | None, dict]:
    """Rejection reason of a clustering request, or its run arguments."""
    if (r["algorithm"] or "").strip().lower() != "kmeans":
        return f"unsupported algorithm {r['algorithm']!r}", {}
    if r["dataset_name"] not in datasets:
        return f"unknown dataset {r['dataset_name']!r}", {}
    if r["k"] is None or r["k"] < 2:
        return f"k must be at least 2, not {r['k']}", {}
    ratio = r["split_ratio"]
    if not r["use_train"] and (ratio is None or ratio != ratio or not 0.0 < ratio <= 1.0):
        return f"invalid split ratio {ratio}", {}
    try:
        centroid_seed = _parse_seed(r["centroid_seed"])
    except ValueError:
        return f"invalid centroid seed {r['centroid_seed']!r}", {}
    label = r["label"] or None
    args = {
        "label": label,
        "k": int(r["k"]),
        "iterations": int(r["iterations"]),
        "ratio": float(ratio) if ratio is not None and ratio == ratio else 0.77,
        "seed": _parse_seed(r["seed"]),
        "centroid_seed": centroid_seed,
        "use_train": bool(r["use_train"]),
    }
    return None, args


def _clustering_points(rows: DataFrame, labels: set[str | None], features: list[str]) -> DataFrame:
    """Dataset rows with a number, features without nulls, and a column for each label that a run asks for."""
    named = [normalize_species_column(F.col(x).cast("string")).alias(f"label {x}") for x in sorted(labels & set(rows.columns))]
    values = [F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x) for x in features]
    return rows.select("name", F.monotonically_increasing_id().alias("row"), *values, *named)


def serve_ml_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every queued clustering request against its named dataset.

    The named datasets are the ones the extraction requests build, from one
    extraction. Each request is checked first; a rejected run gets one row with its
    reason, an accepted run one row per cluster of its report. All runs are fitted
    together, in as many passes over the datasets as the longest of them needs.
    """
    reviewed = RQ.review_extract_requests(read_table(spark, tables_dir, "extract_requests")).checkpoint()
    rows = RQ.request_dataset_rows(read_harvest_reports(spark, tables_dir), RQ.request_selections(reviewed))
    datasets = {r["name"] for r in reviewed.filter("accepted").select("name").collect()}
    queue = read_table(spark, tables_dir, "ml_requests").orderBy("requested_at", "run_id").collect()
    checked = [(r, *_check_ml_request(r, datasets)) for r in queue]
    runs = {r["run_id"]: MC.Run(r["run_id"], r["dataset_name"], **args) for r, reason, args in checked if reason is None}
    features = FE.numeric_columns(rows)
    points = _clustering_points(rows, {run.label for run in runs.values()}, features).checkpoint()
    MC.fit_all(points, list(runs.values()), features)
    counts = MC.label_counts(points, list(runs.values()), features)
    out = []
    for r, reason, _ in checked:
        run = runs.get(r["run_id"])
        if run is not None and run.centres is None:
            reason = "the training part is empty"
        if reason is not None:
            out.append((r["run_id"], r["dataset_name"], "rejected", reason, None, None, None, None, None, None))
            continue
        found = counts[run.run_id]
        labels = sorted({label for _, label in found})
        for cluster in range(run.k):
            own = {label: found.get((cluster, label), 0) for label in labels}
            centre = run.centres[cluster].tolist() if cluster < len(run.centres) else None
            out.append((run.run_id, run.dataset, "ok", None, cluster, run.k, sum(found.values()), sum(own.values()), centre, own))
    return spark.createDataFrame(out, _RUN_SCHEMA)
