"""Species classification with MLlib decision trees.

MLlib trees use binary splits and information gain; they are an entropy
tree, not C4.5 with gain ratio and multi-way splits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_decision_tree(train: DataFrame, max_depth: int = 5, seed: int = 12345) -> PipelineModel:
    """Index labels, fit an entropy tree on ``features`` and map predictions back to labels."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    tree = DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label_index",
        predictionCol="prediction_index",
        impurity="entropy",
        maxDepth=max_depth,
        seed=seed,
    )
    pipeline = Pipeline(stages=[indexer, tree])
    model = pipeline.fit(train)
    back = IndexToString(
        inputCol="prediction_index", outputCol="predicted_label", labels=model.stages[0].labels
    )
    return PipelineModel(stages=[*model.stages, back])


def predict_labels(model: PipelineModel, points: DataFrame) -> DataFrame:
    """``label`` and ``predicted_label`` for each point; unseen labels are kept."""
    indexer, tree, back = model.stages
    return back.transform(tree.transform(points)).select("label", "predicted_label")


def label_accuracy(predicted: DataFrame) -> DataFrame:
    """Per true label: test rows and correct predictions, plus overall accuracy."""
    per_label = predicted.groupBy("label").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("label") == F.col("predicted_label")).alias("correct"),
    )
    everyone = Window.partitionBy()
    return per_label.withColumn(
        "accuracy", F.sum("correct").over(everyone) / F.sum("test_rows").over(everyone)
    )


def balanced_folds(df: DataFrame, folds: int = 3) -> DataFrame:
    """Add ``fold`` so that fold sizes differ by at most one row.

    Rows are dealt round robin within each partition, and a partition goes on
    where the one before it ended, so no row is moved or sorted. Checkpoint
    ``df`` first: its rows must keep their partitions from one read to the next.
    """
    placed = df.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each partition.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    nth = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn("fold", F.pmod(nth, F.lit(folds)).cast("int"))
        .drop("_id", "_part", "_before")
    )
