"""Activity recognition: predict the activity of a reading from its three axes.

Labelled readings are valid landed lines whose activity is one of the six
standard labels and whose axes are finite. Lines with ``line_id % 5 == 0``
are held out for testing; the rest train a random forest with Spark ML, which
grows its trees from distributed split statistics, so training reads the
data in parallel and never gathers it on the driver.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.operators import ingest
from motionframe.session import new_run_dir
from motionframe.sources.tables import sensor_lines

# The six activity labels the classifier learns, as written in readings.
ACTIVITY_LABELS = ["Walking", "Jogging", "Upstairs", "Downstairs", "Sitting", "Standing"]
HOLDOUT_MODULUS = 5


def labelled_readings(lines: DataFrame) -> DataFrame:
    """Valid readings with a standard label and finite axes."""
    readings = ingest.valid_readings(lines, keep=("line_id",))
    finite = F.lit(True)
    for axis in ("xaxis", "yaxis", "zaxis"):
        finite = finite & ~F.isnan(axis) & (F.abs(axis) != F.lit(float("inf")))
    return readings.filter(F.col("activity").isin(ACTIVITY_LABELS) & finite).select(
        "line_id", "activity", "xaxis", "yaxis", "zaxis"
    )


def split_holdout(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training lines (``line_id % 5 != 0``) and held-out test lines."""
    test = F.pmod(F.col("line_id"), F.lit(HOLDOUT_MODULUS)) == 0
    return readings.filter(~test), readings.filter(test)


def train(training: DataFrame, trees: int = 20, depth: int = 10, seed: int = 7):
    """Fit label indexing, feature assembly and a random forest on ``training``."""
    indexer = StringIndexer(inputCol="activity", outputCol="label").setStringOrderType("alphabetAsc")
    label_model = indexer.fit(training)
    stages = [
        label_model,
        VectorAssembler(inputCols=["xaxis", "yaxis", "zaxis"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=label_model.labels),
    ]
    return Pipeline(stages=stages).fit(training)


def save_predictor(model, path: str) -> None:
    """Save what predicts from the axes alone, so that it labels readings of any activity."""
    PipelineModel(stages=model.stages[1:]).write().save(path)


def train_and_save(lines: DataFrame, path: str) -> str:
    """Learn from all labelled readings of ``lines``, save the model below ``path`` and return its place."""
    stored, model = os.path.join(path, "labelled"), os.path.join(path, "model")
    labelled_readings(lines).write.parquet(stored)
    save_predictor(train(lines.sparkSession.read.parquet(stored)), model)
    return model


def predict(model, test: DataFrame) -> DataFrame:
    """line_id, the true activity and the predicted one for each test line."""
    return model.transform(test).select("line_id", "activity", "predicted")


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: share of test lines whose prediction equals the label."""
    return predictions.agg(
        F.avg((F.col("predicted") == F.col("activity")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_lines"),
    )


def activity_recognition(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the training lines and return predictions for the held-out ones.

    The labelled readings (five narrow columns) are written once to the
    shared folder and read back, so the several passes of indexing, split
    finding and tree growing scan that table instead of re-parsing raw lines.
    """
    path = os.path.join(new_run_dir(spark, "recognition"), "labelled")
    labelled_readings(sensor_lines(spark, folder)).write.parquet(path)
    training, test = split_holdout(spark.read.parquet(path))
    model = train(training)
    return predict(model, test)
