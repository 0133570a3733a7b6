"""Training and evaluation utilities shared by the category and priority classifiers."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    when,
)

from deskroute.operators.evaluation import confusion_counts
from deskroute.sources.storage import checkpoint_df

_TIE_TOLERANCE = 1e-9
_DEFAULT_PARTITIONS = 8


class NoTrainingTasksError(ValueError):
    """Raised when no task has both usable text and a valid label."""

    def __init__(self, label: str):
        super().__init__(
            f"Cannot train: no task has both usable text and a valid {label}."
        )


class Classifier(Protocol):
    """A fitted model that predicts the ``label`` column of tasks."""

    name: str
    label: str

    def predict(self, texts: DataFrame, output: str) -> DataFrame:
        """Add the predicted label as the column ``output``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all model state required for inference."""


def argmax_label(scores_col: str, labels: Sequence[str]) -> Column:
    """Return the label with the highest score in ``scores_col``, breaking near-ties by label order."""
    threshold = array_max(scores_col) - _TIE_TOLERANCE
    candidates = (
        when(get(scores_col, index) >= threshold, label)
        for index, label in enumerate(labels)
    )
    return coalesce(*candidates, lit(None).cast("string"))


def compute_partition_count(row_count: int, rows_per_partition: tuple[int, int]) -> int:
    """Return the default partition count, adjusted to fit the (min, max) bounds in ``rows_per_partition``."""
    min_rows, max_rows = rows_per_partition
    return max(
        min(_DEFAULT_PARTITIONS, row_count // min_rows),
        math.ceil(row_count / max_rows),
        1,
    )


def repartition_for_training(
    df: DataFrame, row_count: int, rows_per_partition: tuple[int, int]
) -> DataFrame:
    """Repartition and sort deterministically by ``task_id``, then drop that column and checkpoint the result.

    MLlib's random sampling depends on partition and row order, so this makes training reproducible on any cluster.
    """
    partitions = compute_partition_count(row_count, rows_per_partition)
    return checkpoint_df(
        df.repartition(partitions, "task_id")
        .sortWithinPartitions("task_id")
        .drop("task_id")
    )


def compute_confusion_counts(
    models: Sequence[Classifier], tasks: DataFrame
) -> DataFrame:
    """Compute confusion matrix counts for each ``model`` on labelled tasks."""
    # The generator blocks predicate pushdown on the prediction, which would otherwise score every task twice.
    predicted = explode_outer(array("predicted_label")).alias("predicted_label")
    predictions = (
        model.predict(tasks, "predicted_label").select(
            lit(model.name).alias("model"),
            col(model.label).alias("true_label"),
            predicted,
        )
        for model in models
    )
    return confusion_counts(reduce(DataFrame.unionByName, predictions), ["model"])
