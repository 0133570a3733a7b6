"""Reproducible samples, stratified splits and folds, and class weights.

Each task gets a seeded random draw derived from its id. Splits use the exact quantiles of each label's draws as
thresholds, which preserves label proportions to within one task without sorting a label's rows in a single partition.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, row_number, when

from deskroute.functions.draws import DEFAULT_SEED, uniform
from deskroute.functions.lookup import map_lookup
from deskroute.labels import VALID_LABELS, has_valid_label, label_index
from deskroute.operators.profiling import value_counts
from deskroute.operators.quantiles import exact_quantiles
from deskroute.operators.skew import salt
from deskroute.sources.storage import materialize

SAMPLE_SIZE = 150
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# The oversampling pass is expected to keep twice a label's quota plus this many tasks.
_OVERSAMPLING_MARGIN = 50


def sample_per_team(
    tasks: DataFrame, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the ``size`` tasks with the lowest draws per team, ranking within salt buckets and then across them."""

    def sample_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            uniform("task_id", "sample", seed), "task_id"
        )
        return (
            df.withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= size)
            .drop("place")
        )

    return sample_per_group(
        sample_per_group(tasks, "team", salt(tasks, "task_id")), "team"
    )


def sample_per_label(
    tasks: DataFrame,
    label: str,
    label_counts: Mapping[str, int],
    max_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take a proportional stratified sample of up to ``max_rows`` tasks by lowest draw, with at least one per label.

    One pass oversamples all labels. A label falls back to ranking all its tasks only if that pass misses its quota.
    """
    total = sum(label_counts.values())
    if total <= max_rows:
        return tasks
    draw = uniform("task_id", f"{label} sample", seed)
    quotas = {
        name: max(1, max_rows * count // total) for name, count in label_counts.items()
    }
    fractions = {
        name: (2 * quotas[name] + _OVERSAMPLING_MARGIN) / max(count, 1)
        for name, count in label_counts.items()
    }
    oversampled = materialize(tasks.filter(draw < map_lookup(label, fractions)))
    oversampled_counts = dict(oversampled.groupBy(label).count().collect())

    def sample_stratum(name: str) -> DataFrame:
        candidates = (
            oversampled if oversampled_counts.get(name, 0) >= quotas[name] else tasks
        )
        return (
            candidates.filter(col(label) == name)
            .orderBy(draw, "task_id")
            .limit(quotas[name])
        )

    return reduce(DataFrame.union, map(sample_stratum, label_counts))


def _with_stratified_split(
    tasks: DataFrame, label: str, draw: Column, split_points: list[float]
) -> DataFrame:
    """Filter to tasks with a valid label and add ``part``, the number of the label's thresholds that ``draw`` exceeds."""
    labelled = tasks.filter(has_valid_label(label))
    labels = VALID_LABELS[label]
    quantiles = exact_quantiles(
        labelled, label, labels, draw, split_points, in_unit_range=True
    )
    thresholds = map_lookup(
        label, {name: quantiles.get(name, split_points) for name in labels}
    )
    return labelled.withColumn(
        "part",
        sum(
            (draw > thresholds[index]).cast("int") for index in range(len(split_points))
        ),
    )


def with_train_test_split(
    tasks: DataFrame,
    label: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Filter to tasks with a valid label and add ``subset`` (train or test). The input is scanned multiple times."""
    splits = _with_stratified_split(
        tasks, label, uniform("task_id", f"{label} split", seed), [1 - test_fraction]
    )
    return splits.withColumn(
        "subset", when(col("part") == 0, "train").otherwise("test")
    ).drop("part")


def with_fold(
    tasks: DataFrame, label: str, num_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Filter to tasks with a valid label and add a 0-based ``fold``. The input is scanned multiple times."""
    split_points = [fold / num_folds for fold in range(1, num_folds)]
    return _with_stratified_split(
        tasks, label, uniform("task_id", f"{label} folds", seed), split_points
    ).withColumnRenamed("part", "fold")


def filter_train_set(tasks: DataFrame) -> DataFrame:
    """Return the rows that ``with_train_test_split`` assigned to the training set."""
    return tasks.filter(col("subset") == "train")


def filter_test_set(tasks: DataFrame) -> DataFrame:
    """Return the rows that ``with_train_test_split`` assigned to the test set."""
    return tasks.filter(col("subset") == "test")


def compute_class_weights(tasks: DataFrame, label: str) -> DataFrame:
    """Return the alphabetical index, task count and balanced class weight of each valid label in the data."""
    global_window = Window.partitionBy()
    return value_counts(tasks.filter(has_valid_label(label)), label).select(
        label,
        label_index(label, sorted(VALID_LABELS[label])).alias("label_code"),
        "task_count",
        (avg("task_count").over(global_window) / col("task_count")).alias(
            "class_weight"
        ),
    )
