"""Monitoring jobs that evaluate the recommender, past assignments and the category model against actual outcomes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    trunc,
    try_divide,
    when,
)

from deskroute.functions.values import parse_timestamp
from deskroute.labels import has_valid_label
from deskroute.models.category import CategoryModel
from deskroute.operators.cleaning import cleaned
from deskroute.operators.hindsight import audit_overload, backtest
from deskroute.plans.diagnostics import bayes_on_all, classify_submissions
from deskroute.plans.features import load_labelled_texts
from deskroute.sources import layout
from deskroute.sources.inputs import read_submissions, read_tasks
from deskroute.sources.storage import is_complete, materialize

__all__ = ["assignment_backtest", "category_model_monitor", "overload_history_audit"]


def _read_dated_assignments(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    created_at = parse_timestamp("created_date").alias("created_at")
    tasks = cleaned(
        read_tasks(spark, input_dir),
        "team",
        "assignee",
        "priority",
        created_at,
        *columns,
    )
    return tasks.filter("assignee IS NOT NULL AND created_at IS NOT NULL")


def assignment_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the recommender against each month's actual assignments, using agent profiles from prior months.

    Returns one row per team and month with tasks and previously seen agents: how often the actual assignee ranked
    first or was new, their mean reciprocal rank, and the mean category affinity of the actual and recommended agents.
    Tasks without an assignee or a parseable creation date are excluded.
    """
    return backtest(_read_dated_assignments(spark, input_dir, "category"))


def overload_history_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the open backlog as of each task's creation and flag urgent tasks assigned to overloaded agents.

    Returns one row per assigned task with a parseable creation date. A task is open strictly between its creation and
    resolution. It stays open indefinitely if its resolution hours are missing, and is never open if they are not
    positive. A team's agents are those who had been assigned a task by that time.
    """
    return audit_overload(
        materialize(_read_dated_assignments(spark, input_dir, "resolution_hours"))
    )


def monitor_model_weekly(model: CategoryModel, submissions: DataFrame) -> DataFrame:
    """Compute the ``category_model_monitor`` metrics for a naive Bayes model, whose intercepts are log class priors."""
    predictions = model.vocabulary.with_coverage(
        classify_submissions(model, submissions)
    )
    predicted = col("predicted_category")
    is_labelled = has_valid_label("category")
    share_diffs = (
        F.abs(avg((predicted == category).cast("int")) - math.exp(log_prior))
        for category, log_prior in zip(model.categories, model.intercepts, strict=True)
    )
    return predictions.groupBy(
        trunc(col("received_at").cast("date"), "week").alias("week_start")
    ).agg(
        count("*").alias("submission_count"),
        try_divide(F.sum("term_uses") - F.sum("known_uses"), F.sum("term_uses")).alias(
            "unknown_term_share"
        ),
        count_if(col("known_uses") == 0).alias("unmatched_submissions"),
        avg("probability").alias("mean_probability"),
        count_if(is_labelled).alias("labelled_submissions"),
        avg(when(is_labelled, (predicted == col("category")).cast("int"))).alias(
            "agreement"
        ),
        (sum(share_diffs, lit(0.0)) / 2).alias("category_shift"),
    )


def category_model_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly drift metrics for the saved vocabulary and naive Bayes model on new submissions.

    Returns one row per week received, starting on Monday: the out-of-vocabulary rate, the number of submissions with
    no known terms, mean confidence, agreement with the reporters' labels, and the total variation distance between the
    predicted and training category distributions. The model is loaded from ``monitored_model`` in the output folder,
    and is first trained on the task history if it has not been saved yet.
    """
    model_path = f"{layout.resolve_output_folder(spark, output_dir, 'category_model_monitor')}/monitored_model"
    if not is_complete(spark, model_path):
        bayes_on_all(load_labelled_texts(spark, input_dir)).save(spark, model_path)
    submissions = read_submissions(
        spark, input_dir, "description", "category", "received_at"
    )
    return monitor_model_weekly(CategoryModel.load(spark, model_path), submissions)
