"""Resumable end-to-end pipeline from raw tasks to triaged submissions."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull
from pyspark.sql.types import StringType, StructField, StructType

from deskroute.labels import is_urgent
from deskroute.models.priority import (
    BASELINE_BOOSTING,
    BASELINE_FOREST,
    BOOSTING_FIT_ROWS,
    BoostingSettings,
    ForestSettings,
    card_path,
)
from deskroute.models.tuning import ForestGrid
from deskroute.plans.assignment import compare_with_random
from deskroute.plans.preparation import save_cleaned, save_preprocessed
from deskroute.plans.reporting import compile_report
from deskroute.plans.training import (
    train_category_models,
    train_priority_models,
    tune_priority_model,
)
from deskroute.plans.triage import triage_batch
from deskroute.plans.workforce import save_profiles
from deskroute.schemas import TASKS
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.history_csv import CsvHistory, store_history
from deskroute.sources.inputs import read_input
from deskroute.sources.profile_json import read_profiles
from deskroute.sources.storage import completed_at, read_table

__all__ = ["triage_end_to_end"]

log = logging.getLogger(__name__)

REQUIRED_TASK_COLUMNS = ("task_id", "description", "category", "priority", "assignee")
REQUIRED_SUBMISSION_COLUMNS = ("submission_id", "description")

_PREPROCESSED = StructType([*TASKS, StructField("clean_text", StringType())])


def _run_if_stale(
    spark: SparkSession,
    folder: str,
    stage: Callable,
    reads: list[str],
    writes: list[str],
) -> None:
    """Run a stage if any of its outputs is missing, incomplete or older than its latest input."""
    output_times = [completed_at(spark, f"{folder}/{name}") for name in writes]
    latest_input_time = max(
        (completed_at(spark, f"{folder}/{name}") for name in reads), default=0
    )
    is_stale = None in output_times or min(output_times) < latest_input_time
    log.info("%s %s", "Building" if is_stale else "Keeping", writes[0])
    if is_stale:
        stage()


def _count_output_rows(raw: DataFrame, folder: str) -> DataFrame:
    """Count the rows per team in the raw input and each saved output."""
    spark, row_count = raw.sparkSession, count("*")

    def group_by_team(name: str, schema: str = "team string"):
        return read_table(spark, f"{folder}/{name}", schema).groupBy("team")

    counts = [
        raw.groupBy("team").agg(row_count.alias("raw_rows")),
        group_by_team(layout.CLEANED_TASKS).agg(row_count.alias("cleaned_tasks")),
        group_by_team(layout.PREPROCESSED_TASKS).agg(
            row_count.alias("preprocessed_tasks")
        ),
        read_profiles(spark, f"{folder}/{layout.AGENT_PROFILES}")
        .groupBy("team")
        .agg(row_count.alias("agents")),
        group_by_team(layout.REJECTED_SUBMISSIONS).agg(row_count.alias("rejected")),
        group_by_team(
            layout.PREDICTIONS,
            "team string, recommended_assignee string, predicted_priority string",
        ).agg(
            row_count.alias("triaged"),
            count("recommended_assignee").alias("assigned"),
            count_if(is_urgent("predicted_priority")).alias("predicted_urgent"),
        ),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    return unioned.groupBy("team").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in unioned.columns[1:])
    )


def triage_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tuning: ForestGrid | None = None,
    forest: ForestSettings = BASELINE_FOREST,
    boosting: BoostingSettings = BASELINE_BOOSTING,
    fit_rows: int = BOOSTING_FIT_ROWS,
    history: CsvHistory | None = None,
) -> DataFrame:
    """Clean, preprocess, train, build profiles, triage and report; return row counts per team for reconciliation.

    Each stage writes its output for the next to read. A rerun on the same output folder skips completed stages,
    so new input requires a new folder. If a ``tuning`` grid is given, the priority forest is also tuned. If
    ``history`` is given, it is imported first and used instead of the input folder's tasks.

    The result counts each team's rows in the raw table and in each saved output, and how many of its triaged
    submissions were assigned or predicted High or Urgent, so that dropped rows can be traced to a stage.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "triage_end_to_end")
    if history:
        raw = store_history(spark, history, folder, REQUIRED_TASK_COLUMNS)
    else:
        raw = read_input(spark, input_dir, "tasks", REQUIRED_TASK_COLUMNS)
    read_input(spark, input_dir, "submissions", REQUIRED_SUBMISSION_COLUMNS)
    run_stage = partial(_run_if_stale, spark, folder)

    run_stage(
        partial(save_cleaned, raw, folder),
        reads=[],
        writes=[layout.CLEANED_TASKS, layout.CLEANED_TASKS_CSV, layout.CLEANING_COUNTS],
    )
    tasks = read_table(spark, f"{folder}/{layout.CLEANED_TASKS}", TASKS)
    run_stage(
        partial(save_preprocessed, tasks, folder),
        reads=[layout.CLEANED_TASKS],
        writes=[
            layout.PREPROCESSED_TASKS,
            layout.PREPROCESSING_COUNTS,
            layout.PREPROCESSING_PREVIEW,
        ],
    )
    texts = read_table(spark, f"{folder}/{layout.PREPROCESSED_TASKS}", _PREPROCESSED)

    priority_card_path = card_path(layout.PRIORITY_MODEL)
    train_category = partial(
        run_stage,
        partial(train_category_models, texts, folder),
        reads=[layout.PREPROCESSED_TASKS],
        writes=[layout.CATEGORY_MODEL, layout.CATEGORY_COMPARISON],
    )
    train_priority = partial(
        run_stage,
        partial(train_priority_models, texts, folder, forest, boosting, fit_rows),
        reads=[layout.PREPROCESSED_TASKS],
        writes=[priority_card_path, layout.PRIORITY_COMPARISON],
    )
    compare_policies = partial(
        run_stage,
        partial(compare_with_random, tasks, tasks, f"{folder}/{layout.POLICY_BALANCE}"),
        reads=[layout.CLEANED_TASKS],
        writes=[f"{layout.POLICY_BALANCE}/{layout.TASKS_PER_AGENT}"],
    )
    run_concurrently(spark, [train_category, train_priority, compare_policies])
    if tuning:
        tune = partial(tune_priority_model, texts, folder, tuning, forest, fit_rows)
        run_stage(
            tune, reads=[layout.PRIORITY_COMPARISON], writes=[layout.TUNING_COMPARISON]
        )

    run_stage(
        partial(save_profiles, tasks, folder),
        reads=[layout.CLEANED_TASKS],
        writes=[layout.AGENT_PROFILES],
    )
    run_stage(
        partial(triage_batch, spark, input_dir, folder, model_dir=folder),
        reads=[layout.CATEGORY_MODEL, priority_card_path, layout.AGENT_PROFILES],
        writes=[
            layout.PREDICTIONS,
            layout.PREDICTIONS_CSV,
            layout.REJECTED_SUBMISSIONS,
        ],
    )
    compile_report(spark, folder)
    return _count_output_rows(raw, folder)
