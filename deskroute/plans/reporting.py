"""Jobs that compile a report from the results available in an output folder."""

import logging
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from deskroute.labels import PRIORITIES
from deskroute.operators.cleaning import cleaned
from deskroute.operators.evaluation import METRICS, best_runs, percent_columns
from deskroute.operators.policies import compute_spread_reduction
from deskroute.operators.profiling import summarize_dataset
from deskroute.plans.assignment import assignment_policy_balance
from deskroute.plans.evaluation import run_metrics
from deskroute.plans.triage import save_starter_models, triage_batch
from deskroute.plans.workforce import agent_profiles_build, save_profiles
from deskroute.schemas import TASKS
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.inputs import read_tasks, create_small_df
from deskroute.sources.profile_json import read_profiles
from deskroute.sources.storage import (
    copy_lines,
    is_complete,
    materialize,
    read_table,
    write_table,
)

__all__ = ["metrics_summary", "triage_balance_report"]

log = logging.getLogger(__name__)

TRAINING_JOBS = ("category", "priority", "tuning")

_METRICS_SCHEMA = "run_id long, experiment_id long, model string, " + ", ".join(
    f"{name} double" for name in METRICS
)
_REPORT_SCHEMA = "section string, item string, value string"

# Relative path and schema of each saved result that is copied into the report as a separate table.
_REPORT_TABLES = {
    "balance": (
        f"{layout.POLICY_BALANCE}/{layout.TASKS_PER_AGENT}",
        "team string, agent string, scored_tasks long, random_tasks long",
    ),
    "triage": (
        layout.PREDICTIONS,
        "submission_id long, team string, description string, predicted_category string, predicted_priority string, "
        "recommended_assignee string, reasoning string",
    ),
}


def _unpivot_to_items(df: DataFrame, **columns: str) -> DataFrame:
    string_values = df.select(
        *(col(column).cast("string").alias(item) for item, column in columns.items())
    )
    return string_values.unpivot([], list(columns), "item", "value")


def _dataset_items(spark: SparkSession, path: str) -> DataFrame:
    summary = summarize_dataset(read_table(spark, path, TASKS))
    return _unpivot_to_items(
        summary,
        total_tasks="task_count",
        categories="categories",
        priorities="priorities",
        team_members="member_count",
    )


def _workload_items(spark: SparkSession, path: str) -> DataFrame:
    workload_range = read_profiles(spark, path).agg(
        F.min("workload").alias("least"), F.max("workload").alias("most")
    )
    return _unpivot_to_items(workload_range.dropna(), min_load="least", max_load="most")


def _comparison_items(spark: SparkSession, path: str) -> DataFrame:
    runs = read_table(spark, path, _METRICS_SCHEMA)
    latest_runs = runs.filter(
        col("experiment_id") == runs.agg(F.max("experiment_id")).scalar()
    )
    scores = latest_runs.select(
        concat_ws(" ", "run_id", "model"), concat_ws(" / ", *percent_columns())
    )
    return scores.union(best_runs(latest_runs).select(lit("best_model"), "model")).toDF(
        "item", "value"
    )


def compile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the results saved in ``folder`` and write the summary there with the run timestamp.

    Also writes the ``balance`` table (task counts per agent under both policies) and the ``triage`` table (all
    predictions). Missing results are recorded in ``missing_inputs`` and their sections are skipped.
    """
    sources = {
        "dataset": (f"{folder}/{layout.CLEANED_TASKS}", _dataset_items),
        **{
            job: (f"{folder}/{layout.METRICS}/{job}", _comparison_items)
            for job in TRAINING_JOBS
        },
        "workload": (f"{folder}/{layout.AGENT_PROFILES}", _workload_items),
    }
    sections = [create_small_df(spark, [], _REPORT_SCHEMA)]
    missing = []

    def check_input(section: str, path: str) -> bool:
        if not (is_available := is_complete(spark, path)):
            log.warning(
                "The report has no %s section: nothing is saved at %s", section, path
            )
            missing.append((section, path))
        return is_available

    for section, (path, read_items) in sources.items():
        if check_input(section, path):
            sections.append(
                read_items(spark, path).select(lit(section), "item", "value")
            )
    compiled_at = lit(datetime.now(UTC))
    for section, (name, schema) in _REPORT_TABLES.items():
        if check_input(section, f"{folder}/{name}"):
            table = read_table(spark, f"{folder}/{name}", schema).withColumn(
                "compiled_at", compiled_at
            )
            write_table(table, f"{folder}/{layout.REPORT}/{section}")
    missing_df = create_small_df(
        spark, missing, "section string, path string"
    ).withColumn("compiled_at", compiled_at)
    write_table(missing_df, f"{folder}/{layout.REPORT}/missing_inputs")
    summary = reduce(DataFrame.union, sections).withColumn("compiled_at", compiled_at)
    return write_table(summary, f"{folder}/{layout.REPORT}/summary").drop("compiled_at")


def metrics_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cleaned tasks, the profiles and the metrics of the logged runs, and compile the report from them.

    Returns one string ``value`` per ``section`` and ``item``, covering dataset statistics, each training job's
    latest model comparison and best model, and the workload range.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "metrics_summary")

    def save_tasks_and_profiles() -> None:
        save_profiles(
            write_table(
                cleaned(read_tasks(spark, input_dir)),
                f"{folder}/{layout.CLEANED_TASKS}",
            ),
            folder,
        )

    def save_metrics() -> None:
        metrics = materialize(run_metrics(spark, input_dir))
        for job in TRAINING_JOBS:
            write_table(
                metrics.filter(col("job") == job), f"{folder}/{layout.METRICS}/{job}"
            )

    run_concurrently(spark, [save_tasks_and_profiles, save_metrics])
    return compile_report(spark, folder)


def _read_section_or_empty(spark: SparkSession, folder: str, section: str) -> DataFrame:
    name, schema = _REPORT_TABLES[section]
    path = f"{folder}/{name}"
    return (
        read_table(spark, path, schema)
        if is_complete(spark, path)
        else create_small_df(spark, [], schema)
    )


def _read_workload_ranges(spark: SparkSession, path: str) -> DataFrame:
    empty_df = create_small_df(spark, [], "team string, workload long")
    workloads = read_profiles(spark, path) if is_complete(spark, path) else empty_df
    return workloads.groupBy("team").agg(
        count("*").alias("agents"),
        F.min("workload").alias("min_load"),
        F.max("workload").alias("max_load"),
    )


def build_team_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``triage_balance_report`` rows from saved results. Columns from a missing result are null or 0."""
    priority_filters = {
        f"predicted_{level.lower()}": col("predicted_priority") == level
        for level in PRIORITIES
    }
    by_assignee = _read_section_or_empty(spark, folder, "triage").groupBy(
        "team", col("recommended_assignee").alias("agent")
    )
    by_assignee = by_assignee.agg(
        count("*").alias("triaged"),
        *(
            count_if(condition).alias(name)
            for name, condition in priority_filters.items()
        ),
    )
    top_assignee = F.min(
        when(col("agent").isNotNull(), struct(-col("triaged"), "agent", "triaged"))
    )
    triage = by_assignee.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in ("triaged", *priority_filters)),
        top_assignee["agent"].alias("top_assignee"),
        top_assignee["triaged"].alias("top_assignee_tasks"),
    )
    balance = compute_spread_reduction(
        _read_section_or_empty(spark, folder, "balance")
    ).drop("agents", "task_count")
    teams = _read_workload_ranges(spark, f"{folder}/{layout.AGENT_PROFILES}").join(
        balance, "team", "full"
    )
    return teams.join(triage, "team", "full").fillna(
        0, ["agents", "triaged", *priority_filters, "top_assignee_tasks"]
    )


def _profile_and_triage(spark: SparkSession, input_dir: str, folder: str) -> None:
    """Train starter models and run triage, reusing their ``agent_profiles_build`` output for the report."""
    model_dir = save_starter_models(
        spark, input_dir, f"{folder}/{layout.STARTER_MODELS}"
    )
    copy_lines(
        spark,
        f"{model_dir}/{layout.AGENT_PROFILES}",
        f"{folder}/{layout.AGENT_PROFILES}",
    )
    triage_batch(spark, input_dir, folder, model_dir)


def triage_balance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save the agent profiles, policy balance and triage predictions, and summarise them per team.

    Returns one row per team with agents or triaged tasks: workload range, spread reduction from scoring, new task
    counts by predicted priority, and most frequently recommended assignee. The report itself only reads saved results.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "triage_balance_report")
    triage_jobs = (
        [agent_profiles_build, partial(triage_batch, model_dir=model_dir)]
        if model_dir
        else [_profile_and_triage]
    )
    jobs = *triage_jobs, assignment_policy_balance
    run_concurrently(spark, [partial(job, spark, input_dir, folder) for job in jobs])
    compile_report(spark, folder)
    return build_team_report(spark, folder)
