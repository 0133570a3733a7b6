"""Exploratory analysis jobs that compute chart data from the cleaned task history."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskroute.functions.text import word_count
from deskroute.functions.values import parse_timestamp
from deskroute.operators import outcomes
from deskroute.operators.cleaning import cleaned
from deskroute.operators.distributions import (
    estimate_density,
    compute_summary_stats,
    compute_value_counts,
    compute_histogram,
)
from deskroute.operators.profiling import (
    summarize_dataset,
    priority_crosstab,
    priority_level_counts,
    profile_columns,
    ranked_label_counts,
    value_counts,
)
from deskroute.operators.sampling import sample_per_team
from deskroute.operators.terms import estimate_text_cardinality
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.history_csv import CsvHistory, store_history
from deskroute.sources.inputs import read_tasks, create_small_df
from deskroute.sources.storage import materialize, write_table

__all__ = [
    "category_distribution",
    "category_priority_crosstab",
    "deadline_days_histogram",
    "description_length_density",
    "description_length_histogram",
    "description_length_stats",
    "priority_distribution",
    "priority_outcome_correlation",
    "resolution_box_stats",
    "resolution_outliers",
    "resolution_quartiles_approx",
    "sla_breach_by_priority",
    "task_deadline_days",
    "task_sample",
    "tasks_explore",
    "team_dataset_overview",
    "team_distinct_counts_approx",
]

log = logging.getLogger(__name__)


def _word_counts(raw_tasks: DataFrame) -> DataFrame:
    return compute_value_counts(
        cleaned(raw_tasks, word_count("description").alias("words")), col("words")
    )


def team_dataset_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each team's history: task count, distinct labels and member count.

    Returns one row per team. Labels are not normalised, so misspellings appear in the output.
    """
    return summarize_dataset(
        cleaned(
            read_tasks(spark, input_dir), "team", "category", "priority", "assignee"
        ),
        "team",
    )


def category_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and rank categories, including misspelled ones.

    Returns one row per non-null category with its share of the categorised tasks. Ties are broken by name.
    """
    return ranked_label_counts(
        cleaned(read_tasks(spark, input_dir), "category"), "category"
    )


def priority_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tasks by team and priority level, with a null count for levels that have no tasks.

    Always returns four rows per team so charts align across teams. Misspelled priorities are not counted.
    """
    return priority_level_counts(
        cleaned(read_tasks(spark, input_dir), "team", "priority"), "team"
    )


def category_priority_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate task counts by category and priority.

    Returns one row per category with a count for each level. Unrecognised priorities are counted in
    ``other_tasks``. Tasks with a null category or priority are excluded.
    """
    return priority_crosstab(
        cleaned(read_tasks(spark, input_dir), "category", "priority")
    )


def task_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a reproducible sample of up to 150 tasks per team for manual review.

    Sampling is uniform within each team. Teams below the limit are included in full.
    """
    return sample_per_team(
        cleaned(read_tasks(spark, input_dir), "team", "category", "priority")
    )


def sla_breach_by_priority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the SLA breach rate and the number of unparseable flags per priority.

    Returns one row per observed level. Yes/no, true/false and 1/0 are parsed ignoring case and surrounding
    whitespace; other values and nulls are excluded from the rate.
    """
    return outcomes.breach_rates(
        cleaned(read_tasks(spark, input_dir), "priority", "sla_breached")
    )


def resolution_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact box plot statistics of resolution time per priority.

    Returns one row per level, using only finite hours. Quartiles are interpolated, fences lie 1.5 * IQR beyond
    them, and the whiskers end at the most extreme values within the fences.
    """
    return outcomes.resolution_boxes(
        materialize(
            cleaned(read_tasks(spark, input_dir), "priority", "resolution_hours")
        )
    )


def resolution_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tasks whose resolution time is outside the IQR fences for their priority.

    Returns one row per outlier with its ``side`` and the ``fence`` it crossed. Sentinel values such as -999 are
    reported as outliers.
    """
    tasks = cleaned(
        read_tasks(spark, input_dir), "team", "priority", "resolution_hours"
    )
    return outcomes.find_outlier_tasks(materialize(tasks))


def resolution_quartiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate resolution time quartiles by team and priority in a single pass.

    Count, min and max are exact; quartiles have a rank error of at most 0.1%.
    """
    tasks = cleaned(
        read_tasks(spark, input_dir), "team", "priority", "resolution_hours"
    )
    return outcomes.approx_quartiles(tasks, "team")


def priority_outcome_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate priority with actual outcomes per team, to validate the labels before training.

    Computes Pearson's r of the priority rank with resolution hours and with SLA breaches, each over the tasks with a
    valid value for that outcome. The correlation is null if either variable has zero variance.
    """
    tasks = cleaned(
        read_tasks(spark, input_dir),
        "team",
        "priority",
        "resolution_hours",
        "sla_breached",
    )
    return outcomes.compute_outcome_correlations(tasks, "team")


def description_length_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics of description length in words.

    Returns a single row with mean, sample standard deviation, min, max and exact quartiles. Words are split on
    whitespace only.
    """
    summary = compute_summary_stats(_word_counts(read_tasks(spark, input_dir)))
    return summary.withColumnsRenamed(
        {name: f"{name}_words" for name in ("mean", "std", "min", "max")}
    )


def description_length_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tasks in 30 equal-width bins of description length.

    The bins span the shortest to the longest description. Empty bins are included.
    """
    return compute_histogram(materialize(_word_counts(read_tasks(spark, input_dir))))


def description_length_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of description length.

    Returns 200 evenly spaced points from the minimum to the maximum length, or no rows if all lengths are equal.
    """
    return estimate_density(
        materialize(_word_counts(read_tasks(spark, input_dir)))
    ).withColumnRenamed("at", "words")


def task_deadline_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each task's creation date, due date and the whole days between them, or null where unparseable.

    Elapsed time is rounded down to days, so a deadline before the creation time gives a negative value.
    """
    return cleaned(read_tasks(spark, input_dir), "created_date", "deadline").select(
        "task_id",
        parse_timestamp("created_date").cast("date").alias("created_on"),
        parse_timestamp("deadline").cast("date").alias("due_on"),
        outcomes.days_given(),
    )


def deadline_days_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tasks in 30 equal-width bins of days from creation to deadline.

    Tasks with an unparseable date are excluded. Negative durations and empty bins are included.
    """
    return compute_histogram(
        materialize(
            compute_value_counts(
                task_deadline_days(spark, input_dir), col("days_given")
            )
        )
    )


def team_distinct_counts_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct descriptions and distinct words per team.

    Returns one row per team. Counts are exact up to several thousand, with about 1% error above that. Low
    cardinality relative to the task count suggests auto-generated tickets.
    """
    return estimate_text_cardinality(
        cleaned(read_tasks(spark, input_dir), "team", "description"), "team"
    )


# Output table name -> (required columns, function that builds the table from the cleaned tasks).
_ANALYSES: dict[str, tuple[set[str], Callable[[DataFrame], DataFrame]]] = {
    "category_counts": (
        {"category"},
        lambda tasks: ranked_label_counts(tasks, "category"),
    ),
    "priority_counts": (
        {"priority"},
        lambda tasks: priority_level_counts(tasks).dropna(),
    ),
    "category_priority_counts": ({"category", "priority"}, priority_crosstab),
    "assignee_counts": (
        {"assignee"},
        lambda tasks: value_counts(tasks, "team", "assignee"),
    ),
    "description_words": (
        {"description"},
        lambda tasks: compute_value_counts(tasks, word_count("description")),
    ),
    "deadline_days": (
        {"created_date", "deadline"},
        lambda tasks: compute_value_counts(tasks, outcomes.days_given()),
    ),
    "breach_rates": ({"priority", "sla_breached"}, outcomes.breach_rates),
    "resolution_boxes": ({"priority", "resolution_hours"}, outcomes.resolution_boxes),
}
_MEASURES = ("description_words", "deadline_days")

# Summary sections selected directly from a table: table name -> (section name, label column, value column).
_SUMMARY_COLUMNS = {
    "category_counts": ("category", "category", "task_count"),
    "priority_counts": ("priority", "priority", "task_count"),
    "breach_rates": ("sla_breach_rate", "priority", "breach_rate"),
    "resolution_boxes": ("resolution_median", "priority", "median"),
}


def _save_analysis(tasks: DataFrame, name: str, folder: str) -> DataFrame:
    table = write_table(_ANALYSES[name][1](tasks), f"{folder}/{name}")
    if name in _MEASURES:
        write_table(compute_histogram(table), f"{folder}/{name}_histogram")
    return table


def _select_summary_rows(name: str, table: DataFrame) -> DataFrame:
    if name in _MEASURES:
        stats = compute_summary_stats(table).unpivot(
            [], ["min", "mean", "max"], "label", "value"
        )
        return stats.select(lit(name), "label", "value")
    section, label_col, value_col = _SUMMARY_COLUMNS[name]
    return table.select(lit(section), label_col, value_col)


def tasks_explore(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    history: CsvHistory | None = None,
) -> DataFrame:
    """Run the full exploratory analysis, write its tables and return the summary metrics.

    The result has one ``value`` per ``section`` and ``label``. Chart tables are written under ``exploration``,
    next to the cleaned tasks. Analyses with missing required columns are skipped and listed in ``skipped``.
    If ``history`` is provided, it is imported first and analysed instead of the tasks in ``input_dir``.
    """
    root = layout.resolve_output_folder(spark, output_dir, "tasks_explore")
    raw_tasks = (
        store_history(spark, history, root) if history else read_tasks(spark, input_dir)
    )
    folder = f"{root}/exploration"
    missing_columns = {
        name: ", ".join(sorted(required - set(raw_tasks.columns)))
        for name, (required, _) in _ANALYSES.items()
    }
    skipped = [(name, columns) for name, columns in missing_columns.items() if columns]
    for name, columns in skipped:
        log.warning("Skipping %s: the tasks have no %s", name, columns)
    tasks, *_ = run_concurrently(
        spark,
        [
            partial(write_table, cleaned(raw_tasks), f"{root}/{layout.CLEANED_TASKS}"),
            partial(write_table, profile_columns(raw_tasks), f"{folder}/columns"),
            partial(
                write_table,
                create_small_df(spark, skipped, "result string, absent string"),
                f"{folder}/skipped",
            ),
        ],
    )
    analysis_names = [name for name, columns in missing_columns.items() if not columns]
    raw_count, cleaned_count, *tables = run_concurrently(
        spark,
        [
            raw_tasks.count,
            tasks.count,
            *(partial(_save_analysis, tasks, name, folder) for name in analysis_names),
        ],
    )
    row_counts = [("rows", "raw", raw_count), ("rows", "cleaned", cleaned_count)]
    saved_tables = dict(zip(analysis_names, tables, strict=True))
    sections = [
        create_small_df(spark, row_counts, "section string, label string, value double")
    ]
    sections += [
        _select_summary_rows(name, saved_tables[name])
        for name in (*_SUMMARY_COLUMNS, *_MEASURES)
        if name in saved_tables
    ]
    return reduce(DataFrame.union, sections)
