"""Jobs that clean and preprocess the raw task history and report how many rows each step drops."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from deskroute.functions.text import has_content_word
from deskroute.operators.cleaning import (
    audit_cleaning,
    cleaned,
    find_invalid_values,
    with_clean_text,
)
from deskroute.operators.profiling import profile_columns
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.inputs import read_tasks, create_small_df
from deskroute.sources.storage import write_csv, write_table
from deskroute.sources.synthetic import MISLABEL_RATE, generate_synthetic_tasks

__all__ = [
    "cleaning_audit",
    "column_profile",
    "synthetic_tasks_build",
    "task_value_audit",
    "tasks_clean",
    "tasks_preprocess",
]

log = logging.getLogger(__name__)

PREVIEW_TASKS = 5


def _report_row_counts(rows_before: int, after: DataFrame, path: str) -> None:
    rows_after = after.count()
    log.info("%d rows before and %d after; see %s", rows_before, rows_after, path)
    counts = [(rows_before, rows_after, rows_before - rows_after)]
    write_csv(
        create_small_df(
            after.sparkSession,
            counts,
            "rows_before long, rows_after long, rows_dropped long",
        ),
        path,
    )


def save_cleaned(raw: DataFrame, folder: str) -> DataFrame:
    """Write the cleaned table, its CSV export and the row counts, and return the table."""
    write_cleaned = partial(
        write_table, cleaned(raw), f"{folder}/{layout.CLEANED_TASKS}"
    )
    tasks, raw_count = run_concurrently(raw.sparkSession, [write_cleaned, raw.count])
    export_csv = partial(write_csv, tasks, f"{folder}/{layout.CLEANED_TASKS_CSV}")
    report_counts = partial(
        _report_row_counts, raw_count, tasks, f"{folder}/{layout.CLEANING_COUNTS}"
    )
    run_concurrently(raw.sparkSession, [export_csv, report_counts])
    return tasks


def save_preprocessed(cleaned_tasks: DataFrame, folder: str) -> DataFrame:
    """Write the cleaned tasks with their ``clean_text``, the row counts and a preview; return the table."""
    # Count the input rows during the write. Each Spark task contributes to the metric once, even if it is retried.
    observation = Observation()
    tasks = cleaned_tasks.observe(observation, count("*").alias("rows")).filter(
        has_content_word("description")
    )
    tasks = write_table(with_clean_text(tasks), f"{folder}/{layout.PREPROCESSED_TASKS}")
    preview = (
        tasks.select("task_id", "description", "clean_text")
        .orderBy("task_id")
        .limit(PREVIEW_TASKS)
    )
    report_counts = partial(
        _report_row_counts,
        observation.get["rows"],
        tasks,
        f"{folder}/{layout.PREPROCESSING_COUNTS}",
    )
    export_preview = partial(
        write_csv, preview, f"{folder}/{layout.PREPROCESSING_PREVIEW}"
    )
    run_concurrently(tasks.sparkSession, [report_counts, export_preview])
    return tasks


def tasks_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate tasks, drop those with a blank description, and write the result as a table and as CSV.

    Values are not trimmed or corrected, and distinct tasks with the same description are retained. Other jobs refer
    to this output as the cleaned tasks. Row counts before and after cleaning are written to ``cleaning_counts``.
    """
    return save_cleaned(
        read_tasks(spark, input_dir),
        layout.resolve_output_folder(spark, output_dir, "tasks_clean"),
    )


def tasks_preprocess(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and stem the content words of each description, and write the table used for model training.

    Content words are tokens of three or more letters a-z in the lowercased text, excluding stop words. Tasks with no
    content words are dropped. The saved table keeps all columns; ``preprocessing_counts`` reports how many tasks
    were dropped, and ``preprocessing_preview`` shows the first five descriptions before and after preprocessing.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "tasks_preprocess")
    tasks = save_preprocessed(cleaned(read_tasks(spark, input_dir)), folder)
    return tasks.select("task_id", "team", "category", "priority", "clean_text")


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the data type and missing value count of each column in the raw history.

    Returns one row per column. Null and NaN count as missing; blank strings do not. Duplicate rows are included.
    """
    return profile_columns(read_tasks(spark, input_dir))


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning and text preprocessing, per team and reason.

    Each raw row is a duplicate, has a blank description, has no content words, or is retained. The four counts sum
    to the raw row count.
    """
    return audit_cleaning(read_tasks(spark, input_dir))


def task_value_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List invalid labels, dates and flags so that the owning teams can correct them.

    Returns one row per task and invalid column, with the raw value. Nulls count as missing and are not listed.
    """
    return find_invalid_values(read_tasks(spark, input_dir))


def synthetic_tasks_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    misfiled_share: float = MISLABEL_RATE,
) -> DataFrame:
    """Generate a synthetic task for each task in the history, preserving only its id and team.

    Text comes from templates, priority depends on category, and a fraction of the category labels is wrong, so models
    can learn the labels but not perfectly. The table is written under ``synthetic``, which other jobs can use as
    their input folder when real text must not be used.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "synthetic_tasks_build")
    task_keys = read_tasks(spark, input_dir).select("task_id", "team").distinct()
    return write_table(
        generate_synthetic_tasks(task_keys, misfiled_share=misfiled_share),
        f"{folder}/synthetic/tasks.parquet",
    )
