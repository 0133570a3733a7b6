"""Streaming jobs that incrementally update the task history and agent profiles from new records and uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskroute.functions.text import has_text
from deskroute.operators.profiles import (
    AGENT_KEYS,
    count_by_category,
    with_workload_and_affinity,
)
from deskroute.schemas import TASKS, to_ddl
from deskroute.sources.inputs import read_tasks
from deskroute.sources.layout import resolve_output_folder
from deskroute.sources.task_csv import accepted_records, parse_exports, rejected_records
from deskroute.streaming.copies import first_deliveries
from deskroute.streaming.runner import ANY_ORDER, StreamJob
from deskroute.streaming.tables import AppendTable, UpsertTable, get_latest_per_key

__all__ = ["stream_agent_profiles", "task_exports_merge"]


def profiles_table(folder: str) -> UpsertTable:
    """Return the table of task counts per agent and category. Null categories are kept, as they add to workload."""
    schema = "team string, agent string, category string, category_tasks long, workload long, affinity double"
    return UpsertTable(f"{folder}/profiles", schema, keys=(*AGENT_KEYS, "category"))


def tasks_table(folder: str) -> UpsertTable:
    """Return the table holding the latest version of each task, with its source export and record number."""
    schema = (
        f"{to_ddl(TASKS)}, export_id long, exported_at timestamp_ntz, record_number int"
    )
    version_columns = ("exported_at", "export_id", "record_number")
    return UpsertTable(
        f"{folder}/tasks", schema, keys=("task_id",), newest_by=version_columns
    )


def rejected_records_table(folder: str) -> AppendTable:
    """Return the table of rejected CSV records and their rejection reasons."""
    schema = "export_id long, team string, record_number int, record_text string, reason string"
    return AppendTable(f"{folder}/rejected_records", schema)


def profile_updates_job(folder: str) -> StreamJob:
    """Build a job that updates the stored profiles from task records, rewriting only the agents in each batch."""
    table = profiles_table(folder)

    def filter_and_deduplicate(tasks: DataFrame) -> DataFrame:
        eligible = tasks.filter(col("assignee").isNotNull() & has_text("description"))
        return first_deliveries(
            eligible.select("task_id", "team", "assignee", "category"), "task_id"
        )

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        counts = count_by_category(batch_df)
        existing = table.read(
            batch_df.sparkSession,
            before=batch_id,
            matching=counts.select(*AGENT_KEYS).distinct(),
        )
        grouped = counts.union(existing.select(*counts.columns)).groupBy(*table.keys)
        table.upsert(
            with_workload_and_affinity(
                grouped.agg(F.sum("category_tasks").alias("category_tasks"))
            ),
            batch_id,
        )

    return StreamJob("tasks", folder, filter_and_deduplicate, upsert_profiles)


def export_merge_job(folder: str) -> StreamJob:
    """Build a job that upserts uploaded CSV files into the tasks table. Arrival order does not affect the result."""
    table = tasks_table(folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_records_table(folder).append(rejected_records(batch_df), batch_id)
        table.upsert(
            get_latest_per_key(accepted_records(batch_df), table.keys, table.newest_by),
            batch_id,
        )

    return StreamJob("task_exports", folder, parse_exports, merge_batch)


def stream_agent_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update the stored agent profiles by streaming the task history.

    Each assigned, non-blank task is counted once. Returns one row per agent and category with at least one task.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'stream_agent_profiles')}/live_profiles"
    profile_updates_job(folder).run(spark, input_dir, ANY_ORDER, inbox)
    return profiles_table(folder).read(spark).filter(col("category").isNotNull())


def task_exports_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Store the task history and upsert uploaded files into it; a task's latest version replaces the entire row.

    Versions are ordered by ``exported_at``, then ``export_id``, then ``record_number``, so a late upload of an old
    file never overwrites newer data. Returns one row per task with its source ``export_id``, which is null if no
    export updated it.
    """
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'task_exports_merge')}/live_tasks"
    )
    tasks_table(folder).initialize(read_tasks(spark, input_dir).distinct())
    export_merge_job(folder).run(spark, input_dir, ANY_ORDER, inbox)
    return tasks_table(folder).read(spark).select(*TASKS.names, "export_id")
