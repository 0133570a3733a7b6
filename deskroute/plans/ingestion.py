"""Ingestion jobs for CSV files uploaded by teams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskroute.plans.preparation import save_cleaned
from deskroute.schemas import TASKS
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.history_csv import CsvHistory, store_history
from deskroute.sources.inputs import read_input
from deskroute.sources.storage import persisted, write_table
from deskroute.sources.task_csv import (
    accepted_records,
    audit_exports,
    parse_exports,
    rejected_records,
)

__all__ = ["task_csv_ingest", "task_export_audit"]


def import_history(spark: SparkSession, history: CsvHistory, folder: str) -> DataFrame:
    """Import an external tracker's CSV using its column mapping and return the cleaned tasks.

    Writes the typed history to ``imported``, which any other job can use as its input folder. The ``tasks_clean``
    outputs are written alongside it, including the row counts before and after cleaning.
    """
    return save_cleaned(store_history(spark, history, folder), folder)


def task_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV files into typed task records and quarantine invalid records.

    Fields are mapped to columns using each file's header, and missing values are null. Records with too many fields
    or no integer ID are written to ``rejected_records``. All others, including duplicates, are written to
    ``ingested_tasks`` and returned. Both tables are overwritten, so the job is idempotent.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "task_csv_ingest")
    with persisted(
        parse_exports(read_input(spark, input_dir, "task_exports"))
    ) as records:
        accepted = accepted_records(records).select("export_id", *TASKS.names)
        ingested, _ = run_concurrently(
            spark,
            [
                partial(write_table, accepted, f"{folder}/ingested_tasks"),
                partial(
                    write_table, rejected_records(records), f"{folder}/rejected_records"
                ),
            ],
        )
    return ingested


def task_export_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report accepted and rejected record counts and header mismatches for each uploaded file.

    Returns one row per file, including empty files, with its missing task columns and unknown header columns.
    Teams use this report to fix their exports.
    """
    return audit_exports(read_input(spark, input_dir, "task_exports"))
