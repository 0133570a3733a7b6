"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Dates and the SLA breach flag are entered manually, so they stay strings and jobs parse them leniently as needed.
TASKS = _build_schema(
    task_id=_ID,
    title=_TEXT,
    description=_TEXT,
    category=_TEXT,
    priority=_TEXT,
    assignee=_TEXT,
    created_date=_TEXT,
    deadline=_TEXT,
    estimated_hours=_NUMBER,
    sla_breached=_TEXT,
    resolution_hours=_NUMBER,
    team=_TEXT,
)
SUBMISSIONS = _build_schema(
    submission_id=_ID,
    team=_TEXT,
    description=_TEXT,
    category=_TEXT,
    priority=_TEXT,
    submitted_at=_TIME,
    received_at=_TIME,
)
TASK_EXPORTS = _build_schema(
    export_id=_ID, team=_TEXT, exported_at=_TIME, csv_text=_TEXT
)
PROFILE_FILES = _build_schema(file_id=_ID, team=_TEXT, saved_at=_TIME, json_text=_TEXT)
MODEL_RUNS = _build_schema(
    run_id=_ID, experiment_id=_ID, job=_TEXT, model=_TEXT, started_at=_TIME
)
HOLDOUT_LOG = _build_schema(
    run_id=_ID, task_id=_ID, true_label=_TEXT, predicted_label=_TEXT
)

INPUT_SCHEMAS = {
    "tasks": TASKS,
    "submissions": SUBMISSIONS,
    "task_exports": TASK_EXPORTS,
    "profile_files": PROFILE_FILES,
    "model_runs": MODEL_RUNS,
    "holdout_log": HOLDOUT_LOG,
}

# Sort keys that define the processing order of submissions.
ARRIVAL_ORDER = ["received_at", "submission_id"]


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string, to which more columns can be appended."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
