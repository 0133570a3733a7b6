"""Import a task history from another tracker's CSV export, mapping its columns to the task schema."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DoubleType

from deskroute.functions.values import finite_or_null
from deskroute.schemas import TASKS
from deskroute.sources import layout
from deskroute.sources.inputs import (
    MissingInputError,
    read_csv,
    read_input,
    create_small_df,
)
from deskroute.sources.storage import exists, is_complete, write_table
from deskroute.sources.task_csv import cast_field

log = logging.getLogger(__name__)

ESSENTIAL_COLUMNS = ("task_id", "description")


@dataclass(frozen=True)
class CsvHistory:
    """A CSV file, or a folder of files with the same format, and a mapping from CSV headers to task columns.

    Headers must match exactly, and unmapped headers are ignored. If no field contains a line break,
    ``line_breaks=False`` lets Spark split a large file across partitions; otherwise one Spark task reads each file.
    """

    path: str
    columns: Mapping[str, str]
    line_breaks: bool = True

    def __post_init__(self):
        targets = list(self.columns.values())
        if invalid := sorted(
            {
                name
                for name in targets
                if name not in TASKS.names or targets.count(name) > 1
            }
        ):
            raise ValueError(
                f"Not task columns, or mapped more than once: {', '.join(invalid)}."
            )


def _cast_column(header: str, name: str) -> Column:
    raw_value = col(f"`{header.replace('`', '``')}`")
    return (
        coalesce(raw_value, lit(""))
        if name == "team"
        else cast_field(raw_value, TASKS[name].dataType)
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the header row.

    The CSV reader's own auto-detection would also normalize line endings inside quoted fields.
    """
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def read_history(
    spark: SparkSession,
    history: CsvHistory,
    required: Sequence[str] = ESSENTIAL_COLUMNS,
) -> DataFrame:
    """Read the mapped columns, renamed and cast to the task schema. Null markers and non-finite hours become null."""
    if not exists(spark, history.path):
        raise MissingInputError(f"There is no history at {history.path}.")
    raw_df = read_csv(
        spark,
        history.path,
        history.line_breaks,
        _detect_line_separator(spark, history.path),
    )
    headers = {
        name: header
        for header, name in history.columns.items()
        if header in raw_df.columns
    }
    if missing := [name for name in required if name not in headers]:
        raise MissingInputError(
            f"The history at {history.path} lacks the columns: {', '.join(missing)}."
        )
    tasks = raw_df.select(
        *(
            _cast_column(headers[name], name).alias(name)
            for name in TASKS.names
            if name in headers
        )
    )
    return tasks.withColumns(
        {
            name: finite_or_null(name)
            for name in tasks.columns
            if TASKS[name].dataType == DoubleType()
        }
    )


def store_history(
    spark: SparkSession,
    history: CsvHistory,
    folder: str,
    required: Sequence[str] = ESSENTIAL_COLUMNS,
) -> DataFrame:
    """Convert the CSV to Parquet under ``imported``, which can be used as an input folder, and return the tasks.

    An existing completed import is reused. Task columns missing from the import are listed in ``absent_columns``.
    """
    import_dir = f"{folder}/{layout.IMPORTED}"
    if not is_complete(spark, f"{import_dir}/tasks.parquet"):
        tasks = read_history(spark, history, required)
        missing = [name for name in TASKS.names if name not in tasks.columns]
        if missing:
            log.warning("The history at %s has no %s", history.path, ", ".join(missing))
        write_table(
            create_small_df(spark, zip(missing), "column_name string"),
            f"{import_dir}/absent_columns",
        )
        write_table(tasks, f"{import_dir}/tasks.parquet")
    return read_input(spark, import_dir, "tasks", required)
