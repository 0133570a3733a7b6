"""Readers for the input folder, which contains one dataset per table, named after the table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    split_part,
    timestamp_add,
    unix_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskroute.schemas import INPUT_SCHEMAS
from deskroute.sources.storage import CSV_OPTIONS, exists, materialize
from deskroute.sources.task_csv import cast_field

DEFAULT_TEAM = "all"

# Tables that store one whole file per row: id, team, timestamp and file content.
FILE_TABLES = ("task_exports", "profile_files")


class MissingInputError(ValueError):
    """Raised when an input table is missing or lacks required columns."""


def _read_whole_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read each file at ``<folder>/<team>/<name>`` as one row.

    The id is a hash of the team and file name, and the timestamp is the file's modification time.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    team, name = (split_part("path", lit("/"), lit(index)) for index in (-2, -1))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("MILLISECOND", unix_millis("modificationTime"), epoch)
    return files.select(
        xxhash64(team, name), team, modified_at, col("content").cast("string")
    ).toDF(*schema.names)


def read_csv(
    spark: SparkSession, path: str, multiline: bool = True, line_sep: str | None = None
) -> DataFrame:
    """Read CSV files with all columns as strings. A file is splittable only if no field contains a line break."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    ).csv(path, lineSep=line_sep)


def read_input(
    spark: SparkSession, input_dir: str, table: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``<table>.csv``, and cast columns to their declared types.

    CSV is parsed once and materialized in the shared folder, so downstream steps read a splittable table that
    supports pruning. Missing columns are not added, except ``team``, which defaults to ``DEFAULT_TEAM``.
    Tables in ``FILE_TABLES`` can also be supplied as raw files in a ``<table>`` folder with one subfolder per team.
    """
    column_types = {field.name: field.dataType for field in INPUT_SCHEMAS[table]}
    parquet_path = f"{input_dir}/{table}.parquet"
    csv_path = f"{input_dir}/{table}.csv"
    if exists(spark, parquet_path):
        df = spark.read.parquet(parquet_path)
        mismatched = [
            field.name
            for field in df.schema
            if column_types.get(field.name, field.dataType) != field.dataType
        ]
        df = df.withColumns(
            {name: col(name).try_cast(column_types[name]) for name in mismatched}
        )
    elif exists(spark, csv_path):
        df = read_csv(spark, csv_path)
        known_columns = [name for name in df.columns if name in column_types]
        df = materialize(
            df.withColumns(
                {
                    name: cast_field(col(name), column_types[name])
                    for name in known_columns
                }
            )
        )
    elif table in FILE_TABLES and exists(spark, f"{input_dir}/{table}"):
        df = _read_whole_files(spark, f"{input_dir}/{table}", INPUT_SCHEMAS[table])
    else:
        raise MissingInputError(
            f"There is neither {table}.parquet nor {table}.csv in {input_dir}."
        )
    if "team" in column_types and "team" not in df.columns:
        df = df.withColumn("team", lit(DEFAULT_TEAM))
    if missing := [name for name in required if name not in df.columns]:
        raise MissingInputError(
            f"Table {table} in {input_dir} lacks the columns: {', '.join(missing)}."
        )
    return df


def read_tasks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw, labelled task history. Rows with the same ``task_id`` are exact duplicates."""
    return read_input(spark, input_dir, "tasks")


def read_submissions(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read ``submission_id`` and the given columns of each submission, deduplicating redelivered rows."""
    return (
        read_input(spark, input_dir, "submissions", columns)
        .select("submission_id", *columns)
        .distinct()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows.

    Using Arrow gives Spark size statistics and avoids starting Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
