"""Read and write result tables on any file system that Spark supports."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, treat backslashes as literals and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingResultError(FileNotFoundError):
    """Raised when the output of an upstream job is missing or incomplete."""


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that other libraries and machines resolve to the same location."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder so that all its files appear at once. The target must not exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders the caller wrote in the current run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def completed_at(spark: SparkSession, path: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in milliseconds (file system clock), or None if absent."""
    file_system, marker = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else None
    )


def require_complete(
    spark: SparkSession, path: str, description: str, made_by: str
) -> None:
    """Raise ``MissingResultError`` naming the upstream job to run if the folder is missing or incomplete."""
    if not is_complete(spark, path):
        raise MissingResultError(
            f"No complete {description} at {path}; run {made_by} first."
        )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def list_complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = _get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    )


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows as Parquet, overwriting existing data, and return the saved table."""
    _overwrite_writer(rows).parquet(path, partitionBy=partition_by)
    return read_table(rows.sparkSession, path, rows.schema)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, preserving quotes, whitespace and line breaks."""
    _overwrite_writer(rows).options(**CSV_OPTIONS).csv(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write rows as JSON Lines."""
    _overwrite_writer(rows).json(path)


def copy_lines(spark: SparkSession, source: str, target: str) -> None:
    """Copy a line-delimited export, overwriting the target."""
    _overwrite_writer(spark.read.text(source)).text(target)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskroute-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder for intermediate results that is deleted when the application exits."""
    path = new_shared_folder(spark, "scratch")
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write rows to a scratch table under the checkpoint directory and return that table.

    This truncates lineage and survives executor loss. Downstream steps benefit from column pruning, and
    Spark has accurate size statistics for join planning.
    """
    return write_table(
        rows, f"{new_scratch_folder(rows.sparkSession)}/rows", partition_by
    )


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint rows. Unlike ``materialize``, this preserves the partitioning and row order seeded training needs."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for the duration of a ``with`` block. Unlike a scratch table, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
