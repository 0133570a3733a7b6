"""Parquet tables with exactly-once writes from micro-batches.

Each batch writes to its own directory, which becomes visible only once committed. A batch replayed after a restart
skips the write if it was committed and overwrites it otherwise. Until then, readers see the last committed batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from deskroute.operators.skew import null_safe_join
from deskroute.sources.storage import (
    list_complete_subfolders,
    is_complete,
    delete_folder,
    write_table,
)

BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Its directory is also a plain Parquet table partitioned by ``batch``."""

    path: str
    schema: str
    partition_by: str | None = None

    def folder_of(self, batch_id: int) -> str:
        """Return the path of the batch's partition directory."""
        return f"{self.path}/batch={batch_id}"

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in list_complete_subfolders(spark, self.path)
        )

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append the batch unless it is already committed; return whether this call wrote it."""
        if is_complete(df.sparkSession, self.folder_of(batch_id)):
            return False
        write_table(
            df.to(StructType.fromDDL(self.schema)),
            self.folder_of(batch_id),
            self.partition_by,
        )
        return True

    def read_batches(self, spark: SparkSession, batches: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` column."""
        reader = spark.read.schema(f"{self.schema}, batch long")
        if not batches:
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            *map(self.folder_of, batches)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        return self.read_batches(spark, self.batches(spark)).drop("batch")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, using partial aggregation to reduce hot keys before the shuffle."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(value_struct, struct(*newest_by)).alias("newest"))
        .select(*keys, "newest.*")
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Batches write changes that are periodically compacted to a snapshot.

    The current version of a key is the one with the greatest ``newest_by`` values; nulls sort lowest.
    Snapshots are hash-partitioned into ``buckets`` on the first key, so lookups can prune partitions.
    Snapshots and changes written by this instance are deleted once two newer snapshots exist. Files from earlier
    runs are never deleted.
    """

    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ("batch",)
    changes_per_snapshot: int = 20
    buckets: int = 16
    _written: list[tuple[AppendTable, int]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(
            f"{self.path}/snapshots",
            f"{self.schema}, bucket int",
            partition_by="bucket",
        )

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(f"{self.path}/changes", self.schema)

    def _parts(self, spark: SparkSession, before: float) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of subsequent changes, all below ``before``."""
        snapshot_batches = [
            batch_id for batch_id in self._snapshots.batches(spark) if batch_id < before
        ][-1:]
        snapshot_id = max(snapshot_batches, default=BEFORE_FIRST_BATCH)
        return snapshot_batches, [
            batch_id
            for batch_id in self._changes.batches(spark)
            if snapshot_id < batch_id < before
        ]

    def _bucket(self) -> Column:
        return pmod(xxhash64(col(self.keys[0]).cast("string")), lit(self.buckets)).cast(
            "int"
        )

    def _append(self, table: AppendTable, df: DataFrame, batch_id: int) -> None:
        if table.append(df, batch_id):
            self._written.append((table, batch_id))

    def _save_snapshot(self, df: DataFrame, batch_id: int) -> None:
        self._append(
            self._snapshots,
            df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"),
            batch_id,
        )

    def _expire(self, spark: SparkSession, kept_snapshot: int) -> None:
        """Delete batches written by this instance that reads as of ``kept_snapshot`` or later do not need."""
        for table, batch_id in list(self._written):
            if batch_id <= kept_snapshot and (table, batch_id) != (
                self._snapshots,
                kept_snapshot,
            ):
                delete_folder(spark, table.folder_of(batch_id))
                self._written.remove((table, batch_id))

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot unless a snapshot already exists. ``df`` must have one row per key."""
        if not self._snapshots.batches(df.sparkSession):
            self._save_snapshot(df, BEFORE_FIRST_BATCH)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's inserts and updates, compacting once enough change batches have accumulated."""
        spark = df.sparkSession
        self._append(self._changes, df, batch_id)
        previous_snapshot, change_batches = self._parts(spark, batch_id + 1)
        if len(change_batches) >= self.changes_per_snapshot:
            self._save_snapshot(self.read(spark, before=batch_id + 1), batch_id)
            # Retain the previous snapshot: in-flight readers and a replay of this batch still need it.
            if previous_snapshot:
                self._expire(spark, *previous_snapshot)

    def read(
        self,
        spark: SparkSession,
        before: float = float("inf"),
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``; ``matching`` filters on key columns."""
        snapshot_batches, change_batches = self._parts(spark, before)
        snapshot = self._snapshots.read_batches(spark, snapshot_batches)
        changes = self._changes.read_batches(spark, change_batches)
        if (
            matching is not None
            and snapshot_batches
            and self.keys[0] in matching.columns
        ):
            bucket_ids = [
                row[0] for row in matching.select(self._bucket()).distinct().collect()
            ]
            snapshot = snapshot.filter(col("bucket").isin(bucket_ids))
        snapshot = snapshot.select(*changes.columns)
        if matching is not None:
            snapshot = null_safe_join(snapshot, matching, matching.columns, "semi")
            changes = null_safe_join(changes, matching, matching.columns, "semi")
        if not snapshot_batches:
            return (
                get_latest_per_key(changes, self.keys, self.newest_by)
                .select(*changes.columns)
                .drop("batch")
            )
        # Aggregate only the changed keys, so the rest of a large snapshot bypasses the aggregation.
        changed, unchanged = (
            null_safe_join(snapshot, changes, self.keys, how)
            for how in ("semi", "anti")
        )
        return unchanged.unionByName(
            get_latest_per_key(changed.union(changes), self.keys, self.newest_by)
        ).drop("batch")
