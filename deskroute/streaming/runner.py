"""Run a streaming job continuously, until all available files are processed, or as a backfill from a table."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from deskroute.schemas import INPUT_SCHEMAS
from deskroute.sources.inputs import read_input
from deskroute.sources.storage import (
    exists,
    is_complete,
    move,
    persisted,
    list_subfolders,
    write_table,
)

MIN_BACKFILL_BATCHES = 3
FILES_PER_BATCH = 1000

# Empty sort key for jobs whose result does not depend on arrival order.
ANY_ORDER = ()

# Duplicates can arrive at any time, so ids are never evicted from state. RocksDB keeps it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """Streams files of the input ``table`` through ``prepare`` and writes micro-batches with ``store(df, batch_id)``.

    The checkpoint is stored under ``folder``, so every run mode resumes where the previous run stopped.
    Each micro-batch reads at most ``files_per_batch`` files, oldest first, regardless of backlog size.
    """

    table: str
    folder: str
    prepare: Callable[[DataFrame], DataFrame]
    store: Callable[[DataFrame, int], None]
    files_per_batch: int = FILES_PER_BATCH

    def _store_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            # The batch must be fully consumed for state to be committed, even if its output already exists.
            batch_df.count()
            self.store(batch_df, batch_id)

    def start(
        self, spark: SparkSession, inbox: str, **trigger: str | bool
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``inbox``; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        reader = spark.readStream.schema(INPUT_SCHEMAS[self.table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        stream = self.prepare(reader.parquet(inbox))
        writer = stream.writeStream.outputMode("update").foreachBatch(
            self._store_cached
        )
        writer = writer.trigger(**trigger) if trigger else writer
        with _temporary_conf_defaults(spark, _STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, spark: SparkSession, inbox: str) -> None:
        """Process the files added to ``inbox`` since the last run, then stop."""
        self.start(spark, inbox, availableNow=True).awaitTermination()

    def backfill(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Replay stored rows unchanged, processing one delivery (a consecutive ``order_by`` range) at a time.

        An empty ``order_by`` avoids a shuffle. A rerun resumes with the pending deliveries.
        """
        spark = df.sparkSession
        pending_dir = f"{self.folder}/pending"
        inbox = f"{self.folder}/inbox"
        if not is_complete(spark, pending_dir):
            write_table(
                _with_delivery_id(df, order_by, self.files_per_batch),
                pending_dir,
                partition_by="delivery",
            )
        pending_deliveries = list_subfolders(spark, pending_dir)
        if exists(spark, inbox) or not pending_deliveries:
            # Finish any delivery left by an interrupted run so it does not share a micro-batch with the next one.
            self.catch_up(spark, f"{inbox}/*")
        for delivery in pending_deliveries:
            move(
                spark,
                f"{pending_dir}/{delivery}",
                f"{inbox}/{delivery.replace('=', '-')}",
            )
            self.catch_up(spark, f"{inbox}/*")

    def run(
        self,
        spark: SparkSession,
        input_dir: str,
        order_by: Sequence[str],
        inbox: str | None,
    ) -> None:
        """Process new files in ``inbox`` if given; otherwise backfill from the table in ``input_dir``."""
        if inbox:
            self.catch_up(spark, inbox)
        else:
            self.backfill(
                read_input(spark, input_dir, self.table, required=order_by), order_by
            )


def _with_delivery_id(
    df: DataFrame, order_by: Sequence[str], files_per_batch: int
) -> DataFrame:
    """Add ``delivery``, a zero-padded id that increases with ``order_by``. Duplicate rows may span deliveries.

    Each ordered delivery is sized to fit in one micro-batch, because the order of its files is undefined.
    """
    if not order_by:
        return df.withColumn(
            "delivery", pmod(xxhash64(df.columns[0]), lit(MIN_BACKFILL_BATCHES))
        )
    num_partitions = max(df.rdd.getNumPartitions(), 1)
    num_deliveries = max(
        math.ceil(num_partitions / files_per_batch), MIN_BACKFILL_BATCHES
    )
    files_per_delivery = math.ceil(num_partitions / num_deliveries)
    delivery_id = floor(spark_partition_id() / files_per_delivery)
    indexed = df.withColumn("place", monotonically_increasing_id())
    partitioned = indexed.repartitionByRange(
        num_deliveries * files_per_delivery, *order_by, "place"
    ).drop("place")
    return partitioned.withColumn("delivery", lpad(delivery_id.cast("string"), 6, "0"))
