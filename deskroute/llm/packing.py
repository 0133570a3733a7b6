"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-window chunks and a remainder.
Chunks are hash-partitioned into shards, and each shard is packed independently, longest chunk first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from deskroute.llm.batches import to_binary_array
from deskroute.llm.corpus import select_texts
from deskroute.llm.tokenizing import ID_TYPE, TextEncoder

SEQUENCE_LENGTH = 2048
DOCS_PER_SHARD = 4096

# A sequence id holds the shard in its high bits and the sequence's index within the shard in this many low bits.
_SEQUENCE_BITS = 36


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree that counts open sequences by remaining capacity."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting open sequence, or a new one; return the sequence index and offset."""
        if capacity := self._least_room(length):
            sequence = self._with_room[capacity].pop()
            self._count(capacity, -1)
        else:
            sequence, capacity = self._opened, self._window
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(sequence)
            self._count(capacity - length, 1)
        return sequence, self._window - capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node //= 2

    def _least_room(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise every document and split it into full-window chunks and a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, doc_bounds in encoder.encode(batches):
            doc_tokens = np.diff(doc_bounds)
            chunk_counts = -(-doc_tokens // window)
            row = np.repeat(np.arange(batch.num_rows), chunk_counts)
            start = (
                np.arange(len(row)) - (np.cumsum(chunk_counts) - chunk_counts)[row]
            ) * window
            bounds = np.append(doc_bounds[row] + start, len(ids))
            columns = [
                batch["doc_id"].take(row),
                start,
                np.diff(bounds),
                doc_tokens[row],
                to_binary_array(ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_texts(docs).mapInArrow(
        split_docs, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def compute_shard_count(docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> int:
    """Return the number of shards needed for about ``docs_per_shard`` documents each.

    This also bounds a shard's open sequences, since each document leaves at most one open.
    """
    return max(1, math.ceil(docs.count() / docs_per_shard))


def pack_chunks(
    chunks: DataFrame, num_shards: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``.

    Columns that packing does not use may be added or dropped beforehand. Spark sorts each shard, so a task streams
    its chunks and holds only one shard's open sequences in memory.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["sequence_id"].to_pylist(),
                batch["length"].to_pylist(),
                strict=True,
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(window)
                sequence, offset = packer.place(length)
                sequence_ids.append(shard << _SEQUENCE_BITS | sequence)
                offsets.append(offset)
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    # Until a chunk is packed, its sequence_id column holds the shard id.
    shard = pmod(xxhash64("doc_id", "start", "doc_tokens"), lit(num_shards))
    sharded = (
        chunks.drop("sequence_id", "offset")
        .withColumn("sequence_id", shard)
        .repartition("sequence_id")
    )
    sorted_chunks = sharded.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "start", "doc_tokens"
    )
    return sorted_chunks.mapInArrow(
        pack_partition, StructType(list(sorted_chunks.schema)).add("offset", "long")
    )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = SEQUENCE_LENGTH,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Return one row per chunk, with the columns of ``chunk_documents`` plus ``sequence_id`` and ``offset``.

    A null or empty text yields one chunk holding only the end token, and long texts are not truncated. Every row is
    packed, including duplicates and rows with a null id. Chunks of equal length are ordered by id and start, so the
    layout does not depend on input partitioning. Empty input returns no rows. Other columns are ignored.
    """
    return pack_chunks(
        chunk_documents(docs, encoder, window),
        compute_shard_count(docs, docs_per_shard),
        window,
    )


def assemble_sequences(
    chunks: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``.

    The ids are padded to the window length, unless the token count is already a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(concatenated_ids, padded_length * ID_TYPE.itemsize, padding).alias("ids"),
    )
