"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskroute.session import pickle_module_by_value

pickle_module_by_value(__name__)


def _deduplicate_within_batches(
    chunks: Iterator[pa.RecordBatch], row_id: str
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        _, first_indices = np.unique(
            chunk[row_id].to_numpy(zero_copy_only=False), return_index=True
        )
        yield chunk.take(first_indices)


def first_deliveries(stream: DataFrame, row_id: str = "submission_id") -> DataFrame:
    """Deduplicate by ``row_id``. No watermark is used, because duplicates and valid rows can be arbitrarily late.

    Streaming ``dropDuplicates`` has no map-side combine, so a producer stuck in a retry loop would skew the
    shuffle toward one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    return stream.mapInArrow(
        partial(_deduplicate_within_batches, row_id=row_id), stream.schema
    ).dropDuplicates([row_id])
