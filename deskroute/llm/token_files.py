"""Read and write a corpus as seekable Zstandard token files, sorted by ascending ``doc_id``.

Tasks write directly to the output folder, using unique file names for each attempt. Only files listed in the
manifest, a table committed by Spark, belong to the corpus, so task failures and retries are safe.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from deskroute.llm.batches import to_binary_array
from deskroute.llm.corpus import select_texts
from deskroute.llm.seekable import FrameReader, FrameWriter
from deskroute.llm.tokenizing import ID_TYPE, TextEncoder
from deskroute.sources.storage import qualified_uri, read_table

TOKENS_PER_FILE = 1 << 27

# The writer holds about 200 bytes in memory per document in the open file.
_DOCS_PER_FILE = 1 << 18
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("first_doc_id", "last_doc_id", "n_documents", "n_tokens")
    ]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    tokens_per_file: int = TOKENS_PER_FILE,
    level: int = 1,
) -> DataFrame:
    """Tokenize documents into files and return the manifest. ``folder`` must not already contain a corpus.

    A null or empty text is stored as just the end-of-text id. Documents are never split, so a file may exceed
    ``tokens_per_file`` by up to one document. Null ids sort first. Rows with duplicate ids are all stored, ordered by
    text hash. Empty input produces an empty manifest. Other columns are ignored.
    """
    uri = qualified_uri(docs.sparkSession, folder)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        documents = (
            (doc_id, ids[start:end])
            for chunk, ids, bounds in encoder.encode(batches)
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(bounds.tolist()), strict=True
            )
        )
        for file_index, first_document in enumerate(documents):
            # File names sort in corpus order.
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.zst"
            file_system.create_dir(root)
            stream = file_system.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=1 << 20
            )
            writer = FrameWriter(stream, id_bytes, level)
            writer.add(*first_document)
            while (
                writer.n_tokens < tokens_per_file
                and len(writer.doc_ids) < _DOCS_PER_FILE
            ):
                if (document := next(documents, None)) is None:
                    break
                writer.add(*document)
            writer.close()
            manifest_entry = (
                file_name,
                writer.doc_ids[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.n_tokens,
            )
            yield pa.record_batch(
                [[value] for value in manifest_entry], schema=_MANIFEST_SCHEMA
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, ``doc_id`` range, document and token counts, and starting token offset."""
    files = read_table(spark, f"{folder}/manifest", from_arrow_schema(_MANIFEST_SCHEMA))
    cumulative_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return files.withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids``, skipping files and frames that cannot contain them.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). A corrupt frame fails the read; unknown document ids return no rows.
    """
    uri = qualified_uri(spark, folder)
    requested_ids = None if doc_ids is None else np.sort(np.fromiter(doc_ids, np.int64))

    def may_contain_requested_ids(first_id: int | None, last_id: int | None) -> bool:
        candidate_ids = (
            requested_ids
            if first_id is None
            else requested_ids[np.searchsorted(requested_ids, first_id) :]
        )
        return (
            last_id is not None
            and len(candidate_ids) > 0
            and candidate_ids[0] <= last_id
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if requested_ids is None or may_contain_requested_ids(
                entry["first_doc_id"], entry["last_doc_id"]
            ):
                with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                    yield from _read_file(
                        FrameReader(file), entry["start"], requested_ids
                    )

    manifest = read_manifest(spark, folder)
    one_file_per_task = manifest.repartition(max(1, manifest.count()))
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_file(
    reader: FrameReader, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    frame_indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        frame_indices = frame_indices[
            pc.is_in(reader.doc_ids, pa.array(requested_ids)).to_numpy(
                zero_copy_only=False
            )
        ]
    for run, ids in reader.read(frame_indices):
        bounds = reader.bounds[run[0] : run[-1] + 2]
        packed_ids = to_binary_array(ids.astype(ID_TYPE), bounds - bounds[0])
        columns = [
            reader.doc_ids.take(run),
            token_offset + bounds[:-1],
            np.diff(bounds),
            packed_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
