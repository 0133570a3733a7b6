"""Read and write records (``head``, ``payload``) as standard ``.warc`` and ``.warc.gz`` files."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from deskroute.llm.warc_records import RECORD_END
from deskroute.sources.storage import exists, qualified_uri

_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(records: DataFrame, output_dir: str) -> int:
    """Write one ``.warc.gz`` file per non-empty partition to a new directory and return the record count.

    Each record is a separate gzip member. Files are renamed to their final path only once complete, and a retried
    task overwrites its earlier output, so retries never duplicate records.
    """
    if exists(records.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} already exists.")
    uri = qualified_uri(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        rows = (
            row
            for batch in batches
            for row in zip(batch["head"].to_pylist(), batch["payload"].to_pylist())
        )
        if first_row := next(rows, None):
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            record_count = 0
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for head, payload in chain([first_row], rows):
                    file.write(
                        gzip.compress(
                            (head or b"") + (payload or b"") + RECORD_END, 6, mtime=0
                        )
                    )
                    record_count += 1
            file_system.move(
                temp_path,
                f"{root}/records-{TaskContext.get().partitionId():08}.warc.gz",
            )
            yield pa.record_batch({"records": [record_count]})

    return (
        records.select("head", "payload")
        .mapInArrow(write_partition, "records long")
        .groupBy()
        .sum()
        .first()[0]
        or 0
    )


def _split_records(stream: io.BufferedReader, uri: str) -> Iterator[dict[str, bytes]]:
    while head := stream.readline():
        if not head.startswith(b"WARC/"):
            raise ValueError(f"{uri}: a record does not begin with a WARC version.")
        while not head.endswith(b"\r\n\r\n") and (line := stream.readline()):
            head += line
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        payload = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{uri}: a record is cut off or has the wrong Content-Length."
            )
        if _HTTP_CONTENT_TYPE_PATTERN.search(head):
            http_header, blank_line, payload = payload.partition(b"\r\n\r\n")
            head += http_header + blank_line
        yield {"head": head, "payload": payload}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        file_system, path = FileSystem.from_uri(uri)
        with io.BufferedReader(file_system.open_input_stream(path), 1 << 20) as stream:
            for row in _split_records(stream, uri):
                rows.append(row)
                buffered_bytes += len(row["head"]) + len(row["payload"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all WARC records under ``input_dir``, streaming each file. A malformed record fails the read."""
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("_metadata.file_path").mapInArrow(
        _read_files, "head binary, payload binary"
    )
