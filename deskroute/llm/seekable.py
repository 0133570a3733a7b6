"""Read and write token files in the Zstandard seekable format, with one frame per document.

    document frames    one document's token ids per frame, as little-endian unsigned integers
    directory frame    skippable: bytes per token id, then each document's id and null flag
    seek table         skippable: compressed size, uncompressed size and checksum of every frame above, then a footer

Standard Zstandard tools skip the last two frames and output the raw stream of token ids.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts of the Zstandard seekable format; the directory uses the first skippable magic number.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_READ_BYTES = 4 << 20


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class FrameWriter:
    """Appends documents to a stream. The file is valid only after ``close``."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        content = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._entries.append(
            (
                self._stream.write(self._compressor.compress(content)),
                len(content),
                _checksum(content),
            )
        )
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def close(self) -> None:
        """Write the directory with its trailing checksum, then the seek table, and close the stream."""
        directory_entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DIRECTORY_ENTRY
        )
        content = bytes([self._id_bytes]) + directory_entries.tobytes()
        directory = _build_skippable_frame(
            _DIRECTORY_MAGIC, content + _checksum(content).to_bytes(4, "little")
        )
        seek_entries = np.array(
            [*self._entries, (len(directory), 0, _checksum(b""))], _SEEK_ENTRY
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(seek_entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            directory
            + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_entries.tobytes() + footer)
        )
        self._stream.close()


class FrameReader:
    """Loads ``doc_ids`` and token ``bounds`` from the file's trailing metadata, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        header_bytes = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, self._tail(footer_bytes))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFileError("The file does not end in a seek table.")
        seek_table = self._tail(n_frames * _SEEK_ENTRY.itemsize + footer_bytes)
        self._entries = np.frombuffer(seek_table, _SEEK_ENTRY, n_frames)
        self._offsets = np.append(
            0, np.cumsum(self._entries["compressed"], dtype=np.int64)
        )
        if (
            not n_frames
            or self._offsets[-1] + header_bytes + len(seek_table) != file.size()
        ):
            raise CorruptTokenFileError(
                "The seek table does not add up to the size of the file."
            )
        directory = self._span(n_frames - 1, n_frames)[header_bytes:]
        if _checksum(directory[:-4]) != int.from_bytes(directory[-4:], "little"):
            raise CorruptTokenFileError("The directory does not match its checksum.")
        directory_entries = np.frombuffer(directory[1:-4], _DIRECTORY_ENTRY)
        self._id_bytes = directory[0]
        self.doc_ids = pa.array(
            directory_entries["doc_id"].copy(), mask=directory_entries["is_null"].copy()
        )
        self.bounds = (
            np.append(0, np.cumsum(self._entries["plain"][:-1], dtype=np.int64))
            // self._id_bytes
        )

    def read(
        self, frame_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield contiguous runs of the ascending ``frame_indices`` with their verified token ids, one read per run."""
        decompressor = zstandard.ZstdDecompressor()
        block_indices = self.bounds[frame_indices] * self._id_bytes // _READ_BYTES
        split_points = (
            np.flatnonzero((np.diff(frame_indices) > 1) | (np.diff(block_indices) > 0))
            + 1
        )
        for run in filter(len, np.split(frame_indices, split_points)):
            compressed = memoryview(self._span(run[0], run[-1] + 1))
            offsets = (
                self._offsets[run[0] : run[-1] + 2] - self._offsets[run[0]]
            ).tolist()
            try:
                contents = [
                    decompressor.decompress(compressed[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ]
            except zstandard.ZstdError as error:
                raise CorruptTokenFileError(
                    f"One of frames {run[0]} to {run[-1]} is damaged: {error}"
                ) from error
            expected = self._entries[run][["plain", "checksum"]].tolist()
            if [(len(content), _checksum(content)) for content in contents] != expected:
                raise CorruptTokenFileError(
                    f"One of frames {run[0]} to {run[-1]} does not match the seek table."
                )
            yield run, np.frombuffer(b"".join(contents), f"<u{self._id_bytes}")

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise CorruptTokenFileError("The file is too short for its seek table.")
        return self._file.read_at(size, self._file.size() - size)

    def _span(self, start: int, end: int) -> bytes:
        return self._file.read_at(
            int(self._offsets[end] - self._offsets[start]), int(self._offsets[start])
        )
