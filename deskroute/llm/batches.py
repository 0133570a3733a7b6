"""Executor-side array utilities for chunking Arrow batches and hashing words without creating Python strings."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment of the SplitMix64 generator; ``mix64`` is its output function.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_VECTORISED_BYTES = 32
# Per-row overhead counted towards the chunk size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 512


class WordHashes(NamedTuple):
    """64-bit word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with at most ``chunk_bytes`` of ``text``, excluding each chunk's first row."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` is a zero-copy view of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return slices.cast(pa.binary())


def to_long_arrays(rows: Iterable[np.ndarray]) -> pa.Array:
    """Convert rows of 64-bit hashes to an Arrow array matching Spark's ``array<long>``."""
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def position_multipliers(count: int) -> np.ndarray:
    """Return an odd multiplier for each position, used to make a sum of hashes order-sensitive."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def hash_windows(hashes: np.ndarray, positions: Iterable[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the word hashes at ``positions`` within it."""
    positions = list(positions)
    multipliers = position_multipliers(max(positions) + 1)
    window_hashes = np.zeros(max(0, len(hashes) - max(positions)), np.uint64)
    for position in positions:
        window_hashes += (
            hashes[position : position + len(window_hashes)] * multipliers[position]
        )
    return window_hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def get_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``get_bytes_and_offsets``, but append a space to each text so that words never span two texts."""
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def hash_words(
    data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
) -> WordHashes:
    """Hash the delimited words from ``get_space_terminated_bytes``, vectorised across words in 8-byte blocks."""
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64
        + (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                blocks[starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return WordHashes(hashes, np.searchsorted(starts, offsets))
