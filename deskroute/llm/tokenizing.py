"""Tokenize text with the ``tokenizers`` library, using a per-task cache to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from deskroute.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    is_whitespace,
    release_memory,
    iter_text_chunks,
)

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 1024
# Sample of whitespace, contractions, digits and scripts, used to detect tokenization that crosses word boundaries.
_PROBE = "It's 10,000 km.  Wait...\n\n\tÉté,\r\n naïve   ΟΔΟΣ 東京 , 'll a. b \n c\nd "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token from a byte-level pre-tokenizer can span.

    These are text boundaries, whitespace after a visible character, and a comma or period after a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    after_visible = (prev > 0x20) & (prev < 0x7F)
    # U+00C0 to U+07FF are two bytes in UTF-8 and include no whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_boundary[1:-1] = (is_whitespace(curr) & after_visible) | (
        ((curr == ord(",")) | (curr == ord("."))) & after_letter
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(definition: dict, largest_id: int) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None unless the tokenizer is a plain, lossless byte-level BPE."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or (definition["pre_tokenizer"] or {}).get("type") != "ByteLevel"
    ):
        return None
    if (
        model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    ):
        return None
    if set(ByteLevel.alphabet()) - set(model["vocab"]) or any(
        token["lstrip"] or token["rstrip"] for token in added_tokens
    ):
        return None
    byte_lengths = np.zeros(largest_id + 1, np.int32)
    byte_lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    byte_lengths[[token["id"] for token in added_tokens]] = [
        len(token["content"].encode()) for token in added_tokens
    ]
    return byte_lengths


class TextEncoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    The tokenizer definition is serialized with the tasks, so executors do not need the file. Its truncation and padding
    settings are ignored. If tokens can span word boundaries, texts are encoded whole rather than word by word.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = self._load()
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._token_bytes = _token_bytes(
            json.loads(tokenizer.to_str()), self.largest_id
        )
        self.by_word = self._keeps_words_apart(tokenizer)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(chunk, ids, bounds)``, where the token ids of row ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        cache = _WordCache(self._load(), self._token_bytes if self.by_word else None)
        for chunk in iter_text_chunks(batches):
            release_memory()
            ids, bounds = _encode_texts(chunk["text"], cache, self.by_word)
            yield chunk, np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(
                len(bounds)
            )
        del cache
        release_memory()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _keeps_words_apart(self, tokenizer: Tokenizer) -> bool:
        if "ByteLevel" not in json.dumps(
            json.loads(self._definition).get("pre_tokenizer")
        ):
            return False
        ids, _ = _encode_texts(
            pa.array([_PROBE]), _WordCache(tokenizer, None), by_word=True
        )
        return ids.tolist() == tokenizer.encode(_PROBE, add_special_tokens=False).ids


class _WordCache:
    """Caches packed token ids by word in two Arrow arrays, which use a fraction of the memory of a dict."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for ``words``, which must be distinct. Clear the cache if it exceeds its size limit."""
        # Build the hash table on the input words and probe it with the cache, so its size is bounded by the chunk.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        joinable = self._joinable(words)
        for mask, encode in (
            (joinable, self._encode_joined),
            (~joinable, self._encode),
        ):
            is_new = mask & (cache_indices < 0)
            new_words = words.filter(is_new)
            cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *encode(new_words)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        return ids

    def _joinable(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that are safe to concatenate: they start with whitespace and end in visible ASCII."""
        if self._token_bytes is None or not len(words):
            return np.zeros(len(words), bool)
        data, offsets = get_bytes_and_offsets(words)
        last_bytes = data[offsets[1:] - 1]
        return (
            is_whitespace(data[offsets[:-1]])
            & (last_bytes > 0x20)
            & (last_bytes < 0x7F)
        )

    def _encode_joined(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words as concatenated text, which is cheaper than a list, and recover boundaries from token lengths."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            data, offsets = get_bytes_and_offsets(words.slice(start, _WORDS_PER_CALL))
            [encoding] = self._tokenizer.encode_batch_fast(
                [data.tobytes().decode()], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            yield to_binary_array(
                ids,
                np.searchsorted(
                    np.cumsum(self._token_bytes[ids]), offsets, side="right"
                ),
            )

    def _encode(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words in pre-tokenized batches, at half the cost of one call per word."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
            yield to_binary_array(np.array(encoding.ids, ID_TYPE), bounds)


def _encode_texts(
    texts: pa.Array, cache: _WordCache, by_word: bool
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    boundaries = _find_word_boundaries(data, offsets) if by_word else np.unique(offsets)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    id_bytes, word_offsets = get_bytes_and_offsets(
        cache.ids_of(segments.dictionary).cast(pa.large_binary()).take(segments.indices)
    )
    return (
        id_bytes.view(ID_TYPE),
        word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
    )
