"""Test token IDs against the tokenizers library, best-fit packing against linear search, and token file round trips."""

import io
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, pre_tokenizers

from deskroute.llm import tokenizing
from deskroute.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from deskroute.llm.seekable import CorruptTokenFileError, FrameReader, FrameWriter
from deskroute.llm.token_files import read_token_files, write_token_files
from deskroute.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_long_row,
    generate_text_rows,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
END_ID = 2
ROWS = [
    *generate_text_rows(120, words=(1, 60)),
    *EDGE_CASE_ROWS,
    generate_long_row(8_000),
]
FRAGMENTS = [
    *"aZé Σς東😀1'.,!\n\t\r\x0b\x1c \u0085 ́\x00",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def encoder_of(name: str = TOKENIZER_FILES[0]) -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path(name), END_ID)


@cache
def library_of(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def ids_of(text: str | None, name: str = TOKENIZER_FILES[0]) -> tuple[int, ...]:
    return (*library_of(name).encode(text or "", add_special_tokens=False).ids, END_ID)


def unpack_token_ids(packed_ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[tuple]:
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = encoder.encode([batch[:3], batch[3:]])
    return [
        tuple(text_ids.tolist())
        for _, ids, offsets in chunks
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_word_cache_overflow_does_not_change_token_ids(monkeypatch, cache_bytes):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", cache_bytes)
    texts = ["one two two", "", "naïve three", "three four one", "", "two naïve five"]
    assert encode_texts(encoder_of(), texts) == [ids_of(text) for text in texts]
    assert encode_texts(encoder_of(), [""] * 4) == [(END_ID,)] * 4


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    texts = ["", "", " "] + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(5000)
    ]
    assert encoder_of(name).by_word
    assert encode_texts(encoder_of(name), texts) == [
        ids_of(text, name) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree four five"
    expected = (*tokenizer.encode(text).ids, END_ID)
    tokenizer.enable_truncation(3)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    assert encode_texts(
        TextEncoder(f"{tmp_path}/prefixed.json", END_ID), [text, ""]
    ) == [expected, (END_ID,)]


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
@settings(database=None, deadline=None)
def test_segment_tree_best_fit_matches_linear_search(case):
    window, lengths = case
    packer = BestFitPacker(window)
    used_by_sequence = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_by_sequence.values() if used + length <= window),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == used_by_sequence[sequence_id] == best_fit_offset
        used_by_sequence[sequence_id] += length


def test_packs_each_token_once_with_low_padding_overhead(spark):
    packed_df = pack_documents(
        documents(spark, ROWS), encoder_of(), window=128, docs_per_shard=70
    )
    chunks = packed_df.collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 128])
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in ROWS)
        for start in range(0, len(ids), 128)
    ]
    assert to_multiset(
        (c.doc_id, c.start, c.doc_tokens, unpack_token_ids(c.ids)) for c in chunks
    ) == to_multiset(expected)
    sequences = defaultdict(tuple)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == len(sequences[chunk.sequence_id])
            and chunk.offset + chunk.length <= 128
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert sum(chunk.length for chunk in chunks) > 0.98 * 128 * len(sequences)
    reordered_df = pack_documents(
        documents(spark, ROWS[::-1]).coalesce(1),
        encoder_of(),
        window=128,
        docs_per_shard=70,
    )
    assert to_multiset(reordered_df) == to_multiset(chunks)
    assembled_rows = assemble_sequences(packed_df, 128).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.ids)[: row.n_tokens]
        for row in assembled_rows
    } == sequences


@pytest.mark.parametrize("text, padding", [("a b c", 0), ("a b c d", 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, padding):
    packed_df = pack_documents(documents(spark, [(1, text)]), encoder_of(), window=16)
    assert (
        unpack_token_ids(assemble_sequences(packed_df, 16, pad_id=70_000).first().ids)
        == ids_of(text) + (70_000,) * padding
    )


def test_token_files_round_trip_in_order_and_are_valid_zstandard(spark, tmp_path):
    shuffled_rows = random.Random(1).sample(ROWS, len(ROWS))
    manifest_df = write_token_files(
        documents(spark, shuffled_rows),
        str(tmp_path),
        encoder_of(),
        tokens_per_file=3000,
    )
    files = sorted(tmp_path.glob("*.zst"))
    assert len(files) == manifest_df.count() > 3
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "tokens-00000000-000000-lost.zst").write_bytes(
        files[0].read_bytes()[:100]
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, unpack_token_ids(row.ids)) for row in rows
    ) == to_multiset((doc_id, ids_of(text)) for doc_id, text in ROWS)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert tuple(np.frombuffer(decompressed, "<u2").tolist()) == unpack_token_ids(
        b"".join(row.ids for row in rows)
    )


def test_only_requested_frames_are_decompressed(spark, tmp_path):
    write_token_files(
        documents(spark, ROWS[:50]), str(tmp_path), encoder_of(), tokens_per_file=3000
    )
    first_file = min(tmp_path.glob("*.zst"))
    # Deliberately corrupt the frame for document 0.
    first_file.write_bytes(
        bytes(
            byte ^ (offset == 14) for offset, byte in enumerate(first_file.read_bytes())
        )
    )
    selected_rows = read_token_files(
        spark, str(tmp_path), [49, 1, 2, 7, 12345]
    ).collect()
    assert {row.doc_id: unpack_token_ids(row.ids) for row in selected_rows} == {
        n: ids_of(ROWS[n][1]) for n in (1, 2, 7, 49)
    }
    with pytest.raises(PySparkException, match="CorruptTokenFileError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_32_bit_ids_round_trip_and_truncated_files_are_rejected():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, id_bytes=4, level=1)
    writer.add(7, np.array([70_000, 1]))
    writer.close()
    [(_, ids)] = FrameReader(pa.BufferReader(stream.getvalue())).read(np.array([0]))
    assert ids.tolist() == [70_000, 1]
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptTokenFileError):
            FrameReader(pa.BufferReader(truncated))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert pack_documents(documents(spark, []), encoder_of()).collect() == []
    assert (
        write_token_files(documents(spark, []), str(tmp_path), encoder_of()).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_plain_words_are_encoded_as_concatenated_text(monkeypatch):
    encoder = encoder_of()
    captured_words = []
    original_encode = tokenizing._WordCache._encode

    def spy_encode(cache, words):
        captured_words.extend(words.to_pylist())
        return original_encode(cache, words)

    monkeypatch.setattr(tokenizing._WordCache, "_encode", spy_encode)
    text = "First" + "".join(f" wörd{i}" for i in range(3000))
    assert encode_texts(encoder, [text]) == [ids_of(text)]
    assert captured_words == [b"First"]
