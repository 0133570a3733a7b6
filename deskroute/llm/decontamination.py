"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words selected by a mask. Document seeds are joined with benchmark seeds, and each hit
aligns a document with a benchmark item; the aligned words are then compared one by one.
Words are case-insensitive runs of letters and digits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    reverse,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from deskroute.llm.batches import (
    WordHashes,
    hash_words,
    to_long_arrays,
    get_space_terminated_bytes,
    iter_text_chunks,
    hash_windows,
)
from deskroute.llm.corpus import (
    salted_join,
    broadcast_or_salted_join,
    bind_once,
    filter_documents_by_keys,
    text_key,
    text_or_empty,
    select_texts,
)
from deskroute.operators.skew import null_safe_join
from deskroute.sources.storage import materialize

# A 1 includes a word and a 0 skips it. Together the masks detect any 9 words with one substitution, 13 with two and
# 18 with three, as well as passages in which every third or every fourth word is replaced.
SEED_MASKS = ("1110111", "11011011", "110100111")
MIN_MATCHED_WORDS = 13
MIN_ITEM_PERCENT = 80
MIN_ITEM_WORDS = 8
# The masks tolerate one substitution per this many words. The same rate applies to passages spanning a whole item.
WORDS_PER_SUBSTITUTION = 3

_IS_SEPARATOR = np.array(
    [code < 0x80 and not chr(code).isalnum() for code in range(256)]
)

# The Bloom filter of benchmark seeds is capped at 32 MB. Extra false positives only send more seeds to the join.
_BLOOM_BITS_PER_SEED = 128
_MAX_BLOOM_BITS = 1 << 28
_PROBE_SHIFTS = (0, 12, 24, 36)


def _words(texts: pa.Array) -> WordHashes:
    data, offsets = get_space_terminated_bytes(pc.utf8_lower(texts))
    is_separator = _IS_SEPARATOR[data]
    # Detect punctuation and spaces in U+0080 to U+00BF and U+2000 to U+203F by their leading UTF-8 bytes.
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    is_separator[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = True
    return hash_words(data, offsets, is_separator)


def _to_word_hashes(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``words``, an array of word hashes."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, offsets = _words(chunk["text"])
            yield chunk.drop_columns("text").append_column(
                "words", to_long_arrays(np.split(hashes, offsets[1:-1]))
            )

    return texts.mapInArrow(
        tokenize_batches, f"{texts.drop('text').schema.toDDL()}, words array<long>"
    )


def _extract_seeds(
    texts: DataFrame, masks: Sequence[str], bloom: np.ndarray | None = None
) -> DataFrame:
    """Explode ``text`` into one row per ``position`` and ``seed``, optionally prefiltered by a Bloom filter."""
    mask_positions = [
        [position for position, flag in enumerate(mask) if flag == "1"]
        for mask in masks
    ]

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, offsets = _words(chunk["text"])
            for positions in mask_positions:
                seeds = hash_windows(hashes, positions)
                starts = np.arange(len(seeds))
                for shift in _PROBE_SHIFTS if bloom is not None else ():
                    bit = (seeds >> np.uint64(shift)).view(np.int64) & (
                        8 * len(bloom) - 1
                    )
                    present = np.flatnonzero(
                        (bloom[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
                    )
                    seeds, starts = seeds[present], starts[present]
                row = np.searchsorted(offsets, starts, "right") - 1
                seed_rows = (
                    chunk.drop_columns("text")
                    .take(row)
                    .append_column("position", pa.array(starts - offsets[row]))
                )
                within_text = starts + positions[-1] < offsets[row + 1]
                yield seed_rows.append_column(
                    "seed", pa.array(seeds.view(np.int64))
                ).filter(within_text)

    return texts.mapInArrow(
        generate_seeds, f"{texts.drop('text').schema.toDDL()}, position long, seed long"
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_bits = min(
        _MAX_BLOOM_BITS, 1 << (_BLOOM_BITS_PER_SEED * (n_seeds + 1)).bit_length()
    )
    probes = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    by_slot = seeds.select(explode(probes).alias("bit")).groupBy(
        shiftright("bit", 6).alias("slot")
    )
    bitmasks = by_slot.agg(
        expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("bits")
    ).toArrow()
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[bitmasks["slot"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom.view(np.uint8)


def _find_matching_passages(aligned: DataFrame, min_matched_words: int) -> DataFrame:
    """Return the alignments that contain a matching passage, with its ``start``, ``end`` and ``matched`` word count.

    The passage is the span that maximizes matches minus substitutions. If that span has too few matches, fall back
    to the span from the first matching word to the last, provided it covers the item.
    """
    shift = col("shift").cast("int")
    item_size = size("item_words")
    doc_start = greatest(shift, lit(0))
    doc_slice = F.slice("words", doc_start + 1, item_size)
    item_slice = F.slice("item_words", doc_start - shift + 1, item_size)
    match_flags = zip_with(
        doc_slice,
        item_slice,
        lambda doc_word, item_word: coalesce(
            (doc_word == item_word).cast("int"), lit(0)
        ),
    )

    def make_span(start, end, matched):
        score = 2 * matched - (end - start)
        return struct(
            score.alias("lead"),
            matched.alias("matched"),
            start.alias("start"),
            end.alias("end"),
        )

    def extend_span(state, is_match):
        current = state["run"]
        extended = make_span(
            current["start"], current["end"] + 1, current["matched"] + is_match
        )
        restarted = make_span(current["end"] + 1, current["end"] + 1, lit(0))
        next_span = when(extended["lead"] >= 0, extended).otherwise(restarted)
        return struct(
            next_span.alias("run"), greatest(state["best"], extended).alias("best")
        )

    def keep_if_enough_matches(passage):
        required_matches = least(
            lit(min_matched_words), ceil(item_size * MIN_ITEM_PERCENT / 100)
        )
        return when(passage["matched"] >= required_matches, passage)

    def match_whole_item(flags):
        start = doc_start + array_position(flags, 1).cast("int") - 1
        end = (
            doc_start + size(flags) - array_position(reverse(flags), 1).cast("int") + 1
        )
        matched = size(array_remove(flags, 0))
        spans_item = (
            greatest(start - shift, shift + item_size - end) < WORDS_PER_SUBSTITUTION
        )
        within_tolerance = item_size - matched <= ceil(
            item_size / WORDS_PER_SUBSTITUTION
        )
        return when(spans_item & within_tolerance, make_span(start, end, matched))

    empty_span = make_span(doc_start, doc_start, lit(0))
    best_span = aggregate(
        match_flags,
        struct(empty_span.alias("run"), empty_span.alias("best")),
        extend_span,
    )["best"]
    passage = coalesce(
        bind_once(best_span, keep_if_enough_matches),
        bind_once(match_flags, match_whole_item),
    )
    return aligned.select("*", inline_outer(array(passage))).filter(
        col("matched").isNotNull()
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: Sequence[str] = SEED_MASKS,
    min_matched_words: int = MIN_MATCHED_WORDS,
) -> DataFrame:
    """Return one row per passage that a document shares with an item of ``benchmark`` (``item_id``, ``text``).

    A passage qualifies if more than half of its words match and the match count reaches ``min_matched_words`` or
    ``MIN_ITEM_PERCENT`` of the item. It also qualifies if it spans from the item's first three words to its last
    three, and at most a third of the item's words, rounded up, differ. Returns ``doc_id``, ``text_key``, ``item_id``,
    ``word_start`` and ``word_end`` in the document (end exclusive), ``matched_words`` and ``item_words``.

    Null and empty texts never match. Neither do items shorter than ``MIN_ITEM_WORDS``, which could appear in any text
    by chance. Long texts are not truncated. Ties within an alignment go to the longest span, then the last.
    Duplicate rows in either input count once, and null ids are reported as null. If either input is empty, the
    result is empty. Other columns are ignored.
    """
    items = benchmark.select(
        "item_id",
        text_or_empty(benchmark).alias("text"),
        text_key(benchmark).alias("item_key"),
    )
    item_seeds = materialize(
        _extract_seeds(items.drop("item_id").distinct(), masks).withColumnRenamed(
            "position", "in_item"
        )
    )
    texts = select_texts(docs, text_key(docs))
    hits = materialize(
        _extract_seeds(
            texts, masks, _build_bloom_filter(item_seeds, item_seeds.count())
        )
    )
    hits = broadcast_or_salted_join(
        hits, item_seeds, "seed", ["doc_id", "text_key", "position"]
    )
    shift = (col("position") - col("in_item")).alias("shift")
    alignments = materialize(
        hits.select("doc_id", "text_key", "item_key", shift).distinct()
    )

    candidate_docs = _to_word_hashes(
        filter_documents_by_keys(texts, alignments, "semi").distinct()
    )
    item_words = _to_word_hashes(items.distinct()).withColumnRenamed(
        "words", "item_words"
    )
    item_size = size("item_words")
    eligible_items = item_words.filter(item_size >= MIN_ITEM_WORDS)
    aligned = salted_join(
        alignments, eligible_items, "item_key", ["doc_id", "text_key"]
    )
    return _find_matching_passages(
        null_safe_join(aligned, candidate_docs, ["doc_id", "text_key"]),
        min_matched_words,
    ).select(
        "doc_id",
        "text_key",
        "item_id",
        col("start").alias("word_start"),
        col("end").alias("word_end"),
        col("matched").alias("matched_words"),
        item_size.alias("item_words"),
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the overlapping ``item_ids`` and the maximum ``matched_words`` per row.

    Matching and edge cases follow ``find_overlaps``, except that each duplicate row gets its own output row.
    """
    overlaps = find_overlaps(docs, benchmark).groupBy("doc_id", "text_key")
    overlaps = overlaps.agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("matched_words").alias("matched"),
    )
    return null_safe_join(
        select_texts(docs, text_key(docs)), overlaps, ["doc_id", "text_key"], "left"
    ).select(
        "doc_id",
        col("matched").isNotNull().alias("contaminated"),
        coalesce("items", array()).alias("item_ids"),
        coalesce("matched", lit(0)).cast("long").alias("matched_words"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows with no match in ``find_overlaps``, unchanged. Null and empty texts are kept."""
    return filter_documents_by_keys(docs, find_overlaps(docs, benchmark), "anti")
