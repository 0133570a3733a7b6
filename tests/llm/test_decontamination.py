"""Decontamination tests: seed mask guarantees, exact and perturbed passages, and a brute-force alignment check."""

import itertools
import random

import pytest

from deskroute.llm.decontamination import (
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from deskroute.sources.inputs import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_rows_and_columns_preserved,
    to_multiset,
    documents,
    generate_long_row,
    generate_words,
    generate_text_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = {
    item_id: generate_words(random.Random(50 + item_id), length)
    for item_id, length in enumerate([40, 30, 10, 7])
}


def create_benchmark_df(spark, rows: list[tuple] | None = None):
    if rows is None:
        rows = [
            (item_id, " ".join(words)) for item_id, words in BENCHMARK_ITEMS.items()
        ] * 2 + [(8, None), (None, "")]
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


def corrupt_words(words: list[str], positions) -> list[str]:
    """Replace the words at the given positions with a placeholder."""
    return ["other" if pos in positions else word for pos, word in enumerate(words)]


@pytest.mark.parametrize("length, substitutions", [(9, 1), (13, 2), (18, 3)])
def test_seed_masks_tolerate_substitutions_at_any_position(length, substitutions):
    placements = [
        {start + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(length - len(mask) + 1)
    ]
    for substituted in itertools.combinations(range(length), substitutions):
        assert any(placement.isdisjoint(substituted) for placement in placements)


def test_detects_injected_passages_and_keeps_clean_rows(spark):
    long_item, medium_item, short_item, tiny_item = BENCHMARK_ITEMS.values()
    contaminated = [
        (101, f"Before. {' '.join(long_item)} After."),
        (102, "“" + ",\n ".join(medium_item).upper() + "”"),
        (103, " ".join(corrupt_words(long_item, range(2, 40, 3)))),
        (104, " ".join(corrupt_words(long_item, range(0, 40, 4)))),
        (105, " ".join(long_item[:15] + ["inserted"] + long_item[15:25])),
        (None, " ".join(corrupt_words(short_item, [4]))),
        (106, f"{generate_long_row()[1]} {' '.join(medium_item[5:18])}"),
    ]
    contaminated.append(contaminated[0])
    clean = [
        *generate_text_rows(30),
        *EDGE_CASE_ROWS,
        (201, " ".join(long_item[:12])),
        (202, " ".join(long_item[12:24])),
    ]
    clean += [(203, " ".join(tiny_item)), (101, "another text under a contaminated id")]
    docs = documents(spark, contaminated + clean)
    assert_rows_and_columns_preserved(
        drop_contaminated(docs, create_benchmark_df(spark)), clean
    )
    flags = flag_contaminated(docs, create_benchmark_df(spark)).collect()
    assert len(flags) == len(contaminated + clean)
    assert to_multiset(
        (row.doc_id, *row.item_ids, row.matched_words)
        for row in flags
        if row.contaminated
    ) == to_multiset(
        [
            (101, 0, 40),
            (101, 0, 40),
            (102, 1, 30),
            (103, 0, 27),
            (104, 0, 30),
            (105, 0, 15),
            (None, 2, 9),
            (106, 1, 13),
        ]
    )


def test_overlaps_match_brute_force_alignment(spark, joins):
    rng = random.Random(2)
    item = BENCHMARK_ITEMS[0]
    texts = []
    for _ in range(60):
        start = rng.randint(0, 20)
        passage = item[start : start + rng.randint(10, 25)]
        passage = corrupt_words(passage, rng.sample(range(len(passage)), 2))
        texts.append(
            generate_words(rng, rng.randint(0, 9))
            + passage
            + generate_words(rng, rng.randint(0, 9))
        )
    expected = []
    for doc_id, words in enumerate(texts):
        for shift in range(-len(item), len(words)):
            is_match = [
                0 <= pos - shift < len(item) and item[pos - shift] == word
                for pos, word in enumerate(words)
            ]
            if sum(is_match) >= 13:
                spans = itertools.combinations(range(len(words) + 1), 2)
                _, matched, start, end = max(
                    (2 * sum(is_match[a:b]) - (b - a), sum(is_match[a:b]), a, b)
                    for a, b in spans
                )
                expected += [(doc_id, start, end, matched)] * (matched >= 13)
    overlaps = find_overlaps(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        create_benchmark_df(spark),
    )
    assert 20 < len(expected) < 60
    assert to_multiset(
        overlaps.select("doc_id", "word_start", "word_end", "matched_words")
    ) == to_multiset(expected)


def test_detects_complete_short_items_with_every_third_word_replaced(spark):
    rng = random.Random(11)
    items = []
    texts = []
    expected = []
    for length in range(10, 21):
        item = generate_words(rng, length)
        items.append((length, " ".join(item)))
        for offset, padding in itertools.product(range(3), (0, 4)):
            match_positions = [
                padding + pos for pos in range(length) if pos % 3 != offset
            ]
            expected.append(
                (
                    len(texts),
                    length,
                    match_positions[0],
                    match_positions[-1] + 1,
                    len(match_positions),
                )
            )
            texts.append(
                generate_words(rng, padding)
                + corrupt_words(item, range(offset, length, 3))
                + generate_words(rng, padding)
            )
    item = items[8][1].split()
    texts += [
        corrupt_words(item, positions)
        for positions in (range(12, 18), range(6), [*range(2, 18, 3), 12])
    ]
    overlaps = find_overlaps(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        create_benchmark_df(spark, items),
    )
    assert to_multiset(
        overlaps.select("doc_id", "item_id", "word_start", "word_end", "matched_words")
    ) == to_multiset(expected)


def test_empty_tables(spark):
    assert (
        flag_contaminated(documents(spark, []), create_benchmark_df(spark)).collect()
        == []
    )
    assert_rows_and_columns_preserved(
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
        ),
        EDGE_CASE_ROWS,
    )
