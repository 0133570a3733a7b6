"""Near-duplicate tests against an all-pairs reference, plus unit tests for sketches and connected components."""

import itertools
import random
import re

import numpy as np
import pytest

from deskroute.llm import odd_sketch
from deskroute.llm.components import connected_components
from deskroute.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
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
)


def build_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def find_connected_components(edges) -> dict[int, int]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_reference_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]
    components = find_connected_components(edges)
    return [
        (n, len(shingles), components.get(n, n), components.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build near-threshold variants, an edit chain, duplicates, a shared passage, a boundary pair and unrelated texts."""
    rng = random.Random(7)

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_words(rng, 1)[0] + "x" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    original = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    boundary = generate_words(rng, 12)
    texts = [mutate_words(original, rng.randint(1, 5)) for _ in range(120)]
    texts += [mutate_words(words, 1) for words in texts[:40]]
    texts += itertools.accumulate(
        range(25),
        lambda words, _: mutate_words(words, 2),
        initial=generate_words(rng, 100),
    )
    texts += (
        [generate_words(rng, 30)] * 40
        + [passage + generate_words(rng, 25) for _ in range(30)]
        + [boundary, boundary[:10], boundary[:7]]
    )
    doc_texts = [" ".join(words) for words in texts] + [
        text for _, text in generate_text_rows(20)
    ]
    doc_texts += [
        "Short  TEXT",
        "short\ttext",
        "text short",
        "École",
        "école",
        generate_long_row(30_000)[1],
        generate_long_row(29_000)[1],
    ]
    return [
        *zip(rng.sample(range(1000), len(doc_texts)), doc_texts),
        *EDGE_CASE_ROWS,
        (9007, doc_texts[0]),
    ]


def test_clusters_match_all_pairs_reference(spark, corpus, joins):
    assert to_multiset(
        group_near_duplicates(
            documents(spark, corpus), SimilaritySettings(block_size=8)
        )
    ) == to_multiset(compute_reference_clusters(corpus))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text_rows(1, words=(80, 80))[0][1]
    rows = [(3, text), (1, f"{text} more"), (2, text), (2, text), *EDGE_CASE_ROWS]
    expected = [
        (1, f"{text} more"),
        *(set(EDGE_CASE_ROWS) - {(9007, "one id with a first text")}),
    ]
    assert_rows_and_columns_preserved(
        drop_near_duplicates(documents(spark, rows)), expected
    )


def test_empty_table(spark):
    assert_rows_and_columns_preserved(drop_near_duplicates(documents(spark, [])), [])


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_lsh_and_sketch_filters_accept_threshold_pairs_and_reject_dissimilar_pairs(
    union,
):
    rng = np.random.default_rng(union)
    max_distance = odd_sketch.max_hamming_distance(0.75)
    for _ in range(100):
        shingles = rng.integers(1 << 63, size=union, dtype=np.uint64)
        signatures = np.stack(
            [
                odd_sketch.minhash(shingles[: union * quarters // 4])
                for quarters in (4, 3, 2)
            ]
        )
        original, similar, dissimilar = odd_sketch.compute_odd_sketches(signatures)
        band_keys = odd_sketch.compute_band_keys(
            signatures, odd_sketch.choose_banding(0.75)
        )
        assert (band_keys[0] == band_keys[1]).any()
        assert (
            np.bitwise_count(original ^ similar).sum()
            <= max_distance
            < np.bitwise_count(original ^ dissimilar).sum()
        )


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    edges += [tuple(rng.sample(range(-80, 0), 2)) for _ in range(50)]
    edges_df = create_small_df(
        spark, [*edges, edges[0], (2000, 2000), (None, 3)], "left long, right long"
    )
    assert to_multiset(
        connected_components(edges_df, links_per_slice=60)
    ) == to_multiset(find_connected_components(edges).items())
