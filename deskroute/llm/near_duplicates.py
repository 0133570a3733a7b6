"""Near-duplicate detection: generate candidates with MinHash LSH, filter by odd sketch, verify by exact Jaccard.

Buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated to one representative, the one with the smallest id.
2. Each bucket member is compared only with the bucket's hub, which connects most of any near-duplicate group.
3. If a bucket still spans several components, only cross-component pairs are compared, in tiles of bounded
   size. Pairs within a component cannot change the grouping.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zip_with,
)

from deskroute.llm.batches import to_long_arrays, iter_text_chunks
from deskroute.llm.components import connected_components
from deskroute.llm.corpus import (
    broadcast_if_small,
    broadcast_or_salted_join,
    select_texts,
)
from deskroute.llm.odd_sketch import (
    compute_band_keys,
    choose_banding,
    hamming_distance,
    minhash,
    max_hamming_distance,
    compute_odd_sketches,
    iter_shingle_sets,
)
from deskroute.sources.storage import materialize

_PAIRS_PER_SLICE = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    ``block_size`` is the approximate number of bucket members on each side of a tile; it never changes the result.
    """

    shingle_words: int = 5
    percent: int = 75
    block_size: int = 128


def _compute_signatures(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    banding = choose_banding(settings.percent / 100)
    shingle_words = settings.shingle_words

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = list(iter_shingle_sets(chunk["text"], shingle_words))
            minhashes = np.stack([minhash(shingles) for shingles in shingle_sets])
            yield pa.record_batch(
                {
                    "node": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_long_arrays(compute_band_keys(minhashes, banding)),
                    "sketch": to_long_arrays(compute_odd_sketches(minhashes)),
                    "set_parity": to_long_arrays(compute_odd_sketches(shingle_sets)),
                }
            )

    arrays = "buckets array<long>, sketch array<long>, set_parity array<long>"
    return materialize(
        texts.mapInArrow(
            compute_batch_signatures,
            f"node long, n_shingles long, set_key binary, {arrays}",
        )
    )


def _join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return broadcast_or_salted_join(df, materialize(lookup), key, ["node"], how)


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``size`` and ``node`` for each member of a bucket with more than one representative."""
    entries = representatives.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(
        broadcast_or_salted_join(
            entries, bucket_sizes, "bucket", ["node"], counts=bucket_sizes
        )
    )


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair members with their bucket's hub: the member with the most LSH collisions, which is often the original."""
    collision_counts = members.groupBy("node").agg(F.sum("size").alias("reach"))
    hub = F.max(struct("reach", "node"))["node"].alias("hub")
    with_hub = _join_lookup(
        members,
        members.join(collision_counts, "node").groupBy("bucket").agg(hub),
        "bucket",
    )
    pair_columns = least("node", "hub").alias("left"), greatest("node", "hub").alias(
        "right"
    )
    return materialize(with_hub.filter("node <> hub").select(*pair_columns).distinct())


def _enrich_pairs(
    pairs: DataFrame, column: str, enrich_nodes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join ``column`` onto both sides of materialized pairs.

    ``enrich_nodes`` adds that column to a DataFrame of ``node`` and ``slices``. The join is salted: a node with many
    pairs is replicated across several slices, so hubs do not become hot keys.
    """
    degrees = materialize(
        pairs.select(explode(array("left", "right")).alias("node"))
        .groupBy("node")
        .count()
    )
    nodes = degrees.select(
        "node", ceil(col("count") / _PAIRS_PER_SLICE).alias("slices")
    )
    salts = explode(sequence(lit(0), col("slices") - 1))
    replicated = enrich_nodes(broadcast_if_small(nodes)).select("node", salts, column)
    for side in ("left", "right"):
        pairs = broadcast_or_salted_join(
            pairs, nodes.toDF(side, "slices"), side, ["left", "right"], counts=degrees
        )
        pairs = pairs.withColumn(
            f"{side}_slice", pmod(xxhash64("left", "right"), "slices")
        ).drop("slices")
    for side in ("left", "right"):
        pairs = pairs.join(
            replicated.toDF(side, f"{side}_slice", f"{side}_{column}"),
            [side, f"{side}_slice"],
        )
    return pairs


def _filter_pairs_by_sketch(
    pairs: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    bit_counts = zip_with(
        "left_sketch",
        "right_sketch",
        lambda left, right: bit_count(left.bitwiseXOR(right)),
    )
    distance = aggregate(bit_counts, lit(0), lambda acc, count: acc + count)
    with_sketches = _enrich_pairs(
        pairs, "sketch", lambda nodes: representatives.join(nodes, "node")
    )
    return with_sketches.filter(distance <= max_hamming_distance(percent / 100)).select(
        "left", "right"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold.

    Shingle sets are recomputed for the candidate documents only, to avoid storing them for the whole corpus.
    """
    pairs = materialize(pairs)
    shingle_words = settings.shingle_words
    if pairs.isEmpty():
        return pairs

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = to_long_arrays(
                iter_shingle_sets(chunk["text"], shingle_words)
            )
            yield chunk.select(["node", "slices"]).append_column("set", shingle_sets)

    def add_shingle_sets(nodes: DataFrame) -> DataFrame:
        candidate_texts = (
            texts.withColumnRenamed("doc_id", "node").join(nodes, "node").distinct()
        )
        return candidate_texts.mapInArrow(
            compute_shingle_sets, "node long, slices long, set array<long>"
        )

    # Since |union| = |left| + |right| - |intersection|, the intersection only needs to be computed once.
    overlap = F.size(array_intersect("left_set", "right_set"))
    total_size = F.size("left_set") + F.size("right_set")
    is_similar = (100 + settings.percent) * overlap.cast(
        "long"
    ) >= settings.percent * total_size.cast("long")
    return (
        _enrich_pairs(pairs, "set", add_shingle_sets)
        .filter(is_similar)
        .select("left", "right")
    )


def _build_tiles(
    members: DataFrame,
    representatives: DataFrame,
    components: DataFrame,
    block_size: int,
) -> DataFrame:
    """Replicate the members of multi-component buckets to the tiles (block pairs) in which they are compared.

    A bucket's largest component is assigned to the last blocks, which are never paired with each other.
    """
    members = members.filter("size > 2").join(
        broadcast_if_small(components), "node", "left"
    )
    members = members.select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size")
    )
    largest_component = F.max(struct("size", "component")).alias("top")
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("size").alias("size"), largest_component
    )
    mixed_buckets = buckets.filter("size > top.size").select(
        "bucket",
        col("top.component").alias("largest"),
        ceil((col("size") - col("top.size")) / block_size).alias("open_blocks"),
        ceil(col("top.size") / block_size).alias("settled_blocks"),
    )
    other_blocks = col("open_blocks")
    largest_blocks = col("settled_blocks")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    block = when(in_largest, other_blocks + pmod(node_hash, largest_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0), other_blocks + when(in_largest, 0).otherwise(largest_blocks) - 1
    )
    signature = "n_shingles", "sketch", "set_parity"
    tiled = _join_lookup(members, mixed_buckets, "bucket").join(
        representatives.select("node", "buckets", *signature), "node"
    )
    tiled = tiled.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    return tiled.select(
        xxhash64(
            "bucket", least("block", "partner"), greatest("block", "partner")
        ).alias("tile"),
        signum(col("block") - col("partner")).cast("byte").alias("side"),
        "node",
        "component",
        *signature,
        F.slice(
            "buckets", 1, array_position("buckets", col("bucket")).cast("int") - 1
        ).alias("earlier"),
    )


def _find_candidates_in_tile(tile: pa.RecordBatch, percent: int) -> np.ndarray:
    """Return a tile's cross-component pairs that have similar sketches and did not collide in an earlier band."""
    node, component, side, size = (
        tile[name].to_numpy() for name in ("node", "component", "side", "n_shingles")
    )
    sketch, set_parity, earlier_buckets = (
        tile[name].flatten().to_numpy().reshape(len(node), -1)
        for name in ("sketch", "set_parity", "earlier")
    )
    pair_mask = side[:, None] < side if side.any() else node[:, None] < node
    left, right = np.nonzero(pair_mask & (component[:, None] != component))
    is_close = hamming_distance(sketch[left], sketch[right]) <= max_hamming_distance(
        percent / 100
    )
    left, right = left[is_close], right[is_close]
    # The distance between full-set parities is a lower bound on the symmetric difference, which prunes most near misses.
    min_difference = hamming_distance(set_parity[left], set_parity[right])
    can_match = (100 + percent) * min_difference <= (100 - percent) * (
        size[left] + size[right]
    )
    left, right = left[can_match], right[can_match]
    is_first_collision = ~(earlier_buckets[left] == earlier_buckets[right]).any(axis=1)
    return np.sort(
        [node[left[is_first_collision]], node[right[is_first_collision]]], axis=0
    )


def _find_cross_component_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_pairs(rows: pa.RecordBatch, bounds: list[int]) -> pa.RecordBatch:
            candidates = [
                _find_candidates_in_tile(rows[start:end], percent)
                for start, end in zip(bounds, bounds[1:])
            ]
            return pa.record_batch(
                list(np.hstack([np.empty((2, 0), np.int64), *candidates])),
                ["left", "right"],
            )

        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            bounds = [
                0,
                *(np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1).tolist(),
            ]
            pending = [rows[bounds[-1] :]]
            yield find_pairs(rows, bounds)
        yield from (
            find_pairs(rows, [0, rows.num_rows]) for rows in pending if rows.num_rows
        )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, "left long, right long")
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is one shingle;
    long texts are not truncated. A null or blank text has no shingles and matches nothing. The similarity threshold
    is inclusive. Duplicate rows are preserved, and a match on any of an id's texts applies to that id. Rows with a
    null id match nothing and are kept. Empty input returns no rows. Other columns are ignored.
    """
    texts = select_texts(docs)
    signatures = _compute_signatures(texts, settings).withColumn(
        "row", _stable_row_id()
    )
    valid = signatures.filter("node IS NOT NULL AND n_shingles > 0")
    groups = valid.groupBy("set_key").agg(
        F.min(struct("node", "row")).alias("first"), F.count("*").alias("copies")
    )
    with_representative = _join_lookup(
        valid, groups.filter("copies > 1").drop("copies"), "set_key", "left"
    )
    representatives = with_representative.filter("first IS NULL OR first.row = row")
    exact_edges = with_representative.select(
        col("first.node").alias("left"), col("node").alias("right")
    )

    members = _get_bucket_members(representatives)
    hub_pairs = _generate_hub_pairs(members)
    hub_components = connected_components(
        _verify_pairs(
            _filter_pairs_by_sketch(hub_pairs, representatives, settings.percent),
            texts,
            settings,
        )
    )
    candidates = _find_cross_component_pairs(
        _build_tiles(members, representatives, hub_components, settings.block_size),
        settings.percent,
    )
    cross_edges = _verify_pairs(
        candidates.join(hub_pairs, ["left", "right"], "anti"), texts, settings
    )
    components = connected_components(
        hub_components.toDF("right", "left")
        .unionByName(cross_edges)
        .unionByName(exact_edges)
    )

    component_id = coalesce("component", "node")
    return signatures.join(broadcast_if_small(components), "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def _stable_row_id() -> Column:
    """Return a row id for a materialized table that distinguishes duplicate rows and is stable across task retries."""
    return xxhash64("_metadata.file_name", "_metadata.row_index")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by ``group_near_duplicates``.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id or without words are
    all kept, unless they duplicate an id.
    """
    id_counts = (
        group_near_duplicates(docs, settings)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )
    tied_ids = duplicate_ids.filter("kept")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(
        broadcast_if_small(tied_ids), docs["doc_id"] == tied_ids["doc_id"], "semi"
    )
    first_row = min_by(struct("*"), struct("text")).alias("first")
    return unique_docs.union(
        tied_docs.groupBy("doc_id").agg(first_row).select("first.*")
    )
