"""Score documents with a class-factored log-bilinear language model trained on the whole corpus.

    P(token | previous two tokens) = P(class | previous two classes) * P(token | class)

The most frequent tokens each get their own class. All others, known or not, are classified by their first character
and trailing punctuation. The first factor is the neural model. The second uses exact counts with add-one smoothing;
every shared class reserves one outcome for unknown words, so probabilities sum to one over the whole vocabulary.

Text is split on ASCII whitespace with A to Z lowercased, and one end token is appended to each document.
Frequent words are looked up locally in each task and rare words through a join, so the join has no hot keys.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from deskroute.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    iter_text_chunks,
)
from deskroute.llm.corpus import select_texts
from deskroute.llm.log_bilinear import (
    ClassScorer,
    Parameters,
    init_parameters,
    train_epoch,
)
from deskroute.sources.storage import materialize

# Words are never empty, so the empty string serves as the end-of-document token. It is class 0.
END = ""

_CLOSING_MARKS = ".,;:!?"
_CHUNK_BYTES = 4 << 20
_COUNTED_AT_ONCE = 2_000_000
_TOKENS_PER_BUCKET = 1_000_000
_TRIGRAMS_PER_SHARD = 500_000
_LEAST_SHARDS = 4
_PRIOR_STRENGTH = 10
_COPIES_AT_ONCE = 32
# Each scoring task spends seconds computing normalizers, so amortize that cost over up to this many input splits.
_SPLITS_PER_SCORER = 8
_COPY = "shard long, tokens double, values binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``frequent_words`` caps the number of word counts sent to every task.

    The ``word_classes`` most frequent words get their own embeddings and should cover most tokens. For scoring, every
    task computes one normalizer per pair of classes, which takes 143 MB at the default sizes.
    """

    word_classes: int = 4096
    spelling_classes: int = 128
    dimensions: int = 24
    epochs: int = 3
    frequent_words: int = 200_000
    seed: int = 0


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index the distinct ``words``, and text ``i`` starts at ``starts[i]``."""

    words: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def _tokenize(texts: pa.Array) -> TokenBatch:
    # A trailing space produces one empty string after the last word, which is the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = token_lists.flatten().dictionary_encode()
    return TokenBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.offsets.to_numpy()[:-1],
    )


def _spelling_signatures(words: pa.Array) -> pa.Array:
    last_char = pc.utf8_slice_codeunits(words, -1)
    trailing_punct = pc.if_else(
        pc.is_in(last_char, pa.array(_CLOSING_MARKS)), last_char, ""
    )
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, 1), trailing_punct, ""
    )


class WordClasses(NamedTuple):
    """Maps words to class ids, in order: one per entry of ``own_words``, one per ``spellings``, then a catch-all."""

    own_words: pa.Array
    spellings: pa.Array

    @property
    def size(self) -> int:
        """The number of classes."""
        return len(self.own_words) + len(self.spellings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class id of each word."""
        spelling_ids = pc.index_in(
            _spelling_signatures(words), self.spellings
        ).fill_null(len(self.spellings))
        class_ids = pc.coalesce(
            pc.index_in(words, self.own_words),
            pc.add(spelling_ids, len(self.own_words)),
        )
        return class_ids.to_numpy().astype(np.int64)

    def trigrams(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the class ids at offsets -2, -1 and 0 from every token, left-padding each text with end tokens."""
        current = self.of(tokens.words)[tokens.codes]
        prev1 = np.append(0, current[:-1])
        return np.where(prev1 == 0, 0, np.append(0, prev1[:-1])), prev1, current


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Only ``rare_counts`` (``word``, ``count``), a materialized DataFrame, grows with the corpus."""

    classes: WordClasses
    parameters: Parameters
    class_totals: np.ndarray
    frequent_counts: pa.RecordBatch
    rare_counts: DataFrame
    train_tokens: int
    vocabulary_size: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 * _CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        yield pa.record_batch(
            {"word": tokens.words, "count": np.bincount(tokens.codes)}
        )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("count").alias("count"))


def _compute_vocabulary_stats(
    counts: DataFrame, frequent_words: int
) -> tuple[int, int, int]:
    """Return the token count, the vocabulary size and a count cutoff that at most ``frequent_words`` words exceed."""
    histogram = counts.groupBy(floor(8 * log2("count"))).agg(
        F.max("count"), F.count("*"), F.sum("count")
    )
    n_tokens = 0
    vocabulary_size = 0
    max_rare_count = 0
    for _, max_count, n_words, occurrences in sorted(histogram.collect(), reverse=True):
        n_tokens = n_tokens + occurrences
        vocabulary_size = vocabulary_size + n_words
        if vocabulary_size > frequent_words:
            max_rare_count = max(max_rare_count, max_count)
    return n_tokens, vocabulary_size, max_rare_count


def _select_word_classes(
    frequent_counts: pa.RecordBatch, settings: ModelSettings
) -> WordClasses:
    ranked = frequent_counts.filter(pc.not_equal(frequent_counts["word"], END))
    top_words = ranked[: settings.word_classes]
    other_words = ranked[settings.word_classes :]
    spelling_counts = Counter()
    for spelling, count in zip(
        _spelling_signatures(other_words["word"]).to_pylist(),
        other_words["count"].to_pylist(),
        strict=True,
    ):
        spelling_counts[spelling] += count
    spellings = [
        spelling
        for spelling, _ in spelling_counts.most_common(settings.spelling_classes)
    ]
    return WordClasses(
        pa.array([END, *top_words["word"].to_pylist()]),
        pa.array(spellings, pa.string()),
    )


def _compute_class_totals(counts: DataFrame, classes: WordClasses) -> np.ndarray:
    """Sum the add-one smoothed word counts per class, including one count for unknown words in each shared class."""

    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(classes.size, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                classes.of(batch["word"].cast(pa.string())),
                batch["count"].to_numpy() + 1,
            )
        yield pa.record_batch({"class": np.arange(classes.size), "count": totals})

    totals = (np.arange(classes.size) >= len(classes.own_words)).astype(np.int64)
    for class_id, count in _sum_counts(
        counts.mapInArrow(sum_by_class, "class long, count long"), "class"
    ).collect():
        totals[class_id] += count
    return np.maximum(totals, 1)


def _count_trigrams(
    texts: DataFrame, classes: WordClasses, token_count: int
) -> DataFrame:
    """Count class trigrams, which are the sufficient statistics for training the neural model.

    Most trigrams are rare, so partial counts are shuffled as packed arrays per hash bucket instead of row by row.
    """
    n_buckets = max(_LEAST_SHARDS, math.ceil(token_count / _TOKENS_PER_BUCKET))

    def pack_partial_counts(keys: list[np.ndarray]) -> pa.RecordBatch:
        trigrams, counts = np.unique(np.concatenate(keys), return_counts=True)
        bucket = (mix64(trigrams.view(np.uint64)) % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket)
        offsets = np.append(0, np.cumsum(sizes[sizes > 0]))
        packed = [
            to_binary_array(values[order], offsets) for values in (trigrams, counts)
        ]
        return pa.record_batch(
            [np.flatnonzero(sizes), *packed], ["bucket", "trigrams", "counts"]
        )

    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        trigrams, counts = (
            get_bytes_and_offsets(partials[name].combine_chunks())[0].view(np.int64)
            for name in ("trigrams", "counts")
        )
        order = np.argsort(trigrams, kind="stable")
        starts = np.flatnonzero(np.diff(trigrams[order], prepend=-1))
        return pa.table(
            {
                "trigram": trigrams[order[starts]],
                "count": np.add.reduceat(counts[order], starts),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = []
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            keys.append(
                np.ravel_multi_index(
                    classes.trigrams(_tokenize(chunk["text"])), 3 * [classes.size]
                )
            )
            if sum(map(len, keys)) >= _COUNTED_AT_ONCE:
                yield pack_partial_counts(keys)
                keys = []
        if keys:
            yield pack_partial_counts(keys)

    by_bucket = texts.mapInArrow(
        count_partition, "bucket long, trigrams binary, counts binary"
    ).groupBy("bucket")
    return materialize(
        by_bucket.applyInArrow(merge_partial_counts, "trigram long, count long")
    )


def _pack_shard(shard: pa.Table) -> pa.Table:
    """Pack a shard into one row of sorted arrays, so each epoch can read it without a shuffle."""
    trigrams = shard["trigram"].to_numpy()
    counts = shard["count"].to_numpy()
    order = np.argsort(trigrams)
    packed = {
        "trigrams": [trigrams[order].tobytes()],
        "counts": [counts[order].tobytes()],
    }
    return pa.table({"shard": [shard["shard"][0].as_py()], **packed})


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average model replicas, weighted by token count, into one row keyed by the lowest shard id."""
    copies = copies.sort_by("shard")
    shard_id = copies["shard"][0].as_py()
    token_counts = copies["tokens"].to_numpy()
    replicas = (
        np.frombuffer(values.as_py(), np.float32) for values in copies["values"]
    )
    average = sum(
        weight * replica
        for weight, replica in zip(
            token_counts / token_counts.sum(), replicas, strict=True
        )
    )
    return pa.table(
        {
            "shard": [shard_id],
            "tokens": [token_counts.sum()],
            "values": [average.astype(np.float32).tobytes()],
        }
    )


def _train(
    trigrams: DataFrame, class_totals: np.ndarray, settings: ModelSettings
) -> Parameters:
    """Train by parameter averaging: each epoch trains one replica per trigram shard and averages the replicas.

    Counts of frequent trigrams are split across many rows so that every shard and batch is representative of the
    corpus. Large numbers of replicas are tree-aggregated so that no process holds them all. Shards are hash-assigned
    and sorted, so task retries and different input partitioning produce the same model.
    """
    class_priors = class_totals / class_totals.sum()
    decay = float(_PRIOR_STRENGTH / class_totals.sum())
    n_distinct, total_count = trigrams.agg(F.count("*"), F.sum("count")).first()
    parameters = init_parameters(class_priors, settings.dimensions, settings.seed)
    if not n_distinct:
        return parameters
    n_shards = max(_LEAST_SHARDS, math.ceil(n_distinct / _TRIGRAMS_PER_SHARD))
    n_splits = ceil(col("count") / (2 * total_count / n_distinct))
    exploded = trigrams.select(
        "*", explode(sequence(lit(1), n_splits)).alias("portion")
    )
    shard_id = pmod(F.hash("trigram") + col("portion"), lit(n_shards)).cast("int")
    sharded = exploded.select(
        "trigram", (col("count") / n_splits).alias("count"), shard_id.alias("shard")
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    packed = materialize(
        by_shard.applyInArrow(_pack_shard, "shard long, trigrams binary, counts binary")
    )

    def run_epoch(model: Parameters, seed: list[int]) -> Parameters:
        def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                rows = np.column_stack(
                    np.unravel_index(
                        np.frombuffer(shard["trigrams"], np.int64),
                        3 * [len(class_priors)],
                    )
                )
                counts = np.frombuffer(shard["counts"])
                rng = np.random.default_rng([*seed, shard["shard"]])
                trained = train_epoch(model, rows, counts, class_priors, decay, rng)
                values = b"".join(param.tobytes() for param in trained)
                yield pa.record_batch(
                    {
                        "shard": [shard["shard"]],
                        "tokens": [counts.sum()],
                        "values": [values],
                    }
                )

        replicas = packed.mapInArrow(train_shards, _COPY)
        shards_per_group = _COPIES_AT_ONCE
        while shards_per_group < n_shards:
            groups = replicas.withColumn(
                "group", floor(col("shard") / shards_per_group)
            ).groupBy("group")
            replicas = groups.applyInArrow(_average_replicas, _COPY)
            shards_per_group = shards_per_group * _COPIES_AT_ONCE
        values = np.frombuffer(
            _average_replicas(replicas.toArrow())["values"][0].as_py(), np.float32
        )
        averages = np.split(values, np.cumsum([param.size for param in model])[:-1])
        return Parameters(
            *(
                average.reshape(param.shape)
                for average, param in zip(averages, model, strict=True)
            )
        )

    for epoch in range(settings.epochs):
        parameters = run_epoch(parameters, [settings.seed, epoch])
    return parameters


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Fit the model on every token of every row. Empty input gives a model with only the end and unknown tokens."""
    texts = select_texts(docs).select("text")
    counts = materialize(
        _sum_counts(texts.mapInArrow(_count_words, "word string, count long"), "word")
    )
    train_tokens, vocabulary_size, max_rare_count = _compute_vocabulary_stats(
        counts, settings.frequent_words
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    ranked = counts.filter(col("count") > max_rare_count).toArrow().sort_by(sort_keys)
    frequent_counts = pa.record_batch(
        {
            "word": ranked["word"].combine_chunks().cast(pa.string()),
            "count": ranked["count"].combine_chunks(),
        }
    )
    classes = _select_word_classes(frequent_counts, settings)
    class_totals = _compute_class_totals(counts, classes)
    parameters = _train(
        _count_trigrams(texts, classes, train_tokens), class_totals, settings
    )
    rare_counts = counts.filter(col("count") <= max_rare_count)
    return LanguageModel(
        classes,
        parameters,
        class_totals,
        frequent_counts,
        rare_counts,
        train_tokens,
        vocabulary_size,
    )


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the score terms that need no rare-word lookup, plus each document's ``rare`` words and their counts."""
    classes = model.classes
    parameters = model.parameters
    frequent_counts = model.frequent_counts
    log_totals = np.log10(model.class_totals)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            scorer = scorer or ClassScorer(parameters)
            words, codes, starts = tokens = _tokenize(chunk["text"])
            prev2, prev1, current = classes.trigrams(tokens)
            counts = (
                frequent_counts["count"]
                .take(pc.index_in(words, frequent_counts["word"]))
                .fill_null(0)
                .to_numpy()
            )
            n_tokens = np.diff(starts, append=len(codes)).astype(np.int64)
            is_rare = (counts == 0)[codes]
            row = np.repeat(np.arange(chunk.num_rows), n_tokens)
            rare_keys, occurrences = np.unique(
                row[is_rare] * len(words) + codes[is_rare], return_counts=True
            )
            rare_offsets = np.searchsorted(
                rare_keys, np.arange(chunk.num_rows + 1) * len(words)
            ).astype(np.int32)
            rare_words = pa.StructArray.from_arrays(
                [words.take(rare_keys % len(words)), pa.array(occurrences)],
                ["word", "uses"],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": n_tokens,
                    "by_class": np.bincount(
                        row,
                        scorer.log10_probability(prev2, prev1, current)
                        - log_totals[current],
                    ),
                    "known": n_tokens
                    - np.bincount(row[is_rare], minlength=chunk.num_rows),
                    "by_count": np.bincount(row, np.log10(counts + 1)[codes]),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )

    totals_schema = (
        "doc_id long, n_tokens long, by_class double, known long, by_count double"
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(
        1, math.ceil(texts.rdd.getNumPartitions() / (_SPLITS_PER_SCORER * parallelism))
    )
    return texts.coalesce(tasks_per_core * parallelism).mapInArrow(
        score_batches, f"{totals_schema}, rare array<struct<word string, uses long>>"
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the model's log10 probability of the text, and ``base_score`` is that of an add-one unigram baseline.
    A null or empty text consists of just the end token, and long texts are not truncated. Words with equal frequency
    are assigned classes alphabetically. Duplicate rows and rows with null ids each get an output row, and all count in
    training. Empty input gives an empty result. Other columns are ignored.
    """
    # Materialize so that row ids stay stable across task retries.
    partial_scores = materialize(
        _compute_partial_scores(select_texts(docs), model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_by_row = (
        partial_scores.select("row", inline("rare"))
        .join(model.rare_counts, "word")
        .groupBy("row")
    )
    rare_scores = rare_by_row.agg(
        F.sum("uses").alias("rare_known"),
        F.sum(col("uses") * log10(col("count") + 1)).alias("by_rare_count"),
    )
    count_score = col("by_count") + coalesce("by_rare_count", lit(0.0))
    score = count_score + col("by_class")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (
            count_score
            - col("n_tokens")
            * math.log10(model.train_tokens + model.vocabulary_size + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
