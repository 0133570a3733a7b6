"""Counting the words and terms of task texts, exactly and approximately."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from deskroute.functions.text import (
    clean_text,
    extract_content_words,
    extract_stems,
    append_bigrams,
)
from deskroute.functions.vectors import term_uses
from deskroute.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate counts fall short by at most one for every so many term occurrences.
OCCURRENCES_PER_ERROR = 500_000

# A distinct count is exact up to 2 ** 13 values and has a standard error of about 1% beyond.
_SKETCH_SIZE_BITS = 13

# A task adds up its batches' counts whenever it holds this many, which bounds its memory.
_COUNTS_HELD = 750_000


def with_terms(texts: DataFrame) -> DataFrame:
    """Add ``terms``: the stems of ``clean_text`` and its pairs of neighbouring stems."""
    stemmed = texts.withColumn("stems", extract_stems("clean_text"))
    return stemmed.withColumn("terms", append_bigrams("stems")).drop("stems")


def build_stem_table(tasks: DataFrame) -> DataFrame:
    """Every content word of the descriptions with its stem and its number of occurrences."""
    tokens = tasks.select(explode(extract_content_words("description")).alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("occurrences"))
    return counts.select("token", clean_text("token").alias("stem"), "occurrences")


def _preaggregate_term_counts(
    counted: Iterable[pa.RecordBatch], counts: list[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the named counts by ``term`` over runs of batches, so that a common term leaves Python once for each run."""

    def sums(run: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_term = pa.Table.from_batches(run).group_by("term", use_threads=False)
        return (
            by_term.aggregate([(name, "sum") for name in counts])
            .rename_columns(["term", *counts])
            .to_batches()
        )

    run, held = [], 0
    for batch in counted:
        run.append(batch)
        if (held := held + len(batch)) >= _COUNTS_HELD:
            yield from sums(run)
            run, held = [], 0
    if held:
        yield from sums(run)


def count_terms(texts: DataFrame, *in_every_text: str) -> DataFrame:
    """Every term with its ``occurrences`` and the ``task_count`` of texts that contain it.

    The markers ``in_every_text``, which must not be terms themselves, count as if each text had them once.

    Each batch of texts is counted on its own. Both counts are then plain sums that combine before the shuffle,
    which a distinct count of task ids would not.
    """
    counts = ["occurrences", "task_count"]

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, row, codes = term_uses(batch["clean_text"])
        cells, _ = np.unique(row * len(terms) + codes, return_counts=True)
        markers = np.full(
            len(in_every_text), len(batch) - batch["clean_text"].null_count
        )
        found = [
            np.append(np.bincount(of, minlength=len(terms)), markers)
            for of in (codes, cells % len(terms))
        ]
        names = pa.concat_arrays([terms, pa.array(in_every_text, pa.string())])
        return pa.record_batch([names, *found], ["term", *counts]).filter(found[0] > 0)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _preaggregate_term_counts(map(count_batch, batches), counts)

    counted = texts.select("clean_text").mapInArrow(
        count_batches, "term string, occurrences long, task_count long"
    )
    return counted.groupBy("term").agg(*(F.sum(name).alias(name) for name in counts))


def select_top_terms(
    counts: DataFrame, size: int, count: str = "occurrences"
) -> DataFrame:
    """The ``size`` terms with the highest counts; ties go to the first in code-point order."""
    return counts.orderBy(desc(count), "term").limit(size)


def _lossy_counts(
    batches: Iterator[pa.RecordBatch], keep: int, per_error: int
) -> Iterator[pa.RecordBatch]:
    """Lossy counting (Manku and Motwani, 2002) of one partition's terms.

    ``missed`` bounds how often a term may have occurred before it was last taken up. A term is forgotten while
    even that cannot lift it above the error allowance, unless it is among the ``keep`` most frequent.
    """
    tracked = pa.schema(
        {"term": pa.string(), "seen": pa.int64(), "missed": pa.int64()}
    ).empty_table()
    total = 0
    for batch in batches:
        terms = batch["terms"].flatten().cast(pa.string())
        values, counts = terms.value_counts().flatten()
        fresh = pa.table(
            [values, counts, pa.repeat(total // per_error, len(values))],
            schema=tracked.schema,
        )
        total += len(terms)
        merged = pa.concat_tables([tracked, fresh]).group_by("term", use_threads=False)
        merged = merged.aggregate([("seen", "sum"), ("missed", "min")]).rename_columns(
            tracked.column_names
        )
        merged = merged.sort_by([("seen", "descending")])
        may_be_frequent = pc.field("seen") + pc.field("missed") > total // per_error
        tracked = pa.concat_tables(
            [merged.slice(0, keep), merged.slice(keep).filter(may_be_frequent)]
        )
    yield from tracked.select(["term", "seen"]).to_batches()


def estimate_frequent_terms(
    texts: DataFrame, size: int, per_error: int = OCCURRENCES_PER_ERROR
) -> DataFrame:
    """The ``size`` most frequent terms by ``estimated_occurrences``; the long tail never reaches the shuffle."""
    count_partition = partial(_lossy_counts, keep=size, per_error=per_error)
    candidates = (
        with_terms(texts)
        .select("terms")
        .mapInArrow(count_partition, "term string, seen long")
    )
    estimates = candidates.groupBy("term").agg(
        F.sum("seen").alias("estimated_occurrences")
    )
    return select_top_terms(estimates, size, "estimated_occurrences")


def estimate_text_cardinality(tasks: DataFrame, *by: str) -> DataFrame:
    """Per group, its tasks and estimates of their distinct descriptions and content words.

    Theta sketches are exact and small for small groups, and merge to the same result in any order.
    """
    digests = tasks.select(
        *by,
        xxhash64("description").alias("digest"),
        extract_content_words("description").alias("words"),
    )
    tokens = digests.select(
        *by, "digest", posexplode_outer(array_distinct("words")).alias("index", "token")
    )
    opens_task = zeroifnull("index") == 0
    sketched = {
        "distinct_descriptions": when(opens_task, col("digest")),
        "distinct_tokens": col("token"),
    }
    return tokens.groupBy(*by).agg(
        count_if(opens_task).alias("task_count"),
        *(
            theta_sketch_estimate(theta_sketch_agg(values, _SKETCH_SIZE_BITS)).alias(
                name
            )
            for name, values in sketched.items()
        ),
    )
