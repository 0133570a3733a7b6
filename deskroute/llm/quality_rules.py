"""Filter low-quality documents with interpretable rules learned from labels and evaluated as Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskroute.llm.corpus import sample_labelled_documents, select_texts
from deskroute.llm.decision_list import Rule, first_matching_rule, learn_rules
from deskroute.llm.text_statistics import compute_text_counts, build_statistic_columns

MAX_LABELLED_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> list[Rule]:
    """Learn rules that reject the documents whose ``labels.quality`` is 0.

    Spark computes statistics for a sample of at most ``max_labelled_rows`` documents, and only those statistics are
    collected to the driver. Null labels are ignored. Returns no rules unless both classes are present.
    """
    features = build_statistic_columns()
    sample = compute_text_counts(
        sample_labelled_documents(docs, labels, "quality", max_labelled_rows)
    )
    examples = sorted(sample.select(*features.values(), "label").collect())
    *columns, quality = np.array(examples, float).reshape(-1, len(features) + 1).T
    return learn_rules(dict(zip(features, columns, strict=True)), quality == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_counts`` columns, ``base_failed``, ``rejected_by`` and ``kept`` per row.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent
    of its words are in repeated trigrams. ``rejected_by`` is the first matching rule. A text is kept if it passes
    the base checks and matches no rule.

    A null or empty text has zero counts and so fails the base checks; long texts are not truncated. A statistic equal
    to a threshold does not exceed it. Duplicate rows and rows with a null id are preserved. Empty input returns no
    rows. Other columns are ignored. No shuffle is required.
    """
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    results = compute_text_counts(select_texts(docs))
    results = results.withColumns(
        {
            "base_failed": base_failed,
            "rejected_by": first_matching_rule(rules, build_statistic_columns()),
        }
    )
    return results.withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
