"""Tests for the category classifiers: held-out accuracy, convergence and persistence."""

import random

import numpy as np
import pyarrow as pa
import pytest
from deskroute.models import svm as svm_fitting
from deskroute.models.vocabulary import Vocabulary
from deskroute.plans.features import stratified_split
from deskroute.plans.features_sql import TASK_TFIDF
from deskroute.sources.inputs import create_small_df
from tests.brute_force import accuracy, group_rows, preprocessed_tasks, weighted_f1


def compute_dual_lower_bound(
    vectors: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, num_features: int
) -> np.ndarray:
    """Return a lower bound on each category's SVM objective by evaluating its dual at a feasible point."""
    alphas = np.zeros(signs.shape)
    weights = np.zeros((num_features, signs.shape[1]))
    constraint_residual = np.zeros(signs.shape[1])
    intercept = np.zeros(signs.shape[1])
    rng = random.Random(0)
    for _ in range(60):
        for i in rng.sample(range(len(vectors)), len(vectors)):
            (term_indices, values), sign = vectors[i], signs[i]
            margin = sign * (
                values @ weights[term_indices] + constraint_residual + intercept
            )
            step = np.maximum(
                (1 - margin - alphas[i] / 2) / (values @ values + 1.5), -alphas[i]
            )
            alphas[i] += step
            weights[term_indices] += np.outer(values, step * sign)
            constraint_residual += step * sign
        intercept += constraint_residual
    alpha_sums = [(alphas * (signs == label)).sum(axis=0) for label in (1, -1)]
    alphas *= np.minimum(*alpha_sums) / np.where(signs == 1, *alpha_sums)
    weights[:] = 0
    for (term_indices, values), dual_coefs in zip(vectors, alphas * signs, strict=True):
        weights[term_indices] += np.outer(values, dual_coefs)
    return (alphas - alphas**2 / 4).sum(axis=0) - (weights**2).sum(axis=0) / 2


def test_svm_grouped_aggregation_matches_direct_aggregation(spark, monkeypatch):
    rows = [
        ("Bug", "aa bb"),
        ("Bug", "aa bb"),
        ("Bug", "aa"),
        ("Testing", "bb"),
        ("Testing", "cc"),
    ]
    tasks_df = create_small_df(spark, rows, "category string, clean_text string")
    vocabulary = Vocabulary(["aa"], [1.0])
    baseline_model = svm_fitting.fit_svm(tasks_df, vocabulary)
    monkeypatch.setattr(svm_fitting, "_ROWS_PER_PARTITION", (1, 2))
    monkeypatch.setattr(svm_fitting, "_MOST_SUMS_COLLECTED", 2)
    assert np.allclose(
        svm_fitting.fit_svm(tasks_df, vocabulary).weights, baseline_model.weights
    )


def test_svm_processes_partitions_in_bounded_batches(spark, monkeypatch):
    rng = random.Random(1)
    words = sorted(f"w{i}" for i in range(200))
    rows = [("Bug", " ".join(rng.sample(words, 100))) for _ in range(9000)]
    tasks_df = create_small_df(
        spark.newSession(), rows, "category string, clean_text string"
    )
    batch_sizes = []
    original_sum_over = svm_fitting._sum_over

    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def spy_sum_over(blocks_df, *args):
        if not batch_sizes:
            batch_sizes.extend(
                row.bytes
                for row in blocks_df.mapInArrow(get_batch_sizes, "bytes long").collect()
            )
        return original_sum_over(blocks_df, *args)

    monkeypatch.setattr(svm_fitting, "_sum_over", spy_sum_over)
    svm_fitting.fit_svm(tasks_df, Vocabulary(words, [1.0] * len(words)))
    assert max(batch_sizes) < 4e6 and sum(batch_sizes) > 10e6
