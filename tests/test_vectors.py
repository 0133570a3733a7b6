"""Test batched TF-IDF vectorization against MLlib's transformers."""

import numpy as np
import pytest

from deskroute.models.category import CategoryModel, fit_naive_bayes
from deskroute.models.training import compute_confusion_counts
from deskroute.models.vocabulary import Vocabulary
from deskroute.sources.inputs import create_small_df
from tests.support import get_physical_plan, session_settings

TEXTS = [
    "aa bb aa bb cc",
    "",
    "x",
    "aa x bb",
    "bb",
    "aa",
    "unknown words",
    "cc cc cc aa",
]


def test_tfidf_vectors_match_mllib_without_materializing_all_bigrams(spark):
    vocabulary = Vocabulary(
        ["aa", "aa bb", "bb", "bb aa", "cc cc"], [1.1, 2.3, 1.7, 3.1, 2.9]
    )
    texts_df = create_small_df(
        spark, enumerate(TEXTS), "task_id long, clean_text string"
    ).repartition(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        rows = vocabulary.with_tfidf(texts_df).collect()
    actual = {
        (row.task_id, vocabulary.terms[index], weight)
        for row in rows
        for index, weight in zip(row.tfidf.indices, row.tfidf.values, strict=True)
    }
    assert actual == set(
        vocabulary.term_weights(texts_df, "task_id").drop("term_count").collect()
    )
    assert [row.tfidf.size for row in rows] == [5] * len(TEXTS)
    assert "regexp" not in get_physical_plan(vocabulary.with_tfidf(texts_df))


def test_naive_bayes_aggregates_weights_without_per_task_vectors(spark, monkeypatch):
    vocabulary = Vocabulary(["aa", "aa bb", "bb", "cc"], [1.1, 2.3, 1.7, 2.9])
    rows = zip(
        ["Bug", "Testing", "Bug", "Bug", None, "Other", "Testing", "Testing"],
        TEXTS,
        strict=True,
    )
    tasks_df = create_small_df(
        spark, rows, "category string, clean_text string"
    ).repartition(3)
    tfidf_rows = vocabulary.with_tfidf(tasks_df).collect()
    monkeypatch.setattr(Vocabulary, "with_tfidf", None)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model = fit_naive_bayes(tasks_df, vocabulary)
    assert model.categories == ["Bug", "Testing"] and model.intercepts == pytest.approx(
        np.log([0.5, 0.5])
    )
    for category, weights in zip(model.categories, model.weights, strict=True):
        smoothed_sums = 1 + sum(
            row.tfidf.toArray() for row in tfidf_rows if row.category == category
        )
        assert weights == pytest.approx(
            np.log(smoothed_sums / smoothed_sums.sum()), abs=1e-12
        )


def test_confusion_counts_score_each_task_once(spark):
    model = CategoryModel(
        "plain",
        Vocabulary(["aa"], [1.0]),
        ["Bug", "Testing"],
        [[1.0], [0.0]],
        [0.0, 0.5],
    )
    tasks_df = create_small_df(
        spark, [("Bug", text) for text in TEXTS], "category string, clean_text string"
    )
    counts_df = compute_confusion_counts([model], tasks_df).select(
        "predicted_label", "task_count"
    )
    assert get_physical_plan(counts_df).count("ArrowEvalPython") == 1
    assert dict(counts_df.collect()) == {"Bug": 4, "Testing": 4}
