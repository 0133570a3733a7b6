"""Language model tests: exact counts, normalized probabilities, gradient correctness and word order sensitivity."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deskroute.llm import language_model
from deskroute.llm.language_model import (
    END,
    ModelSettings,
    fit_language_model,
    score_documents,
)
from deskroute.llm.log_bilinear import Parameters, contrastive_gradient
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    generate_long_row,
    generate_words,
    generate_text_rows,
)

# Keep frequent_words small so that most word lookups go through the join.
SMALL_MODEL_SETTINGS = ModelSettings(
    word_classes=12, spelling_classes=6, dimensions=8, epochs=2, frequent_words=40
)
CYCLIC_WORDS = "red green blue, cyan pink grey.".split()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()) + [
        END
    ]


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(CYCLIC_WORDS * 8 + generate_words(rng, 10)))
        for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    counts = Counter(token for _, text in rows for token in reference_tokenize(text))
    return (
        fit_language_model(documents(spark, rows), SMALL_MODEL_SETTINGS),
        counts,
        rows,
    )


def class_probabilities(model, prev2: int, prev1: int) -> np.ndarray:
    context, positions, target, bias = (
        param.astype(float) for param in model.parameters
    )
    exp_logits = np.exp(
        target @ (np.concatenate([context[prev2], context[prev1]]) @ positions) + bias
    )
    return exp_logits / exp_logits.sum()


def compute_reference_scores(model, counts: Counter, text: str | None) -> tuple:
    tokens = reference_tokenize(text)
    classes = [0, 0, *model.classes.of(pa.array(tokens))]
    score = sum(
        math.log10(
            class_probabilities(model, prev2, prev1)[target]
            * (counts[token] + 1)
            / model.class_totals[target]
        )
        for token, prev2, prev1, target in zip(
            tokens, classes, classes[1:], classes[2:]
        )
    )
    base_score = sum(
        math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score, score


def test_scores_match_per_token_reference(spark, trained):
    model, counts, rows = trained
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    assert 0 < model.frequent_counts.num_rows <= SMALL_MODEL_SETTINGS.frequent_words
    eval_rows = [*rows[-20:], *generate_text_rows(5, seed=8), generate_long_row(20_000)]
    actual = sorted(
        score_documents(documents(spark, eval_rows), model).collect(),
        key=lambda row: str(row[:2]),
    )
    expected = [
        (doc_id, *compute_reference_scores(model, counts, text))
        for doc_id, text in eval_rows
    ]
    expected.sort(key=lambda row: str(row[:2]))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == expected_row[:3] and row[3:5] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_probabilities_sum_to_one_over_known_and_unknown_words(trained):
    model, counts, _ = trained
    classes = model.classes.of(pa.array(list(counts)))
    shared_classes = np.arange(len(model.classes.own_words), model.classes.size)
    prob_per_count = class_probabilities(model, 3, 1) / model.class_totals
    assert prob_per_count[classes] @ (
        np.array(list(counts.values())) + 1
    ) + prob_per_count[shared_classes].sum() == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, trained):
    words = CYCLIC_WORDS * 5
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    ordered, shuffled = sorted(
        score_documents(documents(spark, rows), trained[0]).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score


def test_model_is_independent_of_row_order(spark, trained):
    model, _, rows = trained
    refit_model = fit_language_model(
        documents(spark, rows[::-1]).coalesce(1), SMALL_MODEL_SETTINGS
    )
    assert all(map(np.array_equal, refit_model.parameters, model.parameters))


def test_default_model_distinguishes_thousands_of_words_with_same_spelling_pattern(
    spark,
):
    words = [f"w{i}" for i in range(2000)]
    rows = list(enumerate([" ".join(words)] * 30))
    model = fit_language_model(documents(spark, rows))
    assert set(words) <= set(model.classes.own_words.to_pylist())
    texts = ["w900 w901 w902 w903 w904 w905", "w900 w904 w902 w903 w901 w905"]
    scores = [
        row.score
        for row in sorted(
            score_documents(documents(spark, list(enumerate(texts))), model).collect()
        )
    ]
    counts = Counter(token for _, text in rows for token in reference_tokenize(text))
    assert scores == pytest.approx(
        [compute_reference_scores(model, counts, text)[3] for text in texts], rel=1e-9
    )
    assert scores[0] > scores[1]


def test_averaging_replicas_in_groups_gives_same_model(spark, trained, monkeypatch):
    model, _, rows = trained
    monkeypatch.setattr(language_model, "_COPIES_AT_ONCE", 3)
    for actual, expected in zip(
        fit_language_model(documents(spark, rows), SMALL_MODEL_SETTINGS).parameters,
        model.parameters,
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(documents(spark, []), model).collect() == []
    row = score_documents(documents(spark, [(1, "never seen")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -2 < row.score < 0


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Parameters(
        *(rng.normal(size=shape) / 2 for shape in [(5, 3), (6, 3), (5, 3), 5])
    )
    trigrams = rng.integers(5, size=(7, 3))
    weights = rng.random(7)
    noise_samples = np.array([0, 0, 3, 4])
    noise_probs = rng.dirichlet(np.ones(5))

    def compute_loss() -> float:
        predicted = model.context[trigrams[:, :2]].reshape(7, -1) @ model.positions
        log_odds = (
            predicted @ model.target.T
            + model.bias
            - np.log(len(noise_samples) * noise_probs)
        )
        positive_loss = np.logaddexp(0, -log_odds[np.arange(7), trigrams[:, 2]])
        return weights @ (
            positive_loss + np.logaddexp(0, log_odds[:, noise_samples]).sum(axis=1)
        )

    for param, grad in zip(
        model,
        contrastive_gradient(model, trigrams, weights, noise_samples, noise_probs),
        strict=True,
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )
            param[index] -= 1e-7


def test_small_partitions_are_coalesced_to_share_normalizers(spark, trained):
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(4 * cores, numPartitions=4 * cores).selectExpr(
        "id AS doc_id", "'red green' AS text"
    )
    scored = language_model._compute_partial_scores(texts, trained[0])
    assert (scored.rdd.getNumPartitions(), scored.count()) == (cores, 4 * cores)


def test_trigram_counts_aggregate_across_partitions_and_buckets(spark, trained):
    model, _, rows = trained
    expected = Counter()
    for _, text in rows[:150]:
        classes = [0, 0, *model.classes.of(pa.array(reference_tokenize(text)))]
        expected.update(
            np.ravel_multi_index(
                [classes[:-2], classes[1:-1], classes[2:]], 3 * [model.classes.size]
            )
        )
    texts = documents(spark, rows[:150]).select("text").repartition(3)
    assert sorted(
        language_model._count_trigrams(texts, model.classes, 10**9).collect()
    ) == sorted(expected.items())
