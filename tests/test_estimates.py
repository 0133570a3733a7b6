"""Tests that approximate jobs stay within their error bounds."""

import math
import random
from collections import Counter

from pyspark.sql.functions import col, concat, lit, translate

from deskroute.operators.terms import (
    OCCURRENCES_PER_ERROR,
    estimate_frequent_terms,
    estimate_text_cardinality,
)
from deskroute.plans.exploration import (
    resolution_quartiles_approx,
    team_distinct_counts_approx,
)
from deskroute.plans.features import term_vocabulary_approx
from deskroute.plans.features_sql import DESCRIPTION_TOKENS, TERM_COUNTS
from deskroute.sources.inputs import create_small_df
from tests.brute_force import cleaned_tasks, group_rows
from tests.support import collect_rows, session_settings, run_duckdb_query


def assert_frequent_terms(
    estimates_df, exact_counts: dict[str, int], top_k: int, per_error: int
) -> None:
    estimated = dict(estimates_df.collect())
    max_error = math.ceil(sum(exact_counts.values()) / per_error)
    cutoff = (
        sorted(exact_counts.values(), reverse=True)[top_k - 1]
        if len(exact_counts) >= top_k
        else 0
    )
    assert len(estimated) == min(top_k, len(exact_counts))
    assert all(
        0 <= exact_counts[term] - estimate <= max_error
        for term, estimate in estimated.items()
    )
    assert all(exact_counts[term] >= cutoff - max_error for term in estimated)
    assert all(
        term in estimated
        for term, count in exact_counts.items()
        if count > cutoff + max_error
    )


def test_approximate_vocabulary(spark, input_dir):
    exact_counts = {
        row["term"]: row["occurrences"]
        for row in run_duckdb_query(input_dir, TERM_COUNTS)
    }
    assert_frequent_terms(
        term_vocabulary_approx(spark, input_dir),
        exact_counts,
        3000,
        OCCURRENCES_PER_ERROR,
    )


def test_pruning_rare_terms_retains_frequent_terms(spark):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.2))}" for _ in range(40_000)] + [
        "latecomer"
    ] * 900
    texts_df = create_small_df(
        spark, [(word,) for word in words], "clean_text string"
    ).coalesce(3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        assert_frequent_terms(
            estimate_frequent_terms(texts_df, 30, per_error=400),
            Counter(words),
            30,
            400,
        )


def test_approximate_quartiles_are_within_rank_error(spark, input_dir):
    resolved_tasks = [
        task
        for task in cleaned_tasks(input_dir)
        if task["priority"] in ("Low", "Medium", "High", "Urgent")
        and task["resolution_hours"] is not None
        and math.isfinite(task["resolution_hours"])
    ]
    actual = group_rows(
        collect_rows(resolution_quartiles_approx(spark, input_dir)), "team", "priority"
    )
    for key, tasks in group_rows(resolved_tasks, "team", "priority").items():
        [row], hours = actual.pop(key), sorted(
            task["resolution_hours"] for task in tasks
        )
        assert (row["value_count"], row["min_hours"], row["max_hours"]) == (
            len(hours),
            hours[0],
            hours[-1],
        )
        for name, quantile in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            min_rank = math.floor((quantile - 0.01) * len(hours)) - 1
            max_rank = math.ceil((quantile + 0.01) * len(hours))
            assert (
                hours[max(min_rank, 0)]
                <= row[name]
                <= hours[min(max_rank, len(hours) - 1)]
            )
    assert not actual


def test_approximate_distinct_counts_per_team(spark, input_dir):
    tokens = {
        row["task_id"]: row["tokens"]
        for row in run_duckdb_query(input_dir, DESCRIPTION_TOKENS)
    }
    actual = group_rows(
        collect_rows(team_distinct_counts_approx(spark, input_dir)), "team"
    )
    for team, tasks in group_rows(cleaned_tasks(input_dir), "team").items():
        [row] = actual.pop(team)
        exact_counts = {
            "distinct_descriptions": len({task["description"] for task in tasks}),
            "distinct_tokens": len(
                {token for task in tasks for token in tokens[task["task_id"]]}
            ),
        }
        assert row["task_count"] == len(tasks)
        assert all(
            abs(row[name] - count) <= 0.05 * count
            for name, count in exact_counts.items()
        )
    assert not actual


def test_approximate_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    word = concat(
        lit("word"), translate(col("id").cast("string"), "0123456789", "abcdefghij")
    )
    [row] = estimate_text_cardinality(
        spark.range(200_000).select(word.alias("description"))
    ).collect()
    assert row.task_count == 200_000
    assert (
        abs(row.distinct_descriptions - 200_000) < 10_000
        and abs(row.distinct_tokens - 200_000) < 10_000
    )
