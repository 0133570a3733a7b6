"""Tests for tree inference, which evaluates trees in small groups to bound memory usage."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from deskroute.models.training import argmax_label
from deskroute.sources.inputs import create_small_df
from tests.support import get_physical_plan


def test_argmax_label_picks_first_on_ties_without_higher_order_functions(spark):
    scores = [[1.0, 3.0, 2.0], [2.0, 1.0, 2.0 + 1e-12], [-3.0, -2.0, -1.0], None]
    scores_df = create_small_df(
        spark, enumerate(scores), "id int, scores array<double>"
    ).repartition(1)
    predictions_df = scores_df.select(
        "id", argmax_label("scores", ["a", "b", "c"]).alias("label")
    )
    assert dict(predictions_df.collect()) == {0: "b", 1: "a", 2: "c", 3: None}
    assert "lambdafunction" not in get_physical_plan(predictions_df)
