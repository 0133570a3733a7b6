"""Test that splitting and sampling use cheap scans and still select exactly the tasks with the lowest random keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskroute.functions.draws import uniform
from deskroute.operators.quantiles import exact_quantiles
from deskroute.operators.sampling import sample_per_label, with_train_test_split
from deskroute.sources.inputs import create_small_df
from deskroute.sources.storage import materialize

STRATUM_SIZES = {"Low": 5000, "High": 700, "Urgent": 1}


@pytest.fixture(scope="module")
def tasks(spark):
    labels = [label for label, size in STRATUM_SIZES.items() for _ in range(size)] + [
        None,
        "odd",
    ]
    return materialize(
        create_small_df(spark, enumerate(labels), "task_id long, priority string")
    )


def get_ids_in_sampling_order(tasks_df, salt: str) -> dict[str, list[int]]:
    rows = tasks_df.orderBy(uniform("task_id", salt)).collect()
    return {
        label: [row.task_id for row in rows if row.priority == label]
        for label in STRATUM_SIZES
    }


def test_split_does_not_use_approximate_percentiles(tasks, monkeypatch):
    monkeypatch.setattr(F, "percentile_approx", None)
    train_rows = (
        with_train_test_split(tasks, "priority").filter("subset = 'train'").collect()
    )
    expected = [
        ids[: int((len(ids) - 1) * 0.8) + 1]
        for ids in get_ids_in_sampling_order(tasks, "priority split").values()
    ]
    assert sorted(row.task_id for row in train_rows) == sorted(np.concatenate(expected))


@pytest.mark.parametrize(
    "steps", [4, 10**7], ids=["on the edges of cells", "all in one cell"]
)
def test_histogram_quantiles_are_exact_for_non_uniform_values(tasks, steps):
    args = (
        tasks,
        "priority",
        [*STRATUM_SIZES, "Medium"],
        col("task_id") % (steps + 1) / steps,
        [0.0, 0.2, 0.8, 1.0],
    )
    assert exact_quantiles(*args, 100, in_unit_range=True) == exact_quantiles(*args)


@pytest.mark.parametrize(
    "overstated", [1, 100], ids=["enough shortlisted", "too few shortlisted"]
)
def test_sampling_rescans_input_only_when_candidates_are_insufficient(
    tasks, overstated
):
    sample_df = sample_per_label(
        tasks,
        "priority",
        {label: size * overstated for label, size in STRATUM_SIZES.items()},
        100,
    )
    ids = get_ids_in_sampling_order(tasks, "priority sample")
    assert sorted(row.task_id for row in sample_df.collect()) == sorted(
        ids["Low"][:87] + ids["High"][:12] + ids["Urgent"]
    )
    assert set(sample_df.inputFiles()).isdisjoint(tasks.inputFiles()) == (
        overstated == 1
    )
