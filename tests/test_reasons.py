"""Tests for formatting recommendation explanations."""

from deskroute.operators.scoring import format_explanation
from deskroute.sources.inputs import create_small_df
from tests.support import get_physical_plan


def test_formats_explanations_without_parsing_template_per_row(spark):
    cases = [
        (0.0, 0.0),
        (0.125, 0.15),
        (0.004, 0.25),
        (1.0, 9.96),
        (0.375, 12345678.9),
        (-0.3, 1e15),
        (1e18, 7.0),
    ]
    schema = "agent string, category string, workload long, affinity double, team_average double"
    candidates_df = create_small_df(
        spark, [("100%s", None, 7, *pair) for pair in cases], schema
    ).repartition(1)
    result_df = candidates_df.select(
        "affinity", "team_average", format_explanation("To %s —").alias("reasoning")
    )
    assert "handles %s" not in get_physical_plan(result_df)
    for affinity, average, reasoning in result_df.collect():
        comparison = "above" if average < 7 else "below" if average > 7 else "at"
        assert reasoning == (
            f"To 100%s — handles {affinity * 100:.0f}% of their tasks in '', "
            f"currently has 7 open tasks ({comparison} team average of {average:.1f})"
        )
