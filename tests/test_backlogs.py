"""Test that open backlog counts match for regular and oversized teams, and that regular teams need one shuffle."""

import random
from datetime import datetime, timedelta

import pytest

from deskroute.operators import hindsight
from deskroute.sources.inputs import create_small_df
from tests.support import get_physical_plan

TASK_SCHEMA = "task_id long, team string, assignee string, priority string, created_at timestamp_ntz, resolution_hours double"


def history(spark, rows: list[tuple]):
    tasks = [
        (
            task_id,
            team,
            agent,
            "High",
            datetime(2026, 1, 1) + timedelta(seconds=start_sec),
            duration_sec and duration_sec / 3600,
        )
        for task_id, (team, agent, start_sec, duration_sec) in enumerate(rows)
    ]
    return create_small_df(spark, tasks, TASK_SCHEMA)


@pytest.mark.parametrize("tasks_per_window", [100, 1000])
def test_backlog_counts_match_pairwise_reference(spark, monkeypatch, tasks_per_window):
    monkeypatch.setattr(hindsight, "_TASKS_PER_WINDOW", tasks_per_window)
    choice = random.Random(2).choice
    rows = [
        (
            choice("aaaabc"),
            choice("wxyz"),
            choice(range(-9, 9)),
            choice([None, -1, 0, 1, 2, 7]),
        )
        for _ in range(240)
    ]
    actual = sorted(hindsight.audit_overload(history(spark, rows)).collect())
    for row, (team, agent, as_of, _) in zip(actual, rows, strict=True):
        team_history = [
            task[1:] for task in rows if task[0] == team and task[2] <= as_of
        ]
        open_task_assignees = [
            assignee
            for assignee, start, duration in team_history
            if start < as_of and (duration is None or start + duration > as_of)
        ]
        assert row[4:7] == (
            open_task_assignees.count(agent),
            len(open_task_assignees),
            len({assignee for assignee, *_ in team_history}),
        )


def test_regular_teams_require_single_shuffle(spark):
    plan = get_physical_plan(
        hindsight.audit_overload(history(spark, [("a", "x", 0, 5), ("b", "x", 1, 5)]))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
