"""Tests for routing with static loads, sequential greedy assignment and comparison with a random baseline."""

import math
import random
from collections import Counter
from statistics import pstdev

import pytest

from deskroute.labels import CATEGORIES
from deskroute.operators import routing
from deskroute.operators.greedy import (
    assign_in_order,
    reset_agent_loads,
    count_assigned_tasks,
)
from deskroute.operators.profiles import build_profiles
from deskroute.operators.scoring import ScoringRule
from deskroute.plans import assignment
from deskroute.plans.exploration import task_sample
from deskroute.sources.inputs import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
    write_inputs,
)

# Worked example: each agent's task counts for the seven categories, in CATEGORIES order.
EXAMPLE_TEAM = {
    "arjun": (19, 10, 23, 15, 27, 22, 21),
    "neha": (21, 19, 25, 26, 23, 19, 19),
    "priya": (22, 13, 16, 13, 19, 20, 21),
    "rohan": (19, 16, 15, 17, 24, 13, 17),
    "sneha": (20, 16, 26, 20, 20, 16, 26),
    "vikram": (23, 20, 14, 22, 19, 10, 14),
}
REQUEST_SCHEMA = "submission_id long, team string, category string, priority string"


def create_profiles_df(spark, task_counts: dict[str, tuple]):
    tasks = [
        ("team", agent, category)
        for agent, category_counts in task_counts.items()
        for category, count in zip(CATEGORIES, category_counts, strict=False)
        for _ in range(count)
    ]
    return build_profiles(
        create_small_df(spark, tasks, "team string, assignee string, category string")
    )


def create_requests_df(spark, *labels: tuple):
    return create_small_df(
        spark, [(i, "team", *pair) for i, pair in enumerate(labels)], REQUEST_SCHEMA
    )


def collect_recommendations(
    spark, task_counts: dict[str, tuple], *labels: tuple, **options
) -> list:
    recommendations_df = routing.recommend(
        create_requests_df(spark, *labels),
        create_profiles_df(spark, task_counts),
        **options,
    )
    return recommendations_df.orderBy("submission_id").collect()


def test_static_load_routing_matches_worked_example(spark):
    labels = [
        ("Bug", "Urgent"),
        ("Feature Request", "Medium"),
        ("DevOps", "Urgent"),
        ("Documentation", "Medium"),
    ]
    rows = collect_recommendations(
        spark, EXAMPLE_TEAM, *labels, ("Gardening", None), style=routing.SERVING_STYLE
    )
    assert [
        row.reasoning.removesuffix(" open tasks (below team average of 133.3)")
        for row in rows
    ] == [
        "vikram handles 16% of their tasks in 'Bug', currently has 122",
        "rohan handles 20% of their tasks in 'Feature Request', currently has 121",
        "rohan handles 12% of their tasks in 'DevOps', currently has 121",
        "vikram handles 18% of their tasks in 'Documentation', currently has 122",
        "rohan handles 0% of their tasks in 'Gardening', currently has 121",
    ]
    assert [row.score for row in rows] == pytest.approx(
        [-0.751066, -0.709153, -0.783533, -0.734672, -0.9075], abs=1e-6
    )


def test_sequential_assignment_matches_worked_example(spark):
    expected = [
        ("Bug", "Urgent", "vikram", 0.163934),
        ("Bug", "High", "rohan", 0.132231),
        ("Documentation", "Low", "neha", 0.171053),
        ("DevOps", "High", "sneha", 0.180556),
        ("UI/UX", "Medium", "priya", 0.169355),
        ("Testing", "Low", "arjun", 0.160584),
        ("Backend", "Medium", "vikram", -0.811475),
        ("Feature Request", "Low", "rohan", -0.658796),
        ("Bug", "Urgent", "neha", -0.625),
        ("DevOps", "Urgent", "sneha", -0.486111),
        (None, "High", "arjun", -0.6),
        ("Backend", "Low", "priya", -0.368035),
    ]
    requests_df = create_requests_df(spark, *(step[:2] for step in expected))
    profiles_df = create_profiles_df(spark, EXAMPLE_TEAM)
    assignments = (
        assign_in_order(requests_df, reset_agent_loads(profiles_df), ["submission_id"])
        .orderBy("seq")
        .collect()
    )
    assert [
        (row.category, row.priority, row.assignee, round(row.score, 6))
        for row in assignments
    ] == expected


def test_urgency_penalty_routes_away_from_overloaded_specialist(spark):
    team = {"a": (0, 12), "b": (6, 2)}
    labels = [("Bug", "Low"), ("Bug", "Urgent"), ("Bug", "urgent")]
    assert [row.assignee for row in collect_recommendations(spark, team, *labels)] == [
        "a",
        "b",
        "a",
    ]
    assert [
        row.assignee
        for row in collect_recommendations(
            spark, team, *labels, rule=ScoringRule(urgency_penalty=0.0)
        )
    ] == ["a"] * 3


def test_ties_are_broken_by_name_or_list_position(spark):
    team = {"a": (1,), "b": (3,)}
    rule = ScoringRule(workload_weight=0.0)
    assert (
        collect_recommendations(
            spark, team, ("Backend", "Low"), rule=rule, style=routing.PLANNING_STYLE
        )[0].assignee
        == "a"
    )
    assert (
        collect_recommendations(
            spark, team, ("Backend", "Low"), rule=rule, style=routing.SERVING_STYLE
        )[0].assignee
        == "b"
    )


@pytest.fixture(scope="module")
def backlog(spark):
    """Return requests, profiles and expected assignments; one team has a third of the rows, another has no agents."""
    rng = random.Random(8)
    teams = ["hot"] * 4 + ["warm"] * 3 + ["a", "b", "c", "d", "nobody"]

    def generate_row(submission_id: int) -> dict:
        labels = {
            "category": rng.choice([*CATEGORIES, None]),
            "priority": rng.choice(["Low", "High", None]),
        }
        return {"submission_id": submission_id, "team": rng.choice(teams)} | labels

    tasks = [
        generate_row(n) | {"assignee": rng.choice(["x", "Y", "é", "z", None])}
        for n in range(300)
    ]
    tasks = [task for task in tasks if task["team"] != "nobody"]
    requests = [generate_row(n) for n in range(900)]
    tasks_df = create_small_df(
        spark, [task.values() for task in tasks], f"{REQUEST_SCHEMA}, assignee string"
    )
    requests_df = create_small_df(
        spark,
        [request.values() for request in rng.sample(requests, len(requests))],
        REQUEST_SCHEMA,
    )
    return (
        requests_df,
        reset_agent_loads(build_profiles(tasks_df)),
        brute_force.assign_requests(requests, tasks, "submission_id"),
    )


@pytest.mark.parametrize(
    "block_size, blocks_per_turn", [(40, 3), (100, 1000), (250_000, 1000)]
)
def test_splitting_long_queues_into_blocks_preserves_assignments(
    backlog, block_size, blocks_per_turn
):
    requests_df, profiles_df, expected = backlog
    assignments_df = assign_in_order(
        requests_df,
        profiles_df,
        ["submission_id"],
        block_size=block_size,
        blocks_per_turn=blocks_per_turn,
    )
    assert_same_rows(collect_rows(assignments_df), expected)


def test_pruning_agents_in_long_queue_preserves_assignments(spark):
    rng = random.Random(2)

    def generate_row(submission_id: int) -> dict:
        category = rng.choices([*CATEGORIES, None], range(8, 0, -1))[0]
        return {
            "submission_id": submission_id,
            "team": "t",
            "category": category,
            "priority": rng.choice(["Low", "High"]),
        }

    tasks = [generate_row(n) | {"assignee": f"agent{n % 9}"} for n in range(25)]
    requests = [generate_row(n) for n in range(20_000)]
    profiles_df = build_profiles(
        create_small_df(
            spark,
            [task.values() for task in tasks],
            f"{REQUEST_SCHEMA}, assignee string",
        )
    )
    requests_df = create_small_df(
        spark, [request.values() for request in requests], REQUEST_SCHEMA
    )
    assignments_df = assign_in_order(
        requests_df, reset_agent_loads(profiles_df), ["submission_id"]
    )
    assert sorted(
        collect_rows(assignments_df), key=lambda row: row["seq"]
    ) == brute_force.assign_requests(requests, tasks, "submission_id")


def test_incremental_assignment_matches_single_run(backlog):
    requests_df, profiles_df, expected = backlog
    first_batch_df = assign_in_order(
        requests_df.filter("submission_id < 20"), profiles_df, ["submission_id"]
    )
    second_batch_df = assign_in_order(
        requests_df.filter("submission_id >= 20"),
        profiles_df,
        ["submission_id"],
        count_assigned_tasks(first_batch_df),
    )
    assert_same_rows(
        collect_rows(first_batch_df) + collect_rows(second_batch_df), expected
    )


def test_final_loads_include_idle_agents(spark, tmp_path):
    agents = [("busy", "ash"), ("busy", "birch"), ("quiet", "ash")]
    tasks = [
        {"task_id": task_id, "team": team, "assignee": name, "description": "text"}
        for task_id, (team, name) in enumerate(agents)
    ]
    input_dir = write_inputs(
        tmp_path, tasks=tasks, submissions=[{"submission_id": 1, "team": "busy"}]
    )
    assignment.assign_greedy(spark, input_dir, f"{tmp_path}/out")
    loads = {
        (row["team"], row["agent"]): row["final_load"]
        for row in read_parquet_rows(tmp_path / "out/final_loads")
    }
    assert loads == dict(zip(agents, [1, 0, 0], strict=True))


def test_random_assignment_is_uniform_within_each_team(spark, input_dir):
    team_profiles = brute_force.build_team_profiles(
        brute_force.cleaned_tasks(input_dir)
    )
    assignments = collect_rows(assignment.assign_random(spark, input_dir))
    chi_square = 0.0
    degrees_of_freedom = 0
    expected_ids = [row["submission_id"] for row in brute_force.submissions(input_dir)]
    assert sorted(row["submission_id"] for row in assignments) == sorted(expected_ids)
    for team, rows in brute_force.group_rows(assignments, "team").items():
        observed_counts = Counter(row["assignee"] for row in rows)
        agents = team_profiles.get(team, [None])
        assert set(observed_counts) <= set(agents)
        expected_count = len(rows) / len(agents)
        chi_square += sum(
            (observed_counts[agent] - expected_count) ** 2 / expected_count
            for agent in agents
        )
        degrees_of_freedom += len(agents) - 1
    assert abs(chi_square - degrees_of_freedom) <= 6 * math.sqrt(2 * degrees_of_freedom)


def assert_balance(
    team_stats: list[dict], requests: list[dict], history: list[dict], output_dir
) -> None:
    expected_assignments = brute_force.assign_requests(requests, history, "task_id")
    team_profiles = brute_force.build_team_profiles(history)
    assert_same_rows(read_parquet_rows(output_dir / "scored_log"), expected_assignments)
    scored_counts = Counter(
        (row["team"], row["assignee"]) for row in expected_assignments
    )
    agents = read_parquet_rows(output_dir / "tasks_per_agent")
    assert sorted(row["team"] for row in team_stats) == sorted(team_profiles)
    for row in team_stats:
        scored_loads = [
            scored_counts[row["team"], agent] for agent in team_profiles[row["team"]]
        ]
        random_loads = [
            agent["random_tasks"] for agent in agents if agent["team"] == row["team"]
        ]
        assert row["agents"] == len(scored_loads) == len(random_loads)
        assert row["task_count"] == sum(scored_loads) == sum(random_loads)
        assert (row["scored_std"], row["random_std"]) == pytest.approx(
            (pstdev(scored_loads), pstdev(random_loads))
        )
        reduction_pct = (
            100 * (1 - pstdev(scored_loads) / pstdev(random_loads))
            if pstdev(random_loads)
            else 0
        )
        assert row["reduction_pct"] == pytest.approx(reduction_pct, abs=1e-9)
    chi_square = sum(
        (row["agents"] * row["random_std"]) ** 2 / row["task_count"]
        for row in team_stats
    )
    degrees_of_freedom = sum(row["agents"] - 1 for row in team_stats)
    assert abs(chi_square - degrees_of_freedom) <= 6 * math.sqrt(2 * degrees_of_freedom)


def test_policy_balance_on_full_history(spark, input_dir, tmp_path):
    team_stats = collect_rows(
        assignment.assignment_policy_balance(spark, input_dir, str(tmp_path))
    )
    history = brute_force.cleaned_tasks(input_dir)
    assert_balance(team_stats, history, history, tmp_path / "policy_balance")


def test_policy_trial_on_per_team_sample(spark, input_dir, tmp_path):
    team_stats = collect_rows(
        assignment.assignment_policy_trial(spark, input_dir, str(tmp_path))
    )
    sample = collect_rows(task_sample(spark, input_dir).orderBy("task_id"))
    assert_balance(
        team_stats,
        sample,
        brute_force.cleaned_tasks(input_dir),
        tmp_path / "policy_trial",
    )
    assert (
        sum(row["scored_std"] for row in team_stats)
        < sum(row["random_std"] for row in team_stats) / 2
    )
