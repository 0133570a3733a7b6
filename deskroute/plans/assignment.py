"""Jobs that assign new tasks to agents and compare assignment policies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnan, isnull

from deskroute.operators import routing
from deskroute.operators.cleaning import cleaned
from deskroute.operators.greedy import (
    assign_in_order,
    final_loads,
    reset_agent_loads,
    count_assigned_tasks,
)
from deskroute.operators.policies import compare_policy_loads, compute_spread_reduction
from deskroute.operators.profiles import build_profiles
from deskroute.operators.sampling import sample_per_team
from deskroute.plans.workforce import load_history_profiles, load_saved_profiles
from deskroute.schemas import ARRIVAL_ORDER
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.inputs import read_submissions, read_tasks
from deskroute.sources.storage import materialize, write_table

__all__ = [
    "agent_scores",
    "assign_by_open_tasks",
    "assign_from_saved_profiles",
    "assign_greedy",
    "assign_greedy_from_loads",
    "assign_random",
    "assign_recommend",
    "assignment_decision_table",
    "assignment_policy_balance",
    "assignment_policy_trial",
    "assignment_weight_sweep",
    "policy_agent_loads",
]

# Parameter grid for the sweep; every combination is compared with the default scoring weights.
SWEEP_GRID = {
    "workload_weight": (0.25, 1.0, 2.0),
    "urgency_penalty": (0.0, 0.6, 1.2),
    "overload_threshold": (1.0, 1.15, 1.3),
}

_RECOMMENDATION_COLUMNS = ["submission_id", "team", "assignee", "score", "reasoning"]


def _read_requests(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return read_submissions(spark, input_dir, "team", "category", "priority", *columns)


def _materialize_assignment_inputs(
    spark: SparkSession, input_dir: str, profiles: DataFrame
) -> list[DataFrame]:
    """Materialize the requests (with arrival times) and the profiles so that each is computed only once."""
    tables = _read_requests(spark, input_dir, "received_at"), profiles
    return run_concurrently(spark, [partial(materialize, table) for table in tables])


def assign_recommend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend an assignee for every new task based on the task history, with an explanation.

    Returns one row per submission, routed by the reporter's category and priority. Workloads are static, ties are
    broken by agent name, and a team without agents gets nulls.
    """
    return routing.recommend(
        _read_requests(spark, input_dir), load_history_profiles(spark, input_dir)
    ).select(*_RECOMMENDATION_COLUMNS)


def assign_by_open_tasks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend an assignee for every new task, with an explanation, counting only unresolved tasks as workload.

    ``assign_recommend`` counts the full history, which penalizes the agents who have closed the most tasks.
    A task is unresolved if its resolution time is null or NaN.
    """
    tasks = cleaned(
        read_tasks(spark, input_dir), "team", "assignee", "category", "resolution_hours"
    )
    profiles = build_profiles(
        tasks, is_open=isnull("resolution_hours") | isnan("resolution_hours")
    )
    return routing.recommend(_read_requests(spark, input_dir), profiles).select(
        *_RECOMMENDATION_COLUMNS
    )


def assign_from_saved_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend an assignee for every new task based on its team's saved profile, with an explanation.

    Same as ``assign_recommend``, except that ties are broken by agent order in the profile. A team without a valid
    profile file gets nulls.
    """
    profiles = load_saved_profiles(spark, input_dir)
    return routing.recommend(
        _read_requests(spark, input_dir), profiles, routing.SERVING_STYLE
    ).select(*_RECOMMENDATION_COLUMNS)


def agent_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every new task against each agent in its team, with a breakdown for auditing recommendations.

    Returns one row per submission and agent, where ``score`` is ``affinity - normalized_load - penalty``.
    """
    return routing.score_every_agent(
        _read_requests(spark, input_dir), load_history_profiles(spark, input_dir)
    )


def assignment_decision_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each team's routing table and flag where the urgency penalty changes the assignee.

    Returns one row per team, category (including unknown) and priority level, with the top two candidates. A
    dispatcher can use it to route tasks without running a job.
    """
    return routing.build_decision_table(load_history_profiles(spark, input_dir))


def assignment_weight_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how sensitive the recommendations for new tasks are to the scoring weights.

    Returns one row per ``SWEEP_GRID`` combination: how many assignments differ from those under the default
    weights, how many urgent tasks go to an overloaded agent, and the mean affinity of the selected agents.
    """
    return routing.sweep_weights(
        _read_requests(spark, input_dir),
        load_history_profiles(spark, input_dir),
        SWEEP_GRID,
    )


def assign_random(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign every new task to a random agent in its team, as the baseline policy.

    Returns one row per submission; the choice is deterministic in its id. The assignee is null if the team has no
    agents.
    """
    return routing.assign_at_random(
        read_submissions(spark, input_dir, "team"),
        load_history_profiles(spark, input_dir),
    )


def assign_greedy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Greedily assign new tasks in arrival order, starting from zero workloads and updating them after each task.

    Writes and returns ``assignment_log``: one row per submission whose team has agents, with its position in the
    team's queue and the resulting workload. Affinities come from the history. ``final_loads`` lists every agent.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "assign_greedy")
    requests, profiles = _materialize_assignment_inputs(
        spark, input_dir, reset_agent_loads(load_history_profiles(spark, input_dir))
    )
    log = assign_in_order(requests, profiles, ARRIVAL_ORDER)
    log = write_table(log, f"{folder}/assignment_log")
    write_table(final_loads(profiles, log), f"{folder}/final_loads")
    return log


def assign_greedy_from_loads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Greedily assign new tasks in arrival order, starting from saved workloads, and return the final workloads.

    Returns one row per agent in a saved profile, including agents with no new tasks. Individual assignments are
    written to ``assignment_log_from_loads``.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "assign_greedy_from_loads")
    requests, profiles = _materialize_assignment_inputs(
        spark, input_dir, load_saved_profiles(spark, input_dir)
    )
    log = assign_in_order(requests, profiles, ARRIVAL_ORDER)
    return final_loads(
        profiles, write_table(log, f"{folder}/assignment_log_from_loads")
    )


def policy_agent_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each agent's assignments when workloads are static and when they are updated after every task.

    Returns one row per agent, with total and urgent task counts from ``assign_recommend`` (static) and from
    ``assign_greedy``. This shows how static workloads concentrate new tasks on a few agents.
    """
    requests, profiles = _materialize_assignment_inputs(
        spark, input_dir, load_history_profiles(spark, input_dir)
    )
    return compare_policy_loads(
        profiles,
        static=routing.compute_recommended_loads(requests, profiles),
        greedy=count_assigned_tasks(
            assign_in_order(requests, reset_agent_loads(profiles), ARRIVAL_ORDER)
        ),
    )


def _load_history(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        cleaned(
            read_tasks(spark, input_dir), "team", "assignee", "category", "priority"
        )
    )


def compare_with_random(tasks: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Reassign tasks by score and at random, write the log and per-agent counts, and compare workload balance."""
    requests = tasks.drop("assignee")
    profiles = materialize(build_profiles(history))
    log = write_table(
        assign_in_order(requests, reset_agent_loads(profiles), ["task_id"]),
        f"{folder}/scored_log",
    )
    random_log = routing.assign_at_random(requests, profiles, row_id="task_id")
    loads = compare_policy_loads(
        profiles,
        scored=count_assigned_tasks(log),
        random=count_assigned_tasks(random_log),
    )
    return compute_spread_reduction(
        write_table(loads, f"{folder}/{layout.TASKS_PER_AGENT}")
    )


def assignment_policy_balance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each team's full history with scored and random assignment, and compare workload balance.

    Returns one row per team with agents: the standard deviation of tasks per agent under each policy, and the
    percentage reduction from scoring. The scored log and per-agent counts are written under ``policy_balance``.
    """
    folder = layout.resolve_output_folder(
        spark, output_dir, "assignment_policy_balance"
    )
    history = _load_history(spark, input_dir)
    return compare_with_random(history, history, f"{folder}/{layout.POLICY_BALANCE}")


def assignment_policy_trial(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare scored and random assignment on similarly sized backlogs by sampling 150 tasks per team.

    Scored workloads converge in proportion to the team average, so their spread is not comparable across backlogs
    of very different sizes. Profiles are still built from the full history.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "assignment_policy_trial")
    history = _load_history(spark, input_dir)
    return compare_with_random(
        materialize(sample_per_team(history)), history, f"{folder}/policy_trial"
    )
