"""Brute-force reference implementations of the library's computations, operating on lists of dicts."""

from collections import Counter, defaultdict

from deskroute.plans.preparation_sql import TASKS_CLEAN, TASKS_PREPROCESS
from tests.support import run_duckdb_query


def cleaned_tasks(input_dir: str) -> list[dict]:
    return run_duckdb_query(input_dir, f"{TASKS_CLEAN} ORDER BY task_id")


def preprocessed_tasks(input_dir: str) -> list[dict]:
    return run_duckdb_query(input_dir, f"{TASKS_PREPROCESS} ORDER BY task_id")


def submissions(input_dir: str) -> list[dict]:
    """Return deduplicated submissions in arrival order."""
    return run_duckdb_query(
        input_dir,
        "SELECT DISTINCT * FROM submissions ORDER BY received_at, submission_id",
    )


def group_rows(rows: list[dict], *keys: str) -> dict:
    """Group rows by the given columns; the group key is a scalar for one column and a tuple for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def build_team_profiles(tasks: list[dict]) -> dict[str, dict[str, Counter]]:
    """Count tasks by team, agent and category, omitting teams with no agents."""
    profiles = defaultdict(lambda: defaultdict(Counter))
    for task in tasks:
        if task["assignee"] is not None:
            profiles[task["team"]][task["assignee"]][task["category"]] += 1
    return dict(profiles)


def rank_agents(
    request: dict, profile: dict[str, Counter], loads: dict[str, int]
) -> list[tuple[str, float]]:
    """Return (agent, score) pairs by descending score; ties keep the order of ``loads``."""
    mean_load = sum(loads.values()) / len(loads)
    is_high_priority = request["priority"] in {"High", "Urgent"}
    scored = []
    for name, load in loads.items():
        affinity = (
            0.0
            if request["category"] is None
            else profile[name][request["category"]] / profile[name].total()
        )
        scored.append(
            (
                name,
                affinity
                - load / (mean_load or 1)
                - 0.6 * (is_high_priority and load > mean_load * 1.15),
            )
        )
    return sorted(scored, key=lambda pair: -pair[1])


def assign_requests(requests: list[dict], tasks: list[dict], row_id: str) -> list[dict]:
    """Assign requests in order, starting from zero workloads, and return the assignment log."""
    assignments = []
    requests_by_team = group_rows(requests, "team")
    for team, profile in build_team_profiles(tasks).items():
        loads = dict.fromkeys(sorted(profile), 0)
        for seq, request in enumerate(requests_by_team.get(team, []), start=1):
            name, score = rank_agents(request, profile, loads)[0]
            loads[name] += 1
            labels = {label: request[label] for label in ("category", "priority")}
            decision = {"assignee": name, "score": score, "load_after": loads[name]}
            assignments.append(
                {row_id: request[row_id], "team": team, "seq": seq} | labels | decision
            )
    return assignments


def accuracy(rows: list[dict], label_col: str, prediction_col: str) -> float:
    return sum(row[label_col] == row[prediction_col] for row in rows) / len(rows)


def weighted_f1(rows: list[dict], label_col: str, prediction_col: str) -> float:
    support = Counter(row[label_col] for row in rows)
    pred_counts = Counter(row[prediction_col] for row in rows)
    true_positives = Counter(
        row[label_col] for row in rows if row[label_col] == row[prediction_col]
    )
    return sum(
        n * 2 * true_positives[label] / (n + pred_counts[label])
        for label, n in support.items()
    ) / len(rows)
