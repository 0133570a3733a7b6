"""The serial core of ordered assignment: one block of one team's queue, inside a task.

In a long queue a few more tasks barely move a score. For a short run of tasks, bounds on the scores therefore rule
out most agents in advance, and each task is scored against the remaining few. The decisions are exactly the same.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from deskroute.session import pickle_module_by_value

pickle_module_by_value(__name__)

ASSIGNMENT_RESULT_TYPE = pa.struct(
    {
        "picks": pa.list_(pa.int32()),
        "scores": pa.list_(pa.float64()),
        "loads_after": pa.list_(pa.int64()),
        "loads": pa.list_(pa.int64()),
    }
)

# A run is this share of the average load, within these lengths.
_RUN_FRACTION = 0.01
_SHORTEST_RUN, _LONGEST_RUN = 64, 4096


def _prune_candidates(
    fits: np.ndarray, loads: list[int], run: int, rule: dict
) -> list[list[tuple[int, float]]]:
    """For each category, when not urgent and when urgent, the agents who can still win in this run, with their fit."""
    may_win = np.ones((len(fits), 2, len(loads)), bool)
    if (total := sum(loads)) > run * len(loads):
        # An agent is lightest with no new task at the run's end, and heaviest with all of them at its start.
        extremes = np.array(loads) + np.array([[0], [run]])
        averages = np.array([[total + run], [total]]) / len(loads)
        calm = fits[:, None] - rule["workload_weight"] * (extremes / averages)
        penalties = rule["urgency_penalty"] * (
            extremes > averages * rule["overload_threshold"]
        )
        highest = calm.max(axis=1)
        lowest = calm.min(axis=1)
        may_win[:, 0] = highest >= lowest.max(axis=1, keepdims=True)
        may_win[:, 1] = highest - penalties.min(axis=0) >= (
            lowest - penalties.max(axis=0)
        ).max(axis=1, keepdims=True)
    contenders = [[] for _ in range(2 * len(fits))]
    kinds, agents = np.nonzero(may_win.reshape(-1, len(loads)))
    for kind, agent, fit in zip(
        kinds.tolist(), agents.tolist(), fits[kinds // 2, agents].tolist(), strict=True
    ):
        contenders[kind].append((agent, fit))
    return contenders


def assign_block(block: pa.StructScalar, loads: Sequence[int], rule: dict) -> dict:
    """Work off the ``categories`` and ``urgencies`` of a block, given the agents' ``affinities`` and loads.

    Agents are in name order, so the first of the highest scores wins a tie.
    """
    coded = block["categories"].values.dictionary_encode("encode")
    places = {
        category: place for place, category in enumerate(coded.dictionary.to_pylist())
    }
    fits = np.zeros((len(places), len(loads)))
    for agent, shares in enumerate(
        block["affinities"].values.to_numpy(zero_copy_only=False)
    ):
        for share in shares:
            if share["key"] in places:
                fits[places[share["key"]], agent] = (
                    rule["affinity_weight"] * share["value"]
                )
    kinds = (
        2 * coded.indices.to_numpy()
        + block["urgencies"].values.to_numpy(zero_copy_only=False)
    ).tolist()

    weight = rule["workload_weight"]
    penalty = rule["urgency_penalty"]
    threshold = rule["overload_threshold"]
    loads, agents, total, infinity = list(loads), len(loads), sum(loads), float("inf")
    picks, scores, loads_after = [], [], []
    while len(picks) < len(kinds):
        run = min(max(int(_RUN_FRACTION * total / agents), _SHORTEST_RUN), _LONGEST_RUN)
        contenders = _prune_candidates(fits, loads, run, rule)
        for kind in kinds[len(picks) : len(picks) + run]:
            average = total / agents or 1.0
            limit = average * threshold if kind % 2 else infinity
            best, best_score = 0, -infinity
            for agent, fit in contenders[kind]:
                load = loads[agent]
                score = fit - weight * (load / average)
                if load > limit:
                    score -= penalty
                if score > best_score:
                    best, best_score = agent, score
            total += 1
            loads[best] += 1
            picks.append(best)
            scores.append(best_score)
            loads_after.append(loads[best])
    return {
        "picks": picks,
        "scores": scores,
        "loads_after": loads_after,
        "loads": loads,
    }
