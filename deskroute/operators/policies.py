"""Compare assignment policies by how they distribute tasks across agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, stddev_pop, try_divide

from deskroute.operators.profiles import AGENT_KEYS


def compare_policy_loads(
    profiles: DataFrame, **counts_by_policy: DataFrame
) -> DataFrame:
    """Return each agent's ``workload`` with zero-filled ``<policy>_tasks`` and ``<policy>_urgent`` for each policy."""
    agents = profiles.select(*AGENT_KEYS, "workload")
    for policy, counts in counts_by_policy.items():
        renames = {"new_tasks": f"{policy}_tasks", "urgent_tasks": f"{policy}_urgent"}
        agents = agents.join(
            counts.withColumnsRenamed(renames), AGENT_KEYS, "left"
        ).fillna(0, list(renames.values()))
    return agents


def compute_spread_reduction(agent_loads: DataFrame) -> DataFrame:
    """Compute per-team standard deviations of ``scored_tasks`` and ``random_tasks``, and the % reduction from random."""
    team_stats = agent_loads.groupBy("team").agg(
        count("*").alias("agents"),
        F.sum("scored_tasks").alias("task_count"),
        stddev_pop("scored_tasks").alias("scored_std"),
        stddev_pop("random_tasks").alias("random_std"),
    )
    reduction = (1 - try_divide("scored_std", "random_std")) * 100
    return team_stats.withColumn("reduction_pct", coalesce(reduction, lit(0.0)))
