"""Explainable scoring for task routing, and the related workload summaries.

    score = affinity - workload / team average - penalty

The penalty applies when an urgent task would go to an overloaded agent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from deskroute.functions.formatting import no_decimals, one_decimal
from deskroute.operators.profiles import AGENT_KEYS, affinity_for


@dataclass(frozen=True)
class ScoringRule:
    """Scoring weights. An agent is overloaded above ``overload_threshold`` times the team average."""

    affinity_weight: float = 1.0
    workload_weight: float = 1.0
    urgency_penalty: float = 0.6
    overload_threshold: float = 1.15

    def is_overloaded(self) -> Column:
        """Return whether ``workload`` is strictly above ``team_average`` times the overload threshold."""
        return col("workload") > col("team_average") * self.overload_threshold

    def penalty(self) -> Column:
        """Return the urgency penalty if the task is ``urgent`` and the agent is overloaded, otherwise 0."""
        return when(
            col("urgent") & self.is_overloaded(), self.urgency_penalty
        ).otherwise(0.0)

    def score(self) -> Column:
        """Compute the score from ``affinity``, ``normalized_load`` and the penalty."""
        base_score = (
            col("affinity") * self.affinity_weight
            - col("normalized_load") * self.workload_weight
        )
        return base_score - self.penalty()


DEFAULT_RULE = ScoringRule()


def with_team_average(profiles: DataFrame) -> DataFrame:
    """Add ``team_average`` (including zero workloads) and each agent's ``normalized_load`` relative to it."""
    averaged = profiles.withColumn(
        "team_average", avg("workload").over(Window.partitionBy("team"))
    )
    return averaged.withColumn(
        "normalized_load", coalesce(try_divide("workload", "team_average"), lit(0.0))
    )


def with_score(candidates: DataFrame, rule: ScoringRule = DEFAULT_RULE) -> DataFrame:
    """Add ``affinity``, ``penalty`` and ``score`` to task-agent pairs, using the task's ``category`` and ``urgent``."""
    pairs = candidates.withColumn("affinity", affinity_for("category"))
    return pairs.withColumns({"penalty": rule.penalty(), "score": rule.score()})


def versus_average() -> Column:
    """Label ``workload`` as above, below or at the unrounded ``team_average``."""
    workload = col("workload")
    average = col("team_average")
    return (
        when(workload > average, "above")
        .when(workload < average, "below")
        .otherwise("at")
    )


def format_explanation(prefix: str) -> Column:
    """Build the explanation for a scored candidate. ``prefix`` has a ``%s`` placeholder for the agent's name."""
    template = (
        prefix
        + " handles %s% of their tasks in '%s', currently has %s open tasks (%s team average of %s)"
    )
    values = [
        col("agent"),
        no_decimals(col("affinity") * 100),
        coalesce("category", lit("")),
        col("workload").cast("string"),
        versus_average(),
        one_decimal(col("team_average")),
    ]
    # Split the template on its placeholders once; ``format_string`` would re-parse it for every row.
    first, *rest = map(lit, template.split("%s"))
    return concat(
        first, *(part for pair in zip(values, rest, strict=True) for part in pair)
    )


def _count_tasks_per_agent(tasks: DataFrame) -> DataFrame:
    """Count tasks per agent. A team's unassigned tasks form one row with null ``agent`` and ``workload``."""
    counts = tasks.groupBy("team", col("assignee").alias("agent")).agg(
        count("*").alias("tasks")
    )
    return with_team_average(
        counts.withColumn("workload", when(col("agent").isNotNull(), col("tasks")))
    )


def build_workload_table(
    tasks: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Compare each agent's task count with the team average."""
    return _count_tasks_per_agent(tasks.filter(col("assignee").isNotNull())).select(
        *AGENT_KEYS,
        "workload",
        "team_average",
        "normalized_load",
        versus_average().alias("versus_average"),
        rule.is_overloaded().alias("overloaded"),
    )


def summarize_team_loads(
    tasks: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate task counts and workload distribution statistics per team."""
    assigned_count = zeroifnull(F.sum("workload"))
    return (
        _count_tasks_per_agent(tasks)
        .groupBy("team")
        .agg(
            count("agent").alias("agents"),
            assigned_count.alias("assigned_tasks"),
            (F.sum("tasks") - assigned_count).alias("unassigned_tasks"),
            F.min("workload").alias("min_load"),
            F.max("workload").alias("max_load"),
            avg("workload").alias("mean_load"),
            stddev_pop("workload").alias("load_std"),
            count_if(rule.is_overloaded()).alias("overloaded_agents"),
        )
    )
