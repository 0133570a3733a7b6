"""Route tasks to agents with workloads held constant.

A score depends on a task only through its routing key: team, category and urgency. Agents are therefore
ranked once per distinct key, and the top-ranked agent is joined back to the tasks.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from deskroute.functions.draws import DEFAULT_SEED, uniform_to_choice, uniform
from deskroute.labels import CATEGORIES, PRIORITIES, is_urgent
from deskroute.operators.scoring import (
    DEFAULT_RULE,
    ScoringRule,
    format_explanation,
    with_score,
    with_team_average,
)
from deskroute.operators.skew import null_safe_join, salt, salted_lookup
from deskroute.sources.inputs import create_small_df

ROUTING_KEYS = ["team", "category", "urgent"]
UNKNOWN_CATEGORY = "(unknown)"


@dataclass(frozen=True)
class RecommendationStyle:
    """The tie-break column (sorted ascending) and explanation prefix used for a recommendation."""

    tie_break: str
    opening: str


PLANNING_STYLE = RecommendationStyle(tie_break="agent", opening="Assigned to %s —")
SERVING_STYLE = RecommendationStyle(tie_break="list_position", opening="%s")


def _with_urgency(requests: DataFrame) -> DataFrame:
    return requests.withColumn("urgent", is_urgent("priority"))


def _join_candidates(request_groups: DataFrame, profiles: DataFrame) -> DataFrame:
    return request_groups.join(with_team_average(profiles), "team")


def _score_window(tie_break: str, *partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(desc("score"), tie_break)


def _select_top_candidates(scored: DataFrame, rank_window: WindowSpec) -> DataFrame:
    return (
        scored.withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .drop("place")
    )


def recommend(
    requests: DataFrame,
    profiles: DataFrame,
    style: RecommendationStyle = PLANNING_STYLE,
    rule: ScoringRule = DEFAULT_RULE,
    row_id: str = "submission_id",
) -> DataFrame:
    """Add the best ``assignee``, their ``score`` and the ``reasoning``; all are null if the team has no agents."""
    requests = _with_urgency(requests).withColumn("salt", salt(requests, row_id))
    # One aggregation finds the distinct routing keys and the salt buckets each key's top agent must be replicated to.
    request_groups = requests.groupBy(*ROUTING_KEYS).agg(
        collect_set("salt").alias("salts")
    )
    top_candidates = _select_top_candidates(
        with_score(_join_candidates(request_groups, profiles), rule),
        _score_window(style.tie_break, *ROUTING_KEYS),
    ).select(
        *ROUTING_KEYS,
        "salts",
        col("agent").alias("assignee"),
        "score",
        format_explanation(style.opening).alias("reasoning"),
    )
    replicated = top_candidates.withColumn("salt", explode("salts")).drop("salts")
    return null_safe_join(requests, replicated, [*ROUTING_KEYS, "salt"], "left").drop(
        "urgent", "salt"
    )


def score_every_agent(
    requests: DataFrame,
    profiles: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
    row_id: str = "submission_id",
) -> DataFrame:
    """Return one row per request and agent in its team, with the score and its components."""
    pairs = salted_lookup(
        _with_urgency(requests), with_team_average(profiles), ["team"], row_id, "inner"
    )
    return with_score(pairs, rule).select(
        row_id, "agent", "team", "affinity", "normalized_load", "penalty", "score"
    )


def compute_recommended_loads(
    requests: DataFrame, profiles: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Count the ``new_tasks`` and ``urgent_tasks`` ``recommend`` would assign per agent, omitting agents with none."""
    scored = with_score(
        _join_candidates(
            _with_urgency(requests).groupBy(*ROUTING_KEYS).count(), profiles
        ),
        rule,
    )
    return (
        _select_top_candidates(scored, _score_window("agent", *ROUTING_KEYS))
        .groupBy("team", "agent")
        .agg(
            F.sum("count").alias("new_tasks"),
            F.sum(col("count") * col("urgent").cast("int")).alias("urgent_tasks"),
        )
    )


def build_decision_table(
    profiles: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Return each team's top two agents for every combination of category (including unknown) and priority."""
    candidates = with_team_average(profiles).withColumn(
        "category", explode(lit([*CATEGORIES, None]))
    )
    candidates = _with_urgency(
        candidates.withColumn("priority", explode(lit(list(PRIORITIES))))
    )
    rank_window = _score_window("agent", "team", "category", "priority")
    scored = with_score(candidates, rule).withColumns(
        {
            "runner_up": lead("agent").over(rank_window),
            "runner_up_score": lead("score").over(rank_window),
        }
    )
    non_urgent_agent = F.max(when(~col("urgent"), col("agent"))).over(
        Window.partitionBy("team", "category")
    )
    top_candidates = _select_top_candidates(scored, rank_window).withColumn(
        "penalty_changed_choice", col("agent") != non_urgent_agent
    )
    return top_candidates.select(
        "team",
        coalesce("category", lit(UNKNOWN_CATEGORY)).alias("category"),
        "priority",
        col("agent").alias("assignee"),
        "score",
        "runner_up",
        "runner_up_score",
        "penalty_changed_choice",
    )


def sweep_weights(
    requests: DataFrame,
    profiles: DataFrame,
    param_grid: Mapping[str, Sequence[float]],
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare recommendations for each combination of field values in ``param_grid`` against the baseline ``rule``.

    One aggregation finds the top agents for all combinations. Overload metrics always use the baseline threshold.
    """
    combinations = list(itertools.product(*param_grid.values()))

    def get_top_candidate(variant: ScoringRule) -> Column:
        return F.min(struct(-variant.score(), "agent", "affinity", "overloaded"))

    candidates = with_score(
        _join_candidates(
            _with_urgency(requests).groupBy(*ROUTING_KEYS).count(), profiles
        ),
        rule,
    )
    variants = [
        replace(rule, **dict(zip(param_grid, values, strict=True)))
        for values in combinations
    ]
    top_candidates = (
        candidates.withColumn("overloaded", rule.is_overloaded())
        .groupBy(*ROUTING_KEYS, "count")
        .agg(
            get_top_candidate(rule)["agent"].alias("usual_agent"),
            array(*map(get_top_candidate, variants)).alias("winners"),
        )
    )
    count = col("count")
    metrics = (
        top_candidates.select(
            "*", posexplode_outer("winners").alias("combination", "winner")
        )
        .groupBy("combination")
        .agg(
            F.sum(count).alias("assigned"),
            F.sum(when(col("winner.agent") != col("usual_agent"), count)).alias(
                "changed"
            ),
            F.sum(when(col("urgent") & col("winner.overloaded"), count)).alias(
                "urgent_to_overloaded"
            ),
            (F.sum(count * col("winner.affinity")) / F.sum(count)).alias(
                "mean_affinity"
            ),
        )
    )
    params = create_small_df(
        requests.sparkSession,
        [(index, *values) for index, values in enumerate(combinations)],
        ", ".join(["combination int", *(f"{name} double" for name in param_grid)]),
    )
    results = params.join(metrics, "combination", "left").drop("combination")
    return results.fillna(0, ["assigned", "changed", "urgent_to_overloaded"])


def assign_at_random(
    requests: DataFrame,
    profiles: DataFrame,
    seed: int = DEFAULT_SEED,
    row_id: str = "submission_id",
) -> DataFrame:
    """Add an ``assignee`` sampled uniformly from the team's agents, or null if the team has none."""
    team_agents = profiles.groupBy("team").agg(
        sort_array(collect_set("agent")).alias("agents")
    )
    joined = salted_lookup(requests, team_agents, ["team"], row_id)
    return joined.withColumn(
        "assignee", uniform_to_choice(col("agents"), uniform(row_id, "assignee", seed))
    ).drop("agents")
