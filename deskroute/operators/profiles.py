"""Agent profiles: each agent's category affinities and workload.

A profile table has one row per agent, keyed by team and agent name:

``team``, ``agent``
``workload``       the agent's task count
``affinities``     a map from category to its share of the agent's tasks
``list_position``  the agent's 1-based position in the team's saved list

Profiles grow with the number of teams, so they are joined without a broadcast hint.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    row_number,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
)

from deskroute.functions.formatting import title_case
from deskroute.labels import CATEGORIES

AGENT_KEYS = ["team", "agent"]


def _workload_rank() -> Column:
    return row_number().over(
        Window.partitionBy("team").orderBy(desc("workload"), "agent")
    )


def affinity_for(category_col: str) -> Column:
    """Return the agent's affinity for the category in ``category_col``, or 0 for a null or unseen category."""
    return coalesce(try_element_at("affinities", col(category_col)), lit(0.0))


def count_by_category(tasks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count tasks per agent and category as ``category_tasks``, including the null category."""
    assigned = tasks.filter(col("assignee").isNotNull()).withColumnRenamed(
        "assignee", "agent"
    )
    return assigned.groupBy(*AGENT_KEYS, "category").agg(
        F.count("*").alias("category_tasks"), *extra_aggs
    )


def build_profiles_from_counts(
    counts: DataFrame, workload_col: str = "category_tasks"
) -> DataFrame:
    """Build profiles from per-agent category counts, ranked by descending workload (the sum of ``workload_col``)."""
    category_entry = when(
        col("category").isNotNull(), struct("category", "category_tasks")
    )
    # The counts are small enough to partition by team, and downstream windows and joins on team reuse the partitioning.
    agents = (
        counts.repartition("team")
        .groupBy(*AGENT_KEYS)
        .agg(
            F.sum("category_tasks").alias("all_tasks"),
            F.sum(workload_col).alias("workload"),
            map_from_entries(sort_array(collect_list(category_entry))).alias("counts"),
        )
    )
    affinities = transform_values("counts", lambda _, count: count / col("all_tasks"))
    return agents.select(
        *AGENT_KEYS,
        "workload",
        affinities.alias("affinities"),
        _workload_rank().alias("list_position"),
    )


def build_profiles(tasks: DataFrame, is_open: Column | None = None) -> DataFrame:
    """Build profiles from cleaned tasks. Workload counts the tasks matching ``is_open``, or all tasks if omitted."""
    if is_open is None:
        return build_profiles_from_counts(count_by_category(tasks))
    return build_profiles_from_counts(
        count_by_category(tasks, count_if(is_open).alias("open_tasks")), "open_tasks"
    )


def with_workload_and_affinity(counts: DataFrame) -> DataFrame:
    """Add the agent's total as ``workload`` and the category's share of it as ``affinity``."""
    totals = counts.withColumn(
        "workload", F.sum("category_tasks").over(Window.partitionBy(*AGENT_KEYS))
    )
    return totals.withColumn("affinity", col("category_tasks") / col("workload"))


def count_by_team_category(tasks: DataFrame) -> DataFrame:
    """Like ``count_by_category``, but zero-fill the team's other categories, including those of unassigned tasks."""
    counts = tasks.groupBy("team", col("assignee").alias("agent"), "category").count()
    team_categories = collect_set("category").over(Window.partitionBy("team"))
    assigned = counts.withColumn("listed", team_categories).filter(
        col("agent").isNotNull()
    )
    exploded = assigned.withColumn(
        "listed", explode(array_union("listed", array("category")))
    )
    category_count = when(
        col("listed").eqNullSafe(col("category")), col("count")
    ).otherwise(0)
    return exploded.groupBy(*AGENT_KEYS, col("listed").alias("category")).agg(
        F.sum(category_count).alias("category_tasks")
    )


def explode_affinities(profiles: DataFrame) -> DataFrame:
    """Return one ``affinity`` row per agent for every ``category`` in any of the team's profiles."""
    team_categories = array_distinct(
        flatten(collect_set(map_keys("affinities")).over(Window.partitionBy("team")))
    )
    exploded = profiles.withColumn("listed", team_categories).withColumn(
        "category", explode("listed")
    )
    return exploded.withColumn("affinity", affinity_for("category")).drop(
        "listed", "affinities"
    )


def build_roster(profiles: DataFrame) -> DataFrame:
    """Return each team's agents with display names and open task counts, ranked by descending workload."""
    return profiles.select(
        *AGENT_KEYS,
        title_case("agent").alias("display_name"),
        col("workload").alias("open_tasks"),
        _workload_rank().alias("roster_rank"),
    )


def build_affinity_matrix(documents: DataFrame) -> DataFrame:
    """Flatten each team document's ``affinity`` object into one row per agent and one column per known category."""
    agents = documents.select("team", explode("affinity").alias("agent", "affinities"))
    return agents.select(
        *AGENT_KEYS,
        title_case("agent").alias("display_name"),
        *(
            col("affinities")[category].alias(re.sub(r"\W", "_", category.lower()))
            for category in CATEGORIES
        ),
    )
