"""Data profiling for task tables: column types, missing values and label counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    desc,
    flatten,
    inline,
    isnan,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from deskroute.functions.formatting import format_sorted_list
from deskroute.labels import PRIORITIES, has_valid_label


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and its missing (null or NaN) and present counts, in a single scan."""

    def build_column_stats(position: int, name: str, data_type: str) -> Column:
        value = col("`{}`".format(name.replace("`", "``")))
        is_missing = (
            value.isNull() | isnan(value)
            if data_type in ("float", "double")
            else value.isNull()
        )
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count("*").alias("total_rows"),
            count_if(is_missing).alias("missing_rows"),
        )

    column_stats = array(
        *(
            build_column_stats(position, *column)
            for position, column in enumerate(df.dtypes, start=1)
        )
    )
    profile = df.agg(column_stats.alias("columns")).select(inline("columns"))
    return profile.withColumn("present_rows", col("total_rows") - col("missing_rows"))


def value_counts(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return the ``task_count`` for each combination of non-null values in ``columns``."""
    return (
        tasks.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("task_count"))
    )


def ranked_label_counts(tasks: DataFrame, label: str) -> DataFrame:
    """Return the count, share and rank of each label value. The global window only covers the aggregated counts."""
    rank_window = Window.orderBy(desc("task_count"), label)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return value_counts(tasks, label).withColumns(
        {
            "share": col("task_count") / F.sum("task_count").over(total_window),
            f"{label}_rank": row_number().over(rank_window),
        }
    )


def priority_level_counts(tasks: DataFrame, *group_cols: str) -> DataFrame:
    """Return all four priority levels per group, with their rank and ``task_count`` (null for an absent level)."""
    levels = [
        struct(
            lit(level).alias("priority"),
            lit(rank).alias("priority_rank"),
            F.sum(when(col("priority") == level, 1)).alias("task_count"),
        )
        for rank, level in enumerate(PRIORITIES, start=1)
    ]
    return (
        tasks.groupBy(*group_cols)
        .agg(array(*levels).alias("levels"))
        .select(*group_cols, inline("levels"))
    )


def priority_crosstab(tasks: DataFrame) -> DataFrame:
    """Cross-tabulate categories (rows) by priority (columns), with an extra column for unrecognized priorities."""
    labelled = tasks.dropna(subset=["category", "priority"])
    return labelled.groupBy("category").agg(
        *(
            count_if(col("priority") == level).alias(f"{level.lower()}_tasks")
            for level in PRIORITIES
        ),
        count_if(~has_valid_label("priority")).alias("other_tasks"),
    )


def summarize_dataset(tasks: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's task count, distinct labels and agent count (agents are keyed by team and name)."""
    agent_stats = tasks.groupBy("team", "assignee").agg(
        count("*").alias("task_count"),
        collect_set("category").alias("categories"),
        collect_set("priority").alias("priorities"),
    )
    # Collect distinct label sets rather than one set per agent to keep the aggregation buffer small.
    group_stats = agent_stats.groupBy(*group_cols).agg(
        F.sum("task_count").alias("task_count"),
        count("assignee").alias("member_count"),
        *(
            array_distinct(flatten(collect_set(sort_array(labels_col)))).alias(
                labels_col
            )
            for labels_col in ("categories", "priorities")
        ),
    )
    return group_stats.filter(col("task_count") > 0).select(
        *group_cols,
        "task_count",
        size("categories").cast("long").alias("category_count"),
        format_sorted_list(col("categories")).alias("categories"),
        size("priorities").cast("long").alias("priority_count"),
        format_sorted_list(col("priorities")).alias("priorities"),
        "member_count",
    )
