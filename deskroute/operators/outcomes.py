"""Outcome metrics by priority: SLA breaches, resolution times and deadlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from deskroute.functions.lookup import map_lookup
from deskroute.functions.values import (
    finite_or_null,
    parse_flag,
    parse_timestamp,
    whole_days_between,
)
from deskroute.labels import PRIORITIES, has_valid_label, priority_rank
from deskroute.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

_TOLERANCE = 1e-9
_SKETCH_ACCURACY = 1000


def days_given() -> Column:
    """Return the whole days from ``created_date`` to ``deadline``, or null if either cannot be parsed."""
    return whole_days_between(
        parse_timestamp("created_date"), parse_timestamp("deadline")
    ).alias("days_given")


def breach_rates(tasks: DataFrame) -> DataFrame:
    """Compute the breach rate per priority from parseable ``sla_breached`` flags, and count the unparseable ones."""
    flags = tasks.filter(has_valid_label("priority")).select(
        "priority", parse_flag("sla_breached").alias("flag")
    )
    return flags.groupBy(
        "priority", priority_rank("priority").alias("priority_rank")
    ).agg(
        count("flag").alias("recognized_tasks"),
        count_if(col("flag") == 1).alias("breached_tasks"),
        count_if(col("flag").isNull()).alias("unrecognized_tasks"),
        avg("flag").alias("breach_rate"),
    )


def _with_outlier_bounds(tasks: DataFrame) -> DataFrame:
    """Add finite ``hours``, exact quartiles per priority and, for outliers, the ``side`` and IQR ``fence`` crossed."""
    tasks = tasks.filter(has_valid_label("priority")).withColumn(
        "hours", finite_or_null("resolution_hours")
    )
    quartiles_by_priority = exact_quantiles(
        tasks, "priority", PRIORITIES, col("hours"), list(QUARTILES.values())
    )
    quartiles = map_lookup(
        "priority", {level: quartiles_by_priority.get(level) for level in PRIORITIES}
    ).cast("array<double>")
    tasks = tasks.withColumns(
        {name: quartiles[index] for index, name in enumerate(QUARTILES)}
    )
    iqr_margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    low_fence = col("q1") - iqr_margin
    high_fence = col("q3") + iqr_margin
    is_low = col("hours") < low_fence - _TOLERANCE
    is_high = col("hours") > high_fence + _TOLERANCE
    return tasks.withColumns(
        {
            "side": when(is_low, "low").when(is_high, "high"),
            "fence": when(is_low, low_fence).when(is_high, high_fence),
        }
    )


def resolution_boxes(tasks: DataFrame) -> DataFrame:
    """Compute box plot statistics of ``resolution_hours`` per priority. The input is scanned multiple times."""
    inlier_hours = when(col("side").isNull(), col("hours"))
    box_stats = (
        _with_outlier_bounds(tasks)
        .groupBy("priority", *QUARTILES)
        .agg(
            count("hours").alias("value_count"),
            least(F.min(inlier_hours), "q1").alias("whisker_low"),
            greatest(F.max(inlier_hours), "q3").alias("whisker_high"),
            count("side").alias("outlier_count"),
        )
    )
    return box_stats.select(
        "priority",
        "value_count",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def find_outlier_tasks(tasks: DataFrame) -> DataFrame:
    """Return the tasks outside the IQR fences for their priority. The input is scanned multiple times."""
    outliers = _with_outlier_bounds(tasks).filter(col("side").isNotNull())
    return outliers.select(
        "task_id", "team", "priority", "resolution_hours", "side", "fence"
    )


def approx_quartiles(tasks: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate ``resolution_hours`` quartiles per group and priority using mergeable sketches (0.1% rank error)."""
    resolved = tasks.filter(
        has_valid_label("priority") & finite_or_null("resolution_hours").isNotNull()
    )
    quartiles = percentile_approx(
        "resolution_hours", list(QUARTILES.values()), _SKETCH_ACCURACY
    )
    return resolved.groupBy(*group_cols, "priority").agg(
        count("*").alias("value_count"),
        F.min("resolution_hours").alias("min_hours"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("resolution_hours").alias("max_hours"),
    )


def _correlation_with_rank(outcome_col: str) -> Column:
    """Return Pearson's r between the priority rank and an outcome, or null where ``corr`` would divide by zero."""
    rank = when(col(outcome_col).isNotNull(), col("rank"))
    has_variance = (F.min(rank) < F.max(rank)) & (
        F.min(outcome_col) < F.max(outcome_col)
    )
    r = try_divide(
        covar_pop(rank, outcome_col), stddev_pop(rank) * stddev_pop(outcome_col)
    )
    return when(has_variance, when(F.abs(r) < _TOLERANCE, 0.0).otherwise(r))


def compute_outcome_correlations(tasks: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the correlation of priority rank with resolution time and with SLA breaches for each group."""
    outcomes = tasks.filter(has_valid_label("priority")).withColumns(
        {
            "rank": priority_rank("priority"),
            "hours": finite_or_null("resolution_hours"),
            "flag": parse_flag("sla_breached"),
        }
    )
    return outcomes.groupBy(*group_cols).agg(
        count("hours").alias("hours_tasks"),
        _correlation_with_rank("hours").alias("hours_correlation"),
        count("flag").alias("flag_tasks"),
        _correlation_with_rank("flag").alias("breach_correlation"),
    )
