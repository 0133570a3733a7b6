"""Summary statistics, histograms and density estimates for an integer measure, such as words per description.

All three take the output of ``compute_value_counts``, so only the few distinct values are processed after the
initial aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

_NEGLIGIBLE_DENSITY = 1e-12


def compute_value_counts(tasks: DataFrame, measure: Column) -> DataFrame:
    """Return the ``task_count`` for each distinct non-null ``value`` of the measure."""
    values = tasks.select(measure.cast("long").alias("value"))
    # Filter on the count, because a filter on the value would be pushed down and evaluate the measure twice.
    return (
        values.groupBy("value")
        .agg(count("value").alias("task_count"))
        .filter(col("task_count") > 0)
    )


def compute_summary_stats(counts: DataFrame) -> DataFrame:
    """Return a single row of summary statistics.

    The columns are ``task_count``, ``mean``, sample ``std``, ``min``, the exact quartiles (``q1``, ``median``,
    ``q3``) and ``max``.
    """
    value = col("value").cast("decimal(19,0)")
    weight = col("task_count")
    n = F.sum(weight)
    total = F.sum(value * weight)
    sum_squares = F.sum(value * value * weight)
    variance = try_divide(
        (n * sum_squares - total * total).cast("double"), n.cast("double") * (n - 1)
    )
    quartiles = percentile("value", [0.25, 0.5, 0.75], weight)
    return counts.agg(
        zeroifnull(n).alias("task_count"),
        (total.cast("double") / n).alias("mean"),
        sqrt(variance).alias("std"),
        F.min("value").alias("min"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("value").alias("max"),
    )


def compute_histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum value, including empty bins.

    The last bin includes its upper edge. If there is only one distinct value, the range is that value +/- 0.5.
    """
    extent = counts.agg(
        struct(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
    ).scalar()
    low = col("extent.low")
    span = col("extent.span")
    bin_offset = call_function("div", (col("value") - low) * bins, span)
    assigned_bin = when(span > 0, least(bin_offset + 1, lit(bins))).otherwise(
        bins // 2 + 1
    )
    # Also explode the minimum value into all other bins with zero weight, so empty bins appear in the output.
    output_bins = when(col("value") == low, sequence(lit(1), lit(bins))).otherwise(
        array("own_bin")
    )
    assigned = counts.withColumn("extent", extent).withColumn(
        "own_bin", assigned_bin.cast("int")
    )
    weight = when(col("bin") == col("own_bin"), col("task_count")).otherwise(0)
    binned = (
        assigned.withColumn("bin", explode(output_bins))
        .groupBy("bin", "extent")
        .agg(F.sum(weight).alias("tasks"))
    )
    start = when(span > 0, low).otherwise(low - 0.5)
    width = greatest(span, lit(1))
    return binned.select(
        "bin",
        (start + (col("bin") - 1) * width / bins).alias("lower_edge"),
        (start + col("bin") * width / bins).alias("upper_edge"),
        col("tasks").alias("task_count"),
    )


def estimate_density(counts: DataFrame, num_points: int = DENSITY_POINTS) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid over the value range.

    Returns no rows if there are fewer than two distinct values, since the data has no spread.
    """
    summary = (
        compute_summary_stats(counts)
        .select(struct("task_count", "std", "min", "max"))
        .scalar()
    )
    n = col("summary.task_count")
    low = col("summary.min")
    high = col("summary.max")
    bandwidth = col("summary.std") * F.pow(n, -0.2)
    grid = when(high > low, sequence(lit(0), lit(num_points - 1)))
    kernels = counts.withColumn("summary", summary).withColumn(
        "grid_point", explode(grid)
    )
    kernels = kernels.withColumn(
        "at", low + col("grid_point") * (high - low) / (num_points - 1)
    )
    distance = (col("at") - col("value")) / bandwidth
    density = F.sum(
        col("task_count")
        * exp(-distance * distance / 2)
        / (n * bandwidth * math.sqrt(2 * math.pi))
    )
    thresholded_density = when(density >= _NEGLIGIBLE_DENSITY, density).otherwise(0.0)
    return kernels.groupBy("grid_point", "at").agg(thresholded_density.alias("density"))
