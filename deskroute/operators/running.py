"""Skew-resistant running totals that stay parallel regardless of the number of rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, zeroifnull


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bucket_width: int,
) -> DataFrame:
    """Compute inclusive cumulative sums of ``value_cols`` for each key and value of the integer column ``order_col``.

    Totals are computed within buckets of ``bucket_width``, then offset by a much smaller running total across buckets.
    """
    sums = [F.sum(name).alias(name) for name in value_cols]
    deltas = (
        df.groupBy(*keys, order_col)
        .agg(*sums)
        .withColumn("stretch", floor(col(order_col) / bucket_width))
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(offset_window)).alias(name)
            for name in value_cols
        )
    ).alias("carried")
    bucket_offsets = (
        deltas.groupBy(*keys, "stretch").agg(*sums).select(*keys, "stretch", offsets)
    )
    bucket_window = (
        Window.partitionBy(*keys, "stretch")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        (col("carried")[name] + F.sum(name).over(bucket_window)).alias(name)
        for name in value_cols
    )
    return deltas.join(bucket_offsets, [*keys, "stretch"]).select(
        *keys, order_col, *totals
    )
