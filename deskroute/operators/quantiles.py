"""Exact quantiles for a small number of very large groups.

Spark's exact ``percentile`` buffers every distinct value of a group in one task. This module first uses sketches
to find a narrow bracket around each quantile. Clamping the values to that bracket preserves the quantile, and
``percentile`` only has to buffer the few distinct values inside it. No pass shuffles or sorts the input rows.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    percentile,
    percentile_approx,
    when,
)

from deskroute.functions.lookup import map_lookup

MAX_BRACKET_VALUES = 100_000

# Each sketch is queried at this many evenly spaced steps, with a rank error of at most a tenth of a step.
_STEPS = 500
_SKETCH_ACCURACY = 10 * _STEPS

# Number of bins for values in [0, 1]. A power of two ensures that rounding never moves a value across a bin edge.
_HISTOGRAM_BINS = 1024


@dataclass(frozen=True)
class _Bracket:
    """Bounds on one quantile of one group, with at most ``size`` values strictly between them."""

    group: str
    fraction: float
    low: float = -math.inf
    high: float = math.inf
    size: float = math.inf

    def narrowed(self, sketch: Row) -> "_Bracket":
        if not sketch.inside:
            return _Bracket(self.group, self.fraction, self.low, self.high, 0)
        position = (sketch.total - 1) * self.fraction - sketch.below
        low_step = math.floor((position - 2) / sketch.inside * _STEPS) - 1
        high_step = math.ceil((position + 3) / sketch.inside * _STEPS) + 1
        low = self.low if low_step < 0 else sketch.cuts[min(low_step, _STEPS)]
        high = self.high if high_step > _STEPS else sketch.cuts[max(high_step, 0)]
        return _Bracket(
            self.group,
            self.fraction,
            low,
            high,
            sketch.inside * (high_step - low_step + 1) / _STEPS,
        )

    def on_cells(self, histogram: Sequence[Row]) -> "_Bracket":
        """Narrow to the bins holding the two values adjacent to the quantile, given sorted ``cell``/``size`` rows."""
        cumulative = list(accumulate(row.size for row in histogram))
        position = (cumulative[-1] - 1) * self.fraction
        bins = histogram[
            bisect_right(cumulative, math.floor(position)) : bisect_right(
                cumulative, math.ceil(position)
            )
            + 1
        ]
        low = bins[0].cell / _HISTOGRAM_BINS
        high = (bins[-1].cell + 1) / _HISTOGRAM_BINS
        return _Bracket(
            self.group, self.fraction, low, high, sum(row.size for row in bins)
        )


def _join_brackets(
    values: DataFrame, brackets: Iterable[_Bracket], *fields: str
) -> DataFrame:
    """Replicate each value once per distinct bracket of its group, adding the bracket's ``fields`` as columns."""
    by_group: dict[str, set] = {}
    for bracket in brackets:
        by_group.setdefault(bracket.group, set()).add(
            tuple(float(getattr(bracket, name)) for name in fields)
        )
    lookup = map_lookup(
        "group",
        {
            group: [list(entry) for entry in entries]
            for group, entries in by_group.items()
        },
    )
    joined = values.withColumn("bracket", explode(lookup))
    return joined.withColumns(
        {name: col("bracket")[index] for index, name in enumerate(fields)}
    )


def _narrow_brackets(values: DataFrame, brackets: list[_Bracket]) -> list[_Bracket]:
    """Shrink every bracket by about 100x in a single pass, dropping the brackets of empty groups."""
    value = col("value")
    value_in_bracket = when((value > col("low")) & (value < col("high")), value)
    probabilities = expr(
        f"array({', '.join(f'{step / _STEPS}D' for step in range(_STEPS + 1))})"
    )
    sketches = (
        _join_brackets(values, brackets, "low", "high")
        .groupBy("group", "low", "high")
        .agg(
            count("*").alias("total"),
            count_if(value <= col("low")).alias("below"),
            count(value_in_bracket).alias("inside"),
            percentile_approx(value_in_bracket, probabilities, _SKETCH_ACCURACY).alias(
                "cuts"
            ),
        )
    )
    sketch_by_bounds = {
        (sketch.group, sketch.low, sketch.high): sketch for sketch in sketches.collect()
    }
    sketch_by_bracket = {
        bracket: sketch_by_bounds.get((bracket.group, bracket.low, bracket.high))
        for bracket in brackets
    }
    return [
        bracket.narrowed(sketch)
        for bracket, sketch in sketch_by_bracket.items()
        if sketch
    ]


def _narrow_brackets_by_histogram(
    values: DataFrame, brackets: list[_Bracket]
) -> list[_Bracket]:
    """Like ``_narrow_brackets``, for a first pass over values in [0, 1], where a histogram is much cheaper."""
    filtered = values.filter(col("group").isin([bracket.group for bracket in brackets]))
    bin_counts = filtered.groupBy(
        "group", floor(col("value") * _HISTOGRAM_BINS).alias("cell")
    ).agg(count("*").alias("size"))
    histograms: dict[str, list[Row]] = {}
    for row in sorted(bin_counts.collect()):
        histograms.setdefault(row.group, []).append(row)
    return [
        bracket.on_cells(histograms[bracket.group])
        for bracket in brackets
        if bracket.group in histograms
    ]


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    value: Column,
    fractions: Sequence[float],
    max_bracket_values: int = MAX_BRACKET_VALUES,
    in_unit_range: bool = False,
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of a finite double column for each non-empty group in ``groups``.

    ``df`` is scanned twice, plus once for each factor of 100 by which a group exceeds ten million values.
    Set ``in_unit_range`` for a cheaper first pass when all values lie in [0, 1], such as uniform random draws.
    """
    values = df.select(col(group_col).alias("group"), value.alias("value")).filter(
        col("value").isNotNull()
    )
    brackets = [_Bracket(name, fraction) for name in groups for fraction in fractions]
    if in_unit_range:
        brackets = _narrow_brackets_by_histogram(values, brackets)
    while any(bracket.size > max_bracket_values for bracket in brackets):
        brackets = _narrow_brackets(values, brackets)
    if not brackets:
        return {}
    clamped = least(greatest("value", "low"), "high")
    joined = _join_brackets(values, brackets, "fraction", "low", "high")
    results = joined.groupBy("group", "fraction").agg(
        percentile(clamped, list(fractions)).alias("quantiles")
    )
    quantiles = {
        (row.group, row.fraction): row.quantiles[fractions.index(row.fraction)]
        for row in results.collect()
    }
    return {
        name: [quantiles[name, fraction] for fraction in fractions]
        for name in groups
        if (name, fractions[0]) in quantiles
    }
