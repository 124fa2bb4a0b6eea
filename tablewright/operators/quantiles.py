"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` buffer a group's distinct values in the memory of one task.
This module instead counts each value, computes cumulative counts in value order with sliced
windows, and uses them to look up the value at the target rank.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordered import group_sum, with_ordered_windows, running_sum
from tablewright.operators.parallelism import is_small, stage_if_large

# A sketch's relative rank error is at most 1 / accuracy. A bracket extends ten times as far on each
# side, so with at least `_SKETCH_ACCURACY` rows it contains both values around the true quantile.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 10 / _SKETCH_ACCURACY


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return one row of counts per group and distinct non-null `value` of a column.

    `n` is the value's row count, `through` the cumulative count up to and including that value,
    and `size` the group's total non-null count.
    """
    counts_df = stage_if_large(
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return with_ordered_windows(
        counts_df, keys, ["value"], through=running_sum("n"), size=group_sum("n")
    )


def linear_quantile(probability: float) -> Column:
    """Aggregate the output of `cumulative_value_counts` to a linearly interpolated quantile."""
    rank = (F.col("size") - 1) * float(probability)
    value = F.col("value").cast("double")
    lower = F.min(F.when(F.col("through") > F.floor(rank), value))
    upper = F.min(F.when(F.col("through") > F.ceil(rank), value))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, and one quantile column per named probability."""
    quantiles = [
        linear_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_value_counts(df, keys, column).groupBy(*keys).agg(*quantiles)


def _clamp_to_brackets(
    finite_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Clamp values outside the brackets around the requested quantiles to a bracket boundary.

    Clamping preserves order, so the quantiles stay exact. Only a few thousandths of the distinct
    values remain to be shuffled and sorted, at the cost of one pass to build a quantile sketch.
    """
    bracket_probabilities = [
        min(max(probability + offset, 0.0), 1.0)
        for probability in sorted(probabilities)
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketches = [
        F.struct(
            F.count(name),
            F.percentile_approx(name, bracket_probabilities, _SKETCH_ACCURACY),
        )
        for name in finite_df.columns
    ]
    clamped_cols = {}
    for name, (count, bounds) in zip(
        finite_df.columns, finite_df.agg(*sketches).first()
    ):
        if count >= _SKETCH_ACCURACY:
            value = F.col(name)
            clamp_expr = F.when(value.isNull(), None)
            for lower, upper in zip(bounds[::2], bounds[1::2]):
                clamp_expr = clamp_expr.when(
                    value <= upper, F.greatest(value, F.lit(lower))
                )
            clamped_cols[name] = clamp_expr.otherwise(bounds[-1])
    return finite_df.withColumns(clamped_cols)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the quantiles of each column's finite values. Each is None if the column has none."""
    doubles_df = df.select(*[F.col(name).cast("double") for name in columns])
    finite_df = doubles_df.withColumns(
        {c: F.when(F.abs(c) < math.inf, F.col(c)) for c in columns}
    )
    if not is_small(finite_df):
        finite_df = _clamp_to_brackets(finite_df, probabilities)
    unpivoted_df = finite_df.unpivot([], list(columns), "column_name", "value")
    named_probabilities = {
        f"q{index}": probability for index, probability in enumerate(probabilities)
    }
    rows = group_quantiles(
        unpivoted_df, ["column_name"], "value", named_probabilities
    ).collect()
    quantiles_by_column = {name: quantiles for name, *quantiles in rows}
    return {
        name: quantiles_by_column.get(name, [None] * len(named_probabilities))
        for name in columns
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the median of each column that has finite values, as a dict suitable for `fillna`."""
    medians = column_quantiles(df, columns, [0.5])
    return {name: median for name, (median,) in medians.items() if median is not None}
