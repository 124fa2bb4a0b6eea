"""Exact custom aggregations, written by the caller in NumPy, for groups of any size.

A standard grouped UDF processes a whole group in one task. This module counts and ranks a group's
values, then splits them into sorted runs that each fit in a task. One grouped Arrow UDF computes
partial aggregates for each run, and a second combines them per group::

    max_gap = Reducer(
        summarise=lambda run: (run.values[0], run.values[-1], np.diff(run.values).max(initial=0)),
        combine=lambda firsts, lasts, gaps: max([*gaps, *(firsts[1:] - lasts[:-1])]),
    )
    reduce_groups(staff, ["dept"], "salary", {"max_gap": max_gap})
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.parallelism import max_rows_per_task
from tablewright.operators.quantiles import cumulative_value_counts


class Run(NamedTuple):
    """A contiguous range of a group's distinct values, in ascending order."""

    values: np.ndarray
    # For each value, the number of rows in the group with that value and with a smaller value.
    counts: np.ndarray
    rows_below: np.ndarray
    group_rows: int


class Reducer(NamedTuple):
    """A two-phase aggregation.

    `summarise` computes a fixed number of partial aggregates for a run. `combine` receives one array
    per partial aggregate, with an entry per run in ascending order, and returns the group's result.
    """

    summarise: Callable[[Run], Sequence[float]]
    combine: Callable[..., float | None]


def gini() -> Reducer:
    """Return a reducer for the Gini coefficient: mean absolute difference over twice the mean."""

    def summarise(run: Run) -> tuple[float, float]:
        # In the sum of pairwise differences, a value is added once per smaller row and subtracted
        # once per larger row.
        rows_above = run.group_rows - run.rows_below - run.counts
        weighted_values = run.values * run.counts
        return (
            weighted_values @ (run.rows_below - rows_above) / run.group_rows,
            weighted_values.sum(),
        )

    return Reducer(
        summarise, lambda diffs, sums: diffs.sum() / sums.sum() if sums.sum() else None
    )


def trimmed_mean(trim_fraction: float) -> Reducer:
    """Return a reducer for the mean excluding the lowest and highest `trim_fraction` of the rows.

    The number of rows trimmed from each end is rounded down.
    """
    if not 0 <= trim_fraction < 0.5:
        raise ValueError(
            "The share trimmed at each end must be at least 0 and below a half."
        )

    def summarise(run: Run) -> tuple[float, float]:
        trim_count = math.floor(Fraction(str(trim_fraction)) * run.group_rows)
        start, end = np.clip(
            [run.rows_below, run.rows_below + run.counts],
            trim_count,
            run.group_rows - trim_count,
        )
        return run.values @ (end - start), (end - start).sum()

    return Reducer(summarise, lambda sums, counts: sums.sum() / counts.sum())


def _summarise_run(reducer: Reducer) -> Column:
    @F.arrow_udf("array<double>")
    def summarise(
        values: pa.Array, counts: pa.Array, cum_counts: pa.Array, group_sizes: pa.Array
    ) -> list:
        order = np.argsort(cum_counts.to_numpy())
        values, counts, cum_counts = (
            column.to_numpy()[order] for column in (values, counts, cum_counts)
        )
        run = Run(values, counts, cum_counts - counts, group_sizes[0].as_py())
        return [float(stat) for stat in reducer.summarise(run)]

    return summarise("value", "n", "through", "size")


def _combine_runs(reducer: Reducer, partials_col: Column) -> Column:
    @F.arrow_udf("double")
    def combine(run_ids: pa.Array, partials: pa.Array) -> float:
        result = reducer.combine(
            *np.array(partials.to_pylist())[np.argsort(run_ids.to_numpy())].T
        )
        return None if result is None else float(result)

    return combine("run", partials_col)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], column: str, reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Aggregate a numeric column by group, returning the keys, count `n` and each reducer's result.

    Nulls and NaNs are ignored, and groups with no other values are omitted. A null key forms its
    own group.
    """
    if not reducers:
        raise ValueError("Name at least one reducer.")
    value_col = F.nanvl(F.col(column).cast("double"), F.lit(None)).alias("amount")
    values_df = df.select(F.struct(*keys).alias("group"), value_col)
    counts_df = cumulative_value_counts(values_df, ["group"], "amount")
    run_id = F.floor(
        (F.col("through") - F.col("n")) / max_rows_per_task(df.sparkSession, 0)
    )

    reducers_by_alias = {
        f"summary_{index}": reducer for index, reducer in enumerate(reducers.values())
    }
    partials_df = counts_df.groupBy("group", "size", run_id.alias("run")).agg(
        *[
            _summarise_run(reducer).alias(alias)
            for alias, reducer in reducers_by_alias.items()
        ]
    )
    result_df = partials_df.groupBy("group", "size").agg(
        *[
            _combine_runs(reducer, F.col(alias)).alias(alias)
            for alias, reducer in reducers_by_alias.items()
        ]
    )
    return result_df.select("group.*", F.col("size"), *reducers_by_alias).toDF(
        *keys, "n", *reducers
    )
