"""Window functions that stay parallel when one group, or the whole table, is a single series.

A standard window sends each group to one task. `with_ordered_windows` first splits oversized groups
into consecutive slices at sampled boundaries, runs the window per slice, and corrects the results
across slice boundaries:

* cumulative and whole-group aggregates are merged with one partial aggregate row per slice;
* trailing windows get the last few rows of the previous slice as overlap.

A table that passes the `is_small` check is not split. Either way the rows are shuffled once, and
the result does not depend on where the boundaries fall::

    with_ordered_windows(quotes, ["product_id"], ["quoted_at", "quote_id"],
                         row=position(), filled=forward_fill("price"), previous=lagged("price"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.operators.parallelism import is_small, max_rows_per_task

Span = Literal["earlier", "later", "group"]

_POINT_COL = "_point"
_SLICE_COL = "_slice"
_IS_OVERLAP_COL = "_borrowed"
_SAMPLES_PER_SLICE = 16
# Lower boundary of the first slice: a struct whose fields are all null.
_MIN_BOUNDARY_JSON = "{}"
# Boundaries are serialised as JSON, and Spark's default formats would drop their microseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CarryAggregate:
    """An unbounded window aggregate that can be computed from per-slice partial aggregates.

    `reduce` aggregates values in window order, `summarise` aggregates a slice given each row's sort
    key, `merge` combines the result within a slice with the one carried from the other slices, and
    `finish` converts the merged value to the output.
    """

    value: Column
    span: Span
    reduce: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class TrailingWindow:
    """A window expression that looks back at most `reach` rows from the current row."""

    reach: int
    over: Callable[[WindowSpec], Column]


def _null_safe_add(within: Column, carried: Column) -> Column:
    return F.coalesce(within + carried, within, carried)


def _prefer_carried(within: Column, carried: Column) -> Column:
    return F.coalesce(carried, within)


def running_sum(column: str) -> CarryAggregate:
    """Return the cumulative sum within the group, including the current row."""
    return CarryAggregate(
        F.col(column), "earlier", F.sum, lambda v, _: F.sum(v), _null_safe_add
    )


def position() -> CarryAggregate:
    """Return the zero-based row number within the group."""
    return CarryAggregate(
        F.lit(1),
        "earlier",
        F.sum,
        lambda v, _: F.sum(v),
        _null_safe_add,
        lambda count: count - 1,
    )


def group_sum(column: str) -> CarryAggregate:
    """Return the sum over all rows in the group."""
    return CarryAggregate(
        F.col(column), "group", F.sum, lambda v, _: F.sum(v), _prefer_carried
    )


def group_size() -> CarryAggregate:
    """Return the number of rows in the group."""
    return CarryAggregate(
        F.lit(1), "group", F.sum, lambda v, _: F.sum(v), _prefer_carried
    )


def _nearest_non_null(column: str, span: Span) -> CarryAggregate:
    agg_func = F.max_by if span == "earlier" else F.min_by
    return CarryAggregate(
        F.col(column),
        span,
        partial(F.last, ignorenulls=True),
        lambda v, sort_key: agg_func(v, F.when(v.isNotNull(), sort_key)),
        F.coalesce,
    )


def forward_fill(column: str) -> CarryAggregate:
    """Return the last non-null value at or before the current row."""
    return _nearest_non_null(column, "earlier")


def backward_fill(column: str) -> CarryAggregate:
    """Return the first non-null value at or after the current row."""
    return _nearest_non_null(column, "later")


def lagged(column: str, offset: int = 1) -> TrailingWindow:
    """Return the value `offset` rows before the current row."""
    return TrailingWindow(offset, F.lag(column, offset).over)


def preceding_values(column: str, num_rows: int) -> TrailingWindow:
    """Collect the non-null values of the previous `num_rows` rows into an array, oldest first."""
    return TrailingWindow(
        num_rows,
        lambda window: F.collect_list(column).over(window.rowsBetween(-num_rows, -1)),
    )


def rolling(
    agg_func: Callable[[str], Column],
    column: str,
    window_size: int,
    min_values: int | None = None,
) -> TrailingWindow:
    """Aggregate the last `window_size` rows, including the current row.

    The result is null with fewer than `min_values` non-null values (default: `window_size`).
    """

    def over(window: WindowSpec) -> Column:
        frame = window.rowsBetween(1 - window_size, 0)
        has_min_values = F.count(column).over(frame) >= (
            window_size if min_values is None else min_values
        )
        return F.when(has_min_values, agg_func(column).over(frame))

    return TrailingWindow(window_size - 1, over)


def with_ordered_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: CarryAggregate | TrailingWindow,
) -> DataFrame:
    """Add one window column per output, partitioned by `keys` and ordered by `order`.

    `order` is ascending, nulls first, and must be unique within a group. Without keys the whole
    table is one group. A large input is scanned more than once, so stage it first if it is
    expensive to compute.
    """
    trailing_windows = {
        name: spec for name, spec in outputs.items() if isinstance(spec, TrailingWindow)
    }
    carry_aggs = {
        name: spec for name, spec in outputs.items() if isinstance(spec, CarryAggregate)
    }
    lookback = max((spec.reach for spec in trailing_windows.values()), default=0)

    sliced_df, split_groups_df = _slice(
        df, keys, order, max(lookback, _SAMPLES_PER_SLICE)
    )
    partition_cols = [*keys, _SLICE_COL]
    input_df = sliced_df.withColumn(_IS_OVERLAP_COL, F.lit(False))
    if split_groups_df is not None:
        if lookback:
            input_df = input_df.unionByName(
                _build_overlap_rows(split_groups_df, partition_cols, order, lookback)
            )
        # Repartition explicitly, or an input already partitioned by `keys` keeps its slices together.
        input_df = input_df.repartition(*partition_cols)

    is_original = ~F.col(_IS_OVERLAP_COL)
    window_exprs = {
        name: spec.reduce(F.when(is_original, spec.value)).over(
            _build_window_spec(partition_cols, order, spec.span, 0)
        )
        for name, spec in carry_aggs.items()
    }
    if trailing_windows:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window_exprs |= {
            name: spec.over(window) for name, spec in trailing_windows.items()
        }
    result_df = input_df.withColumns(
        {name: window_exprs[name] for name in outputs}
    ).filter(is_original)

    if split_groups_df is not None and carry_aggs:
        result_df = _carry_across_slices(
            result_df, split_groups_df, keys, order, carry_aggs
        )
    final_exprs = {
        name: spec.finish(F.col(name))
        for name, spec in carry_aggs.items()
        if spec.finish
    }
    return result_df.withColumns(final_exprs).drop(_SLICE_COL, _IS_OVERLAP_COL)


def _slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], stride: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows with a slice ID, and the rows of the groups that were split (or None)."""
    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    keyed_df = df.withColumn(_POINT_COL, F.struct(group_hash.alias("_group"), *order))
    bounds = (
        []
        if is_small(df)
        else _sample_slice_boundaries(keyed_df.select(_POINT_COL), stride)
    )
    if keys and not bounds:
        return df.withColumn(_SLICE_COL, F.lit(0)), None
    sliced_df = _assign_slices(
        keyed_df, [_MIN_BOUNDARY_JSON, *(bound.json for bound in bounds)]
    ).drop(_POINT_COL)
    return sliced_df, (
        sliced_df.filter(group_hash.isin({bound.group for bound in bounds}))
        if bounds
        else None
    )


def _sample_slice_boundaries(sort_keys_df: DataFrame, stride: int) -> list[Row]:
    """Select every `stride`-th sampled sort key of each group that is too large for one task.

    The sample holds about `4 * stride` keys per shuffle partition, regardless of table size.
    Boundaries are actual rows, so a slice between two boundaries has at least `stride` rows.
    """
    total_rows = sort_keys_df.count()
    rows_per_slice = max_rows_per_task(sort_keys_df.sparkSession, total_rows)
    if total_rows <= rows_per_slice:
        return []

    def is_slice_boundary(sort_key: Column, index: Column) -> Column:
        slice_start = F.get("sample", index - stride)
        return (index % stride == 0) & (slice_start["_group"] == sort_key["_group"])

    return (
        sort_keys_df.sample(fraction=min(1.0, stride / rows_per_slice), seed=0)
        .agg(F.sort_array(F.collect_list(_POINT_COL)).alias("sample"))
        .select(F.explode(F.filter("sample", is_slice_boundary)).alias("cut"))
        .select(
            F.col("cut._group").alias("group"),
            F.to_json("cut", _JSON_TIMESTAMP_OPTIONS).alias("json"),
        )
        .collect()
    )


def _assign_slices(df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Set each row's slice ID to the number of `bounds` (sorted, as JSON) at or below its sort key.

    This is a binary search with one projection per step, which keeps it in generated code. The
    bounds are literals, so they are the same for every branch of the plan and every task retry.
    """
    bounds_type = ArrayType(df.schema[_POINT_COL].dataType)
    df = df.withColumn(_SLICE_COL, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints_json = ",".join(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints_json}]"), bounds_type), _SLICE_COL
        )
        slice_bit = F.when(midpoint <= F.col(_POINT_COL), 1).otherwise(0)
        df = df.withColumn(_SLICE_COL, 2 * F.col(_SLICE_COL) + slice_bit)
    return df


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], span: Span, end_offset: int
) -> WindowSpec:
    """Build the window for `span`. Its frame ends at `end_offset` unless it spans the whole group.

    Forward-looking windows use a preceding frame in reverse sort order, because Spark takes
    quadratic time for a frame that runs from the current row to the end of the partition.
    """
    direction = F.desc if span == "later" else F.asc
    frame_end = Window.unboundedFollowing if span == "group" else end_offset
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _build_overlap_rows(
    split_groups_df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    lookback: int,
) -> DataFrame:
    reverse_row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*map(F.desc, order))
    )
    return (
        split_groups_df.withColumn("_from_end", reverse_row_number)
        .filter(F.col("_from_end") <= lookback)
        .drop("_from_end")
        .withColumns({_SLICE_COL: F.col(_SLICE_COL) + 1, _IS_OVERLAP_COL: F.lit(True)})
    )


def _carry_across_slices(
    result_df: DataFrame,
    split_groups_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry_aggs: dict[str, CarryAggregate],
) -> DataFrame:
    carry_cols = {name: f"_carry_{name}" for name in carry_aggs}
    # Structs compare equal even where their fields are null, which makes the join key null-safe.
    group_key = F.struct(*keys) if keys else F.lit(0)
    sort_key = F.struct(*order)
    partials_df = split_groups_df.groupBy(group_key.alias("_group"), _SLICE_COL).agg(
        *[
            spec.summarise(spec.value, sort_key).alias(carry_cols[name])
            for name, spec in carry_aggs.items()
        ]
    )
    carry_df = partials_df.withColumns(
        {
            column: spec.reduce(F.col(column)).over(
                _build_window_spec(["_group"], [_SLICE_COL], spec.span, -1)
            )
            for column, spec in zip(carry_cols.values(), carry_aggs.values())
        }
    )
    # Safe to broadcast: at most two rows per boundary and four boundaries per shuffle partition.
    return (
        result_df.withColumn("_group", group_key)
        .join(F.broadcast(carry_df), ["_group", _SLICE_COL], "left")
        .withColumns(
            {
                name: spec.merge(F.col(name), F.col(carry_cols[name]))
                for name, spec in carry_aggs.items()
            }
        )
        .select(*result_df.columns)
    )
