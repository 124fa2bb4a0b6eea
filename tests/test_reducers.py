"""Tests that compare custom reducers with brute force on a group split into many sorted runs."""

import numpy as np
import pytest

from tablewright.operators.reducers import Reducer, gini, reduce_groups, trimmed_mean
from tests.comparison import assert_rows_equal
from tests.tables import NAN

MAX_GAP_REDUCER = Reducer(
    summarise=lambda run: (
        run.values[0],
        run.values[-1],
        np.diff(run.values).max(initial=0),
    ),
    combine=lambda firsts, lasts, gaps: max([*gaps, *(firsts[1:] - lasts[:-1])]),
)
MAX_RUN_LENGTH_REDUCER = Reducer(lambda run: [len(run.values)], max)


@pytest.fixture
def groups() -> dict:
    rng = np.random.default_rng(0)
    hot_key_values = np.append(rng.integers(1, 400, 1500), [2**31 - 1] * 3)
    return {
        "hot": hot_key_values,
        None: rng.integers(1, 4, 29),
        "equal": np.full(12, 5),
        "one": np.array([7]),
    }


def create_groups_df(table, groups: dict):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    return table(
        "size string, n double", *rows, ("hot", NAN), ("none", None)
    ).repartition(5)


def test_statistics_match_brute_force(table, groups, any_size):
    reducers = {"gini": gini(), "value": trimmed_mean(0.1), "run": MAX_GAP_REDUCER}
    expected = []
    for key, values in groups.items():
        n, sorted_values = len(values), np.sort(values)
        expected_gini = np.abs(values[:, None] - values).sum() / (2 * n * values.sum())
        expected_mean = sorted_values[n // 10 : n - n // 10].mean()
        max_gap = np.diff(sorted_values).max(initial=0)
        expected.append((key, n, expected_gini, expected_mean, float(max_gap)))
    assert_rows_equal(
        reduce_groups(create_groups_df(table, groups), ["size"], "n", reducers),
        expected,
    )


def test_skewed_group_is_split_into_bounded_runs(table, groups, large):
    result_df = reduce_groups(
        create_groups_df(table, groups),
        ["size"],
        "n",
        {"longest": MAX_RUN_LENGTH_REDUCER},
    )
    assert max(row.longest for row in result_df.collect()) <= 20


def test_empty_table(table):
    assert reduce_groups(
        table("key int, x int"), ["key"], "x", {"gini": gini()}
    ).isEmpty()
