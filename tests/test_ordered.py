"""Test sliced windows against native Spark windows and exact quantiles against NumPy."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import ordered, quantiles
from tablewright.operators.ordered import with_ordered_windows
from tests.comparison import assert_rows_equal
from tests.tables import INF, NAN, settings


@pytest.fixture
def series(table):
    """Build a series with two hot keys (one null), small groups, null runs longer than a slice and tied timestamps."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"small{rng.randrange(30)}"]),
            (
                None
                if row_id < 5
                else datetime(2024, 1, 1) + timedelta(microseconds=row_id // 3)
            ),
            row_id,
            None if 200 < row_id < 500 or rng.random() < 0.2 else rng.randrange(100),
        )
        for row_id in range(800)
    ]
    return table(
        "key string, at timestamp_ntz, id int, x int", *rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_windows_match_native_spark_windows(series, keys, any_size):
    actual = with_ordered_windows(
        series,
        keys,
        ["at", "id"],
        position=ordered.position(),
        size=ordered.group_size(),
        running=ordered.running_sum("x"),
        last=ordered.forward_fill("x"),
        next=ordered.backward_fill("x"),
        lagged=ordered.lagged("x", 40),
        mean=ordered.rolling(F.avg, "x", 5, min_values=1),
        before=ordered.preceding_values("x", 3),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected = series.select(
        "*",
        F.row_number().over(window) - 1,
        F.count("*").over(Window.partitionBy(*keys)),
        F.sum("x").over(window),
        F.last("x", True).over(window),
        F.first("x", True).over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.lag("x", 40).over(window),
        F.avg("x").over(window.rowsBetween(-4, 0)),
        F.collect_list("x").over(window.rowsBetween(-3, -1)),
    )
    assert_rows_equal(actual, expected.collect())


def test_skewed_group_in_single_partition_is_redistributed(spark, large):
    df = (
        spark.range(20_000)
        .withColumn("key", F.least("id", F.lit(1)))
        .repartition("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_ordered_windows(
            df, ["key"], ["id"], position=ordered.position()
        )
        partition_stats = indexed_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("position")
        )
        assert max(row[1] for row in partition_stats.collect()) < 7_000


def test_positions_are_exact_with_thousands_of_slices(spark, large):
    df = spark.range(60_000).withColumn("falling", -F.col("id"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        indexed_df = with_ordered_windows(
            df, [], ["falling"], position=ordered.position()
        )
        assert (
            indexed_df.filter(F.col("position") + F.col("id") == 59_999).count()
            == 60_000
        )


def test_rolling_is_null_until_its_window_is_full(table):
    df = table("id int, x int", (1, 100), (2, 120), (3, 110))
    means = with_ordered_windows(df, [], ["id"], mean=ordered.rolling(F.avg, "x", 2))
    assert_rows_equal(means.drop("x"), [(1, None), (2, 110), (3, 115)])


def test_group_quantiles_match_numpy(series, any_size):
    probabilities = {
        "low": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.99,
        "top": 1.0,
    }
    groups = {}
    for row in series.dropna(subset=["x"]).collect():
        groups.setdefault(row.key, []).append(row.x)
    expected = [
        (key, *np.quantile(x, list(probabilities.values())))
        for key, x in groups.items()
    ]
    assert_rows_equal(
        quantiles.group_quantiles(series, ["key"], "x", probabilities), expected
    )


def test_quantiles_are_exact_with_sketch_based_pruning(table, large):
    rng = np.random.default_rng(0)
    continuous = rng.lognormal(size=30_002)
    tied = rng.integers(0, 2, 30_002) * rng.random()
    sparse = np.where(rng.random(30_002) < 0.001, continuous, NAN)
    df = table(
        "a double, b double, c double", *zip(continuous, tied, sparse)
    ).repartition(7)
    probabilities = [0.99, 0.0, 1 / 3, 0.5, 0.5005, 1.0]
    actual = quantiles.column_quantiles(df, ["a", "b", "c"], probabilities)
    for name, values in zip("abc", (continuous, tied, sparse)):
        assert actual[name] == pytest.approx(
            np.nanquantile(values, probabilities), rel=1e-12
        )


def test_medians_ignore_null_and_non_finite_values(table):
    df = table("a double, b double", (1, None), (2, NAN), (INF, None), (None, None))
    assert quantiles.column_medians(df, ["a", "b"]) == {"a": 1.5}
