"""Tests for salted joins, size thresholds, table staging and concurrent actions."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tablewright.operators.parallelism import (
    run_concurrently,
    salt_hot_keys,
    repartition_across_cores,
    stage_if_large,
)
from tablewright.sources.folders import CHECKPOINT_DIR_KEY
from tests.comparison import assert_rows_equal
from tests.tables import settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed table: about half one hot key, half null keys, and a few other keys."""
    key = F.when(F.col("id") % 100 == 0, F.col("id")).when(F.col("id") % 2 == 0, 7)
    return spark.range(0, 4000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, table, how, large):
    lookup_df = table(
        "key int, name string", (7, "a"), (7, "b"), (100, "c"), (5, "d"), (None, "e")
    )
    salted_df, replicated_df = salt_hot_keys(facts, lookup_df, ["key"])
    joined_df = salted_df.join(replicated_df, ["key", "salt"], how).drop("salt")
    assert_rows_equal(joined_df, facts.join(lookup_df, "key", how).collect())


def test_salting_spreads_hot_key_across_partitions(spark, facts, table, large):
    with settings(spark, SHUFFLE_JOIN_CONF):
        salted_df, lookup_df = salt_hot_keys(
            facts, table("key bigint, name string", (7, "a")), ["key"]
        )
        joined_df = salted_df.join(lookup_df, ["key", "salt"])
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1000


@pytest.mark.parametrize(("rows", "is_broadcast"), [(1000, True), (10**9, False)])
def test_broadcasts_only_below_size_threshold(spark, facts, capsys, rows, is_broadcast):
    with settings(spark, SHUFFLE_JOIN_CONF):
        salted_df, lookup_df = salt_hot_keys(
            facts, spark.range(rows).toDF("key"), ["key"]
        )
        salted_df.join(lookup_df, ["key", "salt"], "left").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_staged_tables_are_written_to_checkpoint_dir(spark, table, large):
    (staged_file,) = stage_if_large(table("a int", (1,))).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in staged_file


@pytest.mark.parametrize(
    ("rows", "is_dealt"), [(10, False), (10**6, True), (10**12, False)]
)
def test_repartitions_only_medium_sized_tables(spark, rows, is_dealt):
    df = spark.range(rows)
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (repartition_across_cores(df, "id") is not df) == (
        is_dealt and has_multiple_cores
    )


def test_actions_run_concurrently_and_preserve_result_order(spark):
    both_started = Barrier(2, timeout=30)

    def wait_at_barrier(name: str) -> str:
        both_started.wait()
        return name

    assert run_concurrently(
        spark, [lambda: wait_at_barrier("a"), lambda: wait_at_barrier("b")]
    ) == ["a", "b"]


def test_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        assert run_concurrently(
            spark, [lambda: sc.getLocalProperty(job_group_key)]
        ) == ["nightly"]
    finally:
        sc.setLocalProperty(job_group_key, None)


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
