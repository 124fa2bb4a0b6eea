"""Utilities for balancing executor load: size checks, hot key salting and concurrent actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.folders import create_scratch_dir

T = TypeVar("T")

SMALL_TABLE_BYTES_KEY = "spark.tablewright.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 10 * 1024 * 1024

MIN_TASK_ROWS_KEY = "spark.tablewright.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 50_000

CONCURRENT_JOBS_KEY = "spark.tablewright.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8

_SAMPLES_PER_TASK = 64
_MIN_BYTES_PER_TASK = 256 * 1024
_TYPICAL_ROW_GROUP_BYTES = 16 * 1024 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the optimised plan, which tends to overestimate.

    It is based on input file sizes. Filters and aggregations do not lower it, joins multiply it,
    and an unknown size is treated as very large.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's inputs is too small for skew to matter."""
    max_bytes = int(
        df.sparkSession.conf.get(SMALL_TABLE_BYTES_KEY, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return (
        sum(leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size()))
        <= max_bytes
    )


def max_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows of one key that a task should process.

    This is a quarter of the average shuffle partition, but no less than the configured minimum.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_rows = int(spark.conf.get(MIN_TASK_ROWS_KEY, str(DEFAULT_MIN_TASK_ROWS)))
    return max(min_rows, total_rows // (4 * num_partitions))


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sample_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides of a join to spread hot keys across tasks.

    `df` may be skewed, and `lookup_df` has few rows per key. Hot keys are detected by sampling.
    Their rows are distributed over several salt values, and the matching `lookup_df` rows are
    replicated for each; all other keys get salt 0. Then join on the keys and the salt (inner,
    left, semi or anti)::

        orders, products = salt_hot_keys(orders, products, ["product_id"])
        orders.join(products, ["product_id", "salt"], "left")

    A `lookup_df` within the small-table threshold gets a broadcast hint instead, with no sampling.
    If `df` is expensive to compute, pass a cheaper DataFrame with the same keys as `sample_from`.
    """
    spark = df.sparkSession
    df, lookup_df = df.withColumn("salt", F.lit(0)), lookup_df.withColumn(
        "salt", F.lit(0)
    )
    broadcast_threshold = int(
        spark.conf.get(SMALL_TABLE_BYTES_KEY, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return df, F.broadcast(lookup_df)
    sample_source_df = df if sample_from is None else sample_from
    if is_small(sample_source_df):
        return df, lookup_df

    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    rows_per_task = max_rows_per_task(spark, sample_source_df.count())
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    # A hot key fills a quarter of a partition, so there are at most four per shuffle partition.
    hot_keys = (
        sample_source_df.select(key_hash.alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .agg(
            F.ceil(F.count("*") / (rows_per_task * fraction))
            .cast("int")
            .alias("_salts")
        )
        .filter(F.col("_salts") > 1)
        .toArrow()
    )
    if not len(hot_keys):
        return df, lookup_df

    hot_keys_df = F.broadcast(spark.createDataFrame(hot_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by source partition ID also spreads exact duplicate rows.
    salted_df = (
        df.withColumn("_key", key_hash)
        .join(hot_keys_df, "_key", "left")
        .withColumn("salt", F.spark_partition_id() % num_salts)
    )
    replicated_df = (
        lookup_df.withColumn("_key", key_hash)
        .join(hot_keys_df, "_key", "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return salted_df.drop("_key", "_salts"), replicated_df.drop("_key", "_salts")


def repartition_across_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a medium-sized DataFrame across all cores before expensive per-row work.

    One task reads a whole Parquet row group, so such a table would otherwise use only a few cores.
    A large table has enough row groups for all cores and is returned unchanged. Hash partitioning
    on a `unique_key` is slightly cheaper than round-robin, for which Spark first sorts the rows.
    """
    size_bytes = _estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    has_few_row_groups = size_bytes < num_cores * _TYPICAL_ROW_GROUP_BYTES
    return (
        df.repartition(num_partitions, *unique_key)
        if num_partitions > 1 and has_few_row_groups
        else df
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet so that it can be reused without recomputation.

    The copy in the shared directory survives executor loss. Unlike a checkpoint it also has
    accurate size statistics, so a small aggregate of a large table can qualify for a broadcast.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a DataFrame, unless its inputs are so small that recomputing it is cheaper."""
    return df if is_small(df) else stage(df)


def max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of actions that `run_concurrently` runs at a time."""
    return int(spark.conf.get(CONCURRENT_JOBS_KEY, str(DEFAULT_CONCURRENT_JOBS)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to make use of idle task slots.

    Results are returned in the order of `actions`. The threads inherit job groups and tags,
    and after a failure the actions that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
