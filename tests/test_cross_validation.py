"""Tests that concurrent cross-validation fits share cores and receive all their training rows."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.training import cross_validate


class RowCountEstimator(Estimator):
    """Stub estimator that returns the row and partition counts of its training data."""

    def _fit(self, df: DataFrame) -> tuple[int, int]:
        return df.count(), df.rdd.getNumPartitions()


def test_concurrent_fits_coalesce_small_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 300, 1, 4 * n_cores).withColumn("fold", F.col("id") % 3)
    (scores,) = cross_validate(
        [RowCountEstimator()], df, 3, lambda counts, test_df: (*counts, test_df.count())
    )
    assert [(n_train, n_test) for n_train, _, n_test in scores] == [(200, 100)] * 3
    assert all(n_partitions <= n_cores for _, n_partitions, _ in scores)
