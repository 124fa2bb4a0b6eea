"""Sample moments that follow the conventions of descriptive statistics.

Spark's `skewness` and `kurtosis` compute population statistics. In addition, merging the partial
moments of a constant column can leave a floating-point error, which then inflates z-scores and
skewness. The aggregates here are bias-corrected and return exactly 0 for a constant column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _guard_degenerate_sample(
    statistic: Column, column: str, fewest_values: int
) -> Column:
    return (
        F.when(F.count(column) < fewest_values, None)
        .when(F.min(column) == F.max(column), 0.0)
        .otherwise(statistic)
    )


def sample_std(column: str) -> Column:
    """Return the standard deviation with divisor n - 1, or null for fewer than two values."""
    return _guard_degenerate_sample(F.stddev_samp(column), column, fewest_values=2)


def sample_skewness(column: str) -> Column:
    """Return the bias-corrected skewness G1, or null for fewer than three values."""
    n = F.count(column).cast("double")
    correction = F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return _guard_degenerate_sample(
        F.skewness(column) * correction, column, fewest_values=3
    )


def sample_kurtosis(column: str) -> Column:
    """Return the bias-corrected excess kurtosis G2, or null for fewer than four values."""
    n = F.count(column).cast("double")
    correction = F.try_divide(n - 1, (n - 2) * (n - 3))
    return _guard_degenerate_sample(
        ((n + 1) * F.kurtosis(column) + 6) * correction, column, fewest_values=4
    )
