"""Shared training utilities: reproducible splits, deterministic inputs and cross-validation.

Randomness comes from hashing a row's ID with a seed. `rand` and `randomSplit` depend on how rows
are partitioned, so they change with the file layout and can change when a task is retried.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial
from itertools import product
from typing import TypeVar

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordered import group_size, with_ordered_windows, position
from tablewright.operators.parallelism import (
    max_concurrent_jobs,
    run_concurrently,
    stage_if_large,
)
from tablewright.operators.quantiles import column_medians
from tablewright.sources.folders import get_shared_dir
from tablewright.sources.schemas import NON_FINITE_VALUES

Score = TypeVar("Score")

SEED = 42
NO_TRAINING_ROWS_MESSAGE = "There are no usable labelled rows to train on."

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_SMALL_TASKS = 64


def shuffle(
    df: DataFrame, id_col: str, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add `slot`, a random permutation of 0 to `stratum_size - 1` within each stratum."""
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), *strata, id_col))
    ranked_df = with_ordered_windows(
        hashed_df, strata, ["_lot", id_col], slot=position(), stratum_size=group_size()
    )
    return ranked_df.drop("_lot")


def random_split(
    df: DataFrame,
    id_col: str,
    strata: Sequence[str] = (),
    *,
    test_share: float = 0.2,
    val_share: float = 0.0,
    folds: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` (train, val or test) with exact sizes in every stratum, rounded down.

    `val_share` is a fraction of the non-test rows. If `folds` is set, each non-test row is also
    assigned a cross-validation `fold`.
    """
    row_index = F.col("slot")
    stratum_size = F.col("stratum_size")
    # Use decimal arithmetic: 0.29 of 100 rows is 29, but with doubles it would floor to 28.
    test_size = F.floor(stratum_size * Decimal(str(test_share))).cast("bigint")
    val_size = F.floor((stratum_size - test_size) * Decimal(str(val_share))).cast(
        "bigint"
    )
    split = (
        F.when(row_index < test_size, "test")
        .when(row_index < test_size + val_size, "val")
        .otherwise("train")
    )
    split_df = shuffle(df, id_col, strata, seed).withColumn("split", split)
    if folds:
        split_df = split_df.withColumn(
            "fold", F.when(row_index >= test_size, (row_index % folds).cast("int"))
        )
    return split_df.drop("slot", "stratum_size")


def checkpoint_for_training(
    df: DataFrame, id_col: str, work_per_row: int = 1
) -> DataFrame:
    """Checkpoint rows in a deterministic order, in partitions sized for iterative training.

    A fit scans its input hundreds of times, so upstream steps must not be recomputed when an
    executor is lost. MLlib samples rows by position, so a reproducible model needs a fixed order.
    Partitioning depends only on the data, so the model is the same on any cluster.
    `work_per_row` is how often a pass visits each row, such as the number of trees in a forest.
    """
    num_rows = df.count()
    if not num_rows:
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    num_partitions = max(
        min(math.ceil(num_rows / _MIN_ROWS_PER_TASK), _MAX_SMALL_TASKS),
        math.ceil(num_rows * work_per_row / _MAX_ROWS_PER_TASK),
    )
    get_shared_dir(df.sparkSession)
    return (
        df.repartition(num_partitions, id_col).sortWithinPartitions(id_col).checkpoint()
    )


def assemble_features(
    split_df: DataFrame, id_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Replace the numeric `input_cols` with a `features` vector and checkpoint for training.

    MLlib does not accept missing values, so they are imputed with the exact median of the train
    split. Every row is kept and can be scored, and there is no leakage from held-out rows.
    """
    doubles_df = split_df.withColumns(
        {name: F.col(name).cast("double") for name in input_cols}
    )
    finite_df = stage_if_large(
        doubles_df.replace(NON_FINITE_VALUES, None, list(input_cols))
    )
    medians = column_medians(finite_df.filter(F.col("split") == "train"), input_cols)
    imputed_df = finite_df.fillna(dict.fromkeys(input_cols, 0.0) | medians)
    assembled_df = VectorAssembler(
        inputCols=list(input_cols), outputCol="features"
    ).transform(imputed_df)
    return checkpoint_for_training(assembled_df.drop(*input_cols), id_col)


def partitions_per_fit(spark: SparkSession, num_rows: int, num_fits: int) -> int:
    """Return the number of partitions each fit needs for concurrent fits to use all cores.

    On a small partition, task launch overhead exceeds the cost of a linear model iteration, and a
    hyperparameter search runs thousands of iterations.
    """
    num_cores = spark.sparkContext.defaultParallelism
    concurrent_fits = max(min(num_fits, max_concurrent_jobs(spark)), 1)
    return max(
        math.ceil(2 * num_cores / concurrent_fits),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )


def cross_validate(
    estimators: Sequence[Estimator],
    df: DataFrame,
    folds: int,
    scorer: Callable[[Model, DataFrame], Score],
) -> list[list[Score]]:
    """Return each estimator's score on each `fold`, after training on the remaining folds.

    Unlike MLlib's `CrossValidator`, this runs the folds concurrently and keeps every score.
    """
    df = df.coalesce(
        partitions_per_fit(df.sparkSession, df.count(), len(estimators) * folds)
    )

    def fit_and_score(estimator: Estimator, fold: int) -> Score:
        model = estimator.copy().fit(df.filter(F.col("fold") != fold))
        return scorer(model, df.filter(F.col("fold") == fold))

    trials = [
        partial(fit_and_score, *args) for args in product(estimators, range(folds))
    ]
    scores = run_concurrently(df.sparkSession, trials)
    return [scores[start : start + folds] for start in range(0, len(scores), folds)]
