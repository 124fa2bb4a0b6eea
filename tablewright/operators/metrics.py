"""Compute evaluation metrics as DataFrames, for any number of models at once.

Inputs hold the label in `y_true` and the prediction in `y_proba` (the probability of class 1),
`y_pred` (a class) or `predicted` (a numeric value). The `keys` columns identify each model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import group_sum, with_ordered_windows, running_sum
from tablewright.operators.parallelism import stage_if_large

DEFAULT_THRESHOLD = 0.5


def score_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and PR curve points, with one row per distinct score (`threshold`).

    `ones` and `zeros` count the rows with exactly that score, `tp` and `fp` count those at or
    above it, and `positives` and `negatives` are the class totals.
    """
    counts = (
        predictions.groupBy(*keys, F.col("y_proba").alias("threshold"))
        .agg(
            F.count_if(F.col("y_true") == 1).alias("ones"),
            F.count_if(F.col("y_true") == 0).alias("zeros"),
        )
        .withColumn("falling", -F.col("threshold"))
    )
    return with_ordered_windows(
        stage_if_large(counts),
        keys,
        ["falling"],
        tp=running_sum("ones"),
        fp=running_sum("zeros"),
        positives=group_sum("ones"),
        negatives=group_sum("zeros"),
    ).drop("falling")


def binary_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, derived metrics, and exact ROC AUC, PR AUC and average precision.

    Precision, recall and F1 are 0 on division by zero. The areas are null if only one class occurs.
    """
    ones = F.col("ones")
    zeros = F.col("zeros")
    negatives = F.col("negatives")
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    tn = F.col("tn")
    is_predicted_positive = F.col("threshold") >= threshold

    # Each area is the curve height at a row's score, averaged over the positive rows.
    precision = tp / (tp + fp)
    prev_precision = F.coalesce(
        F.try_divide(tp - ones, tp + fp - ones - zeros), F.lit(1.0)
    )
    curve_heights = {
        "roc_auc": F.try_divide(negatives - fp + zeros / 2, negatives),
        "pr_auc": (precision + prev_precision) / 2,
        "average_precision": precision,
    }
    areas = [
        F.when(F.sum(zeros) > 0, F.try_divide(F.sum(ones * height), F.sum(ones))).alias(
            name
        )
        for name, height in curve_heights.items()
    ]
    totals = (
        score_curve(predictions, keys)
        .groupBy(*keys)
        .agg(
            F.sum(F.when(is_predicted_positive, ones)).alias("tp"),
            F.sum(F.when(is_predicted_positive, zeros)).alias("fp"),
            F.sum(F.when(~is_predicted_positive, ones)).alias("fn"),
            F.sum(F.when(~is_predicted_positive, zeros)).alias("tn"),
            *areas,
        )
        .fillna(0, ["tp", "fp", "fn", "tn"])
    )
    return totals.select(
        *keys,
        tp,
        fp,
        fn,
        tn,
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        *curve_heights,
    ).fillna(0, ["precision", "recall", "f1"])


def class_metrics(
    predictions: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute the confusion matrix row, precision, recall and F1 per model and zero-based class.

    Model-level `accuracy`, `macro_f1` and mean input `loss` are repeated on each of a model's rows.
    Division by zero yields 0.
    """
    y_true, y_pred = F.col("y_true"), F.col("y_pred")
    cell_counts = F.collect_list(F.struct(y_true * n_classes + y_pred, "n"))
    model_stats = (
        predictions.groupBy(*keys, "y_true", "y_pred")
        .agg(F.count("*").alias("n"), F.sum("loss").alias("loss"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(cell_counts).alias("cells"),
            (F.sum(F.when(y_true == y_pred, F.col("n"))) / F.sum("n")).alias(
                "accuracy"
            ),
            (F.sum("loss") / F.sum("n")).alias("loss"),
        )
    )

    def get_count(actual: Column, predicted: Column) -> Column:
        return F.coalesce(
            F.try_element_at("cells", actual * n_classes + predicted), F.lit(0)
        )

    class_ids = F.sequence(F.lit(0), F.lit(n_classes - 1))
    class_id = F.col("class_id")
    zero = F.lit(0).cast("bigint")
    class_counts = model_stats.withColumn("class_id", F.explode(class_ids)).withColumns(
        {
            "confusion": F.transform(
                class_ids, lambda other: get_count(class_id, other)
            ),
            "hits": get_count(class_id, class_id),
            "support": F.aggregate(
                class_ids, zero, lambda acc, other: acc + get_count(class_id, other)
            ),
            "claimed": F.aggregate(
                class_ids, zero, lambda acc, other: acc + get_count(other, class_id)
            ),
        }
    )

    tp = F.col("hits")
    support = F.greatest("support", F.lit(1))
    f1 = 2 * tp / F.greatest(F.col("support") + F.col("claimed"), F.lit(1))
    return class_counts.select(
        *keys,
        "class_id",
        "support",
        "confusion",
        F.transform("confusion", lambda n: n / support).alias("confusion_share"),
        (tp / F.greatest("claimed", F.lit(1))).alias("precision"),
        (tp / support).alias("recall"),
        f1.alias("f1"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.avg(f1).over(Window.partitionBy(*keys)).alias("macro_f1"),
        "loss",
    )


def regression_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `mae`, `mse`, `rmse`, `r2` and `mape`. MAPE excludes rows whose label is 0."""
    error = F.col("predicted") - F.col("y_true")
    mse = F.avg(error * error)
    has_label_variance = F.min("y_true") < F.max("y_true")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(has_label_variance, 1 - F.try_divide(mse, F.var_pop("y_true"))).alias(
            "r2"
        ),
        (100 * F.avg(F.abs(F.try_divide(error, "y_true")))).alias("mape"),
    )
