"""Model evaluation from stored test outputs: binary probabilities and ten-class logits."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.statistics import sample_std
from tablewright.operators.metrics import (
    DEFAULT_THRESHOLD,
    binary_metrics,
    class_metrics,
    score_curve,
)
from tablewright.operators.ordered import with_ordered_windows, position
from tablewright.sources.folders import (
    find_paths,
    has_quoted_line_breaks,
    resolve_output_dir,
    create_scratch_dir,
)
from tablewright.sources.schemas import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    MODEL_OUTPUTS,
    NON_FINITE_VALUES,
)

PREDICTIONS_EXPORT_SCHEMA = (
    "output_id bigint, model_name string, y_true int, y_proba double"
)

SWEEP_THRESHOLDS = np.linspace(0.05, 0.95, 50).tolist()
CALIBRATION_BINS = 10
MAX_ERROR_EXAMPLES = 5
NUM_CLASSES = 10
TOP_K_CLASSES = 3


def run_binary_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each binary classifier in `<input_dir>/predictions.csv`.

    Writes all metrics, including ROC AUC and PR AUC, as JSON Lines, plus a per-class text report.
    """
    path = f"{input_dir}/predictions.csv"
    if not find_paths(spark, path):
        raise FileNotFoundError(f"Export the predictions to {path} first.")
    output_dir = resolve_output_dir(
        spark, output_dir, "metrics", "classification_report"
    )
    predictions = spark.read.options(**CSV_READ_OPTIONS).csv(
        path, PREDICTIONS_EXPORT_SCHEMA, multiLine=has_quoted_line_breaks(spark, path)
    )

    scores = predictions.filter(
        F.col("y_true").isin(0, 1) & F.col("y_proba").between(0, 1)
    )
    metrics = binary_metrics(scores, ["model_name"])
    metrics.write.mode("overwrite").json(
        f"{output_dir}/metrics", ignoreNullFields=False
    )
    saved_metrics = spark.read.schema(metrics.schema).json(f"{output_dir}/metrics")

    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    tn = F.col("tn")
    lines = [F.col("model_name"), F.lit("class  precision  recall      f1    support")]
    for label, (class_tp, class_fp, class_fn) in enumerate(
        [(tn, fn, fp), (tp, fp, fn)]
    ):
        precision = class_tp / F.greatest(class_tp + class_fp, F.lit(1))
        recall = class_tp / F.greatest(class_tp + class_fn, F.lit(1))
        f1 = 2 * class_tp / F.greatest(2 * class_tp + class_fp + class_fn, F.lit(1))
        row_format = f"{label:5d} %10.4f %7.4f %7.4f %10d"
        lines.append(
            F.format_string(row_format, precision, recall, f1, class_tp + class_fn)
        )
    lines.append(F.format_string("accuracy %.4f\n", "accuracy"))
    report = saved_metrics.sortWithinPartitions("model_name").select(
        F.concat_ws("\n", *lines)
    )
    report.write.mode("overwrite").text(f"{output_dir}/classification_report")
    return saved_metrics


def build_binary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored predictions as CSV and evaluate each binary model from the export."""
    export_dir = create_scratch_dir(spark)
    outputs = spark.read.schema(PREDICTIONS_EXPORT_SCHEMA).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    outputs.write.options(**CSV_WRITE_OPTIONS).csv(f"{export_dir}/predictions.csv")
    return run_binary_report(spark, export_dir, output_dir)


def compute_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    scores = outputs.filter(F.col("y_true").isin(0, 1) & F.col("y_proba").between(0, 1))
    return score_curve(scores, ["model_name"]).select(
        "model_name",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "positives").alias("tpr"),
        F.try_divide("fp", "negatives").alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )


def sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 50 decision thresholds per model and flag the lowest one that maximizes F1.

    Each row is bucketed by the highest threshold it meets (step -1 for none), and the bucket
    counts are cumulatively summed in descending threshold order.
    """
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    scores = outputs.filter(F.col("y_true").isin(0, 1) & F.col("y_proba").between(0, 1))

    last_step = len(SWEEP_THRESHOLDS) - 1
    step_expr = F.when(F.col("y_proba") < SWEEP_THRESHOLDS[0], -1)
    for step, next_threshold in enumerate(SWEEP_THRESHOLDS[1:]):
        step_expr = step_expr.when(F.col("y_proba") < next_threshold, step)
    label_counts = F.struct(
        F.count_if(F.col("y_true") == 1).alias("ones"),
        F.count_if(F.col("y_true") == 0).alias("zeros"),
    )
    counts_by_step = (
        scores.groupBy("model_name", step_expr.otherwise(last_step).alias("step"))
        .agg(label_counts.alias("counts"))
        .groupBy("model_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "counts"))).alias(
                "counts_at"
            )
        )
        .withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(last_step))))
        .select(
            "model_name", "step", F.try_element_at("counts_at", "step").alias("counts")
        )
        .select("model_name", "step", "counts.*")
        .fillna(0, ["ones", "zeros"])
    )

    model_window = Window.partitionBy("model_name")
    cumulative_window = model_window.orderBy(F.desc("step"))
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("positives") - F.col("tp")
    return (
        counts_by_step.withColumns(
            {
                "tp": F.sum("ones").over(cumulative_window),
                "fp": F.sum("zeros").over(cumulative_window),
                "positives": F.sum("ones").over(model_window),
            }
        )
        .filter(F.col("step") >= 0)
        .select(
            "model_name",
            "step",
            F.get(F.lit(SWEEP_THRESHOLDS), "step").alias("threshold"),
            "tp",
            "fp",
            fn.alias("fn"),
            (2 * tp / F.greatest(2 * tp + fp + fn, F.lit(1))).alias("f1"),
        )
        .withColumn(
            "is_best",
            F.row_number().over(model_window.orderBy(F.desc("f1"), "step")) == 1,
        )
    )


def compute_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration statistics in ten right-closed probability bins."""
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    y_proba = F.col("y_proba")
    scores = outputs.filter(F.col("y_true").isin(0, 1) & y_proba.between(0, 1))

    # Count the bin edges below each score to avoid floating-point error in products like 0.3 * 10.
    edges = [index / CALIBRATION_BINS for index in range(1, CALIBRATION_BINS)]
    bin_index = sum((y_proba > edge).cast("int") for edge in edges)
    is_misclassified = (y_proba >= DEFAULT_THRESHOLD).cast("int") != F.col("y_true")
    bin_stats = F.struct(
        F.count("*").alias("n"),
        F.count_if(is_misclassified).alias("errors"),
        F.avg(is_misclassified.cast("int")).alias("error_rate"),
        F.avg("y_true").alias("positive_rate"),
        F.avg(F.greatest(y_proba, 1 - y_proba)).alias("mean_confidence"),
    )
    return (
        scores.groupBy("model_name", bin_index.alias("bin"))
        .agg(bin_stats.alias("figures"))
        .groupBy("model_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "figures"))).alias(
                "figures_of"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(CALIBRATION_BINS - 1))))
        .withColumn("figures", F.try_element_at("figures_of", "bin"))
        .select("model_name", "bin", "figures.*")
        .fillna(0, ["n", "errors"])
    )


def profile_misclassified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics for each model's misclassified samples and list the first few IDs."""
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    scores = outputs.filter(F.col("y_true").isin(0, 1) & F.col("y_proba").between(0, 1))
    misclassified = scores.filter(
        (F.col("y_proba") >= DEFAULT_THRESHOLD).cast("int") != F.col("y_true")
    )

    # Spark applies this limit before the shuffle as well, so no task gets all of a model's errors.
    row_number = F.row_number().over(
        Window.partitionBy("model_name").orderBy("output_id")
    )
    first_errors = (
        misclassified.withColumn("turn", row_number)
        .filter(F.col("turn") <= MAX_ERROR_EXAMPLES)
        .groupBy("model_name")
        .agg(F.sort_array(F.collect_list("output_id")).alias("first_errors"))
    )
    feature_stats = (
        misclassified.unpivot(
            "model_name", ["feature_1", "feature_2"], "feature", "value"
        )
        .replace(NON_FINITE_VALUES, None, ["value"])
        .groupBy("model_name", "feature")
        .agg(
            F.count("*").alias("errors"),
            F.avg("value").alias("mean"),
            sample_std("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return feature_stats.join(first_errors, "model_name").select(
        "model_name",
        "feature",
        "errors",
        "first_errors",
        "mean",
        "std",
        "min_value",
        "max_value",
    )


def align_scores_by_position(
    spark: SparkSession,
    data_dir: str,
    left: str = "churn_boosted",
    right: str = "churn_linear",
) -> DataFrame:
    """Join two models' outputs by row position, since they have no shared join key."""
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    indexed = {}
    for side, model_name in (("left", left), ("right", right)):
        scores = outputs.filter(F.col("model_name") == model_name).select(
            F.col("output_id").alias(f"{side}_id"),
            F.nanvl("y_proba", F.lit(None)).alias(f"{side}_proba"),
        )
        indexed[side] = with_ordered_windows(
            scores, keys=[], order=[f"{side}_id"], row_index=position()
        )
    return indexed["left"].join(indexed["right"], "row_index", "full")


def build_multiclass_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's confusion matrix, per-class metrics, accuracy and loss as JSON Lines."""
    output_dir = resolve_output_dir(spark, output_dir, "class_metrics")
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )

    # Subtract the maximum logit before exponentiating to prevent overflow.
    max_logit = F.col("peak")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    predictions = (
        outputs.filter(
            F.col("y_true").between(0, NUM_CLASSES - 1)
            & (F.size("logits") == NUM_CLASSES)
        )
        .filter(F.forall("logits", lambda logit: F.abs(logit) < math.inf))
        .withColumn("peak", F.array_max("logits").cast("double"))
        .select(
            "model_name",
            "y_true",
            (F.array_position("logits", F.array_max("logits")) - 1)
            .cast("int")
            .alias("y_pred"),
            (max_logit - F.get("logits", "y_true") + F.log(sum_exp)).alias("loss"),
        )
    )
    metrics = class_metrics(predictions, ["model_name"], NUM_CLASSES)
    metrics.write.mode("overwrite").json(f"{output_dir}/class_metrics")
    return spark.read.schema(metrics.schema).json(f"{output_dir}/class_metrics")


def get_top_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's top three classes with their softmax probabilities."""
    outputs = spark.read.schema(MODEL_OUTPUTS).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    max_logit = F.col("peak")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    classes = F.transform(
        "logits",
        lambda logit, index: F.struct((-logit).alias("cost"), index.alias("class_id")),
    )
    top_classes = F.slice(F.sort_array(classes), 1, TOP_K_CLASSES)
    return (
        outputs.filter(F.size("logits") == NUM_CLASSES)
        .filter(F.forall("logits", lambda logit: F.abs(logit) < math.inf))
        .withColumn("peak", F.array_max("logits").cast("double"))
        .withColumn("divisor", sum_exp)
        .select("*", F.posexplode(top_classes).alias("index", "class"))
        .select(
            "output_id",
            (F.col("index") + 1).alias("place"),
            "class.class_id",
            (F.exp(-F.col("class.cost") - max_logit) / F.col("divisor")).alias(
                "probability"
            ),
            (F.col("class.class_id") == F.col("y_true")).alias("is_true"),
        )
    )
