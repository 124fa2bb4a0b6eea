"""End-to-end credit risk pipeline: preprocess, train, track runs, validate and score requests.

A saved model is a directory with the gradient-boosted `trees` and a single-row `settings` table:
the decision threshold, the feature names, and the one-hot categories of each categorical column.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json_records import parse_json_number, parse_json_object
from tablewright.operators.metrics import DEFAULT_THRESHOLD, binary_metrics
from tablewright.operators.parallelism import run_concurrently, repartition_across_cores
from tablewright.operators.quantiles import column_medians
from tablewright.operators.training import checkpoint_for_training, random_split
from tablewright.sources.folders import (
    find_paths,
    has_quoted_line_breaks,
    resolve_output_dir,
)
from tablewright.sources.schemas import (
    API_REQUESTS,
    APPLICATIONS,
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    TRACKING_EVENTS,
)
from tablewright.sources.stores import TrackedRun
from tablewright.trees.booster import Booster
from tablewright.trees.boosting import Boosting, Fit, boost

# Input values accepted by the credit service. Training data is clipped to the same ranges.
VALID_RANGES = {
    "age": (18, 75),
    "income": (15_000, 300_000),
    "loan_amount": (1_000, 250_000),
    "credit_utilization": (0, 1),
    "late_payments_12m": (0, 15),
}
VALID_CHOICES = {
    "region": ["North", "South", "East", "West"],
    "channel": ["Branch", "Online", "Partner"],
}
DERIVED_FEATURES = ["debt_to_income", "payment_stress", "is_online"]
NUMERIC_FEATURES = [*VALID_RANGES, *DERIVED_FEATURES]

PROCESSED_SCHEMA = """
    application_id bigint, age int, income double, loan_amount double, credit_utilization double,
    late_payments_12m double, region string, channel string, defaulted int,
    debt_to_income double, payment_stress double, is_online int"""

ENDPOINT = "/credit/predict"
RISK_MODEL_PARAMS = Boosting(
    trees=400, max_depth=4, learning_rate=0.05, row_share=0.9, input_share=0.9
)
MODEL_ARTIFACT_PATHS = ("model/trees/nodes", "model/trees/settings", "model/settings")


def with_derived_features(loans: DataFrame) -> DataFrame:
    """Add the `DERIVED_FEATURES`. Shared by training and scoring to avoid training-serving skew."""
    return loans.withColumns(
        {
            "debt_to_income": F.col("loan_amount") / (F.col("income") + 1e-6),
            "payment_stress": F.col("credit_utilization")
            * (1 + F.col("late_payments_12m") / 5),
            "is_online": F.col("channel").eqNullSafe("Online").cast("int"),
        }
    )


def preprocess_applications(applications: DataFrame) -> DataFrame:
    """Clip to the valid ranges, median-impute income and utilisation, and add derived features."""
    clipped_cols = []
    for name, (low, high) in VALID_RANGES.items():
        value = F.col(name)
        clipped_cols.append(
            F.when(F.isnan(value), None)
            .when(value < low, low)
            .when(value > high, high)
            .otherwise(value)
            .alias(name)
        )
    clipped = applications.select(
        "application_id", *clipped_cols, "region", "channel", "defaulted"
    )
    medians = column_medians(clipped, ["income", "credit_utilization"])
    return with_derived_features(clipped.fillna(medians))


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the preprocessed training table as CSV and its data profile as JSON."""
    output_dir = resolve_output_dir(spark, output_dir, "processed", "profile")
    raw = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    processed = preprocess_applications(raw)

    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in processed.columns]
    profile = processed.agg(
        F.count("*").alias("processed_rows"),
        F.avg("defaulted").alias("default_rate"),
        F.struct(*null_counts).alias("null_counts"),
        F.lit(processed.columns).alias("columns"),
    ).select(raw.agg(F.count("*")).scalar().alias("raw_rows"), "*")

    csv_writer = processed.write.options(**CSV_WRITE_OPTIONS)
    write_tasks = [
        lambda: csv_writer.mode("overwrite").csv(f"{output_dir}/processed"),
        lambda: profile.write.mode("overwrite").json(f"{output_dir}/profile"),
    ]
    run_concurrently(spark, write_tasks)
    return processed


def _one_hot_columns(categories: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Build one-hot columns, named by index because a category may not be a valid column name."""
    return {
        f"{name}_{index}": F.col(name).eqNullSafe(value).cast("int")
        for name in VALID_CHOICES
        for index, value in enumerate(categories[name])
    }


class RiskModel(NamedTuple):
    """A trained booster with its one-hot categories and decision threshold."""

    trees: Booster
    categories: Mapping[str, Sequence[str]]
    threshold: float

    def predict(self, loans: DataFrame) -> DataFrame:
        """Add the probability of default `y_proba` and the predicted label `y_pred`.

        One-hot encoding always uses the training categories; an unseen value encodes as all zeros.
        """
        encoded = loans.withColumns(_one_hot_columns(self.categories))
        scored = encoded.select(
            *loans.columns, self.trees.prediction().alias("y_proba")
        )
        return scored.withColumn(
            "y_pred", (F.col("y_proba") >= self.threshold).cast("int")
        )


def fit_and_save(processed: DataFrame, model_dir: str, settings: Boosting) -> DataFrame:
    """Split the labelled applications, fit on the training set and save the model.

    Returns all labelled applications with their `split` and the model's predictions.
    """
    spark = processed.sparkSession
    labelled = processed.filter(F.col("defaulted").isin(0, 1))
    labelled = labelled.withColumnRenamed("defaulted", "y_true")
    loans = checkpoint_for_training(
        random_split(labelled, "application_id", ["y_true"]), "application_id"
    )
    train = loans.filter(F.col("split") == "train")

    category_aggs = [
        F.sort_array(F.collect_set(name)).alias(name) for name in VALID_CHOICES
    ]
    categories = train.agg(*category_aggs).first().asDict()
    one_hot_cols = _one_hot_columns(categories)
    features = [*NUMERIC_FEATURES, *one_hot_cols]
    (trees,) = boost(
        train.withColumns(one_hot_cols), "application_id", features, [Fit(settings)]
    )

    one_hot_names = [
        f"{name}_{value}" for name in VALID_CHOICES for value in categories[name]
    ]
    metadata = {
        "threshold": DEFAULT_THRESHOLD,
        "features": NUMERIC_FEATURES + one_hot_names,
        "categories": categories,
    }
    # Write the settings last so that a partially written model is never treated as complete.
    trees.save(spark, f"{model_dir}/trees")
    settings_df = spark.createDataFrame(pa.Table.from_pylist([metadata]))
    settings_df.write.mode("overwrite").json(f"{model_dir}/settings")
    return RiskModel(trees, categories, DEFAULT_THRESHOLD).predict(loans).checkpoint()


def load_model(spark: SparkSession, model_dir: str) -> RiskModel:
    """Load the model that `fit_and_save` wrote to `model_dir`."""
    if not find_paths(spark, f"{model_dir}/settings/_SUCCESS"):
        raise FileNotFoundError(
            f"There is no model in {model_dir}. Train the model first."
        )
    schema = "categories map<string, array<string>>, threshold double"
    categories, threshold = spark.read.json(f"{model_dir}/settings", schema).first()
    return RiskModel(Booster.load(spark, f"{model_dir}/trees"), categories, threshold)


def train_on_processed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Boosting = RISK_MODEL_PARAMS,
) -> DataFrame:
    """Train on the table that `prepare_features` wrote to `input_dir`.

    Writes the model with its feature names and threshold, the test rows with their
    predictions as CSV, and the test metrics as JSON.
    """
    if not find_paths(spark, f"{input_dir}/processed"):
        raise FileNotFoundError(
            f"{input_dir}/processed is absent. Prepare the features first."
        )
    output_dir = resolve_output_dir(
        spark, output_dir, *MODEL_ARTIFACT_PATHS, "test_predictions", "metrics"
    )
    path = f"{input_dir}/processed"
    processed = spark.read.options(**CSV_READ_OPTIONS).csv(
        path, PROCESSED_SCHEMA, multiLine=has_quoted_line_breaks(spark, path)
    )

    predictions = fit_and_save(processed, f"{output_dir}/model", settings)
    test = predictions.filter(F.col("split") == "test")
    test.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        f"{output_dir}/test_predictions"
    )

    split_counts = dict(predictions.groupBy("split").count().collect())
    features = spark.read.json(f"{output_dir}/model/settings").first().features
    binary_metrics(test).select(
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.col("roc_auc").alias("auc"),
        F.lit(split_counts.get("train", 0)).alias("train_rows"),
        F.lit(split_counts.get("test", 0)).alias("test_rows"),
        F.lit(len(features)).alias("n_features"),
    ).write.mode("overwrite").json(f"{output_dir}/metrics")
    return predictions.select("application_id", "y_true", "split", "y_proba", "y_pred")


def train_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = RISK_MODEL_PARAMS,
) -> DataFrame:
    """Preprocess the applications, then train and save the credit risk model."""
    output_dir = resolve_output_dir(spark, output_dir)
    prepare_features(spark, data_dir, output_dir)
    return train_on_processed(spark, output_dir, output_dir, settings)


def tracked_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = RISK_MODEL_PARAMS,
) -> DataFrame:
    """Train from raw data, log a new run to the tracking store at `output_dir`, and read it back.

    The run logs its hyperparameters, test metrics, the model, a Markdown summary, and the number
    of test predictions that change when the model is reloaded from the store.
    """
    store_dir = resolve_output_dir(spark, output_dir)
    raw = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )

    with TrackedRun(spark, store_dir, "credit_risk") as run:
        run.log_params(
            {
                "n_estimators": settings.trees,
                "max_depth": settings.max_depth,
                "learning_rate": settings.learning_rate,
                "subsample": settings.row_share,
            }
        )
        with run.artifact("model") as path:
            predictions = fit_and_save(preprocess_applications(raw), path, settings)

        test = predictions.filter(F.col("split") == "test")
        reloaded_model = load_model(spark, f"{store_dir}/artifacts/{run.run_id}/model")
        unscored = test.drop("y_proba").withColumnRenamed("y_pred", "first_pred")
        rescored = reloaded_model.predict(unscored)
        test_metrics = binary_metrics(test).first()
        metrics = {
            "labelled_rows": predictions.count(),
            "accuracy": test_metrics.accuracy,
            "f1": test_metrics.f1,
            "auc": test_metrics.roc_auc,
            "reload_mismatches": rescored.filter(
                F.col("y_pred") != F.col("first_pred")
            ).count(),
        }
        run.log_metrics(metrics)

        metric_lines = [f"- {name}: {value}" for name, value in metrics.items()]
        summary = "\n".join([f"# Credit risk run {run.run_id}", "", *metric_lines])
        with run.artifact("summary.md") as path:
            spark.createDataFrame(pa.table({"text": [summary]})).write.text(path)

    events = spark.read.schema(TRACKING_EVENTS).parquet(
        f"{store_dir}/events/{run.run_id}"
    )
    event_names = [
        "status",
        "n_estimators",
        "max_depth",
        "learning_rate",
        "subsample",
        *metrics,
    ]
    return (
        events.groupBy("run_id")
        .pivot("name", event_names)
        .agg(F.max(F.struct("event_id", "text_value", "num_value")))
        .select(
            "run_id",
            F.col("status.text_value").alias("status"),
            F.col("n_estimators.text_value").cast("int").alias("n_estimators"),
            F.col("max_depth.text_value").cast("int").alias("max_depth"),
            F.col("learning_rate.text_value").cast("double").alias("learning_rate"),
            F.col("subsample.text_value").cast("double").alias("subsample"),
            F.col("labelled_rows.num_value").cast("bigint").alias("labelled_rows"),
            F.col("accuracy.num_value").alias("accuracy"),
            F.col("f1.num_value").alias("f1"),
            F.col("auc.num_value").alias("auc"),
            F.col("reload_mismatches.num_value")
            .cast("bigint")
            .alias("reload_mismatches"),
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse `body` into columns and add `failed_fields` and `accepted`. Invalid fields are null."""
    record = F.col("record")
    field_cols = {
        name: parse_json_number(record[name], low, high, whole=name == "age")
        for name, (low, high) in VALID_RANGES.items()
    }
    for name, choices in VALID_CHOICES.items():
        text = record[name].try_cast("string")
        field_cols[name] = F.when(text.isin(choices), text)
    null_fields = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in field_cols])
    )
    failed_fields = F.when(record.isNull(), F.lit(["body"])).otherwise(null_fields)
    return (
        requests.withColumn("record", parse_json_object("body", list(field_cols)))
        .withColumns(field_cols)
        .withColumn("failed_fields", failed_fields)
        .withColumn("accepted", F.size("failed_fields") == 0)
        .drop("record")
    )


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate credit requests, write them to `accepted` or `quarantine`, and list failed fields."""
    output_dir = resolve_output_dir(
        spark, output_dir, "checked", "accepted", "quarantine"
    )
    requests = spark.read.schema(API_REQUESTS).parquet(
        f"{data_dir}/api_requests.parquet"
    )
    requests = requests.filter(F.col("endpoint") == ENDPOINT)
    distinct_requests = requests.select("request_id", "body").distinct()

    validated = validate_requests(
        repartition_across_cores(distinct_requests, "request_id")
    )
    validated.write.mode("overwrite").parquet(f"{output_dir}/checked")
    results = spark.read.schema(validated.schema).parquet(f"{output_dir}/checked")

    valid = results.filter(F.col("accepted")).select(
        "request_id", *VALID_RANGES, *VALID_CHOICES
    )
    invalid = results.filter(~F.col("accepted")).select(
        "request_id", "body", "failed_fields"
    )
    valid.write.mode("overwrite").parquet(f"{output_dir}/accepted")
    invalid.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return results.select("request_id", "accepted", "failed_fields")


def score_valid_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Return the derived features, `score` and `label` for each valid request."""
    return model.predict(with_derived_features(requests)).select(
        "request_id",
        *DERIVED_FEATURES,
        F.round("y_proba", 4).alias("score"),
        F.when(F.col("y_pred") == 1, "high_risk").otherwise("low_risk").alias("label"),
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score the valid credit requests with the risk model saved in `output_dir`."""
    model = load_model(spark, f"{output_dir}/model")
    request_validation(spark, data_dir, output_dir)
    return score_valid_requests(spark.read.parquet(f"{output_dir}/accepted"), model)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = RISK_MODEL_PARAMS,
) -> DataFrame:
    """Train and save the risk model, then reload it to score the credit requests."""
    output_dir = resolve_output_dir(spark, output_dir, *MODEL_ARTIFACT_PATHS)
    raw = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    fit_and_save(preprocess_applications(raw), f"{output_dir}/model", settings)
    return score_with_saved_model(spark, data_dir, output_dir)
