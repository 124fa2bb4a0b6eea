"""Streaming credit scoring: validate requests and score them with the latest published model.

Models are published as numbered versions in `<output_dir>/models`. Each micro-batch uses the latest
version, so models can be hot-swapped while the stream runs. Every score records its model version.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.credit_risk import (
    ENDPOINT,
    RISK_MODEL_PARAMS,
    RiskModel,
    validate_requests,
    fit_and_save,
    load_model,
    preprocess_applications,
    score_valid_requests,
)
from tablewright.sources.folders import find_paths, resolve_output_dir
from tablewright.sources.schemas import API_REQUESTS, APPLICATIONS
from tablewright.streaming.jobs import plan_backlog, deduplicate_within_arrow_batches
from tablewright.trees.boosting import Boosting


def get_latest_version(spark: SparkSession, output_dir: str) -> int:
    """Return the latest fully saved model version, or 0 if there is none."""
    markers = find_paths(spark, f"{output_dir}/models/[0-9]*/settings/_SUCCESS")
    return max((int(marker.split("/")[-3]) for marker in markers), default=0)


def publish_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Boosting = RISK_MODEL_PARAMS,
) -> DataFrame:
    """Train the risk model, and save it as the next version for the stream to pick up.

    Returns the labelled applications with the new model's predictions.
    """
    raw = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    version = get_latest_version(spark, output_dir) + 1
    return fit_and_save(
        preprocess_applications(raw), f"{output_dir}/models/{version}", settings
    )


def serve_requests(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Process available credit requests, writing each exactly once to `scores` or `quarantine`.

    Returns one row per request, read back from those two tables.
    """
    if not get_latest_version(spark, output_dir):
        raise FileNotFoundError(
            f"There is no model in {output_dir}/models. Publish one first."
        )
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/api_requests.parquet"
    source_dir, files_per_batch = plan_backlog(
        spark, table_path, API_REQUESTS, output_dir
    )
    requests = (
        spark.readStream.schema(API_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter(F.col("endpoint") == ENDPOINT)
        .select("request_id", "body")
    )
    validated = validate_requests(
        deduplicate_within_arrow_batches(requests, "request_id").dropDuplicates(
            ["request_id"]
        )
    )

    @lru_cache(maxsize=1)
    def get_model(version: int) -> RiskModel:
        return load_model(spark, f"{output_dir}/models/{version}")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        """Write one partition to each table. A replayed batch keeps its committed scores."""
        batch.persist()
        try:
            rejected = batch.filter(~F.col("accepted")).select(
                "request_id", "body", "failed_fields"
            )
            rejected.write.mode("overwrite").parquet(
                f"{output_dir}/quarantine/batch={batch_id}"
            )
            path = f"{output_dir}/scores/batch={batch_id}"
            if not find_paths(spark, f"{path}/_SUCCESS"):
                version = get_latest_version(spark, output_dir)
                scores = score_valid_requests(
                    batch.filter(F.col("accepted")), get_model(version)
                )
                scores = scores.drop("is_online").withColumn(
                    "model_version", F.lit(version)
                )
                scores.write.mode("overwrite").parquet(path)
        finally:
            batch.unpersist()

    query = (
        validated.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    scores = spark.read.parquet(f"{output_dir}/scores").drop("batch")
    rejected = spark.read.parquet(f"{output_dir}/quarantine").select("request_id")
    is_accepted = F.col("model_version").isNotNull().alias("accepted")
    results = scores.unionByName(rejected, allowMissingColumns=True)
    return results.select("request_id", is_accepted, *scores.columns[1:])


def run_credit_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = RISK_MODEL_PARAMS,
) -> DataFrame:
    """Publish an initial risk model if none exists, then score the stream of credit requests."""
    output_dir = resolve_output_dir(spark, output_dir)
    if not get_latest_version(spark, output_dir):
        publish_model(spark, data_dir, output_dir, settings)
    return serve_requests(spark, data_dir, output_dir)
