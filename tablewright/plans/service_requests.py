"""Batch jobs on API requests: fixed-formula purchase scoring and calendar field extraction."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json_records import parse_json_number, parse_json_object
from tablewright.operators.parallelism import repartition_across_cores
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import API_REQUESTS

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict_batch"
MAX_BATCH_RECORDS = 200
RECORD_FIELDS = ["age", "income", "vip"]

# The purchase service uses this base in place of e.
LOGISTIC_BASE = 2.71828

TIME_ZONES = {
    "new_york": "America/New_York",
    "los_angeles": "America/Los_Angeles",
    "london": "Europe/London",
    "tokyo": "Asia/Tokyo",
}


def validate_purchase_requests(requests: DataFrame) -> DataFrame:
    """Parse each purchase request into typed `records`, with a rejection `reason` if invalid.

    One invalid record rejects the whole request. Supports batch and streaming DataFrames.
    """

    def parse_record(raw: Column) -> Column:
        """Parse a record, setting invalid fields to null. A missing `vip` defaults to false."""
        vip = (
            F.when(raw.vip.isNull(), False)
            .when(
                F.schema_of_variant(raw.vip) == "BOOLEAN", raw.vip.try_cast("boolean")
            )
            .alias("vip")
        )
        age = parse_json_number(raw.age, 0, 120, whole=True).alias("age")
        return F.struct(
            age, parse_json_number(raw.income, 0, math.inf).alias("income"), vip
        )

    payload = parse_json_object("body", RECORD_FIELDS)
    items = parse_json_object("body", RECORD_FIELDS, listed_under="items")["items"]
    is_single = F.col("endpoint") == SINGLE_ENDPOINT
    records = F.when(is_single, F.transform(F.array(payload), parse_record)).otherwise(
        F.transform(items, parse_record)
    )

    invalid_fields = [
        F.when(F.exists(f"records.{name}", F.isnull), name) for name in RECORD_FIELDS
    ]
    has_valid_size = F.coalesce(F.array_size("records"), F.lit(0)).between(
        1, MAX_BATCH_RECORDS
    )
    reason = (
        F.when(has_valid_size & (F.col("faults") == ""), None)
        .when(payload.isNull(), "the body is not a JSON object")
        .when(
            ~has_valid_size, f"items is not a list of 1 to {MAX_BATCH_RECORDS} records"
        )
        .otherwise(F.concat(F.lit("invalid "), "faults"))
    )
    return (
        requests.withColumn("records", records)
        .withColumn("faults", F.concat_ws(", ", *invalid_fields))
        .select("request_id", "endpoint", "body", "records", reason.alias("reason"))
    )


def score_purchases(validated: DataFrame) -> DataFrame:
    """Return one row per record in the valid requests, with its `probability` and `label`."""
    vip_bonus = F.when(F.col("record.vip"), 0.6).otherwise(0.0)
    log_odds = (
        -3.5 + F.col("record.income") / 50_000 + F.col("record.age") / 80 + vip_bonus
    )
    return (
        validated.filter(F.col("reason").isNull())
        .select("request_id", F.posexplode("records").alias("item_index", "record"))
        .select(
            "request_id",
            "item_index",
            (1 / (1 + F.pow(LOGISTIC_BASE, -log_odds))).alias("probability"),
            F.when(F.round(log_odds, 9) >= 0, "buy")
            .otherwise("not_buy")
            .alias("label"),
        )
    )


def run_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every record in the valid purchase requests, and quarantine invalid requests."""
    output_dir = resolve_output_dir(spark, output_dir, "checked", "quarantine")
    requests = spark.read.schema(API_REQUESTS).parquet(
        f"{data_dir}/api_requests.parquet"
    )
    requests = requests.filter(F.col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT))
    distinct_requests = requests.select("request_id", "endpoint", "body").distinct()

    validated = validate_purchase_requests(
        repartition_across_cores(distinct_requests, "request_id")
    )
    validated.write.mode("overwrite").parquet(f"{output_dir}/checked")
    staged = spark.read.schema(validated.schema).parquet(f"{output_dir}/checked")

    rejected = staged.filter(F.col("reason").isNotNull()).drop("records")
    rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return score_purchases(staged).select(
        "request_id", "item_index", F.round("probability", 4).alias("score"), "label"
    )


def extract_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC calendar fields and local times in `TIME_ZONES` for each distinct request."""
    requests = spark.read.schema(API_REQUESTS).parquet(
        f"{data_dir}/api_requests.parquet"
    )
    received_date = F.col("received_at").cast("date")
    local_times = [
        F.convert_timezone(F.lit("UTC"), F.lit(zone), "received_at").alias(name)
        for name, zone in TIME_ZONES.items()
    ]
    return (
        requests.select("request_id", "received_at")
        .distinct()
        .select(
            "request_id",
            F.year(received_date).alias("cal_year"),
            F.quarter(received_date).alias("cal_quarter"),
            F.month(received_date).alias("cal_month"),
            F.dayofmonth(received_date).alias("cal_day"),
            F.hour("received_at").alias("cal_hour"),
            F.dayofyear(received_date).alias("day_of_year"),
            F.weekofyear(received_date).alias("iso_week"),
            (F.weekday(received_date) + 1).alias("iso_weekday"),
            F.date_format(received_date, "EEEE").alias("day_name"),
            (F.weekday(received_date) >= 5).alias("is_weekend"),
            F.trunc(received_date, "month").alias("month_start"),
            F.trunc(received_date, "week").alias("week_start"),
            *local_times,
        )
    )
