"""Streaming jobs that incrementally update stored tables.

Each job processes all available input and then stops. Offsets and state are checkpointed alongside
the outputs, so rerunning with the same `output_dir` resumes the job: new files are processed, and
an interrupted batch is replayed to the sink with the same batch ID.

Results are exact regardless of how late rows or duplicates arrive. To guarantee this, the jobs set
no watermark and retain every key in state. On a cluster, use the RocksDB state store.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.statistics import sample_std
from tablewright.operators.parallelism import is_small
from tablewright.plans.raw_feeds import LOG_TIMESTAMP_PATTERN
from tablewright.plans.sales import REPORT_DATE
from tablewright.plans.service_requests import (
    BATCH_ENDPOINT,
    SINGLE_ENDPOINT,
    validate_purchase_requests,
    score_purchases,
)
from tablewright.sources.folders import find_paths, resolve_output_dir
from tablewright.sources.schemas import (
    API_REQUESTS,
    EMPLOYEES,
    PRICE_HISTORY,
    RAW_LINES,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    TRACKING_EVENTS,
)
from tablewright.sources.stores import UpsertTable

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

REQUEST_LOG_PATTERN = (
    r"\[REQ\] method=([^ ]+) path=([^ ]+) status=(\d{3}) latency_ms=(\d+(?:\.\d+)?)\z"
)
LATENCY_SKETCH_ACCURACY = 1000
RUN_EVENT_KINDS = ["status", "param", "tag", "artifact", "metric"]


def plan_backlog(
    spark: SparkSession, table_path: str, schema: str, output_dir: str
) -> tuple[str, int]:
    """Return the source directory and number of files per batch for streaming a table's backlog.

    A directory is streamed in place. A single file cannot span multiple batches, so the first run
    splits it into several files in `<output_dir>/landing`.
    """
    source_dir = table_path
    df = spark.read.schema(schema).parquet(table_path)
    is_single_file = df.inputFiles() and not find_paths(spark, f"{table_path}/*")
    if is_single_file:
        source_dir = f"{output_dir}/landing"
        if not find_paths(spark, f"{source_dir}/_SUCCESS"):
            rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(source_dir)
        df = spark.read.schema(schema).parquet(source_dir)
    files_per_batch = math.ceil(len(df.inputFiles()) / BACKLOG_BATCHES)
    return source_dir, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)


def deduplicate_within_arrow_batches(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows by `id_col` within each Arrow batch.

    Streaming `dropDuplicates` shuffles every duplicate, so a retry storm would overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_col].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def stream_monthly_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain order counts and units per month and category, deduplicating by order ID."""
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/shop_orders.parquet"
    source_dir, files_per_batch = plan_backlog(
        spark, table_path, SHOP_ORDERS, output_dir
    )
    incoming_orders = (
        spark.readStream.schema(SHOP_ORDERS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .select("order_id", "product_id", "order_date", "quantity")
    )
    orders = deduplicate_within_arrow_batches(
        incoming_orders, "order_id"
    ).dropDuplicates(["order_id"])

    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )
    category_lookup = products.select("product_id", "category")
    if is_small(category_lookup):
        category_lookup = F.broadcast(category_lookup)
    keys = ["month_start", "category"]
    schema = "month_start date, category string, order_count bigint, units bigint"
    result = UpsertTable(
        spark, f"{output_dir}/result", f"{schema}, avg_quantity double", keys
    )

    def upsert_totals(new_orders: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by month so that popular products do not skew the join.
        batch_totals = (
            new_orders.groupBy(
                F.trunc("order_date", "month").alias("month_start"), "product_id"
            )
            .agg(F.count("*").alias("order_count"), F.sum("quantity").alias("units"))
            .join(category_lookup, "product_id", "left")
            .fillna({"category": "Unknown"})
            .select(*keys, "order_count", "units", F.lit(True).alias("is_new"))
        )
        updated_totals = (
            batch_totals.unionByName(result.current_rows(), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("units").alias("units"),
                (F.sum("units") / F.sum("order_count")).alias("avg_quantity"),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter(F.col("is_new"))
            .drop("is_new")
        )
        result.upsert(updated_totals, batch_id)

    query = (
        orders.writeStream.foreachBatch(upsert_totals)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.current_rows()


def stream_sliding_price_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain price mean and standard deviation per product over 7-day windows sliding daily."""
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/price_history.parquet"
    source_dir, files_per_batch = plan_backlog(
        spark, table_path, PRICE_HISTORY, output_dir
    )
    window_stats = (
        spark.readStream.schema(PRICE_HISTORY)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter(F.abs("price") < math.inf)
        .groupBy("product_id", F.window("quoted_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("n"),
            F.avg("price").alias("mean_price"),
            sample_std("price").alias("std_price"),
        )
        .withColumn("window_start", F.col("window.start").cast("date"))
        .select("product_id", "window_start", "n", "mean_price", "std_price")
    )

    keys = ["product_id", "window_start"]
    result = UpsertTable(spark, f"{output_dir}/result", window_stats.schema, keys)
    query = (
        window_stats.writeStream.outputMode("update")
        .foreachBatch(result.upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.current_rows()


def stream_first_employee_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each employee's first record by `row_no`, regardless of arrival order."""
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/employees.parquet"
    source_dir, files_per_batch = plan_backlog(spark, table_path, EMPLOYEES, output_dir)
    record = F.struct("row_no", "name", "dept", "salary", "rating")
    employees = (
        spark.readStream.schema(EMPLOYEES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .groupBy("emp_id")
        .agg(F.min(record).alias("first"), F.count("*").alias("times_seen"))
        .select("emp_id", "first.*", "times_seen")
    )

    result = UpsertTable(spark, f"{output_dir}/result", employees.schema, ["emp_id"])
    query = (
        employees.writeStream.outputMode("update")
        .foreachBatch(result.upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.current_rows()


def monitor_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly request, error and latency metrics per route; percentiles are approximate."""
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/raw_lines.parquet"
    source_dir, files_per_batch = plan_backlog(spark, table_path, RAW_LINES, output_dir)
    requests = (
        spark.readStream.schema(RAW_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter((F.col("feed") == "app_log") & F.col("line").rlike(REQUEST_LOG_PATTERN))
        .select(
            F.regexp_substr("line", F.lit(LOG_TIMESTAMP_PATTERN))
            .try_cast("timestamp_ntz")
            .alias("logged_at"),
            F.regexp_extract("line", REQUEST_LOG_PATTERN, 1).alias("method"),
            F.regexp_extract("line", REQUEST_LOG_PATTERN, 2).alias("path"),
            F.regexp_extract("line", REQUEST_LOG_PATTERN, 3)
            .try_cast("int")
            .alias("status"),
            F.regexp_extract("line", REQUEST_LOG_PATTERN, 4)
            .try_cast("double")
            .alias("latency_ms"),
        )
        .filter(F.col("logged_at").isNotNull())
    )

    # Avoid `date_trunc`, which depends on the session time zone and its daylight saving gaps.
    offset_in_hour = F.make_dt_interval(
        mins=F.minute("logged_at"), secs=F.second("logged_at")
    )
    hour_start = (F.col("logged_at") - offset_in_hour).alias("hour_start")
    percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.95], LATENCY_SKETCH_ACCURACY
    )
    route_stats = requests.groupBy(hour_start, "method", "path").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.avg("latency_ms").alias("avg_ms"),
        F.max("latency_ms").alias("max_ms"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p95_ms"),
    )

    keys = ["hour_start", "method", "path"]
    result = UpsertTable(spark, f"{output_dir}/result", route_stats.schema, keys)
    query = (
        route_stats.writeStream.outputMode("update")
        .foreachBatch(result.upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.current_rows()


def upsert_run_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest status, params, tags, artifacts and metrics for each training run."""
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/tracking_events.parquet"
    source_dir, files_per_batch = plan_backlog(
        spark, table_path, TRACKING_EVENTS, output_dir
    )
    events = (
        spark.readStream.schema(TRACKING_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter(F.col("kind").isin(RUN_EVENT_KINDS))
        .withColumn("num_value", F.nanvl("num_value", F.lit(None)))
    )

    # Order metrics by step, then timestamp; order other event kinds by timestamp.
    keys = ["experiment", "run_id", "kind", "name"]
    metric_step = F.when(F.col("kind") == "metric", F.col("step")).alias("metric_step")
    event = F.struct(
        metric_step, "logged_at", "event_id", "text_value", "num_value", "step"
    )
    latest_events = (
        deduplicate_within_arrow_batches(events, "event_id")
        .dropDuplicates(["event_id"])
        .groupBy(*keys)
        .agg(F.max(event).alias("event"), F.count("*").alias("n_events"))
        .select(*keys, "event.*", "n_events")
        .select(
            *keys,
            "event_id",
            "logged_at",
            "text_value",
            "num_value",
            "step",
            "n_events",
        )
    )

    result = UpsertTable(spark, f"{output_dir}/result", latest_events.schema, keys)
    query = (
        latest_events.writeStream.outputMode("update")
        .foreachBatch(result.upsert)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.current_rows()


def stream_request_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming purchase requests, writing each exactly once to `scores` or `quarantine`.

    Returns one row per request, read back from those two tables.
    """
    output_dir = resolve_output_dir(spark, output_dir, "landing")
    table_path = f"{data_dir}/api_requests.parquet"
    source_dir, files_per_batch = plan_backlog(
        spark, table_path, API_REQUESTS, output_dir
    )
    incoming_requests = (
        spark.readStream.schema(API_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .filter(F.col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT))
        .select("request_id", "endpoint", "body")
    )
    requests = deduplicate_within_arrow_batches(
        incoming_requests, "request_id"
    ).dropDuplicates(["request_id"])
    validated_requests = validate_purchase_requests(requests)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write one partition to each table. A retried batch overwrites its own partitions."""
        batch_df.persist()
        try:
            scores = score_purchases(batch_df)
            scores.write.mode("overwrite").parquet(
                f"{output_dir}/scores/batch={batch_id}"
            )
            invalid_requests = batch_df.filter(F.col("reason").isNotNull()).drop(
                "records"
            )
            invalid_requests.write.mode("overwrite").parquet(
                f"{output_dir}/quarantine/batch={batch_id}"
            )
        finally:
            batch_df.unpersist()

    query = (
        validated_requests.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    accepted = spark.read.parquet(f"{output_dir}/scores").withColumn(
        "accepted", F.lit(True)
    )
    rejected = spark.read.parquet(f"{output_dir}/quarantine").withColumn(
        "accepted", F.lit(False)
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("request_id", "accepted")
        .agg(
            F.count("probability").cast("int").alias("n_records"),
            F.count_if(F.col("label") == "buy").cast("int").alias("n_buy"),
            F.avg("probability").alias("mean_score"),
        )
    )
