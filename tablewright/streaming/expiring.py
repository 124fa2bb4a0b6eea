"""Streaming jobs that use watermarks to bound their state, so they can run indefinitely.

Each job processes the files available in a directory, appends to its tables and stops. Rerunning
with the same `output_dir` resumes from the checkpoint. The tables use Spark's file sink, which logs
the files committed by each batch, so no rows are lost or duplicated after a crash. Per-batch
metrics are logged and written to `<output_dir>/progress`.
"""

import logging
import math
from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tablewright.operators.quantiles import column_quantiles
from tablewright.sources.folders import find_paths, resolve_output_dir
from tablewright.sources.schemas import API_REQUESTS, SHOP_ORDERS
from tablewright.streaming.jobs import BACKLOG_BATCHES, deduplicate_within_arrow_batches

log = logging.getLogger(__name__)

GRACE_DAYS = 7
RETRY_HORIZON = timedelta(days=7)

DAILY_TOTALS_SCHEMA = (
    "order_date date, product_id bigint, order_rows bigint, units bigint"
)


def _to_event_time(time_col: Column) -> Column:
    """Convert a date or local timestamp to an event time for watermarking.

    Spark's watermark starts at the Unix epoch. Measuring from year 1 instead prevents earlier
    timestamps from being treated as late. The result is independent of the session time zone.
    """
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", origin, time_col.cast("timestamp_ntz"))
    )


def _start_append_query(
    stream: DataFrame, output_dir: str, table_name: str
) -> StreamingQuery:
    checkpoint_dir = f"{output_dir}/checkpoints/{table_name}"
    writer = stream.writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(availableNow=True).start(
        f"{output_dir}/{table_name}", "parquet"
    )


def _report_batch_progress(
    query: StreamingQuery,
    output_dir: str,
    get_metrics: Callable[[StreamingQueryProgress], dict],
) -> None:
    """Log and write metrics for each completed batch until the query terminates."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(1)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
                last_batch_id = progress.batchId
                metrics = get_metrics(progress)
                log.info("Batch %d: %s", last_batch_id, metrics)
                metrics_df = SparkSession.active().createDataFrame(
                    pa.Table.from_pylist([metrics])
                )
                metrics_df.write.mode("ignore").json(
                    f"{output_dir}/progress/batch={last_batch_id}"
                )


def replay_in_order(df: DataFrame, output_dir: str) -> Iterator[str]:
    """Replay a table one `received_at` date range at a time, yielding the glob to stream from.

    The file source orders files by modification time, which is unrelated to the row order of a
    stored table. Each range is therefore written only after the caller has processed the previous
    one. Ranges that were already written are not rewritten on restart.
    """
    day = F.unix_date(F.col("received_at").cast("date"))
    probabilities = [index / BACKLOG_BATCHES for index in range(1, BACKLOG_BATCHES)]
    quantiles = column_quantiles(df.select(day.alias("day")), ["day"], probabilities)[
        "day"
    ]
    bounds = [-math.inf, *sorted(set(quantiles) - {None}), math.inf]
    for index, (lower, upper) in enumerate(zip(bounds, bounds[1:])):
        range_dir = f"{output_dir}/landing/span-{index}"
        if not find_paths(df.sparkSession, f"{range_dir}/_SUCCESS"):
            df.filter((day > lower) & (day <= upper)).write.mode("overwrite").parquet(
                range_dir
            )
        yield f"{output_dir}/landing/span-*"


def _read_open_days(spark: SparkSession, output_dir: str, **options) -> DataFrame:
    """Return the `order_date` of each running total in the state store."""
    state = spark.read.load(
        f"{output_dir}/checkpoints/day_totals", "statestore", **options
    )
    return state.select("key.order_date")


def close_days(
    spark: SparkSession, arrivals: str, output_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Aggregate incoming orders by day and product, finalizing each day after its grace period.

    Orders received more than `grace_days` after their order date are written to `late_orders`.
    A day is written to `day_totals` and evicted from state once an on-time order advances the
    watermark past it. Returns the totals for closed days, along with their late row counts.
    """
    delay_days = F.datediff(F.col("received_at").cast("date"), "order_date")
    orders = spark.readStream.schema(SHOP_ORDERS).parquet(arrivals)
    orders = orders.filter((F.col("quantity") > 0) & (delay_days >= 0))
    totals = (
        orders.filter(delay_days <= grace_days)
        .withColumn("day", _to_event_time(F.col("order_date")))
        .withWatermark("day", f"{grace_days} days")
        .groupBy(F.window("day", "1 day"), "order_date", "product_id")
        .agg(F.count("*").alias("order_rows"), F.sum("quantity").alias("units"))
        .drop("window")
    )

    def get_metrics(progress: StreamingQueryProgress) -> dict:
        (state,) = progress.stateOperators
        return {
            "open_days": _read_open_days(spark, output_dir, batchId=progress.batchId)
            .distinct()
            .count(),
            "open_totals": state.numRowsTotal,
            "closed_totals": state.numRowsRemoved,
            # A closed day can only receive on-time orders if files arrive out of order.
            "missed_totals": state.numRowsDroppedByWatermark,
        }

    _start_append_query(
        orders.filter(delay_days > grace_days), output_dir, "late_orders"
    ).awaitTermination()
    _report_batch_progress(
        _start_append_query(totals, output_dir, "day_totals"), output_dir, get_metrics
    )

    latest_day = F.lit(None).cast("date")
    if find_paths(spark, f"{output_dir}/checkpoints/day_totals/commits/[0-9]*"):
        latest_day = (
            _read_open_days(spark, output_dir).agg(F.max("order_date")).scalar()
        )
    late_orders = (
        spark.read.schema(SHOP_ORDERS)
        .parquet(f"{output_dir}/late_orders")
        .filter(F.datediff(latest_day, "order_date") > grace_days)
        .select("order_date", "product_id", F.lit(1).alias("late_rows"))
    )
    closed_totals = spark.read.schema(DAILY_TOTALS_SCHEMA).parquet(
        f"{output_dir}/day_totals"
    )
    return (
        closed_totals.unionByName(late_orders, allowMissingColumns=True)
        .fillna(0, ["order_rows", "units", "late_rows"])
        .groupBy("order_date", "product_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("units").alias("units"),
            F.try_divide(F.sum("units"), F.sum("order_rows")).alias("avg_quantity"),
            F.sum("late_rows").alias("late_rows"),
        )
    )


def close_sales_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay orders by arrival date and finalize each sales day after a one-week grace period."""
    output_dir = resolve_output_dir(spark, output_dir)
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    for source_path in replay_in_order(orders, output_dir):
        closed_totals = close_days(spark, source_path, output_dir)
    return closed_totals


def archive_requests(
    spark: SparkSession,
    arrivals: str,
    output_dir: str,
    horizon: timedelta = RETRY_HORIZON,
) -> DataFrame:
    """Deduplicate incoming requests and append the first occurrence of each to `requests`.

    Rows may arrive out of order by less than `horizon`; anything later may be dropped. An ID is
    evicted once the watermark passes its event time plus `horizon`, so the state covers twice
    that interval and deduplication never needs to read the output table.
    """
    requests = (
        deduplicate_within_arrow_batches(
            spark.readStream.schema(API_REQUESTS).parquet(arrivals), "request_id"
        )
        .withColumn("moment", _to_event_time(F.col("received_at")))
        .withWatermark("moment", f"{math.ceil(horizon.total_seconds())} seconds")
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("moment")
    )

    def get_metrics(progress: StreamingQueryProgress) -> dict:
        (state,) = progress.stateOperators
        return {
            "rows_read": progress.numInputRows,
            "rows_dropped": progress.numInputRows - state.numRowsUpdated,
            "rows_too_late": state.numRowsDroppedByWatermark,
            "ids_remembered": state.numRowsTotal,
        }

    _report_batch_progress(
        _start_append_query(requests, output_dir, "requests"), output_dir, get_metrics
    )
    return spark.read.schema(API_REQUESTS).parquet(f"{output_dir}/requests")


def request_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay API requests by arrival date and archive each exactly once."""
    output_dir = resolve_output_dir(spark, output_dir)
    requests = spark.read.schema(API_REQUESTS).parquet(
        f"{data_dir}/api_requests.parquet"
    )
    for source_path in replay_in_order(requests, output_dir):
        archive = archive_requests(spark, source_path, output_dir)
    return archive
