"""Per-product price time series: gap filling, rolling statistics, resampling and forecasting.

The data can be heavily skewed, with one product accounting for a large share of the quotes. Jobs
that need every quote in order therefore use `with_ordered_windows`. The resampling jobs first
aggregate to one row per day or month, which bounds the partition size, so plain windows are safe.
"""

import math
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.statistics import sample_std
from tablewright.operators.ordered import (
    lagged,
    forward_fill,
    backward_fill,
    with_ordered_windows,
    position,
    preceding_values,
    rolling,
    running_sum,
)
from tablewright.operators.parallelism import salt_hot_keys, stage_if_large
from tablewright.operators.quantiles import group_quantiles
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import NON_FINITE_VALUES, PRICE_HISTORY

SERIES_KEYS = ["product_id"]
ORDER_COLUMNS = ["quoted_at", "quote_id"]
GRAINS = ["business_day", "week", "month", "quarter"]

HEAD_TAIL_ROWS = 3
BAND_NUM_STDDEVS = 2
BREACH_TOLERANCE = 1e-6
LOOKBACK_STEPS = 10
TRAIN_FRACTION = Decimal("0.8")

# A spike differs from both the previous price and the median by more than this many median steps.
SPIKE_STEPS = 6

_FRIDAY = 4


def get_series_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last quotes of each series, ranked from their respective ends.

    Spark also applies each limit before the shuffle, so even the longest series shuffles only a
    few rows per input partition.
    """
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    product_window = Window.partitionBy("product_id")
    head_rank = F.row_number().over(product_window.orderBy("quoted_at", "quote_id"))
    tail_rank = F.row_number().over(
        product_window.orderBy(F.desc("quoted_at"), F.desc("quote_id"))
    )
    head = quotes.withColumns({"side": F.lit("head"), "place": head_rank})
    tail = quotes.withColumns({"side": F.lit("tail"), "place": tail_rank})
    return head.unionByName(tail).filter(F.col("place") <= HEAD_TAIL_ROWS)


def fill_gaps(quotes: DataFrame) -> DataFrame:
    """Add five columns, each filling null prices with a different strategy.

    `forward` and `backward` are forward and backward fills; `forward_one` fills at most one row.
    `linear` and `nearest` interpolate by row distance, with ties going to the earlier price. Both
    are null before the first non-null price; after the last, `linear` carries it forward.
    """
    numbered = stage_if_large(
        with_ordered_windows(quotes, SERIES_KEYS, ORDER_COLUMNS, row=position())
    )
    observation = F.when(F.col("price").isNotNull(), F.struct("row", "price"))
    with_neighbors = with_ordered_windows(
        numbered.withColumn("known", observation),
        SERIES_KEYS,
        ORDER_COLUMNS,
        before=forward_fill("known"),
        after=backward_fill("known"),
    )

    prev_price = F.col("before.price")
    next_price = F.col("after.price")
    prev_dist = F.col("row") - F.col("before.row")
    next_dist = F.col("after.row") - F.col("row")
    interpolated = prev_price + (next_price - prev_price) * F.try_divide(
        prev_dist, prev_dist + next_dist
    )
    return with_neighbors.select(
        *quotes.columns,
        prev_price.alias("forward"),
        next_price.alias("backward"),
        F.when(prev_dist <= 1, prev_price).alias("forward_one"),
        F.coalesce(interpolated, prev_price).alias("linear"),
        F.when(prev_dist <= next_dist, prev_price)
        .when(prev_dist > next_dist, next_price)
        .alias("nearest"),
    )


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and non-finite prices with each of the `fill_gaps` strategies."""
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    return fill_gaps(quotes.replace(NON_FINITE_VALUES, None, ["price"])).drop(
        "quoted_at", "price"
    )


def compare_fill_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price count, mean and standard deviation per product and fill strategy."""
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    quotes = quotes.replace(NON_FINITE_VALUES, None, ["price"])

    positional_fills = fill_gaps(quotes).select(
        "product_id",
        F.col("price").alias("drop"),
        F.coalesce("forward", "backward").alias("ffill_bfill"),
        F.col("linear").alias("interpolate"),
    )
    medians = stage_if_large(
        group_quantiles(quotes, SERIES_KEYS, "price", {"median": 0.5})
    )
    quotes, medians = salt_hot_keys(quotes, medians, SERIES_KEYS)
    median_fills = quotes.join(medians, ["product_id", "salt"], "left").select(
        "product_id",
        F.lit("median").alias("strategy"),
        F.coalesce("price", "median").alias("price"),
    )
    return (
        positional_fills.unpivot(SERIES_KEYS, None, "strategy", "price")
        .unionByName(median_fills)
        .groupBy("product_id", "strategy")
        .agg(
            F.count("price").alias("n"),
            F.avg("price").alias("mean"),
            sample_std("price").alias("std"),
        )
    )


def compute_rolling_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each quote's lags, moving averages and volatility bands, plus total breach counts."""
    output_dir = resolve_output_dir(spark, output_dir, "bands", "breaches")
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    rolling_stats = with_ordered_windows(
        quotes.filter(F.abs("price") < math.inf),
        SERIES_KEYS,
        ORDER_COLUMNS,
        lag1=lagged("price", 1),
        lag7=lagged("price", 7),
        ma7=rolling(F.avg, "price", 7),
        ma30=rolling(F.avg, "price", 30),
        std30=rolling(F.stddev_samp, "price", 30),
        total=running_sum("price"),
        row=position(),
    )

    price = F.col("price")
    half_width = BAND_NUM_STDDEVS * F.col("std30")
    upper = F.col("ma30") + half_width
    lower = F.col("ma30") - half_width
    breach = (
        F.when(price - upper > BREACH_TOLERANCE, "above")
        .when(lower - price > BREACH_TOLERANCE, "below")
        .when(half_width.isNotNull(), "inside")
    )
    bands = rolling_stats.select(
        "quote_id",
        "product_id",
        "lag1",
        "lag7",
        (F.try_divide(price, "lag1") - 1).alias("change1"),
        "ma7",
        "ma30",
        "std30",
        (F.col("total") / (F.col("row") + 1)).alias("running_mean"),
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        breach.alias("breach"),
    )
    bands.write.mode("overwrite").parquet(f"{output_dir}/bands")

    stored_bands = spark.read.schema(bands.schema).parquet(f"{output_dir}/bands")
    stored_bands.agg(
        F.count_if(F.col("breach") == "above").alias("above"),
        F.count_if(F.col("breach") == "below").alias("below"),
    ).write.mode("overwrite").json(f"{output_dir}/breaches")
    return stored_bands


def resample_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series by business day, week, month and quarter, keeping empty periods."""
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    daily_stats = (
        quotes.filter(F.abs("price") < math.inf)
        .groupBy("product_id", F.col("quoted_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.max_by("price", F.struct(*ORDER_COLUMNS)).alias("close"),
        )
    )

    def get_period_label(day: Column) -> Column:
        """Return the period end date; at business-day grain, weekends roll back to Friday."""
        grain = F.col("grain")
        days_past_friday = F.greatest(F.weekday(day) - _FRIDAY, F.lit(0))
        return (
            F.when(grain == "business_day", F.date_sub(day, days_past_friday))
            .when(grain == "week", F.date_add(F.trunc(day, "week"), 6))
            .when(grain == "month", F.last_day(day))
            .when(
                grain == "quarter", F.last_day(F.add_months(F.trunc(day, "quarter"), 2))
            )
        )

    period_stats = F.struct(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean_price"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        F.max_by("close", "day").alias("last_price"),
    )
    periods = (
        # One shuffle by product serves both the aggregation and the window below.
        daily_stats.repartition("product_id")
        .withColumn("grain", F.explode(F.lit(GRAINS)))
        .groupBy("product_id", "grain", get_period_label(F.col("day")).alias("period"))
        .agg(period_stats.alias("figures"))
    )

    # Generate the empty periods by expanding each non-empty period up to the next one.
    next_period = F.lead("period").over(
        Window.partitionBy("product_id", "grain").orderBy("period")
    )
    date_range = F.sequence("period", F.coalesce(F.date_sub(next_period, 1), "period"))
    label = F.col("period_label")
    return (
        periods.withColumn("days", date_range)
        .withColumn("period_label", F.explode("days"))
        .filter(get_period_label(label) == label)
        .withColumn("figures", F.when(label == F.col("period"), F.col("figures")))
        .select("product_id", "grain", "period_label", "figures.*")
        .fillna({"n": 0})
    )


def upsample_monthly_opening_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample monthly opening prices to a continuous daily series.

    Months without quotes have null prices, and a series ends on the first day of its last month.
    """
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    opening_prices = (
        quotes.filter(F.abs("price") < math.inf)
        .groupBy(
            "product_id",
            F.trunc(F.col("quoted_at").cast("date"), "month").alias("month"),
        )
        .agg(F.min_by("price", F.struct(*ORDER_COLUMNS)).alias("opening"))
    )
    next_month = F.lead("month").over(Window.partitionBy("product_id").orderBy("month"))
    date_range = F.sequence("month", F.coalesce(F.date_sub(next_month, 1), "month"))
    in_month = F.trunc("price_date", "month") == F.col("month")
    return (
        opening_prices.withColumn("days", date_range)
        .withColumn("price_date", F.explode("days"))
        .select(
            "product_id",
            "price_date",
            F.when(in_month, F.col("opening")).alias("price"),
        )
    )


def build_training_windows(quotes: DataFrame) -> DataFrame:
    """Build one forecasting example per finite price that has ten preceding finite prices.

    `history` (oldest first) and `target` are standardised by `series_mean` and `series_std`;
    `previous` is the last raw price. `split` is a chronological train/test split per series.
    """
    quotes = quotes.filter(F.abs("price") < math.inf)
    has_variance = F.min("price") < F.max("price")
    series_stats = stage_if_large(
        quotes.groupBy("product_id").agg(
            F.when(has_variance, F.avg("price"))
            .otherwise(F.min("price"))
            .alias("series_mean"),
            F.when(has_variance, F.stddev_pop("price"))
            .otherwise(1.0)
            .alias("series_std"),
            F.floor((F.count("*") - LOOKBACK_STEPS) * TRAIN_FRACTION)
            .cast("bigint")
            .alias("n_train"),
        )
    )
    windows = with_ordered_windows(
        quotes,
        SERIES_KEYS,
        ORDER_COLUMNS,
        row=position(),
        earlier=preceding_values("price", LOOKBACK_STEPS),
    ).filter(F.col("row") >= LOOKBACK_STEPS)

    mean = F.col("series_mean")
    std = F.col("series_std")
    is_train = F.col("row") - LOOKBACK_STEPS < F.col("n_train")
    windows, series_stats = salt_hot_keys(
        windows, series_stats, SERIES_KEYS, sample_from=quotes
    )
    return windows.join(series_stats, ["product_id", "salt"]).select(
        "quote_id",
        "product_id",
        F.transform("earlier", lambda price: (price - mean) / std).alias("history"),
        ((F.col("price") - mean) / std).alias("target"),
        F.when(is_train, "train").otherwise("test").alias("split"),
        "series_mean",
        "series_std",
        F.col("price").alias("actual"),
        F.element_at("earlier", -1).alias("previous"),
    )


def build_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardised lookback windows and targets for a sequence model."""
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )
    return build_training_windows(quotes).drop("actual", "previous")


def forecast_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the train split, write error metrics and return forecasts for the test split.

    Prices resemble a random walk, so the last price is a strong baseline except after a spike. One
    linear model, shared by all standardised series, therefore predicts the change from the last
    price using two features: spike reversal and, otherwise, reversion to the window median.
    """
    output_dir = resolve_output_dir(spark, output_dir, "windows", "metrics")
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )

    history = [F.col("history")[index] for index in range(LOOKBACK_STEPS)]
    abs_diffs = [F.abs(curr - prev) for prev, curr in zip(history, history[1:])]
    to_prior = F.col("to_prior")
    to_median = F.col("to_median")
    is_spike = F.least(F.abs(to_prior), F.abs(to_median)) > SPIKE_STEPS * F.col(
        "typical_step"
    )
    features = (
        build_training_windows(quotes)
        .withColumns(
            {
                "typical_step": F.sort_array(F.array(*abs_diffs))[len(abs_diffs) // 2],
                "to_median": F.sort_array("history")[LOOKBACK_STEPS // 2] - history[-1],
                "to_prior": history[-2] - history[-1],
            }
        )
        .select(
            "quote_id",
            "product_id",
            "split",
            "actual",
            "previous",
            "series_std",
            F.when(is_spike, to_prior).otherwise(0.0).alias("spike"),
            F.when(is_spike, 0.0).otherwise(to_median).alias("pull"),
            (F.col("target") - history[-1]).alias("change"),
        )
    )
    features.write.mode("overwrite").parquet(f"{output_dir}/windows")
    windows = spark.read.schema(features.schema).parquet(f"{output_dir}/windows")

    # The normal equations need only sums of products, which can be computed in a single pass.
    terms = [F.lit(1.0), F.col("spike"), F.col("pull")]
    sum_exprs = [
        F.sum(left * right) for left in terms for right in [*terms, F.col("change")]
    ]
    sums = windows.filter(F.col("split") == "train").agg(*sum_exprs).first()
    equations = np.nan_to_num(np.array(sums, dtype=float)).reshape(len(terms), -1)
    weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=None)[0]
    forecast_change = sum(
        term * weight for term, weight in zip(terms, weights.tolist())
    )
    forecasts = windows.withColumns(
        {
            "predicted": F.col("previous") + forecast_change * F.col("series_std"),
            "error": forecast_change - F.col("change"),
        }
    )

    relative_error = F.try_divide(F.col("predicted") - F.col("actual"), "actual")
    forecasts.groupBy("split").agg(
        F.avg(F.col("error") ** 2).alias("standardised_mse"),
        F.avg(F.abs("error")).alias("standardised_mae"),
        (100 * F.avg(F.abs(relative_error))).alias("price_mape"),
    ).write.mode("overwrite").json(f"{output_dir}/metrics")
    test_forecasts = forecasts.filter(F.col("split") == "test")
    return test_forecasts.select(
        "quote_id", "product_id", "actual", "previous", "predicted"
    )
