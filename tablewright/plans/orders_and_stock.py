"""Operational shop metrics: sales trends, shipping, table reconciliation and inventory.

The trend and shipping jobs count every valid order row, meaning one with a positive quantity and
an order date that is not in the future.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import (
    lagged,
    forward_fill,
    with_ordered_windows,
    rolling,
)
from tablewright.operators.parallelism import salt_hot_keys, stage_if_large
from tablewright.plans.sales import REPORT_DATE
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import (
    PRICE_HISTORY,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)

ON_TIME_DAYS = 3
DUE_DAYS = 5

# A theta sketch with 2^14 entries is exact up to that many buyers, with about 0.8% error above it.
BUYER_SKETCH_LG_NOM_ENTRIES = 14

# Joins the jobs depend on, as (left key, right key, declared cardinality).
DECLARED_JOINS = {
    "orders_customers": (
        "shop_orders.customer_id",
        "shop_customers.customer_id",
        "m:1",
    ),
    "products_prices": ("shop_products.product_id", "price_history.product_id", "1:m"),
    "orders_prices": ("shop_orders.product_id", "price_history.product_id", "m:m"),
    "staff_managers": ("employees.mgr_id", "employees.emp_id", "m:m"),
}

# Matches leading and trailing Unicode whitespace; Spark's `trim` only strips ASCII spaces.
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}+\z"


def build_daily_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units per calendar day, with moving averages, YTD total and week-over-week change."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    daily_units = stage_if_large(
        orders.filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .groupBy(F.col("order_date").alias("sales_date"))
        .agg(F.sum("quantity").alias("units"))
    )
    dense_daily_units = (
        daily_units.agg(
            F.sequence(F.min("sales_date"), F.max("sales_date")).alias("days")
        )
        .select(F.explode("days").alias("sales_date"))
        .join(daily_units, "sales_date", "left")
        .fillna({"units": 0})
    )
    panel = with_ordered_windows(
        dense_daily_units,
        keys=[],
        order=["sales_date"],
        ma7=rolling(F.avg, "units", 7),
        ma30=rolling(F.avg, "units", 30),
        week_before=lagged("units", 7),
    )
    ytd_window = Window.partitionBy(F.year("sales_date")).orderBy("sales_date")
    return panel.select(
        "sales_date",
        "units",
        "ma7",
        "ma30",
        F.sum("units").over(ytd_window).alias("ytd_total"),
        (100 * (F.try_divide("units", "week_before") - 1)).alias("pct_change_7d"),
    )


def compute_category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled monthly units per category, with a 3-month moving average and growth."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )
    product_categories = products.filter(F.col("category").isNotNull()).select(
        "product_id", "category"
    )

    # Pre-aggregate by month so that best-selling products do not skew the join.
    monthly_product_units = stage_if_large(
        orders.filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .groupBy("product_id", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum("quantity").alias("units"))
    )
    monthly_category_units = (
        monthly_product_units.join(product_categories, "product_id")
        .groupBy("category", "month_start")
        .agg(F.sum("units").alias("units"))
    )

    one_month = F.make_ym_interval(months=F.lit(1))
    months = monthly_product_units.agg(
        F.sequence(F.min("month_start"), F.max("month_start"), one_month)
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    return (
        product_categories.select("category")
        .distinct()
        .withColumn("months", months.scalar())
        .select("category", F.explode("months").alias("month_start"))
        .join(monthly_category_units, ["category", "month_start"], "left")
        .fillna({"units": 0})
        .withColumns(
            {
                "mean_3m": F.avg("units").over(category_window.rowsBetween(-2, 0)),
                "growth_pct": 100
                * (F.try_divide("units", F.lag("units").over(category_window)) - 1),
            }
        )
    )


def pivot_units_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units and order row counts into quarterly columns for each product and year.

    Conditional aggregation needs one shuffle, whereas `pivot` would need two.
    """
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    quarter_conditions = {
        f"q{quarter}": F.quarter("order_date") == quarter for quarter in range(1, 5)
    }
    unit_sums = [
        F.sum(F.when(condition, F.col("quantity")).otherwise(0)).alias(
            f"units_{quarter}"
        )
        for quarter, condition in quarter_conditions.items()
    ]
    row_counts = [
        F.count_if(condition).alias(f"rows_{quarter}")
        for quarter, condition in quarter_conditions.items()
    ]
    return (
        orders.filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("order_date").alias("order_year"))
        .agg(*unit_sums, *row_counts)
    )


def unpivot_quarterly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot `pivot_units_by_quarter` into quarterly rows, each with its share of annual units.

    Unlike a plain aggregation by quarter, the result includes quarters with no sales.
    """
    pivoted = pivot_units_by_quarter(spark, data_dir)
    annual_units = sum(
        F.col(name) for name in pivoted.select(pivoted.colRegex("`units_q.`")).columns
    )
    quarter_structs = [
        F.struct(
            F.make_date("order_year", F.lit(3 * quarter - 2), F.lit(1)).alias(
                "quarter_start"
            ),
            F.col(f"units_q{quarter}").alias("units"),
            F.col(f"rows_q{quarter}").alias("order_rows"),
            (F.col(f"units_q{quarter}") / annual_units).alias("year_share"),
        )
        for quarter in range(1, 5)
    ]
    return pivoted.select("product_id", F.inline(F.array(*quarter_structs)))


def estimate_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall.

    Builds one theta sketch per month and merges them for the yearly and overall estimates. A theta
    sketch retains the smallest hashes, so it is unaffected by duplicates or row order.
    """
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    monthly_sketches = (
        orders.filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .filter(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_rows"),
            F.theta_sketch_agg("customer_id", BUYER_SKETCH_LG_NOM_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    return (
        monthly_sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", BUYER_SKETCH_LG_NOM_ENTRIES)
            ).alias("buyers"),
        )
    )


def compute_shipping_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average days to ship, on-time rate and overdue order count by ship week."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    ship_days = F.col("ship_days")
    return (
        orders.filter(
            (F.col("quantity") > 0)
            & (F.col("order_date") <= REPORT_DATE)
            & (ship_days >= 0)
        )
        .groupBy(
            F.trunc(F.date_add("order_date", ship_days), "week").alias("ship_week")
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.avg(ship_days).alias("avg_days"),
            F.avg((ship_days <= ON_TIME_DAYS).cast("int")).alias("on_time_rate"),
            F.count_if(ship_days > DUE_DAYS).alias("overdue"),
            F.date_add(F.max("order_date"), DUE_DAYS).alias("last_due"),
        )
    )


def compute_ingestion_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ingestion delay statistics, measured from the end of each order date.

    This indicates how long late-arriving orders keep changing a day's metrics.
    """
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    day_end = F.date_add("order_date", 1).cast("timestamp_ntz")
    received_at = F.col("received_at")
    minutes_late = F.when(
        received_at >= day_end, F.timestamp_diff("MINUTE", day_end, received_at)
    )
    return (
        orders.filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count(minutes_late).alias("late_rows"),
            (F.avg(minutes_late) / 60).alias("avg_hours_late"),
            F.max(minutes_late).alias("max_minutes_late"),
        )
    )


def reconcile_orders_with_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return orders with and without a matching customer, and customers without orders.

    Spark can neither broadcast a full outer join nor split its skewed partitions, so this uses a
    left join plus an anti join. Also writes the row count that each join type would produce.
    """
    output_dir = resolve_output_dir(spark, output_dir, "reconciliation", "join_sizes")
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    orders = orders.select("order_id", "customer_id", "quantity")
    customers = customers.select(
        "customer_id", "segment", F.lit("both").alias("presence")
    )

    buyers = orders.select("customer_id").distinct()
    unmatched_customers = customers.join(buyers, "customer_id", "left_anti")
    orders, customers = salt_hot_keys(orders, customers, ["customer_id"])
    reconciled = (
        orders.join(customers, ["customer_id", "salt"], "left")
        .select("order_id", "customer_id", "quantity", "segment", "presence")
        .fillna({"presence": "left_only"})
        .unionByName(
            unmatched_customers.withColumn("presence", F.lit("right_only")),
            allowMissingColumns=True,
        )
    )
    reconciled.write.mode("overwrite").parquet(f"{output_dir}/reconciliation")

    saved_reconciliation = spark.read.schema(reconciled.schema).parquet(
        f"{output_dir}/reconciliation"
    )
    match_status = F.col("presence")
    saved_reconciliation.agg(
        F.count_if(match_status == "both").alias("inner"),
        F.count_if(match_status != "right_only").alias("left"),
        F.count_if(match_status != "left_only").alias("right"),
        F.count("*").alias("full"),
        F.count_if(match_status == "both").alias("semi"),
        F.count_if(match_status == "left_only").alias("anti"),
    ).write.mode("overwrite").json(f"{output_dir}/join_sizes")
    return saved_reconciliation


def check_join_cardinality(
    spark: SparkSession,
    data_dir: str,
    joins: dict[str, tuple[str, str, str]] = DECLARED_JOINS,
) -> DataFrame:
    """Compute each join's size and cardinality from join key counts, without running the join.

    Raises `ValueError` if a side declared as `1` has duplicate join keys.
    """
    left_count = F.col("on_left")
    right_count = F.col("on_right")
    pair_count = F.col("pairs")
    has_join_key = F.col("key").isNotNull()
    join_stats_dfs = []
    for name, (left_key, right_key, _) in joins.items():
        key_dfs = []
        for is_left, key in ((True, left_key), (False, right_key)):
            table, column = key.split(".")
            df = spark.read.schema(f"{column} bigint").parquet(
                f"{data_dir}/{table}.parquet"
            )
            key_dfs.append(
                df.select(F.col(column).alias("key"), F.lit(is_left).alias("is_left"))
            )
        left, right = key_dfs
        key_counts = (
            left.unionByName(right)
            .groupBy("key")
            .agg(
                F.count_if(F.col("is_left")).alias("on_left"),
                F.count_if(~F.col("is_left")).alias("on_right"),
            )
            .withColumn(
                "pairs", F.when(has_join_key, left_count * right_count).otherwise(0)
            )
        )
        cardinalities = [
            F.when(F.bool_or(has_join_key & (row_count > 1)), "m").otherwise("1")
            for row_count in (left_count, right_count)
        ]
        join_stats_dfs.append(
            key_counts.agg(
                F.lit(name).alias("join_name"),
                F.sum(left_count).alias("left_rows"),
                F.sum(right_count).alias("right_rows"),
                F.count_if(pair_count > 0).alias("shared_keys"),
                F.sum(pair_count).alias("inner_rows"),
                F.sum(
                    F.when(pair_count > 0, pair_count).otherwise(
                        left_count + right_count
                    )
                ).alias("full_rows"),
                F.max(pair_count).alias("max_key_rows"),
                F.concat_ws(":", *cardinalities).alias("relation"),
            )
        )

    join_stats_arrow = reduce(DataFrame.unionByName, join_stats_dfs).fillna(0).toArrow()
    for row in join_stats_arrow.to_pylist():
        name, observed = row["join_name"], row["relation"]
        _, _, declared = joins[name]
        for side, expected, actual in zip(
            ("left", "right"), declared.split(":"), observed.split(":")
        ):
            if expected == "1" and actual == "m":
                raise ValueError(
                    f"The join {name} was declared {declared} but is {observed}: "
                    f"the {side} side repeats a key."
                )
    return spark.createDataFrame(join_stats_arrow)


def join_orders_to_prices_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each order at its product's latest quoted price as of the end of the order date.

    This as-of join avoids generating order-quote pairs. Orders and daily closing quotes are unioned
    into one timeline per product, and each quote is forward-filled to the orders that follow it.
    """
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    quotes = spark.read.schema(PRICE_HISTORY).parquet(
        f"{data_dir}/price_history.parquet"
    )

    distinct_orders = orders.select(
        "product_id", F.col("order_date").alias("day"), "order_id", "quantity"
    ).distinct()
    closing_quotes = (
        quotes.filter(F.abs("price") < math.inf)
        .groupBy("product_id", F.col("quoted_at").cast("date").alias("day"))
        .agg(F.max(F.struct("quoted_at", "quote_id", "price")).alias("closing"))
    )
    timeline = stage_if_large(
        distinct_orders.unionByName(closing_quotes, allowMissingColumns=True)
    )

    # Nulls sort first, so a quote (null order_id) precedes orders on the same day, and an
    # order with a null date precedes every quote.
    forward_filled = with_ordered_windows(
        timeline, ["product_id"], ["day", "order_id"], quote=forward_fill("closing")
    )
    return forward_filled.filter(F.col("closing").isNull()).select(
        "order_id",
        "quote.quote_id",
        "quote.price",
        (F.col("quote.price") * F.col("quantity")).alias("market_value"),
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each product's name, parse its SKU and aggregate its stock array."""
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    # `initcap` only treats spaces as word boundaries, so on its own it would miss the N in O'Neil.
    tokens = F.regexp_extract_all(F.lower("clean_name"), F.lit(r"\p{L}+|\P{L}+"), 0)
    title_case_tokens = F.transform(
        tokens,
        lambda token: F.when(token.rlike(r"\A\p{L}"), F.initcap(token)).otherwise(
            token
        ),
    )
    quantities = F.array_compact("stock.stock_qty")
    stock_sum = F.aggregate(
        quantities, F.lit(0).cast("bigint"), lambda acc, qty: acc + qty
    )
    trimmed = products.withColumn(
        "clean_name", F.regexp_replace("product_name", _TRIM_PATTERN, "")
    )
    return trimmed.select(
        "product_id",
        "clean_name",
        F.upper("clean_name").alias("upper_name"),
        F.array_join(title_case_tokens, "").alias("title_name"),
        F.substring_index("clean_name", " ", 1).alias("first_word"),
        F.char_length("product_name").alias("name_len"),
        F.nullif(F.regexp_extract("sku", "SKU-([0-9]+)-", 1), F.lit("")).alias(
            "sku_number"
        ),
        F.col("sku").startswith("SKU-").alias("has_sku_prefix"),
        F.array_size("stock").alias("warehouses"),
        stock_sum.alias("stock_sum"),
        F.try_divide(stock_sum, F.array_size(quantities)).alias("stock_mean"),
        F.array_max(quantities).alias("stock_max"),
    )


def check_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's stock level with its reorder point in each warehouse.

    Both arrays are on the same row, so matching them requires no shuffle.
    """
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )
    matching_points = F.filter(
        "reorder_points", lambda point: point.warehouse == F.col("entry.warehouse")
    )
    is_below_reorder_point = F.col("stock_qty") < F.coalesce("reorder_pt", F.lit(0))
    return (
        products.select(
            "product_id", "reorder_points", F.explode("stock").alias("entry")
        )
        .filter(F.col("entry").isNotNull())
        .select(
            "product_id",
            "entry.*",
            F.explode_outer(matching_points.reorder_pt).alias("reorder_pt"),
        )
        .withColumn("needs_reorder", F.coalesce(is_below_reorder_point, F.lit(False)))
    )


def estimate_warehouse_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly units per warehouse by allocating product sales in proportion to stock.

    This is a sparse matrix multiplication in long format: (month x product) @ (product x warehouse).
    """
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )
    monthly_product_units = (
        orders.filter((F.col("quantity") > 0) & (F.col("order_date") <= REPORT_DATE))
        .groupBy("product_id", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum("quantity").alias("units"))
    )
    available_stock = F.filter(
        "stock", lambda entry: entry.warehouse.isNotNull() & (entry.stock_qty > 0)
    )
    total_stock = F.aggregate(
        available_stock, F.lit(0.0), lambda acc, entry: acc + entry.stock_qty
    )
    stock_shares = products.select(
        "product_id", total_stock.alias("total"), F.inline(available_stock)
    ).select(
        "product_id", "warehouse", (F.col("stock_qty") / F.col("total")).alias("share")
    )
    return (
        monthly_product_units.join(stock_shares, "product_id")
        .groupBy("month_start", "warehouse")
        .agg(F.sum(F.col("units") * F.col("share")).alias("units"))
    )
