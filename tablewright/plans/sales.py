"""Shop sales reporting: source validation, order pricing, customer value, KPIs and cohorts.

Amounts are held as integer cents until output, so totals are exact regardless of summation order.
Duplicate order rows each contribute to the amounts but count as one order. The jobs therefore
deduplicate orders and track their row count in `copies`, which also avoids a distinct count.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.parallelism import (
    run_concurrently,
    salt_hot_keys,
    repartition_across_cores,
    stage_if_large,
)
from tablewright.operators.quantiles import column_quantiles
from tablewright.sources.folders import (
    find_paths,
    has_quoted_line_breaks,
    resolve_output_dir,
    create_scratch_dir,
)
from tablewright.sources.schemas import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    NON_FINITE_VALUES,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    SHOP_PRODUCTS_EXPORT,
)

REPORT_DATE = date(2025, 1, 1)
RECENT_PERIOD_START = date(2024, 7, 1)
COHORT_YEAR = 2022
RETENTION_MONTHS = 6
MIN_UNIT_COST = 0.01
COPIES_PER_RUN = 10_000

EXPORT_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS_EXPORT,
}

# Upper bound on the floating-point error in an amount, relative to its operands.
_DOUBLE_ERROR_BOUND = 1e-14


def compute_amount_in_cents(
    price: Column, quantity: Column, discount: Column
) -> Column:
    """Compute `price * quantity * (1 - discount)` in cents, with exact decimal half-even rounding.

    Supports 10 decimal places for prices, 18 for discounts, and amounts up to 10^16. Multiplying
    these directly would exceed Spark's 38-digit precision and round twice, so the integer and
    fractional parts are multiplied separately. This costs several microseconds per row, so it is
    skipped when the double result is too far from a half-cent boundary for its error to matter.
    """
    gross_amount = (price.cast("decimal(26, 10)") * quantity).cast("decimal(26, 10)")
    cents = (gross_amount * 100).cast("decimal(26, 8)")
    rate = discount.cast("decimal(28, 18)")
    cents_fraction = (cents % 1).cast("decimal(8, 8)")
    rate_fraction = (rate % 1).cast("decimal(18, 18)")
    decimal_amount = (
        (cents * (1 - rate.cast("bigint")).cast("decimal(11, 0)")).cast(
            "decimal(36, 18)"
        )
        - (cents.cast("bigint").cast("decimal(18, 0)") * rate_fraction).cast(
            "decimal(36, 18)"
        )
        - (cents_fraction * rate_fraction).cast("decimal(36, 18)")
    )

    double_amount = 100 * price * quantity * (1 - discount)
    error_bound = (
        _DOUBLE_ERROR_BOUND * F.abs(100 * price * quantity) * (1 + F.abs(discount))
    )
    needs_decimal = F.abs(double_amount - F.rint(double_amount)) >= 0.5 - error_bound
    return F.when(needs_decimal, F.bround(decimal_amount).cast("bigint")).otherwise(
        F.rint(double_amount).cast("bigint")
    )


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Drop known-invalid orders and add `category`, plus `revenue`, `cogs` and `profit` in cents.

    The unit cost is clamped to at least one cent, and the selling price to at least the unit cost.
    """
    quantity = F.col("quantity")
    order_date = F.col("order_date")
    valid_orders = (
        orders.filter((quantity > 0) | quantity.isNull())
        .filter((order_date <= REPORT_DATE) | order_date.isNull())
        .replace(NON_FINITE_VALUES, None, ["discount"])
    )
    cost = F.col("cost_price")
    price = F.col("sell_price")
    prices = (
        products.select("product_id", "category", "cost_price", "sell_price")
        .replace(NON_FINITE_VALUES, None, ["cost_price", "sell_price"])
        .withColumn(
            "cost_price", F.when(cost < MIN_UNIT_COST, MIN_UNIT_COST).otherwise(cost)
        )
        .withColumn("sell_price", F.when(price < cost, cost).otherwise(price))
    )
    valid_orders, prices = salt_hot_keys(valid_orders, prices, ["product_id"])
    return (
        valid_orders.join(prices, ["product_id", "salt"], "left")
        .select(
            *orders.columns,
            "category",
            compute_amount_in_cents(price, quantity, F.col("discount")).alias(
                "revenue"
            ),
            compute_amount_in_cents(cost, quantity, F.lit(0.0)).alias("cogs"),
        )
        .withColumn("profit", F.col("revenue") - F.col("cogs"))
    )


def build_customer_profiles(customers: DataFrame) -> DataFrame:
    """Return each customer's `country` and `segment`, imputing null countries with the mode."""
    country_mode = (
        customers.filter(F.col("country").isNotNull())
        .groupBy("country")
        .count()
        .orderBy(F.desc("count"), "country")
        .select("country")
        .limit(1)
    )
    return customers.select(
        "customer_id",
        F.coalesce("country", country_mode.scalar()).alias("country"),
        "segment",
    )


def enrich_orders(priced: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich priced orders with a `value_tier` and the customer's `segment` and `country`.

    `priced` is scanned multiple times.
    """
    small_max, medium_max = column_quantiles(priced, ["revenue"], [1 / 3, 2 / 3])[
        "revenue"
    ]
    value_tier = (
        F.when(F.col("revenue") <= small_max, "Small")
        .when(F.col("revenue") <= medium_max, "Medium")
        .when(F.col("revenue").isNotNull(), "Large")
    )
    priced, profiles = salt_hot_keys(
        priced, build_customer_profiles(customers), ["customer_id"]
    )
    return priced.join(profiles, ["customer_id", "salt"], "left").select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "country",
        "segment",
        "category",
        (F.col("revenue") / 100).alias("revenue"),
        (F.col("cogs") / 100).alias("cogs"),
        (F.col("profit") / 100).alias("profit"),
        value_tier.alias("value_tier"),
    )


def compute_customer_value(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, revenue, recency, tenure and revenue quartile.

    `orders` must have one row per distinct priced order, with its original row count in `copies`.
    """
    copies = F.col("copies")
    revenue = F.sum(F.col("revenue") * copies) / 100
    rows_with_revenue = F.sum(F.when(F.col("revenue").isNotNull(), copies))
    customer_metrics = stage_if_large(
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            revenue.alias("total_revenue"),
            (F.sum(F.col("profit") * copies) / 100).alias("total_profit"),
            (revenue / rows_with_revenue).alias("avg_order_value"),
            F.datediff(F.lit(REPORT_DATE), F.max("order_date")).alias("recency_days"),
            F.datediff(F.max("order_date"), F.min("order_date")).alias("tenure_days"),
        )
        .fillna(0, ["total_revenue", "total_profit"])
    )
    quartiles = column_quantiles(customer_metrics, ["total_revenue"], [0.25, 0.5, 0.75])
    q1, median, q3 = quartiles["total_revenue"]
    total_revenue = F.col("total_revenue")
    return customer_metrics.withColumn(
        "clv_tier",
        F.when(total_revenue <= q1, "Low")
        .when(total_revenue <= median, "Mid")
        .when(total_revenue <= q3, "High")
        .otherwise("VIP"),
    )


def profile_source(table_name: str, distinct_rows: DataFrame) -> DataFrame:
    """Return one row per column: type, missing count, and the table's row and duplicate counts.

    `distinct_rows` is the deduplicated table, with each row's occurrence count in `copies`.
    """
    copies = F.col("copies")
    column_profiles = []
    for name, data_type in distinct_rows.drop("copies").dtypes:
        is_missing = (
            F.isnull(name) | F.isnan(name) if data_type == "double" else F.isnull(name)
        )
        column_profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.sum(copies).alias("row_count"),
                F.sum(copies - 1).alias("duplicate_rows"),
                F.sum(F.when(is_missing, copies)).alias("missing"),
            )
        )
    return (
        distinct_rows.agg(F.array(*column_profiles).alias("columns"))
        .select(F.lit(table_name).alias("table_name"), F.inline("columns"))
        .fillna(0)
    )


def run_sales_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean and join the shop's CSV exports, and write the sales report.

    `input_dir` must contain `shop_orders.csv`, `shop_customers.csv` and `shop_products.csv`. Writes
    order, customer and category tables as CSV, and source profiles, cleaning counts and summary
    KPIs as JSON. Returns the summary KPIs.
    """
    for name in EXPORT_SCHEMAS:
        if not find_paths(spark, f"{input_dir}/{name}.csv"):
            raise FileNotFoundError(f"Export {name} to {input_dir}/{name}.csv first.")
    tables = ("enriched_orders", "customer_value", "category_kpis")
    output_dir = resolve_output_dir(
        spark, output_dir, *tables, "sources", "cleaning", "summary"
    )

    # Stage the parsed exports and priced orders so the six outputs do not recompute them.
    staging_dir = create_scratch_dir(spark)

    def deduplicate_export(name: str) -> DataFrame:
        path = f"{input_dir}/{name}.csv"
        # Orders have no text columns, so they cannot contain embedded line breaks.
        multi_line = name != "shop_orders" and has_quoted_line_breaks(spark, path)
        source = spark.read.options(**CSV_READ_OPTIONS).csv(
            path, EXPORT_SCHEMAS[name], multiLine=multi_line
        )
        distinct_rows = source.groupBy(*source.columns).agg(
            F.count("*").alias("copies")
        )
        distinct_rows.write.parquet(f"{staging_dir}/{name}")
        return spark.read.schema(distinct_rows.schema).parquet(f"{staging_dir}/{name}")

    sources = run_concurrently(
        spark, [partial(deduplicate_export, name) for name in EXPORT_SCHEMAS]
    )
    orders, customers, products = sources
    priced = price_orders(orders, products).drop("discount", "ship_days", "received_at")
    priced.write.parquet(f"{staging_dir}/priced")
    priced = spark.read.schema(priced.schema).parquet(f"{staging_dir}/priced")

    copies = F.col("copies")
    revenue = F.coalesce(F.sum(F.col("revenue") * copies), F.lit(0)).cast(
        "decimal(19, 0)"
    )
    profit = F.coalesce(F.sum(F.col("profit") * copies), F.lit(0)).cast(
        "decimal(19, 0)"
    )
    avg_order_value = F.bround(F.try_divide(revenue, F.count("*")))
    summary = priced.agg(
        (revenue / 100).cast("double").alias("total_revenue"),
        (profit / 100).cast("double").alias("total_profit"),
        (100 * F.bround(F.try_divide(profit, revenue), 4))
        .cast("double")
        .alias("margin_pct"),
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        (avg_order_value / 100).cast("double").alias("avg_order_value"),
    )

    def write_source_profiles() -> None:
        profile = reduce(
            DataFrame.unionByName, map(profile_source, EXPORT_SCHEMAS, sources)
        )
        profile.write.mode("overwrite").json(f"{output_dir}/sources")

    def write_cleaning_counts() -> None:
        validation_status = (
            F.when(F.col("quantity") <= 0, "quantity")
            .when(F.col("order_date") > REPORT_DATE, "date")
            .otherwise("kept")
        )
        orders.agg(
            F.sum(copies).alias("input_rows"),
            F.sum(F.when(validation_status == "quantity", copies)).alias(
                "removed_for_quantity"
            ),
            F.sum(F.when(validation_status == "date", copies)).alias(
                "removed_for_date"
            ),
            F.sum(F.when(validation_status == "kept", copies)).alias("kept_rows"),
        ).fillna(0).write.mode("overwrite").json(f"{output_dir}/cleaning")

    def write_orders() -> None:
        # Restore duplicates in batches so a heavily duplicated order is spread across tasks.
        batch_size = F.least(copies - F.col("run"), F.lit(COPIES_PER_RUN))
        duplicates = (
            priced.filter(copies > 1)
            .withColumn(
                "run",
                F.explode(F.sequence(F.lit(1), copies - 1, F.lit(COPIES_PER_RUN))),
            )
            .repartition("order_id", "run")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), batch_size)))
        )
        all_orders = priced.unionByName(duplicates.select(*priced.columns))
        writer = enrich_orders(all_orders, customers).write.options(**CSV_WRITE_OPTIONS)
        writer.mode("overwrite").csv(f"{output_dir}/enriched_orders")

    def write_customers() -> None:
        writer = compute_customer_value(priced).write.options(**CSV_WRITE_OPTIONS)
        writer.mode("overwrite").csv(f"{output_dir}/customer_value")

    def write_categories() -> None:
        category_kpis = (
            priced.filter(F.col("category").isNotNull())
            .groupBy("category")
            .agg(
                (revenue / 100).cast("double").alias("revenue"),
                (profit / 100).cast("double").alias("profit"),
                F.coalesce(F.sum(F.col("quantity") * copies), F.lit(0)).alias("units"),
                F.count("*").alias("order_count"),
                (100 * F.try_divide(profit, revenue))
                .cast("double")
                .alias("margin_pct"),
            )
            .orderBy(F.desc("revenue"))
        )
        writer = category_kpis.write.options(**CSV_WRITE_OPTIONS)
        writer.mode("overwrite").csv(f"{output_dir}/category_kpis")

    def write_summary() -> None:
        summary.write.mode("overwrite").json(
            f"{output_dir}/summary", ignoreNullFields=False
        )

    table_writes = [write_orders, write_customers, write_categories]
    report_writes = [write_summary, write_source_profiles, write_cleaning_counts]
    run_concurrently(spark, table_writes + report_writes)
    return spark.read.schema(summary.schema).json(f"{output_dir}/summary")


def sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the shop's tables as CSV and run the sales report on the exports."""
    export_dir = create_scratch_dir(spark)

    def export_table(name: str) -> None:
        df = spark.read.schema(EXPORT_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
        repartition_across_cores(df).write.options(**CSV_WRITE_OPTIONS).csv(
            f"{export_dir}/{name}.csv"
        )

    run_concurrently(spark, [partial(export_table, name) for name in EXPORT_SCHEMAS])
    return run_sales_report(spark, export_dir, output_dir)


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw shop tables: row counts, duplicate rows, column types and missing values."""
    profiles = []
    for name in ("shop_orders", "shop_customers", "shop_products"):
        # Read without an explicit schema to report the types stored in the files.
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        profiles.append(profile_source(name, distinct_rows))
    return reduce(DataFrame.unionByName, profiles)


def enriched_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned, priced and enriched orders, and report null counts after the joins."""
    output_dir = resolve_output_dir(
        spark, output_dir, "enriched_orders", "missing_after_joins"
    )
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    enriched = enrich_orders(stage_if_large(price_orders(orders, products)), customers)
    enriched.write.mode("overwrite").parquet(f"{output_dir}/enriched_orders")

    result = spark.read.schema(enriched.schema).parquet(f"{output_dir}/enriched_orders")
    null_counts = result.agg(
        *[F.count_if(F.isnull(name)).alias(name) for name in result.columns]
    )
    null_counts.write.mode("overwrite").json(f"{output_dir}/missing_after_joins")
    return result


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each customer with orders."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )
    distinct_orders = (
        price_orders(orders, products)
        .groupBy("order_id", "customer_id", "order_date", "revenue", "profit")
        .agg(F.count("*").alias("copies"))
    )
    return compute_customer_value(distinct_orders)


def kpi_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs by customer segment, by product category and by recent month."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    priced = price_orders(orders, products)
    segments = customers.select("customer_id", "segment")
    priced, segments = salt_hot_keys(
        priced, segments, ["customer_id"], sample_from=orders
    )

    dimensions = ["segment", "category", "month"]
    is_recent = F.col("order_date") >= RECENT_PERIOD_START
    copies = F.col("copies")
    return (
        priced.join(segments, ["customer_id", "salt"], "left")
        .withColumn("month", F.when(is_recent, F.date_format("order_date", "yyyy-MM")))
        .groupBy("order_id", "revenue", "profit", "quantity", *dimensions)
        .agg(F.count("*").alias("copies"))
        .unpivot(
            ["revenue", "profit", "quantity", "copies"],
            dimensions,
            "dimension",
            "member",
        )
        .filter(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(
            (F.sum(F.col("revenue") * copies) / 100).alias("revenue"),
            (F.sum(F.col("profit") * copies) / 100).alias("profit"),
            F.sum(F.col("quantity") * copies).alias("units"),
            F.count("*").alias("order_count"),
        )
        .fillna(0, ["revenue", "profit", "units"])
        .withColumn("margin_pct", F.try_divide(100 * F.col("profit"), "revenue"))
    )


def compute_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts by first-order month in `COHORT_YEAR`."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    cutoff_date = F.add_months(F.lit(date(COHORT_YEAR, 12, 1)), RETENTION_MONTHS)
    customers = (
        orders.filter((F.col("quantity") > 0) | F.col("quantity").isNull())
        .filter(F.col("customer_id").isNotNull() & (F.col("order_date") < cutoff_date))
        .groupBy("customer_id")
        # The set is bounded to one entry per calendar month, regardless of order volume.
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
        .withColumn("first_month", F.array_min("months"))
        .filter(F.year("first_month") == COHORT_YEAR)
    )
    active_counts = [
        F.count_if(F.array_contains("months", F.add_months("first_month", offset)))
        for offset in range(RETENTION_MONTHS)
    ]
    return (
        customers.groupBy(F.date_format("first_month", "yyyy-MM").alias("cohort"))
        .agg(F.count("*").alias("size"), F.array(*active_counts).alias("active"))
        .select(
            "cohort", "size", F.posexplode("active").alias("month_offset", "customers")
        )
        .withColumn("retention_pct", 100 * F.col("customers") / F.col("size"))
        .drop("size")
    )


def pivot_revenue_by_country_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the last full year's revenue by country and quarter, with row and column totals."""
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    # Filter on a date range rather than year() so predicate pushdown can skip files.
    year = REPORT_DATE.year - 1
    orders = orders.filter(
        F.col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    priced = price_orders(orders, products)
    countries = customers.select("customer_id", "country")
    priced, countries = salt_hot_keys(
        priced, countries, ["customer_id"], sample_from=orders
    )
    by_quarter = (
        priced.join(countries, ["customer_id", "salt"])
        .filter(F.col("country").isNotNull())
        .groupBy("country", F.quarter("order_date").alias("quarter"))
        .agg(F.sum("revenue").alias("revenue"))
    )

    aggs = [
        (F.sum(F.when(F.col("quarter") == quarter, F.col("revenue"))) / 100).alias(
            f"q{quarter}"
        )
        for quarter in range(1, 5)
    ]
    aggs.append((F.sum("revenue") / 100).alias("whole_year"))
    by_country = by_quarter.groupBy("country").agg(
        F.lit(False).alias("is_total"), *aggs
    )
    totals = by_quarter.agg(
        F.lit("Total").alias("country"), F.lit(True).alias("is_total"), *aggs
    )
    return by_country.unionByName(totals).fillna(0)


def build_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube by country, category and quarter, with all subtotals and the grand total.

    A null dimension is a missing value unless its grouping flag marks the row as a subtotal. Orders
    are scanned once and pre-aggregated, so the cube only expands the aggregated rows.
    """
    orders = spark.read.schema(SHOP_ORDERS).parquet(f"{data_dir}/shop_orders.parquet")
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    products = spark.read.schema(SHOP_PRODUCTS).parquet(
        f"{data_dir}/shop_products.parquet"
    )

    priced = price_orders(orders, products)
    profiles = build_customer_profiles(customers)
    priced, profiles = salt_hot_keys(
        priced, profiles, ["customer_id"], sample_from=orders
    )
    quarter = F.concat(F.year("order_date"), F.lit("-Q"), F.quarter("order_date"))
    pre_aggregated = (
        priced.join(profiles, ["customer_id", "salt"], "left")
        .groupBy("country", "category", quarter.alias("quarter"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count("revenue").alias("priced_rows"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("cents"),
        )
    )
    # The last dimension maps to the least significant bit of the grouping ID.
    flags = {"all_countries": 2, "all_categories": 1, "all_quarters": 0}
    return pre_aggregated.cube("country", "category", "quarter").agg(
        *[
            (F.getbit(F.grouping_id(), F.lit(bit)) == 1).alias(name)
            for name, bit in flags.items()
        ],
        F.sum("order_rows").alias("order_rows"),
        F.sum("units").alias("units"),
        (F.sum("cents") / 100).alias("revenue"),
        (F.try_divide(F.sum("cents"), F.sum("priced_rows")) / 100).alias("avg_revenue"),
    )
