"""Report tests on small synthetic datasets with hand-computed results: nulls, ties, edge cases."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablewright.plans import (
    image_analysis,
    loan_exploration,
    orders_and_stock,
    price_series,
    raw_feeds,
    retrieval,
    review_texts,
    run_tracking,
    salaries,
    sales,
)
from tests.comparison import assert_rows_equal, read_lines, read_report
from tests.tables import INF, NAN, SCHEMAS, write_table


@pytest.fixture
def shop(tmp_path) -> str:
    products = [
        {"product_id": 1, "category": "Toys", "cost_price": 1.0, "sell_price": 4.05},
        {"product_id": 2, "category": "toys", "cost_price": 30.0, "sell_price": 20.0},
        {"product_id": 3, "category": "Gifts", "cost_price": -5.0, "sell_price": NAN},
    ]
    orders = [
        (1, 1, 1, date(2024, 6, 30), 1, 0.5),  # 2.025 rounds half-even to 2.02
        (1, 1, 1, date(2024, 6, 30), 1, 0.5),
        (2, 1, 2, date(2024, 7, 1), 2, 0.0),  # Sold at its cost price of 30
        (3, 2, 1, date(2025, 1, 1), 3, 0.5),  # 6.075 rounds half-even to 6.08
        (4, 3, 1, None, 3, 0.5),
        (5, 4, 3, date(2024, 7, 9), None, 0.0),
        (6, 5, 1, date(2024, 1, 1), 1, INF),
        (7, None, 9, date(2024, 7, 31), 4, 0.0),
        (8, 6, 1, date(2025, 1, 2), 1, 0.0),
        (9, 6, 1, date(2024, 8, 1), 0, 0.0),
    ]
    customers = [
        {"customer_id": i, "segment": s} for i, s in enumerate(["A", "A", None, "B"], 1)
    ]
    write_table(tmp_path, "shop_products", products)
    write_table(tmp_path, "shop_customers", customers)
    return write_table(tmp_path, "shop_orders", orders)


def test_kpi_breakdown(spark, shop):
    expected = [
        ("segment", "A", 70.12, 5.12, 7, 3, 512 / 70.12),
        ("segment", "B", 0, 0, 0, 1, None),
        ("category", "Toys", 16.2, 8.2, 9, 4, 820 / 16.2),
        ("category", "toys", 60, 0, 2, 1, 0),
        ("category", "Gifts", 0, 0, 0, 1, None),
        ("month", "2024-07", 60, 0, 6, 3, 0),
        ("month", "2025-01", 6.08, 3.08, 3, 1, 308 / 6.08),
    ]
    assert_rows_equal(sales.kpi_breakdown(spark, shop), expected)


def test_customer_value_on_quartile_boundary_gets_lower_tier(spark, shop):
    expected = [
        (1, 2, 64.04, 2.04, 64.04 / 3, 184, 1, "VIP"),
        (2, 1, 6.08, 3.08, 6.08, 0, 0, "Mid"),
        (3, 1, 6.08, 3.08, 6.08, None, None, "Mid"),
        (4, 1, 0, 0, None, 176, 0, "Low"),
        (5, 1, 0, 0, None, 366, 0, "Low"),
    ]
    assert_rows_equal(sales.customer_value(spark, shop), expected)


def test_cohort_retention_counts_calendar_months_from_first_valid_order(
    spark, tmp_path
):
    orders = [
        (1, date(2022, 12, 31), 1),
        (1, date(2023, 1, 1), None),
        (1, date(2023, 1, 1), None),
        (1, date(2023, 5, 31), 1),
        (1, date(2023, 6, 1), 1),
        (2, date(2022, 3, 1), 0),
        (2, date(2022, 12, 1), 1),
        (3, date(2021, 12, 31), 1),
        (3, date(2022, 12, 1), 1),
        (4, None, 1),
        (None, date(2022, 5, 1), 1),
    ]
    rows = [
        (i, customer_id, 1, day, units)
        for i, (customer_id, day, units) in enumerate(orders)
    ]
    result_df = sales.compute_cohort_retention(
        spark, write_table(tmp_path, "shop_orders", rows)
    )
    assert_rows_equal(
        result_df,
        [("2022-12", age, n, 50 * n) for age, n in enumerate([2, 1, 0, 0, 0, 1])],
    )


def test_ranks_salaries_within_department(spark, tmp_path):
    employees = [("a", "Mid", 10), ("a", None, 40), ("a", "Mid", 40), ("a", None, 70)]
    employees += [("A", "Mid", 75_001), ("b", None, 75_000), ("b", None, 75_000)]
    employees += [("a", "Mid", None), (None, "Mid", 5)]
    columns = ["dept", "job_level", "salary"]
    rows = [
        dict(zip(columns, employee), row_no=i) for i, employee in enumerate(employees)
    ]
    z_score = 30 / math.sqrt(600)
    expected = [
        (0, "a", 40, -30, -z_score, 4, 25, "Low", False),
        (1, "a", 40, 0, 0, 2.5, 55, "Mid", False),
        (2, "a", 40, 0, 0, 2.5, 25, "Mid", False),
        (3, "a", 40, 30, z_score, 1, 55, "High", False),
        (4, "A", 75_001, 0, None, 1, 75_001, "Mid", True),
        (5, "b", 75_000, 0, None, 1.5, 75_000, "Mid", False),
        (6, "b", 75_000, 0, None, 1.5, 75_000, "Mid", False),
    ]
    result_df = salaries.rank_salaries_within_dept(
        spark, write_table(tmp_path, "employees", rows)
    )
    assert_rows_equal(result_df, expected)


def test_outliers_are_detected_per_column(spark, tmp_path):
    ages = [30] * 11 + [90, None]
    salary_values = [*range(11), None, 17]
    rows = [
        {"row_no": i, "age": a, "salary": s}
        for i, (a, s) in enumerate(zip(ages, salary_values))
    ]
    data_dir = write_table(tmp_path, "employees", rows)
    output_dir = tmp_path / "out"
    result_df = salaries.treat_outliers(spark, data_dir, output_dir).filter(
        F.col("row_no").isin(0, 11, 12)
    )
    expected = [
        (0, [], [], 30, 0.11, True),
        (11, ["z", "iqr", "mad"], [], 86.7, None, False),
        (12, [], ["iqr"], None, 16.23, False),
    ]
    assert_rows_equal(result_df, expected)
    report = read_report(output_dir, "report")
    assert (report["removed_rows"], report["salary"]["fences"]) == (2, [-5.5, 16.5])
    assert spark.read.parquet(f"{output_dir}/kept_staff").count() == 11
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/capped_staff").agg(F.max("age")), [(86.7,)]
    )


def test_rolling_bands_require_full_window_of_finite_prices(spark, tmp_path):
    prices = [0.0, None, NAN, *[10.0] * 30, 40.0]
    quotes = [
        (i, 1, datetime(2024, 1, 1) + timedelta(i // 2), p)
        for i, p in enumerate(prices)
    ]
    bands_df = price_series.compute_rolling_bands(
        spark, write_table(tmp_path, "price_history", quotes[::-1])
    )
    std = math.sqrt(30)
    expected = [
        (3, 1, 0, None, None, None, None, None, 5, None, None, None),
        (30, 1, 10, 10, 0, 10, None, None, 280 / 29, None, None, None),
        (32, 1, 10, 10, 0, 10, 10, 0, 300 / 31, 10, 10, "inside"),
        (
            33,
            1,
            10,
            10,
            3,
            100 / 7,
            11,
            std,
            340 / 32,
            11 + 2 * std,
            11 - 2 * std,
            "above",
        ),
    ]
    assert_rows_equal(
        bands_df.filter(F.col("quote_id").isin(1, 2, 3, 30, 32, 33)), expected
    )


def test_imputation_groups_by_imputed_loan_purpose(spark, tmp_path):
    columns = [
        "age",
        "loan_purpose",
        "credit_score",
        "years_emp",
        "home_ownership",
        "income",
    ]
    loans = [
        (30, "Unknown", 600.0, None, "own", 10.0),
        (None, None, INF, NAN, None, None),
        (40, "car", 701.0, None, "Rent", 50.0),
        (50, "boat", None, None, None, NAN),
    ]
    rows = [dict(zip(columns, loan), application_id=i) for i, loan in enumerate(loans)]
    expected = [
        (0, 30, "Unknown", 600, None, "own", 10, 1),
        (1, -1, "Unknown", 650.5, None, "Rent", 10, 6),
        (2, 40, "car", 701, None, "Rent", 50, 1),
        (3, 50, "boat", 650.5, None, "Rent", 30, 4),
    ]
    data_dir = write_table(tmp_path, "credit_applications", rows)
    assert_rows_equal(loan_exploration.impute_missing_values(spark, data_dir), expected)


def test_leaderboard_uses_highest_step_and_breaks_ties(spark, tmp_path):
    events = [
        (1, "a", "metric", "accuracy", None, 0.7, 2),
        (2, "a", "metric", "accuracy", None, 0.9, 1),
        (3, "a", "metric", "accuracy", None, 1.0, None),
        (4, "a", "param", "max_depth", "3", None, None),
        (4, "a", "param", "max_depth", "5", None, None),
        (2, "b", "metric", "accuracy", None, 0.7, 0),
        (2, "c", "metric", "accuracy", None, 0.7, 0),
        (5, "d", "metric", "accuracy", None, 0.99, 0),
        (6, "d", "metric", "accuracy", None, NAN, 1),
        (7, "e", "metric", "Accuracy", None, 0.99, 0),
        (1, "f", "status", "status", "FINISHED", None, None),
    ]
    timestamps = {day: datetime(2024, 1, day) for day in range(1, 8)}
    rows = [(i, timestamps[day], "x", *event) for i, (day, *event) in enumerate(events)]
    expected = [
        ("x", 1, "b", timestamps[2], 0.7, None, None, None),
        ("x", 2, "c", timestamps[2], 0.7, None, None, None),
        ("x", 3, "a", timestamps[1], 0.7, None, None, "5"),
        ("x", 4, "e", timestamps[7], None, None, None, None),
        ("x", 5, "d", timestamps[5], None, None, None, None),
    ]
    data_dir = write_table(tmp_path, "tracking_events", rows[::-1] + rows[:4])
    assert_rows_equal(run_tracking.build_leaderboard(spark, data_dir), expected)


def test_recall_ignores_vector_magnitude_and_breaks_ties_by_lowest_id(spark, tmp_path):
    def make_vector(x: float, y: float) -> list[float]:
        return [x, y] + [0.0] * 62

    pairs = [
        (1, 1, 0, make_vector(1, 0), make_vector(1, 0)),
        (2, 1, 1, make_vector(1, 0.1), make_vector(9, 0)),
        (3, 1, 1, make_vector(1, 0.2), make_vector(0, 1)),
        (4, 1, None, make_vector(1, 0), make_vector(1, 0.1)),
        (5, 2, 0, make_vector(0, 0), make_vector(1, 0)),
        (6, 3, 7, make_vector(1, 0), make_vector(-1, 0)),
    ]
    result_df = retrieval.build_recall_report(
        spark, write_table(tmp_path, "image_pairs", pairs)
    )
    assert_rows_equal(
        result_df, [(1, 3, 1 / 3, 1, 2 / 3, 1, 0.5, 1), (3, 1, 1, 1, 1, 1, 1, 1)]
    )


def test_log_ingestion_keeps_lines_with_missing_fields(spark, tmp_path):
    timestamp = datetime(2024, 10, 30, 12)
    timestamp_str = "2024-10-30 12:00:00"
    cases = {
        f"{timestamp_str} INFO  user=zoë_2 action=löschen duration_ms=029": (
            (timestamp, "INFO", "zoë_2", "löschen", 29)
        ),
        "2024-02-30 12:00:00 warn user= user=b action=": (
            None,
            "warn",
            "b",
            None,
            None,
        ),
        f"{timestamp_str}  INFO duration_ms={2**63}": (
            timestamp,
            None,
            None,
            None,
            None,
        ),
        f"  at {timestamp_str} ERROR action=save.all": (
            None,
            "ERROR",
            None,
            "save",
            None,
        ),
        "": (None,) * 5,
    }
    rows = [(i, "app_log", "a.log", line) for i, line in enumerate(cases)]
    data_dir = write_table(
        tmp_path, "raw_lines", [*rows, (9, "users_csv", "u.csv", "user=x")]
    )
    expected = [(i, "a.log", *fields) for i, fields in enumerate(cases.values())]
    assert_rows_equal(raw_feeds.ingest_app_log(spark, data_dir), expected)
    assert (
        raw_feeds.summarize_user_activity(spark, data_dir, tmp_path / "out").count()
        == 2
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/parsed_log"), cases.values())


def test_restore_files_preserves_all_lines_in_order(table, tmp_path):
    lines = [(i, "users_csv", f"{i % 2}.csv", f"line {i}") for i in reversed(range(20))]
    archive_df = table(SCHEMAS["raw_lines"], *lines).repartition(4)
    raw_feeds.restore_files(archive_df, "users_csv", str(tmp_path))
    for file_index in (0, 1):
        restored = read_lines(
            tmp_path / "users_csv" / f"file_name={file_index}.csv" / "part=0"
        )
        assert restored == [f"line {i}" for i in range(file_index, 20, 2)]


def test_restore_files_splits_large_file_with_header_in_each_part(
    table, tmp_path, large
):
    lines = [raw_feeds.CSV_HEADER, *(f"U{i}" for i in range(1, 250))]
    rows = [(7 * i, "users_csv", "big.csv", line) for i, line in enumerate(lines)]
    archive_df = table(SCHEMAS["raw_lines"], *rows).repartition(4)
    raw_feeds.restore_files(archive_df, "users_csv", str(tmp_path), part_lines=100)
    parts = [
        read_lines(tmp_path / f"users_csv/file_name=big.csv/part={i}") for i in range(3)
    ]
    assert parts == [lines[:100], [lines[0], *lines[100:200]], [lines[0], *lines[200:]]]


def test_cube_distinguishes_nulls_from_totals_and_scans_orders_once(spark, tmp_path):
    products = [
        {"product_id": 1, "category": "Toys", "cost_price": 1.0, "sell_price": 10.0}
    ]
    write_table(tmp_path, "shop_products", products)
    write_table(tmp_path, "shop_customers", [{"customer_id": 1, "country": "DE"}, (2,)])
    day = date(2024, 7, 1)
    orders = [(1, 1, 1, day, 1, 0.0), (2, 2, 1, day, 2, 0.0), (3, 9, 1, None, 6, 0.0)]
    orders += [(4, 9, 8, day, None, 0.0), (5, 1, 1, day, 0, 0.0)]
    cube_df = sales.build_sales_cube(
        spark, write_table(tmp_path, "shop_orders", orders)
    )
    metrics_by_group = {row[:6]: row[6:] for row in cube_df.collect()}
    assert len(metrics_by_group) == 3 + 3 * 3 + 3 * 2 + 1
    assert metrics_by_group["DE", "Toys", "2024-Q3", False, False, False] == (
        2,
        3,
        30,
        15,
    )
    assert metrics_by_group[None, None, None, True, True, True] == (4, 9, 90, 30)
    assert metrics_by_group[None, None, None, False, True, True] == (2, 6, 60, 60)
    assert metrics_by_group[None, None, None, True, False, True] == (1, 0, 0, None)
    assert metrics_by_group[None, None, None, True, True, False] == (1, 6, 60, 60)
    plan = cube_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_id") == 1
    assert sales.build_sales_cube(
        spark, write_table(tmp_path, "shop_orders", [])
    ).isEmpty()


def test_condition_extract_parses_filter_expressions_and_excludes_nan(spark, tmp_path):
    incomes = [10.0, NAN, None, INF, 1.0]
    rows = [
        {"application_id": i, "income": x, "region": "North"}
        for i, x in enumerate(incomes)
    ]
    data_dir = write_table(tmp_path, "credit_applications", rows)

    def get_matching_ids(condition: str) -> list[int]:
        result_df = loan_exploration.condition_extract(spark, data_dir, condition)
        return sorted(row.application_id for row in result_df.collect())

    assert get_matching_ids("income > 5") == [0, 3]
    assert get_matching_ids(
        "region == 'north' or (2 * income <= 2 and region != 'East')"
    ) == [4]
    error_cases = {
        "income >": "malformed",
        "wage > 1": "no column `wage`",
        "age + 1": "no valid",
    }
    for condition, message in error_cases.items():
        with pytest.raises(ValueError, match=message):
            get_matching_ids(condition)


def test_daily_panel_fills_missing_dates_and_resets_running_total_yearly(
    spark, tmp_path
):
    start_date = date(2023, 12, 30)
    orders = [(0, 7), (2, 1), (2, 1), (3, -4), (7, 14), (8, 5)]
    rows = [
        (i, 1, 1, start_date + timedelta(days), units)
        for i, (days, units) in enumerate(orders)
    ]
    panel_df = orders_and_stock.build_daily_sales_panel(
        spark, write_table(tmp_path, "shop_orders", rows)
    )
    dates = [start_date + timedelta(i) for i in range(9)]
    units = [7, 0, 2, 0, 0, 0, 0, 14, 5]
    ytd_totals = [7, 7, 2, 2, 2, 2, 2, 16, 21]
    rolling_means = [None] * 6 + [9 / 7, 16 / 7, 3]
    pct_changes = [None] * 7 + [100, None]
    assert_rows_equal(
        panel_df, zip(dates, units, rolling_means, [None] * 9, ytd_totals, pct_changes)
    )


def test_salary_statistics_with_tied_top_earners_and_all_null_group(spark, tmp_path):
    columns = ["row_no", "emp_id", "dept", "salary", "bonus", "rating"]
    employees = [
        (2, 20, "Eng", 70, 5, 4.0),
        (1, 10, "Eng", 70, None, NAN),
        (3, 30, "Eng", 10, 1, 4.5),
    ]
    employees += [(4, 40, "Eng", None, None, 3.9), (5, 50, None, None, None, 5.0)]
    data_dir = write_table(
        tmp_path, "employees", [dict(zip(columns, row)) for row in employees]
    )
    expected = [
        ("Eng", None, 4, 50, 70, math.sqrt(1200), 10, 70, 6, 10, 2, 0.5, 40, 40),
        (None, None, 1, None, None, None, None, None, 0, None, 1, 1, None, None),
    ]
    assert_rows_equal(salaries.compute_salary_statistics(spark, data_dir), expected)


def test_box_plot_whiskers_use_observed_salaries_clamped_to_quartiles(spark, tmp_path):
    salaries_by_level = {
        "Mid": [1, 50, 52, 54, 60],
        "Senior": [0, 100, 100, 100],
        "Junior": [7],
        None: [1],
    }
    employees = [
        {"job_level": level, "salary": s}
        for level, values in salaries_by_level.items()
        for s in values
    ]
    expected = [
        ("Mid", 5, 50, 52, 54, 50, 60, 1, 0),
        ("Senior", 4, 75, 100, 100, 75, 100, 1, 0),
        ("Junior", 1, 7, 7, 7, 7, 7, 0, 0),
    ]
    data_dir = write_table(tmp_path, "employees", employees)
    assert_rows_equal(salaries.compute_salary_box_plot(spark, data_dir), expected)


def test_fill_strategies_on_leading_interior_and_trailing_gaps(spark, tmp_path):
    prices = [None, 2.0, NAN, 8.0, INF]
    quotes = [(i, 1, datetime(2024, 1, 1), price) for i, price in enumerate(prices)]
    data_dir = write_table(
        tmp_path, "price_history", [*quotes, (9, 2, datetime(2024, 1, 1), None)]
    )
    stats_by_strategy = {
        "drop": (2, 5, math.sqrt(18)),  # Resulting prices: 2, 8
        "median": (5, 5, math.sqrt(18 / 4)),  # Resulting prices: 5, 2, 5, 8, 5
        "ffill_bfill": (5, 4.4, math.sqrt(43.2 / 4)),  # Resulting prices: 2, 2, 2, 8, 8
        "interpolate": (4, 5.75, math.sqrt(24.75 / 3)),  # Resulting prices: 2, 5, 8, 8
    }
    expected = [(1, strategy, *stats) for strategy, stats in stats_by_strategy.items()]
    expected += [(2, strategy, 0, None, None) for strategy in stats_by_strategy]
    assert_rows_equal(price_series.compare_fill_strategies(spark, data_dir), expected)


def test_schema_inference_widens_types_for_row_outside_sample(spark, tmp_path):
    lines = [raw_feeds.CSV_HEADER, "", *['U1,2024-02-29, -3 ,"A, B",5,N/A'] * 200]
    lines += ["7,2023-02-29,4.5,,much"]
    rows = [(i, "users_csv", "a.csv", line) for i, line in enumerate(lines)]
    result_df = raw_feeds.infer_csv_schemas(
        spark, write_table(tmp_path, "raw_lines", rows)
    )
    expected = [
        ("user_id", 201, 1, 1, 0, "string", "string"),
        ("signup_date", 201, 0, 0, 200, "string", "date"),
        ("age", 201, 200, 201, 0, "double", "bigint"),
        ("city", 200, 0, 0, 0, "string", "string"),
        ("income", 201, 200, 200, 0, "string", "bigint"),
        ("is_paid", 0, 0, 0, 0, "string", "string"),
    ]
    assert_rows_equal(result_df.drop("file_name"), expected)


def test_reviews_are_encoded_with_training_vocabulary(spark, tmp_path):
    texts = ["Good, GOOD café!", "b2 " * 32 + "late", *[None] * 6, "late new", "caf"]
    reviews = [(i, text, i % 2) for i, text in enumerate(texts)]
    result_df = review_texts.build_encoded_dataset(
        spark, write_table(tmp_path, "reviews", reviews[::-1])
    )
    token_ids = [[2, 2, 3], [4] * 32, *[[]] * 6, [5, 1], [3]]
    lengths = [3, 33, *[0] * 6, 2, 1]
    splits = ["train"] * 8 + ["val", "test"]
    padded = [(ids + [0] * 32)[:32] for ids in token_ids]
    assert_rows_equal(result_df, zip(range(10), splits, [0, 1] * 5, padded, lengths))


def test_contrastive_loss_with_duplicate_captions(spark, tmp_path):
    x_vector = [3.0] + [0.0] * 63
    y_vector = [0.0, 2.0] + [0.0] * 62
    pairs = [
        (1, 1, 0, x_vector, x_vector),
        (2, 1, 0, y_vector, x_vector),
        (3, 1, 0, [0.0] * 64, x_vector),
    ]
    pairs += [(i, 2, 0, x_vector, y_vector) for i in range(10, 43)]
    result_df = retrieval.evaluate_contrastive_loss(
        spark, write_table(tmp_path, "image_pairs", pairs)
    )
    text_loss = math.log(1 + math.exp(-1 / 0.07)) + 1 / 0.07 / 2
    first_batch = (1, 0, 2, math.log(2), text_loss, (math.log(2) + text_loss) / 2)
    assert_rows_equal(
        result_df, [first_batch, (2, 0, 32, *[math.log(32)] * 3), (2, 1, 1, 0, 0, 0)]
    )


def test_box_overlaps_excludes_touching_and_invalid_boxes(spark, tmp_path):
    corners = [
        (0, 0, 2, 2),
        (1, 1, 3, 3),
        (2, 0, 4, 1),
        (2, 2, 0, 0),
        (0, 0, 2, 2),
        (0, 0, 9, NAN),
    ]
    boxes = [(*box, 0.5, i) for i, box in enumerate(corners)]
    images = [
        {"pair_id": 1, "boxes": boxes},
        {"pair_id": 2, "boxes": boxes[:1]},
        {"pair_id": 3},
    ]
    result_df = image_analysis.box_overlaps(
        spark, write_table(tmp_path, "image_pairs", images)
    )
    assert_rows_equal(
        result_df, [(1, 0, 1, 1, 1 / 7), (1, 0, 4, 4, 1), (1, 1, 4, 1, 1 / 7)]
    )
