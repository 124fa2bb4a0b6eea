"""Tests for jobs and their steps on small synthetic inputs with hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tablewright.plans import (
    credit_risk,
    customers,
    loan_exploration,
    orders_and_stock,
    price_series,
    raw_feeds,
    retrieval,
    review_texts,
    salaries,
    service_requests,
    workforce,
)
from tests.comparison import assert_rows_equal
from tests.tables import INF, NAN, write_table


def write_staff_export(data_dir, **columns) -> str:
    """Write an employees table from the given column values, one employee per row."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    employees = [
        {"row_no": index, "emp_id": index} | row for index, row in enumerate(rows)
    ]
    return write_table(data_dir, "employees", employees)


def test_reconciliation_labels_matched_and_unmatched_rows(spark, tmp_path):
    write_table(tmp_path, "shop_orders", [(1, 1), (1, 1), (2, 2), (3, None)])
    data_dir = write_table(tmp_path, "shop_customers", [(1,), (3,)])
    reconciled_df = orders_and_stock.reconcile_orders_with_customers(spark, data_dir)
    assert_rows_equal(
        reconciled_df.select("customer_id", "presence"),
        [
            (1, "both"),
            (1, "both"),
            (2, "left_only"),
            (None, "left_only"),
            (3, "right_only"),
        ],
    )


def test_cardinality_check_reports_join_size_and_raises_on_violation(spark, tmp_path):
    data_dir = write_staff_export(
        tmp_path, mgr_id=[1, 1, 2, None], emp_id=[1, 1, 3, None]
    )
    join_keys = ("employees.mgr_id", "employees.emp_id")
    cardinality_df = orders_and_stock.check_join_cardinality(
        spark, data_dir, {"j": (*join_keys, "m:m")}
    )
    assert_rows_equal(cardinality_df, [("j", 4, 4, 1, 4, 8, 4, "m:m")])
    with pytest.raises(ValueError, match="the left side repeats a key"):
        orders_and_stock.check_join_cardinality(
            spark, data_dir, {"j": (*join_keys, "1:m")}
        )


def test_asof_join_uses_latest_quote_on_or_before_order_date(spark, tmp_path, any_size):
    quotes = [
        (1, 1, datetime(2024, 1, 2, 23, 59), 10.0),
        (2, 1, datetime(2024, 1, 5), 12.0),
    ]
    orders = [(1, date(2024, 1, day)) for day in (1, 2, 4, 9)]
    orders += [(2, date(2024, 1, 9)), (None, date(2024, 1, 9)), (1, None)]
    write_table(tmp_path, "price_history", quotes)
    data_dir = write_table(
        tmp_path, "shop_orders", [(n, 1, *order) for n, order in enumerate(orders)]
    )
    priced_df = orders_and_stock.join_orders_to_prices_asof(spark, data_dir).select(
        "order_id", "price"
    )
    assert_rows_equal(priced_df, enumerate([None, 10, 10, 12, None, None, None]))


def test_names_are_trimmed_of_unicode_whitespace_and_title_cased(spark, tmp_path):
    names = [" o'NEIL élan-vital  3d\t\n", " 　", None]
    data_dir = write_table(tmp_path, "shop_products", enumerate(names))
    cleaned_df = orders_and_stock.clean_catalog(spark, data_dir).select(
        "product_id", "title_name"
    )
    assert_rows_equal(cleaned_df, enumerate(["O'Neil Élan-Vital  3D", "", None]))


def test_bins_are_right_closed_and_equal_incomes_share_a_quartile(spark, tmp_path):
    profiles = [(0, 1), (25, 1), (26, 1), (100, 9), (101, None)]
    rows = [
        {"customer_id": age, "age": age, "income": income} for age, income in profiles
    ]
    features_df = customers.feature_table(
        spark, write_table(tmp_path, "shop_customers", rows)
    )
    expected = [(group, "Q1_Low") for group in (None, "Youth", "Young Adult")]
    expected += [("Senior", "Q4_High"), (None, None)]
    assert_rows_equal(features_df.select("age_group", "income_quartile"), expected)


def test_pivot_totals_are_computed_from_source_rows(spark, tmp_path):
    levels = ["Junior", "Junior", "Mid"]
    data_dir = write_staff_export(
        tmp_path, dept=["All", "All", "b"], job_level=levels, salary=[1, 3, 8]
    )
    dept_rows = [("All", False, 2, None, None, 2), ("b", False, None, 8, None, 8)]
    assert_rows_equal(
        salaries.pivot_salaries(spark, data_dir),
        [*dept_rows, ("All", True, 2, 8, None, 4)],
    )


def test_experience_quartiles_use_nearest_rank_rounded_up(spark, tmp_path):
    data_dir = write_staff_export(
        tmp_path, dept="aaaa", salary=[50_000] * 4, years_exp=[1, 2, 3, 10]
    )
    assert_rows_equal(
        workforce.assess_retention_risk(spark, data_dir), [("a", 0, None, 2, 3, 3)]
    )


def test_employees_are_partially_deduplicated_before_shuffle(spark, small_data, capsys):
    workforce.top_earners(spark, small_data).explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    salaries.get_engineers_above_target(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(salary,100000)" in plan and "hire_date" not in plan


def test_pivot_restores_wide_format_and_rejects_duplicate_entries(table):
    schema = "id int, measure string, amount double"
    long_df = table(
        schema, (1, "a", 1.5), (1, "b", None), (2, "a", None), (2, "b", None)
    )
    assert_rows_equal(
        workforce.pivot_measures(long_df, ["id"], "ab"),
        [(1, 1.5, None), (2, None, None)],
    )
    with pytest.raises(SparkRuntimeException, match="'a' occurs more than once"):
        workforce.pivot_measures(
            table(schema, (1, "a", 5), (1, "a", None)), ["id"], "a"
        ).collect()


def test_missing_prices_are_imputed_with_each_fill_method(spark, tmp_path):
    prices = [None, 1, None, NAN, INF, 5, None]
    quotes = [(n, 1, datetime(2024, 1, 1), price) for n, price in enumerate(prices)]
    data_dir = write_table(tmp_path, "price_history", quotes)
    filled = (
        price_series.fill_missing_prices(spark, data_dir)
        .orderBy("quote_id")
        .toArrow()
        .to_pydict()
    )
    assert filled["forward"] == [None, 1, 1, 1, 1, 5, 5]
    assert filled["backward"] == [1, 1, 5, 5, 5, 5, None]
    assert filled["forward_one"] == [None, 1, 1, None, None, 5, 5]
    assert filled["linear"] == [None, 1, 2, 3, 4, 5, 5]
    assert filled["nearest"] == [None, 1, 1, 1, 5, 5, None]


def test_resampled_periods_are_labelled_by_end_date(spark, tmp_path):
    quotes = [(1, 1, datetime(2024, 3, 31), 1.0), (2, 1, datetime(2024, 4, 1), 2.0)]
    resampled_df = price_series.resample_prices(
        spark, write_table(tmp_path, "price_history", quotes)
    )
    sunday = date(2024, 3, 31)
    labels = {
        "business_day": (date(2024, 3, 29), date(2024, 4, 1)),
        "week": (sunday, date(2024, 4, 7)),
        "month": (sunday, date(2024, 4, 30)),
        "quarter": (sunday, date(2024, 6, 30)),
    }
    expected = [
        (grain, *period)
        for grain, days in labels.items()
        for period in zip(days, (1, 2))
    ]
    assert_rows_equal(
        resampled_df.select("grain", "period_label", "last_price"), expected
    )


def test_imputed_median_is_not_truncated_in_integer_column(spark, tmp_path):
    rows = [{"age": 1, "defaulted": 0}, {"age": 2, "defaulted": 0}, {"defaulted": 1}]
    data_dir = write_table(tmp_path, "credit_applications", rows)
    age_stats_df = loan_exploration.compare_feature_means_by_target(
        spark, data_dir
    ).filter(F.col("feature") == "age")
    assert_rows_equal(age_stats_df, [("age", 2, 1, 1.5, 1.5, 0)])


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (loan_exploration.build_eda_report, 9),
        (loan_exploration.audit_missing_values, 17),
        (loan_exploration.rank_correlation_pairs, 36),
        (loan_exploration.compare_feature_means_by_target, 8),
    ],
)
def test_column_reports_preserve_row_count_on_empty_input(spark, tmp_path, job, rows):
    assert (
        len(job(spark, write_table(tmp_path, "credit_applications", [])).collect())
        == rows
    )


def test_sparse_columns_are_dropped_before_incomplete_rows(spark, tmp_path):
    rows = [(1, 30, NAN), (2, 40, 1.0), (3, None, None), (4, None, NAN)]
    data_dir = write_table(tmp_path, "credit_applications", rows)
    complete_df = loan_exploration.drop_missing_values(spark, data_dir)
    assert complete_df.columns == ["application_id", "age"]
    assert_rows_equal(complete_df, [(1, 30), (2, 40)])


def test_csv_types_are_inferred_from_all_rows(spark, tmp_path):
    names = ["1"] * 500 + ["1.5"]
    hire_dates = [date(2024, 1, 1)] * 500 + [None]
    types_df = workforce.compare_inferred_csv_types(
        spark, write_staff_export(tmp_path, name=names, hire_date=hire_dates)
    )
    assert_rows_equal(
        types_df.filter(F.col("column_name").isin("name", "hire_date")).drop(
            "sampled_type"
        ),
        [("name", "string", "double", 0), ("hire_date", "date", "date", 1)],
    )


def test_signup_dates_are_parsed_in_all_supported_formats(table):
    valid_dates = (
        "2024-03-09",
        "2024/03/09",
        "09 Mar 2024",
        "09/03/2024",
        "2024-03-09 14:30:00",
    )
    invalid_dates = ("2023-02-29", "2024-03-09 24:30:00", "bad-date")
    expected = dict.fromkeys(valid_dates, date(2024, 3, 9)) | dict.fromkeys(
        invalid_dates
    )
    lines_df = table("line string", *[(f"{text},{text},,,,",) for text in expected])
    assert_rows_equal(
        raw_feeds.parse_csv_users(lines_df).select("user_id", "signup_date"),
        expected.items(),
    )


def test_signup_numeric_fields_are_parsed_strictly(table):
    expected = [
        (" -7 ", -7, -7),
        ("7.0", None, 7),
        ("3000000000", None, 3e9),
        ("1e3", None, 1e3),
        (".5", None, 0.5),
        ("12d", None, None),
        ("NaN", None, None),
    ]
    lines_df = table(
        "line string", *[(f"{text},,{text},,{text},",) for text, _, _ in expected]
    )
    assert_rows_equal(
        raw_feeds.parse_csv_users(lines_df).select("user_id", "age", "income"), expected
    )


def test_request_validation_lists_failed_fields_in_order(spark, tmp_path):
    common_fields = '"income": 15000, "loan_amount": 1e3, "credit_utilization": 1, "late_payments_12m": 0'
    cases = {
        '"age": 18, "region": "West", "channel": "Online", "other": 1': [],
        '"age": "75", "region": "west", "channel": "Online"': ["region"],
        '"age": 40.0, "region": "West", "channel": "Online "': ["channel"],
        '"age": 33.5, "region": 1, "channel": null': ["age", "region", "channel"],
        '"age": true, "region": ["West"], "channel": "Online"': ["age", "region"],
        '"nested": {"age": 30, "region": "West"}, "channel": "Online"': [
            "age",
            "region",
        ],
        '"age": ': ["body"],
        '"age": 18, "region": "West", "channel": "Online"}] junk ': ["body"],
    }
    bodies = [f"{{{common_fields}, {fields}}}" for fields in cases]
    requests = [
        (n, datetime(2024, 1, 1), "/credit/predict", body)
        for n, body in enumerate(bodies)
    ]
    validated_df = credit_risk.request_validation(
        spark, write_table(tmp_path, "api_requests", requests)
    )
    assert_rows_equal(
        validated_df.select("request_id", "failed_fields"), enumerate(cases.values())
    )


def test_purchase_validation_reports_rejection_reason(table):
    cases = [
        ("/predict", '{"age": 30, "income": 1}', None),
        ("/predict", '{"age": 30, "income": 1, "vip": "true"}', "invalid vip"),
        ("/predict", '{"income": 1, "vip": null}', "invalid age, vip"),
        ("/predict", "[]", "the body is not a JSON object"),
        (
            "/predict_batch",
            '{"items": [{"age": 1, "income": 1}, {"age": 1}]}',
            "invalid income",
        ),
        ("/predict_batch", '{"items": []}', "items is not a list of 1 to 200 records"),
        ("/predict_batch", '{"items": 5}', "items is not a list of 1 to 200 records"),
        (
            "/predict",
            '{"age": 30, "income": 1}] junk }',
            "the body is not a JSON object",
        ),
        ("/predict", '{"age": 30, "income": 1, "x": 1, "x": 2, "items": 5}', None),
        (
            "/predict_batch",
            '{"items": [{"age": 30, "income": 1, "x": 1, "x": 2}]}',
            None,
        ),
    ]
    record = '{"age": 30, "income": 1}'
    for items in (
        record,
        f"[{record}, 5]",
        f'[5, {{"items": [{record}]}}]',
        f"[[{record}]]",
    ):
        body = f'{{"items": {items}}}'
        cases.append(
            ("/predict_batch", body, "items is not a list of 1 to 200 records")
        )
    requests_df = table(
        "request_id int, endpoint string, body string", *[(1, *c) for c in cases]
    )
    validated_df = service_requests.validate_purchase_requests(requests_df)
    assert_rows_equal(validated_df.select("endpoint", "body", "reason"), cases)


def test_local_time_follows_daylight_saving(spark, tmp_path):
    requests = [(1, datetime(2024, 3, 10, 6, 59)), (2, datetime(2024, 3, 10, 7, 0))]
    calendar_df = service_requests.extract_calendar_fields(
        spark, write_table(tmp_path, "api_requests", requests)
    )
    expected = [(1, datetime(2024, 3, 10, 1, 59)), (2, datetime(2024, 3, 10, 3, 0))]
    assert_rows_equal(calendar_df.select("request_id", "new_york"), expected)


def test_rare_and_unseen_tokens_map_to_unknown_id(table, any_size, monkeypatch):
    monkeypatch.setattr(review_texts, "COMMON_TOKENS", 1)
    reviews_df = table(
        "review_id int, tokens array<string>", (2, list("baca")), (-1, ["b"]), (3, [])
    )
    vocabulary = review_texts.build_vocabulary(
        reviews_df, ["first_seen"], first_id=2, min_frequency=2
    )
    encoded_df = review_texts.encode_tokens(reviews_df, vocabulary, unknown_id=1)
    assert_rows_equal(encoded_df, [(2, [2, 3, 1, 3]), (-1, [2]), (3, [])])


def test_only_complete_finite_nonzero_vectors_are_valid(table):
    zeros = [0.0] * 63
    vectors = [
        [-1.0, *zeros],
        [1.0],
        None,
        *[[value, *zeros] for value in (0.0, None, NAN, -INF)],
    ]
    vectors_df = table("id int, vector array<float>", *enumerate(vectors))
    assert_rows_equal(
        vectors_df.filter(retrieval.is_valid_vector("vector")).select("id"), [(0,)]
    )
