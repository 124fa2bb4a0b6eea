"""Test job output files and the command-line interface."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright import __main__ as cli
from tablewright.plans import (
    credit_risk,
    loan_exploration,
    raw_feeds,
    sales,
    service_requests,
    workforce,
)
from tablewright.plans.model_evaluation import build_binary_report
from tablewright.plans.orders_and_stock import reconcile_orders_with_customers
from tests.comparison import (
    assert_rows_equal,
    connect_duckdb,
    read_lines,
    read_records,
    read_report,
)


def read_csv_rows(directory: Path) -> list[dict]:
    parts = [part.read_text().splitlines() for part in sorted(directory.glob("part-*"))]
    return [row for lines in parts for row in csv.DictReader(lines)]


def write_export(directory: Path, name: str, rows: list[dict]) -> None:
    with (directory / f"{name}.csv").open("w", newline="") as file:
        writer = csv.DictWriter(
            file, StructType.fromDDL(sales.EXPORT_SCHEMAS[name]).names
        )
        writer.writeheader()
        writer.writerows(rows)


def test_cli_sales_report_overwrites_outputs(spark, tmp_path):
    order = {
        "order_id": 1,
        "customer_id": 1,
        "product_id": 1,
        "quantity": 1,
        "discount": 0.5,
    }
    orders = [
        order,
        order,
        order | {"order_id": 2, "customer_id": 9, "product_id": 2, "discount": 0},
        order | {"order_id": 3, "quantity": 0, "order_date": "2026-01-01"},
        order | {"order_id": 4, "order_date": "2025-01-02"},
    ]
    products = [
        {"product_id": 1, "category": "Toys", "cost_price": 1.0, "sell_price": 4.05},
        {"product_id": 2, "category": "Audio", "cost_price": 30.0, "sell_price": 20.0},
    ]
    write_export(tmp_path, "shop_orders", orders)
    write_export(tmp_path, "shop_products", products)
    write_export(tmp_path, "shop_customers", [{"customer_id": 1, "note": 'a "b",\nc'}])
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert (
            cli.main(
                ["sales-report", "--input", str(tmp_path), "--output", str(output_dir)]
            )
            == 0
        )

    assert read_report(output_dir, "summary") == {
        "total_revenue": 34.04,
        "total_profit": 2.04,
        "margin_pct": 5.99,
        "total_orders": 2,
        "unique_customers": 2,
        "avg_order_value": 17.02,
    }
    assert list(read_report(output_dir, "cleaning").values()) == [5, 1, 1, 3]
    assert read_records(output_dir / "sources")[0]["duplicate_rows"] == 1
    assert [row["category"] for row in read_csv_rows(output_dir / "category_kpis")] == [
        "Audio",
        "Toys",
    ]
    assert len(read_csv_rows(output_dir / "enriched_orders")) == 3
    assert len(read_csv_rows(output_dir / "customer_value")) == 2


@pytest.mark.parametrize(
    ("command", "advice"),
    [
        ("workforce-report", "Export employees"),
        ("explore-loans", "credit_applications.parquet"),
        ("evaluate-binary", "Export the predictions"),
        ("ingest-users", "Put the sign-up files"),
        ("credit-train", "Prepare the features first"),
        ("credit-score", "Train the model first"),
        ("credit-serve", "Publish one first"),
    ],
)
def test_cli_fails_with_actionable_error_on_missing_input(
    spark, tmp_path, capsys, command, advice
):
    assert cli.main([command, "--input", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert advice in capsys.readouterr().err


def test_cli_runs_job_by_dotted_path(spark, small_data, tmp_path):
    io_args = ["--input", small_data, "--output", str(tmp_path)]
    assert cli.main(["plans.workforce.top_earners", *io_args]) == 0
    assert spark.read.parquet(str(tmp_path / cli.RESULT_DIR)).count() == 10
    with pytest.raises(SystemExit):
        cli.main(["no-such-job", *io_args])


def test_cli_set_option_overrides_job_parameters(spark, small_data, tmp_path, capsys):
    io_args = ["--input", small_data, "--output", str(tmp_path)]
    command = [
        "plans.loan_exploration.condition_extract",
        *io_args,
        "--set",
        "columns=['age']",
    ]
    assert cli.main([*command, "--set", "condition=age == 40"]) == 0
    result_df = spark.read.parquet(str(tmp_path / cli.RESULT_DIR))
    assert_rows_equal(result_df.drop("application_id").distinct(), [(40,)])
    for invalid_arg, expected_error in (
        ("condition=age ==", "malformed"),
        ("limit=3", "named limit"),
    ):
        assert cli.main([*command, "--set", invalid_arg]) == 1
        assert expected_error in capsys.readouterr().err


def test_cli_where_option_filters_result(spark, small_data, tmp_path, capsys):
    command = [
        "plans.workforce.top_earners",
        "--input",
        small_data,
        "--output",
        str(tmp_path),
    ]
    earners = workforce.top_earners(spark, small_data).collect()
    min_salary = min(row.salary for row in earners)
    assert cli.main([*command, "--where", f"salary > {min_salary}"]) == 0
    result_df = spark.read.parquet(str(tmp_path / cli.RESULT_DIR))
    assert_rows_equal(result_df, [row for row in earners if row.salary > min_salary])
    assert cli.main([*command, "--where", "wage > 0"]) == 1
    assert "wage" in capsys.readouterr().err


def test_workforce_report_files(spark, odd_data, tmp_path):
    workforce.workforce_report(spark, odd_data, tmp_path)
    means = [
        float(row["avg_salary"])
        for row in read_csv_rows(tmp_path / "department_summary")
    ]
    assert len(means) > 1 and means == sorted(means, reverse=True)
    assert list((tmp_path / "enriched_staff").glob("*.zstd.parquet"))
    input_count = spark.read.parquet(f"{odd_data}/employees.parquet").count()
    output_count = spark.read.parquet(f"{tmp_path}/enriched_staff").count()
    profile = read_report(tmp_path, "source")
    assert (profile["rows"], profile["removed_rows"]) == (
        input_count,
        input_count - output_count,
    )
    assert profile["columns"]["row_no"] == {"type": "bigint", "nulls": 0}


def test_employee_table_round_trips_in_every_format(spark, odd_data, tmp_path):
    source_stats = connect_duckdb(odd_data).sql(
        """SELECT count(*), count(*) - count(name), count(*) FILTER (active), sum(length(name)),
                  sum(salary), max(hire_date) FROM employees"""
    )
    (expected,) = source_stats.fetchall()
    checks = workforce.check_format_roundtrip(spark, odd_data, tmp_path).filter(
        F.col("total_bytes") > 0
    )
    expected_rows = [(name, 0, 0, *expected) for name in workforce.FILE_FORMATS]
    assert_rows_equal(checks.drop("total_bytes"), expected_rows)
    arrays = [
        json.loads(part.read_text()) for part in (tmp_path / "json").glob("part-*")
    ]
    assert sum(map(len, arrays)) == expected[0]


def test_invalid_feed_lines_are_quarantined_verbatim(spark, tmp_path):
    # Synthetic sign-up records, some deliberately malformed.
    bad_csv = ["U2,2024-02-30,1,,1,1", "U3,,"]
    bad_json = ['{"user_id": "U', "[]", "{}] junk }"]
    feeds = {
        "users_csv": [raw_feeds.CSV_HEADER, "U1,09 Mar 2024,31,N/A,5,1", "", *bad_csv],
        "users_json": ['{"user_id": "U4", "age": "31"}', "", *bad_json],
    }
    for feed, lines in feeds.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "delivery").write_text("\r\n".join(lines))

    assert raw_feeds.run_csv_ingest(spark, tmp_path, tmp_path / "ingest").count() == 3
    assert read_lines(tmp_path / "ingest" / "quarantine") == bad_csv
    assert read_report(tmp_path / "ingest", "summary")["distinct_user_ids"] == 3
    assert raw_feeds.run_feed_union(spark, tmp_path, tmp_path / "union").count() == 4
    assert read_lines(tmp_path / "union" / "quarantine") == bad_json


def collect_request_ids(df) -> list[int]:
    return sorted(
        row.request_id for row in df.select("request_id").distinct().collect()
    )


def test_every_request_is_either_served_or_quarantined(spark, odd_data, tmp_path):
    requests_df = spark.read.parquet(f"{odd_data}/api_requests.parquet")
    scored_df = service_requests.run_batch_scoring(
        spark, odd_data, tmp_path / "purchases"
    )
    credit_risk.request_validation(spark, odd_data, tmp_path / "credit")
    services = {
        "purchases": (scored_df, "/predict"),
        "credit": (spark.read.parquet(f"{tmp_path}/credit/accepted"), "/credit"),
    }
    for name, (served_df, endpoint) in services.items():
        rejected_ids = collect_request_ids(
            spark.read.parquet(f"{tmp_path}/{name}/quarantine")
        )
        assert rejected_ids and not served_df.dropna().isEmpty()
        endpoint_df = requests_df.filter(F.col("endpoint").startswith(endpoint))
        assert sorted(
            collect_request_ids(served_df) + rejected_ids
        ) == collect_request_ids(endpoint_df)


def test_reported_join_row_counts_match_duckdb(spark, odd_data, tmp_path):
    reconcile_orders_with_customers(spark, odd_data, tmp_path)
    conn = connect_duckdb(odd_data)
    for join_type, n_rows in read_report(tmp_path, "join_sizes").items():
        sql = f"SELECT count(*) FROM shop_orders {join_type} JOIN shop_customers USING (customer_id)"
        assert conn.sql(sql).fetchall() == [(n_rows,)]


def test_processed_credit_table_and_profile(spark, odd_data, tmp_path):
    processed_df = credit_risk.prepare_features(spark, odd_data, tmp_path)
    profile = read_report(tmp_path, "profile")
    csv_rows = read_csv_rows(tmp_path / "processed")
    assert profile["raw_rows"] == profile["processed_rows"] == len(csv_rows)
    assert profile["columns"] == processed_df.columns == list(csv_rows[0])
    assert profile["null_counts"]["income"] == 0 < profile["null_counts"]["age"]


def test_text_reports(spark, small_data, tmp_path):
    loan_exploration.build_eda_report(spark, small_data, tmp_path)
    summary = "\n".join(read_lines(tmp_path / "summary"))
    for keyword in (
        "Shape",
        "collateral",
        "Outliers",
        "imbalanced",
        "Strongest correlation",
    ):
        assert keyword in summary

    metrics = build_binary_report(spark, small_data, tmp_path).first()
    lines = read_lines(tmp_path / "classification_report")
    positive_class_fields = lines[lines.index(metrics.model_name) + 3].split()
    expected = [
        1,
        metrics.precision,
        metrics.recall,
        metrics.f1,
        metrics.tp + metrics.fn,
    ]
    assert list(map(float, positive_class_fields)) == pytest.approx(expected, abs=1e-4)
