"""Tests that streams resume from their checkpoints and process each row exactly once."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.plans import credit_risk
from tablewright.streaming import credit_service, jobs
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.tables import settings, write_table


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def load_shuffled_rows(data_dir: str, table_name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return random.Random(0).sample(rows, len(rows))


def test_latency_monitor_runs_in_micro_batches_and_is_idempotent(
    spark, odd_data, tmp_path
):
    hourly_routes = connect_duckdb(odd_data).sql(
        r"""SELECT date_trunc('hour', time), r.method, r.path, list(r.status::INT),
                   list(r.ms::DOUBLE)
            FROM (SELECT try_strptime(line[:19], '%Y-%m-%d %H:%M:%S') AS time, regexp_extract(
                      line, 'method=(\S+) path=(\S+) status=(\d{3}) latency_ms=([\d.]+)$',
                      ['method', 'path', 'status', 'ms']) AS r FROM raw_lines)
            WHERE time IS NOT NULL AND r.ms != '' GROUP BY ALL"""
    )
    expected = []
    for *group_key, statuses, latencies in hourly_routes.fetchall():
        error_counts = [
            sum(status // 100 == status_class for status in statuses)
            for status_class in (4, 5)
        ]
        percentiles = np.quantile(latencies, [0.5, 0.95], method="inverted_cdf")
        metrics = (
            len(statuses),
            *error_counts,
            np.mean(latencies),
            max(latencies),
            *percentiles,
        )
        expected.append((*group_key, *metrics))

    for _ in range(2):
        assert_rows_equal(jobs.monitor_latency(spark, odd_data, tmp_path), expected)
    assert expected and len(list((tmp_path / "result").iterdir())) == 3


def test_stream_ingests_files_added_to_single_file_directory(spark, tmp_path):
    for row_no in (9, 1):
        write_table(
            tmp_path, "employees", [{"row_no": row_no, "emp_id": 7}], part=str(row_no)
        )
        employees_df = jobs.stream_first_employee_records(
            spark, str(tmp_path), tmp_path / "out"
        )
    assert_rows_equal(
        employees_df.select("emp_id", "row_no", "times_seen"), [(7, 1, 2)]
    )


def test_credit_stream_matches_batch_scoring_and_loads_new_model_version(
    spark, small_data, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    rows = load_shuffled_rows(small_data, "api_requests")
    model_params = credit_risk.RISK_MODEL_PARAMS._replace(trees=3)
    write_table(tmp_path, "api_requests", rows[0::3], part="first")
    write_table(tmp_path, "api_requests", rows[1::3], part="second")
    with pytest.raises(FileNotFoundError, match="Publish one first"):
        credit_service.serve_requests(spark, data_dir, output_dir)
    credit_service.publish_model(spark, small_data, output_dir, model_params)
    original_write = DataFrameWriter.parquet

    def write_then_crash(writer, path):
        original_write(writer, path)
        if path.endswith("scores/batch=1"):
            raise OSError("lost before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_crash)
        credit_service.run_credit_scoring(spark, data_dir, output_dir)

    credit_service.publish_model(
        spark, small_data, output_dir, model_params._replace(learning_rate=0.5)
    )
    write_table(tmp_path, "api_requests", rows, part="third")
    responses_df = credit_service.run_credit_scoring(spark, data_dir, output_dir)

    validated_df = credit_risk.request_validation(spark, data_dir, f"{tmp_path}/batch")
    assert_rows_equal(
        responses_df.select("request_id", "accepted"),
        validated_df.drop("failed_fields").collect(),
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").drop("batch")
    assert_rows_equal(
        quarantined_df, spark.read.parquet(f"{tmp_path}/batch/quarantine").collect()
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/batch/accepted")
    in_first_run = F.col("request_id").isin(
        [row["request_id"] for row in rows[0::3] + rows[1::3]]
    )
    for version, request_filter in ((1, in_first_run), (2, ~in_first_run)):
        model = credit_risk.load_model(spark, f"{output_dir}/models/{version}")
        expected_df = credit_risk.score_valid_requests(
            accepted_df.filter(request_filter), model
        ).drop("is_online")
        actual_df = responses_df.filter(F.col("model_version") == version).select(
            *expected_df.columns
        )
        assert not actual_df.isEmpty()
        assert_rows_equal(actual_df, expected_df.collect())
