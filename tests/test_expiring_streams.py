"""Test the output, state eviction and restarts of watermarked streams on synthetic data."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pytest

from tablewright.streaming import expiring
from tests.comparison import assert_rows_equal, read_report
from tests.tables import settings, write_table


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def read_progress_reports(output_dir: Path) -> list[dict]:
    n_batches = len(list((output_dir / "progress").iterdir()))
    return [
        read_report(output_dir / "progress", f"batch={batch_id}")
        for batch_id in range(n_batches)
    ]


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


def test_daily_totals_are_emitted_once_and_evicted_after_eight_days(spark, tmp_path):
    def day(offset: int) -> date:
        return date(1969, 12, 28) + timedelta(offset)

    def ingest_orders(part_name: str, *orders: tuple):
        rows = [
            (
                1,
                1,
                product_id,
                day(order_day),
                quantity,
                0.0,
                0,
                datetime.combine(day(arrival_day), time.max),
            )
            for product_id, order_day, arrival_day, quantity in orders
        ]
        write_table(tmp_path, "shop_orders", rows, part=part_name)
        return expiring.close_days(
            spark, f"{tmp_path}/shop_orders.parquet", f"{tmp_path}/out"
        )

    first_batch = [
        (1, 0, 0, 2),
        (1, 0, 0, 2),
        (None, 0, 1, 5),
        (1, 1, 1, 0),
        (1, 99, 2, 1),
        (1, 7, 7, 1),
    ]
    assert ingest_orders("a", *first_batch).isEmpty()
    finalized_df = ingest_orders(
        "b", (1, 0, 7, 5), (1, 0, 8, 9), (2, 0, 8, 9), (3, 8, 8, 1), (4, 1, 9, 9)
    )
    expected = [
        (day(0), 1, 3, 9, 3, 1),
        (day(0), None, 1, 5, 5, 0),
        (day(0), 2, 0, 0, None, 1),
    ]
    assert_rows_equal(finalized_df, expected)
    existing_files = set((tmp_path / "out" / "day_totals").glob("*.parquet"))

    for table in ("day_totals", "late_orders"):
        delete_last_commit(tmp_path / "out" / "checkpoints" / table)
    expected += [
        (day(1), 4, 0, 0, None, 1),
        (day(7), 1, 1, 1, 1, 0),
        (day(8), 3, 1, 1, 1, 0),
    ]
    assert_rows_equal(ingest_orders("c", (1, 30, 30, 1)), expected)
    assert existing_files < set((tmp_path / "out" / "day_totals").glob("*.parquet"))
    state_sizes = [
        (report["open_days"], report["open_totals"])
        for report in read_progress_reports(tmp_path / "out")
    ]
    assert state_sizes == [(2, 3), (2, 3), (3, 4), (2, 2), (3, 3), (1, 1)]


def test_deduplicates_within_watermark_across_restarts_with_bounded_state(
    spark, tmp_path
):
    def make_request(request_id: int) -> tuple:
        body = [None, "", " {Cut"][request_id % 3]
        return (
            request_id,
            datetime(2024, 1, 1) + timedelta(hours=request_id),
            "/predict",
            body,
        )

    source_dir = f"{tmp_path}/api_requests.parquet"
    output_dir = tmp_path / "out"
    for start_id in range(0, 80, 20):
        # One late request and three duplicates arrive in the next run, within the watermark delay.
        request_ids = [*range(max(start_id - 4, 0), start_id + 20), start_id, start_id]
        request_ids.remove(start_id + 17)
        write_table(
            tmp_path, "api_requests", map(make_request, request_ids), part=str(start_id)
        )
        if start_id == 40:
            delete_last_commit(output_dir / "checkpoints" / "requests")
        archived_df = expiring.archive_requests(
            spark, source_dir, str(output_dir), timedelta(hours=5)
        )
    assert_rows_equal(
        archived_df,
        [make_request(request_id) for request_id in range(80) if request_id != 77],
    )

    batches = read_progress_reports(output_dir)
    row_counts = [
        (batch["rows_read"], batch["rows_dropped"])
        for batch in batches
        if batch["rows_read"]
    ]
    assert row_counts == [(21, 2), (25, 5), (25, 5), (25, 5)]
    assert max(batch["ids_remembered"] for batch in batches) <= 30
    assert batches[-1]["ids_remembered"] <= 10


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (expiring.close_sales_days, "shop_orders"),
        (expiring.request_archive, "api_requests"),
    ],
)
def test_empty_table(spark, tmp_path, job, name):
    assert job(spark, write_table(tmp_path, name, [])).isEmpty()
