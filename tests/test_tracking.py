"""Tests for the run store and the model registry."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablewright.plans import run_tracking
from tablewright.sources.schemas import TRACKING_EVENTS
from tablewright.sources.stores import TrackedRun
from tests.comparison import assert_rows_equal, read_lines, read_records
from tests.tables import write_table


def read_stored_events(spark, store_dir):
    return spark.read.schema(TRACKING_EVENTS).parquet(f"{store_dir}/events/*")


def test_runs_are_isolated_and_exception_marks_run_failed(spark, table, tmp_path):
    with TrackedRun(spark, str(tmp_path), "demo") as successful_run:
        successful_run.log_params({"depth": 4})
        successful_run.log("tag", "owner", "risk")
        successful_run.log_metrics({"auc": 0.9}, step=2)
        successful_run.log_metrics({"auc": 0.1}, step=1)
        with successful_run.artifact("note") as path:
            table("text string", ("fine",)).write.text(path)
        active_runs_df = run_tracking.build_run_table(
            read_stored_events(spark, tmp_path), [], []
        )
        assert active_runs_df.first().status == "RUNNING"
    with pytest.raises(ZeroDivisionError), TrackedRun(
        spark, str(tmp_path), "demo"
    ) as failed_run:
        with failed_run.artifact("note"):
            failed_run.log_metrics({"auc": 1 / 0})

    events_df = read_stored_events(spark, tmp_path)
    runs_df = run_tracking.build_run_table(events_df, ["auc"], ["depth"]).drop(
        "experiment", "started_at"
    )
    assert_rows_equal(
        runs_df,
        [
            (successful_run.run_id, "FINISHED", 0.9, "4"),
            (failed_run.run_id, "FAILED", None, None),
        ],
    )
    (artifact,) = events_df.filter(F.col("kind") == "artifact").collect()
    assert artifact.run_id == successful_run.run_id
    assert spark.read.text(artifact.text_value).first().value == "fine"


def test_registry_handles_late_and_duplicate_events(spark, tmp_path):
    history = [
        ("register", None, 1),
        ("register", None, 2),
        ("stage", "Production", 1),
        ("alias", "champion", 1),
        ("stage", "Production", 2),
        ("alias", "champion", 2),
        ("stage", "Staging", 2),
        ("stage", "Production", 3),
    ]
    start = datetime(2024, 1, 1)
    events = [
        (i, start + timedelta(i), "e", f"run{i}", kind, "m", text, None, None, version)
        for i, (kind, text, version) in enumerate(history)
    ]

    def merge_events(event_batch: list):
        data_dir = write_table(tmp_path, "tracking_events", event_batch)
        return run_tracking.update_registry(spark, data_dir, tmp_path / "out")

    expected_initial = [("m", 1, "run0", "Production", ["champion"], True)]
    assert_rows_equal(merge_events(events[:1] + events[2:]), expected_initial)
    expected_final = [
        ("m", 1, "run0", "Archived", [], False),
        ("m", 2, "run1", "Staging", ["champion"], True),
    ]
    for event_batch in (events[1:2], events[:4], [], events):
        assert_rows_equal(merge_events(event_batch), expected_final)
    assert [
        row["event_id"] for row in read_records(tmp_path / "out/unregistered_events")
    ] == [7]


def test_report_is_logged_as_artifact_with_one_table_per_experiment(
    spark, odd_data, tmp_path
):
    latest_runs = run_tracking.reproducibility_report(
        spark, odd_data, tmp_path
    ).collect()
    (run,) = run_tracking.build_run_table(
        read_stored_events(spark, tmp_path / "run_store"), [], []
    ).collect()
    lines = read_lines(tmp_path / "run_store" / "artifacts" / run.run_id / "report.md")
    assert run.status == "FINISHED"
    assert [line for line in lines if line.startswith("#")] == ["## a", "## b|c"]
    assert sum(
        line.startswith("| run") and "run_id" not in line for line in lines
    ) == len(latest_runs)
