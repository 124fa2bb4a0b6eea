"""Tests for the CSV dialect, output directories and the upsert table."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import FileSystem
from pyspark.sql import functions as F

from tablewright.sources.folders import (
    CHECKPOINT_DIR_KEY,
    to_arrow_uri,
    has_quoted_line_breaks,
    resolve_output_dir,
    get_shared_dir,
    temporary_dir,
)
from tablewright.sources.schemas import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from tablewright.sources.stores import UpsertTable
from tests.comparison import assert_rows_equal
from tests.tables import INF, NAN, EDGE_CASE_TEXTS


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 0.1 + 0.2, date(1999, 12, 31), timestamp)
        for text in (*EDGE_CASE_TEXTS, '"', "a\rb")
    ]
    rows += [(None, None, None, None), ("", NAN, None, None), ("", -INF, None, None)]
    source_df = table("text string, x double, day date, at timestamp_ntz", *rows)
    source_df.write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_path}/copy")
    reader = spark.read.options(**CSV_READ_OPTIONS)
    assert_rows_equal(
        reader.csv(f"{tmp_path}/copy", source_df.schema, multiLine=True), rows
    )


def test_detects_line_breaks_in_quoted_fields(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('a,b\n"say ""hi"", twice",""\n')
    (tmp_path / "broken.csv").write_text('a,b\n"two\nlines",1\n')
    assert not has_quoted_line_breaks(spark, f"{tmp_path}/plain.csv")
    assert has_quoted_line_breaks(spark, f"{tmp_path}/broken.csv")


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.options(**CSV_READ_OPTIONS).csv(
            str(tmp_path), "a int, b int"
        ).collect()


def test_allows_overwriting_previous_output_but_not_unrelated_files(
    spark, table, tmp_path
):
    table("a int", (1,)).write.parquet(f"{tmp_path}/ours")
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep me")
    assert resolve_output_dir(spark, tmp_path, "ours", "new") == str(tmp_path)
    for name in ("theirs", "theirs/notes.txt"):
        with pytest.raises(FileExistsError):
            resolve_output_dir(spark, tmp_path, name)


def test_output_dir_defaults_to_unique_path_in_shared_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_cluster_requires_configured_shared_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_temporary_dir_is_deleted_on_exit(spark):
    with temporary_dir(spark) as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/rows")
    assert Path(temp_dir).parent.exists() and not Path(temp_dir).exists()


def test_paths_are_converted_to_pyarrow_uris(spark):
    assert to_arrow_uri(spark, "s3a://bucket/a store") == "s3://bucket/a%20store"
    assert (
        to_arrow_uri(spark, "hdfs://name-node:8020/store")
        == "hdfs://name-node:8020/store"
    )
    assert (
        FileSystem.from_uri(to_arrow_uri(spark, "/data/a store"))[1] == "/data/a store"
    )


def test_batch_upsert_is_idempotent_and_atomic(spark, table, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), "a int", ["a"])
    assert upsert_table.current_rows().isEmpty()
    with pytest.raises(Exception, match="disk full"):
        upsert_table.upsert(
            spark.range(1).select(F.raise_error("disk full").cast("int").alias("a")), 0
        )
    upsert_table.upsert(table("a int", (1,)), 0)
    upsert_table.upsert(table("a int", (9,)), 0)
    upsert_table.upsert(table("a int", (2,)), 1)
    assert_rows_equal(upsert_table.current_rows(), [(1,), (2,)])


def test_upserts_keep_latest_row_per_key_across_compactions(spark, table, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "k string, v int", ["k"], compact_after=2
    )
    for batch_id, key in enumerate(["a", "b", "a", None, None]):
        upsert_table.upsert(table("k string, v int", (key, batch_id)), batch_id)
    assert_rows_equal(upsert_table.current_rows(), [("a", 2), ("b", 1), (None, 4)])
    assert (
        len({Path(path).parent for path in upsert_table.current_rows().inputFiles()})
        <= 2
    )


def test_writer_expires_only_its_own_old_batches(spark, table, tmp_path):
    previous_writer = UpsertTable(spark, str(tmp_path), "k int, v int", ["k"])
    previous_writer.upsert(table("k int, v int", (9, 0)), 0)
    upsert_table = UpsertTable(
        spark, str(tmp_path), "k int, v int", ["k"], compact_after=2
    )
    for batch_id in range(1, 7):
        snapshot_df = upsert_table.current_rows()
        upsert_table.upsert(table("k int, v int", (batch_id % 2, batch_id)), batch_id)
    assert list(upsert_table.batches()) == [0, 4, 5, 6]
    assert_rows_equal(snapshot_df, [(9, 0), (1, 5), (0, 4)])
    assert_rows_equal(upsert_table.current_rows(), [(9, 0), (1, 5), (0, 6)])
