"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.tables import SCHEMAS

TOLERANCE = 1e-8


def same(actual, expected, tolerance: float = TOLERANCE) -> bool:
    """Compare values with a float tolerance, treating NaNs as equal and recursing into lists."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            same(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_rows(rows: Iterable[Sequence], is_float: Sequence[bool]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value)
            for value, is_float_col in zip(row, is_float)
            if not is_float_col
        ]
        floats = [value for value, is_float_col in zip(row, is_float) if is_float_col]
        return exact, [f"{v:.6g}" if isinstance(v, int | float) else "" for v in floats]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = TOLERANCE
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    is_float = ["double" in data_type for _, data_type in df.dtypes]
    actual_rows = _sort_rows(df.collect(), is_float)
    expected_rows = _sort_rows(expected, is_float)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert same(
            actual_row, expected_row, tolerance
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame's columns and rows match a DuckDB query on the same tables."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())


@contextmanager
def count_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Count the Spark jobs run in the block. The count is appended to the yielded list on exit."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_counts = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_counts.append(len(sc.statusTracker().getJobIdsForGroup(group_id)))
    assert job_counts[0]


def read_lines(output_dir: Path) -> list[str]:
    """Read all lines from the text part files in a Spark output directory."""
    parts = sorted(output_dir.glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).split("\n")[:-1]


def read_records(output_dir: Path) -> list[dict]:
    """Read JSON Lines records from a Spark output directory."""
    return [json.loads(line) for line in read_lines(output_dir)]


def read_report(output_dir: Path, name: str) -> dict:
    """Read a job report stored as a single JSON object."""
    (report,) = read_records(output_dir / name)
    return report
