"""Parquet-backed stores: an upsert table and an event log for experiment tracking."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources.folders import find_paths, locate
from tablewright.sources.schemas import TRACKING_EVENTS


class UpsertTable:
    """A merge-on-read table with one row per key and exactly-once upserts by batch ID.

    Each batch contains only changed keys, and reads return the latest row per key. Every write
    attempt uses its own directory and is committed by Spark's `_SUCCESS` marker, so readers never
    see partial writes. After `compact_after` batches, the next one is written as a full snapshot
    to limit read amplification.

    A writer deletes its own directories once two newer snapshots exist. This bounds the directory
    count for long-running streams while giving in-flight reads time to finish. Directories from
    earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        )
        self.keys = list(keys)
        self.compact_after = compact_after
        self._own_folders: set[str] = set()

    def batches(self) -> dict[int, str]:
        """Return the directory of each committed batch, keyed by batch ID, oldest first."""
        markers = find_paths(self.spark, f"{self.path}/*/_SUCCESS")
        dir_names = [marker.split("/")[-2] for marker in markers]
        return {int(name.split("-")[0]): f"{self.path}/{name}" for name in dir_names}

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch unless already committed, so `foreachBatch` replays are idempotent."""
        if batch_id in self.batches():
            # A stateful stream commits its state only if the batch is fully evaluated.
            changes.write.format("noop").mode("append").save()
            return
        df = changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        batch_type = "changes"
        live_dirs = self._live_folders()
        if len(live_dirs) >= self.compact_after:
            df = self._newest(df.unionByName(self._versions()))
            batch_type = "snapshot"
        batch_dir = f"{self.path}/{batch_id:012d}-{uuid.uuid4().hex}-{batch_type}"
        df.write.parquet(batch_dir)
        if batch_type == "snapshot":
            for expired_dir in self._own_folders.difference(live_dirs):
                fs, hadoop_path = locate(self.spark, expired_dir)
                fs.delete(hadoop_path, True)
                self._own_folders.remove(expired_dir)
        self._own_folders.add(batch_dir)

    def current_rows(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions()).drop("_batch")

    def _live_folders(self) -> list[str]:
        batch_dirs = list(self.batches().values())
        snapshot_indices = [
            i for i, path in enumerate(batch_dirs) if path.endswith("snapshot")
        ]
        return batch_dirs[max(snapshot_indices, default=0) :]

    def _versions(self) -> DataFrame:
        stored_schema = StructType(list(self.schema)).add("_batch", "long")
        return self.spark.read.schema(stored_schema).parquet(*self._live_folders())

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return (
            versions.withColumn("_age", row_number)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


class TrackedRun:
    """A training run that appends its events to `<store_dir>/events/<run_id>`.

    As a context manager, it sets the status to FINISHED on success and FAILED on an exception.
    If the process crashes, the status stays RUNNING. Each run writes only to its own directories.
    """

    def __init__(self, spark: SparkSession, store_dir: str, experiment: str):
        run_uuid = uuid.uuid4()
        self.run_id = run_uuid.hex
        self._spark = spark
        self._store_dir = store_dir
        self._experiment = experiment
        # Event IDs increment from a random offset, so runs do not need a shared counter.
        self._event_ids = count(run_uuid.int % 2**62)
        self._pending: list[dict] = []

    def __enter__(self) -> Self:
        self.log("status", "status", "RUNNING")
        self.flush()
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self.log("status", "status", "FAILED" if error_type else "FINISHED")
        self.flush()

    def log(
        self,
        kind: str,
        name: str,
        text: str | None = None,
        number: float | None = None,
        step: int | None = None,
        version: int | None = None,
    ) -> None:
        """Buffer an event of any kind, such as a tag or a model stage transition."""
        self._pending.append(
            {
                "event_id": next(self._event_ids),
                "logged_at": datetime.now(UTC).replace(tzinfo=None),
                "experiment": self._experiment,
                "run_id": self.run_id,
                "kind": kind,
                "name": name,
                "text_value": text,
                "num_value": None if number is None else float(number),
                "step": step,
                "version": version,
            }
        )

    def log_params(self, params: Mapping[str, Any]) -> None:
        """Log parameters as strings."""
        for name, value in params.items():
            self.log("param", name, str(value))

    def log_metrics(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        """Log metrics. A metric's current value is the one logged at its highest step."""
        for name, value in metrics.items():
            self.log("metric", name, number=value, step=step)

    @contextmanager
    def artifact(self, name: str) -> Iterator[str]:
        """Yield the path `<store_dir>/artifacts/<run_id>/<name>` and log it on success."""
        path = f"{self._store_dir}/artifacts/{self.run_id}/{name}"
        yield path
        self.log("artifact", name, path)

    def flush(self) -> None:
        """Append the buffered events to the event log as a single file."""
        events = self._spark.createDataFrame(
            pa.Table.from_pylist(self._pending), TRACKING_EVENTS
        )
        events.coalesce(1).write.mode("append").parquet(
            f"{self._store_dir}/events/{self.run_id}"
        )
        self._pending.clear()
