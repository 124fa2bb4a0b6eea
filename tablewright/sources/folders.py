"""File system utilities for any storage Spark supports: HDFS, object stores and local disk."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Hadoop URI schemes identify the connector; PyArrow schemes identify the storage service.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_quoted_line_breaks(spark: SparkSession, csv_path: str) -> bool:
    """Return whether the CSV files need the reader's `multiLine` option.

    That option forces a single task to read each file, regardless of size. This check scans in
    parallel for a line with unbalanced quotes; if there is none, the files are splittable.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return not spark.read.text(csv_path).filter(quote_count % 2 == 1).isEmpty()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a PyArrow URI, using Spark's default scheme and host if omitted."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.toUri().getAuthority():
        hadoop_path = locate(spark, path)[0].makeQualified(hadoop_path)
    scheme, rest = hadoop_path.toUri().toASCIIString().split(":", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory for intermediate data that is cluster-wide and survives executor loss.

    Uses `spark.checkpoint.dir` or the context's active checkpoint directory. Only local mode may
    leave both unset; it falls back to the application's directory under `spark.local.dir`, which
    Spark deletes on exit. Also sets the checkpoint directory if needed, enabling
    `DataFrame.checkpoint()`.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = SparkFiles.getRootDirectory()
    if checkpoint_dir is None:
        # This creates a subdirectory that is no longer needed once the application exits.
        sc.setCheckpointDir(shared_dir)
        fs, hadoop_path = locate(spark, sc.getCheckpointDir())
        fs.deleteOnExit(hadoop_path)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory that is deleted when the context exits."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = locate(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, *output_names: str
) -> str:
    """Return a directory in which a job can safely overwrite the named outputs.

    If `output_dir` is given, each output must be absent, empty or from an earlier Spark write.
    Otherwise, returns a new path under the shared directory.
    """
    if output_dir is None:
        default_dir = f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
        log.info("No output folder was given; writing to %s", default_dir)
        return default_dir
    for name in output_names:
        path = f"{output_dir}/{name}"
        fs, hadoop_path = locate(spark, path)
        if find_paths(spark, f"{path}/{{_SUCCESS,_temporary,metadata/_SUCCESS}}"):
            continue
        if fs.exists(hadoop_path) and fs.getContentSummary(hadoop_path).getLength():
            raise FileExistsError(
                f"{path} holds files that no job wrote. Choose another folder."
            )
    return str(output_dir)
