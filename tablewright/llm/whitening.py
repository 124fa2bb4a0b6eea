"""PCA whitening of embeddings using MLlib's distributed block matrices.

Whitening projects vectors onto their principal components and scales each to unit variance, which
prevents a few directions from dominating a similarity search. Centred rows are split into indexed
blocks that form a tall `BlockMatrix` X. The scatter matrix X^T X has only one row per dimension,
so it is decomposed locally. A second block multiplication then applies the whitening matrix.

A vector is valid if it is non-null, has only finite entries and has the most common length among
such vectors (the longer on a tie). Invalid vectors are excluded from the fit and whitened to null.
Rows are not deduplicated. Zero-variance components are dropped, so empty input or a single vector
yields no components. Components of equal variance form an arbitrary orthogonal basis of their span.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tablewright.llm.columns import unpack_row
from tablewright.operators.parallelism import stage
from tablewright.sources.folders import create_scratch_dir

BLOCK_VALUES = 2**19
# Approximate maximum number of blocks of each operand held by one multiplication task.
BLOCKS_PER_TASK = 8
# MLlib lists every block to plan a multiplication, so taller matrices are split into panels.
PANEL_BLOCKS = 2**16
# Variances below this fraction of the largest are treated as rounding error.
MIN_VARIANCE_RATIO = 1e-11

_MODEL_SCHEMA = "component long, variance double, vector array<double>"

QUANTIZATION_STEPS = 256
REPORTED_COMPONENTS = 4


def is_finite_vector(vector: Column) -> Column:
    """Check whether a vector is non-null and has only finite entries.

    Unlike `forall`, this supports codegen. It relies on NaN sorting as the largest value, and on
    `array_contains` returning null for an array that contains a null.
    """
    entries = vector.cast("array<double>")
    is_bounded = F.coalesce(F.array_max(entries), F.lit(0.0)) < math.inf
    return is_bounded & F.array_contains(entries, -math.inf).eqNullSafe(False)


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    return is_finite_vector(vector) & (F.size(vector) == dimensions)


def _to_dense_matrix_struct(values: np.ndarray) -> pa.StructArray:
    """Convert an array to Spark's struct representation of a row-major MLlib dense matrix."""
    fields = to_arrow_type(MatrixUDT.sqlType())
    flat_values = pa.ListArray.from_arrays([0, values.size], values.ravel())
    field_values = [
        [1],
        [len(values)],
        [values.shape[1]],
        [None],
        [None],
        flat_values,
        [True],
    ]
    arrays = [pa.array(value, field.type) for value, field in zip(field_values, fields)]
    return pa.StructArray.from_arrays(arrays, fields=list(fields))


def _build_block_matrix(
    blocks: DataFrame,
    row: Column,
    column: Column,
    block_shape: tuple,
    grid_shape: tuple,
) -> BlockMatrix:
    """Build a `BlockMatrix` from the `block` column, avoiding the Python round trip of an RDD.

    A block may have fewer rows than `block_shape`; only inner dimensions must match to multiply.
    """
    indexed_blocks = blocks.select(
        F.struct(row.cast("long"), column.cast("long")), "block"
    )
    shape = [size * count for size, count in zip(block_shape, grid_shape)]
    java_matrix = callMLlibFunc(
        "createBlockMatrix", indexed_blocks, *block_shape, *shape
    )
    return BlockMatrix(java_matrix, *block_shape)


@dataclass(frozen=True)
class _Panel:
    """Materialized blocks of centred vectors: each `block`, its `number` and its source `rows`."""

    blocks: DataFrame
    n_blocks: int
    block_shape: tuple[int, int]

    def _tasks(self) -> int:
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self.n_blocks / BLOCKS_PER_TASK), min(self.n_blocks, parallelism)
        )

    def scatter(self) -> np.ndarray:
        """Compute the panel's scatter matrix, X^T X."""
        matrix = _build_block_matrix(
            self.blocks, F.col("number"), F.lit(0), self.block_shape, (self.n_blocks, 1)
        )
        # The result is a single block, so split the inner dimension to avoid computing it all in
        # one task. Only the JVM method exposes that option.
        product = matrix.transpose()._java_matrix_wrapper.call(
            "multiply", matrix._java_matrix_wrapper._java_model, self._tasks()
        )
        return BlockMatrix(product, *self.block_shape).toLocalMatrix().toArray()

    def times(self, factor: np.ndarray) -> DataFrame:
        """Multiply each centred vector by `factor`, returning its `row` and the resulting `vector`.

        MLlib partitions a product as a square grid, of which a tall matrix would fill only one
        column. The blocks are therefore reshaped into a square and multiplied by a block-diagonal
        matrix that repeats `factor`.
        """
        grid_size = math.isqrt(self.n_blocks - 1) + 1
        index = F.col("number")
        square = _build_block_matrix(
            self.blocks,
            F.floor(index / grid_size),
            index % grid_size,
            self.block_shape,
            (grid_size, grid_size),
        )

        def replicate_factor(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield batch.slice(i, 1).append_column(
                        "block", _to_dense_matrix_struct(factor)
                    )

        diagonal_ids = self.blocks.sparkSession.range(
            grid_size, numPartitions=self._tasks()
        )
        schema = StructType().add("id", "long").add("block", MatrixUDT())
        factors = diagonal_ids.mapInArrow(replicate_factor, schema)
        diagonal = _build_block_matrix(
            factors, F.col("id"), F.col("id"), factor.shape, (grid_size, grid_size)
        )
        product = square.multiply(diagonal)._java_matrix_wrapper._java_model
        product_blocks = callMLlibFunc("getMatrixBlocks", product).select(
            (F.col("_1._1") * grid_size + F.col("_1._2")).alias("number"),
            F.unwrap_udt("_2")["values"].alias("values"),
        )

        # The product's blocks are stored in column-major order.
        n_rows = F.size("rows")
        col_indices = F.sequence(F.lit(0), F.lit(factor.shape[1] - 1))

        def attach_vector(row: Column, row_index: Column) -> Column:
            vector = F.transform(
                col_indices, lambda j: F.get("values", j * n_rows + row_index)
            )
            return F.struct(row.alias("row"), vector.alias("vector"))

        # Use a sort-merge join: Spark would underestimate these few, large rows and broadcast them.
        joined = self.blocks.select("number", "rows").join(
            product_blocks.hint("merge"), "number"
        )
        return joined.select(F.inline(F.transform("rows", attach_vector)))


def _build_centred_panels(rows: DataFrame, mean: np.ndarray) -> list[_Panel]:
    """Split each partition's `vector`s into centred blocks and materialize them with their `row`s.

    Materializing keeps the assignment of rows to blocks stable across later task retries.
    """
    spark, dimensions = rows.sparkSession, len(mean)
    rows_per_block = max(BLOCK_VALUES // dimensions, 1)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, rows_per_block)
            for batch in batches
            for offset in range(0, len(batch), rows_per_block)
        )
        for index, chunk in enumerate(chunks):
            vectors = chunk["vector"].flatten().to_numpy().reshape(-1, dimensions)
            yield pa.record_batch(
                {
                    "turn": [index],
                    "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk["row"]),
                    "block": _to_dense_matrix_struct(vectors - mean),
                }
            )

    rows_type = ArrayType(rows.schema["row"].dataType)
    schema = (
        StructType()
        .add("turn", "long")
        .add("rows", rows_type)
        .add("block", MatrixUDT())
    )
    blocks = rows.mapInArrow(split_into_blocks, schema).withColumn(
        "part", F.spark_partition_id()
    )
    path = f"{create_scratch_dir(spark)}/blocks"
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_TASK).parquet(path)

    staged = spark.read.schema(blocks.schema).parquet(path)
    max_partition_id, max_index = staged.agg(F.max("part"), F.max("turn")).first()
    if max_partition_id is None:
        return []
    partitions_per_panel = max(PANEL_BLOCKS // (max_index + 1), 1)
    panels = []
    for start in range(0, max_partition_id + 1, partitions_per_panel):
        n_partitions = min(partitions_per_panel, max_partition_id + 1 - start)
        panel_df = staged.where(F.col("part").between(start, start + n_partitions - 1))
        indexed = panel_df.withColumn(
            "number", F.col("turn") * n_partitions + F.col("part") - start
        )
        panels.append(
            _Panel(
                indexed, n_partitions * (max_index + 1), (rows_per_block, dimensions)
            )
        )
    return panels


def covariance(df: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population covariance matrix of a column's valid vectors."""
    vector = F.col("vector")
    vectors = df.select(F.col(column).cast("array<double>").alias("vector"))
    size_counts = (
        vectors.where(is_finite_vector(vector))
        .groupBy(F.size(vector).alias("size"))
        .count()
    )
    dimensions, n_rows = size_counts.orderBy(
        F.desc("count"), F.desc("size")
    ).first() or (0, 0)
    if not dimensions:
        return np.zeros(0), np.zeros((0, 0))

    valid_df = vectors.where(_is_valid_vector(vector, dimensions))
    means = valid_df.select(F.posexplode(vector)).groupBy("pos").avg("col").collect()
    mean = np.array([value for _, value in sorted(means)])
    panels = _build_centred_panels(valid_df.withColumn("row", F.lit(True)), mean)
    return mean, sum(panel.scatter() for panel in panels) / n_rows


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model: the mean, unit-length components (as columns) and their variances."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a column's vectors with whitened vectors, preserving all other columns."""
        vector = F.col(column).cast("array<double>")
        is_valid = _is_valid_vector(vector, len(self.mean))
        if not len(self.variances):
            return df.withColumn(
                column, F.when(is_valid, F.array().cast("array<double>"))
            )

        null_vector = F.lit(None).cast("array<double>")
        valid_df = df.where(is_valid).select(
            F.struct("*").withField(column, null_vector).alias("row"),
            vector.alias("vector"),
        )
        whitening_matrix = self.components / np.sqrt(self.variances)
        whitened_dfs = [
            unpack_row(panel.times(whitening_matrix), {column: F.col("vector")})
            for panel in _build_centred_panels(valid_df, self.mean)
        ]
        invalid_df = df.where(~is_valid).withColumn(column, null_vector)
        return reduce(DataFrame.union, whitened_dfs, invalid_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so later vectors can be projected into the same space.

        The table has one row per `component`. Row 0 holds the mean and the total variance.
        """
        model_data = {
            "component": range(len(self.variances) + 1),
            "variance": [self.total_variance, *self.variances],
            "vector": pa.array([self.mean, *self.components.T], pa.list_(pa.float64())),
        }
        spark.createDataFrame(pa.table(model_data), _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`. Its size depends only on the vector dimensions."""
        table = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(path)
            .toArrow()
            .sort_by("component")
        )
        vectors = np.stack(table["vector"].to_numpy())
        variances = table["variance"].to_numpy()
        return cls(vectors[0], vectors[1:].T, variances[1:], float(variances[0]))


def fit_whitening(
    df: DataFrame, column: str, n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model, keeping the top `n_components` principal components (default: all).

    Signs are normalized so that each component's largest-magnitude entry is positive.
    """
    mean, cov = covariance(df, column)
    variances, components = np.linalg.eigh(cov)
    has_variance = variances > MIN_VARIANCE_RATIO * variances.max(initial=0)
    selected = np.flatnonzero(has_variance)[::-1][:n_components]
    signs = [np.sign(max(component, key=abs)) for component in components.T[selected]]
    return WhiteningModel(
        mean, components[:, selected] * signs, variances[selected], float(cov.trace())
    )


def _exact_squared_deviation(
    distinct_points: DataFrame, dimensions: int
) -> tuple[int, Column]:
    """Return the point count n and a `point`'s squared distance from the mean, scaled by n^2.

    The scaled distance is an exact integer, or null if it overflows 64 bits.
    """
    dimension_stats = (
        distinct_points.where(F.size("point") == dimensions)
        .select(F.posexplode("point"))
        .groupBy("pos")
        .agg(F.count("*").alias("n"), F.try_sum("col").alias("total"))
        .collect()
    )
    n = max((row.n for row in dimension_stats), default=0)
    totals = F.array(*[F.lit(row.total) for row in sorted(dimension_stats)]).cast(
        "array<long>"
    )
    deviations = F.zip_with(
        "point",
        totals,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total),
    )
    zero = F.lit(0).cast("long")
    return n, F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings using the top four components, returning one row per vector and component.

    Entries are floored to multiples of 1/256, and the quantized points are deduplicated for the fit
    so that duplicates do not bias the components. Rows with a null or non-finite vector are
    dropped. `identity_error` measures how far the whitened points' covariance is from the identity.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    quantized = F.transform(
        "embedding", lambda x: F.floor(QUANTIZATION_STEPS * x.cast("double"))
    )
    finite_df = embeddings.where(is_finite_vector(F.col("embedding")))
    points = stage(finite_df.select("vec_id", quantized.alias("point")))
    distinct_points = stage(points.select("point").distinct())
    model = fit_whitening(distinct_points, "point", REPORTED_COMPONENTS)

    n, deviation = _exact_squared_deviation(distinct_points, len(model.mean))
    # Two hashes (128 bits in total) of the source point form the deduplication key after whitening.
    point_hash = F.struct(F.xxhash64("point"), F.xxhash64(F.lit(1), "point"))
    enriched = points.withColumns({"deviation": deviation, "origin": point_hash})
    whitened = stage(model.transform(enriched, "point"))
    _, cov = covariance(stage(whitened.dropDuplicates(["origin"])), "point")
    identity_error = np.abs(cov - np.eye(len(cov))).max(initial=0)

    variance_ratios = F.lit((model.variances / model.total_variance).tolist())
    return whitened.select(
        "*", F.posexplode(variance_ratios.cast("array<double>"))
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("point", "pos").alias("whitened"),
        F.col("col").alias("explained"),
        F.lit(float(identity_error)).alias("identity_error"),
    )
