"""Image-text retrieval by cosine similarity in a shared embedding space.

The cross join of the vectors is never materialized. Spark partitions them into tiles of bounded
size, and each tile computes its similarities by matrix multiplication and emits `k` rows per query.
The search functions take queries and candidates as DataFrames with an `id` and a non-zero `vector`.

A group with more candidates than fit in a tile is first clustered into cells by k-means. Each query
searches its own cell, then probes only the cells that could improve its top `k`. This is exact.
"""

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.ordered import with_ordered_windows, position
from tablewright.operators.parallelism import is_small, salt_hot_keys, stage_if_large
from tablewright.operators.training import SEED
from tablewright.sources.folders import (
    resolve_output_dir,
    create_scratch_dir,
    get_shared_dir,
)
from tablewright.sources.schemas import IMAGE_PAIRS

log = logging.getLogger(__name__)

EMBEDDING_DIM = 64
TEMPERATURE = 0.07
BATCH_SIZE = 32
RECALL_K_VALUES = (1, 5)
DIRECTIONS = ["text_to_image", "image_to_text"]
GALLERY_TOP_K = 3
SEARCH_TOP_K = 5

TILE_ROWS = 8192
# Class vectors are serialized to every task, so limit how many are sent per pass.
CLASSES_PER_PASS = 2048

# Round similarities before comparing them so that floating-point noise cannot break a tie.
_SIMILARITY_DECIMALS = 9
_QUERIES_PER_MATMUL = 64
_CALIBRATION_QUERIES = 400
_MAX_HASH_TABLES = 256
_MIN_BUCKETS = 16
# Cell centroids are fitted with a few k-means iterations on a sample of the candidates.
_KMEANS_ITERATIONS = 2
_KMEANS_SAMPLES_PER_CELL = 64
# Safety margin for cosine bounds, well above any floating-point error.
_BOUND_TOLERANCE = 1e-5


def is_valid_vector(vector: str) -> Column:
    """Check that a vector has the expected dimension, is finite and is not all zeros.

    Unlike `forall`, these functions support codegen. NaN sorts as the largest value, and
    `array_contains` returns null rather than false for an array that contains a null.
    """
    max_value = F.array_max(vector)
    min_value = F.array_min(vector)
    is_finite = (max_value < math.inf) & ~F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    )
    return (
        (F.size(vector) == EMBEDDING_DIM)
        & is_finite
        & ((max_value > 0) | (min_value < 0))
    )


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow vector column to L2-normalized rows, so that dot products are cosines."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _top_k_dot_products(
    queries: np.ndarray, candidates: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` dot products as (indices, values); lower indices win ties."""
    indices = np.zeros((len(queries), k), dtype=np.int64)
    values = np.zeros(indices.shape)
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        chunk = slice(start, start + _QUERIES_PER_MATMUL)
        products = queries[chunk] @ candidates.T
        if decimals:
            products.round(decimals, out=products)
        row_idx = np.arange(len(products))
        for rank in range(k):
            max_idx = products.argmax(axis=1)
            indices[chunk, rank], values[chunk, rank] = (
                max_idx,
                products[row_idx, max_idx],
            )
            products[row_idx, max_idx] = -np.inf
    return indices, values


def _top_k_in_tile(
    tile: pa.Table, keys: Sequence[str], payload_cols: Sequence[str], k: int
) -> pa.Table:
    """Return the `k` nearest candidates for each query in a tile, breaking ties by lowest id."""
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    n_matches = min(k, len(candidates))
    top_idx = np.zeros((len(queries), n_matches), dtype=np.int64)
    similarity = np.zeros(top_idx.shape)
    if top_idx.size:
        query_vecs = _to_normalized_matrix(queries["vector"])
        candidate_vecs = _to_normalized_matrix(candidates["vector"])
        # float32 is more than twice as fast, and is sufficient when the gap between ranks k and
        # k + 1 exceeds its error bound. The few ambiguous queries are recomputed in float64.
        top_idx, approx_scores = _top_k_dot_products(
            np.float32(query_vecs), np.float32(candidate_vecs), n_matches + 1
        )
        error_bound = 4 * query_vecs.shape[1] * np.finfo(np.float32).eps
        top_idx = top_idx[:, :n_matches]
        is_ambiguous = approx_scores[:, -2] - approx_scores[:, -1] < error_bound
        top_idx[is_ambiguous], _ = _top_k_dot_products(
            query_vecs[is_ambiguous], candidate_vecs, n_matches, _SIMILARITY_DECIMALS
        )
        similarity = np.einsum("qd,qkd->qk", query_vecs, candidate_vecs[top_idx])

    query_rows = queries.select([*keys, *payload_cols]).take(
        np.repeat(np.arange(len(queries)), n_matches)
    )
    match_rows = candidates.select(payload_cols).take(top_idx.ravel())
    return pa.table(
        {name: query_rows[name] for name in keys}
        | {f"query_{name}": query_rows[name] for name in payload_cols}
        | {f"match_{name}": match_rows[name] for name in payload_cols}
        | {
            "similarity": similarity.ravel(),
            "score": similarity.round(_SIMILARITY_DECIMALS).ravel(),
        }
    )


def _group_into_tiles(
    vectors: DataFrame, keys: Sequence[str], tile_rows: int
) -> GroupedData:
    """Partition each group into tiles that pair a block of queries with a block of candidates.

    The `is_query` column distinguishes queries from candidates.
    """
    is_query = F.col("is_query")
    n_grid_rows = F.col("down")
    n_grid_cols = F.col("across")
    large_groups = stage_if_large(
        vectors.groupBy(*keys)
        .agg(
            F.greatest(F.ceil(F.count_if(is_query) / tile_rows), F.lit(1)).alias(
                "down"
            ),
            F.greatest(F.ceil(F.count_if(~is_query) / tile_rows), F.lit(1)).alias(
                "across"
            ),
        )
        .filter(n_grid_rows * n_grid_cols > 1)
    )

    # Replicate each query across its row of the tile grid, and each candidate across its column.
    grid_row = F.pmod(F.xxhash64("id"), n_grid_rows)
    grid_col = F.pmod(F.xxhash64("id"), n_grid_cols)
    row_tiles = F.sequence(grid_row * n_grid_cols, (grid_row + 1) * n_grid_cols - 1)
    column_tiles = F.sequence(grid_col, n_grid_rows * n_grid_cols - 1, n_grid_cols)
    salted, large_groups = salt_hot_keys(vectors, large_groups, keys)
    return (
        salted.join(large_groups, [*keys, "salt"], "left")
        .fillna({"down": 1, "across": 1})
        .withColumn(
            "tile", F.explode(F.when(is_query, row_tiles).otherwise(column_tiles))
        )
        .select(*vectors.columns, "tile")
        .groupBy(*keys, "tile")
    )


def _tile_winners(
    vectors: DataFrame, keys: Sequence[str], k: int, tile_rows: int | None
) -> DataFrame:
    """Search each group by brute force and return the top `k` matches per query and tile.

    The result contains the keys, `similarity`, its rounded `score`, and the payload columns as
    `query_<name>` and `match_<name>`. If `tile_rows` is None, each group is a single tile.
    """
    payload_cols = vectors.drop(*keys, "vector", "is_query").columns
    schema = vectors.select(
        *keys,
        *[
            F.col(name).alias(f"{side}_{name}")
            for side in ("query", "match")
            for name in payload_cols
        ],
        F.lit(0.0).alias("similarity"),
        F.lit(0.0).alias("score"),
    ).schema
    tiles = (
        _group_into_tiles(vectors, keys, tile_rows)
        if tile_rows
        else vectors.groupBy(*keys)
    )
    return tiles.applyInArrow(
        lambda tile: _top_k_in_tile(tile, keys, payload_cols, k), schema
    )


def _compute_bounding_balls(cell: pa.Table) -> pa.Table:
    """Compute a cell's bounding balls, each with a centroid (`vector`) and minimum cosine (`bar`).

    Seeds are chosen by farthest-point sampling, so outliers get their own balls.
    """
    points = _to_normalized_matrix(cell["vector"])
    seeds = []
    max_cosines = np.full(len(points), -np.inf)
    assignments = np.zeros(len(points), int)
    while (
        len(seeds) < 2 * math.sqrt(len(points))
        and max_cosines.min() < 1 - _BOUND_TOLERANCE
    ):
        seeds.append(max_cosines.argmin())
        cosines = points @ points[seeds[-1]]
        assignments[cosines > max_cosines] = seeds[-1]
        max_cosines = np.maximum(max_cosines, cosines)
    centroids = [
        np.float32(points[assignments == seed].mean(axis=0)).tolist() for seed in seeds
    ]
    unit_centroids = _to_normalized_matrix(pa.array(centroids))
    min_cosines = [
        (points[assignments == seed] @ centroid).min()
        for seed, centroid in zip(seeds, unit_centroids)
    ]
    balls = (
        cell.take(seeds)
        .drop_columns(["tile", "vector"])
        .append_column("bar", pa.array(min_cosines))
    )
    return balls.append_column("vector", pa.array(centroids, cell["vector"].type))


def _find_cells_to_probe(tile: pa.Table, keys: Sequence[str]) -> pa.Table:
    """For each query, find the other cells that could meet its similarity threshold (`bar`).

    By the triangle inequality, the angle from the query to any vector in a bounding ball is at
    least the angle to the ball's centroid minus the ball's radius.
    """
    queries, balls = tile.filter(tile["is_query"]), tile.filter(
        pc.invert(tile["is_query"])
    )
    balls = balls.sort_by("cell")
    cells, cell_offsets = np.unique(balls["cell"].to_numpy(), return_index=True)
    in_range = np.zeros((len(queries), len(cells)), bool)
    if in_range.size:
        query_vecs = _to_normalized_matrix(queries["vector"])
        centroids = _to_normalized_matrix(balls["vector"])
        search_radii, ball_radii = (
            np.arccos((side["bar"].to_numpy() - _BOUND_TOLERANCE).clip(-1, 1))
            for side in (queries, balls)
        )
        for start in range(0, len(query_vecs), _QUERIES_PER_MATMUL):
            chunk = slice(start, start + _QUERIES_PER_MATMUL)
            lower_bounds = (
                np.arccos((query_vecs[chunk] @ centroids.T).clip(-1, 1)) - ball_radii
            )
            in_range[chunk] = (
                np.minimum.reduceat(lower_bounds, cell_offsets, axis=1)
                <= search_radii[chunk, None]
            )
    query_idx, cell_idx = np.nonzero(
        in_range & (queries["cell"].to_numpy()[:, None] != cells)
    )
    return (
        queries.select([*keys, "id"])
        .take(query_idx)
        .append_column("cell", pa.array(cells[cell_idx]))
    )


def _assign_to_cells(
    vectors: DataFrame, centroids: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Add a `cell` column with the id of the nearest centroid in each vector's group."""
    points = vectors.select(*keys, "id", "vector", F.col("is_query").alias("asks"))
    search_input = points.withColumn("is_query", F.lit(True)).unionByName(
        centroids.withColumns({"asks": F.lit(False), "is_query": F.lit(False)})
    )
    assignments = (
        _tile_winners(search_input, keys, 1, tile_rows)
        .groupBy(
            *keys, F.col("query_id").alias("id"), F.col("query_asks").alias("is_query")
        )
        .agg(F.max(F.struct("score", "match_id"))["match_id"].alias("cell"))
    )
    return vectors.join(assignments, [*keys, "id", "is_query"])


def _fit_centroids(
    vectors: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Run k-means on candidates sampled by `lot`, initialized from those where `lot` is 0.

    Centroid quality affects search speed but not correctness.
    """
    sample = vectors.filter(F.col("lot") < _KMEANS_SAMPLES_PER_CELL).checkpoint()
    centroids = sample.filter(F.col("lot") == 0).select(*keys, "id", "vector")
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    is_nonzero = F.exists("mean", lambda x: x != 0)
    centroid = (
        F.when(is_nonzero, F.col("mean")).otherwise(F.col("member")).alias("vector")
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = (
            _assign_to_cells(sample, centroids, keys, tile_rows)
            .groupBy(*keys, "cell")
            .agg(mean.cast(vectors.schema["vector"].dataType), F.first("vector"))
            .toDF(*keys, "id", "mean", "member")
            .select(*keys, "id", centroid)
            .checkpoint()
        )
    return centroids


def _search_by_cell(
    vectors: DataFrame, keys: Sequence[str], k: int, tile_rows: int
) -> DataFrame:
    """Search large groups by cell. Candidates need a random sampling key `lot` in [0, cell size)."""
    is_query = F.col("is_query")
    cell_keys = [*keys, "cell"]
    centroids = _fit_centroids(vectors, keys, tile_rows)
    assigned = _assign_to_cells(
        vectors.drop("lot"), centroids, keys, tile_rows
    ).checkpoint()
    queries = assigned.filter(is_query)
    candidates = assigned.filter(~is_query)

    rank_window = Window.partitionBy(*keys, "query_id").orderBy(
        F.desc("score"), "match_id"
    )
    same_cell_matches = (
        _tile_winners(assigned, cell_keys, k, tile_rows)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .checkpoint()
    )
    thresholds = same_cell_matches.filter(F.col("place") == k).select(
        *keys, F.col("query_id").alias("id"), F.col("score").alias("bar")
    )
    search_cols = [*cell_keys, "id", "is_query", "vector"]
    bounded_queries = (
        queries.select(*search_cols)
        .join(thresholds, [*keys, "id"], "left")
        .fillna({"bar": -1.0})
    )
    balls = _group_into_tiles(
        candidates.select(*search_cols), cell_keys, tile_rows
    ).applyInArrow(_compute_bounding_balls, bounded_queries.schema)
    cells_to_probe = (
        _group_into_tiles(
            bounded_queries.unionByName(balls).checkpoint(), keys, tile_rows
        )
        .applyInArrow(
            lambda tile: _find_cells_to_probe(tile, keys),
            assigned.select(*keys, "id", "cell").schema,
        )
        .distinct()
        .checkpoint()
    )
    probe_queries = queries.drop("cell").join(cells_to_probe, [*keys, "id"])
    cross_cell_matches = _tile_winners(
        probe_queries.unionByName(candidates), cell_keys, k, tile_rows
    )
    return same_cell_matches.drop("place").unionByName(cross_cell_matches).drop("cell")


def _find_top_k_per_group(
    vectors: DataFrame, keys: Sequence[str], k: int, tile_rows: int
) -> DataFrame:
    """Return each query's exact `k` nearest candidates within its group, ranked by `place`."""
    get_shared_dir(vectors.sparkSession)
    is_query = F.col("is_query")
    large_groups = (
        vectors.groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.min(F.when(~is_query, F.col("id"))).alias("first_id"),
        )
        .filter(F.col("rows") > 2 * tile_rows)
    )
    large_groups = stage_if_large(large_groups)
    if large_groups.isEmpty():
        matches = _tile_winners(vectors, keys, k, None)
    else:
        salted, large_groups = salt_hot_keys(vectors, large_groups, keys)
        small_group_rows = salted.join(
            large_groups, [*keys, "salt"], "left_anti"
        ).select(*vectors.columns)
        # Every vector is compared with every centroid, so increase the cell size as needed to cap
        # the number of cells at about sqrt(rows).
        cell_rows = F.greatest(F.lit(tile_rows), F.floor(F.sqrt("rows")))
        sampling_key = F.pmod(F.xxhash64(F.lit(SEED), "id"), cell_rows)
        sampling_key = F.when(
            ~is_query,
            F.when(F.col("id") == F.col("first_id"), 0).otherwise(sampling_key),
        )
        large_group_rows = salted.join(large_groups, [*keys, "salt"])
        large_group_rows = large_group_rows.select(
            *vectors.columns, sampling_key.alias("lot")
        ).checkpoint()
        matches = _tile_winners(small_group_rows, keys, k, None).unionByName(
            _search_by_cell(large_group_rows, keys, k, tile_rows)
        )
    rank_window = Window.partitionBy(*keys, "query_id").orderBy(
        F.desc("score"), "match_id"
    )
    ranked = matches.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= k)


def find_exact_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each query's `k` nearest candidates, ranked by `place` with ties broken by lowest id.

    If the vectors are not clustered, no cell can be pruned and the cost is quadratic, though still
    fully distributed. For large unclustered datasets, see `find_approximate_neighbors`.
    """
    vectors = (
        queries.withColumn("is_query", F.lit(True))
        .unionByName(candidates.withColumn("is_query", F.lit(False)))
        .withColumn("everything", F.lit(0))
    )
    return _find_top_k_per_group(vectors, ["everything"], k, tile_rows).drop(
        "everything", "score"
    )


def _compute_lsh_buckets(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return each vector's bucket id in each hash table. Bucket ids are unique across tables.

    Uses cross-polytope LSH (Andoni et al., 2015): each digit of a bucket id identifies the signed
    random axis nearest to the vector. `axes` has the shape (tables, digits, dimensions,
    axes per digit).
    """
    buckets = np.tile(np.arange(len(axes)), (len(vectors), 1))
    for table_idx, rotations in enumerate(axes):
        for rotation in rotations:
            projections = vectors @ rotation
            digit = np.hstack([projections, -projections]).argmax(axis=1)
            buckets[:, table_idx] = (
                buckets[:, table_idx] * 2 * rotation.shape[1] + digit
            )
    return buckets


def _calibrate_lsh_axes(
    true_pairs: pa.Table, n_buckets: float, recall: float
) -> np.ndarray:
    """Return the most selective LSH axes that reach the target `recall` on the ground-truth pairs.

    The bucket count is halved, down to a minimum, while the number of tables required exceeds
    half the bucket count or the table limit.
    """
    query_vecs, neighbor_vecs = map(_to_normalized_matrix, true_pairs.columns)
    while True:
        n_buckets = max(n_buckets, _MIN_BUCKETS)
        n_dims = query_vecs.shape[1]
        n_digits = math.ceil(math.log(n_buckets, 2 * n_dims))
        axes_per_digit = min(n_dims, math.ceil(n_buckets ** (1 / n_digits) / 2))
        shape = (_MAX_HASH_TABLES, n_digits, n_dims, axes_per_digit)
        axes, _ = np.linalg.qr(np.random.default_rng(SEED).normal(size=shape))

        in_same_bucket = _compute_lsh_buckets(query_vecs, axes) == _compute_lsh_buckets(
            neighbor_vecs, axes
        )
        recall_by_tables = np.logical_or.accumulate(in_same_bucket, axis=1).mean(axis=0)
        n_tables = 1 + np.searchsorted(recall_by_tables, recall)
        if (
            n_tables <= min(_MAX_HASH_TABLES, n_buckets / 2)
            or n_buckets == _MIN_BUCKETS
        ):
            log.info(
                "Searching %d hash tables of about %d buckets", n_tables, n_buckets
            )
            return axes[:n_tables]
        n_buckets /= 2


def find_approximate_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.96,
    bucket_rows: int = 512,
) -> DataFrame:
    """Approximate `find_exact_neighbors` with LSH, trading a little recall for subquadratic cost.

    Vectors are compared only within hash buckets of about `bucket_rows` candidates; oversized
    buckets are tiled, not truncated. The number of hash tables is calibrated on the data to reach
    `recall`. Queries with fewer than `k` matches fall back to exact search.
    """
    spark = queries.sparkSession
    if not is_small(candidates):
        # Only the first `k` duplicates of a vector can be returned; the rest would skew one bucket.
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        ranked = candidates.withColumn("turn", duplicate_rank)
        candidates = stage_if_large(ranked.filter(F.col("turn") <= k).drop("turn"))

    work_dir = create_scratch_dir(spark)
    sample_fraction = min(1.0, _CALIBRATION_QUERIES / max(queries.count(), 1))
    queries.sample(sample_fraction, SEED).write.parquet(f"{work_dir}/probes")
    query_sample = spark.read.schema(queries.schema).parquet(f"{work_dir}/probes")
    with_values = [
        df.withColumn("values", F.col("vector")) for df in (query_sample, candidates)
    ]
    true_pairs = (
        find_exact_neighbors(*with_values, k)
        .select("query_values", "match_values")
        .toArrow()
    )
    if not len(true_pairs):
        return find_exact_neighbors(queries.limit(0), candidates.limit(0), k)
    axes = _calibrate_lsh_axes(true_pairs, candidates.count() / bucket_rows, recall)

    @F.arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = _compute_lsh_buckets(_to_normalized_matrix(vectors), axes)
        return pa.ListArray.from_arrays(
            np.arange(len(bucket_ids) + 1) * len(axes), bucket_ids.ravel()
        )

    bucketed = (
        queries.withColumn("is_query", F.lit(True))
        .unionByName(candidates.withColumn("is_query", F.lit(False)))
        .withColumn("bucket", F.explode_outer(assign_buckets("vector")))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    matches = (
        _tile_winners(bucketed, ["bucket"], k, TILE_ROWS)
        .drop("bucket")
        .repartition("query_id")
        .dropDuplicates(["query_id", "match_id"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .drop("score")
    )
    matches.write.parquet(f"{work_dir}/matches")
    matches = spark.read.schema(matches.schema).parquet(f"{work_dir}/matches")

    complete_ids = matches.filter(F.col("place") == k).select("query_id")
    queries.join(complete_ids.toDF("id"), "id", "left_anti").write.parquet(
        f"{work_dir}/unserved"
    )
    fallback_queries = spark.read.schema(queries.schema).parquet(f"{work_dir}/unserved")
    if fallback_queries.isEmpty():
        return matches
    complete_matches = matches.join(complete_ids, "query_id", "left_semi")
    return complete_matches.unionByName(
        find_exact_neighbors(fallback_queries, candidates, k)
    )


def _top_k_bidirectional(gallery: pa.Table, k: int) -> pa.Table:
    """Rank the top `k` text-to-image and image-to-text matches for an entire gallery."""
    rankings = []
    for direction, is_query in zip(
        DIRECTIONS, [gallery["is_text"], pc.invert(gallery["is_text"])]
    ):
        tile = gallery.append_column("is_query", is_query)
        matches = _top_k_in_tile(tile, ["gallery_id"], ["id", "label"], k).sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("match_id", "ascending"),
            ]
        )
        query_ids = matches["query_id"].to_numpy()
        ranks = np.arange(len(matches)) - np.searchsorted(query_ids, query_ids) + 1
        matches = matches.add_column(0, "direction", pa.repeat(direction, len(matches)))
        rankings.append(matches.append_column("place", pa.array(ranks, pa.int32())))
    return pa.concat_tables(rankings)


def find_gallery_matches(
    pairs: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the top `k` matches for each image and caption within its gallery, by `direction`.

    A gallery that fits in a tile is shuffled once and ranked in both directions by a single task.
    Larger galleries are searched by cell, with separate cells for each direction.
    """
    modalities = [
        F.struct(
            F.lit(vector_col == "text_vec").alias("is_text"),
            F.col(vector_col).alias("vector"),
        )
        for vector_col in ("text_vec", "image_vec")
    ]
    vectors = (
        pairs.withColumnRenamed("pair_id", "id")
        .select("gallery_id", "id", "label", F.inline(F.array(*modalities)))
        .filter(is_valid_vector("vector"))
    )
    schema = vectors.select(
        F.lit("").alias("direction"),
        "gallery_id",
        *[
            F.col(c).alias(f"{side}_{c}")
            for side in ("query", "match")
            for c in ("id", "label")
        ],
        F.lit(0.0).alias("similarity"),
        F.lit(0.0).alias("score"),
        F.lit(0).alias("place"),
    ).schema

    def rank_gallery(gallery: pa.Table) -> pa.Table:
        return _top_k_bidirectional(gallery, k)

    large_galleries = stage_if_large(
        pairs.groupBy("gallery_id").count().filter(F.col("count") > tile_rows)
    )
    if large_galleries.isEmpty():
        return vectors.groupBy("gallery_id").applyInArrow(rank_gallery, schema)

    salted, large_galleries = salt_hot_keys(vectors, large_galleries, ["gallery_id"])
    # In a large gallery, each vector is a query in one direction and a candidate in the other.
    vectors_by_direction = (
        salted.join(large_galleries, ["gallery_id", "salt"], "left_semi")
        .withColumn("direction", F.explode(F.lit(DIRECTIONS)))
        .withColumn(
            "is_query", F.col("is_text") == (F.col("direction") == "text_to_image")
        )
        .drop("salt", "is_text")
    )
    return (
        salted.join(large_galleries, ["gallery_id", "salt"], "left_anti")
        .groupBy("gallery_id")
        .applyInArrow(rank_gallery, schema)
        .unionByName(
            _find_top_k_per_group(
                vectors_by_direction, ["direction", "gallery_id"], k, tile_rows
            )
        )
    )


def export_top_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top three images per caption and captions per image as JSON Lines."""
    output_dir = resolve_output_dir(spark, output_dir, "matches")
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    matches = (
        find_gallery_matches(pairs, GALLERY_TOP_K)
        .withColumn("similarity", F.round("similarity", 4))
        .select(
            "direction", "query_id", "place", "match_id", "match_label", "similarity"
        )
    )
    matches.write.mode("overwrite").json(
        f"{output_dir}/matches", ignoreNullFields=False
    )
    return spark.read.schema(matches.schema).json(f"{output_dir}/matches")


def compute_gallery_recall(pairs: DataFrame) -> DataFrame:
    """Compute recall@k per gallery: the fraction of queries with a same-label top-k match."""
    pairs = pairs.filter(
        F.col("label").isNotNull()
        & is_valid_vector("image_vec")
        & is_valid_vector("text_vec")
    )

    hit_rank = F.when(F.col("match_label") == F.col("query_label"), F.col("place"))
    first_hits = (
        find_gallery_matches(pairs, max(RECALL_K_VALUES))
        .groupBy("direction", "gallery_id", "query_id")
        .agg(F.min(hit_rank).alias("first_hit"))
    )

    n_pairs = F.count_if(F.col("direction") == "image_to_text")
    recalls = {}
    for prefix, direction in (("i2t", "image_to_text"), ("t2i", "text_to_image")):
        for k in RECALL_K_VALUES:
            hits = F.count_if(
                (F.col("direction") == direction) & (F.col("first_hit") <= k)
            )
            recalls[f"{prefix}_at_{k}"] = hits / n_pairs
    for k in RECALL_K_VALUES:
        recalls[f"mean_at_{k}"] = (recalls[f"i2t_at_{k}"] + recalls[f"t2i_at_{k}"]) / 2
    return first_hits.groupBy("gallery_id").agg(
        n_pairs.alias("n_pairs"),
        *[recall.alias(name) for name, recall in recalls.items()],
    )


def build_recall_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each gallery's image-to-text and text-to-image recall@1 and recall@5."""
    output_dir = resolve_output_dir(spark, output_dir, "recall")
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    report = compute_gallery_recall(pairs)
    report.write.mode("overwrite").json(f"{output_dir}/recall")
    return spark.read.schema(report.schema).json(f"{output_dir}/recall")


def run_approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each caption's five nearest images across all galleries using approximate search."""
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    captions = (
        pairs.filter(is_valid_vector("text_vec"))
        .select("pair_id", "text_vec")
        .toDF("id", "vector")
    )
    images = (
        pairs.filter(is_valid_vector("image_vec"))
        .select("pair_id", "image_vec")
        .toDF("id", "vector")
    )
    matches = find_approximate_neighbors(captions, images, SEARCH_TOP_K)
    return matches.select("query_id", "place", "match_id", "similarity")


def _compute_class_weights(image: Column, classes: pa.Table) -> Column:
    """Return an image's unnormalized softmax `weights` and top `label` for a batch of classes."""
    class_vecs = _to_normalized_matrix(classes["vector"])
    labels = classes["label"].to_numpy()

    @F.arrow_udf("weights array<double>, label int")
    def score_images(images: pa.Array) -> pa.Array:
        weights = np.exp(_to_normalized_matrix(images) @ class_vecs.T / TEMPERATURE)
        weight_lists = pa.ListArray.from_arrays(
            np.arange(len(images) + 1) * len(labels), weights.ravel()
        )
        top_labels = labels[weights.argmax(axis=1)]
        return pa.StructArray.from_arrays(
            [weight_lists, top_labels], ["weights", "label"]
        )

    return score_images(image)


def predict_zero_shot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify images by a softmax over cosine similarity to each class's mean text embedding."""
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")

    squared_norm = F.aggregate(
        "text_vec", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    classes = (
        pairs.filter(F.col("label").isNotNull() & is_valid_vector("text_vec"))
        .select("label", "text_vec", F.sqrt(squared_norm).alias("length"))
        .select("label", "length", F.posexplode("text_vec").alias("dimension", "value"))
        .groupBy("label", "dimension")
        .agg(F.avg(F.col("value") / F.col("length")).alias("mean"))
        .groupBy("label")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "mean")))["mean"].alias(
                "vector"
            )
        )
        .filter(is_valid_vector("vector"))
    )
    get_shared_dir(spark)
    classes = with_ordered_windows(
        stage_if_large(classes), [], ["label"], rank=position()
    ).checkpoint()
    n_classes = classes.count()

    images = pairs.filter(is_valid_vector("image_vec") & F.lit(n_classes > 0)).select(
        "pair_id",
        "image_vec",
        F.lit(None).cast("int").alias("pred_label"),
        F.array().cast("array<double>").alias("weights"),
    )
    is_current_best = F.array_max("weights") >= F.array_max("more.weights")
    best_label = F.when(is_current_best, F.col("pred_label")).otherwise(
        F.col("more.label")
    )
    for offset in range(0, n_classes, CLASSES_PER_PASS):
        class_batch = classes.filter(
            F.col("rank").between(offset, offset + CLASSES_PER_PASS - 1)
        ).toArrow()
        images = (
            (images.checkpoint() if offset else images)
            .withColumn(
                "more",
                _compute_class_weights(
                    F.col("image_vec"), class_batch.sort_by("label")
                ),
            )
            .withColumns(
                {
                    "pred_label": best_label,
                    "weights": F.concat("weights", "more.weights"),
                }
            )
            .drop("more")
        )

    probabilities = F.aggregate(
        "weights",
        F.lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: F.transform("weights", lambda weight: weight / total),
    )
    return images.withColumn("probabilities", probabilities).select(
        "pair_id",
        "pred_label",
        F.array_max("probabilities").alias("confidence"),
        "probabilities",
    )


def compute_batch_losses(pairs: DataFrame) -> DataFrame:
    """Batch each gallery in `pair_id` order and compute each batch's symmetric contrastive loss."""
    pairs = pairs.filter(is_valid_vector("image_vec") & is_valid_vector("text_vec"))
    pairs = pairs.select("gallery_id", "pair_id", "image_vec", "text_vec")

    def compute_cross_entropies(batch: pa.Table) -> pa.Table:
        logits = (
            _to_normalized_matrix(batch["image_vec"])
            @ _to_normalized_matrix(batch["text_vec"]).T
            / TEMPERATURE
        )
        return pa.table(
            {
                "gallery_id": batch["gallery_id"][:1],
                "batch_id": batch["batch_id"][:1],
                "n_pairs": pa.array([len(batch)], pa.int32()),
                "image_loss": [abs(np.diag(_log_softmax(logits)).mean())],
                "text_loss": [abs(np.diag(_log_softmax(logits.T)).mean())],
            }
        )

    schema = pairs.select("gallery_id").schema.toDDL()
    schema += ", batch_id bigint, n_pairs int, image_loss double, text_loss double"
    return (
        with_ordered_windows(pairs, ["gallery_id"], ["pair_id"], index=position())
        .withColumn("batch_id", F.floor(F.col("index") / BATCH_SIZE))
        .groupBy("gallery_id", "batch_id")
        .applyInArrow(compute_cross_entropies, schema)
        .withColumn("loss", (F.col("image_loss") + F.col("text_loss")) / 2)
    )


def evaluate_contrastive_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image-caption pairs and compute the contrastive loss for each batch."""
    return compute_batch_losses(
        spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    )
