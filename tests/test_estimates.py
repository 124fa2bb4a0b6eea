"""Test approximate jobs and jobs with no SQL equivalent against brute-force references."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.plans import image_analysis, retrieval, salaries
from tablewright.plans.orders_and_stock import estimate_distinct_buyers
from tablewright.plans.retrieval import find_approximate_neighbors, find_exact_neighbors
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.tables import write_table

VECTOR_TYPE = "array<float>"
VECTORS_SCHEMA = f"id bigint, vector {VECTOR_TYPE}"


def is_finite_vector(values: list | None, length: int) -> bool:
    return len(values or []) == length and np.isfinite(np.array(values, float)).all()


def unit(vectors) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_density_is_close(curve, values: np.ndarray) -> None:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    exact = kernels.mean(axis=1)
    curve = curve.sort_values("grid_index")
    assert np.allclose(curve.x, grid) and np.allclose(curve.bandwidth, bandwidth)
    assert np.abs(curve.density - exact).max() < 0.003 * exact.max()


def test_salary_density_matches_exact_kde(spark, small_data):
    employees = (
        connect_duckdb(small_data)
        .sql("SELECT job_level, salary FROM employees")
        .df()
        .dropna()
    )
    densities = salaries.estimate_salary_density(spark, small_data).toPandas()
    curves = dict(list(densities.groupby("job_level")))
    for level, rows in employees.groupby("job_level"):
        assert_density_is_close(curves[level], rows.salary.to_numpy(float))


def test_density_handles_extreme_outlier_and_skips_zero_variance_groups(
    spark, tmp_path
):
    values = np.append(np.random.default_rng(0).normal(0, 1e4, size=5000), 1e8).astype(
        int
    )
    edge_cases = [("flat", 1), ("flat", 1), ("one", 2), (None, 3), ("a", None)]
    rows = [
        {"job_level": k, "salary": x}
        for k, x in [*[("a", value) for value in values], *edge_cases]
    ]
    curve = salaries.estimate_salary_density(
        spark, write_table(tmp_path, "employees", rows)
    ).toPandas()
    assert set(curve.job_level) == {"a"}
    assert_density_is_close(curve, values)


def test_approximate_quantiles_are_within_rank_tolerance(spark, odd_data):
    employees = (
        connect_duckdb(odd_data)
        .sql("SELECT country, salary FROM employees")
        .df()
        .dropna()
    )
    by_country = {
        country: rows.salary.to_numpy()
        for country, rows in employees.groupby("country")
    }
    rows = salaries.estimate_salary_quantiles(spark, odd_data).collect()
    assert len(rows) == 5 * len(by_country)
    for country, percentile, n, salary in rows:
        values = by_country[country]
        assert n == len(values) and salary in values
        assert (
            (values < salary).sum()
            <= percentile * n / 100
            <= (values <= salary).sum() + 1
        )


def test_distinct_buyer_estimates_are_within_three_percent(spark, medium_data):
    exact = connect_duckdb(medium_data).sql(
        """SELECT period, count(*), count(DISTINCT customer_id) FROM (
               SELECT *, unnest([(order_date::TEXT)[:7], (order_date::TEXT)[:4], 'all']) AS period
               FROM shop_orders WHERE quantity > 0 AND order_date <= '2025-01-01')
           WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    estimates = sorted(estimate_distinct_buyers(spark, medium_data).collect())
    for estimate, (period, n_rows, n_buyers) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert estimate[:2] == (period, n_rows)
        assert estimate.buyers == pytest.approx(n_buyers, rel=0.03)


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_exact_neighbors_are_independent_of_tile_size(table, tile_rows):
    vectors = np.random.default_rng(0).integers(1, 4, (60, 3)).tolist()
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors))
    cosines = (unit(vectors) @ unit(vectors).T).round(9)
    expected = [
        (query, rank + 1, int(match))
        for (query, rank), match in np.ndenumerate(
            np.argsort(-cosines, kind="stable")[:, :4]
        )
    ]
    neighbors = find_exact_neighbors(vectors_df, vectors_df, 4, tile_rows=tile_rows)
    assert_rows_equal(neighbors.select("query_id", "place", "match_id"), expected)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Accumulate the number of vector pairs compared in the last entry of the returned list."""
    original_tile_winners = retrieval._tile_winners
    pair_counts = []

    def tile_winners_spy(vectors, keys, *args):
        n_pairs = F.count_if("is_query") * F.count_if(~F.col("is_query"))
        pair_counts[-1] += sum(
            row[-1] for row in vectors.groupBy(*keys).agg(n_pairs).collect()
        )
        return original_tile_winners(vectors, keys, *args)

    monkeypatch.setattr(retrieval, "_tile_winners", tile_winners_spy)
    return pair_counts


def test_exact_search_prunes_two_thirds_of_sample_vector_pairs(
    spark, samples, compared
):
    pairs = spark.read.parquet(f"{samples}/sf0.1/image_pairs.parquet")
    texts, images = (
        pairs.where(retrieval.is_valid_vector(name))
        .select("pair_id", name)
        .toDF("id", "vector")
        for name in ("text_vec", "image_vec")
    )
    results = []
    for tile_rows in (10_000, 200):
        compared.append(0)
        neighbors = find_exact_neighbors(texts, images, 3, tile_rows)
        results.append(
            sorted(neighbors.select("query_id", "place", "match_id").collect())
        )
    assert results[0] == results[1] and compared[1] < compared[0] / 3


def test_clustered_gallery_search_scales_subquadratically(table, compared):
    rng = np.random.default_rng(0)
    schema = f"pair_id long, gallery_id long, label int, image_vec {VECTOR_TYPE}, text_vec {VECTOR_TYPE}"
    for n_clusters in (20, 40):
        centroids = np.repeat(rng.normal(size=(n_clusters, 64)), 60, axis=0)
        images, texts = centroids + 0.2 * rng.normal(size=(2, *centroids.shape))
        images[1::20] = images[::20]
        rows = [
            (n, 1, 0, *pair)
            for n, pair in enumerate(zip(images.tolist(), texts.tolist()))
        ]
        cosines = (unit(images) @ unit(texts).T).round(9)
        expected = [
            (direction, query, rank + 1, int(match))
            for direction, scores in (
                ("image_to_text", cosines),
                ("text_to_image", cosines.T),
            )
            for (query, rank), match in np.ndenumerate(
                np.argsort(-scores, kind="stable")[:, :3]
            )
        ]
        compared.append(0)
        matches = retrieval.find_gallery_matches(table(schema, *rows), 3, tile_rows=120)
        assert_rows_equal(
            matches.select("direction", "query_id", "place", "match_id"), expected
        )
    assert compared[1] < 2.8 * compared[0] and compared[1] < 0.15 * 2 * len(rows) ** 2


def test_exact_neighbors_resolve_differences_below_float32_precision(table):
    nearly_parallel = [[1.0, 1e-4 + 1e-5 * step] for step in range(12, 0, -2)]
    candidates = table(VECTORS_SCHEMA, *enumerate(nearly_parallel))
    neighbors = find_exact_neighbors(
        table(VECTORS_SCHEMA, (0, [1.0, 0.0])), candidates, 2
    )
    assert_rows_equal(neighbors.select("place", "match_id"), [(1, 5), (2, 4)])


def assert_neighbor_recall(
    neighbors, queries: dict, candidates: dict, recall: float
) -> None:
    cosines = unit(list(queries.values())) @ unit(list(candidates.values())).T
    neighbors = neighbors.toPandas().sort_values(["query_id", "place"])
    assert list(neighbors.query_id) == list(np.repeat(list(queries), 5))
    assert not neighbors.duplicated(["query_id", "match_id"]).any()
    match_indices = np.searchsorted(list(candidates), neighbors.match_id).reshape(-1, 5)
    similarity = neighbors.similarity.to_numpy().reshape(-1, 5)
    assert np.allclose(similarity, np.take_along_axis(cosines, match_indices, axis=1))
    assert (np.diff(similarity) < 1e-9).all()
    assert (similarity >= np.sort(cosines)[:, [-5]] - 1e-9).mean() >= recall


def test_lsh_search_meets_recall_threshold(table, caplog, any_size):
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(150, 32)), 12, axis=0)
    clustered = [centroids + 0.2 * rng.normal(size=centroids.shape) for _ in range(2)]
    queries = dict(
        enumerate([*clustered[0].tolist(), *rng.normal(size=(20, 32)).tolist()])
    )
    candidates = dict(
        enumerate([*clustered[1].tolist(), *[centroids[0].tolist()] * 600])
    )
    input_dfs = table(VECTORS_SCHEMA, *queries.items()), table(
        VECTORS_SCHEMA, *candidates.items()
    )
    with caplog.at_level("INFO", "tablewright"):
        neighbors = find_approximate_neighbors(*input_dfs, 5, bucket_rows=4)
    assert "hash tables" in caplog.text
    assert_neighbor_recall(neighbors, queries, candidates, recall=0.92)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_search_uses_lsh_at_any_size_and_skips_invalid_vectors(
    spark, request, caplog, data
):
    data_dir = request.getfixturevalue(data)
    pairs = (
        spark.read.parquet(f"{data_dir}/image_pairs.parquet")
        .orderBy("pair_id")
        .collect()
    )
    captions, images = (
        {
            row.pair_id: row[column]
            for row in pairs
            if is_finite_vector(row[column], 64) and any(row[column])
        }
        for column in ("text_vec", "image_vec")
    )
    with caplog.at_level("INFO", "tablewright"):
        neighbors = retrieval.run_approximate_search(spark, data_dir)
    assert "hash tables" in caplog.text
    assert_neighbor_recall(neighbors, captions, images, recall=0.9)


def test_zero_shot_labels_are_independent_of_classes_per_pass(
    spark, small_data, monkeypatch
):
    expected = retrieval.predict_zero_shot_labels(spark, small_data).collect()
    monkeypatch.setattr(retrieval, "CLASSES_PER_PASS", 3)
    assert_rows_equal(retrieval.predict_zero_shot_labels(spark, small_data), expected)


def mean_distance(points: np.ndarray) -> float:
    return np.mean([np.linalg.norm(a - b) for a, b in combinations(points, 2)] or [0])


def test_gallery_statistics_match_numpy(spark, odd_data):
    galleries = {}
    for row in spark.read.parquet(f"{odd_data}/image_pairs.parquet").collect():
        if is_finite_vector(row.pixels, 48):
            normalized = (np.array(row.pixels) / 255 - 0.5) / 0.5
            galleries.setdefault(row.gallery_id, []).append(normalized)
    expected = [
        (
            gallery_id,
            len(images),
            np.mean(images),
            np.std(images, ddof=1),
            mean_distance(images),
        )
        for gallery_id, images in galleries.items()
    ]
    assert_rows_equal(image_analysis.set_comparison(spark, odd_data), expected)


def test_blockwise_diversity_is_accurate_when_dominated_by_outliers(spark, tmp_path):
    images = np.zeros((600, 48), int)
    images[:6] = np.random.default_rng(0).integers(0, 255, (6, 48))
    rows = [
        {"pair_id": n, "gallery_id": 1, "pixels": p}
        for n, p in enumerate(images.tolist())
    ]
    data_dir = write_table(tmp_path, "image_pairs", rows)
    (row,) = image_analysis.set_comparison(spark, data_dir, block_rows=64).collect()
    assert row.diversity_l2 == pytest.approx(mean_distance(images / 127.5), rel=0.01)


def test_gallery_is_resampled_until_diversity_estimate_converges(spark, tmp_path):
    images = np.repeat([[0] * 48, [255] * 48], 20, axis=0)
    rows = [
        {"pair_id": 100 * gallery_id + n, "gallery_id": gallery_id, "pixels": pixels}
        for gallery_id in range(5)
        for n, pixels in enumerate(images.tolist())
    ]
    data_dir = write_table(tmp_path, "image_pairs", rows)
    galleries = image_analysis.set_comparison(spark, data_dir, block_rows=20).collect()
    actual = [gallery.diversity_l2 for gallery in galleries]
    assert actual == pytest.approx([mean_distance(images / 127.5)] * 5, rel=0.012)


def reference_greedy_nms(boxes: list) -> list[int]:
    def area(x1, y1, x2, y2) -> float:
        return max(x2 - x1, 0) * max(y2 - y1, 0)

    def iou(a, b) -> float:
        intersection = area(
            max(a.x1, b.x1), max(a.y1, b.y1), min(a.x2, b.x2), min(a.y2, b.y2)
        )
        return intersection / (area(*a[:4]) + area(*b[:4]) - intersection)

    valid_indices = [
        i
        for i, box in enumerate(boxes)
        if box and is_finite_vector(box[:5], 5) and area(*box[:4])
    ]
    selected_indices = []
    for index in sorted(valid_indices, key=lambda i: -boxes[i].score):
        if all(iou(boxes[index], boxes[other]) <= 0.5 for other in selected_indices):
            selected_indices.append(index)
    return selected_indices


def test_detections_match_reference_nms(spark, odd_data):
    expected = [
        (row.pair_id, index, rank, row.boxes[index].score, row.boxes[index].category)
        for row in spark.read.parquet(f"{odd_data}/image_pairs.parquet").collect()
        for rank, index in enumerate(reference_greedy_nms(row.boxes or []), 1)
    ]
    assert_rows_equal(image_analysis.final_detections(spark, odd_data), expected)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_singular_values_match_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    matrix = np.array(
        [row.embedding for row in rows if is_finite_vector(row.embedding, 64)]
    )
    actual = (
        image_analysis.singular_values(spark, data_dir)
        .toPandas()
        .sort_values("component")
    )
    values = np.linalg.svd(matrix, compute_uv=False)
    components = np.stack(actual.direction)
    assert np.allclose(actual.singular_value, values, atol=1e-6)
    assert np.allclose(actual.energy_share, values**2 / (values**2).sum())
    assert np.allclose(components @ components.T, np.eye(len(values)))
    assert np.allclose(np.linalg.norm(matrix @ components.T, axis=0), values, atol=1e-6)
    reconstructed = matrix @ components[:5].T @ components[:5]
    assert actual.residual.iloc[4] == pytest.approx(
        np.linalg.norm(matrix - reconstructed)
    )
    assert actual.residual.iloc[-1] == 0
