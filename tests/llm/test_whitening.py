"""Tests for block-matrix whitening, using NumPy on the full matrix as a reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import whitening
from tablewright.llm.whitening import WhiteningModel, fit_whitening, whitened_components
from tests.llm.corpus import with_conflicting_columns
from tests.tables import write_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [1.0] * 5 + [None],
    [1.0] * 5 + [math.nan],
    [-math.inf] + [1.0] * 5,
]


def make_correlated_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(n_rows, 6)) @ rng.normal(size=(6, 6))


def assert_equals_numpy(actual_rows, input_rows) -> None:
    quantized = np.floor(
        256 * np.array([vector for _, vector in input_rows], np.float32).astype(float)
    )
    distinct = np.unique(quantized, axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((quantized - distinct.mean(axis=0)) @ components / np.sqrt(variances))[
        :, :-5:-1
    ]
    scaled_deviations = (len(distinct) * quantized - distinct.sum(axis=0)).astype(
        np.int64
    )

    actual = np.array(sorted(actual_rows), object).reshape(len(input_rows), 4, -1)
    assert (actual[:, :, 0].T == [vec_id for vec_id, _ in input_rows]).all()
    assert (actual[:, :, 1] == [1, 2, 3, 4]).all() and (
        actual[:, :, 2] == len(distinct)
    ).all()
    assert (actual[:, :, 3].T == (scaled_deviations**2).sum(axis=1)).all()
    whitened, explained, identity_error = (
        actual[:, :, 4:].astype(float).transpose(2, 0, 1)
    )
    assert np.allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9
    )
    assert np.allclose(explained, variances[:-5:-1] / variances.sum(), rtol=1e-10)
    assert len(np.unique(identity_error)) == 1 and identity_error.max() < 1e-10


def test_whitened_sample_embeddings_match_numpy(spark, medium_data):
    embeddings_df = spark.read.parquet(f"{medium_data}/embeddings.parquet")
    result_df = whitened_components(spark, medium_data)
    assert_equals_numpy(
        result_df.collect(),
        sorted(embeddings_df.select("vec_id", "embedding").collect()),
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 2,
        *["double"] * 3,
    ]


def test_fit_ignores_duplicate_and_invalid_vectors(spark, tmp_path, large):
    vectors = make_correlated_vectors(80).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 50))
    invalid_rows = [*enumerate(INVALID_VECTORS, 200), (300, [1.0, 2.0]), (301, [])]
    actual = whitened_components(
        spark, write_table(tmp_path, "embeddings", rows + invalid_rows)
    ).collect()
    assert_equals_numpy([row for row in actual if row.vec_id < 200], rows)
    invalid_results = [
        (row.vec_id, row.deviation, row.whitened) for row in actual if row.vec_id >= 200
    ]
    assert sorted(invalid_results) == [(300, None, None)] * 4 + [(301, None, None)] * 4


def test_numerically_stable_with_large_mean_across_blocks_and_panels(
    table, monkeypatch
):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 6 * 7)
    monkeypatch.setattr(whitening, "PANEL_BLOCKS", 30)
    vectors = make_correlated_vectors(400) + 1e7
    rows = [
        *enumerate(vectors.tolist()),
        *((None, vector) for vector in INVALID_VECTORS),
    ]
    df = with_conflicting_columns(table(VECTORS_SCHEMA, *rows)).repartition(5)
    model = fit_whitening(df, "embedding")
    assert np.allclose(
        model.variances, np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    )

    result_df = model.transform(df, "embedding")
    actual = result_df.orderBy(F.asc_nulls_last("vec_id")).collect()
    assert result_df.columns == df.columns and {row[2:] for row in actual} == {
        df.first()[2:]
    }
    assert [row.embedding for row in actual[400:]] == [None] * len(INVALID_VECTORS)
    whitened = np.array([row.embedding for row in actual[:400]])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(6), atol=1e-9)
    reconstructed = (
        whitened * np.sqrt(model.variances) @ model.components.T + model.mean
    )
    assert np.allclose(reconstructed, vectors, rtol=0, atol=1e-6)


@pytest.mark.parametrize(
    ("vectors", "explained"),
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([[1.0, 2.0]] * 3, []),
        ([[0.0, 0.0, 5.0], [1.0, 2.0, 5.0], [3.0, 6.0, 5.0]], [1.0]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [0.5, 0.5]),
        ([[3e38, 0.0], [-3e38, 1.0], [3e38, 1.0]], [1.0]),
    ],
)
def test_only_components_with_variance_are_returned(
    spark, tmp_path, vectors, explained
):
    data_dir = write_table(tmp_path, "embeddings", enumerate(vectors))
    actual = (
        whitened_components(spark, data_dir).orderBy("vec_id", "component").collect()
    )
    assert [row.explained for row in actual] == pytest.approx(explained * len(vectors))
    assert all(row.identity_error < 1e-10 for row in actual)


@pytest.mark.parametrize(
    "fitted", [[], [[1.0, 2.0]], [[1.0, 2.0], [3.0, 1.0], [0.0, 7.0]]]
)
def test_loaded_model_matches_original_on_new_vectors(spark, table, tmp_path, fitted):
    schema = "id long, vector array<double>"
    path = str(tmp_path / "whitening")
    original_model = fit_whitening(table(schema, *enumerate(fitted)), "vector")
    original_model.save(spark, path)
    loaded_model = WhiteningModel.load(spark, path)
    np.testing.assert_equal(vars(loaded_model), vars(original_model))

    new_df = table(schema, (0, [5.0, -1.0]), (1, None))
    expected = sorted(original_model.transform(new_df, "vector").collect())
    assert sorted(loaded_model.transform(new_df, "vector").collect()) == expected
