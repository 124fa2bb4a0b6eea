"""Test the image-text dual encoder and thumbnail reconstruction on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.plans import image_models
from tests.comparison import read_records, read_report
from tests.tables import write_table


def test_dual_encoder_retrieves_correct_class(spark, medium_data, tmp_path):
    rows = (
        image_models.dual_encoder(spark, medium_data, tmp_path)
        .toPandas()
        .sort_values("pair_id")
    )
    assert (
        (rows.split == "test").sum() == (rows.split == "val").sum() == len(rows) // 10
    )
    for embeddings in (np.stack(rows.image_emb), np.stack(rows.text_emb)):
        assert embeddings.shape[1] == 64 and np.allclose(
            np.linalg.norm(embeddings, axis=1), 1
        )

    test = rows[(rows.split == "test") & rows.label.notna()]
    cosines = np.stack(test.image_emb) @ np.stack(test.text_emb).T
    labels = test.label.to_numpy()
    recalls = [(labels[cosines.argmax(axis)] == labels).mean() for axis in (1, 0)]
    report = read_report(tmp_path, "test_recall")
    assert [report["i2t_at_1"], report["t2i_at_1"]] == pytest.approx(recalls)
    assert min(recalls) >= 0.3
    assert all(
        row["train_loss"] and row["val_loss"]
        for row in read_records(tmp_path / "losses")
    )


def test_latent_reconstruction_outperforms_mean_baseline(spark, medium_data, tmp_path):
    pixels_df = spark.read.parquet(f"{medium_data}/image_pairs.parquet").select(
        "pair_id", "pixels"
    )
    reconstructed_df = image_models.latent_reconstruction(spark, medium_data, tmp_path)
    rows = reconstructed_df.join(pixels_df, "pair_id").toPandas()
    targets = np.stack(rows.pixels) / 255
    is_val = (rows.split == "val").to_numpy()
    decoder = image_models.load_layers(spark, f"{tmp_path}/model")["decoder"]
    decoded = (np.stack(rows.latent) @ decoder[:-1] + decoder[-1]) * 0.5 + 0.5
    assert (
        np.allclose(np.stack(rows.restored), decoded.clip(0, 1)) and len(decoder) == 33
    )
    assert np.allclose(rows.mse, ((decoded.clip(0, 1) - targets) ** 2).mean(axis=1))

    val_mse = rows.mse[is_val].mean()
    assert is_val.sum() == len(rows) // 5
    assert (
        val_mse <= 0.4 * ((targets[is_val] - targets[~is_val].mean(axis=0)) ** 2).mean()
    )
    assert read_report(tmp_path, "errors")["val_mse"] == pytest.approx(val_mse)
    samples = np.stack(spark.read.parquet(f"{tmp_path}/samples").toPandas().image)
    assert samples.shape == (16, 48) and 0 <= samples.min() < samples.max() <= 1
    sample_std = read_report(tmp_path, "sample_statistics")["std"]
    assert sample_std == pytest.approx(2 * targets.std(), rel=0.3)


def test_single_valid_pair_produces_finite_results(spark, tmp_path):
    pair = {"pair_id": 1, "gallery_id": 1, "pixels": [300] * 48, "text_vec": [1.0] * 64}
    data_dir = write_table(
        tmp_path, "image_pairs", [pair, pair | {"pair_id": 2, "pixels": [1, None]}]
    )
    (embedded,) = image_models.dual_encoder(spark, data_dir).collect()
    assert np.linalg.norm(
        [embedded.image_emb, embedded.text_emb], axis=1
    ) == pytest.approx([1, 1])
    (image,) = image_models.latent_reconstruction(spark, data_dir).collect()
    assert image.restored == [1.0] * 48 and np.isfinite(image.latent).all()
    with pytest.raises(FileNotFoundError, match="Train the model first"):
        image_models.load_layers(spark, f"{tmp_path}/model")


def test_pairs_are_encoded_once_per_candidate_model(spark, small_data, monkeypatch):
    n_encoded = spark.sparkContext.accumulator(0)
    apply_layer = image_models.apply_layer

    @F.arrow_udf("array<double>")
    def count_vectors(vectors: pa.Array) -> pa.Array:
        n_encoded.add(len(vectors))
        return vectors

    monkeypatch.setattr(
        image_models, "apply_layer", lambda *a, **k: count_vectors(apply_layer(*a, **k))
    )
    splits = image_models.dual_encoder(spark, small_data).toPandas().split
    assert n_encoded.value == 2 * (
        len(image_models.RIDGE_PENALTIES) * sum(splits != "test") + len(splits)
    )
