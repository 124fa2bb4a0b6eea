"""Unsupervised thumbnail models: a CCA image-caption dual encoder and a PCA autoencoder.

Both are linear and depend only on the mean and covariance of the training data. These are
aggregated in one pass and reused to fit every candidate model. A model is saved as a table with
one row per `layer`, whose `weights` matrix has one row per input followed by a bias row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.parallelism import repartition_across_cores
from tablewright.operators.training import SEED, shuffle
from tablewright.plans.image_analysis import (
    MID_GREY,
    NUM_PIXEL_VALUES,
    compute_gram_statistics,
)
from tablewright.plans.retrieval import (
    EMBEDDING_DIM,
    compute_batch_losses,
    compute_gallery_recall,
    is_valid_vector,
)
from tablewright.sources.folders import (
    find_paths,
    resolve_output_dir,
    get_shared_dir,
    temporary_dir,
)
from tablewright.sources.schemas import IMAGE_PAIRS

# Candidate ridge penalties for the encoders, relative to the mean variance of their inputs.
RIDGE_PENALTIES = (1.0, 0.1, 0.01)

LATENT_DIM = 32
# Number of latent dimensions each candidate model uses; the rest are zero.
LATENT_RANKS = (8, 16, LATENT_DIM)
NUM_GENERATED_SAMPLES = 16

VARIANCE_EPSILON = 1e-9

Layers = dict[str, np.ndarray]


def apply_layer(
    vector: Column, weights: np.ndarray, unit_length: bool = False
) -> Column:
    """Apply an affine transform to an array column, optionally L2-normalizing the result."""

    @F.arrow_udf("array<double>")
    def affine(vectors: pa.Array) -> pa.Array:
        inputs = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        # Unlike BLAS matmul, einsum rounds a row identically regardless of its batch position.
        outputs = np.einsum("ni,io->no", inputs, weights[:-1]) + weights[-1]
        if unit_length:
            outputs /= np.linalg.norm(outputs, axis=1, keepdims=True)
        offsets = np.arange(len(outputs) + 1) * outputs.shape[1]
        return pa.ListArray.from_arrays(offsets, outputs.ravel())

    return affine(vector)


def load_layers(spark: SparkSession, model_dir: str) -> Layers:
    """Load a saved model's weights, keyed by layer name."""
    if not find_paths(spark, f"{model_dir}/_SUCCESS"):
        raise FileNotFoundError(
            f"There is no model in {model_dir}. Train the model first."
        )
    return {
        row.layer: np.array(row.weights)
        for row in spark.read.parquet(model_dir).collect()
    }


def _mean_and_covariance(
    vectors: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    n_rows, sums, gram = compute_gram_statistics(vectors.toDF("embedding"), dimensions)
    mean = sums / max(n_rows, 1)
    return mean, gram / max(n_rows, 1) - np.outer(mean, mean)


def _fit_cca_encoders(mean: np.ndarray, covariance: np.ndarray, ridge: float) -> Layers:
    """Fit image and text encoders with ridge-regularized canonical correlation analysis (CCA).

    Each canonical direction is scaled by its correlation to downweight noisy directions.
    """
    modalities = {
        "image": slice(0, NUM_PIXEL_VALUES),
        "text": slice(NUM_PIXEL_VALUES, None),
    }
    whiteners = {}
    for name, dims in modalities.items():
        variances, eigenvectors = np.linalg.eigh(covariance[dims, dims])
        whiteners[name] = eigenvectors / np.sqrt(
            np.abs(variances + ridge * variances.mean()) + VARIANCE_EPSILON
        )
    cross_cov = (
        whiteners["image"].T
        @ covariance[modalities["image"], modalities["text"]]
        @ whiteners["text"]
    )
    u, correlations, vt = np.linalg.svd(cross_cov, full_matrices=False)

    layers = {}
    for (name, dims), directions in zip(modalities.items(), (u, vt.T)):
        weights = whiteners[name] @ directions * correlations
        weights = np.pad(weights, [(0, 0), (0, EMBEDDING_DIM - NUM_PIXEL_VALUES)])
        layers[name] = np.vstack([weights, -mean[dims] @ weights])
        # A small bias in an unused dimension keeps the norm nonzero, even for the mean input.
        layers[name][-1, -1] = VARIANCE_EPSILON
    return layers


def _with_encoder_inputs(pairs: DataFrame) -> DataFrame:
    """Add `image` (pixels normalized to [-1, 1]) and `text` (the L2-normalized caption vector)."""
    sum_squares = F.aggregate(
        "text_vec", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Compute the norm outside the lambda so Spark does not re-evaluate it for every element.
    norms = F.array_repeat(F.sqrt(sum_squares), F.size("text_vec"))
    text = F.zip_with("text_vec", norms, lambda x, norm: x / norm)
    image = F.transform("pixels", lambda pixel: pixel / MID_GREY - 1)
    return pairs.select(*pairs.columns, image.alias("image"), text.alias("text"))


def embed_pairs(pairs: DataFrame, encoders: Layers) -> DataFrame:
    """Add `image_emb` and `text_emb`, encoded independently from `pixels` and `text_vec`."""
    return _with_encoder_inputs(pairs).select(
        *pairs.columns,
        apply_layer(F.col("image"), encoders["image"], unit_length=True).alias(
            "image_emb"
        ),
        apply_layer(F.col("text"), encoders["text"], unit_length=True).alias(
            "text_emb"
        ),
    )


def dual_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a joint image-caption embedding space, embed every pair and evaluate recall.

    The encoders with the lowest contrastive validation loss are saved, then reloaded to compute
    the embeddings. Also writes each candidate's losses and the test recall.
    """
    output_dir = resolve_output_dir(
        spark, output_dir, "model", "losses", "embeddings", "test_recall"
    )
    get_shared_dir(spark)
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    is_complete = (F.size("pixels") == NUM_PIXEL_VALUES) & F.forall(
        "pixels", F.isnotnull
    )
    pairs = pairs.filter(is_complete & is_valid_vector("text_vec"))

    slot = F.col("slot")
    n_holdout = F.floor(F.col("stratum_size") / 10)
    split = (
        F.when(slot < n_holdout, "test")
        .when(slot < 2 * n_holdout, "val")
        .otherwise("train")
    )
    dataset = (
        shuffle(pairs.select("pair_id", "label", "pixels", "text_vec"), "pair_id")
        .select("pair_id", "label", split.alias("split"), "pixels", "text_vec")
        .checkpoint()
    )
    train = _with_encoder_inputs(dataset.filter(F.col("split") == "train"))
    mean, covariance = _mean_and_covariance(
        train.select(F.concat("image", "text")), NUM_PIXEL_VALUES + EMBEDDING_DIM
    )
    dataset = repartition_across_cores(dataset, "pair_id")

    # Retrieval metrics are computed per gallery, so treat each split as a gallery.
    gallery_cols = [
        F.col("split").alias("gallery_id"),
        "pair_id",
        "label",
        F.col("image_emb").alias("image_vec"),
        F.col("text_emb").alias("text_vec"),
    ]
    trials = []
    for ridge in RIDGE_PENALTIES:
        encoders = _fit_cca_encoders(mean, covariance, ridge)
        embeddings = embed_pairs(dataset.filter(F.col("split") != "test"), encoders)
        galleries = embeddings.select(*gallery_cols)
        # Batching scans its input several times, so materialize it to avoid re-encoding each pair.
        with temporary_dir(spark) as tmp_dir:
            galleries.write.option("parquet.enable.dictionary", False).parquet(
                f"{tmp_dir}/pairs"
            )
            losses = compute_batch_losses(
                spark.read.schema(galleries.schema).parquet(f"{tmp_dir}/pairs")
            )
            loss_by_split = dict(
                losses.groupBy("gallery_id").agg(F.avg("loss")).collect()
            )
        trials.append((ridge, loss_by_split.get("train"), loss_by_split.get("val")))
    report = spark.createDataFrame(
        trials, "ridge double, train_loss double, val_loss double"
    )
    report.coalesce(1).write.mode("overwrite").json(f"{output_dir}/losses")

    best_ridge, _, _ = min(trials, key=lambda trial: trial[2] or 0.0)
    best_model = _fit_cca_encoders(mean, covariance, best_ridge)
    layers = pa.table(
        {
            "layer": list(best_model),
            "weights": [w.tolist() for w in best_model.values()],
        }
    )
    spark.createDataFrame(layers).write.mode("overwrite").parquet(f"{output_dir}/model")

    embeddings = embed_pairs(dataset, load_layers(spark, f"{output_dir}/model"))
    embeddings = embeddings.drop("pixels", "text_vec")
    embeddings.write.mode("overwrite").parquet(f"{output_dir}/embeddings")
    saved_embeddings = spark.read.schema(embeddings.schema).parquet(
        f"{output_dir}/embeddings"
    )

    recall = compute_gallery_recall(
        saved_embeddings.filter(F.col("split") == "test").select(*gallery_cols)
    )
    recall.drop("gallery_id").write.mode("overwrite").json(f"{output_dir}/test_recall")
    return saved_embeddings


def _fit_pca_codec(mean: np.ndarray, covariance: np.ndarray, rank: int) -> Layers:
    """Fit an encoder and decoder on the top `rank` principal components, whitened to unit variance.

    Decoding standard normal latents therefore matches the training covariance on those components.
    """
    variances, components = np.linalg.eigh(covariance)
    stddevs = np.sqrt(np.abs(variances[::-1][:LATENT_DIM]) + VARIANCE_EPSILON)
    components = components[:, ::-1][:, :LATENT_DIM] * (np.arange(LATENT_DIM) < rank)
    return {
        "encoder": np.vstack([components, -mean @ components]) / stddevs,
        "decoder": np.vstack([(components * stddevs).T, mean]),
    }


def denormalize_pixels(decoded: Column) -> Column:
    """Rescale values from [-1, 1] to pixel intensities, clamped to [0, 1]."""
    return F.transform(
        decoded, lambda v: F.least(F.greatest(v * 0.5 + 0.5, F.lit(0)), F.lit(1))
    )


def reconstruct_images(images: DataFrame, codec: Layers) -> DataFrame:
    """Add each image's `latent` vector, its reconstruction `restored`, and the resulting `mse`."""
    normalized = F.transform("pixels", lambda pixel: pixel / MID_GREY - 1)
    errors = F.zip_with(
        "restored", "pixels", lambda decoded, pixel: decoded - pixel / 255
    )
    return (
        images.withColumn("latent", apply_layer(normalized, codec["encoder"]))
        .withColumn(
            "restored",
            denormalize_pixels(apply_layer(F.col("latent"), codec["decoder"])),
        )
        .withColumn(
            "mse",
            F.aggregate(errors, F.lit(0.0), lambda acc, e: acc + e * e)
            / NUM_PIXEL_VALUES,
        )
    )


def latent_reconstruction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a 32-dimensional latent space, reconstruct each thumbnail and generate new samples.

    The model with the lowest validation MSE is saved, then reloaded to reconstruct and sample.
    """
    outputs = ("model", "errors", "restored", "samples", "sample_statistics")
    output_dir = resolve_output_dir(spark, output_dir, *outputs)
    get_shared_dir(spark)
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    images = pairs.filter(
        (F.size("pixels") == NUM_PIXEL_VALUES) & F.forall("pixels", F.isnotnull)
    )

    is_val = F.col("slot") < F.floor(F.col("stratum_size") / 5)
    dataset = (
        shuffle(images.select("pair_id", "pixels"), "pair_id")
        .select(
            "pair_id", F.when(is_val, "val").otherwise("train").alias("split"), "pixels"
        )
        .checkpoint()
    )
    normalized = F.transform("pixels", lambda pixel: pixel / MID_GREY - 1)
    mean, covariance = _mean_and_covariance(
        dataset.filter(F.col("split") == "train").select(normalized), NUM_PIXEL_VALUES
    )

    def compute_val_mse(codec: Layers) -> float:
        reconstructions = reconstruct_images(
            dataset.filter(F.col("split") == "val"), codec
        )
        return reconstructions.agg(F.avg("mse")).first()[0] or 0.0

    codecs = [_fit_pca_codec(mean, covariance, rank) for rank in reversed(LATENT_RANKS)]
    best_model = min(codecs, key=compute_val_mse)
    layers = pa.table(
        {
            "layer": list(best_model),
            "weights": [w.tolist() for w in best_model.values()],
        }
    )
    spark.createDataFrame(layers).write.mode("overwrite").parquet(f"{output_dir}/model")

    codec = load_layers(spark, f"{output_dir}/model")
    reconstructions = reconstruct_images(dataset, codec).drop("pixels")
    reconstructions.write.mode("overwrite").parquet(f"{output_dir}/restored")
    saved_reconstructions = spark.read.schema(reconstructions.schema).parquet(
        f"{output_dir}/restored"
    )
    errors = (
        saved_reconstructions.groupBy()
        .pivot("split", ["train", "val"])
        .agg(F.avg("mse"))
    )
    errors.toDF("train_mse", "val_mse").write.mode("overwrite").json(
        f"{output_dir}/errors"
    )

    latents = np.random.default_rng(SEED).standard_normal(
        (NUM_GENERATED_SAMPLES, LATENT_DIM)
    )
    generated = spark.createDataFrame(
        pa.table(
            {"sample_id": range(NUM_GENERATED_SAMPLES), "latent": latents.tolist()}
        )
    )
    generated = generated.withColumn(
        "decoded", apply_layer(F.col("latent"), codec["decoder"])
    )
    samples = generated.select(
        "sample_id", denormalize_pixels(F.col("decoded")).alias("image")
    )
    samples.write.mode("overwrite").parquet(f"{output_dir}/samples")
    statistics = generated.select(F.explode("decoded").alias("value")).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    statistics.write.mode("overwrite").json(f"{output_dir}/sample_statistics")
    return saved_reconstructions
