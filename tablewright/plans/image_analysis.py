"""Analysis of thumbnails, bounding boxes and embeddings from an external encoder and detector.

Each image's boxes are stored in one array, so the box jobs run per row without a shuffle. The
embedding jobs aggregate all rows into a small dimension-by-dimension matrix in a single pass.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.metrics import class_metrics
from tablewright.operators.parallelism import (
    run_concurrently,
    salt_hot_keys,
    stage_if_large,
)
from tablewright.operators.training import SEED, checkpoint_for_training, shuffle
from tablewright.sources.folders import find_paths, resolve_output_dir, get_shared_dir
from tablewright.sources.schemas import EMBEDDINGS, IMAGE_PAIRS

# Thumbnails are flattened in channel, row, column (CHW) order.
CHANNELS, SIDE = 3, 4
NUM_PIXEL_VALUES = CHANNELS * SIDE * SIDE
MID_GREY = 127.5
NUM_CLASSES = 10
NUM_EPOCHS = 8
REG_PARAMS = (0.1, 0.01, 0.001)
DISTANCE_BLOCK_ROWS = 1024
# A gallery's diversity estimate has converged once five standard errors are at most 2% of it.
DIVERSITY_TOLERANCE = 0.02 / 5

MAX_IOU = 0.5

EMBEDDING_DIM = 64
SCALE_EPSILON = 1e-8

_MIN_PROBABILITY = 1e-15


def channel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row, column and overall means and a preview for each thumbnail channel.

    Means are normalized to [-1, 1]. The preview is downsampled with a stride of 2 on both axes.
    """
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    images = pairs.filter(
        (F.size("pixels") == NUM_PIXEL_VALUES) & F.forall("pixels", F.isnotnull)
    )

    area = SIDE * SIDE
    planes = F.array(
        *[F.slice("pixels", channel * area + 1, area) for channel in range(CHANNELS)]
    )
    pixels = [F.col("plane")[index].cast("int") for index in range(area)]
    rows = [pixels[start : start + SIDE] for start in range(0, area, SIDE)]
    columns = [pixels[start::SIDE] for start in range(SIDE)]
    return images.select(
        "pair_id", F.posexplode(planes).alias("channel", "plane")
    ).select(
        "pair_id",
        "channel",
        (sum(pixels) / area / MID_GREY - 1).alias("mean"),
        F.array(*[sum(row) / SIDE / MID_GREY - 1 for row in rows]).alias("row_means"),
        F.array(*[sum(column) / SIDE / MID_GREY - 1 for column in columns]).alias(
            "column_means"
        ),
        F.array(*[pixel for row in rows[::2] for pixel in row[::2]]).alias("preview"),
    )


def shift_and_flip(pixels: Column, dy: Column, dx: Column, flipped: Column) -> Column:
    """Crop a zero-padded thumbnail at offset (`dy`, `dx`), then flip horizontally if `flipped`."""

    def get_source_pixel(index: Column) -> Column:
        y, x = F.floor(index / SIDE) % SIDE, index % SIDE
        source_x = F.when(flipped, SIDE - 1 - x).otherwise(x) + dx
        in_bounds = (y + dy).between(0, SIDE - 1) & source_x.between(0, SIDE - 1)
        return F.when(
            in_bounds, F.get(pixels, index + dy * SIDE + source_x - x)
        ).otherwise(0)

    return F.transform(
        F.sequence(F.lit(0), F.lit(NUM_PIXEL_VALUES - 1)), get_source_pixel
    )


def epoch_augmentation(
    spark: SparkSession, data_dir: str, epochs: int = NUM_EPOCHS
) -> DataFrame:
    """Randomly shift and flip each labelled thumbnail per epoch, and normalize it to [-1, 1].

    10% of the images (at least one) are held out for validation and not augmented. Augmentation
    parameters come from a hash of the image ID and epoch, so each epoch is reproducible on its own.
    """
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    is_complete = (F.size("pixels") == NUM_PIXEL_VALUES) & F.forall(
        "pixels", F.isnotnull
    )
    images = pairs.filter(is_complete & F.col("label").between(0, NUM_CLASSES - 1))
    is_train = F.col("slot") >= F.greatest(
        F.floor(F.col("stratum_size") / 10), F.lit(1)
    )

    def seeded_randint(name: str, num_values: int) -> Column:
        hash_value = F.xxhash64(F.lit(SEED), F.lit(name), "pair_id", "epoch")
        return F.pmod(hash_value, F.lit(num_values)).cast("int")

    augment_params = {
        "dy": F.when(is_train, seeded_randint("dy", 3) - 1).otherwise(0),
        "dx": F.when(is_train, seeded_randint("dx", 3) - 1).otherwise(0),
        "flipped": is_train & (seeded_randint("flipped", 2) == 1),
    }
    augmented = shift_and_flip(*map(F.col, ["pixels", *augment_params]))
    return (
        shuffle(images.select("pair_id", "label", "pixels"), "pair_id")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumns(
            augment_params | {"split": F.when(is_train, "train").otherwise("val")}
        )
        .withColumn(
            "augmented", F.transform(augmented, lambda pixel: (pixel / 255 - 0.5) / 0.5)
        )
        .select("pair_id", "epoch", "label", "split", *augment_params, "augmented")
    )


def classify_thumbnails(images: DataFrame, model_dir: str) -> DataFrame:
    """Add the predicted class `y_pred` and per-class `probabilities` using the saved model."""
    if not find_paths(images.sparkSession, f"{model_dir}/settings/_SUCCESS"):
        raise FileNotFoundError(
            f"There is no model in {model_dir}. Train the model first."
        )
    model = LogisticRegressionModel.load(f"{model_dir}/classifier")
    features = array_to_vector(
        F.transform("pixels", lambda pixel: pixel / MID_GREY - 1)
    )
    return model.transform(images.withColumn("features", features)).select(
        *images.columns,
        F.col("prediction").cast("int").alias("y_pred"),
        vector_to_array("probability").alias("probabilities"),
    )


def label_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train softmax classifiers, save the best by validation accuracy, and classify all images."""
    outputs = ("model/classifier", "model/settings", "predictions", "test_metrics")
    output_dir = resolve_output_dir(spark, output_dir, *outputs)
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    is_complete = (F.size("pixels") == NUM_PIXEL_VALUES) & F.forall(
        "pixels", F.isnotnull
    )
    y_true = F.when(F.col("label").between(0, NUM_CLASSES - 1), F.col("label")).alias(
        "y_true"
    )
    images = pairs.filter(is_complete).select("pair_id", "label", y_true, "pixels")

    slot = F.col("slot")
    n_holdout = F.floor(F.col("stratum_size") / 10)
    split = (
        F.when(slot < n_holdout, "test")
        .when(slot < 2 * n_holdout, "val")
        .otherwise("train")
    )
    labelled = shuffle(images.filter(F.col("y_true").isNotNull()), "pair_id")
    labelled = labelled.select(*images.columns, split.alias("split"))
    unlabelled = images.filter(F.col("y_true").isNull()).withColumn(
        "split", F.lit("unlabelled")
    )
    dataset = checkpoint_for_training(labelled.unionByName(unlabelled), "pair_id")

    features = array_to_vector(
        F.transform("pixels", lambda pixel: pixel / MID_GREY - 1)
    )
    train = dataset.filter(F.col("split") == "train").withColumn("features", features)
    val = dataset.filter(F.col("split") == "val").withColumn("features", features)

    def run_trial(reg_param: float) -> tuple[LogisticRegressionModel, dict]:
        estimator = LogisticRegression(
            labelCol="y_true", family="multinomial", regParam=reg_param
        )
        model = estimator.fit(train)
        is_correct = (F.col("prediction") == F.col("y_true")).cast("int")
        (accuracy,) = model.transform(val).agg(F.avg(is_correct)).first()
        return model, {"penalty": reg_param, "val_accuracy": accuracy or 0.0}

    trials = run_concurrently(
        spark, [partial(run_trial, reg_param) for reg_param in REG_PARAMS]
    )
    model, settings = max(trials, key=lambda result: result[1]["val_accuracy"])
    model.write().overwrite().save(f"{output_dir}/model/classifier")
    settings_df = spark.createDataFrame(pa.Table.from_pylist([settings]))
    settings_df.write.mode("overwrite").json(f"{output_dir}/model/settings")

    predictions = classify_thumbnails(dataset, f"{output_dir}/model").drop("pixels")
    predictions.write.mode("overwrite").parquet(f"{output_dir}/predictions")
    saved_preds = spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/predictions"
    )

    true_class_prob = F.greatest(
        F.get("probabilities", "y_true"), F.lit(_MIN_PROBABILITY)
    )
    test = saved_preds.filter(F.col("split") == "test").withColumn(
        "loss", -F.log(true_class_prob)
    )
    test_metrics = class_metrics(test, ["split"], NUM_CLASSES)
    test_metrics.write.mode("overwrite").json(f"{output_dir}/test_metrics")
    return saved_preds.select(
        "pair_id",
        "label",
        "split",
        F.col("y_pred").alias("pred_label"),
        F.array_max("probabilities").alias("confidence"),
    )


def _compute_block_distances(block: pa.Table) -> pa.Table:
    """Sum each image's mean distance to the rest of its block, and estimate the sum's variance.

    An image's additive effect on its distances is the same in any block, so only the pairwise
    residuals contribute to the sampling variance.
    """
    block, size = block.sort_by("pair_id"), len(block)
    points = (
        pc.list_flatten(block["pixels"]).to_numpy().astype(np.float64).reshape(size, -1)
    )
    squared_norms = (points**2).sum(axis=1)
    distances = np.sqrt(squared_norms[:, None] + squared_norms - 2 * points @ points.T)
    residuals = distances
    n_neighbors = max(size - 1, 1)
    if size > 3:
        effects = (distances.sum(axis=1) - distances.sum() / (2 * n_neighbors)) / (
            size - 2
        )
        residuals = (distances - effects[:, None] - effects) * math.sqrt(
            n_neighbors / (size - 3)
        )
        np.fill_diagonal(residuals, 0)
    is_single_block = block["blocks"][0].as_py() == 1
    return pa.table(
        {
            "gallery_id": block["gallery_id"][:1],
            "compared": [size if size > 1 else 0],
            "distance_sum": [distances.sum() / n_neighbors],
            "variance": [
                0.0 if is_single_block else 2 * (residuals**2).sum() / n_neighbors**2
            ],
        }
    )


def _estimate_mean_distances(
    images: DataFrame, galleries: DataFrame, block_rows: int
) -> DataFrame:
    """Estimate each gallery's pairwise `mean_distance` to within `DIVERSITY_TOLERANCE`.

    Each gallery is randomly partitioned into blocks, and all pairs within a block are compared.
    All images have equal weight, so the estimate is unbiased, and exact for a single block. While a
    gallery's relative standard error is too large, it is resampled, twice as many times each round.
    """
    get_shared_dir(images.sparkSession)
    n_blocks = F.ceil(F.col("n_images") / block_rows).alias("blocks")
    pending = galleries.select("gallery_id", n_blocks)
    schema = "gallery_id long, compared long, distance_sum double, variance double"
    # Sum as decimals so the result does not depend on aggregation order.
    sum_exprs = [
        F.sum(F.col(name).cast("decimal(28, 10)")).cast("double").alias(name)
        for name in ("compared", "distance_sum", "variance")
    ]
    totals = None
    for step in count():
        salted_images, salted_galleries = salt_hot_keys(images, pending, ["gallery_id"])
        block_stats = (
            salted_images.join(salted_galleries, ["gallery_id", "salt"])
            .withColumn(
                "deal",
                F.explode(F.sequence(F.lit(2**step), F.lit(2 ** (step + 1) - 1))),
            )
            .withColumn("block", F.pmod(F.xxhash64("pair_id", "deal"), "blocks"))
            .groupBy("gallery_id", "deal", "block")
            .applyInArrow(_compute_block_distances, schema)
        )
        block_stats = block_stats if totals is None else block_stats.unionByName(totals)
        totals = block_stats.groupBy("gallery_id").agg(*sum_exprs).checkpoint()
        unconverged = totals.filter(
            F.sqrt("variance") > DIVERSITY_TOLERANCE * F.col("distance_sum")
        )
        if unconverged.isEmpty():
            mean_distance = F.coalesce(
                F.try_divide("distance_sum", "compared"), F.lit(0.0)
            )
            return totals.select("gallery_id", mean_distance.alias("mean_distance"))
        pending = galleries.join(unconverged, "gallery_id", "left_semi").select(
            "gallery_id", n_blocks
        )


def set_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_rows: int = DISTANCE_BLOCK_ROWS,
) -> DataFrame:
    """Write each gallery's brightness, contrast and diversity, with pixels normalized to [-1, 1].

    Diversity is the mean pairwise L2 distance between images, estimated to within 2%.
    """
    output_dir = resolve_output_dir(spark, output_dir, "comparison")
    pairs = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    is_complete = (F.size("pixels") == NUM_PIXEL_VALUES) & F.forall(
        "pixels", F.isnotnull
    )
    images = pairs.filter(is_complete).select("gallery_id", "pair_id", "pixels")

    # Integer sums are exact, which avoids catastrophic cancellation in the variance.
    zero = F.lit(0).cast("bigint")
    pixel_sum = F.aggregate("pixels", zero, lambda acc, p: acc + p)
    sum_squares = F.aggregate("pixels", zero, lambda acc, p: acc + p.cast("bigint") * p)
    galleries = stage_if_large(
        images.groupBy("gallery_id").agg(
            F.count("*").alias("n_images"),
            F.sum(pixel_sum.cast("decimal(18, 0)")).alias("total"),
            F.sum(sum_squares.cast("decimal(18, 0)")).alias("squares"),
        )
    )

    diversity = _estimate_mean_distances(images, galleries, block_rows)

    n = F.col("n_images") * NUM_PIXEL_VALUES
    total = F.col("total")
    variance = (n * F.col("squares") - total * total).cast("double") / n / (n - 1)
    gallery_stats = galleries.join(diversity, "gallery_id").select(
        "gallery_id",
        "n_images",
        (total.cast("double") / n / MID_GREY - 1).alias("pixel_mean"),
        (F.sqrt(variance) / MID_GREY).alias("pixel_std"),
        (F.col("mean_distance") / MID_GREY).alias("diversity_l2"),
    )
    gallery_stats.write.mode("overwrite").json(f"{output_dir}/comparison")
    return spark.read.schema(gallery_stats.schema).json(f"{output_dir}/comparison")


def _box_area(box: Column) -> Column:
    return (box.x2 - box.x1) * (box.y2 - box.y1)


def _intersection_area(a: Column, b: Column) -> Column:
    width = F.least(a.x2, b.x2) - F.greatest(a.x1, b.x1)
    height = F.least(a.y2, b.y2) - F.greatest(a.y1, b.y1)
    intersects = (a.y1 < b.y2) & (b.y1 < a.y2) & (a.x1 < b.x2) & (b.x1 < a.x2)
    return F.when(intersects, width * height)


def _valid_boxes() -> Column:
    """Return finite, positive-area boxes with their original `index`; `x1` is first for sorting."""

    def with_index(box: Column, index: Column) -> Column:
        coordinates = [
            box[name].cast("double").alias(name) for name in ("x1", "y1", "x2", "y2")
        ]
        attributes = [box[name].alias(name) for name in ("score", "category")]
        return F.struct(*coordinates, index.alias("index"), *attributes)

    def is_valid(box: Column) -> Column:
        has_positive_size = (box.x2 > box.x1) & (box.y2 > box.y1)
        return (
            has_positive_size
            & (_box_area(box) < math.inf)
            & (F.abs(box.score) < math.inf)
        )

    return F.filter(F.transform("boxes", with_index), is_valid)


def box_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area and IoU of each pair of overlapping boxes in an image.

    A left-to-right sweep line compares each box only with those that start by its right edge.
    """
    images = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")
    box = F.col("box")
    other = F.col("other")
    position = F.col("turn")

    # Bitwise binary search for the number of boxes that start at or before this box's right edge.
    def search_step(acc: Column, bit: Column) -> Column:
        probe = acc + F.pow(2, bit).cast("int")
        return F.when(F.try_element_at("left_edges", probe) <= box.x2, probe).otherwise(
            acc
        )

    highest_bit = F.floor(F.log2(F.size("left_edges") + 1)).cast("int")
    upper_bound = F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
    candidates = F.slice("swept", position + 2, upper_bound - position - 1)

    overlap = F.col("overlap_area")
    return (
        images.select("pair_id", F.sort_array(_valid_boxes()).alias("swept"))
        .withColumn("left_edges", F.col("swept.x1"))
        .select("*", F.posexplode_outer("swept").alias("turn", "box"))
        .select("pair_id", "box", F.explode(candidates).alias("other"))
        .withColumn("overlap_area", _intersection_area(box, other))
        .filter(overlap > 0)
        .select(
            "pair_id",
            F.least("box.index", "other.index").alias("box_a"),
            F.greatest("box.index", "other.index").alias("box_b"),
            overlap,
            (overlap / (_box_area(box) + _box_area(other) - overlap)).alias("iou"),
        )
    )


def final_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply greedy non-maximum suppression (NMS) to each image's boxes, highest score first."""
    images = spark.read.schema(IMAGE_PAIRS).parquet(f"{data_dir}/image_pairs.parquet")

    def compare_scores(a: Column, b: Column) -> Column:
        tie_breaker = F.when(a.score == b.score, a["index"] - b["index"])
        return tie_breaker.when(a.score > b.score, -1).otherwise(1)

    def nms_step(acc: Column, box: Column) -> Column:
        def exceeds_max_iou(selected_box: Column) -> Column:
            overlap = _intersection_area(selected_box, box)
            return (
                overlap / (_box_area(selected_box) + _box_area(box) - overlap) > MAX_IOU
            )

        return F.when(F.exists(acc, exceeds_max_iou), acc).otherwise(
            F.array_append(acc, box)
        )

    selected_boxes = F.aggregate("ranked", F.slice("ranked", 1, 0), nms_step)
    return (
        images.select(
            "pair_id", F.array_sort(_valid_boxes(), compare_scores).alias("ranked")
        )
        .select("pair_id", F.posexplode(selected_boxes).alias("turn", "box"))
        .select(
            "pair_id",
            F.col("box.index").alias("box_index"),
            (F.col("turn") + 1).alias("place"),
            "box.score",
            "box.category",
        )
    )


def compute_gram_statistics(
    embeddings: DataFrame, dimensions: int = EMBEDDING_DIM
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column sums and Gram matrix X'X of the complete, finite embeddings."""
    augmented_dim = dimensions + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((augmented_dim, augmented_dim))
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            values = flat.reshape(-1, dimensions)
            values = values[np.isfinite(values).all(axis=1)]
            # Append a column of ones so the product also yields the column sums and row count.
            augmented = np.column_stack([values, np.ones(len(values))])
            partial_gram += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "part": partial_gram.ravel()}
        )

    cells = (
        embeddings.filter(F.size("embedding") == dimensions)
        .select("embedding")
        .mapInArrow(compute_partial_gram, "cell bigint, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    gram = (
        cells.sort_by("cell")["total"].to_numpy().reshape(augmented_dim, augmented_dim)
    )
    gram = (gram + gram.T) / 2
    return int(gram[-1, -1]), gram[-1, :-1], gram[:-1, :-1]


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product, covariance and L2 distance for each pair of embedding dimensions."""
    embeddings = spark.read.schema(EMBEDDINGS).parquet(f"{data_dir}/embeddings.parquet")
    n_rows, sums, gram = compute_gram_statistics(embeddings)

    size = EMBEDDING_DIM if n_rows else 0
    i, j = np.indices((size, size), dtype=np.int32).reshape(2, -1)
    dot = gram[i, j]
    pair_stats = {
        "dim_i": i,
        "dim_j": j,
        "dot": dot,
        "mean_i": sums[i] / n_rows,
        "covariance": dot / n_rows - (sums[i] / n_rows) * (sums[j] / n_rows),
        "distance": np.sqrt(np.maximum(gram[i, i] + gram[j, j] - 2 * dot, 0)),
    }
    return spark.createDataFrame(pa.table(pair_stats))


def singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SVD of the uncentred embedding matrix to show its effective rank.

    `residual` is the Frobenius reconstruction error using all components up to the current one.
    """
    embeddings = spark.read.schema(EMBEDDINGS).parquet(f"{data_dir}/embeddings.parquet")
    n_rows, _, gram = compute_gram_statistics(embeddings)

    rank = min(EMBEDDING_DIM, n_rows)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    energies = np.maximum(eigenvalues[::-1][:rank], 0)
    components = {
        "component": np.arange(1, rank + 1),
        "singular_value": np.sqrt(energies),
        "energy_share": energies / energies.sum() if energies.any() else [None] * rank,
        "residual": [np.sqrt(energies[k:].sum()) for k in range(1, rank + 1)],
        "direction": eigenvectors.T[::-1][:rank].tolist(),
    }
    schema = """
        component int, singular_value double, energy_share double, residual double,
        direction array<double>"""
    return spark.createDataFrame(pa.table(components), schema)


def standardized_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each dimension to zero mean and unit variance, and report L2 norms before and after.

    A standardized vector with a large norm is far from the mean, so `z_norm` identifies outliers.
    """
    embeddings = (
        spark.read.schema(EMBEDDINGS)
        .parquet(f"{data_dir}/embeddings.parquet")
        .filter(F.size("embedding") == EMBEDDING_DIM)
        .filter(F.forall("embedding", lambda value: F.abs(value) < math.inf))
        .select("vec_id", F.col("embedding").cast("array<double>"))
    )
    dimension_stats = (
        embeddings.select(F.posexplode("embedding").alias("dimension", "value"))
        .groupBy("dimension")
        .agg(
            F.avg("value").alias("centre"),
            (F.stddev_pop("value") + SCALE_EPSILON).alias("scale"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "centre", "scale"))))
    )
    z_scores = F.zip_with(
        "embedding", "dimensions", lambda x, dim: (x - dim.centre) / dim.scale
    )
    zero = F.lit(0.0)
    row_sum = F.aggregate("embedding", zero, lambda acc, x: acc + x)
    return (
        embeddings.withColumn("dimensions", dimension_stats.scalar())
        .withColumn("z_scores", z_scores)
        .select(
            "vec_id",
            (row_sum / EMBEDDING_DIM).alias("row_mean"),
            F.sqrt(F.aggregate("embedding", zero, lambda acc, x: acc + x * x)).alias(
                "norm"
            ),
            F.sqrt(F.aggregate("z_scores", zero, lambda acc, z: acc + z * z)).alias(
                "z_norm"
            ),
            "z_scores",
        )
    )
