"""A text quality classifier trained with positive-unlabelled (PU) learning.

The corpus is an unlabelled mixture of high-quality (positive) and low-quality (negative) text, and
the trusted documents are a sample of the positives. Given the class prior, the fraction of
positives, the negative risk can be estimated as the loss on the corpus minus the prior times the
loss on trusted text. A linear model minimises the unbiased PU risk with that estimate clamped to be
non-negative (Kiryo et al., 2017). The prior is estimated from the same two samples (Garg et al.,
2021). Training is full-batch: every step aggregates over all rows.

The text is the only model input. Null text is treated as empty, and text without words scores 0.
If there are no trusted documents, training is skipped and all other texts score 0.5. Duplicate rows
are each counted, a null `doc_id` is never trusted, and empty input produces empty output. Long
texts are not truncated and have the same weight as any other row.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tablewright.llm.text import (
    CHARACTER_CLASSES,
    LINE_FEED,
    count_character_classes,
    count_duplicate_lines,
    count_repeated_words,
    flag_run_starts,
    split_words,
    iter_text_chunks,
)
from tablewright.sources.folders import get_shared_dir

MIN_QUALITY_SCORE = 0.3
HELD_OUT_FOLDS = 5

N_FEATURES = len(CHARACTER_CLASSES) + 10
# The L2 penalty is divided by sqrt(number of trusted rows), so it scales like the sampling noise.
L2_PENALTY = 0.01
# The pilot model only has to rank texts, so it starts from a neutral prior.
PILOT_PRIOR = 0.5
SCORE_BINS = 200
MAX_PASSES = 30
RISK_TOLERANCE = 1e-4


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    """Return features in [0, 1] per text: a bias term of 1 first, or all zeros if no words."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    char_counts = count_character_classes(texts)

    def count_matching_words(vocab_mask: pa.Array) -> np.ndarray:
        word_mask = vocab_mask.to_numpy(zero_copy_only=False)[words.codes]
        return np.bincount(words.owners[word_mask], minlength=len(texts))

    word_lengths = pc.utf8_length(words.vocabulary)
    text_word_keys = words.owners * len(words.vocabulary) + words.codes
    word_counts = [
        count_matching_words(pc.less_equal(word_lengths, 3)),
        count_matching_words(pc.greater_equal(word_lengths, 12)),
        count_matching_words(pc.utf8_is_upper(words.vocabulary)),
        count_matching_words(
            pc.invert(pc.utf8_is_alpha(pc.utf8_trim(words.vocabulary, ".,;:'\"()")))
        ),
        np.bincount(
            words.owners[~flag_run_starts(text_word_keys)], minlength=len(texts)
        ),
        np.bincount(
            words.owners[~flag_run_starts(np.sort(text_word_keys))],
            minlength=len(texts),
        ),
        count_repeated_words(words, 5),
    ]
    features = np.column_stack(
        [
            np.ones(len(texts)),
            np.sqrt(char_counts / char_counts.sum(axis=1, keepdims=True).clip(1)),
            np.column_stack(word_counts) / n_words.clip(1)[:, None],
            count_duplicate_lines(texts) / (char_counts[:, LINE_FEED] + 1),
            n_words.clip(1) ** -0.25,
        ]
    )
    return (features * (n_words > 0)[:, None]).astype(np.float32)


@F.arrow_udf(ArrayType(FloatType()))
def quality_features(texts: pa.Array) -> pa.Array:
    """Extract character class, word shape, repetition and length features from each full text."""
    features = np.concatenate(
        [_extract_chunk_features(chunk) for _, chunk in iter_text_chunks(texts)]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * N_FEATURES, features.ravel()
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic model weights and the estimated fraction of high-quality text in the corpus."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, given its `quality_features`."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        logit = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        return features[0] / (1 + F.exp(-logit))


def _compute_loss_statistics(
    training_df: DataFrame, weights: np.ndarray
) -> list[list[np.ndarray]]:
    """Compute mean loss statistics for the trusted rows and for the whole corpus in one pass.

    For each sample, returns the logistic loss against the negative label, the mean features, and
    the gradient and flattened Hessian of that loss.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2 + 2 * N_FEATURES + N_FEATURES**2))
        for batch in batches:
            corpus = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, N_FEATURES)
                .astype(float)
            )
            trusted = corpus[batch["trusted"].to_numpy(zero_copy_only=False)]
            for total, rows in zip(sums, (trusted, corpus)):
                logits = rows @ weights
                losses = np.logaddexp(0, logits)
                scores = np.exp(logits - losses)
                hessian = (rows.T * (scores * (1 - scores))) @ rows
                total += np.r_[
                    len(rows), losses.sum(), rows.sum(0), scores @ rows, hessian.ravel()
                ]
        yield pa.record_batch({"sums": [sums.ravel()]})

    partial_sums_df = training_df.mapInArrow(sum_partition, "sums array<double>")
    sums = (
        partial_sums_df.agg(Summarizer.sum(array_to_vector("sums")))
        .first()[0]
        .toArray()
    )
    split_indices = [1, 1 + N_FEATURES, 1 + 2 * N_FEATURES]
    return [
        np.split(sample[1:] / sample[0], split_indices)
        for sample in sums.reshape(2, -1)
    ]


def _minimise_risk(
    training_df: DataFrame, prior: float, ridge: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise `positive risk + max(0, negative risk) + penalty` by Newton's method from `weights`.

    Under the logistic loss the objective is the maximum of two convex functions, so it has a single
    minimum. Each step weights the negative risk by a multiplier in [0, 1], chosen so that the step
    does not push that risk below zero. If a step increases the objective, it is halved.
    """
    best_risk = np.inf
    step = np.zeros(N_FEATURES)
    multiplier = 1.0
    for _ in range(MAX_PASSES):
        candidate = weights + step
        trusted_stats, corpus_stats = _compute_loss_statistics(training_df, candidate)
        loss, mean, gradient, hessian = (prior * stat for stat in trusted_stats)
        corpus_loss, _, corpus_gradient, corpus_hessian = corpus_stats
        pos_risk = loss.item() - mean @ candidate + ridge * (candidate @ candidate) / 2
        neg_risk = corpus_loss.item() - loss.item()
        risk = pos_risk + max(0.0, neg_risk)
        if risk > best_risk:
            step /= 2
            continue
        weights, best_risk = candidate, risk

        pos_grad = gradient - mean + ridge * weights
        neg_grad = corpus_gradient - gradient
        risk_hessian = (1 - multiplier) * hessian + multiplier * corpus_hessian
        inv_hessian = np.linalg.inv(
            risk_hessian.reshape(N_FEATURES, -1) + ridge * np.eye(N_FEATURES)
        )
        dual_curvature = max(neg_grad @ inv_hessian @ neg_grad, 1e-12)
        multiplier = np.clip(
            (neg_risk - neg_grad @ inv_hessian @ pos_grad) / dual_curvature, 0, 1
        )
        step = -inv_hessian @ (pos_grad + multiplier * neg_grad)
        predicted_risk = (
            pos_risk + pos_grad @ step + max(0.0, neg_risk + neg_grad @ step)
        )
        if risk - predicted_risk < RISK_TOLERANCE:
            break
    return weights


def _estimate_class_prior(training_df: DataFrame, pilot_model: QualityModel) -> float:
    """Estimate the fraction of positives in the corpus from the pilot model's scores.

    Above a high enough threshold nearly all text is positive, so the prior is the fraction of the
    corpus above it divided by the fraction of trusted documents above it. The threshold with the
    lowest upper confidence bound is used. Overestimating the prior causes false positives, while
    underestimating it only lowers the scores, so the estimate is reduced by the sampling error.
    """
    bins = (
        training_df.groupBy(
            F.floor(pilot_model.score(F.col("features")) * SCORE_BINS).alias("bin")
        )
        .agg(F.count_if("trusted"), F.count("*"))
        .collect()
    )
    _, cum_trusted, cum_corpus = np.cumsum(sorted(bins, reverse=True), axis=0).T
    sampling_error = np.sqrt(1 / cum_trusted[-1] + 1 / cum_corpus[-1])
    trusted_frac = (cum_trusted / cum_trusted[-1]).clip(1e-12)
    corpus_frac = cum_corpus / cum_corpus[-1]
    best_idx = np.argmin((corpus_frac + 2 * sampling_error) / trusted_frac)
    return float(
        min(corpus_frac[best_idx] / trusted_frac[best_idx], 1) / (1 + sampling_error)
    )


def fit_quality_model(corpus_df: DataFrame, trusted_df: DataFrame) -> QualityModel:
    """Fit a model on a corpus of `doc_id` and `features`, using trusted `doc_id`s as positives."""
    spark = corpus_df.sparkSession
    get_shared_dir(spark)
    trusted_ids_df = trusted_df.select(
        "doc_id", F.lit(True).alias("trusted")
    ).distinct()
    training_df = (
        corpus_df.select("doc_id", "features")
        .join(trusted_ids_df, "doc_id", "left")
        .select("features", F.col("trusted").isNotNull().alias("trusted"))
        .checkpoint()
        .filter(F.col("features")[0] > 0)
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    weights = np.zeros(N_FEATURES)
    n_trusted = training_df.filter(F.col("trusted")).count()
    if not n_trusted:
        return QualityModel(tuple(weights.tolist()), PILOT_PRIOR)

    ridge = L2_PENALTY / np.sqrt(n_trusted)
    weights = _minimise_risk(training_df, PILOT_PRIOR, ridge, weights)
    prior = _estimate_class_prior(
        training_df, QualityModel(tuple(weights.tolist()), PILOT_PRIOR)
    )
    return QualityModel(
        tuple(_minimise_risk(training_df, prior, ridge, weights).tolist()), prior
    )


def drop_low_quality(
    documents: DataFrame, trusted_df: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, preserving all columns regardless of name.

    Features are recomputed for the filter to avoid shuffling the texts.
    """
    features = quality_features("text")
    model = fit_quality_model(
        documents.select("doc_id", features.alias("features")), trusted_df
    )
    return documents.filter(model.score(features) >= min_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, training with those labelled good as positives and 20% held out."""
    get_shared_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")

    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS
    features_df = documents.select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        quality_features("text").alias("features"),
    ).checkpoint()
    model = fit_quality_model(
        features_df.filter(~F.col("held_out")), labels_df.filter(F.col("quality") == 1)
    )
    return (
        features_df.select(
            "doc_id", "held_out", model.score(F.col("features")).alias("score")
        )
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))
        .withColumn("class_prior", F.lit(model.prior))
    )
