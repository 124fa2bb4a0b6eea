"""Language identification using interpolated Kneser-Ney character n-gram models.

Spark counts the character n-grams of all labelled text and smooths the counts. Each language model
is stored as sorted arrays of hashes and their values, which tasks query by binary search. A text
is assigned the language with the lowest per-character cross-entropy. It is flagged as rejected if
that cross-entropy is higher than that of nearly all held-out texts in the language.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to
one space. Null texts and texts without letters are labelled `und`, as are all texts if there is no
training data. Rows with a null `lang` are excluded from training. Ties between languages are broken
by code point order. Very long texts are not truncated. Duplicate rows are counted each time they
occur, and every input row produces one output row.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import splitmix64
from tablewright.llm.text import map_characters, iter_text_chunks, window_hashes
from tablewright.sources.folders import get_shared_dir

UNDETERMINED_LANGUAGE = "und"
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2

NGRAM_ORDER = 4
KNESER_NEY_DISCOUNT = 0.75
# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16
# Maximum number of n-grams across all models. Each takes 24 bytes, including its context.
MAX_NGRAMS = 4_000_000
# N-grams with equal counts are hashed into this many buckets, each kept or pruned as a whole.
PRUNING_BUCKETS = 256

CALIBRATION_FOLDS = 10
MIN_CALIBRATION_TEXTS = 20
FALSE_REJECTION_RATE = 0.01
# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
NOISY_LENGTH = 200

SPACE_CODE_POINT = ord(" ")
PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE_CODE_POINT
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the n-gram ending at each character, left-padding each text with spaces.

    Returns the distinct n-grams as rows of code points, the row index of each character's n-gram,
    and the number of characters in each text.
    """
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    space_terminated = pc.binary_join_element_wise(texts, empty, space)
    code_points, offsets = map_characters(space_terminated, _normalize_character)
    is_space = code_points == SPACE_CODE_POINT
    keep_indices = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    offsets = np.searchsorted(keep_indices, offsets)
    lengths = np.diff(offsets)

    padded = np.insert(
        code_points[keep_indices], np.repeat(offsets[:-1], order - 1), SPACE_CODE_POINT
    )
    starts = np.arange(len(keep_indices)) + np.repeat(
        np.arange(len(texts)) * (order - 1), lengths
    )
    encoded = pa.array(window_hashes(padded, order)[starts]).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.zeros(len(encoded.dictionary), np.intp)
    distinct_starts[codes] = starts
    return padded[distinct_starts[:, None] + np.arange(order)], codes, lengths


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Hash each row of code points, ignoring zero padding."""
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes = np.where(column > 0, splitmix64(hashes + column), hashes)
    return hashes


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count highest-order n-grams per language, both with and without the calibration texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                ngrams, codes, lengths = _extract_ngrams(texts, order)
                languages = batch["lang"][rows].dictionary_encode()
                is_calibration = batch["calibrates"][rows].to_numpy(
                    zero_copy_only=False
                )
                groups = (
                    2 * languages.indices.to_numpy().astype(np.int64) + is_calibration
                )
                key_counts = pc.value_counts(
                    np.repeat(groups * len(ngrams), lengths) + codes
                )
                group_ids, ngram_ids = np.divmod(
                    key_counts.field("values").to_numpy(), max(len(ngrams), 1)
                )
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary.take(group_ids // 2),
                        "calibrates": group_ids % 2 == 1,
                        "gram": pa.array(ngrams.ravel().view(f"U{order}")).take(
                            ngram_ids
                        ),
                        "count": key_counts.field("counts"),
                    }
                )

    schema = "lang string, calibrates boolean, gram string, count long"
    return (
        labelled.mapInArrow(count_partition, schema)
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.when(~F.col("calibrates"), F.col("count"))).alias("pilot_count"),
        )
    )


def _prune_ngrams(ngrams: DataFrame, max_per_level: int) -> DataFrame:
    """Keep at most `max_per_level` of the most frequent n-grams per language and length.

    The count threshold comes from a histogram, which avoids sorting a language's n-grams in a task.
    """
    bucket = F.pmod(F.xxhash64("gram"), F.lit(PRUNING_BUCKETS))
    ngrams = ngrams.withColumn("grade", F.col("count") * PRUNING_BUCKETS + bucket)
    descending_window = Window.partitionBy("lang", "length").orderBy(F.desc("grade"))
    thresholds = (
        ngrams.groupBy("lang", "length", "grade")
        .count()
        .withColumn("kept", F.sum("count").over(descending_window))
        .filter(F.col("kept") <= max_per_level)
        .groupBy("lang", "length")
        .agg(F.min("grade").alias("least"))
    )
    # Safe to broadcast: each threshold retains an n-gram, so the model size bounds their number.
    with_thresholds = ngrams.join(F.broadcast(thresholds), ["lang", "length"])
    return with_thresholds.filter(F.col("grade") >= F.col("least"))


def _apply_kneser_ney_smoothing(
    counts: DataFrame, order: int, max_per_level: int | None
) -> dict[str, tuple[np.ndarray, ...]]:
    """Smooth highest-order n-gram counts and return each language's model as sorted hash arrays.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters. An
    n-gram's weight is its discounted count divided by its context's total. A context's backoff
    weight is the probability mass not assigned to its stored n-grams, so a model remains a valid
    distribution when pruned to the `max_per_level` most frequent n-grams.
    """
    level_counts = all_counts = counts
    for length in range(order - 1, 0, -1):
        level_counts = level_counts.groupBy(
            "lang", F.substring("gram", 2, length).alias("gram")
        ).count()
        all_counts = all_counts.unionByName(level_counts)

    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy("lang", "context")
    weighted = (
        all_counts.withColumn("length", F.length("gram"))
        .withColumn("context", F.left("gram", F.col("length") - 1))
        .withColumn(
            "weight",
            (F.col("count") - KNESER_NEY_DISCOUNT)
            / F.sum("count").over(context_window),
        )
    )
    if max_per_level:
        weighted = _prune_ngrams(weighted, max_per_level)
    ngram_table = (
        weighted.select("lang", "gram", "context", "weight").toArrow().sort_by("gram")
    )

    tables = {}
    for language in sorted(ngram_table["lang"].unique().to_pylist()):
        rows = ngram_table.filter(pc.equal(ngram_table["lang"], language))
        ngrams, contexts = (
            _hash_rows(
                rows[name]
                .to_numpy()
                .astype(f"U{order}")
                .view(np.uint32)
                .reshape(-1, order)
            )
            for name in ("gram", "context")
        )
        weights = rows["weight"].to_numpy()
        sort_indices = np.argsort(ngrams)
        contexts, context_indices = np.unique(contexts, return_inverse=True)
        backoffs = (
            (1 - np.bincount(context_indices, weights)).clip(1e-15).astype(np.float32)
        )
        tables[language] = (
            ngrams[sort_indices],
            weights[sort_indices].astype(np.float32),
            contexts,
            backoffs,
        )
    return tables


def _compute_cross_entropies(
    texts: pa.Array, tables: dict[str, tuple[np.ndarray, ...]], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-language cross-entropy matrix (bits per character) and the text lengths."""

    def look_up(
        keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
    ):
        indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
        return np.where(keys[indices] == query_keys, values[indices], default)

    code_points, codes, lengths = _extract_ngrams(texts, order)
    suffixes = [
        (_hash_rows(code_points[:, start:]), _hash_rows(code_points[:, start:-1]))
        for start in reversed(range(order))
    ]
    is_nonempty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[is_nonempty]
    bits = np.zeros((len(texts), max(len(tables), 1)))
    for column, (ngrams, weights, contexts, backoffs) in enumerate(tables.values()):
        probabilities = np.full(len(code_points), 1 / ALPHABET_SIZE)
        for ngram, context in suffixes:
            probabilities *= look_up(contexts, backoffs, context, 1)
            probabilities += look_up(ngrams, weights, ngram, 0)
        bits[is_nonempty, column] = -np.add.reduceat(
            np.log2(probabilities)[codes], starts
        )
    return bits / lengths.clip(1)[:, None], lengths


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models and rejection thresholds.

    `tables` holds sorted n-gram hashes, their weights, sorted context hashes and their backoff
    weights. `limits` holds the median cross-entropy and margin of each calibrated language.
    """

    order: int
    tables: dict[str, tuple[np.ndarray, ...]]
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score`, `cross_entropy`, `n_scored` and `rejected`.

        `lang_pred` is the most likely language, even if rejected. `score` is its probability,
        normalized over the known languages plus an unknown language whose cross-entropy equals the
        rejection threshold, so rejected texts score below 0.5. An `und` text scores 0, has a null
        cross-entropy and is rejected.
        """
        order = self.order
        languages = [*self.tables, UNDETERMINED_LANGUAGE]
        medians, margins = np.array(
            [self.limits.get(language, (0, np.inf)) for language in languages]
        ).T
        broadcast_tables = SparkSession.active().sparkContext.broadcast(self.tables)

        def predict_chunk(texts: pa.Array) -> pa.Array:
            entropies, lengths = _compute_cross_entropies(
                texts, broadcast_tables.value, order
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            is_scorable = has_letter & (lengths > 0) & bool(broadcast_tables.value)
            best_index = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            odds = np.exp2((min_entropy[:, None] - entropies) * lengths[:, None])
            threshold = medians[best_index] + margins[best_index] * np.sqrt(
                1 + NOISY_LENGTH / lengths.clip(1)
            )
            unknown_odds = np.exp2(
                ((min_entropy - threshold) * lengths.clip(1)).clip(max=1000)
            )
            columns = {
                "lang_pred": pa.array(languages).take(
                    np.where(is_scorable, best_index, len(languages) - 1)
                ),
                "score": is_scorable / (odds.sum(axis=1) + unknown_odds),
                "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
                "n_scored": lengths,
                "rejected": ~is_scorable | (min_entropy > threshold),
            }
            return pa.record_batch(columns).to_struct_array()

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict_chunk(chunk) for _, chunk in iter_text_chunks(texts)]
            )

        return predict_language(text)


def _calibrate_rejection(
    pilot_models: LanguageModels, held_out: DataFrame, false_rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Estimate each language's median cross-entropy and rejection margin on held-out texts."""
    scored = (
        held_out.select("lang", pilot_models.predict(F.col("text")).alias("prediction"))
        .select("lang", "prediction.*")
        .checkpoint()
        .filter(
            (F.col("lang_pred") == F.col("lang")) & F.col("cross_entropy").isNotNull()
        )
    )
    medians = (
        scored.groupBy("lang")
        .agg(
            F.percentile_approx("cross_entropy", 0.5).alias("typical"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= MIN_CALIBRATION_TEXTS)
    )
    noise_scale = F.sqrt(1 + NOISY_LENGTH / F.col("n_scored"))
    scaled_residual = (F.col("cross_entropy") - F.col("typical")) / noise_scale
    # Safe to broadcast: there is at most one median per model.
    limits = (
        scored.join(F.broadcast(medians), "lang")
        .groupBy("lang", "typical")
        .agg(F.percentile_approx(scaled_residual, 1 - false_rejection_rate))
        .collect()
    )
    return {language: (median, margin) for language, median, margin in limits}


def fit_language_models(
    labelled: DataFrame,
    order: int = NGRAM_ORDER,
    max_ngrams: int | None = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train one model per `lang` on all of its `text`. Other columns are ignored.

    Rejection thresholds are calibrated on 10% of the texts, using pilot models trained on the rest.
    A language with too few calibration texts is never rejected. Setting `max_ngrams` to None
    disables pruning, in which case all n-grams must fit in each task's memory.
    """
    get_shared_dir(labelled.sparkSession)
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    labelled = labelled.filter(F.col("lang").isNotNull()).select(
        "lang", "text", is_calibration.alias("calibrates")
    )
    counts = _count_ngrams(labelled, order).checkpoint()
    n_languages = counts.select("lang").distinct().count()
    max_per_level = max_ngrams and max(max_ngrams // (order * max(n_languages, 1)), 1)

    pilot_counts = counts.select(
        "lang", "gram", F.col("pilot_count").alias("count")
    ).dropna()
    pilot_models = LanguageModels(
        order, _apply_kneser_ney_smoothing(pilot_counts, order, max_per_level)
    )
    limits = _calibrate_rejection(
        pilot_models, labelled.filter(F.col("calibrates")), false_rejection_rate
    )
    return LanguageModels(
        order,
        _apply_kneser_ney_smoothing(counts.drop("pilot_count"), order, max_per_level),
        limits,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with 25% of the documents held out, then predict the language of every document."""
    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    models = fit_language_models(documents.filter(~F.col("held_out")))
    predictions = documents.withColumn("prediction", models.predict(F.col("text")))
    return predictions.select("doc_id", "held_out", "prediction.*")
