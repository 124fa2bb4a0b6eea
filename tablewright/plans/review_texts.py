"""Review text preprocessing for classifiers, encoders and language models, plus a sentiment model.

Word vocabularies grow with the corpus, so they are always kept as tables and applied with a join.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.metrics import DEFAULT_THRESHOLD, class_metrics
from tablewright.operators.ordered import group_size, with_ordered_windows, position
from tablewright.operators.parallelism import (
    is_small,
    salt_hot_keys,
    repartition_across_cores,
    stage_if_large,
)
from tablewright.operators.training import shuffle
from tablewright.sources.folders import find_paths, resolve_output_dir
from tablewright.sources.schemas import REVIEWS

# Token patterns for classifiers (alphanumeric only) and sequence models (punctuation preserved).
ALPHANUMERIC_PATTERN = "[a-z0-9]+"
WORD_PATTERN = r"\P{IsWhite_Space}+"

# Reserved token ids for classifiers and sequence models, respectively.
PAD, UNKNOWN, FIRST_CLASSIFIER_ID = 0, 1, 2
START = 1
END = 2
SEQUENCE_UNKNOWN = 3
FIRST_SEQUENCE_ID = 4
SPECIAL_TOKENS = {
    "token": ["<PAD>", "<UNK>"],
    "token_id": [PAD, UNKNOWN],
    "frequency": [0, 0],
}
VOCABULARY_SCHEMA = "token string, token_id int, frequency bigint"

# Model input lengths.
CLASSIFIER_SEQ_LENGTH = 32
BOS_EOS_SEQ_LENGTH = 10
REVERSAL_SEQ_LENGTH = 15
BLOCK_LENGTH = 24

EPOCHS = 10
BATCH_SIZE = 32

SMOOTHING_GRID = (1.0, 0.3, 3.0, 10.0, 30.0)
MAX_ERROR_EXAMPLES = 5

# Limit the broadcast portion of a large vocabulary to about 10 MB.
COMMON_TOKENS = 200_000
COMMON_TOKEN_BYTES = 32

_FIRST_PLACEHOLDER_CODE_POINT = 0x10000
_MIN_PROBABILITY = 1e-15


def assign_split_by_id(reviews: DataFrame) -> Column:
    """Return a column that splits reviews 80/10/10 into train, val and test in id order.

    Only the ids are shuffled to find the two split boundaries.
    """
    ids = with_ordered_windows(
        reviews.select("review_id"), [], ["review_id"], row=position(), n=group_size()
    )
    review_id, row = F.col("review_id"), F.col("row")
    train_size = F.floor(F.col("n") * 8 / 10)
    val_size = F.floor(F.col("n") / 10)
    max_train_id, max_val_id = ids.agg(
        F.max(F.when(row < train_size, review_id)),
        F.max(F.when(row < train_size + val_size, review_id)),
    ).first()
    return (
        F.when(review_id <= max_train_id, "train")
        .when(review_id <= max_val_id, "val")
        .otherwise("test")
    )


def build_vocabulary(
    reviews: DataFrame, order: Sequence[str], first_id: int, min_frequency: int = 1
) -> DataFrame:
    """Assign consecutive ids, starting at `first_id`, to the distinct tokens in `tokens`.

    `order` lists the sort columns: `token`, `rarity` (most frequent first) or `first_seen`.
    """
    # Pack (review_id, offset) into a decimal instead of a struct to keep this a hash aggregation.
    first_seen = F.min(
        F.col("review_id").cast("decimal(19, 0)") * 2**31 + F.col("offset")
    )
    token_stats = (
        # Spark adds an empty-array check before a plain explode, which would tokenise twice.
        reviews.select(
            "review_id", F.posexplode_outer("tokens").alias("offset", "token")
        )
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.count("*").alias("frequency"), first_seen.alias("first_seen"))
        .filter(F.col("frequency") >= min_frequency)
        .withColumn("rarity", -F.col("frequency"))
        .drop(*{"rarity", "first_seen"}.difference(order))
    )
    indexed = with_ordered_windows(
        stage_if_large(token_stats), keys=[], order=order, index=position()
    )
    token_id = (F.col("index") + first_id).cast("int")
    return indexed.select("token", token_id.alias("token_id"), "frequency")


def join_vocabulary(
    token_rows: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    """Left join token rows to the vocabulary on `key`, omitting its `frequency` column.

    A few tokens account for nearly all of any text. For a large vocabulary, only those tokens
    are broadcast, and only the rows for the remaining tokens are shuffled.
    """
    lookup = vocabulary.drop("frequency")
    if is_small(vocabulary):
        return token_rows.join(F.broadcast(lookup), key, "left")

    common_tokens = stage_if_large(
        vocabulary.filter(F.octet_length("token") <= COMMON_TOKEN_BYTES)
        .orderBy(F.desc("frequency"), "token")
        .limit(COMMON_TOKENS)
        .drop("frequency")
    )
    matched = token_rows.join(F.broadcast(common_tokens), key)
    unmatched = stage_if_large(
        token_rows.join(F.broadcast(common_tokens), key, "left_anti")
    )
    # Out-of-vocabulary tokens can still be frequent enough to skew the join.
    unmatched, lookup = salt_hot_keys(unmatched, lookup, [key])
    return matched.unionByName(
        unmatched.join(lookup, [key, "salt"], "left").drop("salt")
    )


def encode_tokens(
    reviews: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Replace the `tokens` array with a `token_ids` array, preserving token order."""
    passthrough_cols = reviews.drop("tokens").columns
    token_rows = reviews.select(
        *passthrough_cols, F.posexplode_outer("tokens").alias("offset", "token")
    )
    token_struct = F.struct(
        "offset", F.coalesce("token_id", F.lit(unknown_id)).alias("token_id")
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.when(F.col("offset").isNotNull(), token_struct))
    )
    joined = join_vocabulary(token_rows, vocabulary, "token")
    return joined.groupBy(*passthrough_cols).agg(
        sorted_tokens.token_id.alias("token_ids")
    )


def build_encoded_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, tokenise and encode the reviews to a fixed length, and save the vocabulary.

    The vocabulary is built from the train split, with ids assigned in order of first occurrence.
    """
    output_dir = resolve_output_dir(spark, output_dir, "vocabulary")
    reviews = (
        spark.read.schema(REVIEWS)
        .parquet(f"{data_dir}/reviews.parquet")
        .fillna({"text": ""})
    )
    tokenised = repartition_across_cores(reviews, "review_id").select(
        "review_id",
        assign_split_by_id(reviews).alias("split"),
        "label",
        F.regexp_extract_all(F.lower("text"), F.lit(ALPHANUMERIC_PATTERN), 0).alias(
            "tokens"
        ),
    )

    train = tokenised.filter(F.col("split") == "train")
    special_tokens = spark.createDataFrame(pa.table(SPECIAL_TOKENS), VOCABULARY_SCHEMA)
    vocabulary = special_tokens.unionByName(
        build_vocabulary(train, ["first_seen"], FIRST_CLASSIFIER_ID)
    )
    vocabulary.write.mode("overwrite").parquet(f"{output_dir}/vocabulary")
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(
        f"{output_dir}/vocabulary"
    )

    truncated = tokenised.withColumns(
        {
            "n_tokens": F.size("tokens"),
            "tokens": F.slice("tokens", 1, CLASSIFIER_SEQ_LENGTH),
        }
    )
    padded_ids = F.concat(
        "token_ids", F.array_repeat(F.lit(PAD), CLASSIFIER_SEQ_LENGTH)
    )
    return encode_tokens(truncated, vocabulary, UNKNOWN).select(
        "review_id",
        "split",
        "label",
        F.slice(padded_ids, 1, CLASSIFIER_SEQ_LENGTH).alias("token_ids"),
        "n_tokens",
    )


def build_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle the training reviews for each epoch and assign them to mini-batches."""
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    epoch = F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))).alias("epoch")
    train = reviews.filter(assign_split_by_id(reviews) == "train").select(
        epoch, "review_id"
    )
    return shuffle(train, "review_id", strata=["epoch"]).select(
        "epoch",
        "review_id",
        "slot",
        F.floor(F.col("slot") / BATCH_SIZE).alias("batch_id"),
    )


def build_frequency_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a lowercase vocabulary ordered by frequency, and write review length statistics."""
    output_dir = resolve_output_dir(spark, output_dir, "tokens_per_review")
    reviews = (
        spark.read.schema(REVIEWS)
        .parquet(f"{data_dir}/reviews.parquet")
        .fillna({"text": ""})
    )
    tokenised = repartition_across_cores(reviews, "review_id").select(
        "review_id",
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("tokens"),
    )

    length_stats = tokenised.select(F.size("tokens").alias("n")).agg(
        F.min("n").alias("smallest"),
        F.max("n").alias("largest"),
        F.avg("n").alias("mean"),
    )
    length_stats.write.mode("overwrite").json(f"{output_dir}/tokens_per_review")

    special_tokens = spark.createDataFrame(pa.table(SPECIAL_TOKENS), VOCABULARY_SCHEMA)
    word_tokens = build_vocabulary(
        tokenised, ["rarity", "first_seen"], FIRST_CLASSIFIER_ID
    )
    return special_tokens.unionByName(word_tokens)


def encode_with_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review with BOS/EOS tokens, pad or truncate it, and add an attention mask."""
    reviews = (
        spark.read.schema(REVIEWS)
        .parquet(f"{data_dir}/reviews.parquet")
        .fillna({"text": ""})
    )
    tokenised = repartition_across_cores(reviews, "review_id").select(
        "review_id",
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("tokens"),
    )
    vocabulary = build_vocabulary(
        tokenised, ["rarity", "first_seen"], FIRST_SEQUENCE_ID
    )

    truncated = tokenised.withColumn("tokens", F.slice("tokens", 1, BOS_EOS_SEQ_LENGTH))
    padding = F.array_repeat(F.lit(PAD), BOS_EOS_SEQ_LENGTH)
    padded_ids = F.concat(F.lit([START]), "token_ids", F.lit([END]), padding)
    attention_mask = F.transform(
        "input_ids", lambda token_id: (token_id != PAD).cast("int")
    )
    return (
        encode_tokens(truncated, stage_if_large(vocabulary), SEQUENCE_UNKNOWN)
        .select(
            "review_id", F.slice(padded_ids, 1, BOS_EOS_SEQ_LENGTH).alias("input_ids")
        )
        .withColumn("attention_mask", attention_mask)
    )


def build_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as a source sequence and a reversed target, and decode the target."""
    reviews = (
        spark.read.schema(REVIEWS)
        .parquet(f"{data_dir}/reviews.parquet")
        .fillna({"text": ""})
    )
    tokenised = repartition_across_cores(reviews, "review_id").select(
        "review_id",
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("tokens"),
    )
    vocabulary = stage_if_large(
        build_vocabulary(tokenised, ["token"], FIRST_SEQUENCE_ID)
    )

    # Source and target have the same length, so encode them as one array and split it in half.
    sequences = [
        F.slice(tokens, 1, REVERSAL_SEQ_LENGTH)
        for tokens in ("tokens", F.reverse("tokens"))
    ]
    concatenated = tokenised.withColumn("tokens", F.concat(*sequences))
    seq_length = (F.size("token_ids") / 2).cast("int")
    suffix = F.lit([END] + [PAD] * REVERSAL_SEQ_LENGTH)
    source = F.slice("token_ids", 1, seq_length)
    target = F.slice("token_ids", seq_length + 1, seq_length)
    pairs = stage_if_large(
        encode_tokens(concatenated, vocabulary, SEQUENCE_UNKNOWN).select(
            "review_id",
            F.slice(F.concat(source, suffix), 1, REVERSAL_SEQ_LENGTH).alias(
                "source_ids"
            ),
            F.slice(F.concat(target, suffix), 1, REVERSAL_SEQ_LENGTH).alias(
                "target_ids"
            ),
        )
    )

    word_ids = F.filter("target_ids", lambda token_id: token_id >= FIRST_SEQUENCE_ID)
    token_rows = pairs.select(
        "*", F.posexplode_outer(word_ids).alias("offset", "token_id")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("offset", "token")))
    return (
        join_vocabulary(token_rows, vocabulary, "token_id")
        .groupBy("review_id", "source_ids", "target_ids")
        .agg(F.array_join(sorted_tokens.token, " ").alias("decoded_target"))
    )


def build_next_character_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reviews into fixed-length input and target blocks for next-character prediction.

    A character's id is its index in the corpus alphabet, sorted by code point.
    """
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    reviews = repartition_across_cores(reviews, "review_id")

    # Safe to collect: Unicode bounds the alphabet size regardless of corpus size.
    (alphabet,) = (
        reviews.select(F.explode(F.split("text", "")).alias("character"))
        .distinct()
        .agg(F.array_join(F.sort_array(F.collect_list("character")), ""))
        .first()
    )
    # Use `translate` as a hash lookup that maps each character to a code point encoding its id.
    placeholders = "".join(
        chr(_FIRST_PLACEHOLDER_CODE_POINT + index) for index in range(len(alphabet))
    )
    characters = F.array_remove(
        F.split(F.translate("text", alphabet, placeholders), ""), ""
    )
    char_ids = F.transform(
        characters, lambda char: F.ascii(char) - _FIRST_PLACEHOLDER_CODE_POINT
    )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("block_start"),
            F.slice("ids", start + 1, BLOCK_LENGTH).alias("input_ids"),
            F.slice("ids", start + 2, BLOCK_LENGTH).alias("target_ids"),
        )

    block_starts = F.sequence(
        F.lit(0), F.size("ids") - BLOCK_LENGTH - 1, F.lit(BLOCK_LENGTH)
    )
    return (
        reviews.filter(F.char_length("text") > BLOCK_LENGTH)
        .select("review_id", char_ids.alias("ids"))
        .select("review_id", F.inline(F.transform(block_starts, build_block)))
    )


def train_sentiment(reviews: DataFrame, model_dir: str) -> None:
    """Fit and save a naive Bayes model on the train split, tuning smoothing on the val split.

    MLlib's text models hold one dense coefficient per word in a single process. This model is
    trained with an aggregation and stored as a table, so it scales to any vocabulary size.
    """
    spark = reviews.sparkSession
    tokenised = reviews.withColumn(
        "tokens", F.regexp_extract_all(F.lower("text"), F.lit(ALPHANUMERIC_PATTERN), 0)
    )
    is_train = F.col("split") == "train"
    label = F.col("label")
    special_tokens = spark.createDataFrame(pa.table(SPECIAL_TOKENS), VOCABULARY_SCHEMA)
    word_tokens = build_vocabulary(
        tokenised.filter(is_train), ["first_seen"], FIRST_CLASSIFIER_ID
    )

    distinct_tokens = F.array_distinct(F.slice("tokens", 1, CLASSIFIER_SEQ_LENGTH))
    token_rows = tokenised.filter(label.isin(0, 1)).select(
        "review_id", "split", "label", F.explode_outer(distinct_tokens).alias("token")
    )
    token_counts = (
        token_rows.filter(is_train)
        .groupBy("token")
        .agg(
            F.count_if(label == 0).alias("negatives"),
            F.count_if(label == 1).alias("positives"),
        )
    )
    vocabulary = special_tokens.unionByName(word_tokens).join(
        token_counts, "token", "left"
    )
    vocabulary.write.mode("overwrite").parquet(f"{model_dir}/vocabulary")
    vocabulary = spark.read.schema(vocabulary.schema).parquet(f"{model_dir}/vocabulary")

    totals = vocabulary.agg(
        F.count("positives"), F.sum("negatives"), F.sum("positives")
    )
    vocabulary_size, n_negative_tokens, n_positive_tokens = totals.fillna(0).first()
    class_counts = reviews.filter(is_train).agg(
        F.count_if(label == 0), F.count_if(label == 1)
    )
    n_negative_reviews, n_positive_reviews = class_counts.first()
    prior = math.log((n_positive_reviews + 1) / (n_negative_reviews + 1))

    def compute_weight(smoothing: float) -> Column:
        """Return a token's log-likelihood ratio, as a decimal so that sums are order-independent."""
        total_smoothing = smoothing * max(vocabulary_size, 1)
        positive_likelihood = (F.col("positives") + smoothing) / (
            n_positive_tokens + total_smoothing
        )
        negative_likelihood = (F.col("negatives") + smoothing) / (
            n_negative_tokens + total_smoothing
        )
        return F.log(positive_likelihood / negative_likelihood).cast("decimal(8, 6)")

    log_odds = [
        F.coalesce(F.sum(compute_weight(alpha)), F.lit(0)) + prior
        for alpha in SMOOTHING_GRID
    ]
    is_correct = [
        (F.col("log_odds")[index] > 0) == (label == 1)
        for index in range(len(SMOOTHING_GRID))
    ]
    correct_counts = (
        join_vocabulary(token_rows.filter(F.col("split") == "val"), vocabulary, "token")
        .groupBy("review_id", "label")
        .agg(F.array(*log_odds).alias("log_odds"))
        .agg(*map(F.count_if, is_correct))
        .first()
    )
    best_smoothing = SMOOTHING_GRID[correct_counts.index(max(correct_counts))]

    weights = vocabulary.select(
        "token", "frequency", compute_weight(best_smoothing).alias("weight")
    ).dropna()
    weights.write.mode("overwrite").parquet(f"{model_dir}/weights")
    settings = spark.createDataFrame(
        pa.table({"prior": [prior], "smoothing": [best_smoothing]})
    )
    settings.write.mode("overwrite").json(f"{model_dir}/settings")


def predict_sentiment(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Apply the saved model, replacing `text` with `p_positive`, `pred_label` and `confidence`.

    Out-of-vocabulary tokens do not affect the score.
    """
    spark = reviews.sparkSession
    if not find_paths(spark, f"{model_dir}/settings/_SUCCESS"):
        raise FileNotFoundError(
            f"There is no model in {model_dir}. Train the model first."
        )
    prior = (
        spark.read.schema("prior double").json(f"{model_dir}/settings").first().prior
    )
    weights = spark.read.parquet(f"{model_dir}/weights")

    passthrough_cols = reviews.drop("text").columns
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(ALPHANUMERIC_PATTERN), 0)
    distinct_tokens = F.array_distinct(F.slice(tokens, 1, CLASSIFIER_SEQ_LENGTH))
    token_rows = reviews.select(
        *passthrough_cols, F.explode_outer(distinct_tokens).alias("token")
    )

    log_odds = F.coalesce(F.sum("weight").cast("double"), F.lit(0.0)) + prior
    p_positive = F.col("p_positive")
    return (
        join_vocabulary(token_rows, weights, "token")
        .groupBy(*passthrough_cols)
        .agg((1 / (1 + F.exp(-log_odds))).alias("p_positive"))
        .withColumn(
            "pred_label",
            F.when(p_positive > DEFAULT_THRESHOLD, "positive").otherwise("negative"),
        )
        .withColumn("confidence", F.greatest(p_positive, 1 - p_positive))
    )


def run_sentiment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a sentiment model, score every review, and evaluate on the test split."""
    model_subdirs = ("model/vocabulary", "model/weights", "model/settings")
    report_subdirs = ("test_metrics", "wrong_samples")
    output_dir = resolve_output_dir(
        spark, output_dir, *model_subdirs, "predictions", *report_subdirs
    )
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    split_reviews = repartition_across_cores(reviews, "review_id").select(
        "review_id", assign_split_by_id(reviews).alias("split"), "label", "text"
    )

    train_sentiment(split_reviews, f"{output_dir}/model")
    predictions = predict_sentiment(split_reviews, f"{output_dir}/model")
    predictions.write.mode("overwrite").parquet(f"{output_dir}/predictions")
    saved_predictions = spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/predictions"
    )

    label = F.col("label")
    p_positive = F.col("p_positive")
    y_pred = (F.col("pred_label") == "positive").cast("int")
    p_true_class = F.when(label == 1, p_positive).otherwise(1 - p_positive)
    loss = -F.log(F.greatest(p_true_class, F.lit(_MIN_PROBABILITY)))
    test = saved_predictions.filter((F.col("split") == "test") & label.isin(0, 1))
    evaluated = test.withColumns({"y_true": label, "y_pred": y_pred, "loss": loss})
    class_metrics(evaluated, ["split"], 2).write.mode("overwrite").json(
        f"{output_dir}/test_metrics"
    )

    misclassified = (
        test.filter(y_pred != label).orderBy("review_id").limit(MAX_ERROR_EXAMPLES)
    )
    error_examples = reviews.select("review_id", "text").join(
        F.broadcast(misclassified), "review_id"
    )
    error_examples.write.mode("overwrite").json(f"{output_dir}/wrong_samples")
    return saved_predictions
