"""Character-level language model for predicting review text and generating text from a prompt.

This is an n-gram model with interpolated Kneser-Ney smoothing. The number of n-grams grows with the
corpus, so they are kept in a DataFrame. Each order's probabilities are computed by joining with the
next lower order, and reviews are scored with a vocabulary join against the result.
"""

import sys
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.parallelism import repartition_across_cores, stage
from tablewright.operators.training import SEED
from tablewright.plans.review_texts import join_vocabulary, assign_split_by_id
from tablewright.sources.folders import find_paths, resolve_output_dir
from tablewright.sources.schemas import REVIEWS

CONTEXT_LENGTH = 6
DISCOUNT = 0.85
PROMPT = "the "
NUM_GENERATED_CHARS = 60
TEMPERATURE = 0.9

# Prepended to each text so that its first characters have a full-length context.
_START_PADDING = "\x02" * CONTEXT_LENGTH
# Unigrams back off to a uniform distribution over all Unicode code points.
_UNIFORM_CHAR_PROBABILITY = 1 / (sys.maxunicode + 1)


def _extract_target_ngrams(reviews: DataFrame) -> DataFrame:
    """For each character after the first, return its `offset` and the n-gram it ends as `token`."""
    characters = F.split(F.concat(F.lit(_START_PADDING), "text"), "")
    ngrams = F.transform(
        F.sequence(F.lit(2), F.char_length("text")),
        lambda start: F.array_join(
            F.slice("characters", start, CONTEXT_LENGTH + 1), ""
        ),
    )
    # Explode a single-element array to stop Spark inlining the split into the per-character lambda.
    return reviews.withColumn("characters", F.explode(F.array(characters))).select(
        "review_id", "split", F.posexplode_outer(ngrams).alias("offset", "token")
    )


def _interpolate_ngram_order(
    ngrams: DataFrame, order: int, lower_order: DataFrame | None
) -> DataFrame:
    """Score the n-gram suffixes of length `order` by interpolating with `lower_order`.

    Each suffix gets the `probability` of its last character, and its context's most likely next
    character as `best`. A character never seen after the context can be `best` only if it is also
    `best` in the lower order.
    """
    count = F.col("count")
    is_seen = F.col("count") > 0
    if order <= CONTEXT_LENGTH:
        # Lower orders use continuation counts: the number of distinct preceding characters.
        continuation_count = F.count_distinct(
            F.when(is_seen, F.right("token", F.lit(order + 1)))
        )
        suffix = F.right("token", F.lit(order)).alias("token")
        ngrams = ngrams.groupBy(suffix).agg(continuation_count.alias("count"))
    if lower_order is None:
        uniform = F.struct(
            F.lit(-_UNIFORM_CHAR_PROBABILITY).alias("rank"),
            F.lit("\0").alias("character"),
        )
        ngrams = ngrams.withColumns(
            {"probability": F.lit(_UNIFORM_CHAR_PROBABILITY), "best": uniform}
        )
    else:
        lower_scores = lower_order.select(
            F.col("token").alias("ending"), "probability", "best"
        )
        ngrams = ngrams.join(
            lower_scores, F.right("token", F.lit(order - 1)) == F.col("ending")
        )

    # Skew is bounded: each window partition and join key has at most one row per alphabet character.
    context_window = Window.partitionBy("context")
    total = F.sum(count).over(context_window)
    n_successors = F.count_if(is_seen).over(context_window)
    candidate = F.struct((-F.col("probability")).alias("rank"), "character")
    backoff_candidate = F.col("best").withField(
        "rank", F.col("best.rank") * F.col("backoff")
    )
    return (
        ngrams.withColumn("context", F.left("token", F.lit(order - 1)))
        .withColumn("character", F.right("token", F.lit(1)))
        .withColumn(
            "weight", F.when(is_seen, (count - DISCOUNT) / total).otherwise(0.0)
        )
        .withColumn(
            "backoff",
            F.coalesce(F.try_divide(DISCOUNT * n_successors, total), F.lit(1.0)),
        )
        .withColumn(
            "probability", F.col("weight") + F.col("backoff") * F.col("probability")
        )
        .withColumn(
            "best", F.least(F.min(candidate).over(context_window), backoff_candidate)
        )
    )


def generate_text(
    spark: SparkSession,
    model_dir: str,
    prompt: str,
    characters: int = NUM_GENERATED_CHARS,
    temperature: float = TEMPERATURE,
    seed: int = SEED,
) -> str:
    """Extend a prompt by sampling from a saved model, reading only matching contexts per step."""
    if not find_paths(spark, f"{model_dir}/_SUCCESS"):
        raise FileNotFoundError(
            f"There is no model in {model_dir}. Train the model first."
        )
    model, rng, text = (
        spark.read.parquet(model_dir),
        np.random.default_rng(seed),
        _START_PADDING + prompt,
    )
    for _ in range(characters):
        contexts = [
            text[len(text) - length :] for length in range(CONTEXT_LENGTH, -1, -1)
        ]
        rows = model.filter(F.col("context").isin(contexts)).collect()
        if not rows:
            break
        backoffs = {row.context: row.backoff for row in rows}
        context_weights = np.cumprod(
            [1.0, *(backoffs.get(context, 1.0) for context in contexts)]
        )
        char_probs = Counter()
        for row in sorted(rows):
            char_probs[row.character] += (
                context_weights[contexts.index(row.context)] * row.weight
            )
        sampling_weights = (
            np.array(list(char_probs.values())) / max(char_probs.values())
        ) ** (1 / temperature)
        text += list(char_probs)[
            rng.choice(
                len(sampling_weights), p=sampling_weights / sampling_weights.sum()
            )
        ]
    return text.removeprefix(_START_PADDING)


def train_character_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prompt: str = PROMPT,
) -> DataFrame:
    """Train on the first 80% of the reviews and return each review's predictions and loss.

    Also writes the model and a report with the vocabulary size, train and test losses, and a
    sample generated from `prompt`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "model", "predictions", "report")
    reviews = spark.read.schema(REVIEWS).parquet(f"{data_dir}/reviews.parquet")
    reviews = reviews.filter(F.char_length("text") >= 2)
    split = F.when(assign_split_by_id(reviews) == "train", "train").otherwise("test")
    targets = _extract_target_ngrams(
        repartition_across_cores(reviews, "review_id").withColumn("split", split)
    )

    # N-grams that occur only in the test split are still scored, with a training count of zero.
    train_count = F.count_if(F.col("split") == "train").alias("count")
    ngrams = stage(
        targets.groupBy("token").agg(train_count, F.count("*").alias("frequency"))
    )
    scored, order_tables = None, []
    for order in range(1, CONTEXT_LENGTH + 2):
        scored = stage(_interpolate_ngram_order(ngrams, order, scored))
        seen = scored.filter(F.col("count") > 0)
        order_tables.append(seen.select("context", "character", "weight", "backoff"))
    model = reduce(DataFrame.union, order_tables)
    model.orderBy("context").write.mode("overwrite").parquet(f"{output_dir}/model")

    ngram_lookup = scored.select("token", "frequency", "probability", "best.character")
    ordered_chars = F.sort_array(F.collect_list(F.struct("offset", "character")))
    predictions = join_vocabulary(targets, ngram_lookup, "token").groupBy(
        "review_id", "split"
    )
    predictions.agg(
        F.count("*").cast("int").alias("n_targets"),
        F.array_join(ordered_chars["character"], "").alias("predicted"),
        F.avg(-F.log("probability")).alias("loss"),
    ).write.mode("overwrite").parquet(f"{output_dir}/predictions")

    saved_predictions = spark.read.parquet(f"{output_dir}/predictions")
    target_counts = {
        name: F.when(F.col("split") == name, F.col("n_targets"))
        for name in ("train", "test")
    }
    saved_predictions.agg(
        F.lit(model.filter(F.col("context") == "").count()).alias("vocabulary_size"),
        *[
            (F.sum(n * F.col("loss")) / F.sum(n)).alias(f"{name}_loss")
            for name, n in target_counts.items()
        ],
        F.lit(generate_text(spark, f"{output_dir}/model", prompt)).alias("sample"),
    ).write.mode("overwrite").json(f"{output_dir}/report")
    return saved_predictions
