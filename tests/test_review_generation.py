"""Tests for the character model against a reference Kneser-Ney model and on held-out reviews."""

import math
import random
from collections import Counter

import numpy as np

from tablewright.plans.review_generation import (
    CONTEXT_LENGTH,
    DISCOUNT,
    train_character_model,
    generate_text,
)
from tests.comparison import assert_rows_equal, read_report
from tests.tables import write_table


def extract_ngrams(text: str) -> list[str]:
    padded = "\x02" * CONTEXT_LENGTH + text
    return [padded[i : i + CONTEXT_LENGTH + 1] for i in range(1, len(text))]


def reference_kneser_ney(counts_by_order: list[Counter], ngram: str) -> float:
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_kneser_ney(counts_by_order[1:], ngram[1:])
    next_counts = [
        count
        for observed, count in counts_by_order[0].items()
        if observed[:-1] == ngram[:-1]
    ]
    if not next_counts:
        return lower_order_prob
    return (
        max(counts_by_order[0][ngram] - DISCOUNT, 0)
        + DISCOUNT * len(next_counts) * lower_order_prob
    ) / sum(next_counts)


def test_predictions_and_losses_match_reference_model(
    spark, tmp_path, large, monkeypatch
):
    monkeypatch.setattr(generate_text, "__defaults__", (2, 0.9, 42))
    rng = random.Random(0)
    # Synthetic reviews; the last three are held out, and one has out-of-vocabulary characters.
    fragments = ["ab", "a ", "B\n", "é😀", "b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(2, 9))) for _ in range(12)]
    texts += [texts[0], "ab", "a中文ab"]
    reviews = [*enumerate(texts), (20, None), (21, ""), (22, "😀")]
    counts_by_order = [
        Counter(ngram for text in texts[:12] for ngram in extract_ngrams(text))
    ]
    for _ in range(CONTEXT_LENGTH):
        counts_by_order.append(Counter(ngram[1:] for ngram in counts_by_order[-1]))

    def predict_next_char(context: str) -> str:
        return max(
            sorted(counts_by_order[-1]),
            key=lambda c: round(reference_kneser_ney(counts_by_order, context + c), 12),
        )

    expected = []
    for review_id, ngrams in enumerate(map(extract_ngrams, texts)):
        loss = np.mean(
            [
                -math.log(reference_kneser_ney(counts_by_order, ngram))
                for ngram in ngrams
            ]
        )
        predicted = "".join(predict_next_char(ngram[:-1]) for ngram in ngrams)
        expected.append(
            (
                review_id,
                "train" if review_id < 12 else "test",
                len(ngrams),
                predicted,
                loss,
            )
        )
    assert_rows_equal(
        train_character_model(spark, write_table(tmp_path, "reviews", reviews)),
        expected,
    )


def test_model_outperforms_unigram_baseline_on_held_out_reviews(
    spark, medium_data, tmp_path
):
    reviews_df = spark.read.parquet(f"{medium_data}/reviews.parquet")
    rows = (
        train_character_model(spark, medium_data, tmp_path, "lo ")
        .join(reviews_df, "review_id")
        .collect()
    )
    test_rows = [row for row in rows if row.split == "test"]
    pairs = [
        pair
        for row in test_rows
        for pair in zip(row.text[1:], row.predicted, strict=True)
    ]
    unigram_probs = np.array(
        list(Counter(target for target, _ in pairs).values())
    ) / len(pairs)
    report = read_report(tmp_path, "report")
    assert math.isclose(
        report["test_loss"], sum(r.loss * r.n_targets for r in test_rows) / len(pairs)
    )
    assert np.mean([target == predicted for target, predicted in pairs]) >= 0.4
    assert (
        report["train_loss"]
        < report["test_loss"]
        <= 0.6 * -unigram_probs @ np.log(unigram_probs)
    )
    assert len(report["sample"]) == 3 + 60
    assert report["sample"].startswith(
        generate_text(spark, f"{tmp_path}/model", "lo ", 5)
    )
