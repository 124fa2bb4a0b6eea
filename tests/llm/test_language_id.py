"""Test language identification against a reference Kneser-Ney model and on held-out documents."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tablewright.llm.language_id import (
    ALPHABET_SIZE,
    KNESER_NEY_DISCOUNT,
    fit_language_models,
    language_predictions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)

LABELLED_SCHEMA = "lang string, text string"


def predictions(table, models, texts):
    df = table(TEXTS_SCHEMA, *enumerate(texts)).withColumn(
        "found", models.predict(F.col("text"))
    )
    return [row.found for row in df.orderBy("doc_id").collect()]


def extract_ngrams(text: str, order: int) -> list[str]:
    words = re.findall(r"[^\W\d_]+", text.lower())
    padded = " " * (order - 1) + "".join(word + " " for word in words)
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def reference_kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - KNESER_NEY_DISCOUNT, 0)
        + KNESER_NEY_DISCOUNT * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize(("order", "max_ngrams"), [(3, None), (4, 10**6)])
def test_cross_entropy_matches_interpolated_kneser_ney(table, order, max_ngrams):
    rng = random.Random(0)
    rows = [(lang, generate_prose(rng, 40, lang)) for lang in ["en", "de", "es"] * 3]
    rows += rows[:1]
    models = fit_language_models(
        with_conflicting_columns(table(LABELLED_SCHEMA, *rows)), order, max_ngrams
    )
    texts = [generate_prose(rng, 8, lang) for lang in ["en", "de", "es"]] + [
        "Zzq, 12 thing!",
        "a",
    ]
    for text, prediction in zip(texts, predictions(table, models, texts)):
        entropies = {}
        for lang in ["en", "de", "es"]:
            counts = Counter(
                ngram
                for label, train_text in rows
                if label == lang
                for ngram in extract_ngrams(train_text, order)
            )
            bits = [
                -math.log2(reference_kneser_ney(counts, ngram))
                for ngram in extract_ngrams(text, order)
            ]
            entropies[lang] = sum(bits) / len(bits)
        assert prediction.lang_pred == min(entropies, key=entropies.get)
        assert prediction.cross_entropy == pytest.approx(
            min(entropies.values()), rel=1e-5
        )


def test_pruned_models_reject_an_unknown_language_but_few_known_texts(table):
    rng = random.Random(1)
    rows = [
        (lang, generate_prose(rng, rng.randint(10, 80), lang))
        for lang in ["en", "de"] * 700
    ]
    models = fit_language_models(table(LABELLED_SCHEMA, *rows), max_ngrams=2400)
    assert sum(len(arrays[0]) for arrays in models.tables.values()) <= 2400
    actual = predictions(
        table, models, [generate_prose(rng, 50, lang) for lang in ["en", "es"] * 100]
    )
    assert {row.lang_pred for row in actual[::2]} == {"en"}
    assert sum(row.rejected for row in actual[::2]) <= 8
    assert all(row.rejected for row in actual[1::2])
    assert all((row.score < 0.5) == row.rejected for row in actual)


def test_ties_split_the_score_and_resolve_alphabetically(table):
    models = fit_language_models(
        table(LABELLED_SCHEMA, ("b", "same words"), ("a", "same words"))
    )
    (prediction,) = predictions(table, models, ["some word"])
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_held_out_accuracy(spark, medium_data):
    documents = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = language_predictions(spark, medium_data).join(documents, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == documents.count() and sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        generate_prose(rng, 200_000),
        *(generate_prose(rng, 30) for _ in range(20)),
    ]
    is_held_out = [crc32(b"%d" % n) % 4 == 2 for n in range(len(texts))]
    rows = [
        (n, text, "secret" if is_held_out[n] else "en", None)
        for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, [*rows, (None, "words", None, None)])
    null_id_row, *actual = (
        language_predictions(spark, data_dir).orderBy("doc_id").collect()
    )
    assert (null_id_row.held_out, null_id_row.lang_pred) == (False, "en")
    assert [row.held_out for row in actual] == is_held_out
    expected = ["en" if any(map(str.isalpha, text or "")) else "und" for text in texts]
    assert [row.lang_pred for row in actual] == expected
    assert all(0 <= row.score <= 1 for row in actual)


def test_predicts_undetermined_without_training_data(table):
    models = fit_language_models(table(LABELLED_SCHEMA))
    assert [row.lang_pred for row in predictions(table, models, ["words", None])] == [
        "und"
    ] * 2
    assert predictions(table, models, []) == []


def test_empty_corpus(spark, tmp_path):
    assert language_predictions(spark, write_corpus(tmp_path, [])).collect() == []
