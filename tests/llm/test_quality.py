"""Test the quality classifier on held-out labels and the quality rules against a Python reference."""

import math
import random
import re
from collections import Counter
from itertools import compress
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import quality_classifier
from tablewright.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_features,
    quality_scores,
)
from tablewright.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    rule_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_corrupted_text,
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_corpus,
)

TEXTS_WITH_LANG_SCHEMA = f"{TEXTS_SCHEMA}, lang string"


def make_mixed_quality_corpus(
    n_documents: int, corruption_rate: float
) -> list[tuple[int, str, bool]]:
    rng = random.Random(1)
    labels = [rng.random() >= corruption_rate for _ in range(n_documents)]
    return [
        (
            n,
            generate_prose(rng, 120) if is_clean else generate_corrupted_text(rng, n),
            is_clean,
        )
        for n, is_clean in enumerate(labels)
    ]


def test_classifier_agrees_with_held_out_labels(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = quality_scores(spark, medium_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


@pytest.mark.parametrize("junk_share", [0.15, 0.6])
def test_fit_estimates_class_prior_and_minimizes_non_negative_risk(table, junk_share):
    rows = make_mixed_quality_corpus(800, junk_share)
    positive_ids = [n for n, _, is_clean in rows if is_clean and n % 3]
    corpus = table(TEXTS_SCHEMA, *[row[:2] for row in rows])
    corpus = corpus.select("doc_id", quality_features("text").alias("features"))
    model = fit_quality_model(corpus, table("doc_id long", *zip(positive_ids)))
    assert 0.85 <= model.prior / np.mean([is_clean for *_, is_clean in rows]) <= 1

    features = np.array([row.features for row in corpus.orderBy("doc_id").collect()])
    l2_strength = quality_classifier.L2_PENALTY / math.sqrt(len(positive_ids))

    def compute_risk(weights):
        margins = features @ weights
        positive_risk = model.prior * np.logaddexp(0, -margins[positive_ids]).mean()
        negative_risk_correction = (
            model.prior * np.logaddexp(0, margins[positive_ids]).mean()
        )
        penalty = l2_strength * (weights @ weights) / 2
        return (
            positive_risk
            + max(0, np.logaddexp(0, margins).mean() - negative_risk_correction)
            + penalty
        )

    weights = np.array(model.weights)
    perturbations = np.random.default_rng(0).normal(0, 0.1, (300, len(weights)))
    assert (
        compute_risk(weights)
        <= min(compute_risk(weights + delta) for delta in perturbations) + 1e-4
    )
    assert (features @ weights > 0).tolist() == [is_clean for *_, is_clean in rows]

    # Cross-check with finite-difference gradient descent, starting at zero with a decaying step size.
    candidate, candidates = np.zeros(len(weights)), []
    for step in range(1, 1500):
        gradient = np.array(
            [
                compute_risk(candidate + h) - compute_risk(candidate - h)
                for h in 1e-6 * np.eye(len(candidate))
            ]
        )
        candidates.append(
            candidate := candidate
            - gradient / np.linalg.norm(gradient) / math.sqrt(step)
        )
    best_weights = min(candidates, key=compute_risk)
    assert compute_risk(weights) == pytest.approx(compute_risk(best_weights), abs=2e-3)
    assert np.corrcoef(features @ weights, features @ best_weights)[0, 1] > 0.99


def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path):
    rows = make_mixed_quality_corpus(200, 0.2)

    def compute_scores(flipped: bool) -> list[float]:
        labels = [
            (n, int(is_clean != (flipped and crc32(b"%d" % n) % 5 == 0)))
            for n, _, is_clean in rows
        ]
        documents = [(n, text, str(flipped), str(flipped * n)) for n, text, _ in rows]
        result = quality_scores(spark, write_corpus(tmp_path, documents, labels))
        return [row.score for row in result.orderBy("doc_id").collect()]

    assert compute_scores(False) == pytest.approx(compute_scores(True), abs=1e-9)


def test_filter_keeps_clean_rows_and_preserves_columns(table):
    rows = make_mixed_quality_corpus(300, 0.2)
    edge_cases = [
        (None, rows[1][1]),
        (None, None),
        (900, " "),
        (901, generate_prose(random.Random(0), 50_000)),
    ]
    documents = with_conflicting_columns(
        table(TEXTS_SCHEMA, *[row[:2] for row in rows], *edge_cases)
    )
    positive_ids = table(
        "doc_id long",
        (None,),
        *[(n,) for n, _, is_clean in rows * 2 if is_clean and n % 2],
    )
    filtered = drop_low_quality(documents, positive_ids)
    assert filtered.columns == documents.columns
    expected = [None, 901, *(n for n, _, is_clean in rows if is_clean)]
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(expected)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_returns_default_scores_without_positive_labels(spark, tmp_path, texts):
    data_dir = write_corpus(
        tmp_path, [(n, text, None, None) for n, text in enumerate(texts)]
    )
    scores = [
        row.score for row in quality_scores(spark, data_dir).orderBy("doc_id").collect()
    ]
    assert scores == [0.5 if split_words(text) else 0 for text in texts]


def reference_quality_counts(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_base_counts_match_reference_on_edge_cases(table):
    rng = random.Random(2)
    threshold_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text[:-3],
        generate_prose(rng, 250_000),
    ]
    texts += ["".join(rng.choices("ab \n", k=80)) for _ in range(60)]
    rows = [
        (n // 2 or None, text, rng.choice(["en", None])) for n, text in enumerate(texts)
    ]
    actual = apply_quality_rules(
        with_conflicting_columns(table(TEXTS_WITH_LANG_SCHEMA, *rows))
    ).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (n, *reference_quality_counts(t)) for n, t, _ in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert None not in {row.kept for row in actual}


def test_histogram_rules_reject_outliers_and_skip_when_data_is_insufficient(table):
    rng = random.Random(3)
    clean_rows = [
        (generate_prose(rng, rng.randint(12, 400), lang), lang)
        for lang in ["en", "de"] * 60
    ]
    no_function_words = " ".join(
        word for word in split_words(generate_prose(rng, 900)) if len(word) > 4
    )
    cases = {
        "symbols": (generate_corrupted_text(rng, 0), "en"),
        "shouting": (generate_prose(rng, 200).upper(), "en"),
        "keywords": (no_function_words, "en"),
        "undeclared": (generate_prose(rng, 300, "de"), None),
        "rare language": (generate_prose(rng, 300, "es"), "es"),
        "short keywords": (" ".join(split_words(no_function_words)[:20]), "en"),
    }
    rows = [(n, *row) for n, row in enumerate([*cases.values(), *clean_rows])]
    actual = (
        apply_quality_rules(table(TEXTS_WITH_LANG_SCHEMA, *rows))
        .orderBy("doc_id")
        .collect()
    )
    results_by_case = dict(zip(cases, actual))
    assert [row.kept for row in actual] == [False] * 3 + [True] * (len(rows) - 3)
    assert not any(row.base_failed for row in actual)
    assert results_by_case["shouting"].word_distance < 0.3
    assert results_by_case["keywords"].character_distance < 0.2
    assert results_by_case["undeclared"].reference_lang == "de"
    assert results_by_case["rare language"].word_distance is None
    assert results_by_case["short keywords"].word_distance is None


def reference_filter_results(rows: list[tuple[str, str | None]]) -> list[bool]:
    """Return whether each text passes the default quality rules."""
    tokenized_texts = [[word.lower() for word in split_words(text)] for text, _ in rows]
    common_words = {}
    for lang, n_documents in sorted(Counter(lang for _, lang in rows if lang).items()):
        doc_freqs = Counter(
            w
            for words, row in zip(tokenized_texts, rows)
            if row[1] == lang
            for w in set(words)
        )
        if n_documents >= 10:
            common_words[lang] = sorted(
                doc_freqs, key=lambda word: (-doc_freqs[word], word)
            )[:24]

    char_classes = [
        r"[a-zà-ÿß]",
        r"[A-ZÀ-Þ]",
        r"\d",
        r" ",
        r"\n",
        r"[#*$%&|<>]",
        r"[!?]",
        r"\.",
        r"\+",
    ]
    profiles = []
    for (text, lang), words in zip(rows, tokenized_texts):
        hits_by_lang = {
            name: sum(map(words.count, vocabulary))
            for name, vocabulary in common_words.items()
        }
        lang = lang or (
            max(hits_by_lang, key=hits_by_lang.get)
            if any(hits_by_lang.values())
            else None
        )
        counts = [words.count(word) for word in common_words.get(lang, [])]
        char_freqs = np.array(
            [len(re.findall(pattern, text)) for pattern in char_classes]
        ) / len(text)
        profiles.append(
            (lang, char_freqs, np.r_[counts, len(words) - sum(counts)] / len(words))
        )

    def compute_scaled_divergence(
        freqs: np.ndarray, references: list[np.ndarray], threshold: float, n_words: int
    ) -> float:
        mean_freqs = np.mean(references, axis=0)
        mixture = np.tile((freqs + mean_freqs) / 2, 2)
        kl_sum = sum(
            p * math.log2(p / m) for p, m in zip([*freqs, *mean_freqs], mixture) if p
        )
        return (
            kl_sum / 2 / (threshold**2 + (len(freqs) - 1) / (4 * math.log(2) * n_words))
        )

    base_mask = keep_mask = [not reference_quality_counts(text)[-1] for text, _ in rows]
    for _ in range(2):
        references, keep_mask = list(compress(profiles, keep_mask)), []
        for (lang, char_freqs, word_freqs), words, passes_base_rules in zip(
            profiles, tokenized_texts, base_mask
        ):
            lang_references = [
                profile
                for profile in references
                if profile[0] == lang and lang in common_words
            ]
            lang_references = lang_references if len(lang_references) >= 10 else []
            divergences = [
                compute_scaled_divergence(
                    char_freqs,
                    [profile[1] for profile in lang_references or references],
                    0.15,
                    len(words),
                )
            ]
            if lang_references and len(words) >= 30:
                divergences.append(
                    compute_scaled_divergence(
                        word_freqs,
                        [profile[2] for profile in lang_references],
                        0.2,
                        len(words),
                    )
                )
            keep_mask.append(passes_base_rules and math.hypot(*divergences) <= 1)
    return keep_mask


def test_rules_match_reference_and_reject_noise_in_any_language(table, any_size):
    rng = random.Random(4)
    # Deliberately corrupted text: symbols and digits without any common word.
    noise = " ".join("".join(rng.choices("#*$%&0123456789", k=5)) for _ in range(300))
    rows = [(noise, lang) for lang in ("en", None, "rare")] + [
        (generate_prose(rng, 300, "es"), "es")
    ]
    for lang in ["en", "de"] * 70:
        words, corruption_rate = (
            split_words(generate_prose(rng, rng.randint(20, 300), lang)),
            rng.random() ** 4,
        )
        corrupt = rng.choice(
            [str.upper, lambda word: word + "##", lambda word: word * 2]
        )
        text = " ".join(
            corrupt(word) if rng.random() < corruption_rate else word for word in words
        )
        rows.append((text, rng.choice([lang, lang, None])))
    documents = table(
        TEXTS_WITH_LANG_SCHEMA, *[(n, *row) for n, row in enumerate(rows)]
    )
    keep_mask = [
        row.kept for row in apply_quality_rules(documents).orderBy("doc_id").collect()
    ]
    assert keep_mask == reference_filter_results(rows)
    assert keep_mask[:4] == [False, False, False, True] and 90 < sum(keep_mask) < 135


def test_jensen_shannon_distance(table):
    rows = [([3, 1], 4, [0.75, 0.25]), ([2, 0], 2, [0.0, 1.0]), ([5, 0], 5, [0.5, 0.5])]
    df = table("counts array<long>, total long, usual array<double>", *rows)
    actual = df.select(jensen_shannon_distance(*map(F.col, df.columns))).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rules_agree_with_the_quality_labels(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = rule_verdicts(spark, medium_data).join(labels, "doc_id").collect()
    base_passed_rows = [row for row in rows if not row.base_failed]
    assert np.mean([row.kept for row in base_passed_rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in base_passed_rows if not row.quality]) <= 0.1


def test_rules_on_an_empty_table(table):
    assert apply_quality_rules(table(TEXTS_WITH_LANG_SCHEMA)).collect() == []
