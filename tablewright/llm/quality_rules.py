"""Quality rules that reject text whose character and word distributions diverge from its language.

Each document is profiled with two histograms: one over character classes, and one over the most
common words of its language plus a bin for all other words. Each is compared with the language's
reference distribution by Jensen-Shannon distance. The references are averaged over the corpus
itself in two passes, the second excluding the documents that the first rejected. Histograms of
short texts are noisy, so their thresholds are relaxed, and below a minimum length they are skipped.

Base rules run first and reject very short or very repetitive texts, including null and empty ones.
A document with a null `lang` is compared with the language whose common words it uses most, with
ties broken by language name. If it uses none, or if a document's language is too rare to have a
reference, its character histogram is compared with the corpus-wide reference. The base rules apply
alone only if the corpus itself is too small for a reference. Long texts are not truncated. Every
input row produces one output row, including duplicates and rows with a null `doc_id`. Extra input
columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import (
    BLANK,
    CHARACTER_CLASSES,
    LINE_FEED,
    SYMBOL,
    WORD_PATTERN,
    WordBatch,
    count_character_classes,
    count_duplicate_lines,
    count_repeated_words,
    split_words,
    iter_text_chunks,
)
from tablewright.operators.parallelism import salt_hot_keys, stage
from tablewright.sources.folders import get_shared_dir

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Distances range from 0 (identical) to 1 (disjoint)."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_character_distance: float = 0.15
    max_word_distance: float = 0.2
    # Histograms with fewer characters or words than this are not evaluated.
    min_histogram_characters: int = 50
    min_histogram_words: int = 30
    # Thresholds are relaxed by this multiple of the divergence expected from sampling noise.
    noise_allowance: float = 2.0
    common_words: int = 24
    # Number of top languages, by document count, considered when inferring a null `lang`.
    guessed_languages: int = 100
    min_reference_documents: int = 10


def _find_common_words(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the top lowercase words by document frequency per language with enough documents."""
    lang_counts_df = documents.groupBy("lang").agg(F.count("*").alias("n_documents"))
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return stage(
        documents.filter(F.col("lang").isNotNull())
        .select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")).alias("common"))
        .join(
            lang_counts_df.filter(
                F.col("n_documents") >= rules.min_reference_documents
            ),
            "lang",
        )
    )


def _find_word_occurrences(
    words: WordBatch, targets: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the index into `targets` of each case-insensitive word match."""
    target_idx = pc.index_in(
        pc.utf8_lower(words.vocabulary), targets.cast(pa.large_string())
    )
    target_idx = target_idx.fill_null(-1).to_numpy()[words.codes]
    return words.owners[target_idx >= 0], target_idx[target_idx >= 0]


def _infer_languages(
    words: WordBatch, needs_lang: np.ndarray, word_lists: pa.ListArray
) -> np.ndarray:
    """Return the index of the best-matching word list per `needs_lang` text, or -1 if no match."""
    vocabulary = word_lists.flatten().unique()
    text_idx, word_idx = _find_word_occurrences(words, vocabulary)
    text_idx, word_idx = text_idx[needs_lang[text_idx]], word_idx[needs_lang[text_idx]]
    best_idx = np.full(len(needs_lang), -1)
    max_matches = np.zeros(len(needs_lang))
    for lang_idx, lang_words in enumerate(word_lists):
        in_language = pc.is_in(vocabulary, lang_words.values).to_numpy(
            zero_copy_only=False
        )
        n_matches = np.bincount(text_idx, in_language[word_idx], len(needs_lang))
        best_idx[n_matches > max_matches], max_matches = lang_idx, np.maximum(
            n_matches, max_matches
        )
    return best_idx


def _count_common_words(
    words: WordBatch, word_lists: pa.ListArray, n_bins: int
) -> np.ndarray:
    """Return one row per text with the occurrence count of each word in that text's word list."""
    encoded = word_lists.flatten().dictionary_encode()
    list_idx = pc.list_parent_indices(word_lists).to_numpy()
    vocab_size = len(encoded.dictionary)
    bin_idx = (
        list_idx * n_bins
        + np.arange(len(list_idx))
        - np.searchsorted(list_idx, list_idx)
    )
    text_idx, word_idx = _find_word_occurrences(words, encoded.dictionary)
    matches = pc.index_in(
        text_idx * vocab_size + word_idx,
        pa.array(list_idx * vocab_size + encoded.indices.to_numpy()),
    )
    counts = np.bincount(
        bin_idx[matches.drop_null().to_numpy()], minlength=len(word_lists) * n_bins
    )
    return counts.reshape(-1, n_bins)


def _profile_documents(
    documents: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each document's base counts, reference language, and character and word histograms."""
    top_langs_df = common_words_df.orderBy(F.desc("n_documents"), "lang").limit(
        rules.guessed_languages
    )
    candidates = top_langs_df.toArrow().sort_by("lang")
    lang_names, lang_word_lists = (
        candidates[name].combine_chunks() for name in ("lang", "common")
    )
    documents, common_words_df = salt_hot_keys(
        documents, common_words_df.drop("n_documents"), ["lang"]
    )
    documents = documents.join(common_words_df, ["lang", "salt"], "left").withColumn(
        "reference_lang", F.when(F.col("common").isNotNull(), F.col("lang"))
    )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                words = split_words(texts)
                n_words = np.diff(words.offsets)
                char_counts = count_character_classes(texts)

                langs = batch["reference_lang"][rows]
                word_lists = batch["common"][rows]
                needs_lang = (
                    batch["lang"][rows].is_null().to_numpy(zero_copy_only=False)
                )
                if needs_lang.any():
                    lang_idx = _infer_languages(words, needs_lang, lang_word_lists)
                    take_idx = np.where(
                        lang_idx < 0,
                        len(lang_word_lists) + np.arange(len(texts)),
                        lang_idx,
                    )
                    langs = pa.concat_arrays([lang_names.cast(langs.type), langs]).take(
                        take_idx
                    )
                    word_lists = pa.concat_arrays(
                        [lang_word_lists.cast(word_lists.type), word_lists]
                    ).take(take_idx)
                counts = _count_common_words(words, word_lists, rules.common_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_words": n_words,
                        "word_chars": np.delete(char_counts, [BLANK, LINE_FEED], 1).sum(
                            axis=1
                        ),
                        "n_symbols": char_counts[:, SYMBOL],
                        "n_dup_lines": count_duplicate_lines(texts),
                        "n_repeat_words": count_repeated_words(
                            words, rules.repeat_window
                        ),
                        "reference_lang": langs,
                        "n_characters": char_counts.sum(axis=1),
                        "characters": list(char_counts),
                        "words": list(
                            np.column_stack([counts, n_words - counts.sum(axis=1)])
                        ),
                    }
                )

    schema = ", ".join(f"{name} long" for name in ["doc_id", *BASE_COUNT_COLUMNS])
    schema += ", reference_lang string, n_characters long"
    schema += ", characters array<long>, words array<long>"
    return documents.mapInArrow(profile_partition, schema)


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return the distance in [0, 1] between `counts / total` and a reference distribution."""

    def bin_divergence(count: Column, expected: Column) -> Column:
        observed = count / total
        mixture = (observed + expected) / 2
        return sum(
            F.when(p > 0, p * F.log2(p / mixture)).otherwise(0)
            for p in (observed, expected)
        )

    divergence = F.aggregate(
        F.zip_with(counts, reference, bin_divergence),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.when(total > 0, F.sqrt(F.abs(divergence) / 2))


def _evaluate_profiles(
    profiles_df: DataFrame, examples_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add both distances and `kept`, using reference distributions averaged over `examples_df`."""
    n_characters = F.col("n_characters")
    n_words = F.col("n_words")
    char_freqs = [
        F.avg(F.col("characters")[i] / n_characters) for i in CHARACTER_CLASSES
    ]
    word_freqs = [
        F.avg(F.col("words")[i] / n_words) for i in range(rules.common_words + 1)
    ]
    references_df = stage(
        examples_df.filter(n_words > 0)
        .rollup("reference_lang")
        .agg(
            (F.grouping_id() == 1).alias("is_corpus"),
            F.array(*char_freqs).alias("usual_characters"),
            F.array(*word_freqs).alias("usual_words"),
            F.count("*").alias("n_examples"),
        )
        .filter(F.col("n_examples") >= rules.min_reference_documents)
    )
    corpus_reference = (
        references_df.filter(F.col("is_corpus")).select("usual_characters").scalar()
    )
    profiles_df, references_df = salt_hot_keys(
        profiles_df, references_df, ["reference_lang"]
    )

    def histogram_distance(histogram_col: str, total: Column, min_total: int) -> Column:
        reference = F.col(f"usual_{histogram_col}")
        # Round to hide floating-point differences from the order the references were summed in.
        return F.round(
            F.when(
                total >= min_total,
                jensen_shannon_distance(F.col(histogram_col), total, reference),
            ),
            6,
        )

    def divergence_ratio(distance_col: str, max_distance: float, n_bins: int) -> Column:
        """Return the ratio of a histogram's divergence to its threshold, or 0 if not evaluated."""
        # Characters within a word are correlated, so both histograms use n_words as sample size.
        noise = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), n_words)
        return F.coalesce(
            F.col(distance_col) ** 2
            / (max_distance**2 + rules.noise_allowance * noise),
            F.lit(0),
        )

    # Reject a text if either histogram exceeds its threshold, or if both come close.
    combined_ratio = F.hypot(
        divergence_ratio(
            "character_distance", rules.max_character_distance, len(char_freqs)
        ),
        divergence_ratio("word_distance", rules.max_word_distance, len(word_freqs)),
    )
    distances = {
        "character_distance": histogram_distance(
            "characters", n_characters, rules.min_histogram_characters
        ),
        "word_distance": histogram_distance(
            "words", n_words, rules.min_histogram_words
        ),
    }
    return (
        profiles_df.join(references_df, ["reference_lang", "salt"], "left")
        .withColumn(
            "usual_characters", F.coalesce("usual_characters", corpus_reference)
        )
        .withColumns(distances)
        .withColumn("kept", ~F.col("base_failed") & (combined_ratio <= 1))
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return base counts, pass/fail flags and distances for each row of `doc_id`, `text`, `lang`.

    `word_chars` counts the code points in words, `n_symbols` the characters `#*$%&|<>`,
    `n_dup_lines` the lines that contain a word and duplicate an earlier line, and `n_repeat_words`
    the words covered by n-grams that occur more than once in the text. A distance is null if it was
    not evaluated, and `reference_lang` is null if there is no language to compare the text with.
    """
    get_shared_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text", "lang")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles_df = (
        _profile_documents(documents, _find_common_words(documents, rules), rules)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .checkpoint()
    )
    first_pass_df = _evaluate_profiles(
        profiles_df, profiles_df.filter(~F.col("base_failed")), rules
    )
    return _evaluate_profiles(
        profiles_df, first_pass_df.filter(F.col("kept")), rules
    ).select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reference_lang",
        "character_distance",
        "word_distance",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and its language's reference distributions."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_rules(documents)
