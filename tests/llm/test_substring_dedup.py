"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.hashing import splitmix64
from tablewright.llm import substring_dedup
from tablewright.llm.recompression import (
    find_long_symbols,
    find_window_anchors,
    fingerprint_windows,
)
from tablewright.llm.substring_dedup import passage_removals, remove_repeated_passages
from tablewright.llm.text import flag_run_starts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    count_column_shuffles,
    with_conflicting_columns,
    split_words,
)
from tests.tables import settings


def brute_force_substring_dedup(rows, width: int) -> list[tuple]:
    """Return (doc_id, word count, removed positions, deduplicated text) for each row."""
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(tokenized_rows, key=lambda row: row[0] or 0):
        removed = set()
        for start in range(0 if doc_id is None else len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + width))
        deduped_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        results.append((doc_id, len(words), tuple(sorted(removed)), deduped_text))
    return results


@pytest.mark.parametrize("width", [1, 3, 13, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_window_anchors_are_independent_of_context(width, alphabet):
    rng = np.random.default_rng(0)
    words = splitmix64(rng.integers(0, alphabet, 3000))
    anchors = find_window_anchors(words, width)
    for start in rng.integers(0, len(anchors), 300):
        window = words[start : start + width]
        assert find_window_anchors(window, width) == [anchors[start]]


@pytest.mark.parametrize("width", [1, 2, 13, 50])
@pytest.mark.parametrize("rarity", [0, 0.02, 0.5])
def test_fingerprints_match_only_for_identical_windows(width, rarity):
    words = splitmix64(np.random.default_rng(1).random(20_000) < rarity)
    starts = np.arange(len(words) - width + 1)
    window_bytes = [words[start : start + width].tobytes() for start in starts]
    fingerprints = fingerprint_windows(words, starts, width).tolist()
    assert (
        len(set(fingerprints))
        == len(set(window_bytes))
        == len(set(zip(fingerprints, window_bytes)))
    )


def test_long_symbols_cover_exact_duplicates_and_excerpt_interiors():
    original = np.arange(3000)
    texts = [
        original,
        [],
        np.r_[np.arange(-7, 0), original[500:2500], -9],
        original,
        [1, 2],
    ]
    words = splitmix64(np.concatenate(texts).astype(np.int64))
    offsets = np.cumsum([0, *map(len, texts)])
    bytes_by_fingerprint = {}
    is_repeated = np.zeros(len(words), bool)
    for start, end, fingerprint in sorted(zip(*find_long_symbols(words, offsets, 13))):
        assert not ((start < offsets) & (offsets < end)).any()
        is_repeated[start:end] |= fingerprint in bytes_by_fingerprint
        assert (
            bytes_by_fingerprint.setdefault(fingerprint, words[start:end].tobytes())
            == words[start:end].tobytes()
        )
    original_mask, _, excerpt_mask, duplicate_mask, short_mask = np.split(
        is_repeated, offsets[1:-1]
    )
    assert (
        not original_mask.any()
        and excerpt_mask.mean() > 0.7
        and duplicate_mask.all()
        and not short_mask.any()
    )


def test_hot_key_is_spread_across_partitions(spark):
    symbols = (
        spark.range(4000).toDF("doc_id").withColumn("name", F.sign(F.col("doc_id") + 1))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        flagged = substring_dedup._flag_duplicate_symbols(
            symbols, symbols.sample(0.05, seed=0)
        )
        rows = flagged.withColumn("task", F.spark_partition_id()).collect()
    assert [row.doc_id for row in rows if not row.repeats] == [0] and all(
        r.shares for r in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 700


@pytest.mark.parametrize("width, density", [(13, 0.35), (50, 0.12)])
def test_neighbouring_windows_share_anchors(width, density):
    words = splitmix64(np.arange(50_000))
    assert flag_run_starts(find_window_anchors(words, width)).mean() < density


@pytest.mark.parametrize(
    "width, broadcast_bytes", [(13, 2**20), (13, -1), (4, 2**20), (50, 2**20)]
)
def test_removals_match_brute_force(table, monkeypatch, width, broadcast_bytes):
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(substring_dedup, "SAMPLED_DOCUMENTS", 100)
    rng = random.Random(0)
    long_text = split_words(generate_prose(rng, 40_000))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(long_text)]
    for _ in range(150):
        start, length = rng.randrange(39_000), width + rng.choice([-1, 0, 1, 30])
        excerpt = "\n".join(long_text[start : start + length])
        texts.append(
            f"{generate_prose(rng, rng.randint(0, 9))} {excerpt} {generate_prose(rng, rng.randint(0, 9))}"
        )
        texts.append(" ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 70))))
    texts += [
        f"{generate_prose(rng, 5)} {' '.join(long_text[:60])}" for _ in range(100)
    ]
    rows = [(rng.choice([None, *range(-50, 300)]), text) for text in texts]
    rows += [*rows[-3:], (None, texts[-1])]

    documents = with_conflicting_columns(table(TEXTS_SCHEMA, *rows)).repartition(4)
    actual = Counter()
    for row in remove_repeated_passages(documents, width).collect():
        removed = tuple(
            n for start, end in row.removed_spans for n in range(start, end)
        )
        assert row.n_removed == len(removed)
        actual[row.doc_id, row.n_words, removed, row.text] += 1
    assert actual == Counter(brute_force_substring_dedup(rows, width))


def test_sample_corpus_matches_brute_force(spark, medium_data):
    rows = (
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(passage_removals(spark, medium_data).collect()) == [
        (doc_id, n_words, len(removed), sha256(deduped_text.encode()).hexdigest())
        for doc_id, n_words, removed, deduped_text in brute_force_substring_dedup(
            rows, 13
        )
    ]


def test_removals_match_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = connection.execute(substring_dedup.PASSAGE_REMOVALS_SQL).fetchall()
    assert sorted(passage_removals(spark, small_data).collect()) == sorted(expected)
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_texts_are_shuffled_once_when_broadcast_is_disabled(
    spark, small_data, monkeypatch
):
    expected = sorted(passage_removals(spark, small_data).collect())
    monkeypatch.setattr(substring_dedup, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = passage_removals(spark, small_data)
        assert sorted(result.collect()) == expected
    assert count_column_shuffles(result, "text") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(table, rows):
    actual = remove_repeated_passages(table(TEXTS_SCHEMA, *rows)).collect()
    assert sorted(actual) == [(doc_id, 0, 0, "", []) for doc_id, _ in rows]
