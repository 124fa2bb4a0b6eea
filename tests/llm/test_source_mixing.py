"""Test source mixing against Sainte-Lague apportionment and iterative budget redistribution."""

import math
import random
from collections import Counter

import pytest

from tablewright.llm.source_mixing import SourceMix, MixConfig, mixed_word_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    with_conflicting_columns,
    split_words,
)
from tests.tables import settings

TEXTS_WITH_SOURCE_SCHEMA = f"{TEXTS_SCHEMA}, source string"


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["hot"] * 300 + ["Z"] * 60 + ["a"] * 3 + ["é"] * 25 + [""] * 40 + [None] * 9
    )
    return [
        (n, "word " * rng.randint(0, 60), source) for n, source in enumerate(sources)
    ]


def expected_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, targets = {name: 1 + n % 3 for n, name in enumerate(names)}, {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[s]
        }
        targets |= capped or {
            name: words_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return {name: targets[name] for name in names}


def assert_meets_targets(actual, rows) -> None:
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    for source, target in expected_targets(rows).items():
        source_rows = [row for row in actual if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.501)


def test_sample_corpus_meets_targets_without_python_udfs(spark, medium_data):
    result = mixed_word_counts(spark, medium_data)
    documents = spark.read.parquet(f"{medium_data}/documents.parquet")
    assert_meets_targets(
        result.collect(), documents.select("doc_id", "text", "source").collect()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_capped_sources_and_edge_cases_regardless_of_partitioning(spark, table):
    rows = (
        make_skewed_rows()
        + [(None, text, "Z") for text in EDGE_CASE_TEXTS]
        + [(7, None, "mute")]
    )
    rows += [*rows[:5], (999, "long " * 20_000, "hot")]
    documents = with_conflicting_columns(table(TEXTS_WITH_SOURCE_SCHEMA, *rows))
    actual = SourceMix(documents).uptake().collect()
    assert_meets_targets(actual, rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(
            SourceMix(documents.repartition(5)).uptake().collect()
        ) == Counter(actual)
    assert Counter(
        SourceMix(documents, MixConfig(seed=1)).uptake().collect()
    ) != Counter(actual)


def test_quotas_match_sainte_lague_and_are_filled_by_spans(table):
    rows = make_skewed_rows()
    documents = with_conflicting_columns(table(TEXTS_WITH_SOURCE_SCHEMA, *rows))
    mix = SourceMix(documents, MixConfig(block_words=16, shard_words=16 * 50))
    allocations = mix.uptake().collect()
    targets = {name: 0 for name in expected_targets(rows)} | {
        r.source: r.target for r in allocations
    }
    assigned_blocks, expected = Counter(), Counter()
    target_blocks = {
        name: math.ceil(round(target) / 16) for name, target in targets.items()
    }
    for block in range(sum(target_blocks.values())):
        next_source = max(
            target_blocks,
            key=lambda name: target_blocks[name] / (2 * assigned_blocks[name] + 1),
        )
        assigned_blocks[next_source] += 1
        expected[block // 50, next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == expected

    words_by_document = Counter()
    words_by_quota = Counter()
    sizes = {row.doc_id: row.size for row in allocations}
    for span in mix.spans().collect():
        assert (
            0 <= span.first_word < span.first_word + span.n_words <= sizes[span.doc_id]
        )
        words_by_document[span.doc_id] += span.n_words
        words_by_quota[span.shard, span.source] += span.n_words
    assert words_by_document == {
        row.doc_id: row.taken for row in allocations if row.taken
    }
    assert {
        key: -(-n_words // 16) for key, n_words in words_by_quota.items()
    } == expected

    mixed = mix.documents()
    assert mixed.columns == documents.columns
    expected_copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in allocations if row.size}
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected_copies


def test_tiny_source_gets_one_partial_block_without_truncating_other_quotas(table):
    rows = [(n, "word " * 100, "ab"[n % 2]) for n in range(300)] + [
        (300, "just three words", "c")
    ]
    quotas = SourceMix(table(TEXTS_WITH_SOURCE_SCHEMA, *rows)).quotas().collect()
    assert sorted(quotas) == [(0, "a", 10, 9998), (0, "b", 20, 19_996), (0, "c", 1, 9)]


def test_explicit_source_weights(table):
    rows = [(n, "a b c d e", source) for n, source in enumerate(["x", "y", None] * 20)]
    mix = SourceMix(
        table(TEXTS_WITH_SOURCE_SCHEMA, *rows), MixConfig({"x": 1, None: 4}, share=0.5)
    )
    assert Counter(row.source for row in mix.documents().collect()) == {
        "x": 6,
        None: 24,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_tables_without_words(table, rows):
    actual = SourceMix(table(TEXTS_WITH_SOURCE_SCHEMA, *rows)).uptake().collect()
    assert [(row.target, row.taken) for row in actual] == [(0, 0)] * len(rows)
