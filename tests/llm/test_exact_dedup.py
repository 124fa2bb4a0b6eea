"""Test exact deduplication against a dictionary-based reference implementation."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tablewright.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, with_conflicting_columns


def expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("filter_words", [2**22, 3])
def test_finds_duplicate_groups_of_any_size_even_with_saturated_filter(
    table, filter_words
):
    texts = [f"text {n}" for n in range(400) for _ in range(1 + n % 7 * (n % 3 == 0))]
    texts += ["everywhere"] * 700 + EDGE_CASE_TEXTS * 2 + ["One", "one "]
    texts += ["long " * 500_000 + suffix for suffix in ("a", "a", "b")]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -50))
    result = find_exact_duplicates(
        table(TEXTS_SCHEMA, *rows).repartition(5), filter_words
    )
    assert sorted(row[:5] for row in result.collect()) == expected_rows(rows)


def test_most_unique_documents_skip_shuffle_and_plan_has_no_python_udfs(
    spark, medium_data
):
    result = exact_duplicates(spark, medium_data)
    actual_rows = result.collect()
    documents = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "text"
    )
    assert sorted(row[:5] for row in actual_rows) == expected_rows(documents.collect())
    false_positive_flags = [
        row.was_candidate for row in actual_rows if row.group_size == 1
    ]
    assert sum(false_positive_flags) < 0.1 * len(false_positive_flags)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_deduplicates_repeated_rows_and_null_ids(table):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, ""),
        (3, "c"),
    ]
    documents = with_conflicting_columns(table(TEXTS_SCHEMA, *rows))
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    actual_rows = deduplicated.collect()
    assert Counter(row[:2] for row in actual_rows) == Counter(
        [(1, "a"), (None, "b"), (3, ""), (3, "c")]
    )
    assert {row.kept for row in actual_rows} == {"kept"}


@pytest.mark.parametrize("doc_id", [7, None])
def test_keeps_one_of_many_identical_rows(table, doc_id):
    documents = table(
        TEXTS_SCHEMA, *[(doc_id, "same")] * 500, (8, "other")
    ).repartition(4)
    row_counts = Counter(row[:4] for row in find_exact_duplicates(documents).collect())
    assert row_counts == {
        (doc_id, doc_id, 500, True): 1,
        (doc_id, doc_id, 500, False): 499,
        (8, 8, 1, True): 1,
    }


def test_drops_duplicates_before_shuffle(table):
    documents = table(TEXTS_SCHEMA, *enumerate(["same"] * 500)).repartition(4)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.collect() == [(499, "same")]
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*, 1, Partial", plan)


def test_empty_table(table):
    assert find_exact_duplicates(table(TEXTS_SCHEMA)).collect() == []
    assert drop_exact_duplicates(table(TEXTS_SCHEMA)).collect() == []
