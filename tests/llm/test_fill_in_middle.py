"""Test fill-in-the-middle against a string-slicing reference and verify lossless round trips."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablewright.llm.fill_in_middle import (
    INFILLING_DIGESTS_SQL,
    InfillingSettings,
    fill_in_middle,
    infilling_digests,
    restore_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    query_duckdb,
    with_conflicting_columns,
    write_corpus,
)

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 6,
        generate_prose(rng, 200_000),
        *(generate_prose(rng, n) for n in range(40)),
    ]
    fragments = ["<", ">", "P", "S", "<M", "<S>", " ", "\n", "é", "ÿ", "🙂", "word"]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(400)]
    rows = list(enumerate(texts, -30))
    return [*rows, *rows[-3:], (None, "no id at all"), (2**63 - 1, "the last id")]


def reference_fim_transform(
    doc_id: int | None, text: str | None, settings: InfillingSettings
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[n : n + 8], 16) for n in (0, 8, 16, 24)
    )
    if (
        not text
        or sample_hash % 100 >= settings.percent
        or any(s in text for s in settings.sentinels)
    ):
        return doc_id, text, len(units), "plain", None, None
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = settings.sentinels
    form = "spm" if form_hash % 100 < settings.spm_percent else "psm"
    context = s + suffix + p + prefix if form == "spm" else p + prefix + s + suffix
    return doc_id, context + m + middle, len(units), form, len(prefix), len(middle)


@pytest.mark.parametrize(
    "settings",
    [
        InfillingSettings(),
        InfillingSettings(percent=100, spm_percent=50, unit="character", seed=7),
        InfillingSettings(
            percent=90,
            spm_percent=30,
            unit="line",
            sentinels=("«pre»", "«suf»", "«mid»"),
        ),
    ],
)
def test_output_matches_reference_and_round_trips(table, settings):
    rows = make_edge_case_rows()
    result = fill_in_middle(table(TEXTS_SCHEMA, *rows), settings)
    result = result.withColumn(
        "back", restore_text(F.col("text"), F.col("form"), settings)
    ).collect()
    assert Counter(result) == Counter(
        (*reference_fim_transform(*row, settings), row[1] or "") for row in rows
    )
    assert {row.form for row in result} == {"plain", "psm", "spm"}


def test_preserves_extra_columns_and_overwrites_output_columns(table):
    documents = with_conflicting_columns(table(TEXTS_SCHEMA, (1, "a b c"))).withColumn(
        "FORM", F.lit(0)
    )
    result = fill_in_middle(documents, InfillingSettings(percent=0))
    added_columns = ["form", "n_units", "prefix_chars", "middle_chars"]
    assert result.columns == [*documents.columns[:-1], *added_columns]
    assert result.first() == (*documents.first()[:-1], "plain", 3, None, None)


def test_invalid_bytes_are_replaced(table):
    documents = table("doc_id long, text binary", (1, b"a \xff b"))
    row = fill_in_middle(
        documents.withColumn("text", F.col("text").cast("string"))
    ).first()
    assert row.n_units == 3 and "�" in row.text


def test_digests_match_sql_without_shuffle(spark, medium_data, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path, [(*row, None, None) for row in make_edge_case_rows()]
    )
    for data_dir in (medium_data, edge_case_dir):
        result = infilling_digests(spark, data_dir)
        assert Counter(result.collect()) == Counter(
            query_duckdb(INFILLING_DIGESTS_SQL, data_dir)
        )
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_table(spark, tmp_path):
    assert infilling_digests(spark, write_corpus(tmp_path, [])).collect() == []
