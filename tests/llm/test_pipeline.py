"""Test the corpus pipeline end to end, checking that each stage's output feeds the next."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.packing import EOS_TOKEN_ID, TOKENIZER_FILE
from tablewright.llm.tokenizing import read_tokenizer
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_corrupted_text,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def extract_document_segments(sequences) -> list[tuple]:
    """Return (doc_id, start offset in the document, token IDs) for each packed segment."""
    segments = []
    for row in sequences:
        token_chunks = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1]
        )
        segments += zip(
            row.doc_ids,
            row.starts,
            (chunk.tolist() for chunk in token_chunks),
            strict=True,
        )
    return segments


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, rng.randint(80, 600)) for _ in range(150)]
    texts = dict(enumerate(clean_texts))
    texts |= {200 + n: generate_corrupted_text(rng, n) for n in range(30)} | {
        240: None,
        241: "",
    }
    texts |= {300 + n: clean_texts[n] for n in range(10)}
    texts |= {400 + n: clean_texts[n] + " afterthought" for n in range(10, 20)}
    rows = [(n, text, None, ["a", "b", None][n % 3]) for n, text in texts.items()]
    labels = [(n, int(n < 200)) for n in texts if n % 2 and n < 300] + [(None, None)]
    data_dir = write_corpus(tmp_path, [*rows, rows[50]], labels)

    sequences = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_outputs[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(r.doc_id for r in df.collect()) for df in stage_outputs[:-1]
    )
    assert filtered == Counter([*range(150), 50, *range(300, 310), *range(410, 420)])
    assert exact_deduped == Counter(
        [*range(10, 150), *range(300, 310), *range(410, 420)]
    )
    assert near_deduped == Counter([*range(10, 150), *range(300, 310)])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    packed_tokens = Counter()
    for doc_id, start, ids in extract_document_segments(sequences):
        packed_tokens.update(
            (doc_id, position, token) for position, token in enumerate(ids, start)
        )
    assert packed_tokens == {
        (doc_id, position, token): n_copies
        for doc_id, n_copies in mixed.items()
        for encoded in [tokenizer.encode(texts[doc_id], add_special_tokens=False)]
        for position, token in enumerate([*encoded.ids, EOS_TOKEN_ID])
    }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.fixture
def stage_on_odd_rows(spark, table, tmp_path):
    """Run a single stage on nulls, empty and long texts, duplicates and conflicting column names."""
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 300)
    null_id_text = generate_prose(rng, 300)
    rows = [(n, generate_prose(rng, 300), "en", "a", 0) for n in range(60)]
    rows += [
        (60, generate_prose(rng, 30_000), None, None, None),
        (None, null_id_text, None, "a", None),
    ]
    rows += [(61, duplicate_text, "en", "a", 0)] * 2 + [
        (62, duplicate_text, "en", "a", 0)
    ]
    rows += [
        (63, None, None, None, None),
        (64, "", "en", "a", 0),
        (65, " \n", "en", "a", 2),
    ]
    documents = with_conflicting_columns(table(DOCUMENTS_SCHEMA, *rows))
    data_dir = write_corpus(
        tmp_path, [], [(n, 1) for n in range(0, 62, 2)] + [(None, 1), (1, None)]
    )

    def run_stage(stage) -> list:
        result = stage(spark, documents, data_dir)
        if stage is not corpus_pipeline.tokenize_and_pack:
            assert result.dtypes == documents.dtypes
        return result.collect()

    return run_stage


@pytest.mark.parametrize(
    "stage, odd_ids_kept",
    [
        (corpus_pipeline.filter_by_quality, [61, 61, 62]),
        (corpus_pipeline.remove_exact_duplicates, [62, 64, 65]),
        (corpus_pipeline.remove_near_duplicates, [61, 63]),
    ],
)
def test_filtering_stages_handle_edge_cases(stage_on_odd_rows, stage, odd_ids_kept):
    actual = stage_on_odd_rows(stage)
    assert Counter(row.doc_id for row in actual) == Counter(
        [*range(61), None, *odd_ids_kept]
    )
    assert {(row.digest, row.salt, row.score) for row in actual} == {
        ("digest", "salt", "score")
    }


def test_mixing_drops_empty_texts_and_respects_source_weights(stage_on_odd_rows):
    sample_counts = Counter(
        row.doc_id for row in stage_on_odd_rows(corpus_pipeline.mix_sources)
    )
    assert sample_counts[60] == 1 and not sample_counts.keys() & {63, 64, 65}
    # With 1:2 weights, source "a" supplies a third of the 49,200 words, at 300 per document.
    assert sample_counts.total() - 1 == round(49_200 / 3 / 300)


def test_packing_includes_every_edge_case_row(stage_on_odd_rows):
    sequences = stage_on_odd_rows(corpus_pipeline.tokenize_and_pack)
    segments = extract_document_segments(sequences)
    first_segment_counts = Counter(
        doc_id for doc_id, start, _ in segments if start == 0
    )
    assert first_segment_counts == Counter([*range(66), 61, None])
    assert [ids for doc_id, _, ids in segments if doc_id in (63, 64)] == [
        [EOS_TOKEN_ID]
    ] * 2
    assert max(len(row.ids) for row in sequences) == 4 * 1024
