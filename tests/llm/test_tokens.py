"""Tests for the word-level encoder, token store and packing, using `tokenizers` as a reference."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tablewright.llm import packing, token_store
from tablewright.llm.packing import (
    SequenceCapacity,
    tokenize_into_pieces,
    pack_pieces,
    pack_sequences,
    packed_pieces,
    vector_best_fit,
)
from tablewright.llm.token_store import (
    EliasFano,
    TokenFileReader,
    read_token_store,
    stored_token_digests,
    write_token_store,
)
from tablewright.llm.tokenizing import Encoder, read_tokenizer
from tests import tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def reference_token_ids(tokenizer_json: str, texts) -> list[bytes]:
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def assert_encoder_is_exact(tokenizer_json: str) -> None:
    rng = random.Random(0)
    fragments = [*" " * 8, *"\n\t  \u0085́aBé1.'s—中🙂", "'ll", "<|endoftext|>", "the"]
    fragments += [",", "...", "word"]
    encoder = Encoder(tokenizer_json, 2)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(2000)
        ]
        texts += [*EDGE_CASE_TEXTS[1:], "a caret ^ as in x^2"]
        ids, offsets = encoder.encode(
            pa.array(["skipped", *texts], pa.large_string())[1:]
        )
        actual = [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(tokenizer_json, texts)


@pytest.mark.parametrize("file", [token_store.TOKENIZER_FILE, packing.TOKENIZER_FILE])
@pytest.mark.parametrize("memory", [2000, 2**26])
def test_word_level_encoding_matches_full_text_encoding(file, memory, monkeypatch):
    monkeypatch.setattr("tablewright.llm.tokenizing.REMEMBERED_BYTES", memory)
    assert_encoder_is_exact(read_tokenizer(file))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(read_tokenizer(packing.TOKENIZER_FILE))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert_encoder_is_exact(tokenizer.to_str())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20)).map(sorted))
def test_elias_fano_round_trip(values):
    decoded = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert decoded.select(0, len(values)).tolist() == list(decoded) == values


def test_elias_fano_selects_any_range_in_near_minimal_space():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.geometric(1 / 1000, 20_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded) / len(values) <= 2.2 + math.log2(values[-1] / len(values))
    ranges = np.sort(rng.integers(0, 20_001, (50, 2)))
    for start, end in [(0, 256), (255, 257), (256, 512), *ranges]:
        assert (
            EliasFano(encoded).select(start, end).tolist() == values[start:end].tolist()
        )


def test_store_round_trip_across_multiple_files(spark, table, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000),
        *(generate_prose(rng, 30) for _ in range(300)),
    ]
    rows = [(rng.randint(-200, 200), text) for text in texts]
    rows += [
        (None, "no id"),
        (None, None),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        rows[20],
    ]
    path = str(tmp_path / "a store")
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with tables.settings(spark, small_batch_conf):
        write_token_store(
            with_conflicting_columns(table(TEXTS_SCHEMA, *rows)), path, file_tokens=1000
        )
    files = list((tmp_path / "a store").glob("*.bin"))
    assert len(files) > 16
    # An orphan file from a failed task is not in the manifest and must not be read.
    (tmp_path / "a store" / "tokens-000000-0000-lost.bin").write_bytes(
        files[0].read_bytes()[:-3]
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    encoded_docs = reference_token_ids(
        read_tokenizer(token_store.TOKENIZER_FILE), [text for _, text in rows]
    )
    starts = np.cumsum([0, *(len(ids) // 4 for ids in encoded_docs)]).tolist()
    expected = [
        (row[0], start, len(ids) // 4, ids)
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert read_token_store(spark, path).orderBy("start").collect() == expected
    filtered_df = read_token_store(spark, path, between=(-10, 35)).orderBy("start")
    assert filtered_df.collect() == [row for row in expected[2:] if -10 <= row[0] <= 35]
    with pytest.raises(FileExistsError):
        write_token_store(table(TEXTS_SCHEMA), path)


def test_preserves_token_ids_wider_than_16_bits(spark, table, tmp_path):
    write_token_store(table(TEXTS_SCHEMA, (1, None)), str(tmp_path), end_id=70_000)
    assert read_token_store(spark, str(tmp_path)).first().ids == (70_000).to_bytes(
        4, "little"
    )


def test_reader_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(b"\x00" * 100))


def test_stored_digests_match_reference(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    encoded_docs = reference_token_ids(
        read_tokenizer(token_store.TOKENIZER_FILE), [row.text for row in rows]
    )
    actual = stored_token_digests(spark, small_data).orderBy("start").collect()
    assert [(row.doc_id, row.ids_crc32) for row in actual] == [
        (row.doc_id, crc32(ids)) for row, ids in zip(rows, encoded_docs)
    ]


def test_best_fit_selects_tightest_sequence_within_all_limits():
    def get_placements(lengths, **limits):
        sequence_ids, offsets = vector_best_fit(
            np.array(lengths), SequenceCapacity(tokens=10, **limits)
        )
        return list(zip(sequence_ids.tolist(), offsets.tolist()))

    assert get_placements([7, 4, 4, 2]) == [(0, 0), (1, 0), (1, 4), (1, 8)]
    assert get_placements([7, 4, 4, 2], documents=2) == [(0, 0), (1, 0), (1, 4), (0, 7)]
    assert get_placements([7, 4, 4, 2], weights=(0, 0, 1)) == [
        (0, 0),
        (1, 0),
        (1, 4),
        (0, 7),
    ]
    assert get_placements([7, 4, 3, 3], attention_share=0.3) == [
        (0, 0),
        (1, 0),
        (1, 4),
        (3, 0),
    ]


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(), SequenceCapacity(1024, 4, 0.5, (1.0, 0.5, 2.0))]
)
def test_best_fit_matches_brute_force(capacity):
    lengths = sorted(
        np.random.default_rng(3).geometric(1 / 250, 600).clip(max=1024), reverse=True
    )
    limits = (
        capacity.tokens,
        capacity.documents,
        capacity.attention_share * capacity.tokens**2,
    )

    def get_remaining_capacity(piece_lengths: list[int]) -> list[float]:
        used = (
            sum(piece_lengths),
            len(piece_lengths),
            sum(length**2 for length in piece_lengths),
        )
        return [1 - amount / limit for amount, limit in zip(used, limits)]

    sequences, expected = {}, []
    for piece_index, length in enumerate(lengths):
        norms = {
            sequence_id: np.dot(capacity.weights, np.square(remaining))
            for sequence_id, piece_lengths in sequences.items()
            if min(remaining := get_remaining_capacity([*piece_lengths, length])) >= 0
        }
        sequence_id = min(norms, key=norms.get, default=piece_index)
        expected.append((sequence_id, sum(sequences.setdefault(sequence_id, []))))
        sequences[sequence_id].append(length)
    assert list(zip(*vector_best_fit(np.array(lengths), capacity))) == expected


def test_sequences_contain_every_token_once_and_respect_limits(table):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_prose(rng, 20_000),
    ]
    texts += [generate_prose(rng, rng.randint(1, 40)) for _ in range(300)] + [None] * 30
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    capacity = SequenceCapacity(tokens=64, documents=4, attention_share=0.6)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(table(TEXTS_SCHEMA, *rows)), max_tokens=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("pool", pieces_df.piece), capacity, pool_pieces=100
    )

    expected = Counter()
    tokenizer_json = read_tokenizer(packing.TOKENIZER_FILE)
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer_json, [text for _, text in rows])
    ):
        boundaries = [0, *reversed(range(len(ids) // 4, 0, -64))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                ids[4 * start : 4 * end],
                piece_index,
            ] += 1
    actual = packed_df.orderBy("offset").collect()
    assert Counter(row[:6] for row in actual) == expected

    ids_by_sequence = defaultdict(bytes)
    for row in actual:
        assert 4 * row.offset == len(ids_by_sequence[row.sequence_id])
        ids_by_sequence[row.sequence_id] += row.ids
    sequences = pack_sequences(pieces_df, capacity, pool_pieces=100).collect()
    assert {row.sequence_id: row.ids for row in sequences} == ids_by_sequence
    for lengths in (np.array(row.lengths) for row in sequences):
        assert lengths.sum() <= 64 and len(lengths) <= 4
        assert len(lengths) == 1 or (lengths**2).sum() <= 0.6 * 64**2


def test_packed_sequence_count_is_near_optimal(spark, medium_data):
    rows = packed_pieces(spark, medium_data).collect()
    assert (
        len({row.sequence_id for row in rows})
        <= 1.01 * sum(row.length for row in rows) / 1024
    )


@pytest.mark.parametrize("job", [stored_token_digests, packed_pieces])
def test_empty_table(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
