"""Test sharding against a recursive hash-prefix split in plain Python."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablewright.llm import sharding
from tablewright.llm.sharding import (
    assign_shards,
    find_document,
    sharded_documents,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    with_conflicting_columns,
    write_corpus,
)


def weight(row) -> int:
    return len((row.text or "").encode()) + 8


def split(rows, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if sum(map(weight, rows)) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"h{prefix}" for row in rows}
    buckets = [
        [row for row in rows if row.hash >> (63 - len(prefix)) & 1 == bit]
        for bit in (0, 1)
    ]
    return split(buckets[0], max_bytes, prefix + "0") | split(
        buckets[1], max_bytes, prefix + "1"
    )


def test_splits_only_oversized_buckets(table, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SLOTS", 100)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("é" * rng.choice([5, 20, 300]) for _ in range(500))]
    documents = table(TEXTS_SCHEMA, *enumerate(texts)).withColumn(
        "hash", F.xxhash64("doc_id")
    )
    actual = assign_shards(documents, 1000).collect()
    assert {row.doc_id: row.shard for row in actual} == split(actual, 1000)
    assert len(actual) == len(texts) and len({len(row.shard) for row in actual}) > 5


def test_duplicate_ids_overflow_into_shards_within_size_limit(table):
    rows = (
        [(5, "same")] * 300
        + [(None, "x" * n) for n in range(60)]
        + [(6, "y" * 900), (7, None)]
    )
    documents = with_conflicting_columns(table(TEXTS_SCHEMA, *rows))
    sharded = assign_shards(documents.withColumn("shard", F.lit(0)), 200)
    assert sharded.columns == [*documents.columns, "shard"]
    actual = sharded.collect()
    sizes_by_shard = defaultdict(list)
    for row in actual:
        sizes_by_shard[row.shard].append(weight(row))
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert [sizes for sizes in sizes_by_shard.values() if sum(sizes) > 200] == [[908]]


def test_written_shards_round_trip_and_support_lookup_by_id(
    spark, small_data, tmp_path
):
    documents = spark.read.parquet(f"{small_data}/documents.parquet")
    write_shards(documents, str(tmp_path), 50_000)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.drop("shard").collect()) == sorted(documents.collect())
    directory = spark.read.parquet(str(tmp_path / "directory")).collect()
    assert len(directory) == len(list(tmp_path.glob("shards/*/*.parquet"))) > 8
    assert max(entry.shard_bytes for entry in directory) <= 50_000
    expected = documents.filter(F.col("doc_id") == 42)
    assert (
        find_document(spark, str(tmp_path), 42).drop("shard").collect()
        == expected.collect()
    )


def test_small_and_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "né", None, None), (None, None, None, None)])
    actual = sharded_documents(spark, data_dir).orderBy("doc_id").collect()
    assert actual == [(None, "h", "", 0, 8, 2, 19), (1, "h", "", 0, 11, 2, 19)]
    assert sharded_documents(spark, write_corpus(tmp_path, [])).collect() == []
