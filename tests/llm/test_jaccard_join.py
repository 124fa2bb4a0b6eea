"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablewright.llm import jaccard_join
from tablewright.llm.components import connected_components
from tablewright.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_self_join,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    count_column_shuffles,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def brute_force_jaccard_clusters(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    degrees, clusters = Counter(), {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b)):
            degrees.update((a, b))
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted((n, min(clusters[n]), degrees[n], len(clusters[n])) for n in shingles)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, medium_data):
    rows = (
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        near_duplicate_classes(spark, medium_data).collect()
    ) == brute_force_jaccard_clusters(rows)


def test_join_handles_skewed_buckets_tiling_chains_and_threshold_pairs(
    table, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_TEXTS", 0)
    rng = random.Random(0)
    original = generate_prose(rng, 120)
    boilerplate = generate_prose(rng, 40)
    long_text = generate_prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "go " * 9,
        "one\n",
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(120)]
    for _ in range(60):
        text = f"{boilerplate} {generate_prose(rng, 60)}"
        texts += [text, apply_random_edits(rng, text, rng.randint(1, 3))]
    for _ in range(40):
        words = split_words(generate_prose(rng, 54))
        texts += [" ".join(words), " ".join(words[: rng.choice([43, 44])])]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts[-1]) > 500 else generate_prose(rng, 120), 2
            )
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    small_task_settings = JoinSettings(
        bucket_texts=24, tile_words=20_000, block_edges=150
    )
    actual = jaccard_self_join(
        with_conflicting_columns(table(TEXTS_SCHEMA, *rows)), small_task_settings
    )
    assert sorted(actual.collect()) == brute_force_jaccard_clusters(rows)


def test_highly_similar_texts_are_linked_without_tile_comparison(table):
    rng = random.Random(4)
    original = generate_prose(rng, 200)
    rows = [
        (node, 0, 2, 196, apply_random_edits(rng, original, 1)) for node in range(300)
    ]
    members = table(
        "node long, hub long, copies long, n_shingles long, text string", *rows
    )
    # Comparing the 30 tiles would produce 30 rows per text instead of one.
    single_bucket = members.select("node", "hub")
    links = jaccard_join._verify_candidates(
        members, single_bucket, JoinSettings(tile_words=5120)
    )
    assert sorted(links.collect()) == [(node, 0, 598) for node in range(300)]


def test_links_between_core_and_non_core_nodes_are_counted_once(table):
    rng = random.Random(5)
    original = generate_prose(rng, 200)
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)
    ] + [None, "one"]
    rows = [(node, 0, 1, 196, text) for node, text in enumerate(texts)]
    members = table(
        "node long, hub long, copies long, n_shingles long, text string", *rows
    )
    settings = JoinSettings(tile_words=10_000)
    assert 30 < jaccard_join._find_core_nodes(members, settings).count() < 120
    degrees = Counter()
    for link in jaccard_join._verify_candidates(
        members, members.select("node", "hub"), settings
    ).collect():
        degrees[link.node] += link.n_links
    assert degrees == Counter(
        {
            node: n_links
            for node, _, n_links, _ in brute_force_jaccard_clusters(enumerate(texts))
        }
    )


def test_tile_replication_scales_linearly_for_near_duplicate_chains(table, monkeypatch):
    tile_pairs = jaccard_join._tile_pairs
    row_counts = []

    def spy_tile_pairs(*args):
        pairs = tile_pairs(*args).checkpoint()
        row_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    for length in (4000, 8000):
        # Each text is a sliding window over one long text and matches three neighbours on each side.
        rows = [
            (n, " ".join(f"w{k}" for k in range(3 * n, 3 * n + 100)))
            for n in range(length)
        ]
        actual = jaccard_self_join(table(TEXTS_SCHEMA, *rows)).collect()
        degrees = [min(n, 3) + min(length - 1 - n, 3) for n in range(length)]
        assert sorted(actual) == [(n, 0, degrees[n], length) for n in range(length)]
    # Replicating every text to every tile would produce 16,000 and 64,000 rows.
    assert row_counts[1] < 2.7 * row_counts[0] and row_counts[1] < 28_000


def test_deep_paths_trigger_additional_runs(table, monkeypatch):
    batches = []

    def fake_run_paths(texts, runs, settings):
        batches.append(runs)
        return table(jaccard_join.EDGE_SCHEMA), 15

    monkeypatch.setattr(jaccard_join, "_run_paths", fake_run_paths)
    jaccard_join._generate_candidate_edges(None, JoinSettings())
    first, second = batches
    assert first.stop == second.start
    assert jaccard_join._false_negative_rate(0.8, [15] * second.stop) < 1e-4
    assert jaccard_join._false_negative_rate(0.8, [1]) == pytest.approx(
        0.2 * 0.8, abs=1e-3
    )


def test_connected_components_of_path_and_star_graphs_across_blocks(table):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    star = range(1000, 1100)
    edges = [*zip(path, path[1:]), *((star[-1], node) for node in star)]
    actual = connected_components(table(jaccard_join.EDGE_SCHEMA, *edges), 40).collect()
    assert sorted(actual) == [(node, 0) for node in range(200)] + [
        (node, 1000) for node in star
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(table):
    rng = random.Random(2)
    first, second, third, fourth = (generate_prose(rng, 200) for _ in range(4))
    near_duplicate = apply_random_edits(rng, first, 1)
    rows = [
        (5, first),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, first),
        (None, second),
        (None, second),
    ]
    documents = with_conflicting_columns(
        table(TEXTS_SCHEMA, *rows, (3, third), (None, fourth), (9, None))
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = [
        (3, near_duplicate),
        (None, second),
        (3, third),
        (None, fourth),
        (9, None),
    ]
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_exact_duplicates_do_not_cause_partition_skew(
    spark, tmp_path, large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_TEXTS", 0)
    rng = random.Random(3)
    texts = [generate_prose(rng, 200) for _ in range(100)]
    texts += [texts[7]] * 200 + [apply_random_edits(rng, texts[7], 1)]
    data_dir = write_corpus(
        tmp_path, [(n, text, None, None) for n, text in enumerate(texts)]
    )
    deduplicated = drop_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(100))
    assert count_column_shuffles(deduplicated, "row") == 1
    assert (
        "hashpartitioning(row_key#"
        in deduplicated._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table(table):
    assert jaccard_self_join(table(TEXTS_SCHEMA)).collect() == []
