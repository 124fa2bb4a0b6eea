"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

The algorithm (Christiani, Pagh and Sivertsen, 2018) samples a few shingles from each text and
buckets texts by shared sample. Small buckets are compared by brute force. Large buckets are split
recursively on further samples, unless their texts are too similar to be separated. Runs are
repeated until a pair at the threshold is found with the target probability.

Pairs are never materialized as rows. Identical texts are deduplicated before the join. Each bucket
compares sketches and emits only its connected components. The resulting candidate components are
verified exactly, tile by tile, and each tile emits a link count and one edge per text. There are
no false positives, and the row count stays linear in the input. In a large component, the texts
near the centroid (the core) are provably all linked, so they skip pairwise comparison. The rest
(the rim) are tiled by shared bucket, and each text is compared only against tiles containing a
text from one of its buckets. Work therefore scales with the number of candidate pairs: a long
chain of edits takes time proportional to its length.

Words are not normalized. A text shorter than a shingle counts as one shingle, so null, empty and
whitespace-only texts are duplicates of each other. Duplicate rows and rows with a duplicate or
null `doc_id` are treated as separate documents. Very long texts are not truncated and take up
proportionally more of a tile. Empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import splitmix64
from tablewright.llm.components import connected_components, label_components
from tablewright.llm.text import (
    flag_run_starts,
    split_words,
    iter_text_chunks,
    window_hashes,
)
from tablewright.operators.parallelism import salt_hot_keys, stage_if_large
from tablewright.sources.folders import create_scratch_dir

# MinHash signature length: each text keeps its minimum shingle under this many permutations.
NUM_MINHASHES = 128
# A bucket is not split if its mean similarity reaches this fraction of the threshold.
DENSE_BUCKET_FRACTION = 0.75
DENSITY_SAMPLES = 64
# Minimum weight of a text in a tile, in words. This bounds the number of texts per tile.
MIN_TILE_WEIGHT = 512
# Texts that share a bucket are assigned to tiles in chunks of up to this fraction of a tile.
HOME_SHARE = 1 / 8
MAX_BROADCAST_TEXTS = 500_000

EDGE_SCHEMA = "node long, hub long"


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and per-task size limits for the similarity join."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
    target_recall: float = 0.9999
    bucket_texts: int = 2048
    tile_words: int = 2**19
    block_edges: int = 2**20
    seed: int = 0

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "The threshold must be from 0.3 to 1, and the recall below 1."
            )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _row_join_key(doc_id: Column, digest: Column) -> Column:
    """Build a null-safe row-level join key that distinguishes copies of a text by `doc_id`."""
    return F.struct(doc_id.cast("long").alias("doc_id"), digest.alias("digest")).alias(
        "row_key"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes and the shingle count per text (at least one)."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    padding = (width - n_words).clip(0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = n_words + padding - width + 1
    starts = np.arange(counts.sum()) + np.repeat(
        np.arange(len(texts)) * (width - 1), counts
    )
    return window_hashes(hashes, width)[starts], counts


def _compute_minhashes(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each document's MinHashes, keeping 32 bits of each in `tokens` and 8 in `sketch`."""

    def minhash_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        multipliers = splitmix64(
            np.arange(NUM_MINHASHES) + settings.seed * NUM_MINHASHES
        ) | np.uint64(1)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                shingles, counts = _hash_shingles(texts, settings.shingle_words)
                starts = np.cumsum(counts) - counts
                minhashes = [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in multipliers
                ]
                tokens = splitmix64(np.column_stack(minhashes)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "digest": batch["digest"][rows],
                        "n_shingles": counts,
                        "tokens": list(tokens),
                        "sketch": [row.tobytes() for row in tokens.astype(np.uint8)],
                    }
                )

    schema = (
        "doc_id long, digest binary, n_shingles long, tokens array<int>, sketch binary"
    )
    with_digest = documents.select(
        F.col("doc_id").cast("long"), _text_digest().alias("digest"), "text"
    )
    return with_digest.mapInArrow(minhash_partition, schema)


def _label_adjacency_components(adjacency: np.ndarray) -> np.ndarray:
    """Label connected components using only a small subset of the edges.

    The adjacency matrix must be symmetric with a true diagonal.
    """
    size = len(adjacency)
    labels = label_components(np.arange(size), adjacency.argmax(axis=1), size)
    left, right = np.nonzero(adjacency & (labels[:, None] < labels))
    return label_components(labels[left], labels[right], size)[labels]


def _false_negative_rate(threshold: float, depths: list[int]) -> float:
    """Return the probability that runs of the given depths all miss a pair at the threshold.

    Conditional on a pair's number of matching MinHashes, its shared paths form a branching
    process. That number is binomially distributed and is the same in every run.
    """
    n_matches = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array(
        [math.comb(NUM_MINHASHES, k) for k in range(NUM_MINHASHES + 1)], float
    )
    miss_prob = (
        binomial_coeffs
        * threshold**n_matches
        * (1 - threshold) ** (NUM_MINHASHES - n_matches)
    )
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    for depth in depths:
        extinction_prob = np.zeros(NUM_MINHASHES + 1)
        for _ in range(depth):
            survival_prob = n_matches / NUM_MINHASHES * (1 - extinction_prob)
            extinction_prob = (1 - survival_prob) ** min_branches * (
                1 - extra_branch_prob * survival_prob
            )
        miss_prob *= extinction_prob
    return float(miss_prob.sum())


def _extend_paths(members: DataFrame, threshold: float) -> DataFrame:
    """Branch each `path` on MinHashes selected by its hash, 1 / threshold of them on average."""
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    has_extra_branch = (
        F.pmod(F.xxhash64("path"), F.lit(2**20)) < extra_branch_prob * 2**20
    )
    branches = F.sequence(F.lit(1), int(min_branches) + has_extra_branch.cast("int"))
    token_index = F.pmod(F.xxhash64("path", "branch"), F.lit(NUM_MINHASHES)).cast("int")
    return members.withColumn("branch", F.explode(branches)).select(
        "node", F.xxhash64("path", "branch", F.get("tokens", token_index)).alias("path")
    )


def _compare_sketches(buckets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare each bucket's `members` pairwise and emit edges from candidate matches to a hub."""
    # The bit correlation of two sketches estimates their similarity with this variance. The cutoff
    # is far enough below the threshold to use a negligible share of the false negative budget.
    variance = (1 - settings.threshold) * (settings.threshold + 1 / 8) / NUM_MINHASHES
    z_score = -NormalDist().inv_cdf((1 - settings.target_recall) / 100)
    min_dot_product = (
        (settings.threshold - z_score * math.sqrt(variance)) * 8 * NUM_MINHASHES
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = batch["members"].flatten().flatten()
            nodes = nodes.to_numpy()
            sketches = sketches.to_numpy(zero_copy_only=False)
            ends = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
            hubs = nodes.copy()
            for start, end in zip([0, *ends], ends):
                bits = np.unpackbits(
                    np.frombuffer(b"".join(sketches[start:end]), np.uint8)
                )
                signs = bits.reshape(end - start, -1) * np.float32(2) - 1
                hubs[start:end] = nodes[start:end][
                    _label_adjacency_components(signs @ signs.T >= min_dot_product)
                ]
            yield pa.record_batch(
                {"node": nodes[nodes != hubs], "hub": hubs[nodes != hubs]}
            )

    return buckets.mapInArrow(compare_partition, EDGE_SCHEMA)


def _run_paths(
    texts: DataFrame, runs: range, settings: JoinSettings
) -> tuple[DataFrame, int]:
    """Execute a batch of Chosen Path runs and return the candidate edges and depth reached."""
    roots = F.array(*[F.xxhash64(F.lit(settings.seed), F.lit(run)) for run in runs])
    active = texts.select("node", "tokens")
    to_split = active.withColumn("path", F.explode(roots))
    # For one bit of a MinHash, P(match) - P(mismatch) equals the similarity of the two texts.
    bit_biases = [
        2 * F.sum(F.col("tokens")[sample].bitwiseAND(1)) / F.count("*") - 1
        for sample in range(DENSITY_SAMPLES)
    ]
    mean_similarity = F.aggregate(
        F.array(*bit_biases), F.lit(0.0), lambda acc, x: acc + x * x / DENSITY_SAMPLES
    )
    is_small = F.col("size") <= settings.bucket_texts

    leaves, edges = [], []
    for depth in count(1):
        members = _extend_paths(to_split, settings.threshold)
        # Checkpoint the sizes before the join so that Spark can split skewed buckets.
        sizes = (
            members.groupBy("path")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        members = members.join(sizes.checkpoint(), "path").checkpoint()
        leaves.append(members.filter(is_small))
        if not members.filter(~is_small).count():
            break

        paths = (
            members.filter(~is_small)
            .groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
        )
        active = active.select("node", "tokens").join(paths, "node").checkpoint()
        large_bucket_rows = active.select(
            "node", "tokens", F.explode("paths").alias("path")
        )
        dense_buckets = (
            large_bucket_rows.groupBy("path")
            .agg(F.min("node").alias("hub"), mean_similarity.alias("similarity"))
            .filter(F.col("similarity") >= DENSE_BUCKET_FRACTION * settings.threshold)
            .checkpoint()
        )
        if dense_buckets.count() <= MAX_BROADCAST_TEXTS:
            dense_buckets = F.broadcast(dense_buckets)
        edges.append(
            large_bucket_rows.join(dense_buckets, "path").select("node", "hub")
        )
        to_split = large_bucket_rows.join(dense_buckets, "path", "left_anti")

    buckets = (
        reduce(DataFrame.unionByName, leaves)
        .join(texts.select("node", "sketch"), "node")
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(F.struct("node", "sketch"))).alias("members"))
    )
    return (
        reduce(DataFrame.unionByName, edges, _compare_sketches(buckets, settings)),
        depth,
    )


def _generate_candidate_edges(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Generate candidate edges, adding runs until their depths guarantee the target recall."""
    # Reserve 20% of the false negative budget for the sketch comparison.
    max_miss_rate = 0.8 * (1 - settings.target_recall)
    edges, depths, expected_depth = [], [], 6
    while (
        not depths or _false_negative_rate(settings.threshold, depths) > max_miss_rate
    ):
        n_runs = next(
            n
            for n in count(1)
            if _false_negative_rate(settings.threshold, depths + [expected_depth] * n)
            <= max_miss_rate
        )
        new_edges, expected_depth = _run_paths(
            texts, range(len(depths), len(depths) + n_runs), settings
        )
        edges.append(new_edges)
        depths += [expected_depth] * n_runs
    return reduce(DataFrame.unionByName, edges)


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles and an inverted index: sorted shingle codes and text indices."""
    contents = texts.cast(pa.large_string()).fill_null("").combine_chunks()
    shingles, counts = _hash_shingles(contents, width)
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(codes * len(texts) + np.repeat(np.arange(len(texts)), counts))
    return encoded.dictionary.to_numpy(), *np.divmod(
        postings[flag_run_starts(postings)], len(texts)
    )


def _pairwise_jaccard(texts: pa.ChunkedArray, shingle_words: int) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity matrix of the texts."""
    n_texts = len(texts)
    _, codes, text_indices = _build_shingle_sets(texts, shingle_words)
    set_sizes = np.bincount(text_indices, minlength=n_texts)

    # Only shared shingles contribute to intersections. Multiply their incidence matrix in blocks.
    is_shared = np.bincount(codes)[codes] > 1
    columns = np.cumsum(flag_run_starts(codes[is_shared])) - 1
    text_indices = text_indices[is_shared]
    intersections = np.zeros((n_texts, n_texts))
    n_columns = columns.max(initial=-1) + 1
    block_width = 2**22 // n_texts
    for start in range(0, n_columns, block_width):
        block_slice = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros((n_texts, min(block_width, n_columns - start)), np.float32)
        block[text_indices[block_slice], columns[block_slice] - start] = 1
        intersections += block @ block.T
    np.fill_diagonal(intersections, set_sizes)
    unions = set_sizes[:, None] - intersections
    unions += set_sizes
    return np.divide(intersections, unions, out=intersections)


def _count_required_tiles(condition: Column, settings: JoinSettings) -> Column:
    """Build an aggregate for the number of tiles needed by a group's texts matching `condition`."""
    weight = F.when(
        condition, F.greatest("n_shingles", F.lit(MIN_TILE_WEIGHT))
    ).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / settings.tile_words), F.count_if(condition))


def _find_core_nodes(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find texts that are guaranteed to form a clique in each multi-tile candidate component.

    For any set C, the sets A and B share at least |A & C| + |B & C| - |C| elements. A text is in
    the core if this bound reaches the threshold with the text as both A and B, which implies that
    it does for any two core texts. C is the centroid: the shingles found in a majority of the texts
    in one tile. A poor centroid shrinks the core but does not affect correctness.
    """

    def compute_centroid(tile: pa.Table) -> pa.Table:
        shingles, codes, _ = _build_shingle_sets(tile["text"], settings.shingle_words)
        centroid = shingles[2 * np.bincount(codes) > len(tile)].tobytes()
        return tile.select(["hub", "n_tiles"])[:1].append_column(
            "centre", pa.array([centroid])
        )

    def select_core(tile: pa.Table, centroids: pa.Table) -> pa.Table:
        if not len(tile):
            return tile.select(["node"])
        centroid = np.frombuffer(centroids["centre"][0].as_py(), np.uint64)
        shingles, codes, text_indices = _build_shingle_sets(
            tile["text"], settings.shingle_words
        )
        min_intersections = 2 * np.bincount(
            text_indices, np.isin(shingles, centroid)[codes]
        ) - len(centroid)
        min_similarity = min_intersections / (
            2 * np.bincount(text_indices) - min_intersections
        )
        return tile.select(["node"]).filter(min_similarity >= settings.threshold)

    tile_counts = members.groupBy("hub").agg(
        _count_required_tiles(F.lit(True), settings).alias("n_tiles")
    )
    tile_counts = tile_counts.filter(F.col("n_tiles") > 1).checkpoint()
    if tile_counts.count() <= MAX_BROADCAST_TEXTS:
        tile_counts = F.broadcast(tile_counts)
    tiled = members.join(tile_counts, "hub").withColumn(
        "tile", F.pmod(F.xxhash64("node"), "n_tiles")
    )
    centroids = (
        tiled.filter(F.col("tile") == F.pmod(F.xxhash64("hub"), "n_tiles"))
        .groupBy("hub")
        .applyInArrow(compute_centroid, "hub long, n_tiles long, centre binary")
        .checkpoint()
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
    )
    tiles_with_centroids = tiled.groupBy("hub", "tile").cogroup(
        centroids.groupBy("hub", "tile")
    )
    return tiles_with_centroids.applyInArrow(select_core, "node long")


def _tile_pairs(
    placed: DataFrame, edges: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each text a `tile` and emit one row per `other` tile containing a candidate match.

    Candidates are texts that `edges` connects to the same hub. Core tiles have negative ids and
    are paired only with rim tiles.
    """
    endpoints = F.explode(F.array("node", "hub")).alias("node")
    buckets = edges.select(F.col("hub").alias("bucket"), endpoints).distinct()
    bucketed = placed.join(
        buckets.groupBy("node").agg(F.min("bucket").alias("home")), "node"
    )
    bucketed = bucketed.checkpoint()
    weight = F.sum(F.greatest("n_shingles", F.lit(MIN_TILE_WEIGHT)))
    n_chunks = F.ceil(weight / (HOME_SHARE * settings.tile_words)).alias("pieces")
    large_buckets = bucketed.groupBy("home").agg(n_chunks).filter(F.col("pieces") > 1)
    bucketed, large_buckets = salt_hot_keys(
        bucketed, stage_if_large(large_buckets), ["home"]
    )
    chunk_key = F.hash("home") + F.pmod(
        F.xxhash64("node"), F.coalesce("pieces", F.lit(1))
    )
    tile = F.when(F.col("in_core"), -1 - F.pmod(F.xxhash64("node"), "core_tiles"))
    tile = tile.otherwise(F.pmod(chunk_key, "rim_tiles")).alias("tile")
    tiled = bucketed.join(large_buckets, ["home", "salt"], "left")
    tiled = tiled.select("hub", "node", "copies", "core_tiles", tile).checkpoint()

    # Represent all core tiles as -1 until the last step to keep the row count linear in core size.
    other = F.col("other")
    memberships = buckets.join(
        tiled.select("node", F.greatest("tile", F.lit(-1)).alias("other")), "node"
    )
    memberships = memberships.checkpoint()
    bucket_tiles = stage_if_large(memberships.drop("node").distinct())
    bucket_nodes, bucket_tiles = salt_hot_keys(
        memberships.drop("other"), bucket_tiles, ["bucket"]
    )
    candidate_tiles = (
        bucket_nodes.join(bucket_tiles, ["bucket", "salt"])
        .select("node", "other")
        .distinct()
    )
    other_tiles = F.when(other < 0, F.sequence(-F.col("core_tiles"), other)).otherwise(
        F.array(other)
    )
    return (
        tiled.join(candidate_tiles, "node")
        .filter(F.greatest("tile", other) >= 0)
        .select("hub", "node", "copies", "tile", F.explode(other_tiles).alias("other"))
    )


def _verify_candidates(
    members: DataFrame, edges: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute exact link counts among the candidates, counting each pair once.

    A pair is counted either in the core or in one pair of tiles. Each such group emits one row per
    linked text, with a `hub` it is connected to and its number of linked documents in that group.
    """
    in_core = F.col("in_core")
    flagged = (
        members.drop("text")
        .join(
            _find_core_nodes(members, settings).withColumn("in_core", F.lit(True)),
            "node",
            "left",
        )
        .fillna({"in_core": False})
        .checkpoint()
    )
    layouts = flagged.groupBy("hub").agg(
        _count_required_tiles(in_core, settings).alias("core_tiles"),
        _count_required_tiles(~in_core, settings).alias("rim_tiles"),
        F.min(F.when(in_core, F.col("node"))).alias("core_hub"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_size"),
    )
    with_layout = flagged.join(layouts.checkpoint(), "hub")
    core_links = with_layout.filter(in_core).select(
        "node",
        F.col("core_hub").alias("hub"),
        (F.col("core_size") - F.col("copies")).alias("n_links"),
    )

    def compare_tiles(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes, tiles, copies = (
            rows[name].to_numpy() for name in ("node", "tile", "copies")
        )
        is_linked = (
            _pairwise_jaccard(rows["text"], settings.shingle_words)
            >= settings.threshold
        )
        hubs = nodes[_label_adjacency_components(is_linked)]
        group_ids = nodes if rows["first_tile"][0] == rows["second_tile"][0] else tiles
        n_links = (is_linked & (group_ids[:, None] != group_ids)) @ copies
        link_counts = pa.table({"node": nodes, "hub": hubs, "n_links": n_links})
        return link_counts.take(np.flatnonzero(n_links))

    tile_pairs = _tile_pairs(
        with_layout.filter(F.col("rim_tiles") > 0), edges, settings
    ).checkpoint()
    if tile_pairs.count() <= MAX_BROADCAST_TEXTS:
        tile_pairs = F.broadcast(tile_pairs)
    tile_links = (
        members.select("node", "text")
        .join(tile_pairs, "node")
        .withColumn("first_tile", F.least("tile", "other"))
        .withColumn("second_tile", F.greatest("tile", "other"))
        .groupBy("hub", "first_tile", "second_tile")
        .applyInArrow(compare_tiles, f"{EDGE_SCHEMA}, n_links long")
    )
    return core_links.unionByName(tile_links)


def _cluster_documents(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's `doc_id` and `digest` with its cluster and link count (null if unlinked)."""
    spark = documents.sparkSession
    scratch_dir = create_scratch_dir(spark)
    _compute_minhashes(documents, settings).write.parquet(f"{scratch_dir}/sampled")
    signatures = spark.read.parquet(f"{scratch_dir}/sampled")
    (
        signatures.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            *[F.first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")],
        )
        .withColumn("node", F.monotonically_increasing_id())
        .write.parquet(f"{scratch_dir}/texts")
    )
    texts = spark.read.parquet(f"{scratch_dir}/texts")

    edges = _generate_candidate_edges(texts, settings).distinct().checkpoint()
    components = connected_components(edges, settings.block_edges)
    first_copy_key = _row_join_key(F.col("first_id"), F.col("digest"))
    members = components.join(
        texts.select("node", first_copy_key, "copies", "n_shingles"), "node"
    )
    if components.count() <= MAX_BROADCAST_TEXTS:
        members = F.broadcast(members)
    (
        documents.select(_row_join_key(F.col("doc_id"), _text_digest()), "text")
        .join(members, "row_key")
        .drop("row_key")
        .dropDuplicates(["node"])
        .write.parquet(f"{scratch_dir}/members", compression="zstd")
    )
    links = _verify_candidates(
        spark.read.parquet(f"{scratch_dir}/members"), edges, settings
    ).checkpoint()

    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    linked = (
        texts.select("node", "digest", "copies", "first_id")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links, settings.block_edges), "node", "left")
        .withColumns({"hub": F.coalesce("hub", "node"), "n_links": n_links})
        .filter(F.col("n_links") > 0)
        .checkpoint()
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    clusters = linked.groupBy("hub").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("digest", sort_key).alias("class_digest"),
    )
    (
        linked.join(clusters.checkpoint(), "hub")
        .select("digest", "class_id", "class_size", "class_digest", "n_links")
        .write.parquet(f"{scratch_dir}/classes")
    )
    rows, clusters = salt_hot_keys(
        signatures.select("doc_id", "digest"),
        spark.read.parquet(f"{scratch_dir}/classes"),
        ["digest"],
    )
    return rows.join(clusters, ["digest", "salt"], "left").drop("salt")


def jaccard_self_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `class_size` for each input row.

    `n_links` counts the other documents at or above the threshold, including exact duplicates.
    Each cluster is a connected component of the links, and its `class_id` is its smallest `doc_id`.
    Other input columns are ignored.
    """
    return _cluster_documents(documents, settings).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster.

    All input columns are preserved, regardless of their names.
    """
    matches_class_id = F.col("doc_id").eqNullSafe(F.col("class_id"))
    is_canonical = matches_class_id & (F.col("digest") == F.col("class_digest"))
    # Find the rows to drop and the canonical rows that are repeated. All others pass through.
    duplicate_keys = (
        _cluster_documents(documents, settings)
        .filter(F.col("n_links").isNotNull())
        .groupBy(
            _row_join_key(F.col("doc_id"), F.col("digest")), is_canonical.alias("leads")
        )
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .checkpoint()
    )
    n_duplicate_keys, n_repeated_canonical = duplicate_keys.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    duplicate_keys = duplicate_keys.hint(
        "broadcast" if n_duplicate_keys <= MAX_BROADCAST_TEXTS else "shuffle_hash"
    )

    rows = documents.select(
        F.struct("*").alias("row"), _row_join_key(F.col("doc_id"), _text_digest())
    )
    deduplicated = rows.join(duplicate_keys, "row_key", "left_anti")
    if n_repeated_canonical:
        canonical_rows = rows.join(
            duplicate_keys.filter(F.col("leads")), "row_key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_rows.dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity on five-word shingles."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_self_join(documents)
