"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of shards, each with a fixed number of fixed-size word blocks. Blocks are
allocated to sources one at a time by the highest quotient `claim / (2 * blocks + 1)`, where `claim`
is the source's target in blocks, rounded up. This gives every shard integer quotas and keeps every
prefix of the mix close to the weights. A source's last block is filled only up to its target, so
even a source smaller than one block is not oversampled. Each source fills its blocks from its
documents in a seeded random order and starts a new epoch once they are exhausted, so no document
is repeated until all the others have been used.

A document's size is its word count; null and empty texts have size 0 and are never sampled. A null
source is treated as a separate source and sorts last. Duplicate rows and rows with a duplicate or
null `doc_id` are separate documents. A very long text spans as many blocks as it needs. Empty input
produces an empty mix. The result is deterministic for a given seed and set of rows, regardless of
partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import WORD_PATTERN
from tablewright.operators.ordered import with_ordered_windows, position, running_sum
from tablewright.sources.folders import get_shared_dir

# Null-safe join key for a source: two non-null columns that also sort the null source last.
SOURCE_KEY_COLUMNS = ["unnamed", "name"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` maps sources to weights; unlisted sources get 0. It may also be a list, whose values
    are assigned cyclically to the sources in code point order.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    # Size of the mix relative to the corpus's total word count.
    share: float = 1.0
    # Maximum passes over a source. Any shortfall is redistributed to the others by weight.
    max_epochs: int = 3
    block_words: int = 1024
    shard_words: int = 2**22
    seed: int = 0


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count: weight times a common scale, capped at its supply."""
    if isinstance(config.weights, Mapping):
        source_weights = {
            name: float(w) for name, w in config.weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(source_weights)).cast("array<string>"),
            F.lit(list(source_weights.values())).cast("array<double>"),
        )
        weight = F.when(F.col("unnamed"), float(config.weights.get(None, 0))).otherwise(
            F.coalesce(F.try_element_at(weight_map, F.col("name")), F.lit(0.0))
        )
    else:
        sources = with_ordered_windows(sources, [], SOURCE_KEY_COLUMNS, rank=position())
        weight_index = (F.col("rank") % len(config.weights)).cast("int")
        weight = F.get(F.lit([float(w) for w in config.weights]), weight_index)
    supply = config.max_epochs * F.col("source_size")
    sources = sources.select(
        *SOURCE_KEY_COLUMNS,
        "source_size",
        weight.alias("weight"),
        supply.alias("supply"),
    ).checkpoint()

    # Sources are exhausted in order of their supply-to-weight ratio. Each possible number of
    # exhausted sources implies a scale factor for the rest, and the largest is the correct one.
    is_weighted = F.col("weight") > 0
    n_words, total_supply = sources.agg(
        F.sum("source_size"), F.sum(F.when(is_weighted, F.col("supply")))
    ).first()
    running_totals = with_ordered_windows(
        sources.filter(is_weighted).withColumn(
            "scarcity", -F.col("supply") / F.col("weight")
        ),
        [],
        ["scarcity", *SOURCE_KEY_COLUMNS],
        lasting_supply=running_sum("supply"),
        lasting_weight=running_sum("weight"),
    )
    exhausted_supply = (total_supply or 0) - F.col("lasting_supply")
    candidate_scales = (config.share * (n_words or 0) - exhausted_supply) / F.col(
        "lasting_weight"
    )
    scale = running_totals.agg(F.max(candidate_scales)).first()[0] or 0.0
    target = F.least(F.col("supply").cast("double"), scale * F.col("weight"))
    return sources.select(*SOURCE_KEY_COLUMNS, "source_size", target.alias("target"))


def _apportion_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the quota of `blocks` and the word range it covers for each shard and source.

    Sainte-Laguë is house monotone: no source loses blocks as the total grows. A shard's quota is
    therefore the difference between the cumulative apportionments at its end and its start, and all
    shards can be computed in parallel. Rounding for a slightly smaller and a slightly larger total
    bounds each result, which leaves only about two quotients per source to rank.
    """
    block_words = config.block_words
    spark = targets.sparkSession
    block_targets = (
        targets.select(
            *SOURCE_KEY_COLUMNS, F.round("target").cast("long").alias("words")
        )
        .filter(F.col("words") > 0)
        .withColumn("claim", F.ceil(F.col("words") / block_words))
    )
    n_sources, n_blocks = block_targets.agg(
        F.count("*"), F.coalesce(F.sum("claim"), F.lit(0))
    ).first()
    blocks_per_shard = max(config.shard_words // block_words, 1)
    last_shard = max(n_blocks - 1, 0) // blocks_per_shard
    # There are few source rows, so repartition them before exploding to one row per shard.
    n_groups = min(last_shard + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1))

    cumulative_blocks = F.least(
        (F.col("shard") + 1) * blocks_per_shard, F.lit(n_blocks)
    )
    share = F.col("claim") / max(n_blocks, 1)
    margin = n_sources / 2 + 1
    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        F.desc(F.col("claim") / (2 * F.col("seat") + 1)), *SOURCE_KEY_COLUMNS
    )
    n_guaranteed = F.sum(
        F.when(F.col("seat") == F.col("certain"), F.col("certain"))
    ).over(shard_window)
    blocks_before = F.lag("so_far", 1, 0).over(
        Window.partitionBy(*SOURCE_KEY_COLUMNS).orderBy("shard")
    )
    return (
        block_targets.withColumn("group", F.explode(groups))
        .repartition(n_groups, "group")
        .withColumn(
            "shard", F.explode(F.sequence("group", F.lit(last_shard), F.lit(n_groups)))
        )
        .withColumn(
            "certain",
            F.greatest(F.floor(share * (cumulative_blocks - margin) + 0.5), F.lit(0)),
        )
        .withColumn("possible", F.floor(share * (cumulative_blocks + margin) + 0.5))
        .withColumn("seat", F.explode(F.sequence("certain", "possible")))
        .withColumn(
            "won",
            F.row_number().over(quotient_window) <= cumulative_blocks - n_guaranteed,
        )
        .groupBy("shard", *SOURCE_KEY_COLUMNS, "words")
        .agg((F.min("certain") + F.count_if("won")).alias("so_far"))
        .select(
            "shard",
            *SOURCE_KEY_COLUMNS,
            (F.col("so_far") - blocks_before).alias("blocks"),
            (blocks_before * block_words).alias("quota_start"),
            F.least(F.col("so_far") * block_words, "words").alias("quota_end"),
        )
        .filter(F.col("blocks") > 0)
    )


class SourceMix:
    """A sampling plan for mixing documents with `doc_id`, `text` and `source` columns."""

    def __init__(self, documents: DataFrame, config: MixConfig = MixConfig()):
        spark = documents.sparkSession
        get_shared_dir(spark)
        self._recipe = config

        # The top bits of the hash split each source's random order into task-sized slices.
        slice_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
        self._rows = documents.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.col("source").isNull().alias("unnamed"),
            F.coalesce("source", F.lit("")).alias("name"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
        ).withColumn("slice", F.shiftright("draw", 64 - slice_bits))
        self._sizes = self._rows.drop("row").checkpoint()

        slices = self._sizes.groupBy(*SOURCE_KEY_COLUMNS, "slice").agg(
            F.sum("size").alias("slice_size")
        )
        sources = self._sizes.groupBy(*SOURCE_KEY_COLUMNS).agg(
            F.sum("size").alias("source_size")
        )
        targets = _compute_source_targets(sources.checkpoint(), config)
        self._quotas = _apportion_shard_quotas(targets, config).checkpoint()
        allocations = self._quotas.groupBy(*SOURCE_KEY_COLUMNS).agg(
            F.max("quota_end").alias("granted"),
            F.max(F.col("quota_end") - F.col("quota_start")).alias("stride"),
        )
        cumulative_size = F.sum("slice_size").over(
            Window.partitionBy(*SOURCE_KEY_COLUMNS).orderBy("slice")
        )
        self._slices = (
            slices.withColumn("slice_start", cumulative_size - F.col("slice_size"))
            .join(targets, SOURCE_KEY_COLUMNS)
            .join(allocations, SOURCE_KEY_COLUMNS, "left")
            .fillna({"granted": 0, "stride": 1})
        )

    def _select(self, df: DataFrame) -> DataFrame:
        """Add each row's word offset in its source (`start`) and sampled word count (`taken`)."""
        size, allocated = F.col("size"), F.col("granted")
        slice_window = (
            Window.partitionBy(*SOURCE_KEY_COLUMNS, "slice")
            .orderBy("draw", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        remainder = allocated % F.col("source_size")
        full_epochs = ((allocated - remainder) / F.col("source_size")).cast("long")
        n_sampled = full_epochs * size + F.greatest(
            F.least(remainder - F.col("start"), size), F.lit(0)
        )
        n_sampled = F.least(n_sampled, self._recipe.max_epochs * size)
        return (
            df.withColumn("start", F.sum(size).over(slice_window) - size)
            .join(self._slices, [*SOURCE_KEY_COLUMNS, "slice"])
            .withColumn("start", F.col("slice_start") + F.col("start"))
            .withColumn("taken", F.when(size > 0, n_sampled).otherwise(0))
            .withColumn("source", F.when(~F.col("unnamed"), F.col("name")))
        )

    def quotas(self) -> DataFrame:
        """Return the `blocks` and `words` allocated per `shard` and contributing `source`."""
        source = F.when(~F.col("unnamed"), F.col("name")).alias("source")
        words = (F.col("quota_end") - F.col("quota_start")).alias("words")
        return self._quotas.select("shard", source, "blocks", words)

    def uptake(self) -> DataFrame:
        """Return each input row's size and sampled word count, and its source's size and target."""
        return self._select(self._sizes).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def spans(self) -> DataFrame:
        """Return each shard's exact contents as document spans of `n_words` from `first_word`."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        quota_start = F.col("quota_start")
        quota_end = F.col("quota_end")
        stride = F.col("stride")
        # Bin by the source's largest quota to turn the range join into an equi-join.
        document_ranges = (
            self._select(self._sizes)
            .filter(F.col("taken") > 0)
            .withColumn("last_epoch", F.ceil(F.col("taken") / F.col("size")) - 1)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
            .withColumn("start", start + F.col("epoch") * F.col("source_size"))
            .withColumn(
                "cells",
                F.sequence(F.floor(start / stride), F.floor((end - 1) / stride)),
            )
            .withColumn("cell", F.explode("cells"))
        )
        quota_bins = F.sequence(
            F.floor(quota_start / stride), F.floor((quota_end - 1) / stride)
        )
        max_quota = F.max(quota_end - quota_start).over(
            Window.partitionBy(*SOURCE_KEY_COLUMNS)
        )
        quotas = self._quotas.withColumn("stride", max_quota).withColumn(
            "cell", F.explode(quota_bins)
        )
        overlap_start = F.greatest(start, quota_start)
        overlap_end = F.least(end, quota_end)
        return (
            document_ranges.join(quotas.drop("stride"), [*SOURCE_KEY_COLUMNS, "cell"])
            .filter(
                (overlap_start < overlap_end)
                & (overlap_start >= F.col("cell") * stride)
            )
            .withColumns(
                {
                    "first_word": overlap_start - start,
                    "n_words": overlap_end - overlap_start,
                }
            )
            .select("shard", "source", "doc_id", "epoch", "first_word", "n_words")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, keeping all columns of any name.

        The document truncated by a source's last block counts if at least half of it is sampled.
        """
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        return (
            self._select(self._rows)
            .select("row", F.explode(F.array_repeat(F.lit(True), n_copies)))
            .select("row.*")
        )


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources with cyclic weights 1, 2 and 3, and report sampled words per document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return SourceMix(documents).uptake()
