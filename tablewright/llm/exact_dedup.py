"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass builds a Bloom filter of the text hashes that may occur more than once. The second
probes it: rows that miss are guaranteed unique and skip the shuffle, and only the remaining rows
are shuffled and grouped by their SHA-256. False positives affect performance, not correctness.

Texts must match exactly, and a null text is treated as empty. Exactly one row is kept per group of
duplicates: the one with the largest `doc_id`, with null ordered lowest and ties broken arbitrarily.
Long texts are hashed in full. Empty input produces an empty result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.folders import get_shared_dir

# Each hash sets three bits in one filter word. The high bits are headroom for summing the masks.
BITS_PER_HASH = 3
BITS_PER_WORD = 56
ROWS_PER_WORD = 2
# The broadcast filter is folded to at most this many words, enough for 20 million duplicated texts.
MAX_BROADCAST_WORDS = 2**22


def _bloom_word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256"), F.lit(n_words))


def _bloom_bit_mask() -> Column:
    positions = [
        F.pmod(F.xxhash64("text_sha256", F.lit(probe)), F.lit(BITS_PER_WORD)).cast(
            "int"
        )
        for probe in range(BITS_PER_HASH)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_duplicate_bloom_filter(
    hashes: DataFrame, n_words: int, max_words: int
) -> DataFrame:
    """Run the first pass: for each filter word, find the bits set by two or more rows.

    Each task aggregates its rows into a partial filter, and only the partial filters are merged.
    Combining OR and XOR gives the bits set an even number of times. These cover all repeated bits
    unless a bit was set three or more times. The sum of the masks detects that case, and all set
    bits in the word are then treated as repeated.
    """
    words = (
        hashes.select(
            _bloom_word_index(n_words).alias("word"), _bloom_bit_mask().alias("mask")
        )
        .groupBy("word")
        .agg(
            F.bit_or("mask").alias("seen"),
            F.bit_xor("mask").alias("odd"),
            F.try_sum("mask").alias("total"),
        )
    )
    seen = F.col("seen")
    even = seen.bitwiseXOR(F.col("odd"))
    return (
        words.withColumn(
            "repeated", F.when(F.col("total") == seen + even, even).otherwise(seen)
        )
        .filter(F.col("repeated") != 0)
        .groupBy((F.col("word") % max_words).alias("word"))
        .agg(F.bit_or("repeated").alias("repeated"))
    )


def _flag_candidates(df: DataFrame, hashes: DataFrame, max_words: int) -> DataFrame:
    """Build the filter from the checkpointed `hashes` and probe it to add `was_candidate` to `df`."""
    n_words = hashes.count() // ROWS_PER_WORD + 1
    bloom_filter = _build_duplicate_bloom_filter(
        hashes, n_words, max_words
    ).checkpoint()
    is_hit = F.col("repeated").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return (
        df.withColumns(
            {"word": _bloom_word_index(n_words) % max_words, "mask": _bloom_bit_mask()}
        )
        .join(F.broadcast(bloom_filter), "word", "left")
        .select(*df.columns, is_hit.alias("was_candidate"))
    )


def find_exact_duplicates(
    documents: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and was_candidate for each input row.

    `was_candidate` indicates whether the row matched the Bloom filter and was shuffled. Columns
    other than `doc_id` and `text` are ignored.
    """
    spark = documents.sparkSession
    get_shared_dir(spark)
    # `arrival` breaks ties between identical rows. The checkpoint keeps it stable across retries.
    hashes = documents.select(
        "doc_id",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("arrival"),
    ).checkpoint()
    flagged = _flag_candidates(hashes, hashes, max_broadcast_words)
    sort_key = F.struct("doc_id", "arrival")
    unique_rows = flagged.filter(~F.col("was_candidate")).withColumns(
        {"keeper": sort_key, "group_size": F.lit(1).cast("long")}
    )

    # Salt the key to avoid skew from large duplicate groups: the window sees only one row per salt.
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions")) // 2 + 1
    salt = F.pmod(F.xxhash64("arrival"), F.lit(n_salts))
    candidates = flagged.filter(F.col("was_candidate")).withColumn("salt", salt)
    hash_window = Window.partitionBy("text_sha256")
    group_stats = (
        candidates.groupBy("text_sha256", "salt")
        .agg(F.max(sort_key).alias("keeper"), F.count("*").alias("group_size"))
        .withColumn("keeper", F.max("keeper").over(hash_window))
        .withColumn("group_size", F.sum("group_size").over(hash_window))
    )
    candidates_with_stats = candidates.join(group_stats, ["text_sha256", "salt"]).drop(
        "salt"
    )
    return unique_rows.unionByName(candidates_with_stats).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.arrival") == F.col("arrival")).alias("kept"),
        "text_sha256",
        "was_candidate",
    )


def drop_exact_duplicates(
    documents: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return the deduplicated rows with all input columns, regardless of column names."""
    get_shared_dir(documents.sparkSession)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    df = documents.select("doc_id", digest, F.struct("*").alias("row"))
    flagged = _flag_candidates(
        df, df.select("text_sha256").checkpoint(), max_broadcast_words
    )

    # Spark also applies the window limit before the shuffle, so each task emits one row per text.
    dedup_window = Window.partitionBy("text_sha256").orderBy(F.desc("doc_id"))
    deduplicated = (
        flagged.filter(F.col("was_candidate"))
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return (
        flagged.filter(~F.col("was_candidate"))
        .unionByName(deduplicated)
        .select("row.*")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's duplicate group and which copy is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_exact_duplicates(documents)
