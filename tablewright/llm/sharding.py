"""Shard a corpus by extendible hashing, so that every shard fits a byte limit.

A shard contains the documents whose hashed `doc_id` starts with its bit prefix. All documents start
in the empty-prefix bucket, and an oversized bucket is split on its next bit without affecting other
buckets. A document can therefore be looked up by ID alone, and when the corpus grows only the
shards that overflow are split.

A row's size is the UTF-8 byte length of its text (0 if null) plus eight bytes for its ID. Rows with
the same or a null `doc_id` share a hash and cannot be split. If together they exceed the limit,
their bucket gets numbered overflow shards. A shard exceeds the limit only when it consists of a
single oversized row. Empty input produces no shards.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordered import with_ordered_windows, position
from tablewright.sources.folders import create_scratch_dir, get_shared_dir

MAX_SHARD_BYTES = 32 * 2**20
ID_BYTES = 8
HASH_BITS = 62
# The directory is built in levels. The first is slightly deeper than a uniform split requires,
# which resolves nearly all buckets. Each later level refines only the slots still over the limit.
SPARE_BITS = 2
BITS_PER_LEVEL = 8
MAX_BROADCAST_SLOTS = 2**21


def _row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES


def _hash_address() -> Column:
    """Hash `doc_id` and prepend a sentinel 1 bit, so that any prefix also encodes its length."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long")), 2) + 2**HASH_BITS
    )


def _build_directory_level(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty slot of `max_depth` bits to its shortest prefix that needs no split.

    Slots that still need splitting are omitted.
    """
    bucket = F.call_function("shiftright", F.col("slot"), max_depth - F.col("depth"))
    prefixes_df = (
        sizes_df.groupBy(F.shiftright("address", HASH_BITS - max_depth).alias("slot"))
        .agg(
            F.sum("n_bytes").alias("slot_bytes"),
            F.max("n_bytes").alias("largest"),
            F.min("address").alias("lowest"),
            F.max("address").alias("highest"),
        )
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .withColumn("bucket", bucket)
    )
    within_limit = F.sum("slot_bytes") <= max_bytes
    rows_per_page = F.greatest(F.floor(max_bytes / F.max("largest")), F.lit(1))
    resolved_df = (
        prefixes_df.groupBy("bucket")
        .agg(
            (within_limit | (F.min("lowest") == F.max("highest"))).alias("is_settled"),
            F.when(~within_limit, rows_per_page).alias("overflow_rows"),
        )
        .filter(F.col("is_settled"))
    )
    return (
        prefixes_df.join(resolved_df, "bucket")
        .groupBy("slot")
        .agg(F.min(F.struct("bucket", "overflow_rows")).alias("entry"))
    )


def _assign_hash_prefixes(
    documents: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a `shard` column, and the prefix length a uniform split would need."""
    get_shared_dir(documents.sparkSession)
    pending_df = documents.select(
        _hash_address().alias("address"), _row_bytes().alias("n_bytes")
    )
    pending_df = pending_df.checkpoint()
    total_bytes = pending_df.agg(F.sum("n_bytes")).first()[0] or 0
    uniform_depth = (total_bytes // max_bytes).bit_length()
    min_depth = 0
    max_depth = uniform_depth + SPARE_BITS

    rows_df = documents.select(
        F.struct("*").alias("row"),
        _hash_address().alias("address"),
        F.lit(None).alias("found"),
    )
    total_overflows = 0
    while True:
        level_df = _build_directory_level(
            pending_df, min_depth, max_depth, max_bytes
        ).checkpoint()
        n_slots, n_overflows = level_df.agg(
            F.count("*"), F.count("entry.overflow_rows")
        ).first()
        total_overflows += n_overflows
        if n_slots <= MAX_BROADCAST_SLOTS:
            level_df = F.broadcast(level_df)
        slot = F.shiftright("address", HASH_BITS - max_depth)
        rows_df = (
            rows_df.withColumn("slot", slot)
            .join(level_df, "slot", "left")
            .select("row", "address", F.coalesce("found", "entry").alias("found"))
        )
        pending_df = (
            pending_df.withColumn("slot", slot)
            .join(level_df, "slot", "left_anti")
            .drop("slot")
        )
        pending_df = pending_df.checkpoint()
        if pending_df.isEmpty():
            break
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_LEVEL, HASH_BITS)

    rows_df = rows_df.select("row", "found.*")
    is_overflow = F.col("overflow_rows").isNotNull()
    paged_df = rows_df.filter(~is_overflow).select(
        "row", "bucket", F.lit(0).cast("long").alias("page")
    )
    if total_overflows:
        overflow_df = rows_df.filter(is_overflow).withColumn(
            "arrival", F.monotonically_increasing_id()
        )
        numbered_df = with_ordered_windows(
            overflow_df.checkpoint(), ["bucket"], ["arrival"], place=position()
        )
        page = F.floor(F.col("place") / F.col("overflow_rows"))
        paged_df = paged_df.unionByName(
            numbered_df.select("row", "bucket", page.alias("page"))
        )

    prefix = F.concat(F.lit("h"), F.substring(F.bin("bucket"), 2, HASH_BITS))
    shard = F.concat_ws("-", prefix, F.when(F.col("page") > 0, F.col("page")))
    columns = [
        F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "shard"
    ]
    return paged_df.select(*columns, shard.alias("shard")), uniform_depth


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add a `shard` column, replacing any existing one and preserving all other columns.

    Shard names are `h` plus the bit prefix, such as `h0110`, with overflow shards from `h0110-1`.
    """
    return _assign_hash_prefixes(documents, max_bytes)[0]


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> None:
    """Write one Parquet file per shard to `shards` and an index to `directory`, in a new folder."""
    sharded_df, depth = _assign_hash_prefixes(documents, max_bytes)
    # Hash partitioning on shard names would skew tasks, so use the prefix as the partition ID.
    prefix, page = (
        F.regexp_extract("shard", r"^h([01]*)-?(\d*)", group) for group in (1, 2)
    )
    partition_id = F.conv(F.rpad(prefix, max(depth, 1), "0"), 2, 10).cast("int")
    (
        sharded_df.repartitionById(
            2**depth, partition_id + F.coalesce(page.try_cast("int"), F.lit(0))
        )
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
        .parquet(f"{path}/shards", compression="zstd")
    )
    directory_df = (
        documents.sparkSession.read.schema(sharded_df.schema)
        .parquet(f"{path}/shards")
        .groupBy("shard")
        .agg(
            F.count("*").alias("shard_documents"),
            F.sum(_row_bytes()).alias("shard_bytes"),
        )
        .withColumn("prefix", F.regexp_extract("shard", "^h([01]*)", 1))
        .withColumn("depth", F.length("prefix"))
    )
    directory_df.write.parquet(f"{path}/directory")


def find_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Look up the rows for `doc_id`, using the directory to prune the read to a single bucket."""
    hash_bits = F.substring(F.bin(_hash_address()), 2, HASH_BITS)
    entries_df = (
        spark.read.parquet(f"{path}/directory")
        .withColumn("doc_id", F.lit(doc_id))
        .filter(hash_bits.startswith(F.col("prefix")))
    )
    in_bucket = F.col("shard").isin([entry.shard for entry in entries_df.collect()])
    return spark.read.parquet(f"{path}/shards").filter(
        in_bucket & (F.col("doc_id") == doc_id)
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 32 MiB of text and return the shard assignments."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = output_dir or create_scratch_dir(spark)
    write_shards(documents, path)

    schema = documents.select("doc_id", "text", F.lit("").alias("shard")).schema
    shards_df = spark.read.schema(schema).parquet(f"{path}/shards")
    directory_df = spark.read.parquet(f"{path}/directory")
    return (
        shards_df.select("doc_id", "shard", _row_bytes().alias("n_bytes"))
        .join(directory_df, "shard")
        .select(
            "doc_id",
            "shard",
            "prefix",
            "depth",
            "n_bytes",
            "shard_documents",
            "shard_bytes",
        )
    )
