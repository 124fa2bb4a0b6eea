"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared
piece lengths). Pieces are placed in descending order of length. Each is assigned to the sequence
that satisfies all three limits and leaves the smallest weighted norm of remaining capacity.

Documents are split only if they exceed the sequence length. A null text is treated as empty and
encodes to just the EOS token. Duplicate rows and rows with a duplicate or null `doc_id` are packed
as separate documents. Empty input produces no sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import flag_run_starts, iter_text_chunks
from tablewright.llm.tokenizing import ENCODER_CHUNK_BYTES, broadcast_encoder
from tablewright.sources.folders import get_shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
MAX_SEQUENCE_TOKENS = 1024
# Pieces are hash-partitioned into pools of about this size. Each pool is packed by one task.
PIECES_PER_POOL = 2**15
# Use smaller pools when pieces include their token ids, which take up to 4 KiB per piece.
PIECES_PER_POOL_WITH_IDS = 2**13


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a sequence, and the weights used to score its remaining capacity.

    `attention_share` is a fraction of the attention cost of one full-length piece. A piece that
    exceeds this limit by itself is placed in its own sequence.
    """

    tokens: int = MAX_SEQUENCE_TOKENS
    documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    eos_token_id: int = EOS_TOKEN_ID,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `max_tokens` tokens.

    Only a document's first piece may be shorter than `max_tokens`. Returns `doc_id`, `piece`,
    `start` (the offset within the document), `length`, and `ids` as a binary value of little-endian
    unsigned 32-bit integers. Other input columns are ignored.
    """
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_file, eos_token_id
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], ENCODER_CHUNK_BYTES):
                token_ids, offsets = get_encoder().encode(texts)
                n_pieces = -(-np.diff(offsets) // max_tokens)
                text_indices = np.repeat(np.arange(len(texts)), n_pieces)
                n_remaining = (
                    np.cumsum(n_pieces)[text_indices] - np.arange(len(text_indices)) - 1
                )
                boundaries = np.append(
                    0, offsets[text_indices + 1] - n_remaining * max_tokens
                )
                buffers = [
                    None,
                    pa.array(4 * boundaries, pa.int32()).buffers()[1],
                    pa.py_buffer(token_ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(text_indices),
                        "piece": (n_pieces[text_indices] - n_remaining - 1).astype(
                            np.int32
                        ),
                        "start": boundaries[:-1] - offsets[text_indices],
                        "length": np.diff(boundaries),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(text_indices), buffers
                        ),
                    }
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def vector_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to sequences by best fit, in input order.

    Returns, for each piece, the index of the first piece in its sequence and its own token offset
    within that sequence. Ties go to the earliest created sequence.
    """
    limits = np.array(
        [
            capacity.tokens,
            capacity.documents,
            capacity.attention_share * capacity.tokens**2,
        ],
        float,
    )
    scale = np.array(capacity.weights) / limits**2
    free_capacity = np.empty((3, len(lengths)))
    first_pieces, assignments, offsets = [], [], []
    for piece, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(free_capacity[0, : len(first_pieces)] >= length)
        residual = free_capacity.take(candidates, axis=1) - demand[:, None]
        fits = (residual[1] >= 0) & (residual[2] >= 0)
        if fits.any():
            sequence = candidates[np.where(fits, scale @ residual**2, np.inf).argmin()]
        else:
            sequence = len(first_pieces)
            free_capacity[:, sequence] = limits
            first_pieces.append(piece)
        assignments.append(first_pieces[sequence])
        offsets.append(capacity.tokens - free_capacity[0, sequence])
        free_capacity[:, sequence] -= demand
    return np.array(assignments, np.int64), np.array(offsets, np.int64)


def _partition_into_pools(
    pieces: DataFrame, capacity: SequenceCapacity, pool_pieces: int
) -> tuple[GroupedData, DataFrame]:
    """Return the short pieces grouped into pools, and the full-length pieces separately."""
    get_shared_dir(pieces.sparkSession)
    # Each piece starts in its own sequence. Checkpoint to keep these ids stable across retries.
    rows = (
        pieces.drop("sequence_id", "offset")
        .select(
            F.struct("*").alias("row"),
            F.coalesce("length", F.lit(0)).cast("long").alias("length"),
            F.monotonically_increasing_id().alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
        .checkpoint()
    )
    is_full = F.col("length") >= capacity.tokens
    n_pools = rows.filter(~is_full).count() // pool_pieces + 1
    pool_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_pools))
    return rows.filter(~is_full).withColumn("pool", pool_id).groupBy(
        "pool"
    ), rows.filter(is_full)


def _pack_pool(pool: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    pool = pool.sort_by([("length", "descending"), ("sequence_id", "ascending")])
    assignments, offsets = vector_best_fit(pool["length"].to_numpy(), capacity)
    return (
        pool.select(["row", "length"])
        .append_column("sequence_id", pool["sequence_id"].take(assignments))
        .append_column("offset", pa.array(offsets))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. `length` must not exceed `capacity.tokens`.

    Existing `sequence_id` and `offset` columns are overwritten, and all others are preserved.
    Full-length pieces skip the shuffle. Sequence ids are unique but not consecutive.
    """
    pools, full_pieces = _partition_into_pools(pieces, capacity, pool_pieces)
    packed = pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity), full_pieces.schema
    )
    return packed.unionByName(full_pieces).select("row.*", "sequence_id", "offset")


def pack_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL_WITH_IDS,
) -> DataFrame:
    """Pack the output of `tokenize_into_pieces` into training-ready sequences.

    Each sequence holds its concatenated `ids` plus each piece's document id, start offset in that
    document and length, which a trainer uses to build the attention mask. The task that packs a
    pool also concatenates its token ids, so they are shuffled at most once.
    """
    pools, full_pieces = _partition_into_pools(pieces, capacity, pool_pieces)
    metadata_fields = ["doc_id", "start", "length"]
    metadata_arrays = [
        F.array(f"row.{name}").alias(f"{name}s") for name in metadata_fields
    ]
    full_sequences = full_pieces.select("sequence_id", "row.ids", *metadata_arrays)

    def assemble_sequences(pool: pa.Table) -> pa.Table:
        sort_keys = [("sequence_id", "ascending"), ("offset", "ascending")]
        packed = _pack_pool(pool, capacity).sort_by(sort_keys)
        starts = np.flatnonzero(flag_run_starts(packed["sequence_id"].to_numpy()))
        offsets = np.append(starts, len(packed))
        rows = packed["row"].combine_chunks()
        token_ids = pc.binary_join(
            pa.ListArray.from_arrays(offsets, rows.field("ids")), b""
        )
        return pa.table(
            {"sequence_id": packed["sequence_id"].take(starts), "ids": token_ids}
            | {
                f"{name}s": pa.ListArray.from_arrays(offsets, rows.field(name))
                for name in metadata_fields
            }
        )

    return pools.applyInArrow(
        assemble_sequences, full_sequences.schema.toNullable()
    ).unionByName(full_sequences)


def build_packing_plan(
    documents: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Return each piece's sequence and offset, replacing its token ids with a CRC32 checksum."""
    pieces = tokenize_into_pieces(documents, max_tokens=capacity.tokens)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens and return the packing plan."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return build_packing_plan(documents)
