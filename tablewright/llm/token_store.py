"""Store token ids in binary files with Elias-Fano encoded document boundaries.

A store is a directory of token files and a Parquet `manifest` that lists them in order. Tasks write
uniquely named files directly to shared storage, and only successful attempts are recorded in the
manifest, so a lost executor cannot corrupt a store. The file layout is little-endian:

    ids         concatenated token ids, 16 or 32 bits each, so a trainer can memory-map them
    boundaries  Elias-Fano: the start offset of each document, and the end offset of the last
    doc ids     Elias-Fano: the non-null document ids in ascending order
    footer      the sizes of these three sections, the bytes per id, and the magic bytes

A null text is stored as an empty text, which encodes to just the EOS token. Rows with a null
`doc_id` come first, and rows with a duplicate `doc_id` are all stored, ordered by text. Other
columns are ignored. A very long text is encoded whole and never split across files. Empty input
produces an empty store.
"""

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import flag_run_starts, iter_text_chunks
from tablewright.llm.tokenizing import ENCODER_CHUNK_BYTES, broadcast_encoder
from tablewright.operators.ordered import with_ordered_windows, running_sum
from tablewright.sources.folders import (
    to_arrow_uri,
    find_paths,
    create_scratch_dir,
    get_shared_dir,
)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Roll over to a new file after the chunk of documents that reaches either per-file limit.
TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**19
TOKENS_PER_READ = 2**20

MAGIC_BYTES = b"TOKENEF1"
FOOTER_FORMAT = "<QQQB8s"
FILE_METADATA_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


class EliasFano:
    """A non-decreasing sequence of `n` integers with range `u`, in `2 + log2(u / n)` bits each.

    The low bits of the values are bit-packed. The high bits are stored in unary: value `i` sets bit
    `high + i` of a bit vector. The `select(i)` operation finds that bit using the sampled position
    of every 256th set bit, so a lookup decodes only a small part of the vector.
    """

    HEADER = "<IqB"  # the number of values, the first value, and the low bits per value
    SAMPLE_RATE = 256

    def __init__(self, encoded: bytes):
        self.count, self.base, self.low_bits = struct.unpack_from(self.HEADER, encoded)
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(self.HEADER) :]
        sizes = [
            4 * -(-self.count // self.SAMPLE_RATE),
            -(-self.count * self.low_bits // 8),
        ]
        samples, self.lows, self.highs = np.split(body, np.cumsum(sizes))
        self.samples = samples.view("<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        """Encode sorted 64-bit integers."""
        count = len(values)
        if not count:
            return struct.pack(cls.HEADER, 0, 0, 0)
        relative_values = (values - values[0]).astype("<u8")
        low_bits = max((int(relative_values[-1]) // count).bit_length() - 1, 0)
        value_bytes = relative_values.view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        bit_positions = (relative_values >> np.uint64(low_bits)).astype(
            np.int64
        ) + np.arange(count)
        highs = np.zeros(bit_positions[-1] + 1, bool)
        highs[bit_positions] = True
        return b"".join(
            [
                struct.pack(cls.HEADER, count, values[0], low_bits),
                bit_positions[:: cls.SAMPLE_RATE].astype("<u4").tobytes(),
                np.packbits(lows, bitorder="little").tobytes(),
                np.packbits(highs, bitorder="little").tobytes(),
            ]
        )

    def select(self, start: int, end: int) -> np.ndarray:
        """Decode the values in the index range `[start, end)`."""
        if start >= end:
            return np.zeros(0, np.int64)
        sample, n_skipped = divmod(start, self.SAMPLE_RATE)
        next_sample = -(-end // self.SAMPLE_RATE)
        start_bit = int(self.samples[sample])
        end_bit = (
            self.samples[next_sample]
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        bit_positions = start_bit + np.flatnonzero(
            self._bits(self.highs, start_bit, int(end_bit))
        )
        highs = bit_positions[n_skipped : n_skipped + end - start] - np.arange(
            start, end
        )
        lows = self._bits(self.lows, start * self.low_bits, end * self.low_bits)
        lows = lows.reshape(end - start, self.low_bits) @ (
            1 << np.arange(self.low_bits)
        )
        return (highs << self.low_bits) + lows + self.base

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        index = range(self.count)[index]
        return int(self.select(index, index + 1)[0])

    @staticmethod
    def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
        return bits[start % 8 :][: stop - start]


class TokenFileReader:
    """Random-access reader for the documents in an open token file, indexed by position."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if len(footer) != footer_size or not footer.endswith(MAGIC_BYTES):
            raise ValueError("This is not a complete token file.")
        ids_size, bounds_size, doc_ids_size, self.id_bytes, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        self.file = file
        self.boundaries = EliasFano(file.read_at(bounds_size, ids_size))
        self.doc_ids = EliasFano(file.read_at(doc_ids_size, ids_size + bounds_size))
        self.n_documents = len(self.boundaries) - 1
        self.n_unnamed = self.n_documents - len(self.doc_ids)

    def locate(self, min_id: int, max_id: int) -> tuple[int, int]:
        """Return the positions `[start, end)` of the documents with ids in `[min_id, max_id]`."""
        start = bisect_left(self.doc_ids, min_id)
        end = bisect_right(self.doc_ids, max_id)
        return self.n_unnamed + start, self.n_unnamed + end

    def read(self, start: int, end: int, token_offset: int = 0) -> pa.RecordBatch:
        """Fetch the documents at positions `[start, end)` with a single file read."""
        bounds = self.boundaries.select(start, end + 1)
        start_byte, end_byte = (self.id_bytes * int(bound) for bound in bounds[[0, -1]])
        ids = np.frombuffer(
            self.file.read_at(end_byte - start_byte, start_byte), f"<u{self.id_bytes}"
        )
        offsets = pa.array(4 * (bounds - bounds[0]), pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4"))]
        doc_ids = pa.array(
            self.doc_ids.select(max(start - self.n_unnamed, 0), end - self.n_unnamed)
        )
        return pa.record_batch(
            {
                "doc_id": pa.concat_arrays(
                    [pa.nulls(end - start - len(doc_ids), pa.int64()), doc_ids]
                ),
                "start": token_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
            }
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = EOS_TOKEN_ID,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise each full text, append `end_id`, and write the tokens in `doc_id` order.

    `path` must not already contain a store. Executors access it through PyArrow file systems.
    """
    spark = documents.sparkSession
    get_shared_dir(spark)
    if find_paths(spark, f"{path}/manifest"):
        raise FileExistsError(
            f"{path} already holds a token store. Choose another folder."
        )
    uri = to_arrow_uri(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = (
            (batch["doc_id"][row_slice], texts)
            for batch in batches
            for row_slice, texts in iter_text_chunks(batch["text"], ENCODER_CHUNK_BYTES)
        )
        for file_index, first_chunk in enumerate(chunks):
            encoder = get_encoder()
            id_bytes = 2 if encoder.largest_id < 2**16 else 4
            file_name = (
                f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.bin"
            )
            file_system, store_dir = FileSystem.from_uri(uri)
            file_system.create_dir(store_dir)
            bounds = np.zeros(1, np.int64)
            doc_ids = np.zeros(0, np.int64)
            with file_system.open_output_stream(f"{store_dir}/{file_name}") as file:
                for chunk_doc_ids, texts in chain([first_chunk], chunks):
                    ids, offsets = encoder.encode(texts)
                    file.write(ids.astype(f"<u{id_bytes}").tobytes())
                    bounds = np.append(bounds, bounds[-1] + offsets[1:])
                    doc_ids = np.append(doc_ids, chunk_doc_ids.drop_null().to_numpy())
                    if bounds[-1] >= file_tokens or len(bounds) > DOCUMENTS_PER_FILE:
                        break
                indexes = [EliasFano.encode(bounds), EliasFano.encode(doc_ids)]
                footer = struct.pack(
                    FOOTER_FORMAT,
                    file.tell(),
                    *map(len, indexes),
                    id_bytes,
                    MAGIC_BYTES,
                )
                file.write(b"".join([*indexes, footer]))
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "number": [file_index],
                    "file": [file_name],
                    "first_doc_id": pa.array(
                        doc_ids[:1].tolist() or [None], pa.int64()
                    ),
                    "last_doc_id": pa.array(
                        doc_ids[-1:].tolist() or [None], pa.int64()
                    ),
                    "n_documents": [len(bounds) - 1],
                    "n_tokens": bounds[-1:],
                }
            )

    # Sort before tokenising: Spark samples the input of a sort, which would tokenise it twice.
    files = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumn("tie", F.left("text", F.lit(16)))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "text")
        .drop("tie")
        .mapInArrow(write_partition, f"part long, number long, {FILE_METADATA_SCHEMA}")
        .checkpoint()
    )
    manifest = (
        with_ordered_windows(files, [], ["part", "number"], end=running_sum("n_tokens"))
        .withColumn("start", F.col("end") - F.col("n_tokens"))
        .drop("part", "number", "end")
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    `ids` is a binary value of little-endian unsigned 32-bit integers. If `between` is given, only
    documents with a `doc_id` in that inclusive range are read.
    """
    uri = to_arrow_uri(spark, path)
    files = spark.read.schema(f"{FILE_METADATA_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    if between:
        min_id, max_id = between
        files = files.filter(
            (F.col("first_doc_id") <= max_id) & (F.col("last_doc_id") >= min_id)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, store_dir = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{store_dir}/{entry['file']}") as file:
                reader = TokenFileReader(file)
                start, end = (
                    reader.locate(*between) if between else (0, reader.n_documents)
                )
                batch_ids = reader.boundaries.select(start, end) // TOKENS_PER_READ
                batch_starts = (
                    start + np.flatnonzero(flag_run_starts(batch_ids))
                ).tolist()
                for batch_start, batch_end in zip(
                    batch_starts, [*batch_starts[1:], end]
                ):
                    yield reader.read(batch_start, batch_end, entry["start"])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return files.repartition(max(files.count(), 1)).mapInArrow(read_partition, schema)


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back and report each document's offset, length and checksum."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    store_path = f"{output_dir or create_scratch_dir(spark)}/tokens"
    write_token_store(documents, store_path)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
