"""Deduplicate substrings across documents using recompression.

A word is removed if it lies in a window of consecutive words that also occurs in a document with a
smaller `doc_id`. Windows are matched against the original input, not the deduplicated text.

Texts are parsed into a grammar whose runs and pairs have global fingerprints (see `recompression`).
Three Spark rounds then descend its levels, each shuffling fingerprints to find the shared ones:

1. Long symbols. A match with an earlier document directly confirms a long duplicate, such as a
   full copy, and the windows inside it are excluded from later rounds.
2. Anchors, the highest-level symbols within each remaining window. Anchors shared by multiple
   documents identify candidates for shorter duplicates.
3. The candidate windows at these anchors, verified by their full symbol sequences.

There are no false negatives, and a false positive requires a 96-bit fingerprint collision. Texts
are not shuffled as long as the matches fit in a broadcast; otherwise they are shuffled once.

A null text is treated as empty. A text shorter than one window keeps all its words, and a very long
text is parsed entirely in one task. Rows with the same `doc_id` are not deduplicated against each
other, and rows with a null `doc_id` are excluded from matching. Each input row produces one output
row, and additional input columns are ignored.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.recompression import (
    ANCHOR_BITS,
    find_long_symbols,
    find_window_anchors,
    fingerprint_windows,
)
from tablewright.llm.text import (
    WordBatch,
    covered_by_windows,
    flag_run_starts,
    split_words,
    iter_text_chunks,
)
from tablewright.sources.folders import get_shared_dir

# Maps a chunk's words and rows to the start positions of its symbols and their other columns.
Fingerprinter = Callable[
    [WordBatch, pa.RecordBatch], tuple[np.ndarray, dict[str, np.ndarray]]
]

WINDOW_WORDS = 13
# Word positions are encoded as bitmasks: a block number in the upper half of a long, and one bit
# for each of the block's 32 positions in the lower half.
MASK_BITS = 32
MAX_BROADCAST_BYTES = 64 * 2**20
# The most frequent fingerprints in a document sample are salted to avoid skew.
SAMPLED_DOCUMENTS = 2048
SPREAD_NAMES = 2**16

# DuckDB reference query for `passage_removals`. It enumerates every window and assumes unique ids.
PASSAGE_REMOVALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def _aggregate_position_masks(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate `start` positions into one row of `masks` per text."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("start") % MASK_BITS
    )
    return (
        positions.groupBy(*keys, F.floor(F.col("start") / MASK_BITS).alias("block"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy(*keys)
        .agg(
            F.collect_list(F.shiftleft("block", MASK_BITS) + F.col("bits")).alias(
                "masks"
            )
        )
    )


def _decode_position_masks(masks: pa.Array, words: WordBatch) -> np.ndarray:
    """Decode each text's bitmasks into word positions within the chunk."""
    values = masks.flatten().to_numpy()
    text_indices = pc.list_parent_indices(masks).to_numpy()
    bits = np.unpackbits(values.astype("<u4").view(np.uint8), bitorder="little")
    mask_indices, bit_indices = np.divmod(np.flatnonzero(bits), MASK_BITS)
    return (
        words.offsets[text_indices[mask_indices]]
        + (values[mask_indices] >> MASK_BITS) * MASK_BITS
        + bit_indices
    )


def _flag_windows_in_spans(spans: pa.Array, words: WordBatch, width: int) -> np.ndarray:
    """Flag the starts of `width`-word windows inside a span (start and length packed in a long)."""
    starts, lengths = np.divmod(spans.flatten().to_numpy(), 2**32)
    starts = starts + words.offsets[pc.list_parent_indices(spans).to_numpy()]
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.codes) + 1)
        for positions in (starts, starts + lengths - width + 1)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _fingerprint_long_symbols(
    width: int, words: WordBatch, rows: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    hashes = words.hashes()
    starts, ends, fingerprints = find_long_symbols(hashes, words.offsets, width)
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes)).view(np.int64)
    checksums = prefix_sums[ends] - prefix_sums[starts]
    return starts, {
        "length": ends - starts,
        "check": checksums,
        "name": fingerprints.view(np.int64),
    }


def _find_uncovered_windows(
    width: int, words: WordBatch, rows: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the word hashes and the starts and anchors of windows not inside a long duplicate.

    The last array flags the first window in each run of windows with the same anchor.
    """
    hashes = words.hashes()
    starts = words.window_starts(width)
    if "spans" in rows.column_names:
        starts = starts[~_flag_windows_in_spans(rows["spans"], words, width)[starts]]
    anchors = find_window_anchors(hashes, width)[starts]
    return (
        hashes,
        starts,
        anchors,
        flag_run_starts(anchors) | flag_run_starts(words.owners[starts]),
    )


def _fingerprint_anchors(
    width: int, words: WordBatch, rows: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    _, starts, anchors, is_run_start = _find_uncovered_windows(width, words, rows)
    # Shift the anchor into the high bits so it is adjacent to `start` in a shuffled row. One run of
    # varying bytes compresses better than two.
    return starts[is_run_start], {"name": anchors[is_run_start] << (64 - ANCHOR_BITS)}


def _fingerprint_windows(
    width: int, words: WordBatch, rows: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    hashes, starts, anchors, is_run_start = _find_uncovered_windows(width, words, rows)
    if "masks" in rows.column_names:
        is_masked = np.zeros(len(hashes), bool)
        is_masked[_decode_position_masks(rows["masks"], words)] = True
        is_candidate = is_masked[starts[is_run_start]][np.cumsum(is_run_start) - 1]
        starts = starts[is_candidate]
        anchors = anchors[is_candidate]
    fingerprints = fingerprint_windows(hashes, starts, width)
    return starts, {"check": anchors << 32, "name": fingerprints.view(np.int64)}


def _extract_symbols(
    texts: DataFrame, keys: list[str], namer: Fingerprinter, columns: list[str]
) -> DataFrame:
    """Return one row per symbol found by `namer`, with its `columns`, `start` and text's keys."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk_texts in iter_text_chunks(batch["text"]):
                words, rows = split_words(chunk_texts), batch[row_slice]
                starts, symbol_columns = namer(words, rows)
                text_indices = words.owners[starts]
                symbol_columns["start"] = (starts - words.offsets[text_indices]).astype(
                    np.int32
                )
                yield pa.record_batch(
                    symbol_columns | {key: rows[key].take(text_indices) for key in keys}
                )

    fields = [
        *(f"`{name}` long" for name in columns),
        "start int",
        *(f"{k} long" for k in keys),
    ]
    return texts.mapInArrow(fingerprint_partition, ", ".join(fields))


def _flag_duplicate_symbols(
    symbols: DataFrame, sampled_symbols: DataFrame | None
) -> DataFrame:
    """Flag symbols that occur in another document (`shares`) or an earlier one (`repeats`).

    For a hot key, the smallest `doc_id` in the sample determines both flags for all later documents.
    Those rows need not be colocated, so they are salted by document to avoid skew.
    """
    key_columns = [column for column in ("check", "name") if column in symbols.columns]
    # `is_later` is null unless the fingerprint is a hot key.
    doc_id = F.col("doc_id")
    is_later = F.lit(None).cast("boolean")
    if sampled_symbols is not None:
        hot_keys = (
            sampled_symbols.groupBy(*key_columns)
            .agg(F.min(doc_id).alias("holder"), F.count("*").alias("n"))
            .filter(F.col("n") > 1)
            .orderBy(F.desc("n"))
            .limit(SPREAD_NAMES)
            .drop("n")
            .checkpoint()
        )
        is_later = F.col("is_later")
        symbols = (
            symbols.join(F.broadcast(hot_keys), key_columns, "left")
            .withColumn("is_later", F.col("holder") < doc_id)
            .withColumn(
                "name", F.when(is_later, F.xxhash64(doc_id)).otherwise(F.col("name"))
            )
            .select(*symbols.columns, "is_later")
        )
    min_id, max_id = (
        agg_func(doc_id).over(Window.partitionBy(*key_columns))
        for agg_func in (F.min, F.max)
    )
    return symbols.withColumns(
        {
            "shares": is_later.isNotNull() | (min_id < max_id),
            "repeats": is_later | (min_id < doc_id),
        }
    )


def _find_repeats(texts: DataFrame, width: int) -> DataFrame:
    """Add `spans` for each text's long duplicates and `masks` for its other duplicate windows."""
    spark = texts.sparkSession
    n_ids, n_texts = (
        texts.groupBy("doc_id").count().agg(F.count("*"), F.sum("count")).first()
    )
    keys, sample = ["doc_id"], None
    if n_ids < (n_texts or 0):
        keys, texts = [*keys, "variant"], texts.withColumn(
            "variant", F.xxhash64("text")
        )
    sample_size = max(
        SAMPLED_DOCUMENTS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if sample_size < (n_texts or 0):
        sample = texts.sample(sample_size / n_texts, seed=0).checkpoint()

    def match_symbols(
        candidates: DataFrame, namer: Callable, *columns: str
    ) -> DataFrame:
        extract = partial(
            _extract_symbols, keys=keys, namer=partial(namer, width), columns=columns
        )
        return _flag_duplicate_symbols(
            extract(candidates), None if sample is None else extract(sample)
        )

    join_strategy = "broadcast"

    def add_join_hint(matches: DataFrame) -> DataFrame:
        """Broadcast until a result is too large, then use hash joins that share one text shuffle."""
        nonlocal join_strategy
        if join_strategy == "broadcast":
            matches = matches.checkpoint()
            (n_bytes,) = matches.agg(
                F.sum(64 + 8 * F.size(matches.columns[-1]).cast("long"))
            ).first()
            join_strategy = (
                join_strategy
                if (n_bytes or 0) <= MAX_BROADCAST_BYTES
                else "shuffle_hash"
            )
        return matches.hint(join_strategy)

    is_shared, is_duplicate = F.col("shares"), F.col("repeats")
    long_duplicates = match_symbols(
        texts, _fingerprint_long_symbols, "length", "check", "name"
    ).filter(is_duplicate)
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")
    spans = long_duplicates.groupBy(*keys).agg(
        F.collect_set(packed_span).alias("spans")
    )
    texts = texts.join(add_join_hint(spans), keys, "left")

    shared_anchors = _aggregate_position_masks(
        match_symbols(texts, _fingerprint_anchors, "name").filter(is_shared), keys
    )
    candidates = texts.join(add_join_hint(shared_anchors), keys)
    duplicate_windows = match_symbols(
        candidates, _fingerprint_windows, "check", "name"
    ).filter(is_duplicate)
    return texts.join(
        add_join_hint(_aggregate_position_masks(duplicate_windows, keys)), keys, "left"
    ).drop("variant")


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, deduplicated `text` and `removed_spans` per row.

    The remaining words are joined by single spaces. Each span is a half-open range
    `[start, end)` of word positions.
    """
    get_shared_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    has_id = F.isnotnull("doc_id")
    # Cast only if needed: a redundant cast stays in just one plan branch, causing an extra shuffle.
    if rows.dtypes[0][1] != "bigint":
        rows = rows.withColumn("doc_id", F.col("doc_id").cast("long"))
    annotated = _find_repeats(rows.filter(has_id), window_words)
    annotated = annotated.unionByName(rows.filter(~has_id), allowMissingColumns=True)

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                words = split_words(texts)
                starts = _decode_position_masks(batch["masks"][row_slice], words)
                is_removed = covered_by_windows(starts, window_words, len(words.codes))
                is_removed |= _flag_windows_in_spans(
                    batch["spans"][row_slice], words, 1
                )
                removed = np.flatnonzero(is_removed)
                removed_before = np.searchsorted(removed, words.offsets)
                remaining_words = pa.LargeListArray.from_arrays(
                    words.offsets - removed_before,
                    words.vocabulary.take(words.codes[~is_removed]),
                )

                text_indices = words.owners[removed]
                run_starts = np.flatnonzero(
                    flag_run_starts(removed - np.arange(len(removed)) + text_indices)
                )
                span_starts = (
                    removed[run_starts] - words.offsets[text_indices[run_starts]]
                )
                spans = pa.StructArray.from_arrays(
                    [
                        span_starts,
                        span_starts + np.diff(run_starts, append=len(removed)),
                    ],
                    ["start", "end"],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_words": np.diff(words.offsets),
                        "n_removed": np.diff(removed_before),
                        "text": pc.binary_join(
                            remaining_words, pa.scalar(" ", texts.type)
                        ).cast(pa.string()),
                        "removed_spans": pa.ListArray.from_arrays(
                            np.searchsorted(run_starts, removed_before), spans
                        ),
                    }
                )

    schema = (
        "doc_id long, n_words long, n_removed long, text string, "
        "removed_spans array<struct<start: long, end: long>>"
    )
    return annotated.mapInArrow(deduplicate_partition, schema)


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word window found in an earlier document, and hash the remaining text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
