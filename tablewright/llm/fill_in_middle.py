"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling.

Each text is split at two random positions into prefix, middle and suffix, and the middle is moved
to the end (Bavarian et al., 2022). Sentinels mark the parts, in one of two orders:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

Randomness is derived from the SHA-256 of the seed and the `doc_id`, so splits are reproducible
across retries, reruns and engines. Arrow kernels process one chunk of complete texts at a time, so
a task's memory usage scales with its longest text. No shuffle is required.

A null text is treated as empty, and invalid UTF-8 is replaced by U+FFFD. Texts that are empty or
already contain a sentinel are not transformed. If the two split points coincide, the middle is
empty. Rows with the same `doc_id` get the same random values, as do all rows with a null `doc_id`.
Each input row produces one output row.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.columns import unpack_row
from tablewright.llm.text import iter_text_chunks

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Texts are only split at unit boundaries. Each pattern matches UTF-8 bytes and covers the full text.
# A word includes its leading whitespace, and trailing whitespace forms a separate unit.
UNIT_REGEXES = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"[^\x80-\xBF][\x80-\xBF]*",
}
# This byte never occurs in valid UTF-8.
_UNIT_DELIMITER = b"\xff"

_RESULT_SCHEMA = "text string, n_units long, prefix_chars long, middle_chars long"

# DuckDB SQL equivalent of `infilling_digests`.
INFILLING_DIGESTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256(concat('42:', doc_id)) AS digest
    FROM documents
), drawn AS (
    SELECT doc_id, body,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           [('0x' || digest[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM texts
), cut AS (
    SELECT *, len(units) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(units[1 : low], ''), '') AS prefix,
           coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1 : n], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""


@dataclass(frozen=True)
class InfillingSettings:
    """Configuration for the FIM sampling rates, split unit and sentinel tokens."""

    # Percentage of texts to transform, and the percentage of those that use the SPM order.
    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    # Tokens inserted before the prefix, suffix and middle, respectively.
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 42

    def __post_init__(self):
        if self.unit not in UNIT_REGEXES:
            raise ValueError(f"The unit must be one of {', '.join(UNIT_REGEXES)}.")
        has_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            right.startswith(left[offset:])
            for left, right in product(self.sentinels, repeat=2)
            for offset in range(1, len(left))
        )
        if has_substring or has_overlap:
            raise ValueError(
                "Sentinels must not overlap, or a text could not be restored."
            )


def _split_units(texts: pa.LargeStringArray, unit: str) -> pa.ListArray:
    """Split each text into a list of units as bytes, with one trailing empty element."""
    delimited = pc.replace_substring_regex(
        texts.cast(pa.large_binary()), UNIT_REGEXES[unit], rb"\0" + _UNIT_DELIMITER
    )
    return pc.split_pattern(delimited, _UNIT_DELIMITER)


def _extract_fim_parts(
    units: pa.ListArray, low: pa.Array, high: pa.Array
) -> list[pa.Array]:
    """Return the prefixes, middles and suffixes from splitting after `low` and `high` units."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    flat_indices = pc.cumulative_sum(pa.repeat(1, len(flat_units)), start=-1)
    unit_indices = pc.subtract(flat_indices, pc.take(units.offsets, parent_indices))
    in_prefix = pc.less(unit_indices, pc.take(low, parent_indices))
    in_suffix = pc.greater_equal(unit_indices, pc.take(high, parent_indices))
    masks_and_counts = [
        (in_prefix, low),
        (pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low)),
        (in_suffix, pc.subtract(pc.list_value_length(units), high)),
    ]
    parts = []
    for mask, counts in masks_and_counts:
        offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(counts)])
        part_units = pa.LargeListArray.from_arrays(offsets, pc.filter(flat_units, mask))
        parts.append(
            pc.binary_join(part_units, pa.scalar(b"", flat_units.type)).cast(
                pa.large_string()
            )
        )
    return parts


def _apply_fim_to_chunk(
    texts: pa.LargeStringArray,
    forms: pa.Array,
    hashes: list[pa.Array],
    settings: InfillingSettings,
) -> pa.StructArray:
    """Split each text at two positions derived from `hashes` and reorder the parts by its form."""
    units = _split_units(texts, settings.unit)
    n_positions = pc.list_value_length(units).cast(pa.int64())
    splits = [
        pc.subtract(h, pc.multiply(pc.divide(h, n_positions), n_positions))
        for h in hashes
    ]
    prefix, middle, suffix = _extract_fim_parts(
        units, pc.min_element_wise(*splits), pc.max_element_wise(*splits)
    )

    p, s, m, separator = (
        pa.scalar(token, texts.type) for token in (*settings.sentinels, "")
    )
    outputs = pc.case_when(
        pc.make_struct(pc.equal(forms, PSM), pc.equal(forms, SPM)),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, separator),
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, separator),
        texts,
    )
    is_plain = pc.equal(forms, PLAIN)
    return pc.make_struct(
        outputs.cast(pa.string()),
        pc.subtract(n_positions, 1),
        pc.if_else(is_plain, None, pc.utf8_length(prefix)),
        pc.if_else(is_plain, None, pc.utf8_length(middle)),
        field_names=["text", "n_units", "prefix_chars", "middle_chars"],
    )


def fill_in_middle(
    documents: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Apply the FIM transformation to `text` and add metadata columns.

    Adds `n_units`, `form`, and the prefix and middle lengths in code points as `prefix_chars` and
    `middle_chars`, which are null for plain texts. Existing columns with those names are
    overwritten, and all other columns are passed through.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def apply_fim(
        texts: pa.Array, forms: pa.Array, hash1: pa.Array, hash2: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _apply_fim_to_chunk(
                    chunk, forms[rows], [hash1[rows], hash2[rows]], settings
                )
                for rows, chunk in iter_text_chunks(texts)
            ]
        )

    doc_id_str = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    df = documents.select(
        F.struct("*").alias("row"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        F.sha2(F.concat(F.lit(f"{settings.seed}:"), doc_id_str), 256).alias("digest"),
    )
    split_hash1, split_hash2, sample_hash, order_hash = (
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    )
    text = F.col("text")
    has_sentinel = reduce(lambda a, b: a | b, map(text.contains, settings.sentinels))
    form = (
        F.when(
            (text == "") | (sample_hash % 100 >= settings.percent) | has_sentinel, PLAIN
        )
        .when(order_hash % 100 < settings.spm_percent, SPM)
        .otherwise(PSM)
    )
    df = df.withColumn("form", form)
    df = df.withColumn("result", apply_fim("text", "form", split_hash1, split_hash2))
    new_columns = {
        "text": F.col("result.text"),
        "n_units": F.col("result.n_units"),
        "form": F.col("form"),
        "prefix_chars": F.col("result.prefix_chars"),
        "middle_chars": F.col("result.middle_chars"),
    }
    return unpack_row(df, new_columns)


def restore_text(
    output: Column, form: Column, settings: InfillingSettings = InfillingSettings()
) -> Column:
    """Reconstruct the original text from the output and form produced by `fill_in_middle`."""
    p, s, m = settings.sentinels
    context = F.substring_index(output, m, 1)
    middle = F.substring_index(output, m, -1)
    # In both orders, a part extends from its sentinel to the other one or to the end of the context.
    prefix = F.substring_index(F.substring_index(context, p, -1), s, 1)
    suffix = F.substring_index(F.substring_index(context, s, -1), p, 1)
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply word-level FIM to half of the documents and hash each output and its restored text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fill_in_middle(documents.select("doc_id", "text")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
