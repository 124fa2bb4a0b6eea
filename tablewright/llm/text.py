"""Vectorised text kernels that the operators run inside their tasks.

They work on a chunk of texts at a time, as flat NumPy arrays, so a task's memory follows the
chunk size or its longest text. A word is a run of characters other than ASCII white space.
"""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.functions.hashing import splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2**20

CHARACTER_CLASSES = range(9)
LETTER, CAPITAL, DIGIT, BLANK, LINE_FEED, SYMBOL, EMPHASIS, PUNCTUATION, OTHER = (
    CHARACTER_CLASSES
)


class WordBatch(NamedTuple):
    """The words of a chunk of texts, laid end to end."""

    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # per word, its index in the vocabulary
    owners: np.ndarray  # per word, the index of its text
    offsets: np.ndarray  # where each text's words begin, and where the last text's end

    def hashes(self) -> np.ndarray:
        """Per word, a 64-bit hash that is the same in every task."""
        spellings = self.vocabulary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(spellings, categorize=False)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """The positions at which `width` consecutive words of one text begin."""
        ends = np.arange(len(self.codes)) + width
        return np.flatnonzero(ends <= self.offsets[1:][self.owners])


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Cut a column into runs of whole texts of about `max_bytes`, with nulls made empty.

    Each run comes with the slice of rows that it covers.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    firsts = np.flatnonzero(
        flag_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    ).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(texts)]):
        yield slice(first, end), texts[first:end].cast(pa.large_string()).fill_null("")


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without a copy, and the offsets at which the texts begin and end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    pieces = parts.flatten()
    is_word = pc.greater(pc.binary_length(pieces), 0)
    encoded = pieces.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    offsets = np.searchsorted(owners, np.arange(len(texts) + 1))
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), owners, offsets)


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first element and every one that differs from the one before."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive unsigned values, by the position of the first."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes += values[step : step + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def covered_by_windows(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Flag those of `size` positions that lie in a window beginning at one of `starts`."""
    opened = np.bincount(starts, minlength=size + 1)
    closed = np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(opened - closed)[:size] > 0


def map_characters(
    texts: pa.Array, rule: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Turn every character into a number, asking `rule` once per distinct character.

    Also returns the offsets at which the texts begin and end.
    """
    joined = utf8_bytes(texts)[0].tobytes().decode()
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    table = np.bincount(points).astype(np.uint32)
    present = np.flatnonzero(table)
    table[present] = [rule(chr(point)) for point in present]
    return table[points], np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))


def _classify_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return LINE_FEED if character == "\n" else BLANK
    if character in "#*$%&|<>":
        return SYMBOL
    if character in "!?":
        return EMPHASIS
    category = unicodedata.category(character)
    if category == "Lu":
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], OTHER
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """A row per text that counts its characters in each of the `CHARACTER_CLASSES`."""
    classes, offsets = map_characters(texts, _classify_character)
    width = len(CHARACTER_CLASSES)
    cells = np.repeat(np.arange(len(texts)) * width, np.diff(offsets)) + classes
    return np.bincount(cells, minlength=len(texts) * width).reshape(-1, width)


def count_repeated_words(words: WordBatch, width: int) -> np.ndarray:
    """Per text, the words inside windows of `width` words that it holds twice or more."""
    starts = words.window_starts(width)
    n_texts = len(words.offsets) - 1
    keys = window_hashes(splitmix64(words.codes), width)[starts]
    keys += splitmix64(np.arange(n_texts))[words.owners[starts]]
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated = starts[np.bincount(codes)[codes] > 1]
    is_covered = covered_by_windows(repeated, width, len(words.codes))
    return np.bincount(words.owners[is_covered], minlength=n_texts)


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of the same text."""
    parts = pc.split_pattern(texts, "\n")
    lines = parts.flatten()
    has_word = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    owners = pc.list_parent_indices(parts).filter(has_word).to_numpy()
    codes = lines.dictionary_encode().indices.filter(has_word).to_numpy()
    cells = np.sort(owners * len(lines) + codes)
    return np.bincount(
        cells[~flag_run_starts(cells)] // len(lines), minlength=len(texts)
    )
