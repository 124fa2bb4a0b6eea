"""Encode texts as token ids in Spark tasks, caching the ids of each distinct word."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablewright.llm.text import utf8_bytes

ENCODER_CHUNK_BYTES = 2 * 2**20
# An encoder clears its cache once the cached words and their ids exceed this size.
REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 256

# UTF-8 lead bytes of the whitespace characters: ASCII, U+0085, U+00A0, U+1680, U+2000-U+205F
# and U+3000.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# A rare token that delimits the words batched into a single tokenizer call.
SEPARATOR = " ^"
PROBE_TEXT = "It's one, of the  first 1234 lines.\n\n And\tit's in a (café's) list... e.g. a,b ! "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against `$TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Common BPE tokenizers never merge across the space before a word, or between a letter and a
    following comma or period, so texts can be split at those boundaries and encoded word by word.
    If splitting changes the encoding of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(self.tokenizer.get_vocab_size() - 1, end_id)
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self._forget()

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.starts_word = np.ones(256, bool)
        self.starts_word[
            WHITESPACE_LEAD_BYTES + [t.content.encode()[0] for t in added_tokens]
        ] = False
        self.may_cut = not any(
            t.rstrip or set(t.content) & set(" ,.") for t in added_tokens
        )
        probe_ids, _ = self.encode(pa.array([PROBE_TEXT], pa.large_string()))
        if (
            probe_ids[:-1].tolist()
            != self.tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        ):
            self.may_cut = False
            self._forget()

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = self.starts_word[data[spaces + 1]]
            # Don't split at a trailing space: the byte after it belongs to the next text.
            is_boundary[offsets - 1] = False
            punct = np.flatnonzero((data == ord(",")) | (data == ord(".")))
            is_boundary[punct] = (data[punct - 1] >= ord("a")) & (
                data[punct - 1] <= ord("z")
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()

        word_ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = word_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        ids = np.insert(word_ids.flatten().to_numpy(), token_offsets[1:], self.end_id)
        return ids.astype("<u4", copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def _forget(self) -> None:
        self.words = pa.array([""], pa.large_string())
        self.ids = pa.array([[]], pa.list_(pa.uint32()))
        # Sorted word hashes and their cache rows. A trailing sentinel keeps searches in bounds.
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.rows = np.zeros(1, np.int32)

    def _ids_of(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing and caching any cache misses."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        strings = words.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(strings, categorize=False)
        hash_order = np.argsort(hashes)
        positions = np.empty(len(words), np.intp)
        positions[hash_order] = np.searchsorted(self.hashes, hashes[hash_order])
        rows = self.rows[positions]
        is_miss = pc.not_equal(self.words.take(rows), words).to_numpy(
            zero_copy_only=False
        )

        data, offsets = utf8_bytes(words)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        has_leading_space = data[offsets[:-1]] == ord(" ")
        can_join = self.may_cut & has_leading_space & self.starts_word[second_bytes]
        standalone = np.flatnonzero(is_miss & ~can_join)
        joinable = np.flatnonzero(is_miss & can_join)
        new_ids = [self._tokenize_each(strings[standalone].tolist())] + [
            self._tokenize_joined(
                strings[joinable[start : start + WORDS_PER_CALL]].tolist()
            )
            for start in range(0, len(joinable), WORDS_PER_CALL)
        ]

        misses = np.append(standalone, joinable)
        rows[misses] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, *new_ids])
        pa.default_memory_pool().release_unused()
        misses = hash_order[is_miss[hash_order]]
        self.hashes = np.insert(self.hashes, positions[misses], hashes[misses])
        self.rows = np.insert(self.rows, positions[misses], rows[misses])
        return self.ids.take(rows)

    def _tokenize_each(self, words: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self.ids.type)

    def _tokenize_joined(self, words: list[str]) -> pa.ListArray:
        """Tokenize words as one string for speed, or individually if any contains the separator."""
        text = SEPARATOR.join([*words, ""])
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        word_ends = (
            np.flatnonzero(ids == self.separator[0]) if len(self.separator) == 1 else []
        )
        if len(word_ends) != len(words):
            return self._tokenize_each(words)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a function that lazily creates one encoder per Python worker.

    Workers retain broadcast values across tasks, so the encoder's word cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            # Spark allocates one core per task, so the tokenizer must not start its own threads.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder
