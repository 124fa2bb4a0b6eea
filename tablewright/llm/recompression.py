"""Recompression (Jeż, 2015): a grammar that maps identical passages to identical symbols.

Words are the terminal symbols. Each round replaces a run of one symbol, or a pair of a "left" and a
"right" run, with a new symbol. A symbol is identified by a hash of its children, and that hash
determines its side. Symbol IDs are therefore global: every task builds part of the same grammar.

Whether the boundary between two symbols survives a round depends only on those two symbols. Every
occurrence of a passage thus parses to the same symbols, except for a few at each end of each level.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from tablewright.functions.hashing import splitmix64
from tablewright.llm.text import flag_run_starts

ANCHOR_BITS = 48
# Growth factor between consecutive length classes of long symbols.
LENGTH_STEP = 4

_OUT_OF_RANGE_SENTINEL = 2**40


class RecompressionLevel(NamedTuple):
    """A round's symbols and its surviving boundary positions (`seams`), including both ends."""

    symbols: np.ndarray
    run_ends: np.ndarray
    seams: np.ndarray

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans with no surviving boundary inside, each being a run or a pair of runs."""
        first_run_lengths = np.minimum(self.run_ends[starts], ends) - starts
        packed_lengths = ((ends - starts) << 32 | first_run_lengths).view(np.uint64)
        return splitmix64(
            splitmix64(self.symbols[starts] + packed_lengths) + self.symbols[ends - 1]
        )


def recompress(
    symbols: np.ndarray, breaks: np.ndarray | None = None
) -> Iterator[RecompressionLevel]:
    """Yield grammar levels over word hashes indefinitely, never merging across `breaks`."""
    while True:
        is_run_start = flag_run_starts(symbols)
        is_left = (symbols & np.uint64(1)).astype(bool)
        run_offsets = np.append(np.flatnonzero(is_run_start), len(symbols))
        is_boundary = np.append(is_run_start, True)
        is_boundary[1:-1] &= is_left[1:] | ~is_left[:-1]
        if breaks is not None:
            is_boundary[breaks] = True
        level = RecompressionLevel(
            symbols,
            np.repeat(run_offsets[1:], np.diff(run_offsets)),
            np.flatnonzero(is_boundary),
        )
        yield level
        symbols = level.names(level.seams[:-1], level.seams[1:])
        if breaks is not None:
            breaks = np.searchsorted(level.seams, breaks)


def find_long_symbols(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return start and end word offsets and hashes of long symbols in the texts between `offsets`.

    A symbol qualifies if it spans a whole text of at least `width` words, or if it is the lowest on
    its path up the parse tree to reach 4, 16, 64... times that length.
    """
    thresholds = width * LENGTH_STEP ** np.arange(1, 16)
    positions = np.arange(len(words) + 1)
    length_classes = np.zeros(len(words), np.intp)
    results = []
    is_break = np.zeros(len(positions), bool)
    is_break[offsets] = True
    for symbols, _, boundaries in recompress(words, offsets):
        lengths = np.diff(positions)
        is_whole_text = is_break[:-1] & is_break[1:]
        long_idx = np.flatnonzero(lengths >= width)
        new_classes = np.where(
            is_whole_text[long_idx],
            len(thresholds),
            np.searchsorted(thresholds, lengths[long_idx], "right"),
        )
        selected_idx, length_classes[long_idx] = (
            long_idx[new_classes > length_classes[long_idx]],
            new_classes,
        )
        results.append(
            (
                positions[selected_idx],
                positions[selected_idx + 1],
                symbols[selected_idx],
            )
        )
        if is_whole_text.all():
            return [np.concatenate(column) for column in zip(*results)]
        positions = positions[boundaries]
        is_break = is_break[boundaries]
        length_classes = np.maximum(
            length_classes[boundaries[:-1]], length_classes[boundaries[1:] - 1]
        )


def fingerprint_windows(
    words: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Fingerprint the windows at `window_starts` by their symbols, so only identical ones match.

    At each level, the prefix and suffix outside a window's outermost surviving boundaries are
    hashed into its fingerprint, and the symbols between them carry over to the next level. Across
    all levels, these prefixes and suffixes cover the whole window.
    """
    fingerprints = np.zeros(len(window_starts), np.uint64)
    window_idx = np.arange(len(window_starts))
    starts = window_starts
    ends = window_starts + width
    for level in recompress(words):
        if not len(window_idx):
            return fingerprints
        parents = np.repeat(np.arange(len(level.seams) - 1), np.diff(level.seams))
        first_boundary = parents[starts] + 1
        last_boundary = parents[ends - 1]
        prefix_hash = level.names(starts, np.minimum(level.seams[first_boundary], ends))
        suffix_hash = level.names(np.maximum(level.seams[last_boundary], starts), ends)
        fingerprints[window_idx] = splitmix64(
            splitmix64(fingerprints[window_idx] + prefix_hash) + suffix_hash
        )
        active = np.flatnonzero(first_boundary < last_boundary)
        window_idx = window_idx[active]
        starts = first_boundary[active]
        ends = last_boundary[active]


def find_window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor hash per window, from the highest-level symbols its own words determine.

    An anchor is a boundary, hashed from the symbols it depends on, so adjacent windows tend to
    share one. Each window takes the minimum hash among the last level's boundaries whose context
    lies within it, falling back to the previous level. A window with neither, such as a run of one
    word, uses its own fingerprint.
    """
    # About 3/4 of the boundaries survive each round, so after r rounds a boundary depends on about
    # 6 * ((4/3)^r - 1) words. Choose r so that this is two thirds of a window.
    n_rounds = max(int(np.log(1 + width / 9) / np.log(4 / 3)), 1)
    shift_bits = np.uint64(64 - ANCHOR_BITS)
    unset = 2 << ANCHOR_BITS
    anchors = np.full(max(len(words) - width + 1, 0), unset)
    starts = ends = np.arange(len(words) + 1)
    hashes = np.zeros(len(words) + 1, np.uint64)
    for round_num, (symbols, _, boundaries) in enumerate(
        islice(recompress(words), n_rounds), 1
    ):
        prev_idx = boundaries[1:-1] - 1
        next_idx = boundaries[1:-1] + 1
        starts, ends = starts[prev_idx], ends[next_idx]
        left_hashes = splitmix64(hashes[prev_idx] + symbols[prev_idx])
        hashes = splitmix64(
            splitmix64(left_hashes + symbols[prev_idx + 1]) + hashes[next_idx]
        )
        if round_num >= n_rounds - 1:
            first_window = (ends - width).clip(0)
            last_window = starts.clip(max=len(anchors) - 1)
            counts = (last_window - first_window + 1).clip(0)
            window_idx = np.arange(counts.sum()) + np.repeat(
                last_window + 1 - np.cumsum(counts), counts
            )
            ranks = (hashes >> shift_bits).astype(np.int64) + (
                (n_rounds - round_num) << ANCHOR_BITS
            )
            np.minimum.at(anchors, window_idx, np.repeat(ranks, counts))
        # The outer boundaries might not survive in a longer text, so no window may depend on them.
        starts = np.r_[-_OUT_OF_RANGE_SENTINEL, starts, -_OUT_OF_RANGE_SENTINEL]
        ends = np.r_[_OUT_OF_RANGE_SENTINEL, ends, _OUT_OF_RANGE_SENTINEL]
        hashes = np.pad(hashes, 1)
    unanchored = np.flatnonzero(anchors == unset)
    window_words = words[(unanchored[:, None] + np.arange(width)).ravel()]
    anchors[unanchored] = (
        fingerprint_windows(window_words, np.arange(len(unanchored)) * width, width)
        >> shift_bits
    )
    return anchors & (2**ANCHOR_BITS - 1)
