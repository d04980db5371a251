"""Recompression (Jez, 2016) of word sequences, used to select an anchor symbol for each window.

Rounds alternate between run compression, which replaces each maximal run with a new symbol, and
pair compression, which merges adjacent symbols pseudo-randomly assigned to the round's left and
right alphabets. A symbol's name and alphabet are derived by hashing its contents, so all tasks
produce the same names without a shuffle per round.

Each symbol also tracks its context: the span of words that determined its creation. Those words
produce the same symbol wherever they occur, so identical windows contain the same interior symbols
and select the same anchor. Single words are symbols too, so every window has an anchor.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_WINDOW = 2048
_WINDOWS_PER_CHUNK = 2**17

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9


class Symbols(NamedTuple):
    """Symbols with a hash ``name``, a word span ``[start, end)`` and a context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the symbols at ``indices``."""
        return Symbols(*(field.take(indices) for field in self))

    def depend_on(self, indices: np.ndarray, other_indices: np.ndarray) -> None:
        """Extend the contexts at ``indices`` to include those at ``other_indices``."""
        np.minimum.at(self.low, indices, self.low[other_indices])
        np.maximum.at(self.high, indices, self.high[other_indices])


def find_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and occurrence id for the window starting at each word.

    An anchor depends only on its window, so very long texts are processed in overlapping chunks.
    """
    anchors = np.empty(len(word_hashes), np.uint64)
    occurrence_ids = np.empty(len(word_hashes), np.int64)
    for start in range(0, len(word_hashes), _WINDOWS_PER_CHUNK):
        chunk = slice(start, start + _WINDOWS_PER_CHUNK + window - 1)
        anchors[chunk], occurrence_ids[chunk] = _find_chunk_anchors(
            word_hashes[chunk], window
        )
        occurrence_ids[chunk] += start << 32
    return anchors, occurrence_ids


def _find_chunk_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the result of `find_window_anchors` for a single chunk.

    A symbol longer than a sixth of the window rarely repeats by chance with the same context.
    Among those, the one with the narrowest context is preferred, as it fits in the most windows.
    """
    symbols = Symbols(
        *map(np.concatenate, zip(*_interior_symbols(word_hashes, window)))
    )
    window_counts = window + 1 - (symbols.high - symbols.low)
    scores = (
        np.minimum(symbols.end - symbols.start, window // 6 + 1) * (window + 1)
        + window_counts
    )
    tiebreakers = (symbols.name >> np.uint64(54)).view(np.int64)
    priorities = (
        scores.astype(np.int64) << 42 | tiebreakers << 32 | np.arange(len(tiebreakers))
    )
    # Index windows by their end position here to avoid negative indices.
    max_priorities = _max_over_covering_ranges(
        symbols.high, window_counts, priorities, len(word_hashes) + window + 2
    )
    occurrence_ids = max_priorities[window : window + len(word_hashes)] & 0xFFFFFFFF
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    context_hashes = prefix_sums.take(symbols.high, mode="clip") - prefix_sums.take(
        symbols.low, mode="clip"
    )
    return (symbols.name + context_hashes)[occurrence_ids], occurrence_ids


def _interior_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each round's new symbols whose context fits within a window."""
    # Padding sits at index -1 and just past the last word, outside every window.
    word_hashes = np.pad(word_hashes, (0, 2))
    start = np.arange(-1, len(word_hashes) - 1, dtype=np.int32)
    symbols = Symbols(word_hashes[start], start, start + 1, start.copy(), start + 1)
    yield symbols.take(np.arange(1, len(start) - 1))
    # Each pair round makes symbols a third longer, so they exceed the window after these rounds.
    for round_index in range(2 * math.ceil(math.log(window, 4 / 3))):
        heads, tails = (
            _compress_pairs(symbols, round_index)
            if round_index % 2
            else _compress_runs(symbols, word_hashes)
        )
        yield symbols.take(heads[symbols.high[heads] - symbols.low[heads] <= window])
        if len(tails):
            symbols = symbols.take(np.delete(np.arange(len(symbols.name)), tails))


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run into its first symbol in place; return the head and tail indices."""
    first_words = word_hashes[symbols.start]
    last_words = word_hashes[symbols.end - 1]
    same_first = first_words[1:] == first_words[:-1]
    same_last = last_words[1:] == last_words[:-1]
    # One extra word of context is usually enough to distinguish a symbol from its neighbour.
    np.minimum(symbols.low[1:], symbols.start[1:] - 1, out=symbols.low[1:])
    np.maximum(symbols.high[:-1], symbols.end[:-1] + 1, out=symbols.high[:-1])
    right_dependent = np.flatnonzero(same_first)
    left_dependent = np.flatnonzero(same_last) + 1
    symbols.depend_on(right_dependent, right_dependent + 1)
    symbols.depend_on(left_dependent, left_dependent - 1)

    tails = (
        np.flatnonzero(same_first & same_last & (symbols.name[1:] == symbols.name[:-1]))
        + 1
    )
    is_new_run = np.diff(tails, prepend=-1) > 1
    heads = tails[is_new_run] - 1
    run_ids = np.cumsum(is_new_run) - 1
    repeat_counts = np.bincount(run_ids)
    symbols.depend_on(heads[run_ids], tails)
    symbols.name[heads] = _combine_hashes(
        symbols.name[heads], repeat_counts.astype(np.uint64)
    )
    symbols.end[heads] = symbols.end[heads + repeat_counts]
    return heads, tails


def _compress_pairs(
    symbols: Symbols, round_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each left-right pair into its left symbol in place; return the indices of both."""
    is_left = (symbols.name * np.uint64(pow(_GOLDEN, round_index, 2**64))).view(
        np.int64
    ) < 0
    neighbours = np.arange(-1, len(is_left) - 1) + 2 * is_left
    np.minimum(symbols.low, symbols.low.take(neighbours, mode="clip"), out=symbols.low)
    np.maximum(
        symbols.high, symbols.high.take(neighbours, mode="clip"), out=symbols.high
    )

    heads = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbols.name[heads] = _combine_hashes(symbols.name[heads], symbols.name[heads + 1])
    symbols.end[heads] = symbols.end[heads + 1]
    return heads, heads + 1


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first * np.uint64(_GOLDEN) + second
    combined = (combined ^ combined >> np.uint64(30)) * np.uint64(_SCRAMBLE)
    return combined ^ combined >> np.uint64(27)


def _max_over_covering_ranges(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each of ``size`` positions.

    Each range is stored as two overlapping power-of-two blocks, which are then repeatedly halved.
    """
    levels = np.frexp(lengths.astype(np.float32))[1] - 1
    maxima = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        block_size = 1 << level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        indices = np.flatnonzero(levels == level)
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(
            maxima, starts[indices] + lengths[indices] - block_size, values[indices]
        )
    return maxima
