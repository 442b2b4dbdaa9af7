"""Suffix and longest common prefix (LCP) arrays for a bounded text shard, built within a task."""

import numpy as np

from linkweave.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)


def with_sentinels(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique sentinel to each string so that matches cannot cross string boundaries.

    Sentinels sort before all other symbols. Returns the updated symbols and string offsets.
    """
    string_ids = np.arange(len(offsets))
    terminated = np.insert(
        symbols.astype(np.int64) + string_ids[-1], offsets[1:], string_ids[:-1]
    )
    return terminated, offsets + string_ids


def build_suffix_array(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, re-sorting only the tied suffixes in each pass.

    Returns the suffix array and each suffix's rank. If ``depth`` is set, only the first ``depth``
    symbols are compared, and suffixes that share that prefix have the same rank.
    """
    size = len(symbols)
    depth = depth or size
    bits_per_symbol = int(symbols.max() + 1).bit_length()
    prefix_length = min(62 // bits_per_symbol, depth, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:] + 1

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while True:
        key_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        if not len(slots) or prefix_length >= depth:
            return suffix_array, ranks[:-1]
        step = min(prefix_length, depth - prefix_length)
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + step, size)]
        prefix_length += step


def build_bounded_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, n_sentinels: int, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). Level ``k``
    extends suffix array intervals backwards to strings of ``k + 1`` symbols. The first interval
    to end at a row sets that row's LCP to ``k``, and only those intervals are extended further.
    Rows not reached by any level below ``max_lcp`` have an LCP of at least ``max_lcp``.
    """
    bwt = _BurrowsWheeler(np.maximum(symbols[suffix_array - 1] - n_sentinels + 1, 0))
    lcp = np.full(len(suffix_array) + 1, max_lcp, np.int32)
    lows, widths = runs(symbols[suffix_array])
    highs = lows + widths
    lcp[0] = lcp[highs] = 0
    for level in range(1, max_lcp):
        lows, highs = bwt.extend(lows, highs)
        is_new = lcp[highs] == max_lcp
        lows, highs = lows[is_new], highs[is_new]
        if not len(highs):
            break
        lcp[highs] = level
    return lcp[:-1]


class _BurrowsWheeler:
    """A run-length encoded Burrows-Wheeler transform: the symbol preceding each sorted suffix."""

    def __init__(self, bwt: np.ndarray):
        self._starts, lengths = runs(bwt)
        self._ends = self._starts + lengths
        self._run_at = lengths_to_segment_ids(lengths)
        symbols = bwt[self._starts].astype(np.min_scalar_type(bwt.max()))
        symbol_order = np.argsort(symbols, kind="stable")
        is_first = changes(symbols[symbol_order])
        self._shift, self._previous, self._next = np.empty((3, len(lengths)), np.int32)
        self._shift[symbol_order] = (
            lengths_to_offsets(lengths[symbol_order])[:-1] - self._starts[symbol_order]
        )
        self._previous[symbol_order] = np.where(is_first, -1, np.roll(symbol_order, 1))
        self._next[symbol_order] = np.roll(
            np.where(is_first, len(lengths), symbol_order), -1
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol left extensions of the given disjoint suffix array intervals.

        A symbol's first and last runs within an interval map to the bounds of its extension.
        """
        first_run = self._run_at[lows]
        last_run = self._run_at[highs - 1]
        interval_idx = lengths_to_segment_ids(last_run - first_run + 1)
        run_idx = concat_ranges(first_run, last_run - first_run + 1)
        is_first = self._previous[run_idx] < first_run[interval_idx]
        is_last = self._next[run_idx] > last_run[interval_idx]
        shift = self._shift[run_idx]
        lows = (shift + np.maximum(self._starts[run_idx], lows[interval_idx]))[is_first]
        highs = (shift + np.minimum(self._ends[run_idx], highs[interval_idx]))[is_last]
        return np.sort(lows), np.sort(highs)
