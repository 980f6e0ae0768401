"""Vectorized byte-pair encoding (BPE) merges over flat symbol arrays."""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

NO_MERGE = np.iinfo(np.int32).max
# The vectorized path needs one round per merge in a word, so longer words would take quadratic time.
MAX_VECTORIZED_WORD_LENGTH = 512
# Symbols per chunk; small enough to fit in the CPU cache.
SYMBOLS_AT_ONCE = 1 << 16


class KeyIndex:
    """A hash table with linear probing over a fixed, non-empty array of distinct integers."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.int64)
        self._bits = (8 * len(keys)).bit_length()
        home_slots = self._homes(self.keys)
        order = np.argsort(home_slots)
        indices = np.arange(len(keys))
        # Insert in home slot order; on a collision, a key takes the slot after the previous key.
        slots = np.maximum.accumulate(home_slots[order] - indices) + indices
        self._places = np.full((1 << self._bits) + len(keys), -1, np.int32)
        self._places[slots] = order

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index in the key array and a mask of the keys that were found."""
        slots = self._homes(keys)
        indices = self._places.take(slots).astype(np.intp)
        pending = np.flatnonzero((indices >= 0) & (self.keys.take(indices) != keys))
        while len(pending):
            slots[pending] += 1
            indices[pending] = candidates = self._places.take(slots[pending])
            pending = pending[
                (candidates >= 0) & (self.keys.take(candidates) != keys[pending])
            ]
        return indices, indices >= 0

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - self._bits)).view(np.int64)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: symbol `pairs`, their `merged` symbols and `ranks` (lowest merges first)."""

    pairs: KeyIndex
    merged: np.ndarray
    ranks: np.ndarray

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's rank (NO_MERGE if it has no rule) and its merged symbol."""
        indices, found = self.pairs.find(encode_pair_keys(left, right))
        return np.where(found, self.ranks.take(indices), NO_MERGE), self.merged.take(
            indices
        )

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self.pairs.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())
            )
        )


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def merge_words(
    symbols: np.ndarray, is_word_start: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply merges until no mergeable pair remains.

    Each output symbol is stored at the position of its first input symbol. Other positions are -1.
    """
    result = np.full(len(symbols), -1, np.int32)
    word_starts = np.flatnonzero(is_word_start)
    chunk_starts = word_starts[np.diff(word_starts // SYMBOLS_AT_ONCE, prepend=-1) > 0]
    for start, end in pairwise([*chunk_starts, len(symbols)]):
        result[start:end] = _merge_in_rounds(
            symbols[start:end], is_word_start[start:end], table
        )
    return result


def _merge_in_rounds(
    symbols: np.ndarray, is_word_start: np.ndarray, table: MergeTable
) -> np.ndarray:
    result = np.full(len(symbols), -1, np.int32)
    word_starts = np.flatnonzero(is_word_start)
    lengths = np.diff(word_starts, append=len(symbols))
    is_long_word = lengths > MAX_VECTORIZED_WORD_LENGTH
    for start, end in zip(
        word_starts[is_long_word], (word_starts + lengths)[is_long_word]
    ):
        result[start:end] = _merge_with_heap(symbols[start:end].tolist(), table)

    positions = np.flatnonzero(np.repeat(~is_long_word, lengths))
    symbols, lengths, indices = (
        symbols[positions],
        lengths[~is_long_word],
        np.arange(len(positions)),
    )
    ranks, merged = table.find(symbols, np.roll(symbols, -1))
    while len(lengths):
        word_ends = np.cumsum(lengths)
        ranks[word_ends - 1] = NO_MERGE
        # Pack (rank, index) into one integer so a word's minimum is its leftmost lowest-rank pair.
        best_pairs = np.minimum.reduceat(
            encode_pair_keys(ranks, indices[: len(ranks)]), word_ends - lengths
        )
        has_merge = best_pairs >> 32 != NO_MERGE
        left = best_pairs[has_merge] & 0xFFFFFFFF
        is_active = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~is_active)
        result[positions.take(finished)] = symbols.take(finished)

        symbols[left] = new_symbols = merged.take(left)
        ranks[left], merged[left] = table.find(
            new_symbols, symbols.take(left + 2, mode="wrap")
        )
        ranks[left - 1], merged[left - 1] = table.find(
            symbols.take(left - 1), new_symbols
        )
        is_active[left + 1] = False
        active = np.flatnonzero(is_active)
        symbols, positions, ranks, merged = (
            a.take(active) for a in (symbols, positions, ranks, merged)
        )
        lengths = lengths[has_merge] - 1
    return result


def _merge_with_heap(symbols: list[int], table: MergeTable) -> list[int]:
    """Merge a single word using a min-heap, in the same order as the vectorized path."""
    merges, size = table.by_pair, len(symbols)
    next_index = list(range(1, size + 1))
    prev_index = list(range(-1, size))

    def lookup_merge(left: int) -> tuple[int, int] | None:
        if left < 0 or symbols[left] < 0 or next_index[left] == size:
            return None
        return merges.get(symbols[left] << 32 | symbols[next_index[left]])

    heap = sorted(
        merge[0] * size + left for left in range(size) if (merge := lookup_merge(left))
    )
    while heap:
        rank, left = divmod(heapq.heappop(heap), size)
        merge = lookup_merge(left)
        if not merge or merge[0] != rank:
            continue
        right = next_index[left]
        symbols[left], symbols[right] = merge[1], -1
        next_index[left], prev_index[next_index[right]] = next_index[right], left
        for pair_start in (prev_index[left], left):
            if merge := lookup_merge(pair_start):
                heapq.heappush(heap, merge[0] * size + pair_start)
    return symbols
