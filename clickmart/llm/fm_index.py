"""An FM-index of one shard (Ferragina and Manzini, 2000) with batched phrase search."""

import numpy as np

from clickmart.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)

NO_SYMBOL = -1
"""Right-padding value for phrases shorter than the row width."""


class BitVector:
    """Packed bits with a cumulative popcount per word, for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A balanced wavelet tree with one bit vector per level.

    Each level stores all left children before all right children, so no node pointers are needed
    (the wavelet matrix layout of Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & 1 << shift != 0
            self._levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(changes(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self._levels:
            positions = self._descend(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right = level.at(positions)
            symbols = symbols << 1 | is_right
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FmIndex:
    """An FM-index over positive integers that samples every `sample_rate`-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = _suffix_array(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1], len(self._smaller) - 1)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every occurrence of each row of `phrases`.

        Each phrase must be non-empty and contain only symbols that occur in the text.
        """
        active = np.arange(len(phrases))
        bounds = np.tile([[0], [self._smaller[-1]]], len(phrases))
        for column in phrases.T[::-1]:
            non_padding = np.flatnonzero(column[active] != NO_SYMBOL)
            symbols = column[active[non_padding]]
            ranks = self._preceding.rank(symbols, bounds[:, non_padding])
            bounds[:, non_padding] = self._smaller[symbols] + ranks
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(active, counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, which is fast here as few ties remain after four words."""
    order = np.arange(len(text))
    tied = np.arange(len(text))
    rank = text.astype(np.int64)
    base = max(len(text), int(text.max()) + 1)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + step, mode="clip")
        key_order = stable_argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        step = 2 * step
    return order
