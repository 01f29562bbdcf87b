"""Prefilter that skips alignment for sources that cannot extend a text's matched passages."""

from itertools import count, repeat

import numpy as np

from clickmart.llm.chaining import END_WORDS
from clickmart.llm.partners import SearchConfig
from clickmart.llm.seeds import rolling_hashes


class Coverage:
    """Tracks which of a text's `words` are not yet covered by a matched passage."""

    def __init__(self, config: SearchConfig, text: bytes):
        self.words = text.lower().split()
        self._search = config
        self._size = min(END_WORDS, config.seed_words)
        self._numbers = dict(zip(self.words, count(1)))
        self._distinct, self._runs = np.unique(
            self._hashes(self.words), return_inverse=True
        )
        self._uncovered = np.arange(len(self.words))
        self._last_uncovered = None

    def cover(self, first_word: int, n_words: int) -> None:
        self._uncovered[first_word : first_word + n_words] = -1
        self._last_uncovered = None

    def may_grow_by(self, source: bytes) -> bool:
        """Return False only if no passage with an uncovered word can match part of `source`."""
        if self._last_uncovered is None:
            self._last_uncovered = np.maximum.accumulate(self._uncovered)
        if self._last_uncovered[-1] < 0:
            return False
        source_hashes = self._hashes(source.lower().split())
        indices = self._distinct[:-1].searchsorted(source_hashes)
        [source_hits] = (self._distinct[indices] == source_hashes).nonzero()
        is_shared = np.zeros(len(self._distinct), bool)
        is_shared[indices[source_hits]] = True
        [hits] = is_shared[self._runs].nonzero()
        ends = hits + self._size
        max_starts = np.minimum(
            ends - self._search.min_words, self._last_uncovered[ends - 1]
        )
        source_max_starts = source_hits + (self._size - self._search.min_matched)
        return self._is_dense(hits, max_starts) and self._is_dense(
            source_hits, source_max_starts
        )

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        word_ids = np.fromiter(
            map(self._numbers.get, words, repeat(0)), np.uint64, len(words)
        )
        return rolling_hashes(word_ids, self._size)

    def _is_dense(self, hits: np.ndarray, max_starts: np.ndarray) -> bool:
        """Return whether any range between two `hits` has enough shared n-grams for a passage.

        A range ending in the n-gram at `hits[i]` must start at or before word `max_starts[i]`.
        """
        min_density = self._search.share(self._size)
        surplus = np.arange(len(hits)) - min_density * hits
        prefix_min = np.minimum.accumulate(np.concatenate([[np.inf], surplus]))
        gains = surplus - prefix_min[hits.searchsorted(max_starts, "right")]
        return bool((gains >= (min_density - 1) * self._size).any())
