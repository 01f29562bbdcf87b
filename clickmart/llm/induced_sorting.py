"""Linear-time suffix array construction for a shard using SA-IS (Nong, Zhang and Chan, 2009)."""

import numpy as np
import pyarrow.compute as pc

from clickmart.llm.arrays import (
    to_binary_array,
    byte_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
)

_EMPTY = -1
_VECTORIZE_THRESHOLD = 128
"""Below this many slots, a sequential scan is cheaper than a vectorized one."""


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array in lexicographic order."""
    return _sort_suffixes(np.pad(data.astype(np.int16) + 1, (0, 1)))[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its sorted predecessor, in text order.

    Most values are one less than their left neighbour; only the remaining (irreducible) values
    require byte comparisons (Karkkainen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    windows = byte_windows(data.tobytes())
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    reducible = np.zeros(size, bool)
    reducible[1:] = (np.diff(previous) == 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )
    active = np.flatnonzero(~reducible)
    pos = active
    prev_pos = previous[active]
    match_ends = np.zeros(size, np.int32)
    while len(active):
        diff_bits = windows[pos] ^ windows[prev_pos]
        matched_bytes = np.bitwise_count(~diff_bits & diff_bits - 1) // 8
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(pos, prev_pos))
        match_ends[active] = pos + matched_bytes
        to_extend = np.flatnonzero(matched_bytes == 8)
        active = active[to_extend]
        pos = pos[to_extend] + 8
        prev_pos = prev_pos[to_extend] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if not len(lms_starts):
        return np.zeros(1, np.int32)
    lms_indices = np.full(len(text), _EMPTY, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    order = lms_indices[
        _induce_all(text, is_s_type, lms_starts[stable_argsort(text[lms_starts])])
    ]
    order = order.compress(order != _EMPTY)
    ranks = _rank_lms_substrings(text, lms_starts, order)
    if ranks[order[-1]] + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return _induce_all(text, is_s_type, lms_starts[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes (those smaller than the next suffix)."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted `order`."""
    substrings = to_binary_array(
        text, text.itemsize * np.append(lms_starts, len(text))
    ).take(order)
    last_symbols = text[np.roll(lms_starts, -1)][order]
    differs = pc.not_equal(substrings[1:], substrings[:-1]).to_numpy(
        zero_copy_only=False
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs | (last_symbols[1:] != last_symbols[:-1]))
    return ranks


def _induce_all(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the LMS suffixes, then the S-type from the L-type.

    The second scan is the first with the alphabet reversed.
    """
    l_suffixes = _induce(text, ~is_s_type, lms_starts)
    l_suffixes = l_suffixes.compress(~is_s_type[l_suffixes])
    descending = _induce(
        text.max() - text, np.append(is_s_type[:-1], False), l_suffixes[::-1]
    )
    return np.insert(descending[::-1], 0, len(text) - 1)


def _induce(text: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort the suffixes in `induce_mask` ahead of each bucket's sorted `seeds` in one scan.

    Each scanned suffix inserts its predecessor in the text at the head of the predecessor's bucket.
    All slots before the first empty one are final, so they can be processed as a batch.
    """
    alphabet_size = int(text.max()) + 1
    seed_buckets = text[seeds]
    induced_counts = np.bincount(text.compress(induce_mask), minlength=alphabet_size)
    heads = lengths_to_offsets(
        induced_counts + np.bincount(seed_buckets, minlength=alphabet_size)
    )
    slots = np.full(heads[-1], _EMPTY, np.int32)
    slots[np.cumsum(induced_counts)[seed_buckets] + np.arange(len(seeds))] = seeds
    prev_buckets = np.insert((text + 1) * induce_mask - 1, 0, _EMPTY)
    offset, batch_size = 0, _VECTORIZE_THRESHOLD
    while offset < len(slots):
        lookahead = slots[offset : offset + 4 * batch_size]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _EMPTY else len(lookahead)
        if batch_size < _VECTORIZE_THRESHOLD:
            batch_size = min(2 * _VECTORIZE_THRESHOLD, len(lookahead))
            _place_sequential(
                lookahead[:batch_size].data, prev_buckets.data, heads.data, slots.data
            )
        else:
            _place_vectorized(lookahead[:batch_size], prev_buckets, heads, slots)
        offset += batch_size
    return slots


def _place_sequential(
    suffixes: memoryview, prev_buckets: memoryview, heads: memoryview, slots: memoryview
) -> None:
    for suffix in suffixes:
        if (bucket := prev_buckets[suffix]) != _EMPTY:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _place_vectorized(
    suffixes: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray, slots: np.ndarray
) -> None:
    buckets = prev_buckets.take(suffixes)
    inducing = np.flatnonzero(buckets != _EMPTY)
    inducing = inducing[stable_argsort(buckets[inducing])]
    runs = run_offsets(buckets[inducing])
    target_buckets = buckets[inducing[runs[:-1]]]
    counts = runs[1:] - runs[:-1]
    slots[concat_ranges(heads[target_buckets], counts)] = suffixes[inducing] - 1
    heads[target_buckets] += counts
