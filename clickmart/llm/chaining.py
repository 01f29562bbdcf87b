"""Collinear chaining of exact matches between two texts, and word-level alignment of the chains.

A match is `(start, source_start, length)`, measured in words.
"""

import math
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise, product
from operator import attrgetter

Match = tuple[int, int, int]

GAP_COST = 0.02
"""Gap penalty per word of either text between two chained matches. A matched word scores 1."""

MAX_GAP_WORDS = 100
MAX_GAP_EDITS = 25
"""Matches separated by more words or edits than these limits belong to separate passages."""

DROP_EDITS = 5
"""X-drop threshold: extension stops once the score falls this many edits below the best so far."""

END_WORDS = 2
"""Matching words required at an end extended past its best score to reach the minimum length."""


@dataclass(frozen=True)
class Passage:
    """Two aligned word ranges and their edit count (insertions, deletions and substitutions)."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class MaxFenwickTree:
    """A prefix-maximum Fenwick tree over (score, match index) entries, which can only increase."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index = index & index - 1
        return best


def chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int | None]]:
    """Return the score and predecessor index of the best chain ending at each match.

    `matches` must be sorted. The gap penalty decomposes into one term per match, so a sweep along
    one text needs only a prefix maximum along the other (Abouelhoda and Ohlebusch, 2005). Runs in
    O(n log n).
    """
    source_ends = sorted({source_start + length for _, source_start, length in matches})
    pending = sorted(
        ((start + length, idx) for idx, (start, _, length) in enumerate(matches))
    )
    pending.reverse()
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    parents = []
    for start, source_start, length in matches:
        while pending[-1][0] <= start:
            end, idx = pending.pop()
            source_end = matches[idx][1] + matches[idx][2]
            entry = (scores[idx] + GAP_COST * (end + source_end), idx)
            tree.offer(bisect_left(source_ends, source_end), entry)
        best, parent = tree.best_before(bisect_right(source_ends, source_start))
        gain = best - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        parents.append(parent if gain > 0 else None)
    return scores, parents


def collinear_chains(matches: Sequence[Match], min_matched: int) -> list[list[Match]]:
    """Return disjoint chains with at least `min_matched` matched words, highest score first."""
    matches = sorted(matches)
    scores, parents = chain_scores(matches)
    chains, unused = [], set(range(len(matches)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chains.append([])
        while idx in unused:
            if chains[-1] and _gap(matches[idx], chains[-1][-1]) > MAX_GAP_WORDS:
                chains.append([])
            chains[-1].append(matches[idx])
            unused.remove(idx)
            idx = parents[idx]
    return [
        chain[::-1]
        for chain in chains
        if sum(match[2] for match in chain) >= min_matched
    ]


def _gap(earlier: Match, later: Match) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1]) - earlier[2]


def group_into_regions(
    chains: list[list[Match]], max_distance: int
) -> list[list[list[Match]]]:
    """Group chains, preserving order, so that no gap in either text exceeds `max_distance`."""
    regions, pending = [], [chains] if chains else []
    while pending:
        group = pending.pop()
        subgroups = max(
            (_split_at_gaps(group, axis, max_distance) for axis in (0, 1)), key=len
        )
        if len(subgroups) > 1:
            pending += subgroups
        else:
            regions.append(group)
    return regions


def _split_at_gaps(
    chains: list[list[Match]], axis: int, max_gap: int
) -> list[list[list[Match]]]:
    group_starts, max_end = [], -math.inf
    for start, end in sorted(
        (chain[0][axis], chain[-1][axis] + chain[-1][2]) for chain in chains
    ):
        if start > max_end + max_gap:
            group_starts.append(start)
        max_end = max(max_end, end)
    groups = [[] for _ in group_starts]
    for chain in chains:
        groups[bisect_right(group_starts, chain[0][axis]) - 1].append(chain)
    return groups


class Aligner:
    """Aligns chains of matches between two word sequences into passages.

    If both are slices of the same text, `offset` is the start of `words` relative to the start of
    `source`, in words.
    """

    def __init__(
        self,
        words: Sequence,
        source: Sequence,
        min_words: int,
        min_similarity: float,
        offset: float = math.inf,
    ):
        get_word_id = defaultdict(count().__next__).__getitem__
        # Use memoryviews of word ids to avoid copies, as every chain slices to the texts' ends.
        self._words = memoryview(array("i", map(get_word_id, words)))
        self._source = memoryview(array("i", map(get_word_id, source)))
        self._min_words = min_words
        self._min_similarity = min_similarity
        self._lead = offset

    def passages(self, chains: Sequence[Sequence[Match]]) -> list[Passage]:
        """Return the passages along the chains that meet the length and similarity thresholds.

        Chains contained in an existing passage are skipped. In repetitive text, a chain may leave a
        match before the matching words end, so any match that extends into uncovered words is also
        tried on its own.
        """
        results, tried = [], set()
        chains = [
            [match for match in chain if self._is_exact(*match)] for chain in chains
        ]
        untried = (match for chain in chains for match in chain if match not in tried)
        covered = bytearray(len(self._words) + 1)
        singletons = (self._into_uncovered(match, covered) for match in untried)
        for chain in (
            chain for group in (chains, singletons) for chain in group if chain
        ):
            pending = [(chain, None)]
            while pending:
                chain, gap_edits = pending.pop()
                start, end = chain[0][0], chain[-1][0] + chain[-1][2]
                if any(
                    existing.start <= start and end <= existing.end
                    for existing in results
                ):
                    continue
                if gap_edits is None:
                    gap_edits = list(map(self._edits_between, pairwise(chain)))
                if not gap_edits:
                    tried.add(chain[0])
                passage = (
                    None
                    if math.inf in gap_edits
                    else self._grown(chain, sum(gap_edits))
                )
                if not passage or passage.similarity < self._min_similarity:
                    split_idx = gap_edits.index(max(gap_edits))
                    pending.append((chain[split_idx + 1 :], gap_edits[split_idx + 1 :]))
                    pending.append((chain[: split_idx + 1], gap_edits[:split_idx]))
                elif passage.end - passage.start >= self._min_words and self._follows(
                    passage
                ):
                    results.append(passage)
                    covered[passage.start : passage.end] = b"\1" * (
                        passage.end - passage.start
                    )
        return results

    def _into_uncovered(self, match: Match, covered: bytearray) -> list[Match]:
        """Extend a match to include the next uncovered word, or return [] if no longer exact."""
        start, source_start, length = match
        length = max(length, covered.index(0, start) + 1 - start)
        valid = start + length <= len(self._words) and self._is_exact(
            start, source_start, length
        )
        return [(start, source_start, length)] if valid else []

    def _follows(self, passage: Passage) -> bool:
        """Check that the passage starts after its source, or the source's first `min_words`."""
        original_end = min(passage.source_end, passage.source_start + self._min_words)
        return passage.start + self._lead >= original_end

    def _is_exact(self, start: int, source_start: int, length: int) -> bool:
        query = self._words[start : start + length]
        return query == self._source[source_start : source_start + length]

    def _edits_between(self, adjacent_matches: tuple[Match, Match]) -> float:
        (start, source_start, length), (end, source_end, _) = adjacent_matches
        query = self._words[start + length : end]
        source = self._source[source_start + length : source_end]
        edits = edit_distance(query, source)
        return edits if edits <= MAX_GAP_EDITS else math.inf

    def _grown(self, chain: Sequence[Match], edits: int) -> Passage:
        """Extend a chain in both directions to its best-scoring endpoints.

        If the result is too short, prefer the most similar candidate that meets both thresholds.
        """
        start, source_start, _ = chain[0]
        end, source_end = (pos + chain[-1][2] for pos in chain[-1][:2])
        left_exts = self._extensions(
            self._words[:start][::-1], self._source[:source_start][::-1]
        )
        right_exts = self._extensions(self._words[end:], self._source[source_end:])
        candidates = []
        for left, right in product(left_exts, right_exts):
            query_span = (start - left[0], end + right[0])
            source_span = (source_start - left[1], source_end + right[1])
            candidates.append(
                Passage(*query_span, *source_span, edits + left[2] + right[2])
            )
        if candidates[0].end - candidates[0].start >= self._min_words:
            return candidates[0]
        long_enough = (c for c in candidates if c.end - c.start >= self._min_words)
        eligible = (c for c in long_enough if c.similarity >= self._min_similarity)
        return max(eligible, key=attrgetter("similarity"), default=candidates[0])

    def _extensions(
        self, query: Sequence, source: Sequence
    ) -> list[tuple[int, int, int]]:
        """Return X-drop extensions as (query length, source length, edits) tuples.

        The first is the prefix pair with the largest margin over the minimum similarity. Longer
        extensions follow if they end in `END_WORDS` matching words.
        """
        max_edit_rate = max(1 - self._min_similarity - 1e-9, 1e-12)
        prefix_len = next(wavefronts(query, source))[0]
        # A later endpoint requires a shared bigram; without one, extension stops by this position.
        limit = prefix_len + 2 * int(DROP_EDITS / (1 - 2 * max_edit_rate)) + 4
        if set(pairwise(query[prefix_len:limit])).isdisjoint(
            pairwise(source[prefix_len:limit])
        ):
            return [(prefix_len, prefix_len, 0)]
        best_margin, best, furthest = 0.0, (0, 0, 0), []
        for edits, wavefront in enumerate(wavefronts(query, source, prefix_len)):
            lead_diag = max(wavefront, key=wavefront.get)
            furthest.append(
                (wavefront[lead_diag], wavefront[lead_diag] + lead_diag, edits)
            )
            for diag, pos in list(wavefront.items()):
                margin = max_edit_rate * (pos + max(diag, 0)) - edits
                if margin > best_margin:
                    best_margin, best = margin, (pos, pos + diag, edits)
                elif margin < best_margin - DROP_EDITS:
                    del wavefront[diag]
        return [best] + [
            (end, source_end, edits)
            for end, source_end, edits in furthest
            if min(end - best[0], source_end - best[1]) >= END_WORDS
            and query[end - END_WORDS : end]
            == source[source_end - END_WORDS : source_end]
        ]


def edit_distance(query: Sequence, source: Sequence) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""
    match_masks = {}
    for pos, word in enumerate(query):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    mask = (1 << len(query)) - 1
    v_plus, v_minus = mask, 0
    for word in source:
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_plus) + v_plus ^ v_plus) | match_mask | v_minus
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (diag_zero & v_plus) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & mask
        v_minus = diag_zero & h_plus & mask
    return len(source) + v_plus.bit_count() - v_minus.bit_count()


def wavefronts(
    query: Sequence, source: Sequence, prefix_len: int = 0
) -> Iterator[dict[int, int]]:
    """Yield the furthest `query` position on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985).

    A diagonal is the source position minus the query position. The caller may prune diagonals by
    deleting them from the yielded dict. `prefix_len` is the length of a known common prefix.
    """
    wavefront = {0: prefix_len}
    query_len = len(query)
    source_len = len(source)
    while wavefront:
        for diag, pos in wavefront.items():
            source_pos = pos + diag
            while (
                pos < query_len
                and source_pos < source_len
                and query[pos] == source[source_pos]
            ):
                pos += 1
                source_pos += 1
            wavefront[diag] = pos
        yield wavefront
        previous, wavefront = wavefront.items(), {}
        for diag, pos in previous:
            query_has_next = pos < query_len
            source_has_next = pos + diag < source_len
            if query_has_next and source_has_next and wavefront.get(diag, -1) <= pos:
                wavefront[diag] = pos + 1
            if query_has_next and wavefront.get(diag - 1, -1) <= pos:
                wavefront[diag - 1] = pos + 1
            if source_has_next and wavefront.get(diag + 1, -1) < pos:
                wavefront[diag + 1] = pos
