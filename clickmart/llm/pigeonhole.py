"""Exact Hamming-distance self-join of 64-bit fingerprints via the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to d - m + 1. Any two fingerprints within distance d are then within the threshold in
at least one partition. Thresholds are chosen per fingerprint, so each can skip the partitions where
it has many neighbours (Qin et al., "GPH: similarity search in Hamming space", 2018).
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clickmart.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import materialize

BITS = 64
PROBE_COST = 50
"""Approximate cost of shuffling one probe, relative to verifying one candidate."""

_HISTOGRAM_BITS = 11
_ROWS_PER_BATCH = 1 << 20


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs in `max_distance`.

    Nodes are distinct `fingerprint` values. The full set of pairs is never emitted by a task.
    Buckets with more than `tile_size` probes or members are split into tiles of about that size and
    verified across tasks. `fingerprints` is scanned several times.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1}.")
    fingerprints = fingerprints.select("fingerprint")
    cooccurrences = _sum_counts(fingerprints, _bit_cooccurrences, (BITS + 1, BITS + 1))
    n_fingerprints = int(cooccurrences[BITS, BITS])
    partitions = correlated_partitions(
        cooccurrences, partition_count(n_fingerprints, max_distance)
    )
    subpartitions = [
        subpartition for bits in partitions for subpartition in _split_partition(bits)
    ]
    histograms = _sum_counts(
        fingerprints,
        partial(_histograms, subpartitions),
        (len(subpartitions), 1 << _HISTOGRAM_BITS),
    )
    entries = fingerprints.mapInArrow(
        partial(_bucket_entries, partitions, histograms, max_distance),
        "part long, key long, probes boolean, fingerprint long",
    )
    tiles = _build_tiles(entries, tile_size)
    # A retried task may emit different edges, so materialize its whole output instead of shuffling.
    return materialize(
        tiles.mapInArrow(partial(_verify_candidates, max_distance), "a long, b long")
    )


def partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions. Larger corpora need fewer, wider ones."""

    def estimate_cost(partitions: int) -> float:
        width = BITS // partitions
        budgets = map(len, np.array_split(np.arange(max_distance + 1), partitions))
        n_probes = sum(
            comb(width, distance) for budget in budgets for distance in range(budget)
        )
        return (
            n_probes + partitions
        ) * PROBE_COST + n_probes * n_fingerprints / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def correlated_partitions(
    cooccurrences: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Build bit partitions by greedily adding the unassigned bit most correlated with each one.

    This concentrates the skew in a few partitions, which the affected fingerprints can then skip.
    """
    frequencies = cooccurrences / max(cooccurrences[BITS, BITS], 1)
    covariance = (frequencies - np.outer(frequencies[BITS], frequencies[BITS]))[
        :BITS, :BITS
    ]
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(np.arange(BITS), n_partitions)):
        bits = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds per partition and fingerprint by dynamic programming.

    `costs` is indexed by `[partition, threshold + 1, fingerprint]`, for thresholds from -1 to the
    maximum distance.
    """
    n_partitions, n_choices, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    budgets = np.full((n_partitions, n_fingerprints), n_choices - 1)
    for partition in range(n_partitions - 1, 0, -1):
        budgets[partition] = backpointers[partition - 1][
            budgets[0], np.arange(n_fingerprints)
        ]
        budgets[0] -= budgets[partition]
    return budgets - 1


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting `shape` matrices."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(cells), "n": cells[cells != 0]})

    summed = (
        fingerprints.mapInArrow(sum_batches, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    return total


def _bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together, including an extra bit that is always 1."""
    bits = np.column_stack(
        [fingerprints[:, None] >> np.arange(BITS) & 1, np.ones(len(fingerprints))]
    )
    return bits.T @ bits


def _split_partition(bits: list[int]) -> list[np.ndarray]:
    """Split a bit partition into subpartitions narrow enough for a full histogram."""
    return np.array_split(np.array(bits), -(-len(bits) // _HISTOGRAM_BITS))


def _project(fingerprints: np.ndarray, subpartition: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> subpartition & 1) @ (
        1 << np.arange(len(subpartition))
    )


def _histograms(
    subpartitions: list[np.ndarray], fingerprints: np.ndarray
) -> np.ndarray:
    projected = (_project(fingerprints, subpartition) for subpartition in subpartitions)
    return np.stack(
        [np.bincount(values, minlength=1 << _HISTOGRAM_BITS) for values in projected]
    )


def _bit_masks(bits: list[int] | range, size: int) -> np.ndarray:
    """Return every mask with exactly `size` of the given bits set."""
    masks = [sum(1 << bit for bit in subset) for subset in combinations(bits, size)]
    return np.array(masks, np.uint64).view(np.int64)


class _CostModel:
    """Estimates a bit partition's candidate count, assuming its subpartitions are independent."""

    def __init__(
        self, bits: list[int], histograms: Iterator[np.ndarray], max_distance: int
    ):
        self._distances = range(max_distance + 1)
        self._probes = np.array(
            [[comb(len(bits), distance)] for distance in self._distances], float
        )
        self._shares = []
        for subpartition, histogram in zip(_split_partition(bits), histograms):
            values, self._count = (
                np.arange(1 << len(subpartition))[:, None],
                histogram.sum(),
            )
            neighbours_by_distance = (
                values ^ _bit_masks(range(len(subpartition)), distance)
                for distance in self._distances
            )
            counts = np.stack(
                [
                    histogram[neighbours].sum(axis=1)
                    for neighbours in neighbours_by_distance
                ]
            )
            self._shares.append((subpartition, counts / max(self._count, 1)))

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return expected candidates plus probe cost, per threshold (from -1) and fingerprint."""
        expected_counts = np.zeros((len(self._distances), len(fingerprints)))
        expected_counts[0] = self._count
        for subpartition, table in self._shares:
            frequencies = table[:, _project(fingerprints, subpartition)]
            convolution_terms = (
                expected_counts[: distance + 1] * frequencies[distance::-1]
                for distance in self._distances
            )
            expected_counts = np.stack(
                [terms.sum(axis=0) for terms in convolution_terms]
            )
        return np.pad(
            np.cumsum(expected_counts + PROBE_COST * self._probes, axis=0),
            ((1, 0), (0, 0)),
        )


def _bucket_entries(
    partitions: list[list[int]],
    histograms: np.ndarray,
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint as a member of one bucket per partition and a probe of nearby ones."""
    histogram_iter = iter(histograms)
    models = [_CostModel(bits, histogram_iter, max_distance) for bits in partitions]

    def emit_entries(
        part: int, fingerprints: np.ndarray, distance: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        bits = partitions[part]
        masks = _bit_masks(bits, distance)
        for chunk in np.array_split(
            fingerprints, len(fingerprints) * len(masks) // _ROWS_PER_BATCH + 1
        ):
            keys = ((chunk & _bit_masks(bits, len(bits)))[:, None] ^ masks).ravel()
            constant_columns = [np.full(len(keys), value) for value in (part, is_probe)]
            columns = [
                constant_columns[0],
                keys,
                constant_columns[1],
                np.repeat(chunk, len(masks)),
            ]
            yield pa.record_batch(columns, ["part", "key", "probes", "fingerprint"])

    for batch in batches:
        fingerprints = batch[0].to_numpy()
        partition_thresholds = allocate_thresholds(
            np.stack([model.costs(fingerprints) for model in models])
        )
        for part, thresholds in enumerate(partition_thresholds):
            yield from emit_entries(part, fingerprints, 0, is_probe=False)
            for distance in range(thresholds.max(initial=-1) + 1):
                yield from emit_entries(
                    part, fingerprints[thresholds >= distance], distance, is_probe=True
                )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Group bucket entries into size-bounded arrays of `probes` and `members`, salting hot buckets.

    Each probe-member pair in a bucket appears in exactly one row.
    """
    bucket_keys = ["part", "key"]
    is_probe = col("probes")
    sides = {"probes": is_probe, "members": ~is_probe}
    band_counts = [
        greatest(ceil(count_if(side) / tile_size), lit(1)).alias(f"bands_of_{name}")
        for name, side in sides.items()
    ]
    hot_buckets = (
        entries.groupBy(bucket_keys)
        .agg(*band_counts)
        .filter("bands_of_probes * bands_of_members > 1")
    )
    probe_bands, member_bands = (coalesce(f"bands_of_{name}", lit(1)) for name in sides)
    salt = pmod(
        xxhash64("fingerprint"), when(is_probe, probe_bands).otherwise(member_bands)
    )
    other_salts = sequence(
        lit(0), when(is_probe, member_bands).otherwise(probe_bands) - 1
    )
    replicated = lookup_join(entries, hot_buckets, bucket_keys, "left").withColumn(
        "other", explode(other_salts)
    )
    tile_id = when(is_probe, salt * member_bands + col("other")).otherwise(
        col("other") * member_bands + salt
    )
    aggregations = [
        collect_list(when(side, col("fingerprint"))).alias(name)
        for name, side in sides.items()
    ]
    tiles = replicated.groupBy(*bucket_keys, tile_id).agg(*aggregations).select(*sides)
    return tiles.filter("size(probes) > 0 AND size(members) > 0")


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each tile's probe-member pairs within `max_distance` and reduce them to a forest."""
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        probes, members = (
            batch[side].flatten().to_numpy() for side in ("probes", "members")
        )
        tile_idx = segment_ids(
            lengths_to_offsets(batch["probes"].value_lengths().to_numpy())
        )
        sizes = batch["members"].value_lengths().to_numpy()
        starts = lengths_to_offsets(sizes)[tile_idx]
        counts = sizes[tile_idx]
        for chunk in bounded_slices(lengths_to_offsets(counts), _ROWS_PER_BATCH):
            a = np.repeat(probes[chunk], counts[chunk])
            b = members[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a > b
            )
            edges = np.hstack(
                [edges, _to_star_edges(np.stack([a[is_match], b[is_match]]))]
            )
            if edges.shape[1] > _ROWS_PER_BATCH:
                yield pa.record_batch(list(_to_star_edges(edges)), ["a", "b"])
                edges = edges[:, :0]
    yield pa.record_batch(list(_to_star_edges(edges)), ["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace the edges with one from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]]).compress(nodes != nodes[parent], axis=1)
