"""Compute minimizers (Schleimer, Wilkerson and Aiken, 2003) and find duplicates across a corpus.

A window's minimizer is the minimum hash of its n-grams of `seed_length` values. Identical windows
have the same minimizer, and adjacent windows usually do too.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from clickmart.llm.arrays import (
    as_list,
    changes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from clickmart.llm.blocks import TextBlock, Words, map_blocks

HASHING_BLOCK_BYTES = 1 << 18
"""Hashing makes many passes over a block, so the block should fit in the CPU cache."""

_SEEDS_PER_BATCH = 1 << 20
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of consecutive windows within a text that share a minimizer."""

    rows: np.ndarray
    starts: np.ndarray
    """Offset of each run's first window within the block."""
    counts: np.ndarray
    seeds: np.ndarray


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(_GOLDEN_RATIO)
    values ^= values >> 32
    return values


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the covered range."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_words(words: Words) -> np.ndarray:
    """Return an unsigned hash of each word."""
    encoded = words.values.dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxh64_intdigest, as_list(encoded.dictionary)), np.uint64
    )
    return dictionary_hashes.take(encoded.indices.to_numpy())


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` unsigned values."""
    combined = _rolling_reduce(
        values, length, lambda left, right: _mix_bits(left) + right
    )
    return _mix_bits(combined).view(np.int64)


def minimizer_runs(
    hashes: np.ndarray,
    offsets: np.ndarray,
    seed_length: int,
    window_size: int,
    max_run_length: int,
) -> MinimizerRuns:
    """Group all windows that fit within a text into runs of at most `max_run_length`.

    `hashes` are the `rolling_hashes` of a block. In periodic text, the minimizer keeps its value
    while its position shifts. Such a run is split at the first shift, so a run that repeats one of
    its own windows always has a non-identical run with the same minimizer to match against.
    """
    minimizers = _rolling_reduce(hashes, window_size - seed_length + 1, np.minimum)
    is_boundary = np.append(changes(minimizers), True)
    is_boundary[
        np.clip(np.append(offsets, offsets - window_size + 1), 0, len(minimizers))
    ] = True
    shifts = np.append(
        np.flatnonzero(hashes[: len(minimizers)] == minimizers) + 1, len(minimizers)
    )
    is_boundary[
        shifts[np.searchsorted(shifts, np.flatnonzero(is_boundary[:-1]), "right")]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    chunk_counts = np.where(
        boundaries[:-1] + window_size <= offsets[rows + 1],
        -(-np.diff(boundaries) // max_run_length),
        0,
    )
    run_ids = segment_ids(lengths_to_offsets(chunk_counts))
    starts = boundaries[run_ids] + max_run_length * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return MinimizerRuns(
        rows[run_ids],
        starts,
        np.minimum(boundaries[run_ids + 1] - starts, max_run_length),
        minimizers[starts],
    )


def recurring_seeds(
    texts_df: DataFrame,
    extract: Callable[[TextBlock], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `extract` to the texts and return the rows whose `seed` (a long) occurs more than once.

    Tasks number each seed's occurrences within large batches, and the single shuffle partitions by
    seed and occurrence number. This limits skew: however frequent a seed is, each window partition
    gets at most one row per batch.
    """

    def extract_and_number(blocks: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for block in blocks:
            buffer.append(extract(block))
            n_rows += buffer[-1].num_rows
            if n_rows >= _SEEDS_PER_BATCH:
                yield from _with_occurrence_number(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield from _with_occurrence_number(buffer)

    # Sort for determinism, so a retried task partitions its rows the same way as the failed attempt.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    seeds_df = map_blocks(
        sorted_df, extract_and_number, f"{schema}, copy int", block_bytes
    )
    # A seed that is unique in its batch has a null occurrence number and is grouped with number 0.
    group_size = count("*").over(Window.partitionBy("seed", coalesce("copy", lit(0))))
    is_duplicate = col("copy").isNotNull() | (group_size > 1)
    return seeds_df.withColumn("copy", is_duplicate).filter("copy").drop("copy")


def _with_occurrence_number(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = np.concatenate([batch["seed"].to_numpy() for batch in batches])
    order = np.argsort(seeds, kind="stable")
    group_sizes = np.diff(run_offsets(seeds[order]))
    occurrences = np.empty(len(seeds), np.int32)
    occurrences[order] = concat_ranges(np.where(group_sizes > 1, 0, -1), group_sizes)
    for batch, batch_occurrences in zip(
        batches, np.split(occurrences, np.cumsum([len(b) for b in batches]))
    ):
        yield batch.append_column(
            "copy", pa.array(batch_occurrences, mask=batch_occurrences < 0)
        )
