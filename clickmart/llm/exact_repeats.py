"""Exact substring deduplication across a corpus, using one suffix array per shard.

Sharding by document would miss repeats across shards, so texts are split into segments and
partitioned by minimizer. All occurrences of a window land in the same shard, and text with a unique
minimizer is never sorted. Hashes are only used for routing; equality is checked on the bytes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from clickmart.llm.arrays import (
    to_binary_array,
    from_binary_array,
    changes,
    lengths_to_offsets,
    concat_ranges,
)
from clickmart.llm.blocks import TextBlock, map_blocks, utf8
from clickmart.llm.documents import bind_once, deduplicate_by_id
from clickmart.llm.induced_sorting import permuted_lcp_array, suffix_array
from clickmart.llm.seeds import (
    HASHING_BLOCK_BYTES,
    MinimizerRuns,
    minimizer_runs,
    recurring_seeds,
    rolling_hashes,
)
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.sources.scratch import TempTables, materialize, releasing_shuffles

SEED_SHARES = (0.32, 0.72, 1.0)
"""Seed length as a fraction of the window, per sharding attempt. Oversized shards use the next one.

A longer seed distinguishes more windows, but produces shorter segments with more overlap.
"""

_WINDOWS_PER_SEGMENT = 1024
_RANGE_SCHEMA = "doc_id long, start int, end int"


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of `length` bytes that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Returns
    `doc_id`, `n_bytes`, the maximal removed `spans` as UTF-8 byte offsets, the `kept` bytes, and
    those bytes decoded as `clean_text`, where a partially removed character becomes U+FFFD.

    `shard_bytes` does not affect the result; a task needs about 100 times that much memory.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the text
    that sorts last. Other columns are ignored, and an empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("A repeat has at least one byte.")
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), utf8().alias("text"))
    )
    with_spans = texts.join(
        _repeated_spans(texts, length, shard_bytes), "doc_id", "left"
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    cleaned = with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        bind_once(col("text"), _remove_spans).alias("kept"),
    )
    return cleaned.withColumn("clean_text", make_valid_utf8(col("kept").cast("string")))


def _repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return `spans` for documents with repeats: candidate windows minus first occurrences."""
    spark = texts.sparkSession
    with releasing_shuffles(spark), TempTables(spark) as temp_tables:
        regions = temp_tables.store(_candidate_regions(texts, length))
        first_ranges = _first_occurrences(regions, length, shard_bytes, temp_tables)
        gaps = first_ranges.select(
            "doc_id", col("end").alias("start"), col("start").alias("end")
        )
        repeats = _merge_adjacent_ranges(regions.select(gaps.columns).union(gaps))
        starts, ends = col("start"), col("end")

        def is_span_start(i: Column) -> Column:
            return coalesce(get(starts, i) >= get(ends, i - 1) + length, lit(True))

        spans = zip_with(
            F.filter(starts, lambda _, i: is_span_start(i)),
            F.filter(ends, lambda _, i: is_span_start(i + 1)),
            lambda start, end: struct(
                start.alias("start"), (end + length - 1).alias("end")
            ),
        )
        doc_spans = repeats.select("doc_id", spans.alias("spans"))
        return materialize(doc_spans).filter(size("spans") > 0)


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Collect sorted `start` and `end` arrays per document, dropping offsets that occur in both."""
    starts = collect_list("start")
    ends = collect_list("end")
    return ranges.groupBy("doc_id").agg(
        sort_array(array_except(starts, ends)).alias("start"),
        sort_array(array_except(ends, starts)).alias("end"),
    )


def _remove_spans(text: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return text.substr(start + 1, end - start).cast("string")

    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), F.length(text))
    return array_join(zip_with(starts, ends, slice_text), "").cast("binary")


def _runs(block: TextBlock, length: int, seed_fraction: float) -> MinimizerRuns:
    seed_length = math.ceil(seed_fraction * length)
    hashes = rolling_hashes(block.data, seed_length)
    return minimizer_runs(
        hashes, block.offsets, seed_length, length, _WINDOWS_PER_SEGMENT
    )


def _runs_to_batch(
    block: TextBlock, runs: MinimizerRuns, doc_offsets: np.ndarray | int
) -> pa.RecordBatch:
    """Return each run's seed and range of window starts, given each text's offset in its document."""
    starts = runs.starts + (doc_offsets - block.offsets[:-1])[runs.rows]
    bounds = [bound.astype(np.int32) for bound in (starts, starts + runs.counts)]
    columns = [runs.seeds, block.column("doc_id")[runs.rows], *bounds]
    return pa.record_batch(columns, ["seed", "doc_id", "start", "end"])


def _candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return the maximal ranges of windows with recurring minimizers, and the `text` they cover."""

    def extract_seeds(block: TextBlock) -> pa.RecordBatch:
        return _runs_to_batch(block, _runs(block, length, SEED_SHARES[0]), 0)

    runs = recurring_seeds(
        texts, extract_seeds, f"seed long, {_RANGE_SCHEMA}", HASHING_BLOCK_BYTES
    )
    candidates = texts.join(_merge_adjacent_ranges(runs), "doc_id")
    regions = candidates.select("doc_id", "text", inline(arrays_zip("start", "end")))
    region_text = expr(f"substr(text, start + 1, end - start + {length - 1})")
    return regions.withColumn("text", region_text)


def _first_occurrences(
    regions: DataFrame, length: int, shard_bytes: int, temp_tables: TempTables
) -> DataFrame:
    """Return the ranges of windows in `regions` that have no earlier occurrence.

    A frequent passage skews its shard. Segments in an oversized shard are deduplicated and
    repartitioned by a longer seed. The last seed is the whole window, which eliminates the skew.
    """
    sharded_dfs = []
    for seed_fraction in SEED_SHARES:
        segments = _split_into_segments(regions, length, seed_fraction, shard_bytes)
        if seed_fraction == SEED_SHARES[-1]:
            sharded_dfs.append(_deduplicate_segments(segments))
            break
        sizes = segments.groupBy("shard").agg(F.sum(F.length("text")).alias("size"))
        oversized = temp_tables.store(
            sizes.filter(col("size") > 2 * shard_bytes).select("shard")
        )
        if oversized.isEmpty():
            sharded_dfs.append(segments)
            break
        sharded_dfs.append(
            lookup_join(segments, oversized, ["shard"], "left_anti", store=False)
        )
        skewed_segments = lookup_join(
            segments, oversized, ["shard"], "left_semi", store=False
        )
        regions = temp_tables.store(_deduplicate_segments(skewed_segments))
    return union_by_name(
        segments.groupBy("shard").applyInArrow(
            lambda shard: _first_occurrences_in_shard(length, shard), _RANGE_SCHEMA
        )
        for segments in sharded_dfs
    )


def _split_into_segments(
    regions: DataFrame, length: int, seed_fraction: float, shard_bytes: int
) -> DataFrame:
    """Split regions into runs of windows that share a `seed`, each with its `text` and `shard`."""

    def split_block(block: TextBlock) -> pa.RecordBatch:
        runs = _runs(block, length, seed_fraction)
        sizes = runs.counts + length - 1
        text = to_binary_array(
            block.data.take(concat_ranges(runs.starts, sizes)),
            lengths_to_offsets(sizes),
        )
        batch = _runs_to_batch(block, runs, block.column("start"))
        return batch.append_column("text", text.cast(pa.binary()))

    bytes_per_window = 1 + 2 * (length - 1) / (length * (1 - seed_fraction) + 2)
    n_windows = regions.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    n_shards = math.ceil(n_windows * bytes_per_window / shard_bytes)
    n_shards = max(n_shards, regions.sparkSession.sparkContext.defaultParallelism)
    segments = map_blocks(
        regions.select("doc_id", "start", "text"),
        partial(map, split_block),
        f"seed long, {_RANGE_SCHEMA}, text binary",
        math.ceil(4 * HASHING_BLOCK_BYTES / bytes_per_window),
    )
    return segments.withColumn("shard", pmod(xxhash64("seed"), lit(n_shards)))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, since only it can contain a first occurrence."""
    earliest = F.min(struct("doc_id", "start", "end")).alias("earliest")
    distinct = segments.groupBy("shard", "seed", "text").agg(earliest)
    return distinct.select("shard", "seed", "text", "earliest.*")


def _first_occurrences_in_shard(length: int, segments: pa.Table) -> pa.Table:
    """Find first occurrences in a shard. Distinct segments with a unique seed skip suffix sorting."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = segments["text"].combine_chunks().dictionary_encode().indices
    segments = segments.take(np.unique(codes, return_index=True)[1])
    _, seed_ids, seed_counts = np.unique(
        segments["seed"], return_inverse=True, return_counts=True
    )
    has_unique_seed = seed_counts[seed_ids] == 1
    candidates = segments.filter(~has_unique_seed)
    data, offsets = from_binary_array(candidates["text"].combine_chunks())
    bounds = np.flatnonzero(
        np.diff(_mark_first_windows(data, offsets, length), prepend=False)
    )
    # A separator follows each segment so that ranges cannot cross segment boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    rows = np.searchsorted(padded_offsets, bounds[::2], "right") - 1
    shift = candidates["start"].to_numpy()[rows] - padded_offsets[rows]
    start, end = (bounds.reshape(-1, 2).T + shift).astype(np.int32)
    first_ranges = pa.table(
        {"doc_id": candidates["doc_id"].take(rows), "start": start, "end": end}
    )
    unique_ranges = segments.select(first_ranges.column_names).filter(has_unique_seed)
    return pa.concat_tables([first_ranges, unique_ranges.cast(first_ranges.schema)])


def _mark_first_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of where each window first starts, with a False separator after each segment.

    Suffixes starting with the same window are adjacent in the suffix array. Segments must be in
    corpus order.
    """
    suffixes = suffix_array(data)
    window_ids = np.cumsum(
        permuted_lcp_array(data, suffixes)[suffixes] < length, dtype=np.int32
    )
    is_full_window = np.zeros(len(data), bool)
    is_full_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    ranks = np.flatnonzero(is_full_window[suffixes])
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(suffixes[ranks], np.flatnonzero(changes(window_ids[ranks])))
    ] = True
    return np.insert(is_first, offsets[1:], False)
