"""Group the occurrences of each seed, for workloads with about as many seeds as words.

Spark's per-row shuffle overhead exceeds the cost of any step on a seed, so seeds are shuffled in
serialized batches: one row per batch of texts and hash bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmart.llm.arrays import group_by_size, run_offsets, stable_argsort
from clickmart.llm.blocks import BLOCK_BYTES, TextBlock, map_blocks

BUCKET_SEEDS = 1 << 18
"""Target number of seeds per bucket. Does not affect results."""

CROWDED_SHARE = 0.25
"""Hot seeds above this fraction of a bucket are spread over all buckets. Results are unaffected."""

_BATCH_BYTES = 8 << 20


def map_recurring_seeds(
    texts_df: DataFrame,
    extract: Callable[[TextBlock], pa.RecordBatch],
    n_seeds: int,
    process_bucket: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `process_bucket` to each bucket's extracted rows whose `seed` (a long) is duplicated.

    It receives rows sorted by seed, with every occurrence of each seed. Only hot seeds, flagged as
    `crowded`, also occur in other buckets. `n_seeds` is an estimate of the extracted row count.
    """
    buckets = n_seeds // BUCKET_SEEDS + 1

    def pack(blocks: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
        batches = map(
            pa.concat_batches, group_by_size(map(extract, blocks), _BATCH_BYTES)
        )
        return map(partial(_pack_buckets, buckets), filter(len, batches))

    def unpack(packed: pa.Table) -> pa.Table:
        batches = [
            next(pa.ipc.open_stream(payload.as_buffer()))
            for payload in packed["parcel"]
        ]
        return process_bucket(_filter_recurring(pa.concat_batches(batches)))

    # Sort so that a retried task assigns rows to the same buckets as the original attempt.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    packed_df = map_blocks(sorted_df, pack, "bucket long, parcel binary", block_bytes)
    return packed_df.groupBy("bucket").applyInArrow(unpack, schema)


def _pack_buckets(buckets: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize rows by hash bucket, distributing hot seeds round-robin to avoid skew.

    One occurrence of each hot seed stays in its hash bucket to flag those from other batches.
    """
    seeds = rows["seed"].to_numpy()
    # Skip the high bits, which are not uniformly distributed for minimizers.
    bucket = (seeds >> 8 & 0xFFFFFFFF) * buckets >> 32
    sorted_seeds = np.sort(seeds)
    threshold = int(CROWDED_SHARE * len(seeds) / buckets) + 1
    hot_seeds = sorted_seeds[threshold:][
        sorted_seeds[threshold:] == sorted_seeds[:-threshold]
    ]
    is_hot = np.isin(seeds, np.unique(hot_seeds), kind="sort")
    hot_indices = np.flatnonzero(is_hot)
    reassigned_indices = np.delete(
        hot_indices, np.unique(seeds[hot_indices], return_index=True)[1]
    )
    bucket[reassigned_indices] = (
        bucket[0] + np.arange(len(reassigned_indices))
    ) % buckets
    order = stable_argsort(bucket.astype(np.min_scalar_type(buckets)))
    rows, bucket = (
        rows.append_column("crowded", pa.array(is_hot)).take(order),
        bucket[order],
    )
    offsets = run_offsets(bucket)
    payloads = [
        _serialize_batch(rows[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch({"bucket": bucket[offsets[:-1]], "parcel": payloads})


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _filter_recurring(rows: pa.RecordBatch) -> pa.RecordBatch:
    seeds = rows["seed"].to_numpy()
    order = np.argsort(seeds)
    seeds, hot_seeds = seeds[order], np.unique(seeds[np.asarray(rows["crowded"])])
    is_hot = np.isin(seeds, hot_seeds, kind="sort")
    equals_next = seeds[1:] == seeds[:-1]
    is_recurring = (
        is_hot | np.append(equals_next, False) | np.append(False, equals_next)
    )
    recurring_rows = rows.drop_columns("crowded").take(order[is_recurring])
    return recurring_rows.append_column("crowded", pa.array(is_hot[is_recurring]))
