"""Count features across a corpus and sum feature weights per document.

A language model is a table of such weights that grows with the corpus, so only the most frequent
features (the head) are broadcast. Rare and long features are looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, length, log2

from clickmart.llm.arrays import lists_by_row, segment_ids
from clickmart.llm.blocks import TextBlock, map_blocks
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import materialize

HEAD_SIZE = 1 << 20
HEAD_KEY_BYTES = 32
"""Maximum key length of a broadcast feature. By default, at most `HEAD_SIZE` are broadcast."""


@dataclass(frozen=True)
class FeatureExtractor:
    """A key type and an `extract` function returning a block's feature keys and per-text offsets."""

    key_type: str
    extract: Callable[[TextBlock], tuple[pa.Array, np.ndarray]]


def count_features(texts: DataFrame, features: FeatureExtractor) -> DataFrame:
    """Count each `key` in all texts (`occurrences`) and in those with `learn` set (`learned`)."""

    def count_per_block(blocks: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            keys, offsets = features.extract(block)
            encoded = keys.dictionary_encode()
            codes, vocabulary = encoded.indices.to_numpy(), encoded.dictionary
            train_codes = codes[np.repeat(block.column("learn"), np.diff(offsets))]
            counts = [
                np.bincount(values, minlength=len(vocabulary))
                for values in (codes, train_codes)
            ]
            yield pa.record_batch(
                [vocabulary, *counts], ["key", "occurrences", "learned"]
            )

    schema = f"key {features.key_type}, occurrences long, learned long"
    partial_counts = map_blocks(texts.select("text", "learn"), count_per_block, schema)
    sums = [F.sum(name).alias(name) for name in ("occurrences", "learned")]
    return partial_counts.groupBy("key").agg(*sums)


def sum_weights(
    texts: DataFrame,
    features: FeatureExtractor,
    feature_table: DataFrame,
    weights: dict[str, Column],
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Sum each of `weights` over the features of each text, grouped by `doc_id`.

    The weights are columns of the materialized `feature_table`, which must contain every `key` and
    its `occurrences`.
    """
    weight_cols = [
        "key",
        *(weight.cast("double").alias(name) for name, weight in weights.items()),
    ]
    is_head = _is_head_feature(feature_table, head_size)
    head = texts.sparkSession.sparkContext.broadcast(
        feature_table.filter(is_head).select(weight_cols).toArrow().combine_chunks()
    )
    sum_fields = ", ".join(f"{name} double" for name in weights)
    schema = f"doc_id long, rare array<{features.key_type}>, {sum_fields}"
    score_blocks = partial(_sum_head_weights, features, head)
    head_sums = materialize(
        map_blocks(texts.select("doc_id", "text"), score_blocks, schema)
    )
    head.unpersist()
    tail_keys = head_sums.select("doc_id", explode("rare").alias("key"))
    tail_weights = lookup_join(
        tail_keys,
        feature_table.filter(~is_head).select(weight_cols),
        ["key"],
        store=False,
    )
    combined = head_sums.drop("rare").unionByName(tail_weights.drop("key"))
    return combined.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in weights]
    )


def _is_head_feature(feature_table: DataFrame, head_size: int) -> Column:
    """Return a predicate selecting at most `head_size` of the most frequent short features."""
    is_short = length("key") <= HEAD_KEY_BYTES
    frequency_bin = floor(4 * log2("occurrences"))
    bin_sizes = feature_table.filter(is_short).groupBy(frequency_bin).count().collect()
    for bin_id, size in sorted(bin_sizes, reverse=True):
        head_size -= size
        if head_size < 0:
            return is_short & (frequency_bin > bin_id)
    return is_short


def _sum_head_weights(
    features: FeatureExtractor, head: Broadcast, blocks: Iterator[TextBlock]
) -> Iterator[pa.RecordBatch]:
    head_keys = head.value["key"].combine_chunks()
    names = head.value.column_names[1:]
    weights = {name: np.append(head.value[name].to_numpy(), 0.0) for name in names}
    for block in blocks:
        keys, offsets = features.extract(block)
        encoded = keys.dictionary_encode()
        codes, vocabulary, rows = (
            encoded.indices.to_numpy(),
            encoded.dictionary,
            segment_ids(offsets),
        )
        # Build the hash table on the block's keys (the smaller side) and probe it with the head keys.
        head_indices = np.full(len(vocabulary) + 1, len(head_keys))
        head_indices[pc.index_in(head_keys, vocabulary).fill_null(-1).to_numpy()] = (
            np.arange(len(head_keys))
        )
        tail_positions = np.flatnonzero((head_indices == len(head_keys)).take(codes))
        sums = {
            name: np.bincount(
                rows, values[head_indices].take(codes), len(block)
            ).astype(float)
            for name, values in weights.items()
        }
        tail_keys = lists_by_row(
            rows[tail_positions], len(block), keys.take(tail_positions)
        )
        yield pa.record_batch(
            {"doc_id": block.column("doc_id"), "rare": tail_keys, **sums}
        )
