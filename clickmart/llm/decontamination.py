"""Detect benchmark contamination in a training corpus using one FM-index per shard.

The corpus is never shuffled: each task indexes its texts shard by shard and searches them for the
benchmark's phrases, so skewed sources and duplicates cost no more than other rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from clickmart.llm.arrays import (
    lists_by_row,
    merge_intervals,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from clickmart.llm.blocks import NOT_ALPHANUMERIC, TextBlock, block_column, utf8
from clickmart.llm.documents import with_struct_fields
from clickmart.llm.fm_index import NO_SYMBOL, FmIndex
from clickmart.llm.spans import replace_spans
from clickmart.sources.scratch import TempTables, materialize

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_ITEM_TYPE = pa.struct({"item_id": pa.string(), "text": pa.binary()})
_ITEM_OVERHEAD_BYTES = 64
_ABSENT, _END_OF_TEXT, _FIRST_WORD = range(3)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    batch_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words of each `text` that match a phrase from `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased.
    An item's phrases are its n-grams of `window` words, or the whole item if it is shorter. Adds:

    - `n_words` and `n_hit`: the total and matched word counts; `contaminated` if any word matched;
    - `item_ids`: the distinct ids of the matched items, sorted as strings;
    - `spans`: the maximal runs of matched words, in code points and in words;
    - `clean_text`: the text with those spans removed.

    The benchmark is broadcast in batches of at most `batch_bytes`, or a single oversized item. Each
    batch takes one pass over the corpus, and at most two passes are materialized at a time. A shard
    holds about `shard_bytes` of whole texts.

    Rows are processed independently, even with null or duplicate ids. Null and empty texts have no
    words, in either input. An item with a null id still matches but is omitted from `item_ids`. An
    empty benchmark matches nothing. Other columns are preserved unless an output column has the
    same name.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession

    def search_batch(df: DataFrame, items: pa.StructArray) -> DataFrame:
        search = partial(_search_shards, spark.sparkContext.broadcast(items), window)
        inputs = (utf8(), "item_ids", "spans")
        return with_struct_fields(
            df, block_column(search, _FINDINGS_SCHEMA, *inputs, block_bytes=shard_bytes)
        )

    empty_findings = struct(
        array().cast("array<string>").alias("item_ids"),
        array().cast(_SPANS_TYPE).alias("spans"),
    )
    batches = _item_batches(benchmark, batch_bytes)
    result = search_batch(with_struct_fields(docs, empty_findings), next(batches))
    previous_tables = []
    with TempTables(spark) as temp_tables:
        for items in batches:
            partial_result = temp_tables.store(result)
            temp_tables.drop(*previous_tables)
            result, previous_tables = search_batch(partial_result, items), [
                partial_result
            ]
        if previous_tables:
            result = materialize(result)
    return result.withColumns(
        {
            "contaminated": col("n_hit") > 0,
            "clean_text": replace_spans("text", "spans", ""),
        }
    )


def _item_batches(benchmark: DataFrame, batch_bytes: int) -> Iterator[pa.StructArray]:
    """Yield the items in size-limited batches. Always yields at least one, which may be empty."""
    items = benchmark.select(col("item_id").cast("string"), utf8())
    batch, total_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + _ITEM_OVERHEAD_BYTES
        if batch and total_bytes + item_bytes > batch_bytes:
            yield pa.array(batch, _ITEM_TYPE)
            batch, total_bytes = [], 0
        batch.append((item_id, bytes(text)))
        total_bytes += item_bytes
    yield pa.array(batch, _ITEM_TYPE)


class _PhraseIndex:
    """Inverted index from each distinct phrase in a batch to the items that contain it."""

    def __init__(self, items: pa.StructArray, window: int):
        words = TextBlock(items).words(NOT_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        item_lengths = np.diff(words.offsets)
        counts = np.where(item_lengths > 0, np.maximum(item_lengths - window + 1, 1), 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        item_indices = segment_ids(lengths_to_offsets(counts))
        padded = np.pad(encoded.indices.to_numpy(), (0, window))
        phrases = np.lib.stride_tricks.sliding_window_view(padded, window)[starts]
        phrases[np.arange(window) >= item_lengths[item_indices, None]] = NO_SYMBOL
        self._vocabulary = encoded.dictionary
        self._words, phrase_ids = np.unique(phrases, axis=0, return_inverse=True)
        self._items = item_indices[np.argsort(phrase_ids)]
        self._item_offsets = lengths_to_offsets(np.bincount(phrase_ids))
        self._item_ids = items.field("item_id").to_numpy(zero_copy_only=False)
        self.lengths = (self._words != NO_SYMBOL).sum(axis=1)

    def spelled_in(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and shard encodings of the phrases whose words are all in `vocabulary`."""
        indices = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(NO_SYMBOL).to_numpy()
        )
        symbols = np.full(len(self._vocabulary) + 1, _ABSENT, np.int32)
        symbols[indices] = np.arange(len(vocabulary)) + _FIRST_WORD
        symbols[NO_SYMBOL] = NO_SYMBOL
        encoded_phrases = symbols[self._words]
        candidate_ids = np.flatnonzero((encoded_phrases != _ABSENT).all(axis=1))
        return candidate_ids, encoded_phrases[candidate_ids]

    def item_ids(self, phrase_ids: np.ndarray) -> set[str]:
        """Return the ids of the items that contain any of the given phrases."""
        phrase_ids = np.unique(phrase_ids)
        starts = self._item_offsets[phrase_ids]
        ends = self._item_offsets[phrase_ids + 1]
        return set(
            self._item_ids[self._items[concat_ranges(starts, ends - starts)]]
        ) - {None}


def _search_shards(
    items: Broadcast, window: int, shards: Iterator[TextBlock]
) -> Iterator[pa.Array]:
    phrase_index = _PhraseIndex(items.value, window)
    return (_search(shard, phrase_index) for shard in shards)


def _search(shard: TextBlock, phrase_index: _PhraseIndex) -> pa.Array:
    """Index a shard and merge its phrase matches with the findings from previous batches."""
    words = shard.words(NOT_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT
    )
    row_offsets = words.offsets + np.arange(len(shard) + 1)
    candidate_ids, encoded_phrases = phrase_index.spelled_in(encoded.dictionary)
    matched, positions = FmIndex(symbols).find(encoded_phrases)
    sort_order = np.argsort(positions)
    matched = candidate_ids[matched[sort_order]]
    positions = positions[sort_order]

    item_ids = shard.rows.field("item_ids").to_pylist()
    match_offsets = np.searchsorted(positions, row_offsets)
    for row in np.flatnonzero(np.diff(match_offsets)):
        matched_item_ids = phrase_index.item_ids(
            matched[match_offsets[row] : match_offsets[row + 1]]
        )
        item_ids[row] = sorted(matched_item_ids.union(item_ids[row]))

    previous_spans = shard.rows.field("spans")
    previous_offsets = np.repeat(
        row_offsets[:-1], previous_spans.value_lengths().to_numpy()
    )
    starts = np.append(
        positions, previous_offsets + previous_spans.flatten().field("first_word")
    )
    lengths = np.append(
        phrase_index.lengths[matched], previous_spans.flatten().field("n_words")
    )
    starts, ends = merge_intervals(starts, starts + lengths)
    rows = np.searchsorted(row_offsets, starts, "right") - 1
    byte_bounds = np.stack([words.starts[starts - rows], words.ends[ends - rows - 1]])
    start, end = shard.code_points(rows, byte_bounds)
    spans = to_struct_array(
        start=start,
        end=end,
        first_word=starts - row_offsets[rows],
        n_words=ends - starts,
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.bincount(rows, ends - starts, len(shard)).astype(np.int64),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=lists_by_row(rows, len(shard), spans),
    )
