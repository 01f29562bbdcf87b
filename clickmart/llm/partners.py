"""Pair seeds not covered by a known passage with all of their earlier occurrences.

A pair is pruned only if its context windows overlap too little to contain a passage. Filtering runs
in tiles of bounded size: first against the union of many earlier occurrences, then, for the rows
that pass, against each occurrence individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from clickmart.llm.arrays import (
    to_binary_array,
    from_binary_array,
    changes,
    group_by_size,
    merge_intervals,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from clickmart.llm.blocks import BLOCK_BYTES, TextBlock, map_blocks
from clickmart.llm.buckets import map_recurring_seeds
from clickmart.llm.seeds import HASHING_BLOCK_BYTES, hash_words, rolling_hashes
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.sources.scratch import TempTables

TILE_ROWS = 1 << 14
"""Approximate number of rows per side (query and source) of a tile. Does not affect results."""

_SOURCES_AT_ONCE = 255
_ROWS_AT_ONCE = 512
_SLOT_BITS = 21
_PASS_BYTES, _MOST_PASSES = 200 << 20, 24
_SEED_BYTES, _MOST_SEED_PASSES = 20, 4


@dataclass(frozen=True)
class SearchConfig:
    """Passage match thresholds and the seed and context lengths derived from them."""

    min_words: int
    min_similarity: float

    @cached_property
    def seed_words(self) -> int:
        """The longest exact match, in words, guaranteed in any passage wherever its edits occur."""
        sizes = range(
            self.min_words, math.ceil(2 * self.min_words / self.min_similarity)
        )
        matched = {size: math.ceil(size * self.min_similarity - 1e-9) for size in sizes}
        return min(
            math.ceil(count / (size - count + 1)) for size, count in matched.items()
        )

    @property
    def min_matched(self) -> int:
        """The minimum number of words that a passage shares with its source."""
        return math.ceil(self.min_words * self.min_similarity - 1e-9)

    @property
    def margin(self) -> int:
        """The number of context words to compare on each side of a seed.

        Any passage of twice `min_words` has a half that also qualifies, so it is enough to search
        for shorter passages.
        """
        return math.ceil(2 * self.min_words / self.min_similarity) - self.seed_words

    @property
    def width(self) -> int:
        return self.seed_words + 2 * self.margin

    def share(self, size: int) -> float:
        """Return the minimum fraction of `size`-grams that a passage shares with its source.

        Each edit changes at most `size` n-grams (Ukkonen, 1992).
        """
        return (1 - size * (1 - self.min_similarity)) * (1 - 1e-9)


def find_uncovered_anchors(
    texts: DataFrame, search: SearchConfig, temp_tables: TempTables
) -> DataFrame:
    """Find the first seed not covered by `spans` in each match that may be part of a passage.

    Returns one row of `anchors` per document pair, each packed as `source_start << 32 | start`.
    """
    encode = partial(map, _encode_words)
    schema = ", ".join([*map(" ".join, texts.dtypes), "rest binary", "size int"])
    encoded = temp_tables.store(map_blocks(texts, encode, schema))
    n_words = encoded.agg(F.sum("size")).first()[0] or 0
    parts = _candidate_seeds(encoded, n_words, search, temp_tables)
    doc_seeds = (
        union_by_name(parts)
        .groupBy("doc_id")
        .agg(flatten(collect_list("seeds")).alias("seeds"))
    )
    padding = lit(bytes(2 * search.margin))
    codes = temp_tables.store(
        encoded.select("doc_id", concat(padding, "text", padding).alias("codes"))
    )
    temp_tables.drop(encoded)
    candidate_docs = temp_tables.store(doc_seeds.join(codes, "doc_id"))
    temp_tables.drop(codes, *parts)

    context = substring("codes", 2 * col("word") + 1, 2 * search.width).alias("context")
    rows = candidate_docs.select("doc_id", "codes", inline("seeds"))
    rows = rows.select("*", context, xxhash64("doc_id", "word").alias("lot")).drop(
        "codes"
    )
    n_seeds = candidate_docs.agg(F.sum(F.size("seeds.word"))).first()[0] or 0
    # Each pass rescans all candidate documents, so let it use as much disk as a seed pass needed.
    total_bytes = n_seeds * 2 * search.width
    budget = n_words * _SEED_BYTES // _MOST_SEED_PASSES
    passes = _num_shuffle_passes(
        total_bytes, min(total_bytes // (budget + 1) + 1, _MOST_PASSES)
    )
    schema = "doc_id long, source_doc_id long, anchors array<long>"
    anchors = []
    for pass_id in range(passes):
        tiles = _assign_tiles(rows.filter(pmod("seed", lit(passes)) == pass_id))
        anchors.append(
            temp_tables.store(tiles.mapInArrow(partial(_find_anchors, search), schema))
        )
    temp_tables.drop(candidate_docs)
    pairs = union_by_name(anchors).groupBy("doc_id", "source_doc_id")
    return pairs.agg(flatten(collect_list("anchors")).alias("anchors"))


def _num_shuffle_passes(size: int, max_passes: int) -> int:
    """Return how many passes to shuffle `size` bytes in, keeping one pass on disk at a time."""
    return min(size // _PASS_BYTES + 1, max_passes)


def _encode_words(block: TextBlock) -> pa.RecordBatch:
    """Encode each word as a nonzero 16-bit hash in `text`, with 16 more hash bits in `rest`."""
    words = block.words()
    hashes = hash_words(words)
    text, rest = (
        to_binary_array(half.astype(np.uint16), 2 * words.offsets).cast(pa.binary())
        for half in (hashes % 0xFFFF + 1, hashes >> 48)
    )
    columns = dict(
        zip(block.rows.type.names, block.rows.flatten()), text=text, rest=rest
    )
    return pa.record_batch(columns | {"size": np.diff(words.offsets).astype(np.int32)})


def _candidate_seeds(
    encoded: DataFrame, n_words: int, search: SearchConfig, temp_tables: TempTables
) -> list[DataFrame]:
    """Materialize one table per pass of the recurring seeds kept by `_filter_seeds_with_sources`.

    All occurrences of a seed belong to the same pass, so each pass is filtered before the next.
    """
    schema = (
        "seed long, doc_id long, word int, before int, open boolean, resumes boolean"
    )
    passes = _num_shuffle_passes(n_words * _SEED_BYTES, _MOST_SEED_PASSES)
    parts, n_seeds = [], n_words // passes
    for pass_id in range(passes):
        extract = partial(_extract_seeds, search, pass_id, passes)
        seeds = temp_tables.store(
            map_recurring_seeds(
                encoded,
                extract,
                n_seeds,
                _filter_uncovered_repeats,
                schema,
                HASHING_BLOCK_BYTES,
            )
        )
        parts.append(_filter_seeds_with_sources(seeds, search, temp_tables))
        temp_tables.drop(seeds)
    return parts


def _filter_uncovered_repeats(seeds: pa.RecordBatch) -> pa.Table:
    """Keep a bucket's `crowded` rows and the seeds with an uncovered occurrence after the first."""
    doc_id, word, uncovered = (
        np.asarray(seeds[name]) for name in ("doc_id", "word", "open")
    )
    offsets = run_offsets(seeds["seed"].to_numpy())
    starts = offsets[:-1]
    group_ids = segment_ids(offsets)
    is_repeat = doc_id > np.minimum.reduceat(doc_id, starts)[group_ids]
    is_repeat |= (
        word
        > np.minimum.reduceat(np.where(is_repeat, 2**31 - 1, word), starts)[group_ids]
    )
    mask = np.logical_or.reduceat(is_repeat & uncovered, starts)[
        group_ids
    ] | np.asarray(seeds["crowded"])
    return pa.table(seeds.drop_columns("crowded").filter(mask))


def _filter_seeds_with_sources(
    seeds: DataFrame, search: SearchConfig, temp_tables: TempTables
) -> DataFrame:
    """Collect, per document, the `seeds` that have an uncovered occurrence with an earlier source.

    A seed that always follows the same uncovered seed, such as one inside a frequently repeated
    line, cannot start a match and is dropped.
    """
    position = struct("doc_id", "word")
    latest_source = struct("doc_id", (col("word") - search.min_matched).alias("word"))
    starts_match = (F.min("before") < F.max("before")) | bool_or(
        col("open") & col("resumes")
    )
    seed_stats = seeds.groupBy("seed").agg(
        starts_match.alias("begins"),
        F.min(position).alias("first"),
        F.max(when(col("open"), latest_source)).alias("last"),
        ceil(count_if("open") / TILE_ROWS).alias("own_tiles"),
        ceil(F.count("*") / TILE_ROWS).alias("source_tiles"),
    )
    eligible = temp_tables.store(
        seed_stats.filter("begins AND first <= last").drop("begins", "first")
    )
    filtered = lookup_join(seeds, eligible, ["seed"], store=False).filter(
        "doc_id <= last.doc_id"
    )
    fields = struct(
        "seed", "word", "before", "open", "resumes", "own_tiles", "source_tiles"
    )
    doc_seeds = temp_tables.store(
        filtered.groupBy("doc_id").agg(collect_list(fields).alias("seeds"))
    )
    temp_tables.drop(eligible)
    return doc_seeds


def _extract_seeds(
    search: SearchConfig, pass_id: int, passes: int, block: TextBlock
) -> pa.RecordBatch:
    """Extract this pass's n-grams of `seed_words` words from the output of `_encode_words`.

    `before` is the code of the preceding word. `open` marks uncovered seeds, which have a word
    outside `spans`. `resumes` marks seeds that start a document or follow a covered seed.
    """
    rest = from_binary_array(block.rows.field("rest"))[0]
    spans = block.rows.field("spans")
    codes = rest.view(np.uint16).astype(np.uint32) << 16 | block.data.view(np.uint16)
    offsets = block.offsets // 2
    sizes = block.column("size")
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(
        offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_intervals(starts, starts + lengths)
    covered = np.zeros(len(codes), bool)
    covered[concat_ranges(starts, ends - starts - search.seed_words + 1)] = True
    hashes = rolling_hashes(
        np.pad(codes, (0, search.seed_words - 1)), search.seed_words
    )
    mask = hashes // passes * passes + pass_id == hashes
    counts = np.where(
        sizes >= search.min_matched, sizes - search.seed_words + 1, 0
    ).clip(0)
    mask[concat_ranges(offsets[:-1] + counts, sizes - counts)] = False
    positions = np.flatnonzero(mask)
    repeat_per_seed = partial(
        np.repeat, repeats=np.diff(np.searchsorted(positions, offsets))
    )
    word = (positions - repeat_per_seed(offsets[:-1])).astype(np.int32)
    columns = {
        "seed": hashes[positions],
        "doc_id": repeat_per_seed(block.column("doc_id")),
        "word": word,
        "before": codes[positions - 1].view(np.int32) * (word > 0),
        "open": ~covered[positions] & repeat_per_seed(sizes >= search.min_words),
        "resumes": (word == 0) | covered[positions - 1],
    }
    return pa.record_batch(columns)


def _assign_tiles(occurrences: DataFrame) -> DataFrame:
    """Partition into tiles so each query (`asks`) is paired with its seed's sources (`offers`)."""
    tile_expr = """explode(array_union(
        transform(sequence(0, own_tiles - 1), own -> own * source_tiles + pmod(lot, source_tiles)),
        transform(if(open, sequence(0, source_tiles - 1), array()), source ->
            pmod(lot, own_tiles) * source_tiles + source)
    ))"""
    tiled = occurrences.withColumn("tile", expr(tile_expr)).selectExpr(
        *(
            "doc_id",
            "word",
            "before",
            "resumes",
            "context",
            "xxhash64(seed, tile) AS tile",
        ),
        "open AND tile div source_tiles = pmod(lot, own_tiles) AS asks",
        "tile % source_tiles = pmod(lot, source_tiles) AS offers",
    )
    return tiled.repartition("tile").sortWithinPartitions("tile", "before", "doc_id")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
        if last_tile_start:
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_anchors(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = np.zeros((_SOURCES_AT_ONCE + 1) << 16, np.uint8)
    first_source = np.full(1 << _SLOT_BITS, _SOURCES_AT_ONCE, np.uint8)
    for batch in _rebatch_by_tile(batches):
        doc_ids, doc_idx = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        word = batch["word"].to_numpy().astype(np.int64)
        candidates = _pairs(search, batch, doc_idx << 32 | word, first_source, table)
        for query, source in map(np.hstack, group_by_size(candidates, BLOCK_BYTES)):
            pairs, anchors = (
                doc_idx[query] << 32 | doc_idx[source],
                word[source] << 32 | word[query],
            )
            order = np.argsort(pairs)
            offsets = run_offsets(pairs[order])
            anchor_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), anchors[order]
            )
            columns = [
                doc_ids[side] for side in np.divmod(pairs[order[offsets[:-1]]], 1 << 32)
            ]
            yield pa.record_batch(
                [*columns, anchor_lists], ["doc_id", "source_doc_id", "anchors"]
            )


def _pairs(
    search: SearchConfig,
    batch: pa.RecordBatch,
    positions: np.ndarray,
    first_source: np.ndarray,
    table: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs for alignment as 2 x N arrays of (query, earlier source) indices."""
    prev_word, resumes = (np.asarray(batch[name]) for name in ("before", "resumes"))
    query_rows, source_rows = (
        np.flatnonzero(batch[name]) for name in ("asks", "offers")
    )
    tile_ids = np.cumsum(changes(batch["tile"].to_numpy()), dtype=np.uint32)
    tile_ends = np.searchsorted(
        tile_ids[query_rows], np.arange(tile_ids[-1] + 1), "right"
    )
    words = (
        from_binary_array(batch["context"])[0].view(np.uint16).reshape(len(batch), -1)
    )
    slots = _bigram_slots(words, tile_ids)
    for start in range(0, len(source_rows), _SOURCES_AT_ONCE):
        sources = source_rows[start : start + _SOURCES_AT_ONCE]
        queries = query_rows[
            tile_ends[tile_ids[sources[0]] - 1] : tile_ends[tile_ids[sources[-1]]]
        ]
        # If the preceding words also match, the previous seed already represents this match.
        if (prev_word[sources] == prev_word[sources[0]]).all():
            queries = queries[
                resumes[queries] | (prev_word[queries] != prev_word[sources[0]])
            ]
        sources = sources[np.argsort(positions[sources])]
        earlier = np.searchsorted(
            positions[sources], positions[queries] - search.min_matched, "right"
        )
        queries, earlier = queries[earlier > 0], earlier[earlier > 0].astype(np.uint8)
        is_similar = _passes_union_filter(
            search, slots, queries, sources, earlier, first_source
        )
        queries, earlier = queries[is_similar], earlier[is_similar]
        pair_mask = resumes[queries, None] | (
            prev_word[queries, None] != prev_word[sources]
        )
        pair_mask &= tile_ids[queries, None] == tile_ids[sources]
        pair_mask &= np.arange(len(sources), dtype=np.uint8) < earlier[:, None]
        for size in (2, 1):
            rows = pair_mask.any(axis=1)
            columns = pair_mask.any(axis=0)
            if not rows.any():
                break
            queries, sources, pair_mask = (
                queries[rows],
                sources[columns],
                pair_mask[rows][:, columns],
            )
            ngrams = (_ngram_codes(words[side], size) for side in (queries, sources))
            _strike_unlike(search, size, *ngrams, pair_mask, table)
        else:
            rows, columns = pair_mask.nonzero()
            yield np.stack([queries[rows], sources[columns]])


def _ngram_codes(words: np.ndarray, size: int) -> np.ndarray:
    """Return a 16-bit code for each unigram or bigram, or zero if it includes padding."""
    if size == 1:
        return words
    left, right = words[:, :-1], words[:, 1:]
    return np.maximum(left * np.uint16(40503) + right, 1) * (
        np.minimum(left, right) > 0
    )


def _bigram_slots(words: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
    """Hash each bigram and its tile ID to `_SLOT_BITS` bits, or zero if it includes padding."""
    left, right = words[:, :-1], words[:, 1:]
    slots = np.left_shift(left, 16, dtype=np.uint32)
    slots += right
    slots += tile_ids[:, None]
    slots *= np.uint32(0x9E3779B1)
    slots >>= 32 - _SLOT_BITS
    np.maximum(slots, 1, out=slots)
    slots *= np.minimum(left, right) > 0
    return slots


def _passes_union_filter(
    search: SearchConfig,
    slots: np.ndarray,
    own: np.ndarray,
    sources: np.ndarray,
    earlier: np.ndarray,
    first_source: np.ndarray,
) -> np.ndarray:
    """Check whether each query in `own` shares enough bigrams with the union of earlier sources.

    A query that fails cannot match any individual source. `earlier` gives the number of sorted
    sources that precede each query. `first_source` is a scratch buffer mapping each slot to the
    first source containing it, and is filled with `_SOURCES_AT_ONCE` (no source) on entry and exit.
    """
    source_slots = slots[sources].ravel().astype(np.intp)
    is_similar = np.zeros(len(own), bool)
    np.minimum.at(
        first_source,
        source_slots,
        np.arange(len(sources), dtype=np.uint8).repeat(slots.shape[1]),
    )
    first_source[0] = _SOURCES_AT_ONCE
    for start in range(0, len(own), _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        shared = first_source.take(slots[own[chunk]]) < earlier[chunk, None]
        is_similar[chunk] = _has_dense_window(search, 2, shared)
    first_source.fill(_SOURCES_AT_ONCE)
    return is_similar


def _strike_unlike(
    search: SearchConfig,
    size: int,
    own: np.ndarray,
    sources: np.ndarray,
    pair_mask: np.ndarray,
    table: np.ndarray,
) -> None:
    """Clear the pairs in `pair_mask` that share too few `size`-grams for a passage at the seed.

    Hash collisions can only cause false positives. `table` is a scratch buffer that is all zeros on
    entry and exit.
    """
    table = table[: len(sources) << 16].reshape(-1, len(sources))
    indices = (sources, np.arange(len(sources))[:, None])
    table[indices] = sources > 0
    chunk_size = max(4096 // len(sources), 1)
    for start in range(0, len(own), chunk_size):
        chunk = pair_mask[start : start + chunk_size]
        shared = table.take(own[start : start + chunk_size], axis=0)
        shared_counts = shared.sum(axis=1, dtype=np.min_scalar_type(search.width))
        chunk &= shared_counts >= search.share(size) * search.min_words - size + 1
        rows, columns = chunk.nonzero()
        if len(rows):
            chunk[rows, columns] = _has_dense_window(
                search, size, shared[rows, :, columns] > 0
            )
    table[indices] = 0


def _has_dense_window(
    search: SearchConfig, size: int, shared: np.ndarray
) -> np.ndarray:
    """Check each row for a window of at least `min_words` at the seed with enough `shared` n-grams.

    A passage starts and ends with matching words, so the window must too. The exception is a row
    with enough overlap for a passage that extends beyond the margin and has no matching n-gram in
    the middle at which to split it.
    """
    min_overlap = search.share(size)
    margin = search.margin
    max_length = 2 * search.min_words / min_overlap
    # Use integer arithmetic, which is several times faster.
    cost, gain = Fraction(min_overlap).limit_denominator(10**6).as_integer_ratio()
    penalty = 2 * gain * search.width
    score_type = np.min_scalar_type(-4 * penalty).type
    shared = np.ascontiguousarray(shared.T)
    prefix_scores = np.zeros((len(shared) + 1, shared.shape[1]), score_type)
    prefix_scores[1:] = _prefix_scan(
        np.add, shared.astype(np.min_scalar_type(search.width))
    )
    may_extend = (
        prefix_scores[-1]
        >= margin + search.seed_words - size - (1 - min_overlap) * max_length
    )
    edge_penalties = ~(shared | may_extend) * score_type(penalty)
    prefix_scores *= gain
    prefix_scores -= cost * np.arange(len(prefix_scores), dtype=score_type)[:, None]
    prefix_min = _prefix_scan(
        np.minimum, prefix_scores[: margin + 1] + edge_penalties[: margin + 1]
    )
    first_end = margin + search.seed_words - size + 1
    min_extension = search.min_words - search.seed_words
    window_scores = prefix_scores[first_end:] - edge_penalties[first_end - 1 :]
    window_scores[:min_extension] -= prefix_min[margin - min_extension : margin]
    window_scores[min_extension:] -= prefix_min[margin]
    return window_scores.max(axis=0) >= (cost - gain) * (size - 1)


def _prefix_scan(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Compute `ufunc.accumulate` over whole rows by recursive doubling. Overwrites `rows`."""
    buffer, step = np.empty_like(rows), 1
    while step < len(rows):
        buffer[:step] = rows[:step]
        ufunc(rows[step:], rows[:-step], out=buffer[step:])
        rows, buffer, step = buffer, rows, 2 * step
    return rows
