"""Detect passages that are exact or near duplicates of earlier passages in the corpus.

Uses seed-chain-align: join on shared word n-grams (seeds), chain the collinear matches, and align
the chains. The first pass joins each seed only to its first occurrence in the corpus, so the number
of anchors is linear in the number of copies instead of quadratic. The second pass matches the seeds
that are still uncovered against all of their earlier occurrences.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickmart.llm.arrays import (
    as_list,
    bounded_slices,
    changes,
    first_occurrence_indices,
    group_by_size,
    lists_by_row,
    merge_intervals,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from clickmart.llm.blocks import BLOCK_BYTES, TextBlock, map_blocks, utf8
from clickmart.llm.buckets import map_recurring_seeds
from clickmart.llm.chaining import Aligner, Match, collinear_chains, group_into_regions
from clickmart.llm.coverage import Coverage
from clickmart.llm.documents import deduplicate_by_id
from clickmart.llm.partners import SearchConfig, find_uncovered_anchors
from clickmart.llm.seeds import hash_words, minimizer_runs, rolling_hashes
from clickmart.llm.spans import replace_spans
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.sources.scratch import TempTables, materialize, releasing_shuffles

REQUESTS_PER_BUNDLE = 1024
"""Target number of excerpts extracted per replica of a text. Does not affect results."""

SOURCES_PER_BUNDLE = 4096
"""Target number of sources aligned per replica of a text. Does not affect results."""

_WORD_BYTES = 6
_PAIR_KEYS = ["doc_id", "source_doc_id"]
_PASSAGE_COLUMNS = [
    *_PAIR_KEYS,
    "start",
    "end",
    "first_word",
    "n_words",
    "source_first_word",
    "source_n_words",
]
_PASSAGE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _PASSAGE_COLUMNS), "similarity double"]
)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_similarity: float = 0.8,
    seed_words: int = 5,
    seed_spacing: int = 10,
) -> DataFrame:
    """Return one row per passage in `doc_id` that is similar to an earlier one in `source_doc_id`.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each row has the passage's `start`
    and `end` in code points, its `first_word` and `n_words` (at least `min_words`), the same two
    fields for the source, and `similarity`: 1 - word edit distance / word count of the longer side.

    Seeds are n-grams of `seed_words` words, selected by content and at most `seed_spacing` apart.
    Two seeds that first occur in the same document trigger an alignment with it. Each seed is also
    joined on its surrounding context, in which case one match is enough. An exact duplicate of
    `min_words` words is therefore always aligned with a document that contains all of it, however
    common its parts are elsewhere. A long run of one repeated word has many possible alignments and
    may be only partially covered.

    A second pass searches the uncovered text with a seed at every word. These seeds are short
    enough (four words by default) that every passage contains an unedited one. Each is matched
    against all of its earlier occurrences, and one match is enough. The resulting passages are
    added, earliest source first, only if they cover a new word. A passage must start and end with
    two matching words, so edits closer than that to a boundary shorten it.

    The source is either a document with a smaller id or the same document. Within one document, a
    passage overlaps its source only if the text is periodic, and then starts at least `min_words`
    words after it.

    Null and empty texts yield no passages. Rows with a null id are dropped, and rows with the same
    id are deduplicated, keeping the maximum text. Other columns are ignored. Empty input returns an
    empty result.
    """
    margin = (min_words - seed_words - seed_spacing + 1) // 2
    if min(seed_words, seed_spacing) < 1 or 2 * margin < seed_words:
        raise ValueError("A passage needs room for two seeds and their spacing.")
    if not 0.5 < min_similarity <= 1:
        raise ValueError("The similarity must lie above a half, and at most at 1.")
    spark, padding = docs.sparkSession, 2 * min_words
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), utf8().alias("text"))
    )
    align = partial(map, partial(_align, min_words, min_similarity))
    with releasing_shuffles(spark), TempTables(spark) as temp_tables:
        extract_seeds = partial(
            _extract_seeds, seed_words, seed_spacing, margin, min_words
        )
        n_words = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _WORD_BYTES
        find_anchors = partial(_find_bucket_anchors, seed_words, margin)
        schema = """doc_id long, source_doc_id long, start int, source_start int, length int,
            seed long, word int, context int, windows array<int>"""
        n_seeds = 2 * n_words // (seed_spacing + 1)
        rows = temp_tables.store(
            map_recurring_seeds(texts, extract_seeds, n_seeds, find_anchors, schema)
        )
        hot_anchors = _find_anchors(
            rows.filter("seed IS NOT NULL"), seed_words, margin, temp_tables
        )
        anchors = union_by_name([rows.filter("seed IS NULL"), hot_anchors])
        chains = temp_tables.store(_build_chains(anchors, 2 * seed_words, 10 * padding))
        first_pass = materialize(
            map_blocks(_with_excerpts(chains, texts, padding), align, _PASSAGE_SCHEMA)
        )
    with releasing_shuffles(spark), TempTables(spark) as temp_tables:
        search = SearchConfig(min_words, min_similarity)
        spans = collect_set(struct("first_word", "n_words")).alias("spans")
        texts_with_spans = texts.join(
            temp_tables.store(first_pass.groupBy("doc_id").agg(spans)), "doc_id", "left"
        )
        pairs = temp_tables.store(
            find_uncovered_anchors(texts_with_spans, search, temp_tables)
        )
        sources = _texts_with_sources(pairs, texts_with_spans, padding, temp_tables)
        second_pass = map_blocks(
            sources, partial(_align_uncovered, search, padding), _PASSAGE_SCHEMA
        )
        return union_by_name(
            [first_pass, materialize(_filter_new_coverage(second_pass, first_pass))]
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the `spans` from `find_repeated_passages`, and `clean_text` with those spans removed.

    The first occurrence of each passage is kept. Null and duplicate ids are handled as in
    `find_repeated_passages`. Other columns are preserved unless an added column overwrites them.
    """
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    spans = passages.groupBy("doc_id").agg(sorted_spans)
    docs_with_spans = (
        deduplicate_by_id(docs).drop("spans").join(spans, "doc_id", "left")
    )
    docs_with_spans = docs_with_spans.withColumn("spans", coalesce("spans", array()))
    return docs_with_spans.withColumn("clean_text", replace_spans("text", "spans", ""))


def _extract_seeds(
    seed_words: int, spacing: int, margin: int, min_words: int, block: TextBlock
) -> pa.RecordBatch:
    """Extract the minimizer seeds from a block.

    `context` hashes the seed with `margin` words on each side, and is null if the text is too short
    on either side. `windows` holds the hashes of the `min_words`-word windows that have this seed
    as their central seed.
    """
    words = block.words()
    word_hashes = hash_words(words)
    hashes = rolling_hashes(word_hashes, seed_words)
    runs = minimizer_runs(
        hashes, words.offsets, seed_words, seed_words + spacing - 1, spacing
    )
    positions = runs.starts + hashes[runs.starts[:, None] + np.arange(spacing)].argmin(
        axis=1
    )
    contexts = rolling_hashes(np.pad(word_hashes, margin), seed_words + 2 * margin)[
        positions
    ]
    word_idx = positions - words.offsets[runs.rows]
    remaining_words = words.offsets[runs.rows + 1] - positions
    is_truncated = (word_idx < margin) | (remaining_words < seed_words + margin)
    window_starts = concat_ranges(runs.starts - margin, runs.counts)
    seed_idx = segment_ids(lengths_to_offsets(runs.counts))
    text_start, text_end = (
        words.offsets[runs.rows + side][seed_idx] for side in (0, 1)
    )
    in_bounds = (window_starts >= text_start) & (window_starts + min_words <= text_end)
    windows = rolling_hashes(word_hashes, min_words)[window_starts[in_bounds]].astype(
        np.int32
    )
    columns = {
        "seed": runs.seeds,
        "doc_id": block.column("doc_id")[runs.rows],
        "word": word_idx.astype(np.int32),
        "context": pa.array(contexts.astype(np.int32), mask=is_truncated),
        "windows": lists_by_row(seed_idx[in_bounds], len(positions), pa.array(windows)),
    }
    return pa.record_batch(columns)


def _find_bucket_anchors(
    seed_words: int, margin: int, bucket: pa.RecordBatch
) -> pa.Table:
    """Compute anchors in memory for the seeds whose occurrences are all in this bucket.

    Hot seeds (flagged `crowded`) are appended after the anchors for `_find_anchors` to process.
    """
    is_hot = np.asarray(bucket["crowded"])
    bucket = bucket.drop_columns("crowded")
    seeds = bucket.filter(~is_hot).sort_by(
        [("doc_id", "ascending"), ("word", "ascending")]
    )
    doc_id, word_idx = (seeds[name].to_numpy() for name in ("doc_id", "word"))
    first_by_seed = first_occurrence_indices(seeds["seed"].to_numpy())
    context_rows = np.flatnonzero(seeds["context"].is_valid())
    contexts, windows = (
        seeds[name].take(context_rows) for name in ("context", "windows")
    )
    first_by_context = np.full(len(seeds), -1)
    first_by_context[context_rows] = context_rows[
        first_occurrence_indices(
            (first_by_seed[context_rows] << 32) + contexts.to_numpy()
        )
    ]
    window_rows = np.repeat(context_rows, windows.value_lengths().to_numpy())
    first_by_window = window_rows[
        first_occurrence_indices(
            (first_by_context[window_rows] << 32) + windows.flatten().to_numpy()
        )
    ]
    # Seed and window matches are redundant if they point to the same occurrence as the context.
    seed_rows = np.flatnonzero(first_by_seed != first_by_context)
    window_pairs = np.unique(
        (window_rows << 32 | first_by_window)[
            first_by_window != first_by_context[window_rows]
        ]
    )
    target_rows = np.concatenate([seed_rows, context_rows, window_pairs >> 32])
    source_rows = np.concatenate(
        [
            first_by_seed[seed_rows],
            first_by_context[context_rows],
            window_pairs & 0xFFFFFFFF,
        ]
    )
    margins = np.where(np.arange(len(target_rows)) < len(seed_rows), 0, margin).astype(
        np.int32
    )
    columns = {
        "doc_id": doc_id[target_rows],
        "source_doc_id": doc_id[source_rows],
        "start": word_idx[target_rows] - margins,
        "source_start": word_idx[source_rows] - margins,
        "length": seed_words + 2 * margins,
    }
    anchors = pa.table(columns).filter(doc_id[source_rows] < doc_id[target_rows])
    return pa.concat_tables(
        [anchors, pa.table(bucket.filter(is_hot))], promote_options="default"
    )


def _find_anchors(
    seeds: DataFrame, seed_words: int, margin: int, temp_tables: TempTables
) -> DataFrame:
    """Join each seed, with and without context, to its first occurrence in an earlier document.

    Near the boundaries of a duplicate passage, that occurrence may not share all of the seed's
    windows. The few unmatched windows are joined to their own first occurrences.
    """
    keyed = seeds.selectExpr(
        "doc_id",
        f"""stack(2, seed, word, {seed_words}, NULL,
            if(context IS NULL, NULL, xxhash64(seed, context)),
            word - {margin}, {seed_words + 2 * margin}, windows
        ) AS (key, start, length, windows)""",
    )
    joined = _join_first_occurrence(keyed.filter("key IS NOT NULL"), temp_tables)
    with_unmatched = joined.withColumn(
        "windows", array_except("windows", "source_windows")
    )
    joined = temp_tables.store(with_unmatched.drop("source_windows"))
    unmatched_windows = joined.select(
        *keyed.columns, explode("windows").alias("window")
    )
    rekeyed = unmatched_windows.withColumn("key", xxhash64("key", "window"))
    return union_by_name([joined, _join_first_occurrence(rekeyed, temp_tables)]).filter(
        "source_doc_id < doc_id"
    )


def _join_first_occurrence(keyed: DataFrame, temp_tables: TempTables) -> DataFrame:
    """Join each row to the first occurrence of its `key`, dropping single-document keys."""
    fields = ("doc_id", "start", "windows")
    first = F.min(struct(*fields)).alias("first")
    key_stats = keyed.groupBy("key").agg(first, F.max("doc_id").alias("last_doc_id"))
    sources = key_stats.filter("first.doc_id < last_doc_id").selectExpr(
        "key", *(f"first.{name} AS source_{name}" for name in fields)
    )
    return lookup_join(keyed, temp_tables.store(sources), ["key"], store=False)


def _build_chains(anchors: DataFrame, min_matched: int, max_distance: int) -> DataFrame:
    """Build the `chains` for each document pair and `region`.

    A chain is a list of (start, source_start, length) matches. Distant chains go into separate
    regions, so the text between them is never shuffled.
    """

    def chain_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chains = (
            collinear_chains(matches, min_matched)
            for matches in _maximal_matches(batch["anchors"])
        )
        regions = [
            group_into_regions(pair_chains, max_distance) for pair_chains in chains
        ]
        regions_type = pa.list_(pa.list_(pa.list_(pa.list_(pa.int32()))))
        return batch.select(_PAIR_KEYS).append_column(
            "regions", pa.array(regions, regions_type)
        )

    anchor_list = collect_list(struct("start", "source_start", "length")).alias(
        "anchors"
    )
    pairs = anchors.groupBy(_PAIR_KEYS).agg(
        anchor_list, F.sum("length").alias("matched")
    )
    schema = "doc_id long, source_doc_id long, regions array<array<array<array<int>>>>"
    candidates = pairs.filter(col("matched") >= min_matched)
    chained = candidates.mapInArrow(lambda batches: map(chain_batch, batches), schema)
    return chained.select(*_PAIR_KEYS, posexplode("regions").alias("region", "chains"))


def _maximal_matches(anchors: pa.ListArray) -> Iterator[list[Match]]:
    """Merge overlapping anchors on the same diagonal into maximal matches, per anchor list."""
    pair_idx = segment_ids(lengths_to_offsets(anchors.value_lengths().to_numpy()))
    start, source_start, length = (
        field.to_numpy() for field in anchors.flatten().flatten()
    )
    order = np.lexsort((source_start - start, pair_idx))
    pair_idx = pair_idx[order]
    diagonal = (source_start - start)[order]
    is_group_start = changes(pair_idx) | changes(diagonal)
    # Pack the (pair, diagonal) group index into the high bits so different groups never merge.
    packed_starts = (np.cumsum(is_group_start) - 1 << 32) + start[order]
    merged_starts, merged_ends = merge_intervals(
        packed_starts, packed_starts + length[order]
    )
    group_idx, start = np.divmod(merged_starts, 1 << 32)
    fields = (
        start,
        start + diagonal[is_group_start][group_idx],
        merged_ends - merged_starts,
    )
    matches = list(zip(*(field.tolist() for field in fields)))
    offsets = np.searchsorted(
        pair_idx[is_group_start][group_idx], np.arange(len(anchors) + 1)
    ).tolist()
    return (matches[first:end] for first, end in pairwise(offsets))


def _with_excerpts(chains: DataFrame, texts: DataFrame, padding: int) -> DataFrame:
    """Attach excerpts of both texts that span each region's chains plus `padding` words per side."""
    matches = flatten("chains")

    def build_request(side: int) -> Column:
        first = array_min(transform(matches, lambda match: match[side])) - padding
        end = (
            array_max(transform(matches, lambda match: match[side] + match[2]))
            + padding
        )
        bounds = greatest(first, lit(0)).alias("first"), end.alias("end")
        return struct(
            col(_PAIR_KEYS[side]).alias("holder"),
            lit(side == 0).alias("later"),
            *bounds,
        )

    requests = chains.select("*", inline(array(build_request(0), build_request(1))))
    excerpts = _fetch_excerpts(
        requests.withColumn("chains", when(col("later"), col("chains"))), texts
    )
    side = struct("later", "chains", "first", "text", "origin")
    paired = excerpts.groupBy(*_PAIR_KEYS, "region").agg(
        sort_array(collect_list(side)).alias("sides")
    )
    paired = paired.selectExpr(*_PAIR_KEYS, "sides[0] AS source", "sides[1] AS own")
    return paired.selectExpr(
        *_PAIR_KEYS, "own.*", "source.text source_text", "source.first source_first"
    )


def _fetch_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the requests to their texts and apply `_extract_excerpts`."""
    bundles = _bundle_requests(
        requests, texts.select(col("doc_id").alias("holder"), "text")
    )
    schema = ", ".join([*map(" ".join, requests.dtypes), "text binary", "origin long"])
    return map_blocks(bundles, _extract_excerpts, schema)


def _bundle_requests(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Each holder's `text` with its `requests`, in bundles of about `REQUESTS_PER_BUNDLE` at most.

    One source may be very long and be asked for by a large share of all documents. It is copied
    and split into words once per bundle, and its bundles go to different tasks.
    """
    bundle_count = ceil(count("*") / REQUESTS_PER_BUNDLE).alias("bundles")
    hot_keys = materialize(
        requests.groupBy("holder").agg(bundle_count).filter("bundles > 1")
    )
    requests_with_counts, texts_with_counts = (
        lookup_join(side, hot_keys, ["holder"], "left", store=False, selective=True)
        for side in (requests, texts)
    )
    n_bundles = coalesce("bundles", lit(1))
    salted = requests_with_counts.groupBy(
        "holder", pmod(xxhash64(*_PAIR_KEYS, "first"), n_bundles).alias("bundle")
    )
    bundled = salted.agg(collect_list(struct(*requests.columns)).alias("requests"))
    replicated = texts_with_counts.withColumn(
        "bundle", explode(sequence(lit(0), n_bundles - 1))
    )
    return bundled.join(replicated, ["holder", "bundle"]).select("text", "requests")


def _extract_excerpts(blocks: Iterator[TextBlock]) -> Iterator[pa.RecordBatch]:
    """Yield each request with the text of words [`first`, `end`) and its code point offset."""
    for block in blocks:
        words, request_lists = block.words(), block.rows.field("requests")
        requests, rows = request_lists.flatten(), segment_ids(
            lengths_to_offsets(request_lists.value_lengths().to_numpy())
        )
        first, end = (
            words.offsets[rows] + requests.field(bound) for bound in ("first", "end")
        )
        starts, ends = (
            words.starts[first],
            words.ends[np.minimum(end, words.offsets[rows + 1]) - 1],
        )
        origins = block.code_points(rows, starts)
        for chunk in bounded_slices(lengths_to_offsets(ends - starts), BLOCK_BYTES):
            texts = [
                block.data[byte_range].tobytes()
                for byte_range in map(slice, starts[chunk], ends[chunk])
            ]
            columns = [
                *requests[chunk].flatten(),
                pa.array(texts, pa.binary()),
                origins[chunk],
            ]
            yield pa.record_batch(columns, [*requests.type.names, "text", "origin"])


def _shift_chains(
    chains: list[list[Match]], offset: int, source_offset: int
) -> list[list[Match]]:
    """Make chain positions relative to excerpts that start at the given word offsets."""
    return [
        [
            (start - offset, source_start - source_offset, length)
            for start, source_start, length in chain
        ]
        for chain in chains
    ]


def _align(min_words: int, min_similarity: float, block: TextBlock) -> pa.RecordBatch:
    """Align each pair of excerpts in a block and return the matching passages."""
    records, similarities = [], []
    for row, pair in enumerate(block.rows.to_pylist()):
        offset = pair["first"]
        source_offset = pair["source_first"]
        chains = _shift_chains(pair["chains"], offset, source_offset)
        word_lists = (pair[name].lower().split() for name in ("text", "source_text"))
        self_offset = (
            offset - source_offset
            if pair["doc_id"] == pair["source_doc_id"]
            else math.inf
        )
        for passage in Aligner(
            *word_lists, min_words, min_similarity, self_offset
        ).passages(chains):
            records.append(
                (
                    row,
                    passage.start,
                    passage.end,
                    passage.source_start,
                    passage.source_end,
                )
            )
            similarities.append(passage.similarity)
    rows, start, end, source_start, source_end = (
        np.array(records, np.int64).reshape(-1, 5).T
    )
    words = block.words()
    byte_bounds = [
        words.starts[words.offsets[rows] + start],
        words.ends[words.offsets[rows] + end - 1],
    ]
    columns = [
        *(block.column(name)[rows] for name in _PAIR_KEYS),
        *(
            block.column("origin")[rows]
            + block.code_points(rows, np.stack(byte_bounds))
        ),
        block.column("first")[rows] + start,
        end - start,
        block.column("source_first")[rows] + source_start,
        source_end - source_start,
        np.array(similarities, float),
    ]
    return pa.record_batch(columns, [*_PASSAGE_COLUMNS, "similarity"])


def _texts_with_sources(
    pairs: DataFrame, texts_with_spans: DataFrame, padding: int, temp_tables: TempTables
) -> DataFrame:
    """Return, per `doc_id` and `bundle`, a row with the text and `spans`, then its sorted sources.

    Anchors mark only the start of each match, so source excerpts extend to the end of the text.
    """
    ids = pairs.select(explode(array(*_PAIR_KEYS)).alias("doc_id")).distinct()
    texts = lookup_join(
        texts_with_spans,
        temp_tables.store(ids),
        ["doc_id"],
        store=False,
        selective=True,
    )
    texts = temp_tables.store(texts)
    bundle_count = ceil(count("*") / SOURCES_PER_BUNDLE).alias("copies")
    bundles_per_doc = temp_tables.store(pairs.groupBy("doc_id").agg(bundle_count))
    requests = lookup_join(pairs, bundles_per_doc, ["doc_id"], store=False).selectExpr(
        *(*_PAIR_KEYS, "anchors", "source_doc_id AS holder", f"{2**31 - 1} AS end"),
        f"int(greatest(shiftright(array_min(anchors), 32) - {padding}, 0)) AS first",
        "pmod(xxhash64(source_doc_id), copies) AS bundle",
    )
    replicated = texts.join(bundles_per_doc, "doc_id").selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS bundle"
    )
    rows = union_by_name([replicated, _fetch_excerpts(requests, texts)]).drop(
        "copies", "holder", "end", "origin"
    )
    partitioned = rows.repartition("doc_id", "bundle")
    return partitioned.sortWithinPartitions(
        "doc_id", "bundle", asc_nulls_first("source_doc_id")
    )


def _align_uncovered(
    search: SearchConfig, padding: int, blocks: Iterator[TextBlock]
) -> Iterator[pa.RecordBatch]:
    """Align the output of `_texts_with_sources`, skipping sources that cannot add coverage."""

    def unpack_rows(block: TextBlock) -> Iterator[tuple]:
        field = block.rows.field
        int_columns = (
            field(name).to_pylist() for name in (*_PAIR_KEYS, "bundle", "first")
        )
        return zip(*int_columns, as_list(block.texts), field("anchors"), field("spans"))

    rows = (row for block in blocks for row in unpack_rows(block))
    batches = (
        _align_bundle(search, padding, bundle)
        for _, bundle in groupby(rows, itemgetter(0, 2))
    )
    return map(
        pa.concat_batches, group_by_size(filter(None, batches), BLOCK_BYTES >> 4)
    )


def _align_bundle(
    search: SearchConfig, padding: int, rows: Iterator[tuple]
) -> pa.RecordBatch | None:
    doc_id, *_, text, _, spans = next(rows)
    coverage = Coverage(search, text)
    records = []
    similarities = []
    for span in spans.as_py() or []:
        coverage.cover(span["first_word"], span["n_words"])
    for _, source_doc_id, _, excerpt_offset, excerpt, anchors, _ in rows:
        if not coverage.may_grow_by(excerpt):
            continue
        source_start, start = np.divmod(anchors.values.to_numpy(), 1 << 32)
        length = np.full_like(start, search.seed_words)
        seeds = to_struct_array(start=start, source_start=source_start, length=length)
        [matches] = _maximal_matches(pa.ListArray.from_arrays([0, len(seeds)], seeds))
        source_words = excerpt.lower().split()
        for region in group_into_regions(
            collinear_chains(matches, search.seed_words), 10 * padding
        ):
            region_starts = (min(chain[0][side] for chain in region) for side in (0, 1))
            offset, source_offset = (
                max(word_idx - padding, 0) for word_idx in region_starts
            )
            word_lists = (
                coverage.words[offset:],
                source_words[source_offset - excerpt_offset :],
            )
            self_offset = (
                offset - source_offset if doc_id == source_doc_id else math.inf
            )
            aligner = Aligner(
                *word_lists, search.min_words, search.min_similarity, self_offset
            )
            for passage in aligner.passages(
                _shift_chains(region, offset, source_offset)
            ):
                span = offset + passage.start, passage.end - passage.start
                source_span = (
                    source_offset + passage.source_start,
                    passage.source_end - passage.source_start,
                )
                coverage.cover(*span)
                records.append((doc_id, source_doc_id, *span, *source_span))
                similarities.append(passage.similarity)
    if not records:
        return None
    columns = list(np.array(records, np.int64).T)
    block = TextBlock(to_struct_array(text=[text]))
    words, (first_word, n_words) = block.words(), columns[2:4]
    byte_bounds = np.stack(
        [words.starts[first_word], words.ends[first_word + n_words - 1]]
    )
    columns[2:2] = block.code_points(np.zeros_like(first_word), byte_bounds)
    return pa.record_batch(
        [*columns, np.array(similarities)], [*_PASSAGE_COLUMNS, "similarity"]
    )


def _filter_new_coverage(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the `candidates` with a word not already covered by `existing` or an earlier source."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_doc_id, covered_mask = None, 0
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("doc_id", "first_word", "n_words")
            )
            adds_coverage = np.zeros(len(batch), bool)
            for row, (doc_id, first_word, n_words) in enumerate(zip(*columns)):
                previous_mask = covered_mask if doc_id == current_doc_id else 0
                current_doc_id = doc_id
                covered_mask = previous_mask | ((1 << n_words) - 1) << first_word
                adds_coverage[row] = covered_mask != previous_mask
            yield batch.filter(adds_coverage & np.asarray(batch["new"])).drop_columns(
                "new"
            )

    combined = union_by_name(
        [
            existing.withColumn("new", lit(False)),
            candidates.withColumn("new", lit(True)),
        ]
    )
    sort_keys = [
        "doc_id",
        "new",
        "source_doc_id",
        desc("n_words"),
        desc("similarity"),
        *_PASSAGE_COLUMNS,
    ]
    return (
        combined.repartition("doc_id")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(filter_partition, _PASSAGE_SCHEMA)
    )
