"""Tests for benchmark decontamination and its FM-index, using naive scans as the reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmart.llm import queries
from clickmart.llm.decontamination import find_contamination
from clickmart.llm.fm_index import NO_SYMBOL, FmIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_scan(texts, items):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for text in texts:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200),
    st.integers(1, 9),
    st.randoms(),
)
def test_fm_index_finds_all_occurrences(symbols, sample_rate, rng):
    patterns = [rng.choices(symbols, k=rng.randint(1, 4)) for _ in range(8)]
    padded = np.array(
        [pattern + [NO_SYMBOL] * (4 - len(pattern)) for pattern in patterns]
    )
    assert sorted(zip(*FmIndex(np.array(symbols), sample_rate).find(padded))) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "batch_bytes": 500}])
def test_matches_reference_across_shard_and_batch_sizes(spark, sizes):
    rng = random.Random(1)
    long_item = generate_prose(rng, 30)
    short_item = generate_prose(rng, 12)
    items = [
        (10, long_item),
        (9, short_item),
        (9, short_item),
        (2, f"{short_item} {long_item}"),
        (3, "two words"),
    ]
    items += [(4, None), (5, "?!"), (None, "one"), (6, "ab " * 12), (7, "ÄÖÜ ß")]
    halves = [
        " ".join(half) for half in (short_item.split()[:6], short_item.split()[6:])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        " ".join(long_item.split()[:9]),
        long_item.replace(" ", " -- ").title(),
    ]
    texts += [
        f"{generate_prose(rng, 60_000)} {short_item} {long_item} {generate_prose(rng, 5)} {short_item}"
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    rows_by_id = collect_by_id(
        find_contamination(docs, make_benchmark(spark, items), **sizes)
    )
    for doc_id, expected in enumerate(reference_scan(texts, items)):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == expected
        assert row.contaminated == (row.n_hit > 0) and row["a.b"] == "other"
        assert len(split_words(row.clean_text)) == row.n_words - row.n_hit


def test_merges_overlapping_and_adjacent_matches_into_one_span(spark):
    docs = make_documents(spark, ["é😀 A b, c; d e. Ü f-g!", None])
    benchmark_df = make_benchmark(spark, [(1, "a b c"), (2, "d e"), (3, "f g")])
    rows_by_id = collect_by_id(find_contamination(docs, benchmark_df, window=2))
    assert [tuple(span) for span in rows_by_id[0].spans] == [
        (3, 14, 1, 5),
        (18, 21, 7, 2),
    ]
    assert (rows_by_id[0].clean_text, rows_by_id[1].clean_text) == ("é😀 . Ü !", None)


def test_handles_null_ids_duplicate_ids_and_empty_inputs(spark):
    docs = make_documents(spark, ["a b", "a b", "a b", "c"], ids=[None, 1, 1, 1])
    benchmark_df = make_benchmark(spark, [(1, "a")])
    assert sorted(
        row.n_hit for row in find_contamination(docs, benchmark_df).collect()
    ) == [0, 1, 1, 1]
    assert not any(
        row.n_hit for row in find_contamination(docs, benchmark_df.limit(0)).collect()
    )
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []


def test_benchmark_contamination_query_matches_reference(spark, sample_dir):
    texts = read_texts(sample_dir)
    items = read_texts(sample_dir, "benchmark")
    rows_by_id = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    assert any(row.contaminated for row in rows_by_id.values())
    for doc_id, (n_words, n_hit, ids) in zip(
        texts, reference_scan(texts.values(), items.items())
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert rows_by_id[doc_id][1:6] == (n_words, n_hit, len(ids), digest, n_hit > 0)


def test_multiple_batches_retain_only_one_corpus_checkpoint(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "clickmart.sources.scratch._checkpoint_folder", lambda _: str(tmp_path)
    )
    items = [(item_id, f"item number {item_id}") for item_id in range(5)]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    docs = make_documents(spark, ["item number 0 and item number 4"])
    assert find_contamination(docs, benchmark_df, batch_bytes=1).first().item_ids == [
        "0",
        "4",
    ]
    assert len(list(tmp_path.iterdir())) == 1
