"""Tests for exact substring deduplication and its suffix arrays.

The reference implementation tracks every sliding byte window in a set.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmart.llm import queries
from clickmart.llm.exact_repeats import remove_repeats
from clickmart.llm.induced_sorting import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)


def reference_remove_repeats(texts, length):
    """Return the removed spans and remaining bytes, keyed by document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            deduplicated,
        )
    return results


def run_repeat_removal(docs, **options):
    rows_by_id = collect_by_id(remove_repeats(docs, **options))
    return {
        doc_id: (list(map(tuple, row.spans)), row.kept)
        for doc_id, row in rows_by_id.items()
    }


def assert_valid_suffix_and_lcp_arrays(data):
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    plcp = permuted_lcp_array(np.frombuffer(data, np.uint8), suffixes)
    for prev_start, start in zip([len(data), *suffixes], suffixes):
        assert plcp[start] == len(
            os.path.commonprefix([data[prev_start:], data[start:]])
        )


@settings(deadline=None, database=None, max_examples=300)
@given(st.binary() | st.lists(st.sampled_from(b"\0\1\xff"), max_size=300).map(bytes))
def test_suffix_arrays_of_short_strings(data):
    assert_valid_suffix_and_lcp_arrays(data)


def test_suffix_arrays_of_long_and_self_similar_strings():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    text = generate_prose(random.Random(1), 2500).encode()
    for data in (fibonacci, b"a" * 1000, b"abc" * 500, text + text[:500]):
        assert_valid_suffix_and_lcp_arrays(data)


def test_handles_edge_case_rows_and_repeat_boundaries(spark):
    rng = random.Random(2)
    base_text = "".join(rng.choices("abcdefgh", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text[:99],
        base_text[1:101],
        base_text[:60],
        base_text[60:120],
    ]
    texts += [
        base_text[:100] + base_text[200:300],
        base_text[:100] + "|" + base_text[200:300],
    ]
    texts += [
        base_text[:99] + "é",
        "-" + base_text[:99] + "è",
        "z" * 100,
        "y" * 101,
        "vw" * 51,
    ]
    texts += [
        (generate_prose(rng, 12)[:period] * 9)[: 100 + period]
        for period in range(14, 70, 5)
    ]
    texts += [generate_prose(rng, 40_000) + base_text, "For " * 5000]
    docs = make_documents(
        spark, [*texts, "one", "a", base_text], ids=[*range(len(texts)), 3, 3, None]
    )
    assert run_repeat_removal(with_clashing_columns(docs)) == reference_remove_repeats(
        dict(enumerate(texts)), 100
    )


@pytest.mark.parametrize("length", [12, 100])
def test_oversized_shards_are_repartitioned(spark, length):
    rng = random.Random(length)
    shared_text = generate_prose(rng, 30)

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 90)))

    texts = {
        rng.randint(-(2**50), 2**50): make_noise() + shared_text + make_noise()
        for _ in range(200)
    }
    texts |= {doc_id: make_noise() * 3 for doc_id in range(50)}
    docs = make_documents(spark, list(texts.values()), ids=list(texts))
    assert run_repeat_removal(
        docs, length=length, shard_bytes=20 * length
    ) == reference_remove_repeats(texts, length)


def test_handles_empty_input(spark):
    assert run_repeat_removal(make_documents(spark, [])) == {}


def test_exact_repeat_removal_query_matches_reference(spark, sample_dir):
    texts = read_texts(sample_dir)
    rows_by_id = collect_by_id(queries.exact_repeat_removal(spark, sample_dir))
    for doc_id, (spans, deduplicated) in reference_remove_repeats(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(deduplicated).hexdigest()
        assert rows_by_id[doc_id][1:] == (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            digest,
        )
