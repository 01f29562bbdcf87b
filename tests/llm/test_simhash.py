"""Tests for SimHash grouping and the pigeonhole join against a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickmart.llm import pigeonhole, queries
from clickmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_texts,
    with_clashing_columns,
    words,
)


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(b" ".join(tokens[start : start + 3]), 42) for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_groups(fingerprints, distance=3):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 5, 100)).cumsum(axis=1)
    valid = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(
            valid,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), i].sum(),
        )
        assert tuple(thresholds) == optimal


def test_partitions_group_correlated_bits_and_widen_with_corpus_size():
    rng = np.random.default_rng(2)
    bits = np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    rows = np.column_stack([bits, np.ones(2000)])
    partitions = pigeonhole.correlated_partitions(rows.T @ rows, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]
    assert [pigeonhole.partition_count(10**power, 3) for power in (5, 8, 11)] == [
        4,
        3,
        2,
    ]


@pytest.mark.parametrize(
    "distance, partitions, probe_cost",
    [(3, 4, 50), (3, 4, 0.01), (3, 2, 50), (5, 3, 1), (0, 1, 50)],
)
def test_spanning_edges_connect_near_duplicates_for_any_partitioning(
    spark, monkeypatch, distance, partitions, probe_cost
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    rng, values = random.Random(3), [0, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(64), rng.randint(distance - 1, distance + 1) % 64
        )
        values.append(rng.choice(values[:20]) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - 2**63: value for value in values}
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = pigeonhole.spanning_edges(df, distance, tile_size=8).collect()
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_groups_and_deduplicates_edge_cases(spark):
    rng = random.Random(4)
    mutated_words = words(rng, 600)
    texts = [*EDGE_CASE_TEXTS, " ".join(words(rng, 30_000))]
    for _ in range(12):
        mutated_words[rng.randrange(600)] = "CHANGED"
        texts.append(" ".join(mutated_words))
    docs = make_documents(
        spark, [*texts, "one", "a", "one"], ids=[*range(len(texts)), 3, 3, None]
    )
    docs = with_clashing_columns(docs)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_groups(fingerprints)
    actual = collect_by_id(near_duplicate_groups(docs))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == groups
    deduplicated = drop_near_duplicates(docs)
    assert (
        set(collect_by_id(deduplicated)) == {None, *groups.values()}
        and deduplicated.columns == docs.columns
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference(spark, sample_dir):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in read_texts(sample_dir).items()
    }
    actual = collect_by_id(queries.simhash_groups(spark, sample_dir))
    for doc_id, component_id in reference_groups(fingerprints).items():
        assert actual[doc_id][1:] == (f"{fingerprints[doc_id]:016x}", component_id)
