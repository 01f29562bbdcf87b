"""Tests for language model scoring against an exact-arithmetic context-tree weighting reference."""

import math
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from clickmart.llm import queries
from clickmart.llm.scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_texts,
    with_clashing_columns,
)


def bits_with_context(text, depth):
    """Yield (bit prefix, context bytes nearest first, bit) for each bit of the text and end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index])


def weighted(observations):
    """Return the context-tree weighted probability of (context, bit) observations."""
    estimate, counts = Fraction(1), [0, 0]
    for _, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
    if not observations or not observations[0][0]:
        return estimate
    children = {}
    for context, bit in observations:
        children.setdefault(context[0], []).append((context[1:], bit))
    return (estimate + math.prod(map(weighted, children.values()))) / 2


def reference_score(text, train_texts, depth):
    trees, score = {}, 0.0
    for prefix, *observation in (
        item
        for train_text in train_texts
        for item in bits_with_context(train_text, depth)
    ):
        trees.setdefault(prefix, []).append(observation)
    for prefix, *observation in bits_with_context(text, depth):
        observations = trees.get(prefix, [])
        score += math.log10(
            weighted([*observations, observation]) / weighted(observations)
        )
    return score


def assert_word_scores(actual, texts, train_ids):
    tokens = {
        key: [*(text or "").encode().lower().split(), None]
        for key, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    total = counts.total()
    assert set(actual) == set(texts)
    for doc_id, doc_tokens in tokens.items():
        row = actual[doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            total,
        )
        probabilities = (
            (counts[token] + 1) / (total + len(counts) + 1) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-10
        )


@pytest.mark.parametrize("depth, head_size", [(3, 1000), (5, 6)])
def test_scores_match_reference(spark, depth, head_size):
    texts = ["abab Abab abc", "abc é ab", None, "ABAB abd", "zé?", ""]
    actual = collect_by_id(
        score_documents(
            make_documents(spark, texts), col("doc_id") < 3, depth, head_size
        )
    )
    assert_word_scores(actual, dict(enumerate(texts)), range(3))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].score == pytest.approx(
            reference_score(text, texts[:3], depth), rel=1e-10
        )


def test_scores_edge_cases_with_empty_training_set(spark):
    texts = [*EDGE_CASE_TEXTS, "long text " * 300_000]
    docs = make_documents(
        spark, [*texts, "one", "a", "x"], ids=[*range(len(texts)), 3, 3, None]
    )
    actual = collect_by_id(
        score_documents(with_clashing_columns(docs), lit(None).cast("boolean"))
    )
    assert_word_scores(actual, dict(enumerate(texts)), [])
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_bytes == len((text or "").encode()) + 1
        assert actual[doc_id].bits_per_byte == pytest.approx(8)


def test_handles_empty_input(spark):
    assert score_documents(make_documents(spark, []), lit(True)).collect() == []


def test_query_compresses_held_out_text(spark, sample_dir):
    texts = read_texts(sample_dir)
    actual = collect_by_id(queries.context_tree_scores(spark, sample_dir))
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert_word_scores(actual, texts, train_ids)
    held_out = [row for row in actual.values() if row.held_out]
    assert {row.doc_id for row in held_out} == set(texts) - train_ids
    total_bits = sum(row.bits_per_byte * row.n_bytes for row in held_out)
    assert total_bits / sum(row.n_bytes for row in held_out) < 3
