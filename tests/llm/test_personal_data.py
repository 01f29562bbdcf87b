"""Tests for weakly supervised PII detection. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from clickmart.llm import queries
from clickmart.llm.personal_data import find_personal_data, train_span_classifier
from clickmart.llm.weak_supervision import estimate_accuracies
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_texts,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    products = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_labeled_sentences(seed, count):
    """Yield (text, is_personal) pairs, each text containing one candidate span."""
    rng = random.Random(seed)

    def generate_name(known_names):
        return rng.choice(
            [rng.choice(known_names), "".join(corpus.words(rng, 2)).capitalize()]
        )

    for _ in range(count):
        person = f"{generate_name(['Maria', 'John', 'Priya'])} {generate_name(['Garcia', 'Smith', 'Chen'])}"
        number = rng.randrange(2 * 10**9, 10**10)
        date = f"19{rng.randint(40, 99)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"
        phone = f"{rng.randint(200, 999)}-555-01{rng.randint(10, 99)}"
        positives = [
            f"Dear {person}, hi",
            f"I met Maria Smith in {number % 99}",
            f"born on {date}",
        ]
        positives += [f"call my mobile on {phone}", f"my account is {number}"]
        negatives = [
            f"see order {number}",
            f"it rained on {date}",
            f"the {generate_name(['Old'])} City Museum",
        ]
        negatives += [
            f"a sum of {number}",
            f"in {generate_name(['Green'])} {generate_name(['Valley'])} it snows",
        ]
        yield rng.choice([(text, text in positives) for text in positives + negatives])


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        make_documents(
            spark, [text for text, _ in generate_labeled_sentences(1, 1500)]
        ),
        600,
    )


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    classes = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_accuracies, classes, -classes)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts, np.full(4, 0.7)) == pytest.approx(
        true_accuracies, abs=0.03
    )


def test_held_out_accuracy(spark, classifier):
    texts, labels = zip(*generate_labeled_sentences(2, 400))
    actual = collect_by_id(find_personal_data(make_documents(spark, texts), classifier))
    n_correct = sum(
        bool(actual[doc_id].personal_data) == label
        for doc_id, label in enumerate(labels)
    )
    assert n_correct / len(texts) >= 0.95


def test_base_spans_match_regex_reference_on_edge_cases(spark):
    rng = random.Random(3)
    fragments = [
        *"..  -+@(a_é0",
        "+1",
        "255",
        "256",
        "7.7",
        "@b.c",
        "4111 1111",
        "0000",
        "555",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(800)),
    ]
    texts += ["a@b.c_d@e.f", "999.1.1.1.1", "0001.2.3.4", "version 4111-1111-1111-1111"]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[None] + [1] * (len(texts) - 1))
    )
    rows = find_personal_data(docs, train_span_classifier(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            span[:3] for span in row.personal_data if span.kind in BASE_RULES
        ] == find_base_spans(row.text)
        assert row.personal_data or row.masked_text == row.text


def test_masks_personal_data_after_long_repetitive_prefix(spark, classifier):
    prefixes = [unit * 300_000 for unit in ("a", "1", "1 ", "a.", "+1", "Aa ")]
    docs = make_documents(spark, [f"{prefix}😀 x@y.zz" for prefix in prefixes])
    actual = collect_by_id(find_personal_data(docs, classifier))
    assert all(
        actual[doc_id].masked_text == f"{prefix}😀 [PERSONAL]"
        for doc_id, prefix in enumerate(prefixes)
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert find_personal_data(docs, train_span_classifier(docs)).collect() == []


def test_query_matches_reference(spark, sample_dir):
    actual = collect_by_id(queries.personal_data_scan(spark, sample_dir))
    for doc_id, text in read_texts(sample_dir).items():
        spans = find_base_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
        assert actual[doc_id][1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
