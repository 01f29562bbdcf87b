"""Detect personal data (PII) using weak supervision, without hand-labelled spans.

Labelers vote on every candidate span in the corpus, their accuracies are estimated from their
agreement, and a classifier is trained on the weighted votes. The classifier also uses word shape
and context features, so it can score candidates on which the labelers abstain or disagree. Texts
are never shuffled.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from clickmart.llm.labelers import (
    BASE_KINDS,
    LABELERS,
    find_candidates,
    apply_labelers,
    split_words,
)
from clickmart.llm.spans import replace_spans
from clickmart.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    compute_soft_labels,
)
from clickmart.sources.scratch import TempTables

MASK = "[PERSONAL]"
FEATURE_BUCKETS = 1 << 14


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated accuracy per labeler and logistic regression weight per feature bucket."""

    accuracies: dict[str, float]
    weights: list[float]


def train_span_classifier(
    docs: DataFrame, max_examples: int = 20_000
) -> SpanClassifier:
    """Estimate labeler accuracies from all candidates and fit the classifier.

    Training uses at most `max_examples` distinct candidates, sampled by hash and stratified by vote
    pattern so that rare patterns are as well represented as common ones. If there are no
    candidates, all weights are zero.
    """
    span = col("span")
    spans = docs.select(find_candidates().alias("spans")).select(
        explode("spans").alias("span")
    )
    spans_with_votes = spans.withColumn("votes", apply_labelers(span))
    examples = spans_with_votes.select(
        span.kind.alias("kind"), "votes", _hashed_features(span, col("votes"))
    )
    with TempTables(docs.sparkSession) as temp_tables:
        examples = temp_tables.store(examples)
        # At most one row per kind and subset of labelers, regardless of corpus size.
        vote_patterns = temp_tables.store(examples.groupBy("kind", "votes").count())
        distinct_examples = examples.distinct().join(
            broadcast(vote_patterns), ["kind", "votes"]
        )
        approx_rank = F.abs(F.hash("features") / 2**31) * col("count")
        top_ranked = distinct_examples.filter(approx_rank < max_examples)
        sample = (
            top_ranked.orderBy(approx_rank, "features").limit(max_examples).toArrow()
        )
        vote_counts = vote_patterns.toArrow()
    priors = np.array([labeler.belief for labeler in LABELERS])
    accuracies = priors
    weights = np.zeros(FEATURE_BUCKETS)
    if sample.num_rows:
        accuracies = estimate_accuracies(
            _to_matrix(vote_counts["votes"]), vote_counts["count"].to_numpy(), priors
        )
        labels = compute_soft_labels(_to_matrix(sample["votes"]), accuracies)
        weights = fit_logistic(_to_matrix(sample["features"]), labels, FEATURE_BUCKETS)
    names = [labeler.name for labeler in LABELERS]
    return SpanClassifier(
        dict(zip(names, accuracies.tolist())), weights.round(6).tolist()
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Scan each full `text` and add its `personal_data` spans and the redacted `masked_text`.

    Each span has code point offsets, a `kind` and a `probability`. Spans are sorted by start
    offset, then by rule order. Valid email addresses, IP addresses, card numbers and international
    phone numbers are always included; other candidates need a probability above `threshold`.

    Null and empty texts have no spans and are left unchanged. Each row is scanned independently,
    regardless of its id. Other columns are preserved unless an added column overwrites them.
    """
    weights = from_json(lit(json.dumps(classifier.weights)), "array<double>")

    def score_span(span: Column) -> Column:
        features = _hashed_features(span, apply_labelers(span))
        log_odds = aggregate(
            features, lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        span_fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return struct(*span_fields, (1 / (1 + exp(-log_odds))).alias("probability"))

    spans = F.filter(
        transform("personal_data", score_span),
        lambda span: span.kind.isin(*BASE_KINDS) | (span.probability > threshold),
    )
    docs_with_spans = docs.withColumn("personal_data", find_candidates()).withColumn(
        "personal_data", spans
    )
    return docs_with_spans.withColumn(
        "masked_text", replace_spans("text", "personal_data", MASK)
    )


def _hashed_features(span: Column, votes: Column) -> Column:
    """Hash a candidate's features into bucket indices.

    The features are its word shape, first and last words and context words, each crossed with its
    kind, plus the labeler votes.
    """
    shape = span.value
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    positions = (
        ("value", 1),
        ("value", -1),
        ("before", -1),
        ("before", -2),
        ("after", 1),
    )
    words = [
        try_element_at(split_words(span[field]), lit(position))
        for field, position in positions
    ]
    text_features = [
        xxhash64(span.kind, feature) for feature in (lit(""), shape, *words)
    ]
    hashed = transform(
        concat(array(*text_features), votes),
        lambda feature, index: pmod(F.hash(index, feature), lit(FEATURE_BUCKETS)),
    )
    return hashed.alias("features")


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
