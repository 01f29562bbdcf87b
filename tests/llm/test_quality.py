"""Tests for quality rules: text statistics, robust covariance estimation and filtering decisions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickmart.llm import queries
from clickmart.llm.covariance import RobustCovariance, chi_square_quantile
from clickmart.llm.quality import judge_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_chi_square_quantiles():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(6, 0.975) == pytest.approx(14.4494, abs=1e-4)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    centers = {1: [0, 0, 0], 2: [50, -20, 7]}
    tables = []
    for stratum, center in centers.items():
        points = rng.multivariate_normal(center, covariance, 9000)
        points[:3000] += [6, -6, 0]
        tables.append(
            pa.table([np.full(9000, stratum), *points.T], ["stratum", "x0", "x1", "x2"])
        )
    fits = (
        RobustCovariance([1e-3] * 3)
        .fit(spark.createDataFrame(pa.concat_tables(tables)))
        .collect()
    )
    assert len(fits) == 2
    for fit in fits:
        assert fit.center == pytest.approx(centers[fit.stratum], abs=0.1)
        assert np.linalg.inv(np.reshape(fit.inverse, (3, 3))) == pytest.approx(
            covariance, abs=0.15
        )


def test_edge_case_statistics_when_corpus_is_too_small_to_fit(spark):
    rng = random.Random(2)
    chars = [*"ab  A\n\n\r\t#😀 "]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(chars, k=90)) for _ in range(200))]
    distinct_words = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(["x"] * repeats + distinct_words[repeats:]) for repeats in (0, 25, 26)
    ]
    texts += [" ".join(distinct_words[1:]), generate_prose(rng, 150_000)]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[None] + [1] * (len(texts) - 1))
    )
    rows = judge_quality(docs, carry=docs.columns).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_statistics(
            row.text
        )
        assert (row.distance, row.kept, row["a.b"]) == (
            None,
            not row.base_failed,
            "other",
        )


def test_quality_is_evaluated_per_stratum_and_duplicates_count_once(spark):
    rng = random.Random(3)

    def generate_uppercase():
        return generate_prose(rng, 200).upper()

    # The symbol-heavy and uppercase documents are synthetic.
    cases = [(generate_prose(rng, 200), "en", "web", True) for _ in range(200)]
    cases += [(generate_uppercase(), "en", None, True) for _ in range(60)]
    cases += [(generate_uppercase(), "en", "web", False)] * 400
    cases += [
        (generate_prose(rng, 200).replace(" ", "$$$ "), "en", "web", False)
        for _ in range(20)
    ]
    cases += [(generate_prose(rng, 200), "en", None, False)]
    for lang in ("en", None):
        cases += [
            (generate_prose(rng, 200), lang, "small", True),
            (generate_uppercase(), lang, "small", False),
        ]
    texts, langs, sources, expected_kept = zip(*cases)
    actual = collect_by_id(
        judge_quality(make_documents(spark, texts, langs=langs, sources=sources))
    )
    assert tuple(actual[doc_id].kept for doc_id in range(len(cases))) == expected_kept


def test_handles_empty_input(spark):
    assert judge_quality(make_documents(spark, [])).collect() == []


def test_query_agrees_with_quality_labels(spark, large_dir):
    actual = collect_by_id(queries.quality_verdicts(spark, large_dir))
    texts = read_texts(large_dir)
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{large_dir}/labels.parquet").to_pylist():
        row = actual[label["doc_id"]]
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_statistics(
            texts[row.doc_id]
        )
        if not row.base_failed:
            kept_by_label[label["quality"]].append(row.kept)
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.05
