"""The stages of the corpus pipeline, alone and together. The secret is made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickmart.llm.documents import DOCUMENT_COLUMNS
from clickmart.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_prose(random.Random(1), 25)
SECRET = "password=madeup123"


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    rng = random.Random(2)
    clean = [generate_prose(rng, 300) for _ in range(80)]
    text_with_secret = f"{generate_prose(rng, 300)} {SECRET}"
    dropped = [
        None,
        "short",
        generate_prose(rng, 300).replace(" ", "### "),
        clean[0],
        clean[1] + "\n",
    ]
    dropped += [f"{generate_prose(rng, 300)} {BENCHMARK_ITEM}"]
    pq.write_table(
        table([*clean, text_with_secret, *dropped]), f"{data_dir}/documents.parquet"
    )
    actual = collect_by_id(corpus_pipeline.run(spark, data_dir))
    decode = Tokenizer.from_file(resolve_tokenizer_path()).decode
    tokens_by_doc = {
        doc_id: np.frombuffer(row.token_ids, "<u4") for doc_id, row in actual.items()
    }
    texts = {
        doc_id: decode(token_ids.tolist())
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert texts == dict(
        enumerate([*clean, text_with_secret.replace(SECRET, "[REDACTED]")])
    )
    assert all(row.round_trips for row in actual.values())


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("simhash_near_dedup", [None, 1, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
        ("bpe_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, kept):
    rng = random.Random(3)
    stage = dict(corpus_pipeline.STAGES)[name]
    text = generate_prose(rng, 80)
    texts = [
        text,
        None,
        "",
        text,
        text,
        f"{generate_prose(rng, 50_000)} {BENCHMARK_ITEM} {SECRET}",
    ]
    docs = make_documents(
        spark, texts, ids=[None, 1, 2, 3, 3, 4], langs=[None] * 6, sources=[None] * 6
    )
    result = stage(spark, with_clashing_columns(docs), data_dir)
    assert (
        sorted((row.doc_id for row in result.collect()), key=lambda doc_id: doc_id or 0)
        == kept
    )
    assert (
        name == "bpe_encoding" or result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert stage(spark, make_documents(spark, []), data_dir).collect() == []
