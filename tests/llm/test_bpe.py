"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmart.llm import queries, tokens
from clickmart.llm.arrays import to_struct_array
from clickmart.llm.blocks import TextBlock
from clickmart.llm.bpe import RankArrayEncoder, decode_ids, encode_texts
from clickmart.llm.tokens import (
    ChunkEncoder,
    unpack_token_ids,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_texts,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85 　.!|'1aé",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "࢏",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(RankArrayEncoder(read_tokenizer(resolve_tokenizer_path())))


def reference_encode(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def encoded(encoder, texts):
    return encoder.encode(
        TextBlock(to_struct_array(text=pa.array(texts, pa.binary())))
    ).to_pylist()


@settings(deadline=None, database=None, max_examples=300)
@example(["a\n\n", "b", "c\n\n<|endoftext|>"])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, encoder, texts):
    assert encoded(encoder, texts) == [
        reference_encode(library, text) for text in texts
    ]


def test_encoding_matches_reference_for_short_and_long_words(
    library, encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100)
    letters = "".join(corpus.words(random.Random(1), 4000))
    for source in (letters, "a" * 3000, "=" * 3000, "0123456789" * 300, " " * 3000):
        texts = [source[:length] for length in (*range(1, 70), len(source))]
        assert encoded(encoder, texts) == [
            reference_encode(library, text) for text in texts
        ]


def test_round_trip_handles_edge_cases(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "x <|endoftext|>  y",
        corpus.generate_prose(random.Random(2), 50_000),
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[None] + [1] * (len(texts) - 1))
    )
    decoded_df = decode_ids(
        encode_texts(docs, resolve_tokenizer_path()), resolve_tokenizer_path()
    )
    rows = decoded_df.withColumn("ids", unpack_token_ids("token_ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference_encode(library, row.text)
            == np.array(row.ids, "<u4").tobytes()
        )
        assert (row.n_tokens, row.decoded) == (len(row.ids), row.text or "")


def test_decoding_matches_reference_for_invalid_sequences(spark, library):
    rng = random.Random(3)
    sequences = [
        [],
        [50256, 60000, 0],
        *(rng.choices(range(300), k=9) for _ in range(200)),
    ]
    rows = list(enumerate(np.array(ids, "<u4").tobytes() or None for ids in sequences))
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    for doc_id, row in collect_by_id(
        decode_ids(encoded_df, resolve_tokenizer_path())
    ).items():
        assert row.decoded == library.decode(
            sequences[doc_id], skip_special_tokens=False
        )


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert (
        encode_texts(make_documents(spark, []), resolve_tokenizer_path()).collect()
        == []
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        encode_texts(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_bpe_round_trip_query_matches_reference(spark, sample_dir, library):
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, sample_dir))
    for doc_id, text in read_texts(sample_dir).items():
        packed_ids = reference_encode(library, text)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed_ids, text.encode())
        ]
        assert rows_by_id[doc_id][1:] == (len(packed_ids) // 4, *digests)
