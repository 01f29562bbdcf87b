"""Tests for token records: checksums, on-disk format, and sequential and shuffled reads."""

import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from clickmart.llm import queries
from clickmart.llm.framing import crc32c, encode_frames, split_frames, decode_frames
from clickmart.llm.records import (
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from clickmart.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    read_texts,
    with_clashing_columns,
)


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc(message):
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def expected_sequences(texts):
    """Return each text's start offset and packed token IDs, keyed by document ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    start = 0
    sequences = {}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        sequences[doc_id], start = (start, np.array(ids, "<u4").tobytes()), start + len(
            ids
        )
    return sequences


def test_crc32c_matches_reference():
    assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]
    messages = [random.Random(size).randbytes(size) for size in (*range(200), 70_000)]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_detects_corruption_in_any_frame_byte():
    (frame,) = encode_frames([b"payload"])
    assert split_frames(frame + frame[:15], "test") == ([frame], frame[:15])
    for pos in range(len(frame)):
        # Flip one bit to simulate corruption.
        corrupted = frame[:pos] + bytes([frame[pos] ^ 1]) + frame[pos + 1 :]
        with pytest.raises(ValueError, match="damaged"):
            decode_frames(split_frames(corrupted, "test")[0], "test")


def test_edge_cases_round_trip_with_sequential_and_shuffled_reads(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "my records")
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        *(generate_prose(rng, 40) for _ in range(30)),
        "é\n" * 600_000,
    ]
    fragments = [*" \n\n\t\u00a0.!'1aé", " the", "'s", "<|endoftext|>"]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(100)]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts)
    ) | {7: "z"}
    docs = make_documents(
        spark,
        [*texts_by_id.values(), "z", "a", "nameless"],
        ids=[*texts_by_id, 7, 7, None],
    )
    write_token_records(
        with_clashing_columns(docs), output_dir, resolve_tokenizer_path(), 0, 200_000
    )
    expected = expected_sequences(texts_by_id)
    stored = collect_by_id(read_token_records(spark, output_dir))
    assert {
        doc_id: (row.start, row.token_ids) for doc_id, row in stored.items()
    } == expected

    shuffled, same_seed, other_seed = (
        collect_by_id(read_shuffled(spark, output_dir, seed)) for seed in (1, 1, 2)
    )
    assert list(shuffled) == list(same_seed) != list(other_seed) and sorted(
        shuffled
    ) == list(expected)
    assert all(row.token_ids == expected[doc_id][1] for doc_id, row in shuffled.items())


def test_shard_format_and_truncation_detection(spark, tmp_path):
    docs = make_documents(spark, ["Hello world"], ids=[5])
    write_token_records(docs, str(tmp_path), resolve_tokenizer_path(), end_id=50256)
    (shard,) = (tmp_path / "records").iterdir()
    payload = struct.pack("<qB3H", 5, 2, 15496, 995, 50256)
    length = struct.pack("<Q", 15)
    assert shard.read_bytes() == length + masked_crc(length) + payload + masked_crc(
        payload
    )
    assert tuple(read_index(spark, str(tmp_path)).first()) == (5, 0, 0, 31, 3)
    with pytest.raises(FileExistsError):
        write_token_records(docs, str(tmp_path), resolve_tokenizer_path(), end_id=0)
    shard.write_bytes(b"")
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_records(
        make_documents(spark, []), str(tmp_path), resolve_tokenizer_path(), end_id=0
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []
    assert read_shuffled(spark, str(tmp_path), seed=1).collect() == []


def test_query_matches_reference(spark, sample_dir):
    actual = collect_by_id(queries.token_records(spark, sample_dir))
    for doc_id, (start, packed_ids) in expected_sequences(
        read_texts(sample_dir)
    ).items():
        assert actual[doc_id][1:] == (
            start,
            len(packed_ids) // 4,
            zlib.crc32(packed_ids),
        )
