"""Shared utilities for byte-level tokenizers: file loading, packed ids and a per-word cache.

A sequence of ids is packed into one binary value of little-endian unsigned 32-bit integers, which
Spark transfers much faster than an array.
"""

import json
import os
import string
from collections.abc import Callable, Collection, Iterable
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clickmart.llm.arrays import to_binary_array, from_binary_array, stable_argsort
from clickmart.llm.blocks import WHITE_SPACE, TextBlock

ID_TYPE = np.dtype("<u4")
ENCODING_BLOCK_BYTES = 4 << 20
"""Each block requires a full scan of the cache, so blocks are larger than elsewhere."""

MAX_TOKENIZER_BYTES = 64 << 20
"""Tokenizer files are broadcast, so files above this size are rejected."""

CACHE_BYTES = 32 << 20
_CACHE_RETENTION_RATIO = 0.8
"""Fraction of the cache kept on eviction. The oldest entries stay, as frequent words appear early."""

_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
"""UTF-8 lead bytes of all non-ASCII whitespace characters."""


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Return the JSON text of a plain byte-level BPE tokenizer; raise for any other kind."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes.")
    content = Path(path).read_text(encoding="utf-8")
    settings = json.loads(content)
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or settings["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or not all(map(_is_whitespace_independent, settings["added_tokens"]))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return content


def _is_whitespace_independent(added_token: dict) -> bool:
    """Return whether the added token matches regardless of surrounding whitespace."""
    options = (added_token[option] for option in ("single_word", "lstrip", "rstrip"))
    return not any(options) and set(WHITE_SPACE).isdisjoint(
        added_token["content"].encode()
    )


def unpack_token_ids(packed: Column | str) -> Column:
    """Unpack token ids into an array of integers. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = from_binary_array(values.fill_null(b""))
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<i4")
        )

    return unpack(packed)


def get_word_start_bytes(added_tokens: Iterable[str]) -> set[int]:
    """Return the bytes guaranteed to start a word that includes the preceding whitespace character.

    The first bytes of added tokens are excluded, because whitespace before an added token is split
    as if it were at the end of a text.
    """
    added_token_lead_bytes = {token.encode()[0] for token in added_tokens}
    return (
        set(range(ord("!"), 256)) - set(_WHITESPACE_LEAD_BYTES) - added_token_lead_bytes
    )


class WordEncoder(Protocol):
    """Encodes each short text in an array as packed token ids."""

    added_tokens: Collection[str]

    def encode(self, texts: pa.Array) -> pa.Array: ...


class BroadcastTokenizer:
    """A broadcast tokenizer file from which each Python worker builds one `ChunkEncoder`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder_factory: Callable[[str], WordEncoder],
    ):
        self._held = spark.sparkContext.broadcast({"settings": read_tokenizer(path)})
        self._load = encoder_factory

    def encoder(self) -> "ChunkEncoder":
        """Return this worker's encoder, stored in the broadcast value to keep its cache warm across tasks."""
        worker_state = self._held.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = ChunkEncoder(self._load(worker_state["settings"]))
        return worker_state["encoder"]


class ChunkEncoder:
    """Encodes valid UTF-8 in roughly word-sized chunks and caches each chunk's token ids.

    Text is split only where the byte-level pre-tokenizer is guaranteed to split: before the last
    whitespace character preceding a word, and between a letter or digit and a punctuation mark. The
    ids therefore match those from encoding the whole text.
    """

    def __init__(self, words: WordEncoder):
        self.words = words
        self._known = pa.table(
            dict.fromkeys(("chunk", "ids"), pa.array([], pa.large_binary()))
        )
        self._marks = set(string.punctuation.encode()) - set(
            "".join(words.added_tokens).encode()
        )
        self._word_leads = get_word_start_bytes(words.added_tokens)

    def encode(self, block: TextBlock) -> pa.Array:
        """Return the packed token ids of each text."""
        # Otherwise Arrow would retain the memory from earlier copies of the cache.
        pa.default_memory_pool().release_unused()
        boundaries = self._cuts(block)
        chunks = to_binary_array(block.data, boundaries).dictionary_encode()
        ids, offsets = from_binary_array(
            self._ids(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(ids, offsets[np.searchsorted(boundaries, block.offsets)])

    def _ids(self, chunks: pa.Array) -> pa.Array:
        cache = self._known
        if cache.nbytes > CACHE_BYTES:
            cache = cache[
                : int(len(cache) * _CACHE_RETENTION_RATIO * CACHE_BYTES / cache.nbytes)
            ]
        hit_indices = pc.index_in(cache["chunk"], chunks)
        ids = cache["ids"].filter(hit_indices.is_valid()).chunks
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        if len(miss_indices):
            uncached = chunks.take(miss_indices)
            ids.append(self.words.encode(uncached.view(pa.large_string())))
            cache = pa.concat_tables(
                [cache, pa.table([uncached, ids[-1]], cache.column_names)]
            )
        self._known = cache.combine_chunks()
        input_order = stable_argsort(np.append(hit_indices, miss_indices))
        return (
            pa.chunked_array(ids, pa.large_binary()).combine_chunks().take(input_order)
        )

    def _cuts(self, block: TextBlock) -> np.ndarray:
        raw = block.data.tobytes()

        def match_bytes(codes: bytes | set[int]) -> np.ndarray:
            return np.frombuffer(
                raw.translate(bytes(code in codes for code in range(256))), bool
            )

        is_word_start = np.append(match_bytes(self._word_leads), False)
        is_word_start[block.offsets] = False
        is_alphanumeric = match_bytes((string.ascii_letters + string.digits).encode())
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-1] = match_bytes(WHITE_SPACE) & is_word_start[1:]
        is_boundary[1:-1] |= is_alphanumeric[:-1] & match_bytes(self._marks)[1:]
        is_boundary[block.offsets] = True
        return np.flatnonzero(is_boundary)
