"""Byte-level BPE encoding and decoding with a given vocabulary. Neither requires a shuffle."""

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8
from tokenizers import Regex, pre_tokenizers

from clickmart.llm.arrays import (
    as_list,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    to_struct_array,
)
from clickmart.llm.blocks import TextBlock, block_column, utf8
from clickmart.llm.documents import with_struct_fields
from clickmart.llm.tokens import ID_TYPE, BroadcastTokenizer, read_tokenizer

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

SHORT_WORD_BYTES = 64
"""Words longer than this use a heap, because scanning for the lowest merge rank is quadratic."""

_NO_PART = -1


def encode_texts(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each `text` in full, adding packed `token_ids` and the token count `n_tokens`.

    The ids match the tokenizers library with no special tokens added; a special token that appears
    literally in a text maps to its id. Null and empty texts produce no ids. Rows are encoded
    independently, regardless of document id. Other columns are preserved unless their names clash
    with an output column.
    """
    tokenizer = BroadcastTokenizer(
        docs_df.sparkSession, tokenizer_path, RankArrayEncoder
    )

    def encode(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        return (tokenizer.encoder().encode(block).cast(pa.binary()) for block in blocks)

    return _with_token_count(
        docs_df.withColumn("token_ids", block_column(encode, "binary", _valid_text()))
    )


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed `token_ids` into text, adding or replacing the `decoded` column.

    Special tokens are included in the output, unknown ids are skipped, invalid UTF-8 is replaced
    with U+FFFD, and null decodes to an empty string.
    """
    token_bytes = _broadcast_token_bytes(df.sparkSession, tokenizer_path)

    def decode(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        return (_decode(token_bytes.value, block.texts) for block in blocks)

    packed_ids = coalesce("token_ids", lit(b""))
    return df.withColumn("decoded", block_column(decode, "string", packed_ids))


def encode_and_decode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""
    tokenizer = BroadcastTokenizer(
        docs_df.sparkSession, tokenizer_path, RankArrayEncoder
    )
    token_bytes = _broadcast_token_bytes(docs_df.sparkSession, tokenizer_path)

    def round_trip(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for ids in map(tokenizer.encoder().encode, blocks):
            yield to_struct_array(
                token_ids=ids.cast(pa.binary()), decoded=_decode(token_bytes.value, ids)
            )

    fields = block_column(round_trip, "token_ids binary, decoded string", _valid_text())
    return _with_token_count(with_struct_fields(docs_df, fields))


def _valid_text() -> Column:
    return utf8(make_valid_utf8("text"))


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", expr(f"length(token_ids) DIV {ID_TYPE.itemsize}")
    )


def _broadcast_token_bytes(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        _build_token_bytes(json.loads(read_tokenizer(tokenizer_path)))
    )


def _decode(token_bytes: pa.Array, sequences: pa.Array) -> pa.Array:
    packed_ids, sequence_offsets = from_binary_array(sequences)
    ids = np.minimum(packed_ids.view(ID_TYPE), len(token_bytes) - 1)
    data, offsets = from_binary_array(token_bytes.take(ids))
    texts = as_list(
        to_binary_array(data, offsets[sequence_offsets // ID_TYPE.itemsize])
    )
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _byte_level_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, others to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _build_token_bytes(config: dict) -> pa.Array:
    """Build a token id to bytes lookup table, with a trailing empty entry for out-of-range ids."""
    char_to_byte = {char: code for code, char in enumerate(_byte_level_alphabet())}
    vocab = config["model"]["vocab"].items()
    id_to_bytes = {
        token_id: bytes(char_to_byte[c] for c in token) for token, token_id in vocab
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
    ]
    return pa.array(token_bytes, pa.large_binary())


class RankArrayEncoder:
    """BPE encoder that stores each word's tokens and pairwise merge ranks in contiguous arrays."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)
        self._no_rank = len(merges)
        self._byte_ids = np.array([ids[char] for char in _byte_level_alphabet()])
        # Use the tokenizers regex engine: what counts as a letter depends on the Unicode version.
        self._splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.added_tokens, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        word_lists = pa.array(
            list(map(self._split, as_list(texts))), pa.list_(pa.large_string())
        )
        words = word_lists.values.dictionary_encode()
        ids, offsets = from_binary_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, offsets[word_lists.offsets.to_numpy()])

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize a text into words, treating each added token as a single word."""
        words = []
        for segment in self._added.split(text):
            if segment in self.added_tokens:
                words.append(segment)
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(segment)]
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words to packed ids, buffering each word's ids at its byte offset."""
        data, offsets = from_binary_array(words)
        byte_ids = self._byte_ids[data]
        merged_ids = np.full(len(data), _NO_PART)
        starts, lengths = offsets[:-1], np.diff(offsets)
        for token, token_id in self.added_tokens.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                merged_ids[starts[word_idx]], lengths[word_idx] = token_id, 0
        self._merge_short(byte_ids, starts, lengths, merged_ids)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            merged_ids[span] = self._merge_long(byte_ids[span])
        has_token = merged_ids != _NO_PART
        ids = merged_ids[has_token].astype(ID_TYPE)
        return to_binary_array(
            ids, ID_TYPE.itemsize * lengths_to_offsets(has_token)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._no_rank, ranks)

    def _merge_short(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Apply vectorised BPE merges to short words, stacking equal token counts in one matrix.

        Each iteration adds the words of `width` bytes, merges the lowest-ranked pair in every row
        and recomputes the adjacent ranks. Words with no remaining merges are written to `out`.
        """
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
        offsets = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int64)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            new_tokens = byte_ids[new_offsets[:, None] + columns]
            offsets = np.append(offsets, new_offsets)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            done = ranks.min(axis=1, initial=self._no_rank) == self._no_rank
            out[offsets[done, None] + columns] = tokens[done]
            offsets = offsets[~done]
            tokens = tokens[~done]
            ranks = ranks[~done]
            if width == 1:
                return
            rows = np.arange(len(offsets))
            merge_pos = ranks.argmin(axis=1)
            tokens[rows, merge_pos + 1] = self._merged[ranks[rows, merge_pos]]
            keep_mask = columns != merge_pos[:, None]
            tokens = tokens[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            for adjacent_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
                col = adjacent_pos[row]
                ranks[row, col] = self._ranks(tokens[row, col], tokens[row, col + 1])

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE merges to a long word using a heap, marking removed tokens with `_NO_PART`."""
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self._no_rank]
        tokens, size = byte_ids.tolist(), len(byte_ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._no_rank
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), _NO_PART
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            ranks[pos] = ranks[right] = self._no_rank
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = self._no_rank
                    if pair in self._pairs:
                        ranks[left] = self._pairs.get_loc(pair)
                        heapq.heappush(heap, (ranks[left], left))
        return tokens
