"""Store token ids as length-delimited records, with an offset index for shuffled reads.

A dataset is a folder with `records/shard-NNNNNNN.tfrecord` and the Parquet table `index`. A
record's payload is the document's id (8 bytes, signed), the bytes per token id (1), and the ids
(unsigned, 2 bytes each if the vocabulary fits, otherwise 4), all little-endian. The folder can be
on any filesystem accessible to both Spark and `pyarrow.fs`.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from tokenizers import Tokenizer

from clickmart.llm.arrays import (
    as_list,
    to_binary_array,
    from_binary_array,
    bounded_slices,
    lengths_to_offsets,
    run_offsets,
)
from clickmart.llm.blocks import BLOCK_BYTES, WHITE_SPACE, TextBlock, map_blocks, utf8
from clickmart.llm.documents import deduplicate_by_id
from clickmart.llm.framing import encode_frames, split_frames, decode_frames
from clickmart.llm.tokens import (
    ENCODING_BLOCK_BYTES,
    ID_TYPE,
    BroadcastTokenizer,
    get_word_start_bytes,
)
from clickmart.sources.files import qualify_path, glob_paths

_PAYLOAD_HEADER = np.dtype([("doc_id", "<i8"), ("width", "u1")])
_INDEX_SCHEMA = "doc_id long, shard long, offset long, length long, n_tokens long"
_SEQUENCE_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
_CHUNKS_PER_CALL = 512


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write one record per document.

    Shards are range-partitioned by `doc_id` and hold about `shard_bytes` of text each. A shard is
    moved to its final path only when complete, so task retries are safe; the index is committed
    last. `folder` must be new or empty.

    A null or empty text produces only `end_id`. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the maximum text. Other columns are ignored. Empty input produces
    an empty index and no shards.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, _LibraryEncoder)
    texts_df = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_df = texts_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    write_partition = partial(
        _write_shard, qualify_path(spark, folder), tokenizer, end_id
    )
    utf8_df = sorted_df.withColumn("text", utf8(make_valid_utf8("text")))
    map_blocks(
        utf8_df, write_partition, _INDEX_SCHEMA, ENCODING_BLOCK_BYTES
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each document's `shard`, frame `offset` and `length`, and `n_tokens`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the shards frame by frame, verifying every checksum.

    Returns `doc_id`, `n_tokens`, the packed `token_ids`, and `start`, the total token count of all
    preceding records. Raises on a corrupt or truncated shard.
    """
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards_df = (
        read_index(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    offsets_df = shards_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    )
    scan_partition = partial(_scan_shards, qualify_path(spark, folder))
    return offsets_df.repartition(max(shards_df.count(), 1)).mapInArrow(
        scan_partition, f"{_SEQUENCE_SCHEMA}, start long"
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read the records (`doc_id`, `n_tokens`, `token_ids`) in a random order determined by `seed`.

    Only the index is shuffled; each record is then fetched by its offset and verified.
    """
    index_df = read_index(spark, folder).orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    )
    return index_df.mapInArrow(
        partial(_fetch_records, qualify_path(spark, folder)), _SEQUENCE_SCHEMA
    )


class _ShardStore:
    """Executor-side access to a dataset's shard files."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            self.files = LocalFileSystem()
            root = folder.removeprefix("file:")
        else:
            self.files, root = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        self.folder = f"{root}/records"

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.tfrecord"


class _LibraryEncoder:
    """Encodes chunks with the tokenizers library, which is fastest on long texts."""

    def __init__(self, settings: str):
        self._tokenizer = Tokenizer.from_str(settings)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = [token.content for token in added_tokens]
        vocab = self._tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token in self.added_tokens:
            self.token_bytes[vocab[token]] = len(token.encode())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Texts must be non-empty.

        Whitespace followed by a word tokenizes the same regardless of what precedes it, so such
        texts are concatenated for encoding and their ids are split back by token byte length.
        """
        data, offsets = from_binary_array(texts)
        first_bytes, second_bytes = (
            data.take(offsets[:-1] + shift, mode="clip") for shift in (0, 1)
        )
        can_concat = np.isin(first_bytes, [*WHITE_SPACE]) & np.isin(
            second_bytes, [*get_word_start_bytes(self.added_tokens)]
        )
        can_concat &= np.diff(offsets) > 1
        can_concat[::_CHUNKS_PER_CALL] = False
        ids = []
        for concatenated in as_list(
            to_binary_array(data, offsets[np.append(~can_concat, True)])
        ):
            batch = [concatenated.decode()]
            ids += self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, ID_TYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), offsets
        )
        return to_binary_array(ids, ID_TYPE.itemsize * token_offsets)


def _write_shard(
    folder: str, tokenizer: BroadcastTokenizer, end_id: int, blocks: Iterator[TextBlock]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's texts to its shard and yield their index entries."""
    if (first_block := next(blocks, None)) is None:
        return
    encoder = tokenizer.encoder()
    width = 2 if max(len(encoder.words.token_bytes) - 1, end_id) < 1 << 16 else 4
    store = _ShardStore(folder)
    shard = TaskContext.get().partitionId()
    store.files.create_dir(store.folder)
    temp_path = f"{store.folder}/.attempt-{uuid.uuid4().hex}"
    with store.files.open_output_stream(temp_path) as stream:
        for block in chain([first_block], blocks):
            data, offsets = from_binary_array(encoder.encode(block))
            offsets = offsets // ID_TYPE.itemsize
            ids = np.insert(
                data.view(ID_TYPE).astype(f"<u{width}"), offsets[1:], end_id
            )
            token_counts, doc_ids = np.diff(offsets) + 1, block.column("doc_id")
            headers = (
                np.array((doc_id, width), _PAYLOAD_HEADER).tobytes()
                for doc_id in doc_ids
            )
            bodies = as_list(
                to_binary_array(ids, width * lengths_to_offsets(token_counts))
            )
            frames = encode_frames(
                [header + body for header, body in zip(headers, bodies)]
            )
            frame_offsets = stream.tell() + lengths_to_offsets(
                np.array([len(frame) for frame in frames])
            )
            stream.write(b"".join(frames))
            index_cols = [
                doc_ids,
                np.full(len(block), shard),
                frame_offsets[:-1],
                np.diff(frame_offsets),
                token_counts,
            ]
            yield pa.record_batch(
                index_cols, ["doc_id", "shard", "offset", "length", "n_tokens"]
            )
    store.files.move(temp_path, store.path(shard))


def _parse_payloads(payloads: list[bytes]) -> pa.RecordBatch:
    headers = [
        np.frombuffer(payload, _PAYLOAD_HEADER, 1).item() for payload in payloads
    ]
    sequences = [
        np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.itemsize)
        for payload, (_, width) in zip(payloads, headers)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in headers], pa.int64()),
        "n_tokens": pa.array([len(ids) for ids in sequences], pa.int64()),
        "token_ids": pa.array(
            [ids.astype(ID_TYPE).tobytes() for ids in sequences], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _scan_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = _ShardStore(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = store.path(shard["shard"])
        token_offset = shard["start"]
        remainder = b""
        with store.files.open_input_stream(path) as stream:
            while chunk := stream.read(max(BLOCK_BYTES, len(remainder))):
                frames, remainder = split_frames(remainder + chunk, path)
                sequences = _parse_payloads(decode_frames(frames, path))
                starts = token_offset + lengths_to_offsets(
                    sequences["n_tokens"].to_numpy()
                )
                token_offset = starts[-1]
                yield sequences.append_column("start", pa.array(starts[:-1]))
        if remainder or token_offset != shard["start"] + shard["n_tokens"]:
            raise ValueError(
                f"{path} is damaged: it does not end where the index says."
            )


def _fetch_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch the records for the given index entries, opening each shard once per batch slice."""
    store = _ShardStore(folder)
    for batch in batches:
        for batch_slice in bounded_slices(
            lengths_to_offsets(batch["length"].to_numpy()), 8 * BLOCK_BYTES
        ):
            shards, offsets, lengths = (
                batch[name].to_numpy()[batch_slice]
                for name in ("shard", "offset", "length")
            )
            read_order, payloads = np.lexsort((offsets, shards)), {}
            for indices in np.split(read_order, run_offsets(shards[read_order])[1:-1]):
                path = store.path(shards[indices[0]])
                with store.files.open_input_file(path) as file:
                    frames = [file.read_at(lengths[i], offsets[i]) for i in indices]
                payloads.update(zip(indices.tolist(), decode_frames(frames, path)))
            yield _parse_payloads([payloads[i] for i in range(len(read_order))])
