"""Apply vectorised functions to a DataFrame's texts in size-bounded blocks of whole texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

from clickmart.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets

BLOCK_BYTES = 2 << 20
"""Target block size. Task memory scales with the larger of this and the longest text."""

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words in a block, with ASCII letters lowercased."""

    values: pa.Array
    starts: np.ndarray
    """Byte offset of each word within the block."""
    ends: np.ndarray
    offsets: np.ndarray
    """Word offset at which each text starts."""


class TextBlock:
    """Consecutive rows whose texts share one UTF-8 `data` buffer, delimited by `offsets`."""

    def __init__(self, rows: pa.StructArray):
        self.rows = rows
        self.texts = rows.field("text")
        self.data, self.offsets = from_binary_array(self.texts)

    def __len__(self) -> int:
        return len(self.rows)

    def column(self, name: str) -> np.ndarray:
        """Return a column of the block as a NumPy array. The column must not contain nulls."""
        return self.rows.field(name).to_numpy(zero_copy_only=False)

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split each text into words, defined as maximal runs of bytes not in `separators`."""
        raw = self.data.tobytes()
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(raw.translate(word_byte_table), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_bytes = raw.translate(bytes(range(256)).lower(), separators)
        values = to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
        return Words(values, starts, ends, np.searchsorted(starts, self.offsets))

    def code_points(self, row_indices: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Convert the block byte offsets in `places` to code-point offsets in each row's text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[row_indices]
        skipped = np.searchsorted(continuations, places) - np.searchsorted(
            continuations, starts
        )
        return places - starts - skipped


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    The JVM and Python each hold several copies of a batch, so the default size dominates memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BLOCK_BYTES)


def _blocks(batches: Iterable[pa.StructArray], block_bytes: int) -> Iterator[TextBlock]:
    """Coalesce small batches and evenly split large ones into blocks of about `block_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= 0.75 * block_bytes:
            yield from _split_into_blocks(pa.concat_arrays(buffer), block_bytes)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _split_into_blocks(pa.concat_arrays(buffer), block_bytes)


def _split_into_blocks(rows: pa.StructArray, block_bytes: int) -> Iterator[TextBlock]:
    offsets = TextBlock(rows).offsets
    splits = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / block_bytes), 1), endpoint=False
    )
    for start, end in pairwise(
        sorted({*np.searchsorted(offsets, splits).tolist(), len(rows)})
    ):
        yield TextBlock(rows[start:end])


def block_column(
    func: Callable[[Iterator[TextBlock]], Iterator[pa.Array]],
    result_type: str,
    text_col: Column,
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute one value per row by applying `func` to each task's blocks of binary `text_col`."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(_blocks(batches, block_bytes))

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result.
    block_udf = arrow_udf(evaluate, result_type).asNondeterministic()
    return block_udf(struct(text_col.alias("text"), *extra_cols))


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[TextBlock]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each task's blocks to any number of rows with `func`. Requires a binary `text` column."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            _blocks((batch.to_struct_array() for batch in batches), block_bytes)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(evaluate, schema)
