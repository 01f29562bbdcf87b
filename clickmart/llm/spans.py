"""Helpers for arrays of spans: structs with `start` and exclusive `end` offsets in code points."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    size,
    transform,
    when,
)


def replace_spans_in_text(
    text: str, spans: Iterable[tuple[int, int]], replacement: str
) -> str:
    """Apply the `replace_spans` logic to a single string, for use inside a task."""
    segments, position = [], 0
    for start, end in sorted(spans):
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return replacement.join([*segments, text[position:]])


def replace_spans(text: Column | str, spans: Column | str, replacement: str) -> Column:
    """Replace each span in the text with `replacement`, merging overlapping spans.

    If `spans` is null or empty, the text is returned unchanged and never leaves the JVM.
    """

    def replace_row(raw: bytes, row_spans: list[dict]) -> str:
        ranges = ((span["start"], span["end"]) for span in row_spans)
        return replace_spans_in_text(raw.decode(errors="replace"), ranges, replacement)

    @arrow_udf("string")
    def replace_all(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [replace_row(*pair) if pair[0] else None for pair in pairs], pa.string()
        )

    text_with_spans = when(size(spans) > 0, coalesce(text).cast("binary"))
    return coalesce(replace_all(text_with_spans, spans), text)


def format_spans(spans: Column | str) -> Column:
    """Format spans that have a `kind` field as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
