"""Compute text statistics using only built-in functions, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from clickmart.llm.documents import bind_once

_POSITION_BITS = 32


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of text statistics, all longs.

    Words are split on ASCII whitespace and lines on line feeds. Null is treated as empty.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`, `n_marks`, `n_capitals`: counts of `#*$%&|<>`, ASCII punctuation and capitals;
    - `n_lines` and `n_dup_lines`: non-blank lines, and how many duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_marks": count_matches(r"\p{Punct}"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by hash, which is cheap, and only those sharing a hash are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), _POSITION_BITS).bitwiseOR(start)

    def to_trigram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash_and_start
    )
    candidates = _filter_duplicates_by_key(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, to_trigram_struct), lambda trigram: trigram.text
    )
    return bind_once(sort_array(duplicates.start), count_covered_words)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose `key` occurs more than once. Elements must sort by `key` first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (key(get(sorted_values, i + step)) for step in (-1, 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return bind_once(sort_array(values), keep_adjacent_duplicates)
