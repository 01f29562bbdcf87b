"""Multi-pattern regex scanning, optimised for patterns that rarely match."""

from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clickmart.llm.arrays import to_binary_array
from clickmart.llm.blocks import TextBlock, block_column, utf8


@dataclass(frozen=True)
class Rule:
    """A rule that selects the leftmost non-overlapping matches of `pattern` that pass `accepts`.

    Texts are prefiltered with a linear-time RE2 search for `screen`, which must match every text
    that the rule matches. `screen` is only required if `pattern` uses syntax RE2 does not support.
    """

    kind: str
    pattern: str
    screen: str | None = None
    accepts: Callable[["regex.Match"], bool] = bool


@dataclass
class RuleMatch:
    """A span matched by a rule, with offsets in code points."""

    start: int
    end: int
    kind: str


def scan_text(
    rules: Sequence[Rule],
    build_result: Callable[[str, list[RuleMatch]], object],
    result_type: str,
    default: object,
) -> Column:
    """Return `build_result(text, matches)` for each `text`, or `default` if no rule matches.

    Matches are sorted by start offset, then by rule order.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def scan_blocks(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for block in blocks:
            results = [default] * len(block)
            for row, text, matches in _find_matches(block, rules):
                results[row] = build_result(text, matches)
            yield pa.array(results, arrow_type)

    return block_column(scan_blocks, result_type, utf8())


def drop_nested_matches(
    priority_kinds: Container[str], matches: list[RuleMatch]
) -> list[RuleMatch]:
    """Drop matches of other kinds that are nested inside a match of `priority_kinds`.

    The rules for `priority_kinds` must come first in the rule order.
    """
    filtered, covered_end = [], 0
    for match in matches:
        if match.kind in priority_kinds:
            covered_end = max(covered_end, match.end)
        elif match.end <= covered_end:
            continue
        filtered.append(match)
    return filtered


def _find_matches(
    block: TextBlock, rules: Sequence[Rule]
) -> Iterator[tuple[int, str, list[RuleMatch]]]:
    texts = to_binary_array(block.data, block.offsets).view(pa.large_string())
    rules_by_row = defaultdict(list)
    for rule in rules:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, rule.screen or rule.pattern)
        ):
            rules_by_row[int(row)].append(rule)
    for row, candidate_rules in rules_by_row.items():
        text = block.texts[row].as_py().decode(errors="replace")
        matches = [
            RuleMatch(*match.span(), rule.kind)
            for rule in candidate_rules
            for match in regex.finditer(rule.pattern, text)
            if rule.accepts(match)
        ]
        if matches:
            yield row, text, sorted(matches, key=lambda match: match.start)
