"""Detect and redact secrets and the related parts of their credentials.

A username, host or high-entropy string is weak evidence on its own, but together they can grant
access, so weak matches are reported only near a complementary part. Scopes never span texts, so
each task links the matches in its own rows without a shuffle.
"""

import math
from collections import Counter

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from clickmart.llm.documents import with_struct_fields
from clickmart.llm.patterns import RuleMatch, Rule, drop_nested_matches, scan_text
from clickmart.llm.spans import replace_spans_in_text

REDACTION = "[REDACTED]"
MIN_ENTROPY_BITS = 3.7
"""Minimum Shannon entropy per character for a bare string to count as a possible key."""


def _assignment_rule(kind: str, name_pattern: str, value_pattern: str) -> Rule:
    """Build a rule for `name = value`, where the name may be the last part of a longer identifier."""
    pattern = rf"""(?:{name_pattern})["']?[\x20\t]*[:=][\x20\t]*["']?{value_pattern}"""
    return Rule(kind, rf"(?ai)(?<![a-z0-9]){pattern}", f"(?i){pattern}")


def _has_high_entropy(match: "regex.Match") -> bool:
    value = match[0]
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_mixed_chars = all(
        any(map(check, value)) for check in (str.isupper, str.islower, str.isdigit)
    )
    return (
        has_mixed_chars
        and -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS
    )


_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_KEY_LABEL = r"[A-Z\x20]{0,20}PRIVATE KEY-----"
_VALUE = r"""[^\s"',;]"""
_ADDRESS = r"""[^\s"'<>,;]"""

BASE_RULES = (
    Rule(
        "assign",
        f"(?ai){_ASSIGNMENT}",
        f"(?i){_ASSIGNMENT}",
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
STRONG_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}[A-Za-z0-9+/=\s\\]*(?:-----END {_KEY_LABEL})?",
    ),
    # Documented token prefixes of code hosting, chat and payment services.
    Rule(
        "service_token",
        r"\b(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_)[A-Za-z0-9_-]{20,}",
    ),
    Rule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", r"://[^\s:/@]+:[^\s/@]+@"),
)
WEAK_RULES = (
    _assignment_rule(
        "login", r"user(?:_?name|[_\x20]?id)?|uid|login", f"{_VALUE}{{2,}}"
    ),
    _assignment_rule(
        "client",
        "(?:client|app|account|tenant|key)_?s?id|account_?name",
        f"{_VALUE}{{4,}}",
    ),
    Rule("session_access", r"\bASIA[A-Z0-9]{16}\b"),
    _assignment_rule(
        "passphrase",
        "pass(?:word|wd|phrase)?|pwd?|secret|pin|auth|key",
        f"{_VALUE}{{3,}}",
    ),
    Rule("random", "[A-Za-z0-9+/_-]{20,}={0,2}", accepts=_has_high_entropy),
    _assignment_rule(
        "host", r"host(?:name)?|server|endpoint|data\x20source", f"{_VALUE}{{3,}}"
    ),
    Rule(
        "service_url",
        r"\b(?:(?:jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|s3)"
        rf"://|https?://(?:api|auth|login|oauth|s3|vault)[.-]){_ADDRESS}+",
    ),
    Rule("socket", r"\b(?:localhost|[0-9]{1,3}(?:\.[0-9]{1,3}){3}):[0-9]{2,5}\b"),
)
ROLES = {
    **dict.fromkeys(("access", "login", "client", "session_access"), "identifier"),
    **dict.fromkeys(("host", "service_url", "socket"), "endpoint"),
}
"""Role of each rule kind. Unlisted kinds default to `secret`."""

SCOPE_BREAK = r"\n(?=[\x20\t]*+(?:\[[^\]\n]{1,80}\]|---|```\w*+)?[\x20\t]*+\r?\n)"
"""A scope ends at a blank line, a `[section]` line, a `---` line or a code fence."""

_STRONG_KINDS = frozenset(rule.kind for rule in STRONG_RULES)
_SPAN_TYPE = (
    "struct<kind: string, start: long, end: long, role: string, credential: long>"
)


def find_secrets(docs: DataFrame, max_gap: int = 300) -> DataFrame:
    """Scan each full `text` and add its `secrets` and a `redacted_text` with them masked.

    `secrets` holds spans in code points, ordered by start and then by rule: all `STRONG_RULES`
    matches, plus linked `WEAK_RULES` matches. A secret is linked to an identifier or endpoint at
    most `max_gap` code points before or after it in the same scope. Nearby linked matches share a
    `credential` id within the text; the id is null for an unlinked strong match.

    Null and empty texts have no secrets and are unchanged. Rows are scanned independently,
    regardless of id. Other columns are preserved unless an output column has the same name.
    """

    def redact(text: str, matches: list[RuleMatch]) -> tuple[list[tuple], str | None]:
        spans = _link_weak_matches(text, matches, max_gap)
        bounds = [(start, end) for _, start, end, *_ in spans]
        return spans, replace_spans_in_text(text, bounds, REDACTION) if spans else None

    result_type = f"secrets array<{_SPAN_TYPE}>, redacted_text string"
    findings = scan_text((*STRONG_RULES, *WEAK_RULES), redact, result_type, ([], None))
    scanned = with_struct_fields(docs, findings)
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _link_weak_matches(
    text: str, raw_matches: list[RuleMatch], max_gap: int
) -> list[tuple]:
    """Return spans for all strong matches and for the weak matches that are linked."""
    matches = drop_nested_matches(_STRONG_KINDS, raw_matches)
    roles = [ROLES.get(match.kind, "secret") for match in matches]
    starts, ends = np.array([(match.start, match.end) for match in matches]).T
    # Shift the scopes more than `max_gap` apart so one interval join handles them all.
    breaks = [scope_break.start() for scope_break in regex.finditer(SCOPE_BREAK, text)]
    shift = np.searchsorted(breaks, starts) * (len(text) + max_gap + 1)
    starts, ends = starts + shift, ends + shift

    is_secret = np.array(roles) == "secret"
    linked = np.zeros(len(matches), bool)
    for mask in (is_secret, ~is_secret):
        has_preceding = _intervals_contain_any(
            ends[~mask], starts[mask] - max_gap, starts[mask]
        )
        linked[mask] = has_preceding | _intervals_contain_any(
            starts[~mask], ends[mask], ends[mask] + max_gap
        )

    spans, credential_id, max_end = [], 0, -math.inf
    for match, role, is_linked, start, end in zip(matches, roles, linked, starts, ends):
        if is_linked:
            credential_id = credential_id + int(start - max_end > max_gap)
            max_end = max(max_end, end)
        if is_linked or match.kind in _STRONG_KINDS:
            spans.append(
                (
                    match.kind,
                    match.start,
                    match.end,
                    role,
                    credential_id if is_linked else None,
                )
            )
    return spans


def _intervals_contain_any(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a mask of the closed intervals that contain a point (a sort-based semi-join)."""
    points = np.sort(points)
    return np.searchsorted(points, highs, "right") > np.searchsorted(points, lows)
