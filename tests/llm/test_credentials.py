"""Secret scans. Every key, password and host here is made up for the test."""

import hashlib
import random
import re

from clickmart.llm import queries
from clickmart.llm.credentials import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_texts,
    with_clashing_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
RANDOM_TOKEN = "q7Rw2Zx9Lm4Tb8Vc1Nk6Hd3Fs5Gj0Py"
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        *" \"':=\né😀",
        "token",
        "toKen",
        "ApiKey",
        "secret: ",
        "AKIA",
        FAKE_ACCESS_KEY,
        "0f" * 6,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(600)),
    ]
    texts += [
        "secret: token: abcdefgh",
        "f" * 10**6,
        "token " * 10**5,
        "pwd=abc user=me " * 20_000,
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts, ids=[None] + [1] * (len(texts) - 1))
    )
    rows = find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            span[:3] for span in row.secrets if span.kind in BASE_RULES
        ] == find_base_spans(row.text)
        assert row.secrets or row.redacted_text == row.text


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"checksum {RANDOM_TOKEN}": [],
        "user = kim\nhost = db.example.org": [],
        f"pwd = s3same\n{RANDOM_TOKEN}": [],
        f"client_id = {RANDOM_TOKEN}": [],
        f"{FAKE_ACCESS_KEY} {RANDOM_TOKEN}": [("access", 1), ("random", 1)],
        "host=db.example.org;uid=kim;pwd=s3same": [
            ("host", 1),
            ("login", 1),
            ("passphrase", 1),
        ],
        f"{FAKE_ACCESS_KEY}\n\n{RANDOM_TOKEN}": [("access", None)],
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{RANDOM_TOKEN}": [("access", None)],
        f"{FAKE_ACCESS_KEY}{' ' * 300}{RANDOM_TOKEN}": [("access", 1), ("random", 1)],
        f"{FAKE_ACCESS_KEY}{' ' * 301}{RANDOM_TOKEN}": [("access", None)],
        f"token={RANDOM_TOKEN}": [("assign", None)],
        f"user=kim token={RANDOM_TOKEN}\n\nhttps://api.example.org/v1 {RANDOM_TOKEN}": [
            ("login", 1),
            ("assign", 1),
            ("service_url", 2),
            ("random", 2),
        ],
        "see https://kim:s3same@example.org/": [("url_login", None)],
    }
    rows_by_id = collect_by_id(find_secrets(make_documents(spark, list(cases))))
    assert {
        row.text: [(span.kind, span.credential) for span in row.secrets]
        for row in rows_by_id.values()
    } == cases


def test_redacts_secrets_and_handles_empty_input(spark):
    docs = make_documents(spark, [f"😀 token = {'0f' * 20} und {FAKE_ACCESS_KEY}."])
    assert find_secrets(docs).first().redacted_text == "😀 [REDACTED] und [REDACTED]."
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_secret_scan_query_matches_reference(spark, sample_dir):
    rows_by_id = collect_by_id(queries.secret_scan(spark, sample_dir))
    for doc_id, text in read_texts(sample_dir).items():
        spans = find_base_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
        assert rows_by_id[doc_id][1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
