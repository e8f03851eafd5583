"""Tests for secret detection and redaction. All keys, passwords and hosts here are fake."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homemarket.llm.credentials import find_spans, redact_secrets, scan_secrets
from homemarket.llm.queries import secret_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_table,
)

ACCESS = "AKIA" + "MADEUP0000000000"
RANDOM = "q7Zk2MadeUp9xW4bT1nV8cR5"
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "Token",
    "api_key",
    "user",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "é",
    "AKIA",
    "A1B2C3",
    HEX[:16],
]

CASES = {
    f"{RANDOM} alone": [],
    "pwd=tulip7 alone": [],
    "user=ann at https://db.example.test": [],
    f"https://video.example.test/watch?v={RANDOM}": [],
    f"{ACCESS} {RANDOM}": [("access", ACCESS), ("random", RANDOM)],
    f"{ACCESS}\n \n{RANDOM}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
    f"{ACCESS}{' ' * 201}{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
    "login: ann\npwd: tulip7": [("account", "ann"), ("password", "tulip7")],
    "user=ann password=${FROM_ENV}": [],
    "host=db.example.test:5432 password='longer-one!x'": [
        ("endpoint", "db.example.test:5432"),
        ("assign", "longer-one"),
        ("password", "longer-one!x"),
    ],
    "é🙂 mysql://ann:tulip7@db.example.test/shop": [
        ("account", "ann"),
        ("password", "tulip7"),
        ("endpoint", "db.example.test"),
    ],
    f'TOKEN = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    "toKen=abcdefghij and ſecret=abcdefghij": [],
    "token=secret: abcdefghij": [],
}


def expected_strong_spans(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("text", CASES)
def test_weak_matches_require_complementary_match_in_scope(text):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == CASES[text]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_linking_preserves_strong_spans(fragments):
    text = "".join(fragments)
    assert [
        span[:3]
        for span in find_spans(text)
        if span.kind in ("assign", "access", "hex")
    ] == expected_strong_spans(text)


def test_prefilter_has_no_false_negatives(spark):
    texts = [
        ACCESS,
        ACCESS,
        ACCESS,
        *CASES,
        *EDGE_CASE_TEXTS,
        f"user=a1 {RANDOM} " * 20_000,
    ]
    docs = documents(spark, texts, [None, 0, *range(len(texts) - 2)])
    assert [
        list(map(tuple, row.spans)) for row in collect_sorted_by_id(scan_secrets(docs))
    ] == [find_spans(t or "") for t in texts]
    assert scan_secrets(docs.limit(0)).count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(spark, [f'é token = "{HEX}" and {ACCESS}.', *EDGE_CASE_TEXTS])
    redacted_df = redact_secrets(docs, replacement="#")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        'é token = "#" and #.',
        *EDGE_CASE_TEXTS,
    ]


def test_matches_link_within_long_block_but_not_across_blocks(spark):
    options = "retries: 3\n" * 1000
    docs = documents(spark, [f"login: ann\n{options}pwd: tulip7\n\npwd: daisy8"])
    assert [span.kind for span in scan_secrets(docs).first().spans] == [
        "account",
        "password",
    ]
    assert (
        redact_secrets(docs, replacement="#").first().text
        == f"login: #\n{options}pwd: #\n\npwd: daisy8"
    )


def test_counts_and_digests(spark, sample_warehouse, tmp_path):
    texts = [
        *read_sample_table(sample_warehouse, "documents")["text"].to_pylist(),
        *CASES,
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    for row, text in zip(
        collect_sorted_by_id(secret_findings(spark, str(tmp_path))), texts, strict=True
    ):
        spans = expected_strong_spans(text, whole_matches=True)
        kinds = [span[0] for span in spans]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        f'é🙂 token = "{HEX}"': "assign:3:44,hex:12:44",
        f"{HEX}api_key={ACCESS}": "hex:0:33,assign:32:60,access:40:60",
        f"{ACCESS}TOKEN=abcdefgh": "access:0:25,assign:20:34",
        "token=abcdefg": "",
    }
    pq.write_table(
        pa.table({"doc_id": range(len(expected)), "text": list(expected)}),
        tmp_path / "documents.parquet",
    )
    actual = collect_sorted_by_id(secret_findings(spark, str(tmp_path)))
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(s.encode()).hexdigest() for s in expected.values()
    ]
    assert actual[0].spans == "assign:3:44,hex:12:44"
