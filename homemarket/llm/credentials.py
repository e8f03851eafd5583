"""Secret detection and redaction, including credentials that are detectable only when their parts occur together.

Strong patterns are always reported. Short passwords, random-looking tokens, usernames and hosts are weak signals on
their own. They are reported only when an interval join finds a complementary part anywhere in the same scope, which
is a block of consecutive non-blank lines.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from homemarket.llm.documents import select_texts
from homemarket.llm.tasks import sliced_udf, sanitize_utf8


class CredentialRole(Enum):
    IDENTIFIER = auto()
    SECRET = auto()
    UNNAMED_SECRET = auto()
    ENDPOINT = auto()


# URLs on web pages often contain random tokens, so an endpoint alone isn't enough to confirm an unnamed secret.
_COMPLEMENTARY_ROLES = {
    CredentialRole.IDENTIFIER: (CredentialRole.SECRET, CredentialRole.UNNAMED_SECRET),
    CredentialRole.SECRET: (CredentialRole.IDENTIFIER, CredentialRole.ENDPOINT),
    CredentialRole.UNNAMED_SECRET: (CredentialRole.IDENTIFIER,),
    CredentialRole.ENDPOINT: (CredentialRole.SECRET,),
}


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule for one part of a credential. Its span is the last capture group, or the full match without one."""

    kind: str
    role: CredentialRole
    pattern: str
    min_chars: int = 1
    strong: bool = False
    accepts: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield leftmost non-overlapping matches that satisfy ``min_chars`` and ``accepts``.

        Each result is a tuple of the span start, the span end and the start of the full match.
        """
        pattern = re.compile(self.pattern, re.ASCII)
        for match in pattern.finditer(text):
            if len(value := match[pattern.groups]) >= self.min_chars and self.accepts(
                value
            ):
                yield *match.span(pattern.groups), match.start()


# Placeholder values used instead of real secrets in examples and templates.
_PLACEHOLDER = re.compile(
    r"[$%<{\[].*|(.)\1*|null|none|true|false|required|password|changeme|your.*",
    re.IGNORECASE,
)


def _is_not_placeholder(value: str) -> bool:
    return not _PLACEHOLDER.fullmatch(value)


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 12 and all(
        any(map(check, value)) for check in (str.isupper, str.islower, str.isdigit)
    )


def _assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value}+)"""


RULES = (
    DetectionRule(
        "assign",
        CredentialRole.SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]"
        ),
        8,
        True,
    ),
    DetectionRule("access", CredentialRole.IDENTIFIER, "AKIA[A-Z0-9]+", 16, True),
    DetectionRule("hex", CredentialRole.UNNAMED_SECRET, "[0-9a-f]{32,}", 32, True),
    DetectionRule(
        "password",
        CredentialRole.SECRET,
        _assignment_pattern(
            r"pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)_?key",
            r"""[^\s"',;]""",
        ),
        min_chars=4,
        accepts=_is_not_placeholder,
    ),
    DetectionRule(
        "password",
        CredentialRole.SECRET,
        r"://[^\s:/@]+:([^\s/@]+)@",
        accepts=_is_not_placeholder,
    ),
    DetectionRule(
        "random",
        CredentialRole.UNNAMED_SECRET,
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        accepts=_looks_random,
    ),
    DetectionRule(
        "account",
        CredentialRole.IDENTIFIER,
        _assignment_pattern(
            "user(?:_?name)?|login|(?:user|client|app|key)_?id", r"[\w.@-]"
        ),
        2,
    ),
    DetectionRule("account", CredentialRole.IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@"),
    DetectionRule(
        "endpoint", CredentialRole.ENDPOINT, r"://(?:[^\s/@]+@)?(\w[\w.-]*(?::\d+)?)"
    ),
    DetectionRule(
        "endpoint",
        CredentialRole.ENDPOINT,
        _assignment_pattern("host(?:_?name)?|server|endpoint", r"(?!\w+://)[\w.:-]"),
        2,
    ),
)

# Every finding requires a strong match, an identifier or a named secret. A vectorized prefilter skips texts with none.
_PREFILTER_PATTERN = "|".join(
    rule.pattern
    for rule in RULES
    if rule.strong or rule.role in (CredentialRole.IDENTIFIER, CredentialRole.SECRET)
)
_SCOPE_BREAK = re.compile(r"\n[^\S\n]*\n")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "linked": pa.bool_(),
            "match_start": pa.int32(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    linked: bool
    match_start: int


class _IntervalIndex:
    """An index for overlap joins: intervals sorted by start, with a running maximum of their ends."""

    def __init__(self, intervals: list[tuple[int, int]]):
        self._starts, ends = zip(*sorted(intervals))
        self._farthest = list(accumulate(ends, max))

    def has_neighbour(self, start: int, end: int, reach: int) -> bool:
        """Check for an interval within distance ``reach`` that begins before ``start``, or at or after ``end``."""
        left_idx = bisect_left(self._starts, start)
        right_idx = bisect_left(self._starts, end)
        has_left_neighbour = (
            left_idx > 0 and self._farthest[left_idx - 1] >= start - reach
        )
        return (
            has_left_neighbour
            or right_idx < len(self._starts)
            and self._starts[right_idx] <= end + reach
        )


def _find_rule_matches(text: str) -> Iterator[tuple[DetectionRule, int, int, int]]:
    """Yield all strong matches, and any weak matches not fully covered by earlier rules."""
    covered = bytearray(len(text))
    for rule in RULES:
        for start, end, match_start in rule.spans(text):
            if rule.strong or covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                yield rule, start, end, match_start


def find_spans(text: str, reach: int | None = None) -> list[Span]:
    """Return the credential spans in a text, sorted by start offset and then by :data:`RULES` order."""
    reach = len(text) if reach is None else reach
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    candidates = [
        (rule, start, *rest, bisect_right(scope_breaks, start))
        for rule, start, *rest in _find_rule_matches(text)
    ]
    grouped_intervals = defaultdict(list)
    for rule, start, end, _, scope in candidates:
        grouped_intervals[scope, rule.role].append((start, end))
    indexes = {
        key: _IntervalIndex(intervals) for key, intervals in grouped_intervals.items()
    }

    spans = []
    for rule, start, end, match_start, scope in candidates:
        complementary_indexes = (
            indexes[scope, role]
            for role in _COMPLEMENTARY_ROLES[rule.role]
            if (scope, role) in indexes
        )
        is_linked = any(
            index.has_neighbour(start, end, reach) for index in complementary_indexes
        )
        if rule.strong or is_linked:
            spans.append(Span(rule.kind, start, end, is_linked, match_start))
    return sorted(spans, key=lambda span: span.start)


def _prefilter_mask(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _scan_batch(texts: pa.Array, reach: int | None) -> pa.Array:
    spans = [()] * len(texts)
    for row_idx in np.flatnonzero(_prefilter_mask(texts)):
        spans[row_idx] = find_spans(texts[row_idx].as_py(), reach)
    return pa.array(spans, _SPANS_TYPE)


def _redact_text(text: str, reach: int | None, replacement: str) -> str:
    segments, offset = [], 0
    for span in find_spans(text, reach):
        if span.start >= offset:
            segments.append(text[offset : span.start])
        offset = max(offset, span.end)
    return replacement.join([*segments, text[offset:]])


def _redact_batch(texts: pa.Array, reach: int | None, replacement: str) -> pa.Array:
    candidate_mask = _prefilter_mask(texts)
    redacted = [
        _redact_text(text, reach, replacement)
        for text in texts.filter(candidate_mask).to_pylist()
    ]
    return pc.replace_with_mask(texts, candidate_mask, pa.array(redacted, texts.type))


def scan_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Scan each row's full text for secrets and return its ``doc_id`` and the detected ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` (zero-based code point offsets). ``linked`` is true
    if a complementary part occurs in the same scope, and within ``reach`` characters if set. Spans of different kinds
    may overlap. Null or empty texts have no spans. Duplicate rows and null IDs are preserved.

    A span covers only the value to redact. ``match_start`` is the start of the full regex match, which for an
    assignment is the start of the key.
    """
    return_type = "array<struct<kind string, start int, end int, linked boolean, match_start int>>"
    scan_udf = sliced_udf(
        docs.sparkSession, partial(_scan_batch, reach=reach), return_type
    )
    return select_texts(docs).select("doc_id", scan_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, reach: int | None = None, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Redact the spans detected by :func:`scan_secrets`, preserving all rows and columns. Null texts stay null."""
    redact_udf = sliced_udf(
        docs.sparkSession,
        partial(_redact_batch, reach=reach, replacement=replacement),
        "string",
    )
    return docs.withColumn("text", redact_udf(sanitize_utf8()))
