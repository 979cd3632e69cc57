"""Detect and redact credentials in text.

Three kinds are detected by regex alone: `assign` (a value assigned to a name such as "password"), `access`
(a cloud access key id) and `hex` (a long hex string). All other base64 or hex candidates are decoded and
reported only if they parse as a private key, a signed JWT or Basic auth credentials. This avoids false
positives on images, certificates and public keys. Scanning is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from beatbook.llm.key_formats import (
    decode_base64,
    is_basic_auth_credentials,
    is_signed_jwt,
    detect_private_key,
)
from beatbook.llm.runtime import make_arrow_udf

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_CHARACTERS = 6

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{8,}+)(?=\.([\w-]++)\.([\w-]++))", re.ASCII)
_BASIC_AUTH = re.compile(
    r"\bbasic +([A-Za-z0-9+/]{8,}={0,2})", re.ASCII | re.IGNORECASE
)
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
# Base64 may be line-wrapped, and the line breaks may be JSON-escaped or replaced with spaces.
_BASE64_BLOCK = re.compile(
    r"(?<!\\)[\w+/-]{40,}+(?:(?:\s|\\[nr])++[\w+/-]++)*+={0,2}", re.ASCII
)
_BASE64_LINE = re.compile(r"(?<!\\)[\w+/-]+", re.ASCII)
# Base64 prefixes of a DER sequence and an OpenSSH key.
_KEY_PREFIXES = ("MC", "MD", "ME", "MF", "MG", "MH", "MI", "b3BlbnNzaC1rZXktdjE")
# A 16,384-bit RSA key is about 13,000 base64 characters.
_MAX_KEY_CHARS = 1 << 16
_PADDING = re.compile("={0,2}")

# Every secret matches this pattern, so a single linear-time search filters out texts with no candidates.
_PREFILTER_PATTERN = (
    r"(?i:passw(or)?d|secret|token|api_?key|basic )|AKIA|[A-Za-z0-9+/_-]{24}"
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A secret's kind and location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (kind, start, end) for the detected secrets, sorted by start.

    Spans of different kinds may overlap; on equal starts, `PATTERN_KINDS` come first, in their listed order.
    Each row is scanned independently and in full, including duplicates and rows with a null id. Null or
    empty texts have no spans. Other columns are ignored.
    """
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        _scan_batch,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.select("doc_id", scan_udf(col("text")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Replace each span of `text` that `scan_secrets` detects with `mark`.

    No rows are dropped. Null texts, texts without secrets and all other columns are unchanged.
    """
    redact_udf = make_arrow_udf(
        docs.sparkSession, partial(_redact_batch, mark), "string"
    )
    return docs.withColumn("text", coalesce(redact_udf("text"), "text"))


def find_secrets(text: str) -> list[Span]:
    """Return the spans of all secrets in a text, sorted by start."""
    spans = [
        *_find_pattern_spans(text),
        *_find_validated_tokens(text),
        *_find_hex_keys(text),
        *_find_base64_keys(text),
    ]
    return sorted(spans, key=lambda span: span.start)


def _may_contain_secrets(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _scan_batch(texts: pa.Array) -> pa.Array:
    flags = _may_contain_secrets(texts).to_pylist()
    return pa.array(
        [
            find_secrets(texts[row].as_py()) if flag else []
            for row, flag in enumerate(flags)
        ],
        _SPANS_TYPE,
    )


def _redact_batch(mark: str, texts: pa.Array) -> pa.Array:
    """Redact a batch. Texts the prefilter rules out return null, so most are never copied or sent back to the JVM."""
    flags = _may_contain_secrets(texts)
    redacted = [_redact(text.as_py(), mark) for text in texts.filter(flags)]
    return pc.replace_with_mask(
        pa.nulls(len(texts), texts.type), flags, pa.array(redacted, texts.type)
    )


def _redact(text: str, mark: str) -> str:
    parts, last_end = [], 0
    for span in find_secrets(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], mark]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in zip(PATTERN_KINDS, (_ASSIGN, _ACCESS, _HEX)):
        for match in pattern.finditer(text):
            if pattern is not _ASSIGN or len(match[2]) >= MIN_ASSIGNED_CHARACTERS:
                yield Span(kind, *match.span())


def _find_validated_tokens(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        if is_signed_jwt(*match.groups()):
            yield Span("signed_token", match.start(), match.end(3))
    for match in _BASIC_AUTH.finditer(text):
        if len(match[1]) % 4 == 0 and is_basic_auth_credentials(
            decode_base64(match[1])
        ):
            yield Span("basic_login", *match.span(1))


def _find_hex_keys(text: str) -> Iterator[Span]:
    for match in _ANY_HEX.finditer(text):
        if key := detect_private_key(bytes.fromhex(match[0][: len(match[0]) // 2 * 2])):
            yield Span(key[0], match.start(), match.start() + 2 * key[1])


def _find_base64_keys(text: str) -> Iterator[Span]:
    last_end = 0
    for block in _BASE64_BLOCK.finditer(text):
        for line in _BASE64_LINE.finditer(text, *block.span()):
            if (
                line.start() >= last_end
                and len(line[0]) >= 40
                and line[0].startswith(_KEY_PREFIXES)
            ):
                if span := _match_base64_key(
                    text, line.start(), min(block.end(), line.start() + _MAX_KEY_CHARS)
                ):
                    last_end = span.end
                    yield span


def _match_base64_key(text: str, start: int, max_end: int) -> Span | None:
    """Return the span of the private key at `start`, if any. The key's length fields determine where it ends."""
    lines = list(_BASE64_LINE.finditer(text, start, max_end))
    key = detect_private_key(decode_base64("".join(line[0] for line in lines)))
    if key is None:
        return None
    kind, n_bytes = key
    remaining_chars = -(-4 * n_bytes // 3)
    for line in lines:
        if remaining_chars <= len(line[0]):
            break
        remaining_chars -= len(line[0])
    return Span(kind, start, _PADDING.match(text, line.start() + remaining_chars).end())
