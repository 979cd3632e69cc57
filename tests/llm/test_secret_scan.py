"""Tests for secret scanning. All keys, tokens and passwords are dummy values that grant no access."""

import base64
import json
import re
import textwrap
from random import Random

import pytest

from beatbook.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import assert_same_rows, rows


def random_bytes(size):
    return Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(1 if len(content) < 256 else 2)
    return (
        bytes([tag])
        + (
            length_bytes
            if len(content) < 128
            else bytes([0x80 + len(length_bytes)]) + length_bytes
        )
        + content
    )


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
SAMPLE_KEYS = {
    "rsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(60 + n)) for n in range(8)),
    ),
    "dsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(40 + n)) for n in range(5)),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9)), ALGORITHM_IDENTIFIER),
        encode_der(4, random_bytes(130)),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in ("assign", "hex")
    ]


def find_spans_by_regex(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_regex_reference(spark):
    rng = Random(7)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "ZZZZ9999", "abc", "0123456789ab", "passwd=", "apikey' = '"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)] + EDGE_CASE_TEXTS
    texts += [
        " ".join(generate_words(1, 200_000)) + " secret=abcdef",
        "token" + " " * 100_000,
        "ey." * 50_000,
        "MII" * 50_000,
    ]
    records = [*enumerate(texts), (None, "a" * 24), (None, "a" * 24), (None, "a" * 23)]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in rows(scan_secrets(make_documents_df(spark, records)))
    ]
    assert_same_rows(
        actual, [(doc_id, find_spans_by_regex(text or "")) for doc_id, text in records]
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_detects_exact_key_span_across_encodings_and_line_wrapping(kind):
    lines = textwrap.wrap(b64(SAMPLE_KEYS[kind]), 64)
    encoded_keys = [
        separator.join(lines) for separator in ("", "\n", "\r\n  ", "\\n", " ")
    ] + [SAMPLE_KEYS[kind].hex().upper()]
    for encoded_key in encoded_keys:
        for prefix, suffix in (
            ("é -----BEGIN KEY-----\\n", "\\n-----END KEY-----"),
            ("see\n", " and more words"),
        ):
            assert find_confirmed_secrets(prefix + encoded_key + suffix) == [
                (kind, encoded_key)
            ]


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_ignores_truncated_key(kind):
    assert find_confirmed_secrets(b64(SAMPLE_KEYS[kind][:-3])) == []


def test_ignores_non_secret_encoded_data():
    public_key = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33)))
    digest = encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5)),
        encode_der(4, random_bytes(32)),
    )
    overrun = encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, b"\x06\x09abc"),
        encode_der(4, random_bytes(34)),
    )
    nested = random_bytes(40)
    for _ in range(2000):
        nested = encode_der(0x30, nested)
    assert (
        find_confirmed_secrets(
            " . ".join(
                map(
                    b64,
                    [
                        public_key,
                        digest,
                        overrun,
                        nested,
                        random_bytes(3000),
                        b"0" + random_bytes(90),
                    ],
                )
            )
        )
        == []
    )


def test_jwts_and_basic_auth_credentials_are_validated_by_decoding():
    signed_jwt = make_jwt({"alg": "HS256", "typ": "JWT"}, random_bytes(32))
    credentials = b64(b"nobody:nothing")
    assert find_confirmed_secrets(
        f"Bearer {signed_jwt}. Authorization: Basic {credentials}"
    ) == [
        ("signed_token", signed_jwt),
        ("basic_login", credentials),
    ]
    invalid_jwts = [
        make_jwt({"alg": "HS256"}, random_bytes(31)),
        make_jwt({"alg": "none"}, random_bytes(32)),
        make_jwt({"alg": []}, random_bytes(32)),
    ]
    assert (
        find_confirmed_secrets(
            " ".join(invalid_jwts)
            + " eyewitnesses.say.so, basic training and basic understandings"
        )
        == []
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f"é token = '{'ab12' * 10}' and AKIA{'Z' * 16}.": "é [REDACTED]' and [REDACTED].",
        "a token": "a token",
    }
    expected_by_text |= {text: text for text in EDGE_CASE_TEXTS}
    docs_df = make_documents_df(spark, list(expected_by_text))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_by_text.values()
    )
    assert rows(scan_secrets(make_documents_df(spark, []))) == []
