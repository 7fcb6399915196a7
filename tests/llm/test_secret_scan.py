"""Tests for secret scanning. All keys, tokens and passwords here are dummy values, not real credentials."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import textwrap
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import find_secrets_by_regex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import assert_rows, collect_tuples
from tradeloom.llm.key_formats import detect_private_key_format
from tradeloom.llm.queries import read_corpus_table, secret_findings
from tradeloom.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)

RANDOM_BYTES = random.Random(1).randbytes(512)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integer(value: int) -> bytes:
    return encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))


def rsa_key(error: int = 0) -> bytes:
    p = int.from_bytes(RANDOM_BYTES[:64])
    q = int.from_bytes(RANDOM_BYTES[64:128])
    return encode_der(
        0x30, *map(integer, [0, p * q + error, 65537, 5, p, q, 7, 11, 13])
    )


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, label: str = "PRIVATE KEY", headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(encoded(data), 64)}\n-----END {label}-----"


def in_lines(data: bytes) -> str:
    return base64.encodebytes(data).decode().strip()


def openpgp_key(key_packet_header: bytes = b"\xc5\xc0\x6c") -> bytes:
    """Build an OpenPGP key from a 300-byte key packet, a user id packet and a signature packet."""
    return (
        key_packet_header
        + b"\4\0\0\0\0\1"
        + RANDOM_BYTES[:294]
        + b"\xb4\6nobody"
        + b"\xc2\xff\0\0\0\x40"
        + RANDOM_BYTES[:64]
    )


def make_pkcs12_keystore(bag_oid_hex: str) -> bytes:
    bags = encode_der(
        0xA0, encode_der(4, encode_algorithm_identifier(bag_oid_hex), RANDOM_BYTES[:64])
    )
    return encode_der(
        0x30,
        integer(3),
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d010701")), bags),
    )


def web_key(key_type: str, curve: str | None = None, **lengths: int) -> str:
    key_params = {
        name: base64.urlsafe_b64encode(RANDOM_BYTES[:length]).decode().rstrip("=")
        for name, length in lengths.items()
    }
    return json.dumps({"kty": key_type, "crv": curve, **key_params}, indent=1)


def make_jwt(header: object, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


KEYS = {
    "rsa": rsa_key(),
    "dsa": encode_der(0x30, *map(integer, [0, 1 << 400, 1 << 160, 2, 3, 5])),
    "ec": encode_der(
        0x30,
        integer(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, bytes.fromhex("2a8648ce3d030107"))),
    ),
    "pkcs8": encode_der(
        0x30,
        integer(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(RANDOM_BYTES[:51], RANDOM_BYTES[:136]),
    "openpgp": openpgp_key(),
    "pkcs12": make_pkcs12_keystore("2a864886f70d010c0a0102"),
}
SAMPLE_JWT = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
PEM_ENCRYPTION_HEADERS = (
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "A1" * 16 + "\n\n"
)
OPENPGP_BLOCK = armoured(
    openpgp_key(b"\x95\1\x2c"),
    "PGP PRIVATE KEY BLOCK",
    "Version: 1\nComment: made-up key\n\n",
)

CONFIRMED_SECRETS = [
    *(
        (f"{name}_key", encode(key))
        for name, key in KEYS.items()
        for encode in (armoured, encoded, in_lines, bytes.hex)
    ),
    ("rsa_key", armoured(KEYS["rsa"], "RSA PRIVATE KEY").replace("\n", "\\n")),
    ("rsa_key", armoured(KEYS["rsa"], "RSA PRIVATE KEY").replace("\n", "\r\n    ")),
    ("rsa_key", armoured(KEYS["rsa"]).replace("\n", "\\n").replace("/", "\\/")),
    ("rsa_key", armoured(KEYS["rsa"]).replace("\n", '\\n" +\n    "')),
    *(
        ("rsa_key", armoured(KEYS["rsa"]).replace("\n", f"\n{prefix} "))
        for prefix in ("#", "> >", " *", "//")
    ),
    ("openpgp_key", OPENPGP_BLOCK),
    ("openpgp_key", OPENPGP_BLOCK.replace("\n-----END", "\n=AbC1\n-----END")),
    ("web_key", web_key("RSA", n=256, d=255)),
    ("web_key", web_key("EC", "P-384", x=48, y=48, d=48)),
    ("web_key", web_key("oct", k=16)),
    ("wrapped", in_lines(armoured(KEYS["ec"]).encode()).replace("\n", "\r\n  ")),
    (
        "encrypted_key",
        armoured(RANDOM_BYTES, "RSA PRIVATE KEY", PEM_ENCRYPTION_HEADERS),
    ),
    ("signed_token", SAMPLE_JWT),
    ("signed_token", make_jwt({"kid": "k", "alg": "RS256"}, 256)),
    ("wrapped", encoded(armoured(KEYS["ec"]).encode())),
    ("wrapped", encoded(encoded(SAMPLE_JWT.encode()).encode())),
]

NON_SECRETS = [
    encoded(RANDOM_BYTES),
    armoured(RANDOM_BYTES),
    in_lines(RANDOM_BYTES),
    in_lines(openpgp_key(b"\xc6\xc0\x6c")),
    in_lines(make_pkcs12_keystore("2a864886f70d010c0a0103")),
    web_key("RSA", n=256),
    web_key("EC", "P-384", x=48, y=48, d=47),
    web_key("oct", k=4),
    armoured(RANDOM_BYTES[:100], "RSA PRIVATE KEY", PEM_ENCRYPTION_HEADERS),
    armoured(rsa_key(error=2)),
    "-----BEGIN PRIVATE KEY-----\nYOUR KEY GOES HERE\n-----END PRIVATE KEY-----",
    encoded(
        encode_der(
            0x30,
            encode_algorithm_identifier("2b6570"),
            encode_der(3, RANDOM_BYTES[:33]),
        )
    ),
    encoded(
        encode_der(
            0x30,
            encode_algorithm_identifier("608648016503040201"),
            encode_der(4, RANDOM_BYTES[:32]),
        )
    ),
    make_jwt({"alg": "HS256"}, 40),
    make_jwt({"alg": "none", "typ": "JWT"}, 32),
    make_jwt({"alg": ["HS256"]}, 32),
    *(armoured(key[:-1]) for key in KEYS.values()),
    *(encoded(key + b"\0") for key in KEYS.values()),
]


def test_confirms_only_structurally_valid_secrets(spark):
    texts = [
        f"\U0001f600 é {text} end"
        for text in [*(secret for _, secret in CONFIRMED_SECRETS), *NON_SECRETS]
    ]
    scanned_rows = scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    actual = [
        [span[:3] for span in row.secrets if span.confirmed] for row in scanned_rows
    ]
    assert actual == [
        [(kind, 4, 4 + len(secret))] for kind, secret in CONFIRMED_SECRETS
    ] + [[]] * len(NON_SECRETS)


@pytest.mark.parametrize("length", range(60, 120, 3))
def test_multiline_key_span_excludes_trailing_word(length):
    multiline_key = in_lines(
        encode_der(
            0x30,
            encode_algorithm_identifier("2a864886f70d01050d"),
            encode_der(4, RANDOM_BYTES[: length + 1]),
        )
    )
    assert [span[:3] for span in find_secrets(f"{multiline_key}\nThen more")] == [
        ("encrypted_key", 0, len(multiline_key))
    ]


@pytest.mark.parametrize(
    "filling", ["Z" * 64 + "\n", "{", '{"kty"', '"kty"', " ", "\n", '" ', "\\", "# "]
)
def test_scans_repeated_partial_matches_in_linear_time(filling):
    start_time = time.process_time()
    body = filling * (400_000 // len(filling))
    assert (
        find_secrets(f"{{-----BEGIN PRIVATE KEY-----x{body}x-----END PRIVATE KEY-----")
        == []
    )
    assert time.process_time() - start_time < 10


FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    "toKen",
    "AKIA",
    "=",
    ":",
    " ",
    '"',
    "abcdef12" * 2,
    "XY12" * 2,
    "é",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_findings_match_brute_force(text):
    assert [
        span[:3] for span in find_secrets(text) if not span.confirmed
    ] == find_secrets_by_regex(text)


@given(
    st.sampled_from(sorted(KEYS.values())), st.integers(0, 60), st.binary(max_size=6)
)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, replacement):
    assert detect_private_key_format(
        key[:offset] + replacement + key[offset + 1 :]
    ) in (None, *KEYS)


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        spans = find_secrets_by_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    findings_df = secret_findings(spark, data_dir)
    assert_rows(findings_df, expected)
    assert "Exchange" not in get_physical_plan(findings_df)


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'a token = "{"ab" * 20}" b AKIA{"Z" * 16}.': 'a token = "[REDACTED]" b [REDACTED].',
        f"key:\n{armoured(KEYS['rsa'])}\nrest": "key:\n[REDACTED]\nrest",
        f"{LONG_TEXT} secret={SAMPLE_JWT}": f"{LONG_TEXT} secret=[REDACTED]",
        "password: short": "password: short",
        None: None,
    }
    redacted_df = redact_secrets(documents(spark, cases))
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_edge_case_rows_have_no_findings_and_are_unchanged(spark):
    edge_case_df = make_edge_case_documents(spark)
    assert_rows(
        scan_secrets(edge_case_df).selectExpr("doc_id", "size(secrets)"),
        [(row[0], 0) for row in EDGE_CASE_ROWS],
    )
    assert_rows(redact_secrets(edge_case_df), collect_tuples(edge_case_df))


@pytest.mark.parametrize("operator", [scan_secrets, redact_secrets])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
