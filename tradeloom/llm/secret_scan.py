"""Detect and redact credentials in text.

Matches of three simple regexes are always reported. In addition, anything that looks like an encoded key or a signed
token is decoded and parsed, and reported only if structurally valid; random base64, certificates and truncated examples
are ignored. A single regex prefilters each Arrow batch, so Python processes only the few texts with a candidate. The
scan is a projection and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tradeloom.llm.key_formats import (
    decode_base64,
    is_private_web_key,
    is_signed_token,
    detect_private_key_format,
)

PATTERN_KINDS = ("assign", "access", "hex")
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, confirmed: boolean>>"

_ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT = re.compile(_ASSIGNED_NAME + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_ARMOURED = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----((?:[^-]++|-(?!-))*+)-----END \1-----"
)
_ENCRYPTION_HEADERS = re.compile(
    r"Proc-Type: ?4,ENCRYPTED\s+DEK-Info: ?[A-Z0-9-]+,((?:[0-9A-F]{16}){1,2})\s"
)
_OPENPGP_FRAME = re.compile(
    r"^[ \t]*+(?:[A-Z][A-Za-z]++: .*|=[A-Za-z0-9+/]{4}\s*+\Z)", re.MULTILINE
)
# Separators between a key's lines in source code and email: escapes, string concatenation and comment or quote markers.
_LINE_WRAP_ARTIFACTS = re.compile(
    r"""\\{1,2}[nr]|\\(?=/)|["'][\s+,.\\]*+["']|^[ \t]*+(?:[#>*][#>* ]*+|// )""",
    re.MULTILINE,
)
_WEB_KEY = re.compile(r'\{(?=[^{}]*"kty")[^{}]*+\}')
_SIGNED_TOKEN = re.compile(
    r"(?<![\w-])(e[wy][\w-]{14,}+)\.[\w-]*+\.([\w-]{43,})", re.ASCII
)
_HEX_RUN = re.compile(r"(?:[0-9A-Fa-f]{2}){32,}")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{43,}={0,2}")
_MAX_DECODE_DEPTH = 2

# Line-wrapped base64. A short line after the full ones may be the end of the data or a word of the next sentence.
_FULL_LINE = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{60,76}+(?![A-Za-z0-9+/])"
_LINE_BREAK = r"\r?\n[ \t]*+"
_FULL_LINES = re.compile(rf"{_FULL_LINE}(?:{_LINE_BREAK}{_FULL_LINE})*+=?=?")
_FULL_LINES_WITH_TAIL = re.compile(
    rf"{_FULL_LINES.pattern}(?:{_LINE_BREAK}(?:[A-Za-z0-9+/=]{{4}})++(?![A-Za-z0-9+/=]))?"
)

# Must match every text that any of the patterns above can match.
_PREFILTER_PATTERN = "|".join(
    [_ASSIGNED_NAME, "AKIA", "PRIVATE KEY", '"kty"', "[A-Za-z0-9+/_-]{32}"]
)


class Span(NamedTuple):
    """A finding's code point offsets, end exclusive. The secret itself begins at ``value_start``, after any name."""

    kind: str
    start: int
    end: int
    value_start: int
    confirmed: bool


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield Span("assign", *match.span(), match.start(1), False)
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from (
            Span(kind, *match.span(), match.start(), False)
            for match in pattern.finditer(text)
        )


def _classify_decoded_data(data: bytes, max_depth: int) -> str | None:
    """Return the kind of key in ``data``, ``wrapped`` if it is text containing a confirmed secret, or None."""
    if key_format := detect_private_key_format(data):
        return f"{key_format}_key"
    if max_depth and any(_find_confirmed_spans(data.decode("latin-1"), max_depth - 1)):
        return "wrapped"
    return None


def _decode_base64_lines(lines: str) -> bytes:
    return decode_base64("".join(lines.split()))


def _classify_armoured_body(body: str) -> str | None:
    """Classify an ASCII-armoured key body. A fully encrypted one can only be checked for whole, salt-sized blocks."""
    lines = _LINE_WRAP_ARTIFACTS.sub("\n", body).strip()
    headers = _ENCRYPTION_HEADERS.match(lines)
    data = _decode_base64_lines(
        lines[headers.end() :] if headers else _OPENPGP_FRAME.sub("", lines)
    )
    if headers:
        return (
            "encrypted_key"
            if data and len(data) % (len(headers[1]) // 2) == 0
            else None
        )
    return _classify_decoded_data(data, 0)


def _find_confirmed_spans(
    text: str, max_depth: int = _MAX_DECODE_DEPTH
) -> Iterator[Span]:
    """Yield structurally valid candidates, skipping those already covered by confirmed spans."""
    parsers = (
        (_ARMOURED, lambda match: _classify_armoured_body(match[2])),
        (
            _SIGNED_TOKEN,
            lambda match: (
                "signed_token" if is_signed_token(match[1], match[2]) else None
            ),
        ),
        (_WEB_KEY, lambda match: "web_key" if is_private_web_key(match[0]) else None),
        (
            _FULL_LINES_WITH_TAIL,
            lambda match: _classify_decoded_data(
                _decode_base64_lines(match[0]), max_depth
            ),
        ),
        (
            _FULL_LINES,
            lambda match: _classify_decoded_data(
                _decode_base64_lines(match[0]), max_depth
            ),
        ),
        (
            _HEX_RUN,
            lambda match: _classify_decoded_data(bytes.fromhex(match[0]), max_depth),
        ),
        (
            _BASE64_RUN,
            lambda match: _classify_decoded_data(decode_base64(match[0]), max_depth),
        ),
    )
    covered = bytearray(len(text))
    for pattern, parse in parsers:
        for match in pattern.finditer(text):
            start, end = match.span()
            if not all(covered[start:end]) and (kind := parse(match)):
                covered[start:end] = b"\1" * (end - start)
                yield Span(kind, start, end, start, True)


def find_secrets(text: str) -> list[Span]:
    """Return a text's findings sorted by start offset. Ties follow ``PATTERN_KINDS`` order, then confirmed spans."""
    return sorted(
        [*_find_pattern_spans(text), *_find_confirmed_spans(text)],
        key=lambda span: span.start,
    )


def _redact(text: str, placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (span.value_start, span.end) for span in find_secrets(text)
    ):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _apply_to_candidates(func: Callable[[str], object], result_ddl: str) -> Column:
    """Apply ``func`` to each text that matches the prefilter, and return null for all others."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[i] = func(texts[i].as_py())
        return pa.array(results, arrow_type)

    return arrow_udf(process_batch, result_type)("text")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``, the :class:`Span` of every finding in ``text``, replacing any column of that name.

    Regex-only kinds are ``assign`` (a value of 8 or more characters assigned to a password, secret, token or API
    key), ``access`` (a cloud access key id) and ``hex`` (32 or more hex digits). Confirmed kinds are ``signed_token``,
    ``web_key``, ``<format>_key`` and ``wrapped``. Keys may span multiple lines, and armoured keys are also detected in
    string literals, comments and quoted email. Spans of different kinds may overlap. Null or empty text has no spans.
    Every row, including duplicates, is scanned in full and independently. Empty input gives empty output.
    """
    return documents.withColumn(
        "secrets",
        coalesce(
            _apply_to_candidates(find_secrets, _SPANS_SCHEMA),
            array().cast(_SPANS_SCHEMA),
        ),
    )


def redact_secrets(documents: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace every secret that :func:`scan_secrets` finds with ``placeholder``, merging overlapping spans.

    Names in assignments, texts without secrets (including nulls) and all other columns are left unchanged.
    """
    redacted = _apply_to_candidates(lambda text: _redact(text, placeholder), "string")
    return documents.withColumn("text", coalesce(redacted, "text"))
