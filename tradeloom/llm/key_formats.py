"""Structural detection of private keys and signed tokens."""

from __future__ import annotations

import base64
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# The encoded OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# The OIDs of a PKCS #12 keystore's content type (1.2.840.113549.1.7.1) and of its key bags.
_PKCS7_DATA_OID = bytes.fromhex("2a864886f70d010701")
_KEY_BAG_OIDS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)

# OpenPGP's secret-key packet tag, key versions and public-key algorithms (RFC 9580).
_SECRET_KEY_PACKET = 5
_OPENPGP_VERSIONS = (4, 5, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# The length, in bytes, of a private JSON Web Key on each curve (RFC 7518, 8037 and 8812).
_CURVE_LENGTHS = {
    "P-256": 32,
    "P-384": 48,
    "P-521": 66,
    "secp256k1": 32,
    "Ed25519": 32,
    "Ed448": 57,
    "X25519": 32,
    "X448": 56,
}

# The possible signature lengths, in bytes, of the JSON Web Signature algorithms (RFC 7518, 8037 and 8812).
_RSA_LENGTHS = range(128, 1025, 64)
_SIGNATURE_LENGTHS = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "RS256": _RSA_LENGTHS,
    "RS384": _RSA_LENGTHS,
    "RS512": _RSA_LENGTHS,
    "PS256": _RSA_LENGTHS,
    "PS384": _RSA_LENGTHS,
    "PS512": _RSA_LENGTHS,
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Return the tag and content of each DER element, or an empty list if they do not span ``data`` exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if there is none."""
    elements = _parse_der_elements(identifier)
    return elements[0][1] if elements and elements[0][0] == _OBJECT_ID else b""


def _detect_der_key_format(data: bytes) -> str | None:
    outer = _parse_der_elements(data) if data.startswith(bytes([_SEQUENCE])) else []
    fields = _parse_der_elements(outer[0][1]) if len(outer) == 1 else []
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_INTEGER] * 9:
        version, modulus, _, _, p, q, *_ = map(int.from_bytes, values)
        return "rsa" if version == 0 and modulus == p * q else None
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and values[0] == b"\1"
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec"
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and values[0] in (b"\0", b"\1"):
        return (
            "pkcs8"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted"
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and values[0] == b"\3"
        and _parse_algorithm_oid(values[1]) == _PKCS7_DATA_OID
    ):
        return (
            "pkcs12" if any(bag_oid in values[1] for bag_oid in _KEY_BAG_OIDS) else None
        )
    return None


def _is_openssh_key(data: bytes) -> bool:
    """Check that the cipher, KDF, KDF options, a key count of 1 and the public and private keys span ``data``."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return data[count_offset : count_offset + 4] == b"\0\0\0\1" and skip_strings(
        count_offset + 4, 2
    ) == len(data)


def _parse_packet_header(header: bytes) -> tuple[int, int, int]:
    """Parse an OpenPGP packet header into its tag, header length and body length."""
    if not header[0] & 0x40:
        header_length = 1 + (1 << (header[0] & 3))
        return (
            header[0] >> 2 & 0x0F,
            header_length,
            int.from_bytes(header[1:header_length]),
        )
    tag = header[0] & 0x3F
    if header[1] < 192:
        return tag, 2, header[1]
    if header[1] < 224:
        return tag, 3, int.from_bytes(header[1:3]) - (192 << 8) + 192
    return tag, 6, int.from_bytes(header[2:6])


def _is_openpgp_key(data: bytes) -> bool:
    """Check that a secret-key packet of a known version and algorithm, plus the packets after it, span ``data``."""
    packets, offset = [], 0
    while offset + 2 <= len(data) and data[offset] & 0x80:
        tag, header_length, body_length = _parse_packet_header(
            data[offset : offset + 6]
        )
        packets.append(
            (tag, data[offset + header_length : offset + header_length + body_length])
        )
        offset += header_length + body_length
    if offset != len(data) or len(packets) < 2:
        return False
    tag, key = packets[0]
    return (
        tag == _SECRET_KEY_PACKET
        and len(key) > 6
        and key[0] in _OPENPGP_VERSIONS
        and key[5] in _OPENPGP_ALGORITHMS
    )


def detect_private_key_format(data: bytes) -> str | None:
    """Detect the private key format of ``data``: rsa, dsa, ec, pkcs8, pkcs12, encrypted, openssh or openpgp.

    Returns None for anything else, including public keys, certificates, signatures and truncated keys.
    """
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh" if _is_openssh_key(data) else None
    return "openpgp" if _is_openpgp_key(data) else _detect_der_key_format(data)


def _parse_json_object(document: str | bytes) -> dict:
    """Parse a JSON object, returning an empty dict for any other input."""
    try:
        fields = json.loads(document)
    except (ValueError, RecursionError):
        return {}
    return fields if isinstance(fields, dict) else {}


def is_private_web_key(document: str) -> bool:
    """Check whether the document is a JSON Web Key whose private part has a valid length for its type and curve."""
    fields = _parse_json_object(document)
    modulus, private_key, symmetric_key = (
        decode_base64(str(fields.get(name, ""))) for name in ("n", "d", "k")
    )
    match fields.get("kty"):
        case "RSA":
            return len(modulus) >= 64 and len(modulus) // 2 < len(private_key) <= len(
                modulus
            )
        case "EC" | "OKP":
            return len(private_key) == _CURVE_LENGTHS.get(str(fields.get("crv")))
        case "oct":
            return len(symmetric_key) >= 16
    return False


def is_signed_token(header: str, signature: str) -> bool:
    """Check whether a JWT header names a known signing algorithm and the signature has a valid length for it."""
    algorithm = _parse_json_object(decode_base64(header)).get("alg")
    return len(decode_base64(signature)) in _SIGNATURE_LENGTHS.get(str(algorithm), ())
