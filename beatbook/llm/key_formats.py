"""Detect private keys and signed tokens by validating the structure of their decoded bytes."""

import base64
import binascii
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING_DEPTH = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JSON Web Signature algorithm; RSA sizes depend on the key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding; a dangling last character is ignored."""
    unpadded = text.rstrip("=")
    unpadded = unpadded[:-1] if len(unpadded) % 4 == 1 else unpadded
    try:
        return base64.urlsafe_b64decode(unpadded + "=" * (-len(unpadded) % 4))
    except binascii.Error:
        return b""


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of `data`, if its nested lengths are consistent."""
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except (IndexError, ValueError):
        return None


def is_signed_jwt(header: str, payload: str, signature: str) -> bool:
    """Check whether three base64 segments form a JSON Web Token whose signature size matches the header's algorithm."""
    try:
        header_fields = json.loads(decode_base64(header))
        claims = json.loads(decode_base64(payload))
    except (ValueError, RecursionError):
        return False
    if not (isinstance(header_fields, dict) and isinstance(claims, dict)):
        return False
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(
        str(header_fields.get("alg")), ()
    )


def is_basic_auth_credentials(data: bytes) -> bool:
    """Check whether the bytes are printable ASCII in the form `user:password`."""
    user, _, password = data.partition(b":")
    return bool(user and password) and data.isascii() and data.decode().isprintable()


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at `offset`."""
    tag = data[offset]
    length = data[offset + 1]
    start = offset + 2
    if length > 0x7F:
        start += length & 0x7F
        length = int.from_bytes(data[offset + 2 : start])
    if start + length > len(data):
        raise ValueError("an element is longer than what holds it")
    return tag, data[start : start + length], start + length


def _parse_der_children(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Return the tag and content of each child of a constructed DER element, validating lengths recursively."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("elements are nested more deeply than in any key")
    children, offset = [], 0
    while offset < len(content):
        tag, child_content, offset = _parse_der_element(content, offset)
        if tag & _DER_CONSTRUCTED_BIT:
            _parse_der_children(child_content, depth + 1)
        children.append((tag, child_content))
    return children


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    tag, content, size = _parse_der_element(data, 0)
    children = _parse_der_children(content) if tag == _SEQUENCE else []
    tags = [tag for tag, _ in children]
    values = [value for _, value in children]
    has_version = tags[:1] == [_INTEGER] and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9:
        return "rsa_private_key", size
    if has_version and tags == [_INTEGER] * 6:
        return "dsa_private_key", size
    if has_version and tags[1:3] == [_SEQUENCE, _OCTETS] and values[1][0] == _OBJECT_ID:
        return "pkcs8_private_key", size
    if (
        has_version
        and tags[1:2] == [_OCTETS]
        and values[0] == b"\1"
        and len(values[1]) >= 20
    ):
        return "ec_private_key", size
    # A message digest has the same outer structure, but its algorithm takes no parameters.
    if tags == [_SEQUENCE, _OCTETS] and [
        tag for tag, _ in _parse_der_children(values[0])
    ] == [_OBJECT_ID, _SEQUENCE]:
        return "encrypted_private_key", size
    return None


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Detect an OpenSSH key by its layout: cipher, KDF name, KDF options, key count, public key, private key."""
    offset = _skip_strings(data, len(_OPENSSH_MAGIC), 3)
    if int.from_bytes(data[offset : offset + 4]) != 1:
        return None
    return "openssh_private_key", _skip_strings(data, offset + 4, 2)


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
    if offset > len(data):
        raise ValueError("a field is longer than the key")
    return offset
