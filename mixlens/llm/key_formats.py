"""Recognise private keys and signed tokens by their structure.

Each parser returns the secret type, or raises ``ValueError`` if the input does not match its
format. Certificates and public keys have different structures and are not reported.
"""

import base64
import json
import re

INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# OID prefixes for the password-based encryption schemes in PKCS #5 and PKCS #12.
ENCRYPTION_OIDS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid JWT signature lengths in bytes, by algorithm (RFC 7518 and RFC 8037).
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256K?": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    "[RP]S(256|384|512)": range(128, 2049),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding."""
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
    )


def _read_bytes(data: memoryview, count: int) -> tuple[memoryview, memoryview]:
    if count > len(data):
        raise ValueError("a length reaches beyond its container")
    return data[:count], data[count:]


def _parse_der_items(data: memoryview) -> tuple[list[int], list[memoryview]]:
    """Parse all of ``data`` as consecutive DER items and return their tags and contents."""
    tags, contents = [], []
    while data:
        (tag, length), data = _read_bytes(data, 2)
        if length & 0x80:
            length_bytes, data = _read_bytes(data, length & 0x7F)
            length = int.from_bytes(length_bytes)
            if length < 0x80 or not length_bytes[0]:
                raise ValueError("a length is not in its shortest form")
        content, data = _read_bytes(data, length)
        tags.append(tag)
        contents.append(content)
    return tags, contents


def _parse_algorithm_oid(identifier: memoryview) -> bytes:
    tags, contents = _parse_der_items(identifier)
    if tags[:1] != [OBJECT_ID]:
        raise ValueError("no algorithm is named")
    return bytes(contents[0])


def der_key(data: bytes) -> str:
    """Parse a DER private key in PKCS #1, SEC 1, PKCS #8 or OpenSSL DSA format."""
    tags, outer = _parse_der_items(memoryview(data))
    if tags != [SEQUENCE]:
        raise ValueError("not one sequence")
    tags, fields = _parse_der_items(outer[0])
    if tags == [SEQUENCE, OCTETS] and _parse_algorithm_oid(fields[0]).startswith(
        ENCRYPTION_OIDS
    ):
        return "encrypted_key"
    if tags[:1] != [INTEGER] or fields[0] not in (b"\0", b"\1"):
        raise ValueError("no version number")
    if tags == [INTEGER] * 9:
        _, modulus, _, _, prime_p, prime_q = map(int.from_bytes, fields[:6])
        if modulus and modulus == prime_p * prime_q:
            return "rsa_key"
    elif tags == [INTEGER] * 6:
        _, prime_p, subgroup_order = map(int.from_bytes, fields[:3])
        if subgroup_order and prime_p % subgroup_order == 1:
            return "dsa_key"
    elif tags[1:2] == [OCTETS] and fields[0] == b"\1" and len(fields[1]) >= 20:
        return "ec_key"
    elif tags[1:3] == [SEQUENCE, OCTETS] and _parse_algorithm_oid(fields[1]):
        if len(_parse_der_items(fields[2])[0]) == 1:
            return "pkcs8_key"
    raise ValueError("not a private key")


def _read_ssh_string(data: memoryview) -> tuple[memoryview, memoryview]:
    length, data = _read_bytes(data, 4)
    return _read_bytes(data, int.from_bytes(length))


def openssh_key(data: bytes) -> str:
    """Parse an OpenSSH private key, which consists of nested length-prefixed strings."""
    if not data.startswith(OPENSSH_MAGIC):
        raise ValueError("no OpenSSH header")
    cipher, rest = _read_ssh_string(memoryview(data)[len(OPENSSH_MAGIC) :])
    _kdf_name, rest = _read_ssh_string(rest)
    _kdf_options, rest = _read_ssh_string(rest)
    key_count, rest = _read_bytes(rest, 4)
    for _ in range(int.from_bytes(key_count)):
        public_key, rest = _read_ssh_string(rest)
        _read_ssh_string(public_key)
    private_section, rest = _read_ssh_string(rest)
    # The private section starts with two equal check integers, verifiable only when unencrypted.
    if (
        rest
        or len(private_section) < 16
        or cipher == b"none"
        and private_section[:4] != private_section[4:8]
    ):
        raise ValueError("no private part")
    return "openssh_key"


def signed_token(token: str) -> str:
    """Parse a JSON Web Token and check its signature length against the header's algorithm."""
    header, _claims, signature = map(decode_base64, token.split("."))
    try:
        fields = json.loads(header)
    except RecursionError as error:
        raise ValueError("the header is nested too deeply") from error
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else ""
    for pattern, lengths in SIGNATURE_BYTES.items():
        if re.fullmatch(pattern, algorithm) and len(signature) in lengths:
            return "signed_token"
    raise ValueError("the signature does not fit the header")
