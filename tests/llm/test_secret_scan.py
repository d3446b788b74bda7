"""Secret scanning tests. All keys, tokens and passwords are synthetic, not real credentials."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixlens.llm import secret_scan
from mixlens.llm.key_formats import INTEGER, OBJECT_ID, OCTETS, OPENSSH_MAGIC, SEQUENCE
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_rows_equal


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2).lstrip(b"\0")
    length = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + len(length_bytes)]) + length_bytes
    )
    return bytes([tag]) + length + content


def encode_der_integers(*values):
    return (
        encode_der(INTEGER, value.to_bytes(value.bit_length() // 8 + 1))
        for value in values
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def base64_of(data):
    return base64.b64encode(data).decode()


def armoured(data, line_break="\n"):
    lines = [
        "-----BEGIN TEST KEY-----",
        *textwrap.wrap(base64_of(data), 64),
        "-----END TEST KEY-----",
    ]
    return line_break.join(lines)


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES[:signature_length],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text):
    matches = secret_scan.secrets_in(text.encode())
    return [
        (kind, text[start:end])
        for kind, start, end in matches
        if kind not in secret_scan.PATTERNS
    ]


RANDOM_BYTES = random.Random(0).randbytes(256)
P, Q = 2**521 - 1, 2**607 - 1
ED25519, PBES2 = (
    encode_der(OBJECT_ID, bytes.fromhex(oid))
    for oid in ("2b6570", "2a864886f70d01050d")
)
KEYS = {
    "rsa_key": encode_der(
        SEQUENCE, *encode_der_integers(0, P * Q, 65537, 3, P, Q, 1, 1, 1)
    ),
    "dsa_key": encode_der(SEQUENCE, *encode_der_integers(0, 2 * P + 1, P, 4, 5, 6)),
    "ec_key": encode_der(
        SEQUENCE, *encode_der_integers(1), encode_der(OCTETS, RANDOM_BYTES[:32])
    ),
    "pkcs8_key": encode_der(
        SEQUENCE,
        *encode_der_integers(0),
        encode_der(SEQUENCE, ED25519),
        encode_der(OCTETS, encode_der(OCTETS, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        SEQUENCE, encode_der(SEQUENCE, PBES2), encode_der(OCTETS, RANDOM_BYTES)
    ),
    "openssh_key": OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:32]),
        b"samesame" + RANDOM_BYTES[:64],
    ),
}
ENCODINGS = {
    "armoured": armoured,
    "escaped": lambda data: armoured(data, "\\n"),
    "base64": base64_of,
    "hex": bytes.hex,
    "upper hex": lambda data: f"0x{data.hex().upper()}",
    "twice": lambda data: base64_of(armoured(data).encode()),
}


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("kind", KEYS)
def test_key_is_reported_only_with_valid_length_fields(kind, encoding):
    encode, key = ENCODINGS[encoding], KEYS[kind]
    assert find_validated_secrets(f"é '{encode(key)}'.") == [(kind, encode(key))]
    assert (
        find_validated_secrets(encode(key[:-1]))
        == find_validated_secrets(encode(key + b"\1"))
        == []
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_validation_rejects_false_positives(encoding):
    public_key = encode_der(
        SEQUENCE, encode_der(SEQUENCE, ED25519), encode_der(0x03, RANDOM_BYTES[:33])
    )
    bad_modulus_key = encode_der(
        SEQUENCE, *encode_der_integers(0, P * Q + 2, 65537, 3, P, Q, 1, 1, 1)
    )
    for data in (RANDOM_BYTES, public_key, bad_modulus_key, b"plain words " * 9):
        assert find_validated_secrets(ENCODINGS[encoding](data)) == []


def test_jwt_signature_length_must_match_header_algorithm():
    for token in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert find_validated_secrets(f"Bearer {token}.") == [("signed_token", token)]
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"typ": "JWT"},
        {"alg": ["HS256"]},
    ):
        assert find_validated_secrets(make_jwt(header, 32)) == []


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
@settings(deadline=None, database=None, max_examples=500)
def test_scan_handles_corrupted_keys(key, offset, corruption):
    assert (
        len(
            find_validated_secrets(
                armoured(key[:offset] + corruption + key[offset + len(corruption) :])
            )
        )
        <= 1
    )


TEXT_FRAGMENTS = [
    "Token",
    "PASSWORD",
    "api_key",
    "ApiKey",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "é",
    "AKIA",
    "ABCD1234",
]


@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "abcdef012345", "x.", "\n"]), max_size=20
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=1000)
def test_patterns_match_reference_regexes_with_min_length_filter(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert secret_scan.secrets_in(text.encode()) == sorted(
        expected, key=lambda secret: secret[1]
    )


def test_scans_full_text_and_keeps_edge_case_rows(spark):
    secret_start = len(LONG_TEXT) + 2
    secret_row = (1, f"{LONG_TEXT}\N{MULTIPLE MUSICAL NOTES} token: {'ab' * 12}")
    secrets_df = secret_scan.find_secrets(
        create_documents_df(spark, [secret_row, *EDGE_CASE_ROWS])
    )
    assert_rows_equal(
        secrets_df.select("doc_id", "secrets"),
        [
            (
                1,
                [
                    ("assign", secret_start, secret_start + 31),
                    ("hex", secret_start + 7, secret_start + 31),
                ],
            )
        ]
        + [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(secret_scan.find_secrets(create_documents_df(spark, [])), [])


def test_assignment_cannot_start_inside_discarded_match():
    # These assignments are synthetic test data.
    assert secret_scan.secrets_in(b"Token=Token:TokenToken") == []
    assert secret_scan.secrets_in(b"Token=abc Token:TokenToken") == [("assign", 10, 26)]
