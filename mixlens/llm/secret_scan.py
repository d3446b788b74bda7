"""Detect credentials in text by regex matching, and by decoding and parsing candidates."""

import re
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame

from mixlens.llm import key_formats
from mixlens.llm.documents import make_text_udf, encode_utf8

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Secret kinds reported on a regex match alone. The span covers the whole match.
PATTERNS = {
    "assign": re.compile(
        rf"""(?:{"|".join(KEYWORDS)})["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        re.I | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
# A match with a shorter value is dropped, but no other match of its kind may start inside it.
MIN_VALUE_LENGTH = 6
# Candidate patterns, whose matches are reported only if they decode and parse successfully.
_JWT_PATTERN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+\.[\w-]*+\.[\w-]{40,}", re.ASCII)
_ENCODED_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----(?P<armoured>[A-Za-z0-9+/=\s\\]++)-----END [A-Z0-9 ]+-----"
    r"|(?:0x)?(?P<hex>[0-9A-Fa-f]{64,}+)(?![A-Za-z0-9+/])"
    r"|(?P<base64>[A-Za-z0-9][\w+/-]{47,}={0,2})",
    re.ASCII,
)
_LINE_BREAK_PATTERN = re.compile(r"\s|\\[nr]")
# Maximum number of nested encodings to decode, e.g. for a key file stored as base64.
MAX_DECODE_DEPTH = 3

# Maps base64 and hex characters to 1, so a run of them can be found with a substring search.
_ALPHABET_MASK = bytes(
    bool(re.match(rb"[\w+/-]", bytes([code]))) for code in range(256)
)
_MIN_ENCODED_RUN = b"\1" * 24


def _decode_candidate(candidate: re.Match) -> bytes:
    if candidate["hex"]:
        return bytes.fromhex(candidate["hex"])
    return key_formats.decode_base64(
        _LINE_BREAK_PATTERN.sub("", candidate[candidate.lastgroup])
    )


def _classify_content(data: bytes, max_depth: int) -> str:
    for parse in (key_formats.der_key, key_formats.openssh_key):
        with suppress(ValueError):
            return parse(data)
    if max_depth:
        for kind, _, _ in _find_validated_secrets(data.decode("utf-8"), max_depth):
            return kind
    raise ValueError("no known structure")


def _find_validated_secrets(
    text: str, max_depth: int = MAX_DECODE_DEPTH
) -> Iterator[tuple[str, int, int]]:
    for candidate in _JWT_PATTERN.finditer(text):
        with suppress(ValueError):
            yield key_formats.signed_token(candidate[0]), *candidate.span()
    for candidate in _ENCODED_PATTERN.finditer(text):
        with suppress(ValueError):
            yield _classify_content(
                _decode_candidate(candidate), max_depth - 1
            ), *candidate.span()


def _may_contain_secret(data: bytes) -> bool:
    """Pre-filter a text with no false negatives, at a fraction of the cost of the regex scan."""
    lowercased = data.lower()
    has_keyword = b"AKIA" in data or any(
        keyword.encode() in lowercased for keyword in KEYWORDS
    )
    return has_keyword or _MIN_ENCODED_RUN in data.translate(_ALPHABET_MASK)


def secrets_in(data: bytes) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret in a UTF-8 text, with offsets in code points."""
    if not _may_contain_secret(data):
        return []
    text = data.decode("utf-8", "replace")
    pattern_matches = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if "value" not in pattern.groupindex or len(match["value"]) >= MIN_VALUE_LENGTH
    ]
    return sorted(
        [*pattern_matches, *_find_validated_secrets(text)], key=lambda secret: secret[1]
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add or replace a ``secrets`` column holding an array of (kind, start, end).

    Each kind in ``PATTERNS`` reports its leftmost non-overlapping matches. The kinds signed_token,
    rsa_key, dsa_key, ec_key, pkcs8_key, encrypted_key and openssh_key are validated by
    ``key_formats``. Spans are measured in code points and sorted by start; on a tie, ``PATTERNS``
    come first, in definition order.

    Null and empty texts have no secrets, and long texts are never truncated. Rows are scanned
    independently with no shuffle, so null ids and duplicate ids or rows do not affect the result.
    """
    scan_udf = make_text_udf(
        secrets_in, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("secrets", scan_udf(encode_utf8()))
