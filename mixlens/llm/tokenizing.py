"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import re
import string
import struct
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode
from tokenizers import Tokenizer

from mixlens.llm.documents import make_text_udf, broadcast_per_worker, encode_utf8

# Token ids are packed as consecutive unsigned little-endian integers of this many bytes.
ID_BYTES = 4
# Limits of the per-worker word cache: maximum number of entries and maximum word length.
WORD_CACHE_SIZE = 650_000
MAX_CACHED_WORD_BYTES = 40

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]*)([{re.escape(string.punctuation)}]*)")
# Sample text for checking whether a tokenizer encodes words and their punctuation independently.
_PROBE_TEXT = " \t\n".join(
    ["", _LETTERS, "it's 42", *(f"A{char} " for char in string.punctuation)]
)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class CachingTokenizer(dict):
    """Tokenizer that caches ids per word if words encode independently. Output is unaffected."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        has_wordlike_token = any(
            _PLAIN_WORD_PATTERN.fullmatch(token.content.strip())
            for token in added_tokens
        )
        passes_probe = self._by_words(_PROBE_TEXT.encode()) == self._whole(_PROBE_TEXT)
        self.by_words = passes_probe and not has_wordlike_token

    def encode(self, data: bytes) -> bytes:
        """Return the packed token ids of UTF-8 text, without adding special tokens."""
        return (
            self._by_words(data)
            if self.by_words
            else self._whole(data.decode(errors="replace"))
        )

    def _whole(self, text: str) -> bytes:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return _pack_token_ids(encoding.ids)

    def _by_words(self, data: bytes) -> bytes:
        return b"".join(map(self.__getitem__, data.split()))

    def _spelled(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter into the form the tokenizer's model receives."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def __missing__(self, word: bytes) -> bytes:
        """Tokenize a word on a cache miss, calling the model directly on Latin words for speed."""
        text = word.decode(errors="replace")
        match = _PLAIN_WORD_PATTERN.fullmatch(text)
        if not (match and match[1]):
            ids = self._whole(text)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            ids = _pack_token_ids(
                [
                    token.id
                    for token in self.model.tokenize(text.translate(self.spelling))
                ]
            )
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    ``tokenizer_file`` uses the ``tokenizers`` library format and is only read on the driver.

    Returns one row per chunk: doc_id, piece (0-based chunk index), start (token offset in the
    document), length and ``ids``. Null or empty text yields only ``eos_id``, and long texts are not
    truncated. Rows are processed independently, regardless of doc_id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    get_tokenizer = broadcast_per_worker(
        docs.sparkSession, CachingTokenizer, Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    encode_udf = make_text_udf(
        lambda data: get_tokenizer().encode(data) + eos_bytes, "binary"
    )
    chunk_starts = expr(f"sequence(0L, length(ids) DIV {ID_BYTES} - 1, {capacity}L)")
    chunk_token_ids = expr(
        f"substring(ids, int(start * {ID_BYTES}) + 1, {capacity * ID_BYTES})"
    )
    return (
        docs.select("doc_id", encode_udf(encode_utf8()).alias("ids"))
        .select("doc_id", "ids", posexplode(chunk_starts).alias("piece", "start"))
        .withColumn("ids", chunk_token_ids)
        .selectExpr(
            "doc_id", "piece", "start", f"length(ids) DIV {ID_BYTES} AS length", "ids"
        )
    )
