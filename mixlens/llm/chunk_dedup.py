"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends where it is a local minimum within
``radius`` bytes on either side (Bjørner, Blass and Gurevich, "Content-dependent chunking for
differential compression"). A boundary depends only on the surrounding bytes, so an insertion shifts
only nearby boundaries, and a passage produces the same chunks at any offset. Unlike a bit mask
test, this rule needs no minimum chunk size measured from the previous boundary, so two copies of a
passage align from their first boundary.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, length, struct

from mixlens.llm import spans
from mixlens.llm.arrays import (
    deterministic_uint64s,
    sliding_minimum,
    subdivide_segments,
)
from mixlens.llm.documents import (
    document_key,
    make_text_udf,
    encode_utf8,
    join_document_results,
)
from mixlens.llm.scratch import stage_with_cleanup

GEAR = deterministic_uint64s("gear", 256).astype(np.uint32)
# Chunk size limit in multiples of the radius. Forces a boundary in text with no strict local
# minimum, such as a single repeated character.
MAX_RADII = 12


def gear_hashes(byte_values: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``hash = 2 * hash + GEAR[byte]`` after each byte.

    A byte is shifted out after 32 steps, so five vectorised doubling passes compute all values.
    """
    hashes = GEAR[byte_values]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_starts(data: bytes, radius: int) -> np.ndarray:
    """Return the starting byte offset of each chunk, aligned to UTF-8 character boundaries."""
    byte_values = np.frombuffer(data, np.uint8)
    hashes = gear_hashes(byte_values)
    window_minima = sliding_minimum(hashes, radius)
    is_local_min = hashes[radius:-radius] < np.minimum(
        window_minima[: -radius - 1], window_minima[radius + 1 :]
    )
    boundaries = np.flatnonzero(is_local_min) + radius + 1
    starts = subdivide_segments(np.append(0, boundaries), len(data), MAX_RADII * radius)
    for _ in range(3):
        starts[1:] -= byte_values[starts[1:]] >> 6 == 0b10
    return starts


def _chunk_and_hash(
    data: bytes, radius: int
) -> tuple[list[int], list[int], list[bytes]]:
    starts = find_chunk_starts(data, radius).tolist()
    ends = [*starts, len(data)][1:]
    return (
        starts,
        ends,
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in zip(starts, ends)],
    )


def chunk_documents(docs: DataFrame, radius: int = 20) -> DataFrame:
    """Return one row per chunk: doc, start, end (UTF-8 byte offsets) and a 128-bit digest.

    Chunks average ``2 * radius + 1`` bytes. Null or empty text produces no chunks.
    """
    if radius < 4:
        raise ValueError(
            "radius must be at least 4, the length of the longest character"
        )
    schema = "struct<start: array<int>, end: array<int>, digest: array<binary>>"
    chunk_udf = make_text_udf(partial(_chunk_and_hash, radius=radius), schema)
    return docs.select(document_key(), chunk_udf(encode_utf8()).alias("cut")).select(
        "doc", inline(arrays_zip("cut.start", "cut.end", "cut.digest"))
    )


def _find_first_occurrences(docs: DataFrame, radius: int) -> DataFrame:
    """Return each document's spans of chunks that are first occurrences in the corpus.

    Map-side partial aggregation limits skew from frequent digests.
    """
    first_occurrence = F.min(struct("doc", "start", "end")).alias("first")
    unique_chunks = (
        chunk_documents(docs, radius).groupBy("digest").agg(first_occurrence)
    )
    return spans.merge_spans_by_document(unique_chunks.select("first.*"))


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 20, min_passage: int = 96
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence by doc_id and position.

    Duplicate chunks are removed only in contiguous runs of at least ``min_passage`` bytes, so
    common phrases within a sentence are preserved.

    Returns one row per input row: doc_id, text (deduplicated), n_bytes, n_removed and ``removed``
    (spans as UTF-8 byte offsets). Null text is treated as empty, and text is never truncated. Null
    doc_ids sort last. Rows that share a doc_id are ordered by text hash, and duplicate rows count
    as one document and get the same result. Other columns are ignored.
    """
    first_occurrences = stage_with_cleanup(
        docs.sparkSession, partial(_find_first_occurrences, docs, radius)
    )
    docs_with_spans = join_document_results(
        docs.select(document_key(), "doc_id", encode_utf8().alias("data")),
        first_occurrences,
    )
    duplicate_spans = spans.complement(spans.spans_or_empty("spans"), length("data"))
    removed_spans = F.filter(
        duplicate_spans, lambda span: spans.span_length(span) >= min_passage
    )
    return docs_with_spans.withColumn("removed", removed_spans).select(
        "doc_id",
        spans.remove_spans(col("data"), col("removed")).cast("string").alias("text"),
        length("data").cast("long").alias("n_bytes"),
        spans.total_length(col("removed")).alias("n_removed"),
        "removed",
    )
