"""Exact substring deduplication using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash
of its shorter fixed-size substrings, so equal windows have equal anchors. Spark partitions the
suffixes by anchor, and tasks sort whole partitions with ``suffix_sort``, which makes equal windows
adjacent. Consecutive windows usually share an anchor and are shuffled together as one *piece* of
text. The text of a piece is never shuffled if its anchor occurs only once in the corpus.

A skewed anchor, with too many pieces for one sort, is not sorted directly. Its identical pieces
are counted, and its distinct pieces are repartitioned by longer anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    substring,
)

from mixlens.llm import spans
from mixlens.llm.arrays import (
    concat_ranges,
    slices_by_size,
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
from mixlens.llm.suffix_sort import PrefixHashes, suffix_array
from mixlens.plans.joins import lookup, union_all
from mixlens.plans.staging import stage, stage_counted

# Maximum number of bytes sorted together for a single anchor.
SORT_BYTES = 1 << 18
# Anchors of long texts are computed in blocks of this many windows to bound memory usage.
BLOCK_WINDOWS = 1 << 16
# Each repartitioning divides the slack (window length minus anchor length) by this factor.
REFINEMENT = 12
_PIECE_FIELDS = {"anchor": "long", "offset": "int", "size": "int", "recurs": "boolean"}


def _split_block(
    data: bytes, block_start: int, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return a block's ``_PIECE_FIELDS`` arrays. ``recurs`` flags anchors repeated in the block."""
    hashes = PrefixHashes(
        data[block_start : block_start + BLOCK_WINDOWS + length - 1]
    ).of_all(length - slack)
    min_hashes = sliding_minimum(hashes, slack + 1)
    run_starts = np.append(0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1)
    offsets = subdivide_segments(run_starts, len(min_hashes), 8 * slack + 1)
    sizes = np.append(offsets[1:], len(min_hashes)) - offsets + length - 1
    anchors = min_hashes[offsets]
    candidates = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        np.searchsorted(candidates, anchors, "right")
        - np.searchsorted(candidates, anchors)
        > 1
    )
    return (
        anchors.view(np.int64),
        np.int32(offsets + block_start),
        np.int32(sizes),
        recurs,
    )


def _split_into_pieces(
    data: bytes, length: int, slack: int
) -> tuple[np.ndarray, ...] | None:
    block_starts = range(0, len(data) - length + 1, BLOCK_WINDOWS)
    blocks = [
        _split_block(data, block_start, length, slack) for block_start in block_starts
    ]
    return tuple(map(np.concatenate, zip(*blocks))) or None


def _explode_anchored_pieces(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Explode ``data`` into one row per piece, using anchors of ``length - slack`` bytes."""
    fields_ddl = ", ".join(
        f"{name}: array<{dtype}>" for name, dtype in _PIECE_FIELDS.items()
    )
    split_udf = make_text_udf(
        partial(_split_into_pieces, length=length, slack=slack), f"struct<{fields_ddl}>"
    )
    pieces = arrays_zip(*(f"cut.{name}" for name in _PIECE_FIELDS))
    return texts.withColumn("cut", split_udf(col("data"))).select(
        *texts.columns, inline(pieces)
    )


def _filter_shared_anchors(pieces: DataFrame, sort_bytes: int) -> DataFrame:
    """Keep pieces whose anchor occurs more than once, flagging skewed anchors as ``crowded``."""
    anchors = pieces.groupBy("anchor").agg(
        expr("count(*) > 1 OR bool_or(recurs) AS shared"),
        (F.sum("size") > sort_bytes).alias("crowded"),
    )
    return pieces.join(
        stage(anchors.filter("shared").drop("shared")).hint("shuffle_hash"), "anchor"
    )


def _slice_piece_data(pieces: DataFrame) -> DataFrame:
    """Slice each row's ``data`` to its piece and advance ``start`` by the piece's offset."""
    data = substring("data", col("offset") + 1, col("size"))
    return pieces.withColumns({"start": expr("start + offset"), "data": data}).drop(
        "offset"
    )


def _find_repeats_in_texts(
    texts: list[bytes], counts: np.ndarray, length: int
) -> pa.ListArray:
    """Return the spans of duplicate windows per distinct text, given its occurrence count."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.cumsum(sizes) - sizes
    window_counts = sizes - length + 1
    starts = np.repeat(text_starts, window_counts) + concat_ranges(window_counts)
    order, equal_to_next = suffix_array(b"".join(texts), starts, length)

    is_duplicate = np.zeros(sizes.sum(), bool)
    is_duplicate[order[equal_to_next]] = is_duplicate[order[equal_to_next + 1]] = True
    duplicate_indices = np.flatnonzero(
        is_duplicate[starts] | np.repeat(counts > 1, window_counts)
    )
    text_ids = np.repeat(np.arange(len(texts)), window_counts)[duplicate_indices]
    offsets = starts[duplicate_indices] - text_starts[text_ids]
    is_span_start = np.diff(duplicate_indices + text_ids, prepend=-2) > 1
    span_bounds = np.int32(offsets[is_span_start]), np.int32(
        offsets[np.roll(is_span_start, -1)] + length
    )
    list_offsets = np.searchsorted(text_ids[is_span_start], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )


def _sort_partitions(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(batch["size"].to_numpy(), SORT_BYTES):
            doc_keys, piece_starts, data = (
                batch["pieces"][row_slice].flatten().flatten()
            )
            encoded = data.dictionary_encode()
            counts = np.bincount(encoded.indices.to_numpy())
            repeated_spans = _find_repeats_in_texts(
                encoded.dictionary.to_pylist(), counts, length
            )
            yield pa.record_batch(
                {
                    "doc": doc_keys,
                    "origin": piece_starts,
                    "spans": repeated_spans.take(encoded.indices),
                }
            )


def _find_repeats_by_suffix_sort(pieces: DataFrame, length: int) -> DataFrame:
    """Return (doc, start, end) rows for the duplicate windows in pieces with non-skewed anchors."""
    partitions = (
        pieces.repartition("anchor")
        .groupBy("anchor")
        .agg(collect_list(struct("doc", "start", "data")), F.sum("size"))
        .toDF("anchor", "pieces", "size")
    )
    schema = f"doc {dict(pieces.dtypes)['doc']}, origin int, spans {spans.SPANS_SCHEMA}"
    return (
        partitions.mapInArrow(partial(_sort_partitions, length=length), schema)
        .select("doc", "origin", inline("spans"))
        .selectExpr("doc", "origin + start AS start", "origin + end AS end")
    )


def _build_initial_pieces(
    docs: DataFrame, length: int, slack: int, sort_bytes: int
) -> DataFrame:
    """Count anchors without shuffling their text, then join the text back for shared anchors."""
    texts = docs.select(document_key(), encode_utf8().alias("data"))
    piece_metadata = _filter_shared_anchors(
        stage(_explode_anchored_pieces(texts, length, slack).drop("data")), sort_bytes
    )
    piece_set = collect_set(struct("offset", "size", "anchor", "crowded"))
    pieces_by_doc = stage(
        piece_metadata.groupBy("doc").agg(sort_array(piece_set).alias("wanted"))
    )
    joined = join_document_results(texts, pieces_by_doc, "inner")
    return _slice_piece_data(
        joined.select("doc", lit(0).alias("start"), "data", inline("wanted"))
    )


def _find_repeated_spans(docs: DataFrame, length: int, sort_bytes: int) -> DataFrame:
    slack = 2 * length // 3
    pieces = stage_with_cleanup(
        docs.sparkSession,
        partial(_build_initial_pieces, docs, length, slack, sort_bytes),
    )
    span_dfs = []
    while True:
        span_dfs.append(
            stage(_find_repeats_by_suffix_sort(pieces.filter("NOT crowded"), length))
        )
        skewed = pieces.filter("crowded")
        piece_counts = skewed.groupBy("anchor", "data").agg(
            count("*").alias("copies"), F.min(struct("doc", "start")).alias("first")
        )
        distinct, num_distinct = stage_counted(piece_counts)
        duplicates = lookup(
            skewed, distinct.filter("copies > 1"), ["anchor", "data"], "left_semi"
        )
        span_dfs.append(duplicates.selectExpr("doc", "start", "start + size AS end"))
        # With zero slack each piece is a single window, so distinct pieces share no windows.
        if not num_distinct or not slack:
            return spans.merge_spans_by_document(union_all(span_dfs))
        slack //= REFINEMENT
        refined = _slice_piece_data(
            _explode_anchored_pieces(distinct.select("first.*", "data"), length, slack)
        )
        pieces = stage(_filter_shared_anchors(stage(refined), sort_bytes))


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single document. Matches never cross document boundaries. ``sort_bytes`` only
    affects how the work is partitioned.

    Returns one row per input row: doc_id, n_bytes, ``removed`` (the maximal spans) and ``kept``
    (the remaining bytes, which may be cut mid-character). Null text is treated as empty, and long
    texts are not truncated. Null or duplicate doc_ids do not affect the result, and duplicate rows
    count as repeated text. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    repeated_spans = stage_with_cleanup(
        docs.sparkSession, partial(_find_repeated_spans, docs, length, sort_bytes)
    )
    texts = join_document_results(
        docs.select(document_key(), "doc_id", encode_utf8().alias("data")),
        repeated_spans,
    )
    removed = spans.spans_or_empty("spans")
    return texts.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        spans.remove_spans(col("data"), removed).alias("kept"),
    )
