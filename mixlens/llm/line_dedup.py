"""Remove exact and near-duplicate lines using only native DataFrame operations.

Each distinct line gets a MinHash signature of its character shingles. Candidates that share an LSH
band are verified by exact Jaccard similarity and merged into connected components with union-find.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from mixlens.llm.arrays import deterministic_uint64s
from mixlens.llm.documents import (
    bind_once,
    document_key,
    key_documents,
    text_or_empty,
    join_document_results,
)
from mixlens.llm.scratch import stage_with_cleanup
from mixlens.llm.similar_sets import JaccardVerifier, find_similar_groups
from mixlens.plans.joins import union_all
from mixlens.plans.staging import stage

WHITE_SPACE = " \t\r\f\x0b"
# Lines are shingled as UTF-32, whose fixed width allows constant-time character indexing.
CHARACTER_BYTES = 4
# Shingles are batched to amortise the aggregation's per-row overhead. Must be a power of two, so
# that offsets can be applied with a bitwise OR instead of an overflow-checked addition.
SHINGLES_PER_ROW = 32


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    A pair with similarity s is a candidate with probability 1 - (1 - s ** band_size) ** bands. With
    the defaults, that is 99.5% at the threshold and 99.998% at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_size: int = 4


def _split_lines(text_col: str) -> Column:
    return split(text_or_empty(text_col), "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITE_SPACE)) == ""


def _normalise_line(line: Column) -> Column:
    """Trim and lowercase a line. ``rtrim`` scans the whole line, so it only runs when needed."""
    has_trailing_space = reduce(or_, map(line.endswith, WHITE_SPACE))
    trimmed = when(has_trailing_space, rtrim(line, lit(WHITE_SPACE))).otherwise(line)
    return lower(ltrim(trimmed, lit(WHITE_SPACE)))


def _encode_utf32(line: Column) -> Column:
    return coalesce(encode(line, "UTF-32"), lit(b""))


def _last_shingle_start(encoded: Column, chars: int) -> Column:
    """Return the last shingle's 1-based byte position. A line under ``chars`` is one shingle."""
    return greatest(length(encoded) - (chars * CHARACTER_BYTES - 1), lit(1))


def _hash_shingle(encoded: Column, start: Column, chars: int) -> Column:
    return xxhash64(substring(encoded, start, chars * CHARACTER_BYTES))


def character_shingles(line: Column, chars: int) -> Column:
    """Return the distinct 64-bit hashes of a line's character n-grams of length ``chars``."""

    def hash_shingles(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded, chars), lit(CHARACTER_BYTES)
        )
        return transform(starts, lambda start: _hash_shingle(encoded, start, chars))

    return array_distinct(bind_once(_encode_utf32(line), hash_shingles))


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line, with its first occurrence (doc, line_no) as its ``node``."""
    # Select the key first: in the same select as posexplode, it would rehash the text for each line.
    return (
        docs.select(document_key(), "text")
        .select("doc", posexplode(_split_lines("text")).alias("line_no", "line"))
        .filter(~_is_blank(col("line")))
        .withColumn("line", _normalise_line(col("line")))
        .groupBy(xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low"))
        .agg(F.min(struct("doc", "line_no")).alias("node"), first("line").alias("line"))
    )


def _compute_band_keys(lines: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Return each node with its LSH ``buckets``, one per band.

    Each MinHash function XORs the shingle hash with a constant. The minima are built-in aggregates,
    so they use code generation, and need no shuffle as the lines are already partitioned by digest.
    Only the upper 32 bits are computed, which is faster and keeps equal minima equal.
    """
    chars = settings.shingle_chars
    encoded = col("wide")
    group_keys = ["high", "low", "id", "variant", "line_no"]
    stride = SHINGLES_PER_ROW * CHARACTER_BYTES
    starts = (
        least(col("start").bitwiseOR(offset), "last")
        for offset in range(0, stride, CHARACTER_BYTES)
    )
    hashes = {
        f"hash{n}": shiftright(_hash_shingle(encoded, start, chars), 32).cast("int")
        for n, start in enumerate(starts)
    }
    shingled = (
        lines.select(
            "*", "node.doc.*", "node.line_no", _encode_utf32(col("line")).alias("wide")
        )
        .withColumn("last", _last_shingle_start(encoded, chars))
        .withColumn("start", explode(sequence(lit(1), "last", lit(stride))))
        .withColumns(hashes)
    )

    masks = (
        deterministic_uint64s("line hashes", settings.bands * settings.band_size).view(
            np.int64
        )
        >> 32
    )
    names = [f"minimum{n}" for n in range(len(masks))]
    xor_exprs = (", ".join(f"{column} ^ {mask}" for column in hashes) for mask in masks)
    minhashes = (
        expr(f"min(least({values})) AS {name}")
        for values, name in zip(xor_exprs, names)
    )
    band_keys = (
        xxhash64(lit(n), *names[n :: settings.bands]) for n in range(settings.bands)
    )
    node = struct(struct("id", "variant").alias("doc"), "line_no")
    signatures = shingled.groupBy(*group_keys).agg(*minhashes)
    return signatures.select(node.alias("node"), array(*band_keys).alias("buckets"))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return (node, bucket, members) rows for buckets with more than one line.

    Most buckets are singletons. They are filtered out in a single shuffle, which uses the surrogate
    key ``number`` instead of the much wider node struct.
    """
    bucket_size = count("*").over(Window.partitionBy("bucket"))
    exploded = signatures.select("number", explode("buckets").alias("bucket"))
    candidates = exploded.withColumn("members", bucket_size).filter("members > 1")
    return signatures.join(candidates.hint("shuffle_hash"), "number").select(
        "node", "bucket", "members"
    )


def _group_by_document(nodes: DataFrame) -> DataFrame:
    return (
        nodes.select("node.*")
        .groupBy("doc")
        .agg(collect_list("line_no").alias("line_nos"))
    )


def _fetch_line_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch each node's normalised text from its source document."""
    matched_docs = join_document_results(
        docs.select(document_key(), "text"), _group_by_document(nodes), "inner"
    )

    def extract_lines(lines: Column) -> Column:
        return transform("line_nos", lambda n: struct(n, _normalise_line(lines[n])))

    line_texts = matched_docs.select(
        "doc",
        inline(bind_once(_split_lines("text"), extract_lines)).alias("line_no", "text"),
    )
    return line_texts.select(
        struct("doc", "line_no").alias("node"), "text"
    ).dropDuplicates(["node"])


def _roots_by_document(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the ``line_nos`` of each doc's roots (nodes not in the forest), using one shuffle."""
    line_nos = array_except(collect_list("line_no"), collect_list("linked"))
    non_roots = forest.select("node.doc.*", col("node.line_no").alias("linked"))
    return (
        union_all([nodes.select("node.doc.*", "node.line_no"), non_roots])
        .repartition("id", "variant")
        .groupBy("id", "variant")
        .agg(line_nos.alias("line_nos"))
        .select(struct("id", "variant").alias("doc"), "line_nos")
    )


def _find_representative_lines(docs: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Return, for each doc, the ``line_nos`` that come first in their connected components."""
    verifier = JaccardVerifier(
        settings.threshold, partial(character_shingles, chars=settings.shingle_chars)
    )
    band_keys = _compute_band_keys(_get_distinct_lines(docs), settings)
    signatures = stage(
        band_keys.withColumn("number", monotonically_increasing_id()), hashes=True
    )
    forest = find_similar_groups(
        _find_candidate_buckets(signatures), partial(_fetch_line_texts, docs), verifier
    )
    return _roots_by_document(signatures, forest)


def _deduplicate_lines(docs: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, n_lines and n_removed."""
    representatives = stage_with_cleanup(
        docs.sparkSession, partial(_find_representative_lines, docs, settings)
    )
    lines = col("lines")
    blank_line_nos = array_compact(
        transform(lines, lambda line, n: when(_is_blank(line), n))
    )
    retained_line_nos = sort_array(
        concat(coalesce("line_nos", array()), blank_line_nos)
    )
    text = array_join(transform("kept", lambda n: lines[n]), "\n")
    return (
        join_document_results(key_documents(docs), representatives)
        .withColumn("lines", _split_lines("row.text"))
        .withColumn("kept", retained_line_nos)
        .select(
            "row",
            when(col("row.text").isNotNull(), text).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size("kept")).cast("long").alias("n_removed"),
        )
    )


def remove_similar_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each component by doc_id and position.

    Text is split on line feeds, and lines are compared ignoring case and surrounding whitespace.
    Blank lines are always retained, and retained lines are not modified.

    Returns one row per input row: doc_id, text, n_lines and n_removed. Null and empty texts pass
    through unchanged and count as one line; long lines are never truncated. Null doc_ids sort last.
    Rows that share a doc_id are ordered by text hash, and duplicate rows count as one document and
    get the same result. Other columns are ignored.
    """
    return _deduplicate_lines(docs, settings).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def apply_line_dedup(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines as in ``remove_similar_lines``, preserving all columns of ``docs``.

    Documents that lose all their content are dropped. For other modified documents, n_chars is
    recomputed if the column exists.
    """
    is_modified = col("n_removed") > 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = when(~is_modified, array("row")).when(
        col("text").rlike(r"\S"), array(updated_row)
    )
    return _deduplicate_lines(docs, settings).select(inline(output_rows))
