"""Fingerprint texts by their closed syncmers, using only DataFrame operations.

A k-mer (a substring of k bytes) is a closed syncmer if its s-mer with the minimum hash is its
first or last s-mer (Edgar, "Syncmers are more sensitive than minimizers for selecting conserved
k-mers"). This depends only on the k-mer itself, so a passage has the same anchors in any context,
and every k - s consecutive k-mers include at least one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    collect_list,
    count,
    expr,
    sha2,
    size,
    sort_array,
)

from mixlens.llm.documents import encode_utf8
from mixlens.plans.joins import lookup

KMER_BYTES = 24
SMER_BYTES = 9
# Number of k-mers whose s-mers are hashed together. Spark can use codegen for a fixed-size block,
# whereas a lambda over the whole text would be interpreted.
BLOCK_SIZE = 24


def _is_closed_syncmer_sql(span: int) -> str:
    """Build a SQL predicate: the minimum of ``inner[step .. step + span]`` is at either end."""
    offsets_by_endpoint = {0: range(1, span + 1), span: range(span)}
    return " OR ".join(
        " AND ".join(
            f"inner[step + {endpoint}] <= inner[step + {offset}]" for offset in offsets
        )
        for endpoint, offsets in offsets_by_endpoint.items()
    )


def extract_anchors(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> DataFrame:
    """Return one row per syncmer: ``key_cols``, position (0-based UTF-8 byte offset) and hash.

    If several s-mers tie for the minimum, one at either end is sufficient. A text too short to
    guarantee a syncmer is used whole as a single anchor. This includes empty text, and null is
    treated as empty. Long texts are not truncated. Rows are processed independently, with no
    shuffle.
    """
    if not 0 < s < k:
        raise ValueError("s must be above 0 and below k")
    smer_hashes = ", ".join(
        f"hash(substring(data, first + {i + 1}, {s}))"
        for i in range(BLOCK_SIZE + k - s)
    )
    aliases = [f"key{i}" for i in range(len(key_cols))]
    return (
        docs.select(*key_cols, encode_utf8())
        .toDF(*aliases, "data")
        .selectExpr("*", f"if(length(data) < {2 * k - s}, length(data), {k}) AS width")
        .selectExpr("*", "length(data) - width AS last")
        .selectExpr("*", f"explode(sequence(0, last, {BLOCK_SIZE})) AS first")
        .selectExpr("*", f"array({smer_hashes}) AS inner")
        .selectExpr(
            "*", f"explode(sequence(0, least({BLOCK_SIZE - 1}, last - first))) AS step"
        )
        .filter(f"last = 0 OR {_is_closed_syncmer_sql(k - s)}")
        .selectExpr(
            *aliases,
            "first + step",
            "xxhash64(substring(data, first + step + 1, width))",
        )
        .toDF(*key_cols, "position", "hash")
    )


def compute_fingerprints(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> DataFrame:
    """Return ``key_cols`` and a ``fingerprint`` array of the sorted, distinct anchor hashes.

    Rows with the same key, including null keys, are aggregated into one fingerprint. Other columns
    are ignored. No shuffle is needed if ``docs`` is partitioned by one of the key columns.
    """
    hashes = sort_array(array_distinct(collect_list("hash")))
    return (
        extract_anchors(docs, key_cols, k, s)
        .groupBy(*key_cols)
        .agg(hashes.alias("fingerprint"))
    )


def hash_fingerprint(fingerprint: Column) -> Column:
    """Return the SHA-256 hex digest of a fingerprint, for exact matching."""
    return sha2(fingerprint.cast("string"), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    union_size = size(array_union(left, right))
    return (size(left) + size(right) - union_size) / union_size


def find_aligned_passages(
    anchors: DataFrame, pairs: DataFrame, k: int = KMER_BYTES
) -> DataFrame:
    """Find the passages shared by each (doc_id, other_id) pair, given ``extract_anchors`` output.

    Shared anchors with the same relative offset form one passage. Returns one row per passage:
    doc_id, other_id, start, other_start, length (the last three in bytes) and n_anchors. An anchor
    repeated within a text is matched only at its first occurrence, keeping the cost per pair linear.
    """
    first_positions = anchors.groupBy("doc_id", "hash").agg(
        F.min("position").alias("here")
    )
    pair_anchors = (
        pairs.select("doc_id", "other_id").distinct().join(first_positions, "doc_id")
    )
    return (
        lookup(
            pair_anchors,
            first_positions.toDF("other_id", "hash", "there"),
            ["other_id", "hash"],
        )
        .groupBy("doc_id", "other_id", expr("there - here AS shift"))
        .agg(
            F.min("here").alias("start"),
            F.min("there").alias("other_start"),
            (F.max("here") - F.min("here") + k).alias("length"),
            count("*").alias("n_anchors"),
        )
        .drop("shift")
    )
