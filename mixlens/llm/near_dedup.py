"""Group near-duplicate documents using MinHash LSH with tensored banding.

Instead of computing an independent band of minhashes per hash table, this computes two small sets
of half keys and uses each (left, right) pair as a table's key (Andoni and Indyk, "Efficient
algorithms for substring near neighbor problem"), so 2m half keys yield m * m tables. A half key
that is unique to one document cannot produce a collision, and is pruned before pairing.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    first,
    posexplode,
    when,
    xxhash64,
)

from mixlens.llm.arrays import deterministic_uint64s
from mixlens.llm.documents import (
    MAX_DOC_ID,
    document_key,
    key_documents,
    make_text_udf,
    make_shared_worker_text_udf,
    encode_utf8,
    join_document_results,
)
from mixlens.llm.scratch import stage_with_cleanup
from mixlens.llm.similar_sets import (
    JaccardVerifier,
    shared_buckets,
    find_similar_groups,
)
from mixlens.llm.union_find import find
from mixlens.plans.joins import lookup
from mixlens.plans.ranking import first_per_group
from mixlens.plans.staging import stage

# Odd multiplier that mixes a word's hash across all bits before the next word is added.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles hashed per block, to bound memory usage on long texts.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and MinHash LSH parameters for document deduplication.

    Each side has ``halves`` keys of ``half_size`` minhashes. A pair with similarity s is a
    candidate with probability (1 - (1 - s ** half_size) ** halves) ** 2. The defaults build 144
    tables of 6 minhashes from 72 minhashes instead of 864. Their false negative rate is 36 per
    100,000 pairs at similarity 0.8, and 2 per 100,000 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    halves: int = 12
    half_size: int = 3


def word_shingles(data: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all word n-grams of length ``size``.

    A text with at least one but fewer than ``size`` words yields a single shingle.
    """
    words = data.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(size, len(words))):
        shingles = (shingles[:-1] ^ shingles[:-1] >> 32) * _HASH_MULTIPLIER + hashes[
            offset:
        ]
    sorted_hashes = np.sort(shingles.view(np.int64))
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def _minhash_signature(
    data: bytes, size: int, factors: np.ndarray
) -> tuple[int, bytes, np.ndarray]:
    """Return the shingle set's size and digest, and one half key per row of ``factors``."""
    shingles = word_shingles(data, size).view(np.uint64)
    minhashes = np.full(factors.shape, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _BLOCK_SIZE):
        permuted = factors[:, :, None] * shingles[start : start + _BLOCK_SIZE]
        minhashes = np.minimum(minhashes, permuted.min(axis=2))
    half_keys = (minhashes * factors).sum(axis=1)
    return len(shingles), xxhash.xxh3_128_digest(shingles), half_keys.view(np.int64)


def _compute_signatures(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    shape = 2 * settings.halves, settings.half_size
    factors = (
        deterministic_uint64s("document hashes", shape[0] * shape[1]).reshape(shape) | 1
    )
    signature_udf = make_text_udf(
        partial(_minhash_signature, size=settings.shingle_words, factors=factors),
        "struct<n_shingles: long, digest: binary, halves: array<long>>",
    )
    signatures = docs.select(
        document_key(), "doc_id", signature_udf(encode_utf8()).alias("signature")
    )
    return signatures.select("doc", "doc_id", "signature.*")


def _build_lsh_buckets(signatures: DataFrame, keys_per_side: int) -> DataFrame:
    """Return a (node, bucket) row per (left, right) pair of half keys shared with other nodes."""
    half_keys = signatures.select("node", posexplode("halves").alias("place", "bucket"))
    is_left = col("place") < keys_per_side
    shared_half_keys = (
        shared_buckets(half_keys)
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("bucket"))).alias("lefts"),
            collect_list(when(~is_left, col("bucket"))).alias("rights"),
        )
    )
    keys_expr = "flatten(transform(lefts, one -> transform(rights, other -> xxhash64(one, other))))"
    return stage(shared_half_keys).selectExpr("node", f"explode({keys_expr}) AS bucket")


def _fetch_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.select(document_key(), encode_utf8().alias("text"))
    matched_texts = join_document_results(texts, nodes.toDF("doc"), "left_semi")
    return matched_texts.dropDuplicates(["doc"]).toDF("node", "text")


def _find_components(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return doc, doc_id, n_shingles and ``root`` (the component's first doc) per input row."""
    shingles_udf = make_shared_worker_text_udf(
        partial(word_shingles, size=settings.shingle_words), "array<long>"
    )
    verifier = JaccardVerifier(settings.threshold, shingles_udf)
    signatures = stage(_compute_signatures(docs, settings))
    # Collapse all documents with identical shingle sets into a single node.
    distinct_sets = stage(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("node"), first("halves").alias("halves"))
    )
    forest = find_similar_groups(
        _build_lsh_buckets(distinct_sets, settings.halves),
        partial(_fetch_texts, docs),
        verifier,
    )
    roots = find(distinct_sets.select("digest", "node"), forest, "node", "root")
    return lookup(signatures, roots, "digest", "left").select(
        "doc", "doc_id", "n_shingles", coalesce("root", "doc").alias("root")
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Find connected components of documents whose word shingles meet the Jaccard threshold.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every edge is
    verified on the full shingle sets, regardless of text length.

    Returns one row per input row: doc_id, n_shingles, component_id (the component's smallest
    doc_id) and ``kept``, true for that first document. A null or wordless text matches nothing.
    Null doc_ids sort last. Rows that share a doc_id are ordered by text hash, and duplicate rows
    get the same result. Other columns are ignored.
    """
    components = stage_with_cleanup(
        docs.sparkSession, partial(_find_components, docs, settings)
    )
    component_id = when(col("root.id") != MAX_DOC_ID, col("root.id")).otherwise(
        col("doc_id")
    )
    return components.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        expr("doc = root AS kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, without duplicate rows."""
    representatives = stage_with_cleanup(
        docs.sparkSession,
        lambda: _find_components(docs, settings).filter("doc = root").select("doc"),
    )
    unique_docs = first_per_group(
        key_documents(docs), ["doc"], [xxhash64(col("row").cast("string"))]
    )
    return join_document_results(
        unique_docs, representatives.distinct(), "left_semi"
    ).select("row.*")
