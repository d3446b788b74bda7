"""Jobs that apply the corpus operators to the tables under an input root, with per-row results.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url), each stored at ``<input root>/<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from mixlens.llm import (
    chunk_dedup,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    secret_scan,
    spans,
    suffix_dedup,
    tokenizing,
    toxicity,
    url_filter,
)
from mixlens.llm.url_filter import ALLOW, BLOCK, UrlRule
from mixlens.sources.files import join_path

SEQUENCE_TOKENS = 2048
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, input_root: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(join_path(input_root, f"{name}.parquet"))


def default_tokenizer_path() -> str:
    """Return the word-level vocabulary path, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _format_secrets(secrets: Column) -> Column:
    entries = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def dedup_chunks(
    spark: SparkSession, input_root: str, radius: int = 20, min_passage: int = 96
) -> DataFrame:
    """Deduplicate passages using content-defined chunking, keeping the first occurrence.

    Columns: doc_id, text, n_bytes, n_removed and the ``removed`` spans.
    """
    docs = read_table(spark, input_root, "documents")
    return chunk_dedup.remove_repeated_chunks(docs, radius, min_passage)


def scan_secrets(spark: SparkSession, input_root: str) -> DataFrame:
    """Scan each document for credentials, reporting their positions but not their values.

    Columns: doc_id; n_assign, n_access and n_hex (match counts per pattern); base_sha256 (a digest
    of those matches); spans (all findings as kind:start:end); and n_confirmed (the number of
    findings validated by parsing).
    """
    findings = secret_scan.find_secrets(read_table(spark, input_root, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    pattern_matches = filter_by_kind(*secret_scan.PATTERNS)
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(_format_secrets(pattern_matches), 256).alias("base_sha256"),
        _format_secrets(col("secrets")).alias("spans"),
        (size("secrets") - size(pattern_matches)).cast("long").alias("n_confirmed"),
    )


def dedup_lines(
    spark: SparkSession, input_root: str, threshold: float = 0.8
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents, keeping the first occurrence.

    Columns: doc_id, text, n_lines and n_removed.
    """
    docs = read_table(spark, input_root, "documents")
    return line_dedup.remove_similar_lines(docs, line_dedup.LineDedupConfig(threshold))


def dedup_substrings(
    spark: SparkSession, input_root: str, length: int = 200
) -> DataFrame:
    """Remove all repeated substrings of ``length`` bytes and report per-document statistics.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the ``removed`` spans.
    """
    docs = read_table(spark, input_root, "documents")
    return suffix_dedup.remove_repeated_substrings(docs, length).select(
        "doc_id",
        "n_bytes",
        spans.total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def find_contamination(
    spark: SparkSession, input_root: str, window_words: int = 10
) -> DataFrame:
    """Flag documents that share ``window_words`` consecutive words with a benchmark item.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined item ids),
    contaminated and hits (the match locations).
    """
    docs, benchmark = (
        read_table(spark, input_root, name) for name in ("documents", "benchmark")
    )
    hits_df = decontamination.find_benchmark_hits(
        docs, benchmark, decontamination.OverlapConfig(window_words)
    )
    item_ids = sort_array(array_distinct("hits.item_id"))
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "hits",
    )


def score_toxicity(spark: SparkSession, input_root: str, folds: int = 5) -> DataFrame:
    """Score every document for toxicity, holding out one of ``folds`` folds for evaluation.

    Columns: doc_id, held_out, score and predicted.
    """
    docs, labels = (
        read_table(spark, input_root, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % folds == 0
    scored = toxicity.with_scores(docs, toxicity.fit(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def group_near_duplicates(
    spark: SparkSession, input_root: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity and select one per group.

    Columns: doc_id, n_shingles, component_id and kept.
    """
    docs = read_table(spark, input_root, "documents")
    return near_dedup.find_near_duplicate_groups(
        docs, near_dedup.NearDedupConfig(threshold)
    )


def pack_documents(
    spark: SparkSession,
    input_root: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Plan how to pack documents into training sequences of at most ``capacity`` tokens.

    Columns, per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    docs = read_table(spark, input_root, "documents")
    pieces = tokenizing.tokenize_and_chunk(
        docs, tokenizer_file or default_tokenizer_path(), capacity
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def judge_urls(spark: SparkSession, input_root: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    URLs that match a rule are used to train a model that classifies the rest.

    Columns: page_id, host, path, rule, verdict and score.
    """
    urls = read_table(spark, input_root, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.apply_rules(urls, URL_RULES))
    return url_filter.classify_urls(urls, URL_RULES, model).drop("url")
