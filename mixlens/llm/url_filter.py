"""Allow or block URLs using rules, falling back to gradient-boosted trees if no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from mixlens.llm.documents import bind_once, text_or_empty
from mixlens.llm.sampling import sample_by_hash
from mixlens.plans.joins import union_all
from mixlens.plans.staging import stage

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Suffixes that are count- and target-encoded from the labelled URLs, as (source column, regex).
SUFFIXES = {
    "top_level": ("host", r"\.([^.]*)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
}


class UrlRule(NamedTuple):
    """Allow or block rule for a host and all its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training the URL model.

    Attributes:
        max_examples: Maximum number of distinct labelled URLs to train on, sampled by hash.
        min_suffix_urls: Suffixes with fewer URLs are treated as unseen to avoid target leakage.
        trees, depth: Number of trees and their maximum depth.
    """

    max_examples: int = 200_000
    min_suffix_urls: int = 10
    trees: int = 20
    depth: int = 4


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct, with non-null url, ASCII-lowercased host and path."""
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return urls.select(
        struct("*").alias("row"),
        text_or_empty("url").alias("url"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters in bits, or 0 for empty text."""

    def compute_entropy(value: Column) -> Column:
        probabilities = transform(
            array_distinct(split(value, "")),
            lambda char: 1 - length(replace(value, char)) / length(value),
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return coalesce(when(text != "", bind_once(text, compute_entropy)), lit(0.0))


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the url, host and path columns."""

    def count_matches(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / greatest(length(col_name), lit(1))

    query = regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1)
    return {
        **{f"{part}_length": length(part) for part in ("url", "host", "path")},
        **{f"{part}_digit_ratio": digit_ratio(part) for part in ("url", "host")},
        **{f"{part}_entropy": entropy(col(part)) for part in ("url", "host")},
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
    }


def _hash_suffix(kind: str) -> Column:
    return xxhash64(lit(kind), regexp_extract(*SUFFIXES[kind], 1))


def _with_features(
    parsed_urls: DataFrame, suffix_stats: DataFrame, base_rate: float
) -> DataFrame:
    """Add the ``features`` vector. Broadcasts ``suffix_stats`` (at most three rows per example)."""
    features = list(lexical_features().values())
    for kind in SUFFIXES:
        stats = broadcast(suffix_stats.toDF(kind, f"{kind}_urls", f"{kind}_blocked"))
        parsed_urls = parsed_urls.withColumn(kind, _hash_suffix(kind)).join(
            stats, kind, "left"
        )
        features.append(coalesce(f"{kind}_urls", lit(0)))
        features.append(coalesce(f"{kind}_blocked", lit(base_rate)))
    feature_array = array(*(feature.cast("double") for feature in features))
    return parsed_urls.withColumn("features", array_to_vector(feature_array))


@dataclass(frozen=True)
class UrlModel:
    """GBT model and per-suffix statistics. ``trees`` is None unless both classes had examples."""

    trees: GBTClassificationModel | None
    suffix_records: DataFrame
    base_rate: float

    def with_scores(self, parsed_urls: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each (url, host, path) row should be blocked."""
        if self.trees is None:
            return parsed_urls.withColumn("score", lit(self.base_rate))
        predictions = self.trees.transform(
            _with_features(parsed_urls, self.suffix_records, self.base_rate)
        )
        return predictions.select(
            *parsed_urls.columns, vector_to_array("probability")[1].alias("score")
        )


def fit(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a model on (url, verdict) rows. Null URLs and unrecognized verdicts are ignored.

    URLs are deduplicated, and a URL with both verdicts is treated as blocked. With no blocked
    examples, including on empty input, the model allows every URL; with only blocked examples, it
    blocks every URL.
    """
    deduplicated = (
        labelled_urls.filter(col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .groupBy("url")
        .agg(F.max((col("verdict") == BLOCK).cast("double")).alias("label"))
    )
    sampled = sample_by_hash(deduplicated, config.max_examples, "url")
    examples = stage(_parse_urls(sampled).select("url", "host", "path", "row.label"))
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    suffix_stats = stage(
        union_all(
            examples.select(_hash_suffix(kind).alias("suffix"), "label")
            for kind in SUFFIXES
        )
        .groupBy("suffix")
        .agg(count("*").alias("urls"), avg("label").alias("blocked"))
        .filter(col("urls") >= config.min_suffix_urls)
    )
    if base_rate in (0, 1):
        return UrlModel(None, suffix_stats, base_rate)
    estimator = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, stepSize=0.3, seed=0
    )
    train_df = stage(
        _with_features(examples, suffix_stats, base_rate).select("label", "features")
    )
    return UrlModel(estimator.fit(train_df), suffix_stats, base_rate)


def _match_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse URLs and add the ``rule`` and ``verdict`` of the longest matching rule, or nulls."""
    rule_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    parsed_urls = _parse_urls(urls)
    return parsed_urls.withColumn("best", coalesce(*rule_exprs, no_match)).select(
        *parsed_urls.columns, "best.*"
    )


def _restore_input_columns(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    input_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add host, path, rule and verdict to ``urls``; the last two are null if no rule matches."""
    return _restore_input_columns(
        _match_rules(urls, rules), ["host", "path", "rule", "verdict"]
    )


def classify_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add host, path, rule, verdict and score to ``urls``, replacing any columns of those names.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    scoring 0.5 or more is blocked. A null URL, or one without "://", has an empty host and path.
    Long URLs are not truncated. Rows are processed independently, with no shuffle.
    """
    model_verdict = when(col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    scored = model.with_scores(_match_rules(urls, rules))
    classified = scored.withColumn("verdict", coalesce("verdict", model_verdict))
    return _restore_input_columns(
        classified, ["host", "path", "rule", "verdict", "score"]
    )
