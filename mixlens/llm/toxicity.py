"""Score texts for toxicity with a linear model over character n-grams.

The model is a logistic regression whose feature values are naive Bayes log-count ratios rather
than binary indicators (Wang and Manning, "Baselines and bigrams"). Only n-grams whose counts differ
significantly between the classes are selected as features. This keeps the vectors sparse and
prevents one mislabelled text from making all of its n-grams look toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    when,
)

from mixlens.llm.documents import make_text_udf, broadcast_per_worker, encode_utf8
from mixlens.llm.sampling import sample_by_hash
from mixlens.llm.scratch import working_scope
from mixlens.plans.staging import stage, stage_with_metrics

# Odd multipliers for extending an n-gram hash by one character and for the final mixing step.
_FOLD = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)
# Each training task shuffles a full gradient per iteration, so use few, large partitions.
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        ngram_sizes: N-gram lengths, in characters.
        slot_bits: N-grams are hashed into 2 ** slot_bits slots (hash buckets).
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        min_ratio: Minimum ratio between an n-gram's frequencies in the two classes.
        chance_share: Approximate maximum false discovery rate of the selected features.
        max_features: Maximum number of n-grams in the model; the most significant are kept.
        smoothing: Additive smoothing for each count in the naive Bayes ratios.
        penalty: L2 regularization strength, before dividing by the number of examples.
    """

    ngram_sizes: range = range(3, 7)
    slot_bits: int = 22
    max_examples: int = 200_000
    min_ratio: float = 2.0
    chance_share: float = 0.02
    max_features: int = 200_000
    smoothing: float = 1.0
    penalty: float = 1.0


def hash_ngrams(data: bytes, training: TrainingConfig) -> np.ndarray:
    """Return the hash slot of each n-gram in the lowercased, space-padded text."""
    text = f" {data.decode('utf-8', 'replace').lower()} ".replace("\n", " ")
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes_by_size = {1: code_points}
    for size in range(2, training.ngram_sizes.stop):
        hashes_by_size[size] = (
            hashes_by_size[size - 1][:-1] * _FOLD + code_points[size - 1 :]
        )
    hashes = np.concatenate([hashes_by_size[size] for size in training.ngram_sizes])
    return hashes * _MIX >> 32 - training.slot_bits


class _FeatureExtractor:
    """Maps a text to the indices of the sorted ``slots`` that occur in it."""

    def __init__(self, slots: np.ndarray, training: TrainingConfig):
        self.slots, self.training = slots, training
        self.wanted = np.zeros(1 << training.slot_bits, bool)
        self.wanted[slots] = True

    def of(self, data: bytes) -> np.ndarray:
        hashes = hash_ngrams(data, self.training)
        return np.searchsorted(
            self.slots, np.unique(hashes[self.wanted[hashes]])
        ).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are ``bias`` plus the ``weights`` of the ``slots`` in a text."""

    training: TrainingConfig
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the base rate."""
        get_extractor = broadcast_per_worker(
            spark, partial(_FeatureExtractor, training=self.training), self.slots
        )
        weights = self.weights
        weight_sum_udf = make_text_udf(
            lambda data: weights[get_extractor().of(data)].sum(), "double"
        )
        return 1 / (1 + exp(-self.bias - weight_sum_udf(encode_utf8(text))))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return distinct (label, data) rows for at most ``limit`` ids, bounding the broadcast size."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    sampled = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(expr("max(int(toxic)) AS label")),
        limit,
        "doc_id",
    )
    texts = docs.select("doc_id", encode_utf8().alias("data"))
    return texts.join(broadcast(sampled), "doc_id").select("label", "data").distinct()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents that contain each slot, within one partition."""
    counts = np.zeros((2, 1 << training.slot_bits), np.int32)
    for batch in batches:
        for label, data in zip(batch["label"].to_pylist(), batch["data"]):
            # NumPy fancy indexing increments a repeated slot only once.
            counts[label][hash_ngrams(data.as_py(), training)] += 1
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"slot": slots, "clean": counts[0, slots], "toxic": counts[1, slots]}
    )


def _g_statistic(num_clean: int, num_toxic: int) -> Column:
    """Return the G-test statistic of a slot's document frequencies, given the class sizes."""

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        terms = (
            when(count > 0, count * log(count / (clean + toxic)))
            for count in (clean, toxic)
        )
        return sum(coalesce(term, lit(0.0)) for term in terms)

    clean, toxic = col("clean"), col("toxic")
    alt_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        num_clean - clean, num_toxic - toxic
    )
    return 2 * (alt_log_likelihood - log_likelihood(lit(num_clean), lit(num_toxic)))


def _count_significant_features(
    g_stats: np.ndarray, num_tests: int, max_fdr: float
) -> int:
    """Count the significant G statistics under FDR control (Benjamini and Hochberg, 1995).

    ``g_stats`` must be in descending order. If none is significant, as happens with very few
    examples, fall back to counting those that are at least half the maximum.
    """
    p_values = np.array([math.erfc(math.sqrt(max(value, 0) / 2)) for value in g_stats])
    ranks = np.arange(1, len(p_values) + 1)
    passing_ranks = ranks[p_values * num_tests <= ranks * max_fdr]
    return int(
        passing_ranks[-1] if len(passing_ranks) else (2 * g_stats >= g_stats[:1]).sum()
    )


def _compute_log_count_ratios(
    examples: DataFrame, class_sizes: dict[str, int], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted discriminative slots and their naive Bayes log-count ratios."""
    count_partition = partial(_count_document_frequencies, training=training)
    counts, totals = stage_with_metrics(
        examples.mapInArrow(count_partition, "slot long, clean int, toxic int")
        .groupBy("slot")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "significance", _g_statistic(class_sizes["clean"], class_sizes["toxic"])
        ),
        slots=F.count("*"),
        clean=F.sum(col("clean") + training.smoothing),
        toxic=F.sum(col("toxic") + training.smoothing),
    )
    if not totals["slots"]:
        return np.empty(0, np.int64), np.empty(0)
    toxic_freq, clean_freq = (
        (col(name) + training.smoothing) / totals[name] for name in ("toxic", "clean")
    )
    ranked = (
        counts.filter(
            greatest(toxic_freq / clean_freq, clean_freq / toxic_freq)
            >= training.min_ratio
        )
        .orderBy(desc("significance"), "slot")
        .limit(training.max_features)
        .select("slot", "significance", log(toxic_freq / clean_freq).alias("ratio"))
        .toArrow()
    )
    num_features = _count_significant_features(
        ranked["significance"].to_numpy(), totals["slots"], training.chance_share
    )
    selected = ranked[:num_features].sort_by("slot")
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _fit_logistic_regression(
    examples: DataFrame,
    num_examples: int,
    slots: np.ndarray,
    ratios: np.ndarray,
    training: TrainingConfig,
) -> ToxicityModel:
    get_extractor = broadcast_per_worker(
        examples.sparkSession, partial(_FeatureExtractor, training=training), slots
    )

    def to_sparse_vector(data: bytes) -> dict:
        indices = get_extractor().of(data)
        return {
            "type": 0,
            "size": len(ratios),
            "indices": indices,
            "values": ratios[indices],
        }

    train_df = examples.select(
        "label", make_text_udf(to_sparse_vector, VectorUDT())("data").alias("features")
    )
    # Standardization would undo the scaling by the log-count ratios.
    estimator = LogisticRegression(
        regParam=training.penalty / num_examples, standardization=False, tol=1e-5
    )
    model = estimator.fit(
        stage(train_df).coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    )
    return ToxicityModel(
        training, slots, model.coefficients.toArray() * ratios, model.intercept
    )


def fit(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Null ids and other labels are ignored, and an id with both labels is treated as toxic. Examples
    are deduplicated by text and label. With no toxic examples, including on empty input, the model
    scores every text 0; with only toxic examples, it scores every text 1.
    """
    with working_scope(docs.sparkSession):
        examples = stage(_sample_training_examples(docs, labels, training.max_examples))
        class_sizes_df = examples.selectExpr(
            "count_if(label = 0) AS clean", "count_if(label = 1) AS toxic"
        )
        class_sizes = class_sizes_df.first().asDict()
        if all(class_sizes.values()):
            slots, ratios = _compute_log_count_ratios(examples, class_sizes, training)
            if len(slots):
                return _fit_logistic_regression(
                    examples, sum(class_sizes.values()), slots, ratios, training
                )
            bias = math.log(class_sizes["toxic"] / class_sizes["clean"])
        else:
            bias = math.inf if class_sizes["toxic"] else -math.inf
    return ToxicityModel(training, np.empty(0, np.int64), np.empty(0), bias)


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to ``docs``, replacing any column of that name.

    Long texts are not truncated. Rows are scored independently, with no shuffle, so null ids,
    duplicate ids and duplicate rows do not affect the scores.
    """
    return docs.withColumn("score", model.score(docs.sparkSession))


def without_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``."""
    return docs.filter(model.score(docs.sparkSession) < threshold)
