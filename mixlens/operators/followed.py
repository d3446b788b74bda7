"""Predict from a playlist's name and content whether it attracts followers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    lit,
    sort_array,
    split,
    when,
)

from mixlens.functions.names import normalize_playlist_name
from mixlens.functions.vectors import (
    hashed_feature_index,
    sparse_vector,
    sparse_dot_product,
)
from mixlens.operators.playlists import profiles
from mixlens.plans.staging import stage_with_metrics

# SQL expressions for the numeric features, evaluated on the playlist profile columns.
NUMERIC_FEATURES = (
    "ln(1 + entries)",
    "ln(1 + distinct_tracks)",
    "ln(1 + distinct_artists)",
    "ln(1 + duration_ms / 60000)",
    "coalesce(top_artist_share, 0)",
)
# L2 regularization strength, as the precision of a zero-mean Gaussian prior on each weight.
PRIOR_STRENGTH = 20.0


def build_features(
    playlists: DataFrame, entries: DataFrame, tracks: DataFrame, num_hash_buckets: int
) -> DataFrame:
    """Build sparse features (``slots`` and ``values``) for each pid with non-null ``followers``.

    The words of all its names and its top artist are hashed into ``num_hash_buckets`` features.
    """

    def hash_token(token_col: str) -> Column:
        return when(
            col(token_col).isNotNull(),
            len(NUMERIC_FEATURES) + hashed_feature_index(token_col, num_hash_buckets),
        )

    words = split(coalesce(normalize_playlist_name("playlist_name"), lit("")), " ")
    playlist_metadata = (
        playlists.withColumn("word", explode(words))
        .groupBy("pid")
        .agg(
            F.max("num_followers").alias("followers"),
            collect_set(hash_token("word")).alias("named"),
        )
    )
    hashed_indices = array_compact(array_append("named", hash_token("top_artist")))
    return (
        playlist_metadata.filter("followers IS NOT NULL")
        .join(profiles(playlists, entries, tracks), "pid")
        .withColumn("hashed", sort_array(array_distinct(hashed_indices)))
        .selectExpr(
            "pid",
            "followers",
            f"concat(sequence(0, {len(NUMERIC_FEATURES) - 1}), hashed) AS slots",
            f"concat(array({', '.join(NUMERIC_FEATURES)}), array_repeat(1.0D, size(hashed))) AS values",
        )
    )


def predict_follow_probabilities(
    playlist_features: DataFrame,
    min_followers: int,
    holdout_modulus: int,
    num_hash_buckets: int,
    max_iterations: int,
) -> DataFrame:
    """Fit a logistic regression on the output of ``build_features`` and score every playlist.

    Playlists whose pid is a multiple of ``holdout_modulus`` are scored but excluded from training.
    Returns pid, followed, held_out and probability.
    """
    labelled, train_metrics = stage_with_metrics(
        playlist_features.withColumn("followed", col("followers") >= min_followers)
        .withColumn("held_out", col("pid") % holdout_modulus == 0)
        .withColumn("label", expr("if(held_out, NULL, double(followed))")),
        size=count("label"),
        rate=coalesce(avg("label"), lit(0.0)),
    )
    output_cols = ["pid", "followed", "held_out"]
    if train_metrics["rate"] in (0, 1):
        return labelled.select(
            *output_cols, lit(train_metrics["rate"]).alias("probability")
        )

    indices, values = col("slots"), col("values")
    features = sparse_vector(
        indices, values, len(NUMERIC_FEATURES) + num_hash_buckets
    ).alias("features")
    model = LogisticRegression(
        regParam=PRIOR_STRENGTH / train_metrics["size"],
        standardization=False,
        maxIter=max_iterations,
        tol=1e-5,
    ).fit(labelled.filter("NOT held_out").select("label", features))
    # The weights' low-order bits depend on task completion order, so round for reproducibility.
    weights = model.coefficients.toArray().round(3).tolist()
    log_odds = round(model.intercept, 3) + sparse_dot_product(indices, values, weights)
    return labelled.select(
        *output_cols, (1 / (1 + exp(-log_odds))).alias("probability")
    )
