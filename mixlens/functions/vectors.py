"""Build MLlib vectors with built-in expressions."""

import json

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType


def hashed_feature_index(feature: Column | str, num_features: int) -> Column:
    """Map a feature to an index in a fixed-size vector using the hashing trick."""
    return pmod(xxhash64(feature), lit(num_features)).cast("int")


def sparse_vector(indices: Column, values: Column, length: int) -> Column:
    """Build a sparse vector from an array of strictly increasing indices and an array of values.

    Spark has no expression that constructs a sparse vector, but it can parse one from JSON.
    """
    vector = struct(
        lit(0).alias("type"),
        lit(length).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def sparse_dot_product(indices: Column, values: Column, weights: list[float]) -> Column:
    """Compute the dot product of a sparse vector (index and value arrays) with model weights."""
    weights_col = from_json(lit(json.dumps(weights)), "array<double>")
    terms = zip_with(indices, values, lambda index, value: weights_col[index] * value)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
