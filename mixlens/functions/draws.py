"""Pseudorandom values hashed from row contents, so task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def deterministic_uniform(*keys: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) determined by the keys and seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
