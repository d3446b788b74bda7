"""Draw size-limited samples for model fitting."""

from pyspark.sql import DataFrame

from mixlens.functions.draws import deterministic_uniform
from mixlens.plans.staging import stage_counted


def sample_by_hash(df: DataFrame, limit: int, key_col: str) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes. Keys must be unique.

    A pre-filter passes only about twice that many rows to the sort.
    """
    df, row_count = stage_counted(df)
    uniform_hash = deterministic_uniform(key_col, seed=0)
    return (
        df.filter(uniform_hash * row_count < 2 * limit + 100)
        .orderBy(uniform_hash, key_col)
        .limit(limit)
    )
