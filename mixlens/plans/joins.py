"""Skew-tolerant joins and unions by column name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from mixlens.plans.staging import stage_counted

# Up to this many keys are pushed down to the scan as an IN filter. Larger sets use a semi join.
MAX_LISTED_KEYS = 256
# A catalog row takes about 100 bytes in a hash table, regardless of its compressed size on disk.
MAX_BROADCAST_ROWS = 100_000


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    The result equals ``facts.join(dimension, on, how)``, but the plan differs in two ways:

    * Only the dimension is broadcast, if its size is under the session's threshold. A later filter
      on one of its columns undoes this, so use a plain join before such a filter.
    * Otherwise adaptive query execution (AQE) can split a skewed fact partition into many tasks.
      AQE cannot do that when the join shares its partitioning with an upstream or downstream
      aggregation, so the key's hash is added as an extra join key.

    The hash is the leading key, which also speeds up a sort-merge join: Spark sorts on an
    eight-byte key prefix, which is identical for all URIs. Integer keys already sort efficiently,
    so they come first, followed by one bit of the hash. The full hash would add noticeable shuffle
    overhead to narrow numeric rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal values of different types hash differently, so cast both sides to the same type.
    dtypes = dict(dimension.dtypes)
    hash_expr = (
        f"hash({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    join_keys = ["_route", *keys]
    if all(dtypes[key] in ("int", "bigint") for key in keys):
        hash_expr = f"{hash_expr} & 1"
        join_keys = [*keys, "_route"]
    facts = facts.selectExpr("*", f"{hash_expr} AS _route")
    dimension = dimension.selectExpr(
        "*", f"{hash_expr} AS _route", f"{hash_expr} AS _matched"
    )
    if how != "inner":
        return facts.join(dimension, join_keys, how).drop("_route", "_matched")

    # A left join can only broadcast its right side. The null-safe filter stops Spark from
    # rewriting it as an inner join.
    is_matched = " AND ".join(
        ["_route <=> _matched", *(f"`{key}` IS NOT NULL" for key in keys)]
    )
    joined = facts.join(dimension, join_keys, "left")
    return joined.filter(is_matched).drop("_route", "_matched")


def hint_shuffle_hash_if_large(dimension: DataFrame, rows: int) -> DataFrame:
    """Hint a shuffle hash join for ``lookup`` if the dimension has too many ``rows`` to broadcast.

    A sort-merge join would sort the facts. A hot key's rows compress so well that Spark does not
    detect the skew, so a single task would buffer or spill all of them.
    """
    return dimension.hint("shuffle_hash") if rows > MAX_BROADCAST_ROWS else dimension


def lookup_by_digest(
    facts: DataFrame, dimension: DataFrame, key: str, rows: int
) -> DataFrame:
    """Run an inner ``lookup`` and drop the string ``key``, shuffling only its hash where possible.

    The dimension must be staged, have at most ``rows`` rows, and contain *every* non-null fact key.
    A join on 64-bit digests is then exact as long as the dimension has no hash collisions. If it
    does, the join falls back to the original strings.
    """
    digest = xxhash64(key)
    if (
        rows > MAX_BROADCAST_ROWS
        and dimension.groupBy(digest).count().filter("count > 1").isEmpty()
    ):
        facts, dimension = (
            df.dropna(subset=key).withColumn(key, digest) for df in (facts, dimension)
        )
    return lookup(facts, hint_shuffle_hash_if_large(dimension, rows), key).drop(key)


def stage_dimension(rows: DataFrame) -> DataFrame:
    """Stage a dimension and apply ``hint_shuffle_hash_if_large``."""
    return hint_shuffle_hash_if_large(*stage_counted(rows))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose key is in the single-column DataFrame ``keys``, which may be read twice."""
    (key,) = keys.columns
    key_values = [value for (value,) in keys.distinct().head(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        return lookup(rows, keys, key, "left_semi")
    return rows.filter(col(key).isin(key_values))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def tagged_union(
    tables: dict[str, DataFrame], tag_col: str = "table_name"
) -> DataFrame:
    """Union tables, adding the source table's name as the first column."""
    return union_all(
        rows.select(lit(name).alias(tag_col), "*") for name, rows in tables.items()
    )
