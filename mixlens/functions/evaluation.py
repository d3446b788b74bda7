"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters reuse its result instead of recomputing it.

    The optimizer inlines a projected expression into every filter that references it. Generator
    output is not inlined, and exploding a one-element array yields exactly one row.
    """
    return explode_outer(array(expr))
