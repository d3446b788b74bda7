"""Document schema conventions and text helpers shared by all operators.

A documents table has an integer ``doc_id`` and a ``text`` column. Both may contain nulls or
duplicates, and additional columns may have any name.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mixlens.llm.arrays import slices_by_size

# Approximate bytes of input text per output batch, which bounds the memory used for results.
SLICE_BYTES = 1 << 20
# Sentinel for a null doc_id, so that nulls sort last.
MAX_DOC_ID = (1 << 63) - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def document_key() -> Column:
    """Build the ``doc`` key column, which identifies a document and sorts by doc_id.

    A text hash distinguishes rows that share a doc_id. Only duplicate rows share a key.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    key = struct(doc_id, xxhash64(text_or_empty()))
    # Match the type of a key read back from staging, so the join key needs no cast.
    return key.cast("struct<id: long, variant: long>").alias("doc")


def key_documents(docs: DataFrame) -> DataFrame:
    """Add the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_document_results(
    keyed_docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed documents to at most one narrow result row each.

    Uses a shuffle hash join to avoid sorting the document text.
    """
    return keyed_docs.join(results.hint("shuffle_hash"), "doc", how)


def _release_free_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would retain it across queries."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[bytes], Any], return_type: DataType | str
) -> Callable[[Column], Column]:
    """Create an iterator Arrow UDF that applies ``func`` to the bytes of each text."""
    return_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_free_memory()
        for texts in batches:
            for row_slice in slices_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield pa.array(
                    list(map(func, texts[row_slice].to_pylist())), arrow_type
                )

    return arrow_udf(apply, return_type)


def make_shared_worker_text_udf(
    func: Callable[[bytes], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create a text UDF for several columns of one projection. Batches must already be small.

    The columns share one Python worker. ``make_text_udf`` would start one worker per column, and
    the executor would keep them all alive.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(func, texts.to_pylist())), arrow_type)

    return arrow_udf(apply, return_type)


def broadcast_per_worker[S, T](
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that caches ``factory(source)`` on each worker.

    ``source`` must be bounded in size.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_build


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    A higher-order function would otherwise recompute it for each element, or copy it if binary.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]
