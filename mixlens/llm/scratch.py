"""Clean up intermediate data to limit an operator's peak disk usage to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mixlens.llm.documents import SLICE_BYTES
from mixlens.plans.staging import new_scratch_path, scratch_scope

_LOW_FOOTPRINT_CONF = {
    # Delete shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap Arrow batches: texts are large, and the JVM and Python worker each hold a batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` with ``lean_settings`` applied."""
    with scratch_scope(spark), lean_settings(spark):
        yield


def stage_with_cleanup(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the DataFrame returned by ``build_result`` and delete its intermediate staged data."""
    path = new_scratch_path(spark, "outcome")
    with working_scope(spark):
        result = build_result()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
