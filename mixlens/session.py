"""The Spark settings that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffle hash join if every catalog partition is below this size, to avoid sorting entries.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One megabyte holds many playlist entries, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Streams accept arbitrarily late data, so state grows with the key count and must spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build many small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session_builder(app_name: str = "mixlens") -> SparkSession.Builder:
    """Return a builder with the library's settings. The caller configures the master and memory."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
