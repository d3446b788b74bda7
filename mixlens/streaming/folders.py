"""Stream slices and event logs from Parquet tables, falling back to directories of raw files.

Spark's file source reads each file only once and skips empty and hidden files. Input it would miss
is written to a spool directory next to the checkpoint, which the stream then reads exactly once.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mixlens.plans.staging import scratch_scope, stage_counted
from mixlens.schemas import TABLES
from mixlens.sources import files, raw_files
from mixlens.sources.tables import is_parquet_table, stream_reader, stream_table
from mixlens.stores.table_store import TableStore
from mixlens.streaming.batches import drain

BatchHandler = Callable[[DataFrame, int], None]

# Default limit on raw log files per micro-batch. Their paths are collected to the driver.
LOGS_PER_BATCH = 10_000


def _has_raw_files(
    spark: SparkSession, root: str, table: str, poll_seconds: int | None
) -> bool:
    """Return whether ``root`` contains raw files. When polling, block until it is non-empty."""
    while poll_seconds and not files.any_match(spark, root, "*"):
        time.sleep(poll_seconds)
    if not files.exists(spark, root):
        raise FileNotFoundError(f"No folder {root}")
    if is_parquet_table(spark, root, table):
        return False
    # A root with other Parquet tables is not a raw file directory; it is just missing this table.
    return not any(is_parquet_table(spark, root, other_table) for other_table in TABLES)


def _spool_path(store: TableStore) -> str:
    return files.join_path(store.root, "spool")


def _spool_new_rows(
    store: TableStore,
    df: DataFrame | None,
    keys: list[str],
    max_records_per_file: int = 0,
) -> None:
    """Append the rows whose keys are not already in the spool."""
    if df is None:
        return
    if files.exists(store.spark, _spool_path(store)):
        spooled_df = store.spark.read.schema(df.schema).parquet(_spool_path(store))
        df = df.join(spooled_df, keys, "left_anti")
    new_df, row_count = stage_counted(df.hint("rebalance"))
    if row_count:
        new_df.write.option("maxRecordsPerFile", max_records_per_file).parquet(
            _spool_path(store), mode="append"
        )


def _read_spool_stream(
    store: TableStore, schema: str, files_per_batch: int | None
) -> DataFrame:
    part_glob = files.join_path(files.literal(_spool_path(store)), "part-*")
    return stream_reader(store.spark, files_per_batch).schema(schema).parquet(part_glob)


def drain_slices(
    root: str,
    store: TableStore,
    process_batch: BatchHandler,
    files_per_batch: int | None,
    poll_seconds: int | None,
) -> None:
    """Run ``drain`` on the slices under ``root`` as ``slice_files`` rows, regardless of file name."""
    spark = store.spark
    if not _has_raw_files(spark, root, "slice_files", poll_seconds):
        table_stream = stream_table(
            spark, root, "slice_files", files_per_batch, poll_seconds
        )
        return drain(table_stream, store, process_batch, "append", poll_seconds)

    def spool_skipped_slices() -> None:
        with scratch_scope(spark):
            _spool_new_rows(
                store, raw_files.read_skipped_slices(spark, root), ["file_name"]
            )

    file_stream = raw_files.scan_slices(stream_reader(spark, files_per_batch), root)
    slice_stream = file_stream.unionByName(
        _read_spool_stream(store, TABLES["slice_files"], files_per_batch)
    )
    return drain(
        slice_stream, store, process_batch, "append", poll_seconds, spool_skipped_slices
    )


def drain_logs(
    root: str,
    store: TableStore,
    process_batch: BatchHandler,
    files_per_batch: int | None,
    poll_seconds: int | None,
) -> None:
    """Run ``drain`` on the event logs under ``root`` as (log_file, part, line_no, line) rows.

    A micro-batch contains each of its parts in full, and the handler must overwrite earlier data
    with the same part name. This supports in-progress raw logs, which are re-read when they grow.
    """
    spark = store.spark

    def process_lines(lines: DataFrame, batch_id: int) -> None:
        process_batch(lines.withColumn("part", lit(f"batch {batch_id}")), batch_id)

    if not _has_raw_files(spark, root, "run_log_lines", poll_seconds):
        table_stream = stream_table(
            spark, root, "run_log_lines", files_per_batch, poll_seconds
        )
        return drain(table_stream, store, process_lines, "append", poll_seconds)

    def spool_changed_logs() -> None:
        with scratch_scope(spark):
            log_files = raw_files.list_files(spark, root).select("path", "size")
            _spool_new_rows(
                store, log_files, log_files.columns, files_per_batch or LOGS_PER_BATCH
            )

    def process_logs(changed_files: DataFrame, batch_id: int) -> None:
        # Skip logs renamed since they were listed; they are picked up again under the new name.
        paths = [
            path
            for path in {row.path for row in changed_files.collect()}
            if files.exists(spark, path)
        ]
        if paths:
            process_batch(raw_files.log_folder(spark, root, paths), batch_id)
        else:
            store.commit({}, batch_id)

    change_stream = _read_spool_stream(store, "path string, size long", 1)
    return drain(
        change_stream, store, process_logs, "append", poll_seconds, spool_changed_logs
    )
