"""Locate a table under an input root and read it with its fixed schema.

``<root>/<name>.parquet``, a file or a folder, always takes precedence. Otherwise, flat tables are
read from a job's table store, falling back to CSV, and the three raw tables are read from their
source files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.streaming import DataStreamReader

from mixlens.operators.csv_lines import parse_rows
from mixlens.plans.staging import run_concurrently
from mixlens.schemas import FLAT_TABLES, TABLES
from mixlens.sources import csv_tables, files, raw_files
from mixlens.stores.table_store import read_committed

_RAW_READERS = {
    "slice_files": raw_files.slice_folder,
    "csv_lines": raw_files.csv_folder,
    "run_log_lines": raw_files.log_folder,
}
# Parsing JSON costs far more than shuffling it. A JSON table smaller than REPARTITION_BYTES per
# core would be read by only a few tasks, so it is first repartitioned across all cores.
_JSON_TABLES = ("slice_files", "run_log_lines")
REPARTITION_BYTES = 4 << 20
# Micro-batch size limit in bytes when processing a backlog, unless a file limit is given.
BATCH_BYTES = 64 << 30
# Subfolders of an output root that may hold flat table stores, in addition to the root itself.
STORE_FOLDERS = ("collection", "catalog", "tables")


def _parquet_path(root: str, name: str) -> str:
    return files.join_path(root, f"{name}.parquet")


def is_parquet_table(spark: SparkSession, root: str, name: str) -> bool:
    """Return whether the table exists as Parquet under ``root``."""
    return files.exists(spark, _parquet_path(root, name))


def _read_stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    for store_root in (
        *(files.join_path(root, folder) for folder in STORE_FOLDERS),
        root,
    ):
        if (
            df := read_committed(spark, store_root, name, FLAT_TABLES[name])
        ) is not None:
            return df
    return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES``."""
    path = _parquet_path(root, name)
    if files.exists(spark, path):
        df = spark.read.schema(TABLES[name]).parquet(path)
        num_cores = spark.sparkContext.defaultParallelism
        if (
            name in _JSON_TABLES
            and files.size_in_bytes(spark, path) < num_cores * REPARTITION_BYTES
        ):
            return df.repartition(num_cores)
        return df
    if name in _RAW_READERS:
        return _RAW_READERS[name](spark, root)
    if name in FLAT_TABLES:
        return read_csv_rows(spark, root, name)
    raise FileNotFoundError(f"No table {name} in {root}")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, root, name) for name in names]


def read_flat_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read all four flat tables into a dict keyed by table name."""
    return {name: read_table(spark, root, name) for name in FLAT_TABLES}


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    """Read playlist entries, the input to nearly every job: one row per track in a playlist."""
    return read_table(spark, root, "tracks_in_playlist")


def read_csv_rows(
    spark: SparkSession,
    root: str,
    table: str,
    ordered: bool = False,
    mentioning: str = "",
) -> DataFrame:
    """Read a flat table from its CSV files, or from their lines in ``csv_lines``.

    Tables written by this library, as CSV or to a store, round-trip exactly. Other CSV files are
    parsed leniently by ``csv_lines.parse_rows``. Files in other formats raise an error.

    Args:
        ordered: Add a ``line_order`` sort key that orders rows by file name and then by line. Rows
            from a store have no line order, so their values are used as the sort key.
        mentioning: Substring filter hint. Lines without this text may be skipped before parsing.
    """
    if is_parquet_table(spark, root, "csv_lines"):
        lines = read_table(spark, root, "csv_lines").filter(col("table_name") == table)
        sort_key = struct("file_name", "line_no")
    elif (df := _read_stored(spark, root, table)) is not None:
        return df.withColumn("line_order", struct("*")) if ordered else df
    elif csv_tables.is_csv_table(spark, root, table):
        df = csv_tables.read_csv_table(spark, root, table)
        sort_key = struct("_metadata.file_path", monotonically_increasing_id())
        return df.withColumn("line_order", sort_key) if ordered else df
    else:
        lines = raw_files.read_csv_table_lines(spark, root, table)
        sort_key = struct("file_name", "split", monotonically_increasing_id())
    if mentioning:
        lines = lines.filter(col("line").contains(mentioning))
    if ordered:
        return parse_rows(
            lines.withColumn("line_order", sort_key), table, keep=["line_order"]
        )
    return parse_rows(lines, table)


def write_tables(
    spark: SparkSession, root: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite Parquet tables under ``root``, making it a valid input root, and read them back."""
    writes = (
        partial(df.write.parquet, _parquet_path(root, name), mode="overwrite")
        for name, df in tables.items()
    )
    run_concurrently(spark, writes)
    return {name: read_table(spark, root, name) for name in tables}


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with bounded micro-batches that accepts late-arriving files."""
    batch_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(**batch_options, maxFileAge="36500d")


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream the files added to a Parquet table. A missing table is an error unless polling."""
    if not poll_seconds and not is_parquet_table(spark, root, name):
        raise FileNotFoundError(f"No table {name} in {root}")
    # A glob pattern lets the source path be either a single file or a folder.
    pattern = files.join_path(root, f"{{{name}.parquet}}")
    return stream_reader(spark, files_per_batch).schema(TABLES[name]).parquet(pattern)
