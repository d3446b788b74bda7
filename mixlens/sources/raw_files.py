"""Read folders of raw JSON, CSV and log files into DataFrames with one row per file or line."""

from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from mixlens.plans.joins import lookup, union_all
from mixlens.plans.ranking import ROW_BITS
from mixlens.plans.staging import new_scratch_path, stage
from mixlens.schemas import FLAT_TABLES
from mixlens.sources import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_INFO_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ms": pa.int64(), "copy": pa.string()}
)
_MAX_FILE_BYTES = 1 << 56
# File names that Spark's readers skip as hidden or partially written.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"
_OTHER_FORMATS_GLOB = "*.{parquet,orc,avro,json,jsonl}"
# A rolling Spark event log is a folder of numbered parts and one status file.
_ROLLING_LOG_PATTERN = r"(eventlog_v2_[^/]+)/(?:events_(\d+)_|appstatus_)[^/]*$"
# Spark drops this suffix from a log's name when its application finishes.
_IN_PROGRESS_PATTERN = r"\.inprogress\z"


def _uri_to_path(uri_col: str = "_metadata.file_path") -> Column:
    """Decode a percent-encoded file URI into a path."""
    return url_decode(replace(col(uri_col), lit("+"), lit("%2B")))


def _relative_path(spark: SparkSession, root: str, path: Column | str) -> Column:
    """Return a file's path relative to ``root``."""
    depth = len([part for part in files.qualify_path(spark, root).split("/") if part])
    return regexp_replace(path, rf"\A(?:[^/]+/+){{1,{depth}}}", "").alias("file_name")


def _read_binary_files(
    reader: DataFrameReader | DataStreamReader, root: str, **options
) -> DataFrame:
    return reader.load(
        str(root),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        **options,
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List path, file_name and size of each file Spark finds under ``root``, without reading it."""
    files_df = _read_binary_files(spark.read, root)
    sizes = files_df.select(
        _relative_path(spark, root, _uri_to_path()), col("length").alias("size")
    )
    paths = files.list_input_uris(files_df).select(_uri_to_path("uri").alias("path"))
    listing = paths.select("path", _relative_path(spark, root, "path"))
    return (
        listing.join(sizes, "file_name", "left")
        .select("path", "file_name", "size")
        .fillna(0)
    )


def scan_slices(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """Read slices like ``slice_folder``, excluding those covered by ``read_skipped_slices``."""
    files_df = _read_binary_files(reader, root)
    return files_df.select(
        _relative_path(files_df.sparkSession, root, _uri_to_path()),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        col("content").cast("string").alias("body"),
    )


def _iter_hidden_files(spark: SparkSession, root: str) -> Iterator[files.FileInfo]:
    """Yield hidden files, globbing each folder level so that only matches reach Python."""
    for depth in count():
        prefix = "*/" * depth
        if not files.any_match(spark, root, f"{prefix}*"):
            return
        yield from files.iter_matching_files(spark, root, prefix + _HIDDEN_FILES_GLOB)


def read_skipped_slices(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the hidden and empty files that Spark's readers skip, or return None if there are none.

    Hidden files are read from copies with non-hidden names, which is only suitable for a few files.
    """
    listing = list_files(spark, root)
    empty_files = (
        files.get_file_info(spark, row.path)
        for row in listing.filter("size = 0").toLocalIterator()
    )
    skipped_files = sorted({*_iter_hidden_files(spark, root), *empty_files})
    if not skipped_files:
        return None
    scratch_path = new_scratch_path(spark, "overlooked")
    for index, file in enumerate(skipped_files):
        files.copy(spark, file.path, files.join_path(scratch_path, str(index)))
    metadata = [
        {**file._asdict(), "copy": str(index)}
        for index, file in enumerate(skipped_files)
    ]
    bodies = scan_slices(spark.read, scratch_path).selectExpr(
        "file_name AS copy", "body"
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(metadata, _FILE_INFO_SCHEMA))
        .join(bodies, "copy", "left")
        .select(
            _relative_path(spark, root, "path"),
            timestamp_millis("modified_ms").cast("timestamp_ntz").alias("arrived_at"),
            coalesce("body", lit("")).alias("body"),
        )
        # Avoid duplicates: Spark does read names like _a=b, which it treats as partitions.
        .join(listing.filter("size > 0"), "file_name", "left_anti")
    )


def slice_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per file under ``root``: file_name, arrived_at (modification time) and body."""
    scanned_df = scan_slices(spark.read, root)
    skipped_df = read_skipped_slices(spark, root)
    return scanned_df if skipped_df is None else scanned_df.unionByName(skipped_df)


def _read_text_lines(spark: SparkSession, root: str, *paths: str) -> DataFrame:
    """Read each line with its file_name and ``split``, the byte offset of its input split."""
    return spark.read.text(list(map(str, paths)), recursiveFileLookup=True).select(
        _relative_path(spark, root, _uri_to_path()),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 1, reading splits separately and combining only line counts."""
    indexed_df = stage(lines.withColumn("place", monotonically_increasing_id()))
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        indexed_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last"))
        .select("file_name", "split", (running_total - col("last")).alias("shift"))
    )
    joined_df = lookup(indexed_df, offsets, ["file_name", "split"])
    return joined_df.withColumn("line_no", col("place") + col("shift"))


def _find_csv_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    paths = (files.join_path(root, f"{table}.csv"), files.join_path(root, table))
    return [path for path in paths if files.exists(spark, path)]


def read_csv_table_lines(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read unnumbered lines from ``<root>/<table>.csv`` and the files in ``<root>/<table>``."""
    paths = _find_csv_paths(spark, root, table)
    if not paths:
        raise FileNotFoundError(f"No table {table} in {root}")
    for path in paths:
        non_csv_files = files.list_input_uris(
            _read_binary_files(spark.read, path, pathGlobFilter=_OTHER_FORMATS_GLOB)
        )
        if example := non_csv_files.first():
            raise ValueError(
                f"{path} is neither CSV nor a finished commit: it has {example.uri}"
            )
    return _read_text_lines(spark, root, *paths)


def csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all flat tables under ``root``: file_name, line_no, table_name and line."""
    existing_tables = [
        table for table in FLAT_TABLES if _find_csv_paths(spark, root, table)
    ]
    if not existing_tables:
        raise FileNotFoundError(f"No CSV tables in {root}")
    lines = union_all(
        read_csv_table_lines(spark, root, table).withColumn("table_name", lit(table))
        for table in existing_tables
    )
    return _with_line_numbers(lines).select(
        "file_name", "line_no", "table_name", "line"
    )


def log_folder(spark: SparkSession, root: str, paths: Sequence[str] = ()) -> DataFrame:
    """Read the event logs under ``root``, or only ``paths``: log_file, part, line_no and line.

    Each run has one plain or compressed file, or one rolling log folder. ``log_file`` identifies
    the run and ``part`` the file, both without the ``.inprogress`` suffix. Reports use line numbers
    only for ordering, so they increase by part, split and line but are not consecutive, which
    avoids a shuffle. Each file also gets one row with a null line, so empty logs are still listed.
    """
    lines = _read_text_lines(
        spark, root, *(map(files.literal, paths) if paths else [root])
    )
    final_name = regexp_replace("file_name", _IN_PROGRESS_PATTERN, "")
    name_cols = [
        regexp_replace(final_name, _ROLLING_LOG_PATTERN, "$1").alias("log_file"),
        final_name.alias("part"),
    ]
    part_number = coalesce(
        regexp_extract(final_name, _ROLLING_LOG_PATTERN, 2).try_cast("int"), lit(0)
    )
    row_index = monotonically_increasing_id() % (1 << ROW_BITS)
    base_line_no = (
        part_number.cast("decimal(38, 0)") * _MAX_FILE_BYTES + col("split")
    ) * (1 << ROW_BITS)
    log_lines = lines.select(
        *name_cols, (base_line_no + row_index).alias("line_no"), "line"
    )
    log_files = files.list_input_uris(lines).select(
        _relative_path(spark, root, _uri_to_path("uri"))
    )
    return union_all([log_lines, log_files.select(*name_cols)])
