"""Jobs that read, clean and export the flat tables as CSV.

Raw files are parsed leniently: lines are split on unquoted commas, fields are trimmed, quote
characters are preserved and extra fields are ignored. Lines with too few fields or an invalid
integer are dropped; ``csv_rejected_lines`` reports the reason for each.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, when

from mixlens.operators import csv_lines, exports
from mixlens.plans.joins import tagged_union
from mixlens.plans.staging import run_concurrently, stage_with_metrics
from mixlens.schemas import CSV_HEADERS, FLAT_TABLES
from mixlens.sources.csv_tables import write_csv_table, write_lines_with_header
from mixlens.sources.files import join_path
from mixlens.sources.results import require_absent, resolve_output
from mixlens.sources.tables import read_csv_rows, read_table, write_tables

log = logging.getLogger(__name__)


def csv_scan_tracks(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the raw track files as typed rows, dropping malformed lines."""
    return read_csv_rows(spark, input_root, "tracks")


def csv_scan_playlists(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the raw playlist files as typed rows, dropping malformed lines."""
    return read_csv_rows(spark, input_root, "playlists")


def csv_scan_entries(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the raw playlist-entry files as typed rows, dropping malformed lines."""
    return read_csv_rows(spark, input_root, "tracks_in_playlist")


def csv_scan_artists(spark: SparkSession, input_root: str) -> DataFrame:
    """Read the raw artist files. With no integer column to validate, headers are read as data."""
    return read_csv_rows(spark, input_root, "artists")


def import_csv_tables(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Convert the four CSV tables to Parquet so downstream jobs can skip CSV parsing.

    Use the output root as the input root of those jobs. Returns the union of all four tables,
    tagged with table_name.
    """
    output = resolve_output(spark, input_root, output_root)
    tables = {name: read_csv_rows(spark, input_root, name) for name in FLAT_TABLES}
    return exports.union_flat_tables(write_tables(spark, output, tables))


def csv_rejected_lines(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the lines rejected by the typed scans to ``quarantine``, partitioned by table.

    Returns file_name, line_no, table_name, line and reason: ``short`` or ``bad_integer``.
    """
    path = join_path(resolve_output(spark, input_root, output_root), "quarantine")
    rejected = csv_lines.find_rejected_lines(read_table(spark, input_root, "csv_lines"))
    rejected.write.parquet(path, mode="overwrite", partitionBy="table_name")
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def compact_csv_batches(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compact each table's small files, copying lines verbatim except headers and empty lines.

    Each table is written as one file in ``compacted/table_name=<table>``. Tables exceeding Spark's
    advisory partition size are split into files of that size unless ``single_file`` is set. Fails
    if ``compacted`` exists. Returns table_name and line, read back from the output.
    """
    path = join_path(resolve_output(spark, input_root, output_root), "compacted")
    require_absent(spark, [path])
    lines = csv_lines.drop_headers(read_table(spark, input_root, "csv_lines"))
    rows = lines.filter(col("line") != "").select("table_name", "line")
    merged = (
        rows.repartition("table_name")
        if single_file
        else rows.hint("rebalance", "table_name")
    )
    # Sort lines starting with U+FEFF last: at the start of a file, readers treat it as a BOM.
    has_bom = col("line").startswith("\N{BYTE ORDER MARK}")
    merged.sortWithinPartitions("table_name", has_bom).write.partitionBy(
        "table_name"
    ).text(path)
    written = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    table_name = regexp_extract("_metadata.file_path", "table_name=([^/]+)/[^/]+$", 1)
    return written.select(table_name, "value").toDF(*rows.columns)


def csv_distinct_rows(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Deduplicate each table by row text and write it to ``<table>.csv`` with a header.

    Lines are split on every comma and truncated to the table's column count. Lines with too few
    fields are skipped and their count is logged. Large tables are written as multiple part files,
    each with a header, unless ``single_file`` is set. Returns table_name, row_text and ``copies``
    (the occurrence count).
    """
    output = resolve_output(spark, input_root, output_root)
    is_short = col("row_text").isNull()
    row_counts, metrics = stage_with_metrics(
        csv_lines.count_distinct_text_rows(read_table(spark, input_root, "csv_lines")),
        short=F.sum(when(is_short, col("copies"))),
    )
    if metrics["short"]:
        log.warning("%d short lines skipped", metrics["short"])
    rows = row_counts.filter(~is_short)

    def write_table(table: str) -> None:
        lines = rows.filter(col("table_name") == table).select("row_text")
        lines = lines.repartition(1) if single_file else lines.hint("rebalance")
        write_lines_with_header(
            lines, CSV_HEADERS[table], join_path(output, f"{table}.csv")
        )

    run_concurrently(spark, [partial(write_table, table) for table in CSV_HEADERS])
    return rows


def _export_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    output: str,
    single_file: bool,
    header: bool,
) -> DataFrame:
    def export_table(name: str) -> DataFrame:
        records = output_df = exports.build_export_records(tables[name], name)
        if single_file:
            output_df = records.repartition(1).sortWithinPartitions("record_no")
        write_csv_table(output_df, output, name, header=header)
        return records

    exported = run_concurrently(spark, [partial(export_table, name) for name in tables])
    return tagged_union(dict(zip(tables, exported)))


def export_sorted_by_pid(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    single_file: bool = False,
    header: bool = False,
) -> DataFrame:
    """Export playlists and entries as CSV, sorted by numeric playlist id.

    Each table overwrites the directory of the same name. Unless ``single_file`` is set, large
    tables are written in parallel as part files whose names preserve the sort order. Name fields
    are quoted as needed. Returns the exported rows with their table_name and record_no.
    """
    output = resolve_output(spark, input_root, output_root)
    table_names = ("playlists", "tracks_in_playlist")
    tables = {name: read_table(spark, input_root, name) for name in table_names}
    return _export_tables(spark, tables, output, single_file, header)


def export_sorted_by_name(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    single_file: bool = False,
    header: bool = False,
) -> DataFrame:
    """Export the distinct tracks and artists as CSV, sorted by name.

    Rows are deduplicated on all columns, so a URI with two names appears twice. The file layout
    and result format follow ``export_sorted_by_pid``.
    """
    output = resolve_output(spark, input_root, output_root)
    table_names = ("tracks", "artists")
    tables = {
        name: read_table(spark, input_root, name).distinct() for name in table_names
    }
    return _export_tables(spark, tables, output, single_file, header)
