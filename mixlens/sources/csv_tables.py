"""Read and write CSV tables with lossless round trips."""

from pyspark.sql import DataFrame, SparkSession

from mixlens.schemas import CSV_HEADERS, FLAT_TABLES
from mixlens.sources import files

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader only distinguishes an empty field from an empty string if nullValue is non-empty.
# These two noncharacters are reserved by Unicode for such internal use.
_NULL_SENTINEL = chr(0xFDD0) + "null" + chr(0xFDD1)
# Marker files that tell readers which CSV format a table directory was written in.
_HEADERLESS = "_QUOTED_CSV"
_WITH_HEADER = "_QUOTED_CSV_WITH_HEADER"


def write_csv(
    rows: DataFrame, path: str, mode: str = "overwrite", header: bool = False
) -> None:
    """Write a directory of CSV part files whose filename order matches the row order."""
    rows.write.options(**_CSV_OPTIONS).csv(path, mode=mode, header=header)


def write_csv_table(
    rows: DataFrame,
    root: str,
    table: str,
    mode: str = "overwrite",
    header: bool = False,
) -> None:
    """Write a flat table to ``<root>/<table>``, where any job can read it as input."""
    spark = rows.sparkSession
    table_dir = files.join_path(root, table)
    renamed = rows.select(*FLAT_TABLES[table].names).toDF(
        *CSV_HEADERS[table].split(",")
    )
    write_csv(renamed, table_dir, mode, header)
    marker = files.join_path(table_dir, _WITH_HEADER if header else _HEADERLESS)
    if not files.exists(spark, marker):
        files.write_marker(spark, marker)


def is_csv_table(spark: SparkSession, root: str, table: str) -> bool:
    """Return whether the table was written by ``write_csv_table``."""
    markers = (
        files.join_path(root, table, name) for name in (_HEADERLESS, _WITH_HEADER)
    )
    return any(files.exists(spark, marker) for marker in markers)


def read_csv_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read back exactly the rows written by ``write_csv_table``, skipping any part file headers.

    The only exception is a leading U+FEFF in a headerless part file, treated as a byte order mark.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        files.join_path(root, table),
        FLAT_TABLES[table],
        header=files.exists(spark, files.join_path(root, table, _WITH_HEADER)),
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )


def write_lines_with_header(lines: DataFrame, header: str, path: str) -> None:
    """Overwrite ``path`` with a column of preformatted CSV lines, adding ``header`` to each part."""
    # Use a newline delimiter and no quote character so that lines are written verbatim.
    verbatim_options = {**_CSV_OPTIONS, "sep": "\n", "quote": "", "escapeQuotes": False}
    lines.toDF(header).write.options(**verbatim_options).csv(
        path, mode="overwrite", header=True
    )
