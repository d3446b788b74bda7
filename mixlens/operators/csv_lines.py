"""Parse raw CSV lines into typed rows, rejected lines or normalized text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, get, size, when
from pyspark.sql.types import StringType, StructField

from mixlens.functions import csv_fields
from mixlens.functions.evaluation import evaluate_once
from mixlens.schemas import CSV_HEADERS, FLAT_TABLES


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = csv_fields.split_outside_quotes(col("line"))
    return lines.withColumn("fields", evaluate_once(fields))


def _cast_field(index: int, column: StructField) -> Column:
    field = get("fields", index)
    if isinstance(column.dataType, StringType):
        return csv_fields.trim_field(field).alias(column.name)
    return field.try_cast(column.dataType).alias(column.name)


def _rejection_reason(table: str) -> Column:
    """Return the reason a line fails the table's schema validation, or null if it is valid."""
    schema = FLAT_TABLES[table]
    reason = when(size("fields") < len(schema), "short")
    for index, column in enumerate(schema):
        if not isinstance(column.dataType, StringType):
            is_valid = csv_fields.is_integer(get("fields", index), column.dataType)
            reason = reason.when(~is_valid, "bad_integer")
    return reason


def _case_by_table(values: dict[str, Column | int]) -> Column:
    return coalesce(*(when(col("table_name") == name, values[name]) for name in values))


def parse_rows(lines: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``line`` by position into a flat table's schema, passing through the ``keep`` columns.

    Lines with too few fields or an invalid integer are dropped, which also removes most headers.
    """
    typed_cols = [
        _cast_field(index, column) for index, column in enumerate(FLAT_TABLES[table])
    ]
    return (
        _with_fields(lines)
        .filter(_rejection_reason(table).isNull())
        .select(*typed_cols, *keep)
    )


def find_rejected_lines(csv_lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``parse_rows`` drops, each with its rejection ``reason``."""
    reason = _case_by_table({table: _rejection_reason(table) for table in FLAT_TABLES})
    validated = _with_fields(csv_lines).select(
        *csv_lines.columns, reason.alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def drop_headers(csv_lines: DataFrame) -> DataFrame:
    """Drop each file's first line if it is the header of a flat table."""
    return csv_lines.filter(
        ~((col("line_no") == 1) & col("line").isin(*CSV_HEADERS.values()))
    )


def count_distinct_text_rows(csv_lines: DataFrame) -> DataFrame:
    """Count identical rows per table, compared as untyped text truncated to its column count.

    Returns table_name, row_text and copies. Lines with too few fields are counted under a null
    row_text.
    """
    num_columns = _case_by_table(
        {table: len(schema) for table, schema in FLAT_TABLES.items()}
    )
    fields = csv_fields.split_at_every_comma(col("line"))
    row_text = when(
        size(fields) >= num_columns, array_join(F.slice(fields, 1, num_columns), ",")
    )
    return (
        drop_headers(csv_lines)
        .filter(col("table_name").isin(*FLAT_TABLES))
        .groupBy("table_name", row_text.alias("row_text"))
        .agg(count("*").alias("copies"))
    )
