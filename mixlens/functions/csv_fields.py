"""Lenient splitting of raw CSV lines. Quotes escape commas but are preserved in the values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)
from pyspark.sql.types import DataType

# A field consists of unquoted text and quoted spans. Possessive quantifiers keep the scan linear.
_FIELD_BODY = r'(?:[^,"]++|"[^"]*+")*+'
_FIELD = f"({_FIELD_BODY}),"
# If the line has an odd number of quotes, the first field also consumes all text up to the first.
_FIELD_AFTER_UNMATCHED_QUOTE = rf'((?:\A[^"]*+")?+{_FIELD_BODY}),'
# ASCII control characters 0x00-0x1F and space.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def _strip_trailing_commas(line: Column) -> Column:
    return rtrim(line, lit(","))


def split_at_every_comma(line: Column) -> Column:
    """Split at every comma, ignoring quotes; drop trailing empty fields."""
    return split(_strip_trailing_commas(line), ",")


def split_outside_quotes(line: Column) -> Column:
    """Split at each comma with an even number of quotes after it; drop trailing empty fields."""
    terminated_line = concat(_strip_trailing_commas(line), lit(","))
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return (
        when(~line.contains('"'), split_at_every_comma(line))
        .when(quote_count % 2 == 0, regexp_extract_all(terminated_line, lit(_FIELD)))
        .otherwise(
            regexp_extract_all(terminated_line, lit(_FIELD_AFTER_UNMATCHED_QUOTE))
        )
    )


def trim_field(field: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(field, lit(_TRIM_CHARS))


def is_integer(field: Column, data_type: DataType) -> Column:
    """Check that the trimmed field is an optionally signed ASCII integer fitting ``data_type``."""
    matches_pattern = field.rlike(r"\A[\x00-\x20]*+[+-]?+[0-9]++[\x00-\x20]*+\z")
    return matches_pattern & field.try_cast(data_type).isNotNull()
