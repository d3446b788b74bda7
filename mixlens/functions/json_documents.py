"""Parse JSON against a schema, with stricter validation than ``from_json`` alone."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, from_json, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from mixlens.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Field name used in the envelope. It is random so that input documents cannot spoof it.
_SENTINEL = f"seal{secrets.token_hex(12)}"


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Replace string types with variants, since Spark silently coerces 42 or {} to a string."""
    if isinstance(data_type, StructType):
        variant_schema = StructType()
        for field in data_type:
            variant_schema.add(
                field.name, _replace_strings_with_variants(field.dataType)
            )
        return variant_schema
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _string_type_check_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL predicate checking that each string field's variant is a string, null or absent."""
    if isinstance(data_type, StructType):
        checks = (
            _string_type_check_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " AND ".join(checks)
    if isinstance(data_type, ArrayType):
        check = _string_type_check_sql("element", data_type.elementType)
        return f"(forall({expr}, element -> {check}) IS NOT FALSE)"
    if isinstance(data_type, StringType):
        return f"({expr} IS NULL OR schema_of_variant({expr}) IN ('STRING', 'VOID'))"
    return "true"


def with_parsed_json(
    df: DataFrame, json_col: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``: null unless it is one object matching the schema.

    Fields may be missing or null, and unknown fields are ignored. The input is wrapped in an
    envelope because the parser would otherwise stop at the end of the first object and ignore
    trailing content. The envelope holds an array ending in a sentinel element, which goes missing
    if the input closes the array early.
    """
    element_schema = _replace_strings_with_variants(schema).add(
        _SENTINEL, BooleanType()
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("unreadable", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), json_col, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    document_sql, sentinel_sql = (
        f"get(_envelope.{_SENTINEL}, {index})" for index in (0, 1)
    )
    is_valid = F.expr(
        f"_envelope.unreadable IS NULL AND size(_envelope.{_SENTINEL}) = 2 AND {sentinel_sql}.{_SENTINEL}"
        f" AND {_string_type_check_sql(document_sql, schema)}"
    )
    parsed = F.expr(document_sql).dropFields(_SENTINEL).cast(schema)
    return (
        df.withColumn(
            "_envelope",
            evaluate_once(
                from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn(output_col, evaluate_once(when(is_valid, parsed)))
        .drop("_envelope")
    )
