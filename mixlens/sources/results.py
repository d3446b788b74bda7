"""Publish a job's results under its output root."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, regexp_replace

from mixlens.plans.staging import new_scratch_path, stage
from mixlens.sources import files
from mixlens.sources.csv_tables import write_csv

RESULT_FORMATS = ("csv", "text", "tuples", "parquet")


def resolve_output(
    spark: SparkSession, input_root: str, output_root: str | None
) -> str:
    """Return the given output root, or a new scratch path if none is given.

    The roots must not overlap: output could overwrite input, or be read as input by the next run.
    """
    if output_root is None:
        return new_scratch_path(spark, "output")
    outer_path, inner_path = sorted(
        files.join_path(files.qualify_path(spark, root), "")
        for root in (input_root, output_root)
    )
    if inner_path.startswith(outer_path):
        raise ValueError("The input root and the output root must be separate folders")
    return str(output_root)


def target_folder_name(target: str) -> str:
    """Return the URL-encoded folder name for a target track's data."""
    return f"to_{quote(target, safe='')}"


def require_absent(spark: SparkSession, paths: list[str]) -> None:
    """Fail before anything is written if any of the paths already exists."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"Output exists already: {', '.join(existing_paths)}")


def _check_format(result_format: str) -> None:
    if result_format not in RESULT_FORMATS:
        raise ValueError(
            f"result_format must be one of {RESULT_FORMATS}, not {result_format!r}"
        )


def write_result(df: DataFrame, path: str, result_format: str = "csv") -> None:
    """Write the DataFrame to the folder ``path``, overwriting its contents.

    ``csv`` is headerless. ``text`` joins each row's values with commas, unquoted, and replaces line
    breaks with spaces to keep each row on one line. ``tuples`` wraps that line in parentheses.
    All three write null as an empty value.
    """
    _check_format(result_format)
    if result_format == "csv":
        write_csv(df, path)
    elif result_format == "parquet":
        df.write.parquet(path, mode="overwrite", compression="zstd")
    else:
        values = [coalesce(col(name).cast("string"), lit("")) for name in df.columns]
        line = regexp_replace(concat_ws(",", *values), r"\r\n?|\n", " ")
        if result_format == "tuples":
            line = concat(lit("("), line, lit(")"))
        df.select(line).write.mode("overwrite").text(path)


def publish(df: DataFrame, path: str, result_format: str = "csv") -> DataFrame:
    """Compute the DataFrame once, write it to ``path``, and return it with its types preserved."""
    _check_format(result_format)
    if result_format == "parquet":
        write_result(df, path, result_format)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    staged_df = stage(df)
    write_result(staged_df, path, result_format)
    return staged_df
