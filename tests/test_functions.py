"""Tests for the column expressions. The malformed JSON is synthetic test data."""

import pyarrow as pa
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructType

from mixlens.functions import csv_fields, names
from mixlens.functions.draws import deterministic_uniform
from mixlens.functions.json_documents import with_parsed_json
from mixlens.functions.vectors import sparse_vector, sparse_dot_product
from mixlens.operators import run_logs


def create_lines_df(spark, values):
    return spark.createDataFrame(pa.table({"line": pa.array(values, pa.string())}))


def assert_expression_results(spark, expression, expected):
    assert (
        dict(
            create_lines_df(spark, list(expected)).select("line", expression).collect()
        )
        == expected
    )


def test_json_parsing_requires_single_object_matching_schema(spark):
    expected = {
        '{"name": "42", "size": 1, "other": [1]}': ("42", 1),
        ' {"name": null}\n': (None, None),
        '{"name": 42}': None,
        '{"name": true}': None,
        '{"name": ["a"]}': None,
        '{"size": "1"}': None,
        '{"size": 1.5}': None,
        '{"size": 2147483648}': None,
        '{"size": 1} {"size": 2}': None,
        '{"size": 1': None,
        '{"size": 1}],"x":[1': None,
        '{"size": 1},{}],"x":[1': None,
        '{"size": 1}],"closed":true} junk': None,
        '{"size": 1},{}]} junk': None,
        '[{"size": 1}]': None,
        "null": None,
        "": None,
    }
    schema = StructType.fromDDL("name string, size int")
    parsed = with_parsed_json(
        create_lines_df(spark, list(expected)), col("line"), schema, "document"
    )
    assert dict(parsed.collect()) == expected


def test_prefilter_keeps_event_names_with_unicode_escapes(spark):
    plain = '{"Event": "SparkListenerJobEnd"}'
    escaped = plain.replace("J", "\\u004a")
    task_event = plain.replace("Job", "Task")
    filtered = run_logs.prefilter_event_lines(
        create_lines_df(spark, [plain, escaped, task_event]), "Job"
    )
    assert [row.line for row in filtered.collect()] == [plain, escaped]


def test_is_integer_accepts_optional_sign_and_ascii_digits_within_range(spark):
    valid = dict.fromkeys(["7", "+7", "-007", " 7\t", "2147483647"], True)
    invalid = dict.fromkeys(
        ["", "+", "1.0", "1e3", '"7"', "7 7", "2147483648", "٧"], False
    )
    assert_expression_results(
        spark, csv_fields.is_integer(col("line"), IntegerType()), valid | invalid
    )


def test_normalize_playlist_name_ignores_case_padding_and_punctuation(spark):
    expected = {" Road-Trip!! 2 ": "road trip 2", "ÉTÉ": "été", "?!": "", None: None}
    assert_expression_results(spark, names.normalize_playlist_name("line"), expected)


def test_normalize_track_title_keeps_punctuation(spark):
    assert_expression_results(
        spark,
        names.normalize_track_title("line"),
        {"\tHey,  YOU!\n": "hey, you!", " ": ""},
    )


def test_sampling_is_uniform_and_depends_only_on_key_and_seed(spark):
    def sample_ids(num_partitions, seed):
        keys = spark.range(0, 10_000, 1, num_partitions)
        return {
            row.id
            for row in keys.filter(
                deterministic_uniform("id", seed=seed) < 0.1
            ).collect()
        }

    assert 900 < len(sample_ids(1, seed=0)) < 1100
    assert sample_ids(1, seed=0) == sample_ids(7, seed=0) != sample_ids(1, seed=1)


def test_sparse_vector_and_dot_product(spark):
    indices, values = lit([1, 3]), lit([2.0, 0.5])
    vector, dot_product = (
        spark.range(1)
        .select(
            sparse_vector(indices, values, 4),
            sparse_dot_product(indices, values, [9.0, 1.0, 9.0, 4.0]),
        )
        .first()
    )
    assert vector.toArray().tolist() == [0, 2, 0, 0.5]
    assert dot_product == 4
