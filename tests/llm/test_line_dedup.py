import random

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit

from mixlens.llm import line_dedup, similar_sets
from mixlens.llm.line_dedup import LineDedupConfig
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    brute_force_connected_components,
    distinct_sorted_by_doc_id,
    random_text,
)
from tests.support import assert_rows_equal


def shingles(line):
    line = line.strip(line_dedup.WHITE_SPACE).lower()
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))} - {""}


def reference_line_dedup(rows):
    lines = [
        (row, line)
        for row in distinct_sorted_by_doc_id(rows)
        for line in (row[1] or "").split("\n")
    ]
    component_ids = brute_force_connected_components(
        [shingles(line) for _, line in lines], 0.8
    )
    deduped_lines = [
        pair for index, pair in enumerate(lines) if component_ids[index] == index
    ]
    return [
        (
            row[0],
            row[1]
            and "\n".join(
                line for source_row, line in deduped_lines if source_row == row
            ),
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def rows():
    """Build documents from chains of one-character line edits whose ends match only transitively."""
    rng = random.Random(1)
    lines = ["Menu", "MENU ", "menus", "", "  ", "Ünï 語", "\tünï 語\r"] * 3
    for _ in range(12):
        line = random_text(rng, 30)
        for _ in range(8):
            position = rng.randrange(len(line))
            line = f"{line[:position]}é{line[position + 1 :]}"
            lines += [line, random_text(rng, 10)]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    return [*rows, (40, rows[0][1]), *EDGE_CASE_ROWS]


def test_keeps_first_line_of_each_connected_component(spark, rows):
    actual = line_dedup.remove_similar_lines(create_documents_df(spark, rows)).collect()
    assert_rows_equal([row[:2] for row in actual], reference_line_dedup(rows))
    assert sum(row.n_removed for row in actual) > 12 * 7


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    rows = [
        (1, "one\n\ntwo"),
        (2, "One\n\n"),
        (3, "two\n\nthrée\nthrée"),
        (4, None),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", lit(None).cast("long")
    )
    deduped_docs = line_dedup.apply_line_dedup(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_docs.select("doc_id", "text", "n_chars", "line"),
        [(*rows[index], None, "extra") for index in (0, 3, 4)]
        + [(3, "\nthrée", 6, "extra")],
    )


def test_lsh_has_high_recall_at_threshold_without_python_udfs(spark, capsys):
    """Changing the middle character of an 80-character line gives a Jaccard similarity of 65/81."""
    rng = random.Random(2)
    lines = [f"{random_text(rng, 30)[:79]}." for _ in range(1000)]
    docs = create_documents_df(
        spark, enumerate(f"{line}\n{line[:40]}#{line[41:]}" for line in lines)
    )
    band_keys = line_dedup._compute_band_keys(
        line_dedup._get_distinct_lines(docs), LineDedupConfig()
    )
    buckets = (
        band_keys.select("node.doc.id", explode("buckets")).groupBy("id", "col").count()
    )
    assert buckets.filter("count = 2").select("id").distinct().count() >= 980
    band_keys.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_handles_empty_input(spark):
    assert_rows_equal(
        line_dedup.remove_similar_lines(create_documents_df(spark, [])), []
    )


def test_shared_buckets_are_not_recounted(spark, monkeypatch):
    monkeypatch.setattr(
        similar_sets, "shared_buckets", lambda _: pytest.fail("counted again")
    )
    line = random_text(random.Random(3), 30)
    whitespace = line_dedup.WHITE_SPACE
    rows = [(n, f"{line}{n}\n{whitespace}\n\N{NO-BREAK SPACE}") for n in (1, 2)]
    actual = line_dedup.remove_similar_lines(create_documents_df(spark, rows))
    assert_rows_equal(actual, [(*rows[0], 3, 0), (2, whitespace, 3, 2)])


def test_applies_rtrim_only_to_padded_lines(spark, capsys):
    paddings = [
        "",
        *line_dedup.WHITE_SPACE,
        line_dedup.WHITE_SPACE,
        "\N{NO-BREAK SPACE}",
    ]
    lines = [
        left + content + right
        for left in paddings
        for right in paddings
        for content in ("", "Ü \t語")
    ]
    text = col("text")
    actual = (
        create_documents_df(spark, enumerate(lines))
        .repartition(1)
        .select(
            text,
            line_dedup._normalise_line(text).alias("plain"),
            line_dedup._is_blank(text).alias("blank"),
        )
    )
    stripped = ((line, line.strip(line_dedup.WHITE_SPACE)) for line in lines)
    assert_rows_equal(
        actual, [(line, content.lower(), not content) for line, content in stripped]
    )
    actual.explain()
    plan = capsys.readouterr().out
    assert plan.count("trim(") == plan.count("ltrim(") + plan.count("THEN rtrim(") > 0


def test_stages_hashes_without_dictionary_encoding(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    observed_encodings = set()

    def write_and_record_encodings(writer, path):
        original_write(writer, path)
        for fragment in ds.dataset(path).get_fragments():
            names = {"buckets", "rank"}.intersection(fragment.physical_schema.names)
            for row_group in fragment.row_groups:
                columns = map(
                    row_group.metadata.column, range(row_group.metadata.num_columns)
                )
                has_dictionary = any(column.has_dictionary_page for column in columns)
                observed_encodings.update((name, has_dictionary) for name in names)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_encodings)
    line = random_text(random.Random(4), 30)
    docs = create_documents_df(spark, [(1, "\n".join(f"{line}{n}" for n in range(50)))])
    assert_rows_equal(line_dedup.remove_similar_lines(docs), [(1, f"{line}0", 50, 49)])
    assert observed_encodings == {("buckets", False), ("rank", False)}
