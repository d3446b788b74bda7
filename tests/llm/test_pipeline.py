"""End-to-end pipeline tests on a corpus with one case per stage. The toxic words are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mixlens.llm.jobs import read_table
from mixlens.plans.staging import stage
from tests.llm.texts import CLASHING_COLUMNS, EDGE_CASE_ROWS, random_text, random_words
from tests.support import assert_rows_equal

TOXIC = range(0, 100, 5)
COPY = 100
REWRAPPED = 101
LEAKED = 102


def write_corpus(root, documents, labels=(), benchmark_items=()):
    tables = {
        "documents": (
            documents,
            {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "benchmark": (benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (rows, column_types) in tables.items():
        schema = pa.schema(column_types | dict.fromkeys(CLASHING_COLUMNS, pa.string()))
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), root / f"{name}.parquet")
    return str(root)


@pytest.fixture
def root(tmp_path):
    rng = random.Random(1)
    texts = [
        random_text(rng, 80) + " grümpf błarg" * (doc_id in TOXIC)
        for doc_id in range(100)
    ]
    question_words = random_words(rng, 20)
    texts += [
        texts[1],
        texts[2].replace(" ", "\n", 60),
        f"{random_text(rng, 80)} {' '.join(question_words[:10])}",
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(70)]
    return write_corpus(
        tmp_path,
        [*enumerate(texts), *EDGE_CASE_ROWS],
        labels,
        [(1, " ".join(question_words))],
    )


def test_each_stage_drops_only_expected_documents(spark, root):
    docs_df = read_table(spark, root, "documents")
    expected_dtypes = docs_df.dtypes
    remaining_ids = [row.doc_id for row in docs_df.collect()]
    *filters, (_, pack) = corpus_pipeline.STAGES
    # EDGE_CASE_ROWS contains one duplicate row, with doc_id -6.
    for (_, apply_filter), dropped_ids in zip(
        filters, [TOXIC, [COPY], [REWRAPPED, -6], [LEAKED]], strict=True
    ):
        docs_df = stage(apply_filter(spark, docs_df, root))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(remaining_ids))
    assert_rows_equal(
        pack(spark, docs_df, root).filter("piece = 0").select("doc_id"),
        zip(remaining_ids),
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert "sequence_id" in packed_df.columns
    assert_rows_equal(packed_df, [])


@pytest.mark.parametrize("name", ["toxicity", "decontamination"])
def test_stage_output_plan_has_no_python_udfs(spark, root, capsys, name):
    dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, root, "documents"), root
    ).explain()
    assert "EvalPython" not in capsys.readouterr().out
