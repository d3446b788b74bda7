import random
import re

import pyarrow as pa
import pytest

from mixlens.llm import decontamination
from mixlens.llm.decontamination import OverlapConfig
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    create_df,
    random_words,
)
from tests.support import assert_rows_equal


def make_benchmark(spark, items):
    return create_df(spark, items, item_id=pa.int64(), text=pa.string())


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                item_key
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("max_window_bytes", [OverlapConfig.max_window_bytes, 4000])
def test_hits_match_brute_force_ngram_search(spark, max_window_bytes):
    rng = random.Random(1)
    sources = [random_words(rng, size) for size in (3, 9, 10, 11, 40, 80)]
    items = [*enumerate(map(" ".join, sources)), (10, " ".join(sources[4][5:20]))]
    items += [
        items[0],
        (11, None),
        (12, "?!"),
        (None, "日本語"),
        (13, "É"),
        (14, "la " * 12),
    ]
    rows = [
        (100, f"{LONG_TEXT} {items[2][1]}"),
        (101, "la " * 30),
        (102, "é"),
        *EDGE_CASE_ROWS,
    ]
    for doc_id in range(80):
        words = rng.choice(sources)[rng.randrange(2) : rng.randrange(5, 30)]
        excerpt = rng.choice([" ", ", ", "_\n"]).join(words).title()
        rows.append(
            (doc_id, random_text(rng, 5) + rng.choice([" ", " (", ""]) + excerpt)
        )

    config = OverlapConfig(max_window_bytes=max_window_bytes)
    actual = decontamination.find_benchmark_hits(
        create_documents_df(spark, rows), make_benchmark(spark, items), config
    )
    assert_rows_equal(
        actual.selectExpr(
            "doc_id", "n_words", "n_hit", "sort_array(array_distinct(hits.item_id))"
        ),
        reference_decontamination(rows, items),
    )


def test_question_and_answer_offsets_refer_to_original_text(spark):
    items = [("q1", "Which way is north?", "Up there")]
    benchmark = create_df(
        spark, items, item_id=pa.string(), question=pa.string(), answer=pa.string()
    )
    text = "\N{MULTIPLE MUSICAL NOTES} é -- WHICH way,  is\nnorth?! Well: up...there."
    config = OverlapConfig(window_words=3, text_columns=["question", "answer"])
    hits = (
        decontamination.find_benchmark_hits(
            create_documents_df(spark, [(1, text)]), benchmark, config
        )
        .first()
        .hits
    )
    assert [text[hit.start : hit.end] for hit in hits] == [
        "WHICH way,  is\nnorth",
        "up...there",
    ]


def test_removes_only_contaminated_rows(spark):
    docs = create_documents_df(spark, [(1, "It is Leaked."), *EDGE_CASE_ROWS])
    clean_docs = decontamination.without_contaminated(
        docs, make_benchmark(spark, [(1, "leaked")])
    )
    assert clean_docs.dtypes == docs.dtypes
    assert_rows_equal(clean_docs.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_benchmark_or_corpus(spark):
    actual = decontamination.find_benchmark_hits(
        create_documents_df(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert_rows_equal(actual, [(1, 2, 0, [])])
    assert_rows_equal(
        decontamination.find_benchmark_hits(
            create_documents_df(spark, []), make_benchmark(spark, [(1, "a")])
        ),
        [],
    )
