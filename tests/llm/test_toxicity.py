"""Toxicity classifier tests. The insults are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from mixlens.llm import toxicity
from mixlens.llm.toxicity import TrainingConfig
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    random_words,
)
from tests.support import assert_rows_equal

INSULTS = ["grümpf", "błarg", "søddle", "wræck"]


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which every fifth document contains two insults."""
    rng = random.Random(1)
    vocabulary, rows = random_words(rng, 3000), []
    for doc_id in range(1000):
        words = rng.choices(vocabulary, k=rng.randint(5, 200))
        words += rng.sample(INSULTS, 2 * (doc_id % 5 == 0))
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Train a model on the first 600 documents, with some clean ones mislabelled as toxic."""
    noisy_labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 19 == 1)) for doc_id in range(600)
    ]
    edge_case_labels = [
        (0, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (-1, 0),
        (-6, 0),
        (5000, 1),
    ]
    return toxicity.fit(
        create_documents_df(spark, corpus + EDGE_CASE_ROWS),
        create_labels_df(spark, noisy_labels + edge_case_labels),
    )


def test_classifies_held_out_documents_despite_label_noise(spark, corpus, model):
    scored_rows = toxicity.with_scores(
        create_documents_df(spark, corpus[600:]), model
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(600, 1000, 5)
    )


def test_scores_full_text_and_keeps_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, [(1, f"{LONG_TEXT} {INSULTS[0].upper()}\n{INSULTS[1]}"), *EDGE_CASE_ROWS]
    )
    assert all(
        0 < row.score <= 1 for row in toxicity.with_scores(docs_df, model).collect()
    )
    filtered_df = toxicity.without_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_log_count_ratios_match_naive_bayes(spark):
    """The 3-grams are ' a ' (in 3 toxic texts), 'a a' (in 1) and ' b ' (in 2 clean ones)."""
    rows = [(1, b"a"), (1, b"A"), (1, b"a a"), (0, b"b"), (0, b"B")]
    examples_df = create_df(spark, rows, label=pa.int32(), data=pa.binary())
    config = TrainingConfig(range(3, 4))
    ratios = dict(
        zip(
            *toxicity._compute_log_count_ratios(
                examples_df, {"clean": 2, "toxic": 3}, config
            )
        )
    )
    (hash_a,), (hash_b,) = (toxicity.hash_ngrams(text, config) for text in (b"a", b"b"))
    assert ratios == pytest.approx(
        {hash_a: np.log((4 / 7) / (1 / 5)), hash_b: np.log((1 / 7) / (3 / 5))}
    )


def test_training_sample_respects_size_limit(spark, corpus):
    labels_df = create_labels_df(spark, [(doc_id, 0) for doc_id in range(1000)])
    assert (
        toxicity._sample_training_examples(
            create_documents_df(spark, corpus), labels_df, 50
        ).count()
        == 50
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_single_class_labels_give_constant_score(spark, known, score):
    docs_df = create_documents_df(spark, [(1, "text"), (2, None)])
    scored_df = toxicity.with_scores(
        docs_df, toxicity.fit(docs_df, create_labels_df(spark, known))
    )
    assert_rows_equal(scored_df.select("score"), [(score,)] * 2)


def test_empty_texts_score_base_rate_and_are_dropped_at_threshold(spark):
    docs_df = create_documents_df(spark, [(1, ""), (2, None)])
    assert_rows_equal(
        toxicity.without_toxic(
            docs_df, toxicity.fit(docs_df, create_labels_df(spark, [(1, 0), (2, 1)]))
        ),
        [],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert_rows_equal(toxicity.with_scores(create_documents_df(spark, []), model), [])
