import random

import numpy as np

from mixlens.llm import near_dedup, similar_sets
from mixlens.llm.near_dedup import NearDedupConfig
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    brute_force_connected_components,
    distinct_sorted_by_doc_id,
    random_words,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    originals = [random_words(rng, size) for size in (60, 150, 150, 400)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(240)
    ]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 16/19 falls just below it.
    for words in (random_words(rng, 24), random_words(rng, 23)):
        texts += [" ".join(words), " ".join(words[:-3])]
    texts += [
        "A  b",
        "a\tB\n",
        "b a",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "w " * 5,
        "w " * 90,
        "w " * 4,
    ]
    rows = [*enumerate(texts), (None, texts[0]), *EDGE_CASE_ROWS]

    sorted_rows = distinct_sorted_by_doc_id(rows)
    component_ids = brute_force_connected_components(
        [shingles(text) for _, text in sorted_rows], 0.85
    )
    representatives = {
        row: sorted_rows[index] for row, index in zip(sorted_rows, component_ids)
    }
    actual = near_dedup.find_near_duplicate_groups(
        create_documents_df(spark, rows), NearDedupConfig(0.85)
    )
    assert_rows_equal(
        actual,
        [
            (
                row[0],
                len(shingles(row[1])),
                representatives[row][0],
                representatives[row] == row,
            )
            for row in rows
        ],
    )


def test_half_key_collision_rate_matches_minhash_probability(spark):
    rng = random.Random(2)
    word_lists = [random_words(rng, 104) for _ in range(400)]
    rows = [
        (n, " ".join(words[:size]))
        for n, words in enumerate(word_lists)
        for size in (104, 84)
    ]
    signatures = near_dedup._compute_signatures(
        create_documents_df(spark, rows), NearDedupConfig()
    ).orderBy("doc_id")
    half_keys = np.array([row.halves for row in signatures.collect()])
    collisions = half_keys[::2] == half_keys[1::2]
    assert abs(collisions.mean() - 0.8**3) < 0.02
    assert (
        collisions[:, :12].any(axis=1) & collisions[:, 12:].any(axis=1)
    ).mean() >= 0.995


def test_keeps_one_row_per_group_and_preserves_columns(spark, capsys):
    docs = create_documents_df(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "c")]
    )
    deduped_docs = near_dedup.remove_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_docs.select("doc_id", "doc"),
        [(doc_id, "extra") for doc_id in (1, 3, 4, None)],
    )
    deduped_docs.explain()
    # Expect one shuffle for the texts and one for the keys of the retained rows.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_handles_empty_input(spark):
    assert_rows_equal(
        near_dedup.find_near_duplicate_groups(create_documents_df(spark, [])), []
    )


def test_shingles_both_texts_of_pair_in_one_python_worker(spark, monkeypatch, capsys):
    original_compare = similar_sets.JaccardVerifier.compare

    def compare_and_explain(*args):
        result = original_compare(*args)
        result.explain()
        return result

    monkeypatch.setattr(similar_sets.JaccardVerifier, "compare", compare_and_explain)
    text = " ".join(random_words(random.Random(3), 100))
    groups = near_dedup.find_near_duplicate_groups(
        create_documents_df(spark, [(1, text), (2, f"{text} more")])
    )
    assert_rows_equal(groups.select("doc_id", "component_id"), [(1, 1), (2, 1)])
    assert capsys.readouterr().out.count("EvalPython") == 1
