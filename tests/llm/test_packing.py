import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mixlens.llm import bin_patterns, packing, tokenizing
from mixlens.llm.jobs import default_tokenizer_path
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, random_text
from tests.support import assert_rows_equal

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(7, 16), max_size=10)


@cache
def fewest_bins(sizes, rooms=()):
    """Return the optimal bin count by exhaustive search."""
    if not sizes:
        return len(rooms)
    choices = [(*rooms, CAPACITY - sizes[0])]
    choices += [
        (*rooms[:i], free - sizes[0], *rooms[i + 1 :]) for i, free in enumerate(rooms)
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(remaining)))
        for remaining in choices
        if min(remaining) >= 0
    )


def size_histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


@cache
def encoders(name):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(default_tokenizer_path()), name)
    )
    return tokenizer, tokenizing.CachingTokenizer(tokenizer.to_str())


@given(SIZES)
@settings(deadline=None, database=None, max_examples=500)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = bin_patterns.reduce_by_dominance(
        size_histogram(sizes), CAPACITY
    )
    remaining_sizes = tuple(np.repeat(range(CAPACITY + 1), remaining_counts).tolist())
    assert sum(pattern.bins for pattern in fixed_patterns) + fewest_bins(
        remaining_sizes
    ) == fewest_bins(tuple(sorted(sizes)))


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    rng, bins_saved = random.Random(0), 0
    for _ in range(3000):
        sizes = [rng.randint(6, 16) for _ in range(9)]
        baseline = bin_patterns.best_fit_decreasing(size_histogram(sizes), CAPACITY)
        planned = bin_patterns.plan_bins(Counter(sizes), CAPACITY)
        bins_saved += sum(pattern.bins for pattern in baseline) - sum(
            pattern.bins for pattern in planned
        )
    assert bins_saved > 0


@given(st.lists(st.integers(1, CAPACITY), max_size=12), st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=300)
def test_histogram_best_fit_matches_per_item_best_fit(sizes, repeats):
    free_space = []
    for size in sorted(sizes * repeats, reverse=True):
        if not any(free >= size for free in free_space):
            free_space.append(CAPACITY)
        free_space[
            free_space.index(min(free for free in free_space if free >= size))
        ] -= size
    patterns = bin_patterns.best_fit_decreasing(
        size_histogram(sizes * repeats), CAPACITY
    )
    assert sorted(free_space) == [
        pattern.room for pattern in patterns for _ in range(pattern.bins)
    ]


def test_plan_for_billions_of_items_is_compact_and_complete():
    rng = random.Random(1)
    histogram = {size: rng.randrange(1, 10**10 // size) for size in range(1, 2049)}
    patterns = bin_patterns.plan_bins(histogram, 2048)
    placed_counts = Counter()
    for free_space, contents, num_bins in patterns:
        assert 0 <= free_space == 2048 - sum(size * count for size, count in contents)
        for size, count in contents:
            placed_counts[size] += num_bins * count
    assert placed_counts == histogram and len(patterns) < 4 * 2048


TEXT_FRAGMENTS = [
    "it",
    "'s",
    "ΟΔΟΣ",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "~",
    "42",
    "́",
    "<|endoftext|>",
    "?!",
    "語",
]
TEXT_FRAGMENTS += ["Ünß", "µª", "<|", "'", "_."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(
    text=st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=500)
def test_word_caching_preserves_token_ids(name, text):
    tokenizer, encoder = encoders(name)
    assert encoder.by_words == name.startswith("word")
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    rows = [
        (i, "same text" if i % 3 else random_text(rng, rng.randrange(150)))
        for i in range(600)
    ]
    rows += [(600, "a " * 127), (601, "a " * 128), *EDGE_CASE_ROWS]
    pieces_df = tokenizing.tokenize_and_chunk(
        create_documents_df(spark, rows), default_tokenizer_path(), 128
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "'x' AS lane"), 128
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:3],
            np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
                : row.length
            ].tolist(),
        )
        for row in packed_df.collect()
    ]

    tokenizer, expected = Tokenizer.from_file(default_tokenizer_path()), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 128, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]
    assert_rows_equal(actual, expected)
    num_tokens = sum(len(ids) for *_, ids in expected)
    assert sum(map(len, sequences.values())) == 4 * num_tokens
    assert max(map(len, sequences.values())) == 512
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= num_tokens / 128 + 3
    )


def test_oversized_piece_raises(spark):
    with pytest.raises(Exception, match="not from 1 to 8"):
        packing.pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenizing.tokenize_and_chunk(
        create_documents_df(spark, []), default_tokenizer_path(), 128
    )
    assert_rows_equal(packing.pack_pieces(pieces_df, 128), [])
