import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixlens.llm import suffix_dedup, suffix_sort
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, random_text
from tests.support import assert_rows_equal

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a" * 9, b"abab", b"\0", b"\xff"]), max_size=60
).map(b"".join)


def brute_force_dedup(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


@given(
    REPETITIVE_BYTES, st.integers(1, 40), st.sampled_from([suffix_sort.HASH_BASE, 1])
)
@settings(deadline=None, database=None, max_examples=400)
def test_suffix_array_is_sorted_despite_hash_collisions(data, depth, base):
    starts = np.arange(len(data) - depth + 1)
    order, equal_to_next = suffix_sort.suffix_array(data, starts, depth, base)
    windows = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(equal_to_next) == [
        i for i in range(len(order) - 1) if windows[i] == windows[i + 1]
    ]


@given(REPETITIVE_BYTES, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_prefix_hashes_give_correct_sort_order_and_lcp_lengths(data, depth):
    hashes = suffix_sort.PrefixHashes(data)
    order = positions = np.arange(len(data) - depth + 1)
    for level in range(len(order).bit_length()):
        order = suffix_sort._merge_sorted_runs(
            hashes, order, positions, 1 << level, depth
        )
    windows = [data[start : start + depth] for start in order]
    assert windows == sorted(windows)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])
    ]
    assert hashes.common_extension(order[:-1], order[1:], depth).tolist() == lcp_lengths


@pytest.mark.parametrize(
    ("length", "sort_bytes"), [(200, suffix_dedup.SORT_BYTES), (200, 900), (9, 40)]
)
def test_substring_dedup_matches_brute_force(spark, length, sort_bytes):
    rng = random.Random(1)
    passage = random_text(rng, 150)
    texts = ["a" * 200, "b" * 201, "ab " * 900, f"é{'語' * 90}é", f"©{'語' * 66}è"]
    for size in (199, 200, 201):
        texts += [
            f"{delimiter}{random_text(random.Random(size), 70)[:size]}{delimiter}"
            for delimiter in "<>"
        ]
    for _ in range(60):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.randrange(150, 450)]
        texts.append(
            "".join([*rng.choices("xy", k=6), excerpt, *rng.choices("xy", k=6)])
        )
    # Cover a string split across two documents and one that spans a block boundary in a long text.
    split_text = random_text(rng, 70)[:300]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        LONG_TEXT[suffix_dedup.BLOCK_WINDOWS - 99 :][:400],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    deduplicated_df = suffix_dedup.remove_repeated_substrings(
        create_documents_df(spark, rows), length, sort_bytes
    )
    actual = [
        (*row[:2], list(map(tuple, row.removed)), row.kept)
        for row in deduplicated_df.collect()
    ]
    assert_rows_equal(actual, brute_force_dedup(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        suffix_dedup.remove_repeated_substrings(create_documents_df(spark, [])), []
    )
