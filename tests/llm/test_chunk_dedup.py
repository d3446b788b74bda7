import random
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mixlens.llm import chunk_dedup
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    distinct_sorted_by_doc_id,
    random_text,
)
from tests.support import assert_rows_equal


def split_into_chunks(text, radius=20):
    data = (text or "").encode()
    starts = chunk_dedup.find_chunk_starts(data, radius).tolist()
    return [data[start:end] for start, end in zip(starts, [*starts[1:], len(data)])]


def reference_chunk_dedup(rows):
    seen, deduped_texts = set(), {}
    for row in distinct_sorted_by_doc_id(rows):
        flagged_chunks = []
        for chunk in split_into_chunks(row[1]):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, key=lambda pair: pair[0])
        ]
        deduped_texts[row] = b"".join(
            run for is_duplicate, run in runs if not is_duplicate or len(run) < 96
        ).decode()
    return [(row[0], deduped_texts[row]) for row in rows]


def test_vectorised_gear_hash_matches_rolling_hash():
    data = random.Random(1).randbytes(200)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(chunk_dedup.GEAR[byte])) % 2**32
        expected.append(rolling_hash)
    assert chunk_dedup.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    st.text("ab é語\N{MULTIPLE MUSICAL NOTES}", max_size=80),
    st.integers(1, 30),
    st.integers(4, 20),
)
@settings(deadline=None, database=None)
def test_chunks_are_size_bounded_valid_utf8_and_reconstruct_text(text, repeats, radius):
    chunks = split_into_chunks(text * repeats, radius)
    assert "".join(chunk.decode() for chunk in chunks) == text * repeats
    assert all(0 < len(chunk) <= chunk_dedup.MAX_RADII * radius + 3 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(2), 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:5000]}!{text[5000:]}"))
        )
        <= 4
    )


def test_removes_only_duplicate_passages(spark):
    rng = random.Random(3)
    passages = [random_text(rng, 51) for _ in range(50)]
    rows = [
        (
            doc_id,
            f"{random_text(rng, rng.randrange(40))} {passages[doc_id % 50]} {random_text(rng, 9)}",
        )
        for doc_id in range(150)
    ]
    rows += [(200, rows[0][1]), (201, "é" * 5000), *EDGE_CASE_ROWS]
    actual = chunk_dedup.remove_repeated_chunks(
        create_documents_df(spark, rows)
    ).collect()
    assert_rows_equal([row[:2] for row in actual], reference_chunk_dedup(rows))
    assert {row.doc_id for row in actual if row.n_removed} == {
        *range(50, 150),
        200,
        201,
    }
    for row in actual:
        assert row.n_bytes - len(row.text.encode()) == row.n_removed
        assert row.n_removed == sum(end - start for start, end in row.removed)


def test_handles_empty_input(spark):
    assert_rows_equal(
        chunk_dedup.remove_repeated_chunks(create_documents_df(spark, [])), []
    )
