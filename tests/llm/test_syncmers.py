import random
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mixlens.llm import syncmers
from mixlens.llm.syncmers import SMER_BYTES, KMER_BYTES
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, random_text, create_df
from tests.support import assert_rows_equal


def substrings(data, size):
    return [data[start : start + size] for start in range(len(data) - size + 1)]


def spark_xxhash64(data):
    return int.from_bytes(xxhash.xxh64_digest(data, 42), signed=True)


def test_anchors_are_closed_syncmers(spark, capsys):
    rng = random.Random(1)
    rows = [(size, random_text(rng, 40)[:size]) for size in range(20, 100)] + [
        (0, "ab" * 40),
        *EDGE_CASE_ROWS,
    ]
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    smer_rows = {
        (smer,) for _, data in encoded for smer in substrings(data, SMER_BYTES)
    }
    hashed_smers = (
        create_df(spark, smer_rows, part=pa.binary())
        .select("part", F.hash("part"))
        .toArrow()
    )
    hash_by_smer = dict(zip(*hashed_smers.to_pydict().values()))

    expected = []
    for doc_id, data in encoded:
        if len(data) < 2 * KMER_BYTES - SMER_BYTES:
            expected.append((doc_id, 0, spark_xxhash64(data)))
            continue
        positions = []
        for position, kmer in enumerate(substrings(data, KMER_BYTES)):
            hashes = [hash_by_smer[smer] for smer in substrings(kmer, SMER_BYTES)]
            if min(hashes) in (hashes[0], hashes[-1]):
                positions.append(position)
                expected.append((doc_id, position, spark_xxhash64(kmer)))
        assert (
            0
            < max(b - a for a, b in pairwise([-1, *positions]))
            <= KMER_BYTES - SMER_BYTES
        )
    anchors_df = syncmers.extract_anchors(create_documents_df(spark, rows))
    assert_rows_equal(anchors_df, expected)
    anchors_df.explain()
    assert not {"Exchange", "ArrowEvalPython"} & set(capsys.readouterr().out.split())


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (random_text(rng, 400) for _ in range(3))
    rows = [
        (1, text_a + text_b),
        (1, text_a + text_b),
        (2, text_a + text_b),
        (3, text_a + text_c),
        (4, text_c),
    ]
    fingerprints_df = syncmers.compute_fingerprints(
        create_documents_df(spark, [*rows, (5, ""), (None, None)])
    )
    reference = lit(fingerprints_df.filter("doc_id = 1").first().fingerprint)
    fingerprint = col("fingerprint")
    results = fingerprints_df.select(
        "doc_id",
        syncmers.jaccard_similarity(fingerprint, reference),
        syncmers.hash_fingerprint(fingerprint),
    ).collect()
    similarity, digest = ({row[0]: row[column] for row in results} for column in (1, 2))
    assert (
        similarity[2] == 1
        and 0.28 < similarity[3] < 0.38
        and similarity[4] == similarity[5] == 0
    )
    assert digest[1] == digest[2] != digest[3] and digest[5] == digest[None]


def test_locates_shared_passage_in_both_documents(spark):
    rng = random.Random(3)
    passage = random_text(rng, 200)[:600]
    rows = [
        (1, random_text(rng, 50)[:100] + passage),
        (2, random_text(rng, 99)[:250] + passage + "!"),
    ]
    pairs_df = create_df(
        spark, [(1, 2), (1, 2), (1, None)], doc_id=pa.int64(), other_id=pa.int64()
    )
    (alignment,) = syncmers.find_aligned_passages(
        syncmers.extract_anchors(create_documents_df(spark, rows)), pairs_df
    ).collect()
    assert (
        99 <= alignment.start < 115 and alignment.other_start == alignment.start + 150
    )
    assert 570 < alignment.length <= 601


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(syncmers.compute_fingerprints(create_documents_df(spark, [])), [])
