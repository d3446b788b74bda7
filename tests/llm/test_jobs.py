"""Test the corpus jobs on the sample tables against Python or SQL reference implementations."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from mixlens import cli
from mixlens.llm import jobs, jobs_sql, secret_scan
from tests.llm.test_chunk_dedup import reference_chunk_dedup
from tests.llm.test_decontamination import reference_decontamination
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_matches_sql, assert_rows_equal, read_rows


@pytest.fixture(scope="module")
def root(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="module")
def rows(root):
    return [row[:2] for row in read_rows(root, "documents")]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_dedup_chunks_matches_reference(spark, root, rows):
    assert_rows_equal(
        jobs.dedup_chunks(spark, root).select("doc_id", "text"),
        reference_chunk_dedup(rows),
    )


def test_scan_secrets_matches_reference(spark, root, rows):
    expected = []
    for doc_id, text in rows:
        secrets = secret_scan.secrets_in(text.encode())
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in secrets
        )
        expected.append(
            (doc_id, *counts, sha256_hex(serialised_spans), serialised_spans, 0)
        )
    assert_rows_equal(jobs.scan_secrets(spark, root), expected)


def test_dedup_lines_matches_reference(spark, root, rows):
    assert_rows_equal(
        jobs.dedup_lines(spark, root).select("doc_id", "text"),
        reference_line_dedup(rows),
    )


def test_dedup_substrings_matches_reference(spark, root, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(removed),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, removed, deduped_bytes in brute_force_dedup(rows, 200)
    ]
    assert_rows_equal(jobs.dedup_substrings(spark, root).drop("removed"), expected)


def test_find_contamination_matches_reference(spark, root, rows):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_decontamination(
            rows, read_rows(root, "benchmark")
        )
    ]
    assert_rows_equal(jobs.find_contamination(spark, root).drop("hits"), expected)


def test_score_toxicity_beats_majority_baseline_on_holdout(spark, data_folder):
    root = str(data_folder / "sf0.01")
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(root, "labels")}
    scored = jobs.score_toxicity(spark, root).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    holdout = [row for row in scored if row.held_out and row.doc_id in labels]
    accuracy = np.mean([row.predicted == labels[row.doc_id] for row in holdout])
    assert accuracy >= 0.9 and accuracy > np.mean(
        [labels[row.doc_id] == 0 for row in holdout]
    )


def test_group_near_duplicates_matches_sql(spark, data_folder):
    root = str(data_folder / "sf0.01")
    assert_matches_sql(
        jobs.group_near_duplicates(spark, root), root, jobs_sql.NEAR_DUPLICATE_GROUPS
    )


def test_pack_documents_matches_reference(spark, root, rows):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert_rows_equal(
        jobs.pack_documents(spark, root).drop("sequence_id", "offset"), expected
    )


def test_judge_urls_parses_and_classifies_every_page(spark, root):
    results_by_page = {
        row.page_id: row for row in jobs.judge_urls(spark, root).collect()
    }
    pages = read_rows(root, "pages")
    assert len(results_by_page) == len(pages)
    for page_id, url, _ in pages:
        assert (
            f"://{results_by_page[page_id].host}{results_by_page[page_id].path}" in url
        )
    assert {row.verdict for row in results_by_page.values()} == {"allow", "block"}


def test_cli_writes_parquet_output(spark, root, rows, output):
    cli.main(["find_contamination", root, str(output), "--window-words", "5"], [jobs])
    assert spark.read.parquet(str(output / "find_contamination")).count() == len(rows)
