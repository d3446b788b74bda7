"""Tests for invariants across job results that hold for any input."""

import pytest

from mixlens.jobs import averages, csv_files, graphs, quality, similarity
from mixlens.operators.target import DEFAULT_TARGET
from mixlens.schemas import FLAT_TABLES
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def repaired_root(spark, odd_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("repaired"))
    quality.repair_collection(spark, odd_root, root)
    return root


def test_audits_pass_after_repair(spark, odd_root, repaired_root):
    for audit in (quality.catalog_key_conflicts, quality.playlist_position_audit):
        assert not audit(spark, odd_root).isEmpty()
        assert audit(spark, repaired_root).isEmpty()


def test_join_and_lookup_agree_once_keys_are_unique(spark, odd_root, repaired_root):
    def get_agreement_flags(root):
        return {
            row.agree for row in averages.playlist_artist_means(spark, root).collect()
        }

    assert get_agreement_flags(odd_root) == {True, False}
    assert get_agreement_flags(repaired_root) == {True}


@pytest.mark.parametrize(
    ("counting", "for_one_track"),
    [
        ("pairs", similarity.most_similar_track_pairs),
        ("occurrences", similarity.most_similar_track_occurrences),
        ("playlists", similarity.most_similar_track_playlists),
    ],
)
def test_single_track_job_matches_all_tracks_job(
    spark, odd_root, counting, for_one_track
):
    all_rows = similarity.most_similar_all_tracks(
        spark, odd_root, counting=counting
    ).collect()
    target_rows = [row for row in all_rows if row.track1 == DEFAULT_TARGET]
    assert target_rows
    assert_rows_equal(for_one_track(spark, odd_root), target_rows)


def test_each_csv_line_is_either_imported_or_rejected(spark, odd_root, odd_tables):
    line_count = sum(table in FLAT_TABLES for _, _, table, _ in odd_tables["csv_lines"])
    imported_count = csv_files.import_csv_tables(spark, odd_root).count()
    assert (
        imported_count + csv_files.csv_rejected_lines(spark, odd_root).count()
        == line_count
    )


@pytest.mark.parametrize("walk", [graphs.track_pagerank, graphs.target_random_walk])
def test_random_walk_scores_sum_to_one_with_custom_parameters(spark, odd_root, walk):
    scores = [
        row.score for row in walk(spark, odd_root, damping=0.5, iterations=2).collect()
    ]
    assert min(scores) > 0
    assert sum(scores) == pytest.approx(1)
