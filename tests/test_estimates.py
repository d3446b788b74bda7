"""Test the approximate jobs against exact results."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from mixlens.jobs import averages, playlists, quality, quality_sql, similarity
from mixlens.jobs.shared_sql import SHARED_PLAYLISTS_CTES, TRACK_ARTISTS_CTE
from mixlens.operators import copies, near_copies
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_entry_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(data_folder):
    return str(data_folder / "sf0.01")


def test_sampled_average_is_within_error_bound_and_deterministic(spark, sample):
    means = averages.playlist_artist_means(spark, sample).select("lookup_mean").dropna()
    values = [row.lookup_mean for row in means.collect()]
    sample_size, estimate = averages.approx_avg_tracks_per_artist(spark, sample).first()
    assert abs(sample_size - len(values) / 10) <= 1 + 1.5 * math.sqrt(len(values))
    standard_error = statistics.pstdev(values) / math.sqrt(sample_size)
    assert abs(estimate - statistics.mean(values)) <= 5 * standard_error
    assert_rows_equal(
        averages.approx_avg_tracks_per_artist(spark, sample), [(sample_size, estimate)]
    )


def test_approx_artist_reach_is_within_tolerance(spark, odd_root):
    _, exact = run_sql(
        odd_root,
        f"""WITH {TRACK_ARTISTS_CTE}
        SELECT artist_uri, count(DISTINCT pid) FROM (
            SELECT artist_uri, pid FROM tracks_in_playlist JOIN track_artists USING (track_uri)
            UNION SELECT unnest(tracks).artist_uri, pid FROM playlist_updates
        ) WHERE artist_uri IS NOT NULL GROUP BY artist_uri""",
    )
    estimates = dict(playlists.approx_artist_reach(spark, odd_root).collect())
    assert estimates == pytest.approx(dict(exact), rel=0.05, abs=1)


def test_approx_quantiles_are_within_rank_error(spark, odd_root):
    _, rows = run_sql(
        odd_root,
        """SELECT 'length', count(*) FROM tracks_in_playlist GROUP BY pid
        UNION ALL SELECT 'followers', max(num_followers) FROM playlists
            WHERE num_followers IS NOT NULL GROUP BY pid
        UNION ALL SELECT 'popularity', count(DISTINCT pid) FROM tracks_in_playlist
            WHERE track_uri IS NOT NULL GROUP BY track_uri""",
    )
    quantiles = playlists.approx_playlist_quantiles(spark, odd_root).collect()
    assert len(quantiles) == 15
    for measure, percentile, population, estimate in quantiles:
        values = [value for name, value in rows if name == measure]
        assert population == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) / population
            <= percentile + 0.1
        )
        assert (
            100 * sum(value <= estimate for value in values) / population
            >= percentile - 0.1
        )


def test_frequent_pairs_are_exact(spark, odd_root):
    query = f"""WITH {SHARED_PLAYLISTS_CTES} SELECT track1, track2, shared AS estimate
        FROM shared_playlists WHERE track1 < track2 AND shared >= 20"""
    assert assert_matches_sql(
        similarity.approx_frequent_pairs(spark, odd_root), odd_root, query
    )


def test_frequent_pairs_are_exact_at_high_threshold(spark, tmp_path):
    rng, threshold = random.Random(4), 4000
    probs = dict(zip("abcdef", (0.9, 0.7, 0.5, 0.41, 0.23, 0.1)))
    tracks_by_pid = {
        pid: [name for name in probs if rng.random() < probs[name]]
        for pid in range(20_000)
    }
    root = write_tables(tmp_path, tracks_in_playlist=make_entry_rows(tracks_by_pid))
    actual = similarity.approx_frequent_pairs(
        spark, root, min_playlists=threshold
    ).collect()
    estimates = {(track1, track2): estimate for track1, track2, estimate in actual}
    exact = Counter(
        pair for tracks in tracks_by_pid.values() for pair in combinations(tracks, 2)
    )
    assert estimates == {
        pair: count for pair, count in exact.items() if count >= threshold
    }


def test_finds_top_partner_for_every_track(spark, odd_root):
    _, rows = run_sql(odd_root, f"WITH {SHARED_PLAYLISTS_CTES} FROM ranked_partners")
    actual = similarity.approx_most_similar_all_tracks(spark, odd_root)
    assert_rows_equal(actual, [row[:3] for row in rows if row[3] == 1])


def test_finds_top_partner_at_one_percent_cooccurrence(spark, tmp_path):
    """Each pair among 300 tracks co-occurs 4 times, plus 8 more for tracks 2n and 2n + 1."""
    names = [f"{i:03}" for i in range(300)]
    track_lists = [*combinations(names, 2)] * 4 + [*zip(names[::2], names[1::2])] * 8
    root = write_tables(
        tmp_path, tracks_in_playlist=make_entry_rows(dict(enumerate(track_lists)))
    )
    expected = [(name, names[i ^ 1], 12) for i, name in enumerate(names)]
    assert_rows_equal(similarity.approx_most_similar_all_tracks(spark, root), expected)


@pytest.fixture(scope="module")
def edited_copies(tmp_path_factory):
    """Write groups of near-duplicate playlists, plus edge cases.

    Each near-duplicate differs from its original by up to three tracks, and all share a hot track.
    """
    rng = random.Random(6)
    track_lists = [["x", None], ["x", "x"], [None], [None], list("abcd"), list("dcba")]
    for group_id in range(40):
        original = [f"{group_id}:{pos}" for pos in range(rng.randint(4, 25))] + ["hit"]
        for _ in range(5):
            track_lists.append(
                original[rng.randrange(3) :]
                + [f"new:{rng.random()}"] * rng.randrange(2)
            )
    rows = make_entry_rows(dict(enumerate(track_lists)))
    return write_tables(tmp_path_factory.mktemp("copies"), tracks_in_playlist=rows)


@pytest.mark.parametrize("small_bucket", [near_copies.SMALL_BUCKET, 1])
def test_similar_playlists_have_high_recall_and_no_false_positives(
    spark, edited_copies, monkeypatch, small_bucket
):
    monkeypatch.setattr(near_copies, "SMALL_BUCKET", small_bucket)
    exact = set(run_sql(edited_copies, quality_sql.ALL_SIMILAR_PLAYLISTS)[1])
    actual = [
        tuple(row)
        for row in quality.approx_similar_playlists(spark, edited_copies).collect()
    ]
    assert len(actual) == len(set(actual)) >= 0.95 * len(exact) > 100
    assert set(actual) <= exact
    assert all(jaccard < 1 for *_, jaccard in exact - set(actual))


def test_playlists_sharing_a_template_avoid_all_pairs_comparison(spark):
    """Each playlist adds 2 unique tracks to playlist 0's 8, so it is similar only to playlist 0."""
    members = (
        spark.range(3000)
        .selectExpr("id AS pid", "explode(sequence(0, if(id = 0, 7, 9))) AS place")
        .selectExpr("pid", "if(place < 8, place, 10 * pid + place) AS item")
    )
    pairs = near_copies.candidates(members, 0.8).collect()
    assert {first_pid for first_pid, _ in pairs} == {0}
    assert len(pairs) >= 0.95 * 2999


def test_colliding_fingerprints_never_merge_different_playlists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(copies, "FINGERPRINT", "min(0)")
    rows = make_entry_rows(dict(enumerate(["ab", "ac", "ba", "ca", "cd", "acc"])))
    root = write_tables(tmp_path, tracks_in_playlist=rows)
    duplicates = assert_matches_sql(
        quality.copied_playlists(spark, root), root, quality_sql.DUPLICATE_PLAYLISTS
    )
    assert len(duplicates) == 5


@pytest.mark.parametrize("threshold", [0.02, 0.3, 0.5, 0.8, 0.95, 1.0])
def test_band_layout_bounds_false_negative_rate(threshold):
    num_bands, rows_per_band = near_copies.choose_band_layout(threshold)
    assert (
        1 - threshold**rows_per_band
    ) ** num_bands <= near_copies.MAX_FALSE_NEGATIVE_RATE
