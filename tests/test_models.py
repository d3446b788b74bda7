"""Test that the ML jobs recover the genre preferences built into a synthetic dataset."""

import random
from collections import defaultdict

import numpy as np
import pytest

from mixlens.jobs import graphs
from mixlens.operators import followed
from tests.support import make_entry_rows, create_table_df, write_tables

GENRES = ["folk", "jazz", "metal", "soul"]
TRACKS = [
    f"{genre}/{artist}/{song}"
    for genre in GENRES
    for artist in range(24)
    for song in range(2)
]


def get_genre(uri):
    return uri.split("/")[0]


def generate_synthetic_playlists():
    rng = random.Random(8)
    playlists = {}
    for pid in range(600):
        genre_tracks = [
            track for track in TRACKS if get_genre(track) == GENRES[pid % len(GENRES)]
        ]
        noise = [rng.choice(TRACKS)] if rng.random() < 0.2 else []
        playlists[pid] = (
            ["hit"] * rng.randrange(2)
            + noise
            + rng.sample(genre_tracks, rng.randint(5, 20))
        )
    edge_cases = {
        -1: [None],
        -2: ["alone"],
        -3: [TRACKS[0], TRACKS[-1]],
        -4: [TRACKS[0], None, TRACKS[-1]] * 3,
    }
    return playlists | edge_cases


PLAYLISTS = generate_synthetic_playlists()


def make_playlist_rows(held_out_followers=None):
    """Build playlist rows where jazz playlists and long ones are more likely to have followers."""
    rng = random.Random(9)
    rows = [(-1, None, 0), (-2, "", None), (-9, "no entries", 1), (-9, "renamed", 4)]
    for pid in range(600):
        genre = GENRES[pid % len(GENRES)]
        followers = 5 * (
            rng.random() < 0.5 * (genre == "jazz") + 0.4 * (len(PLAYLISTS[pid]) > 14)
        )
        if pid % 5 == 0 and held_out_followers is not None:
            followers = held_out_followers
        rows.append((pid, f"My {genre}!", followers))
    return rows


def write_input_tables(folder, **overrides):
    catalog = [
        (track, "", 200_000, track.rsplit("/", 1)[0], None, None)
        for track in [*TRACKS, "hit", "alone"]
    ]
    return write_tables(
        folder,
        tracks_in_playlist=make_entry_rows(PLAYLISTS),
        tracks=catalog,
        playlists=make_playlist_rows(**overrides),
    )


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("planted"))


def test_communities_match_genres(spark, root, caplog):
    rows = graphs.artist_communities(spark, root).collect()
    assert "have not settled" not in caplog.text
    communities = defaultdict(set)
    for row in rows:
        communities[get_genre(row.artist_uri)].add(row.community)
    assert all(len(labels) == 1 for labels in communities.values())
    assert len(set.union(*(communities[genre] for genre in GENRES))) == len(GENRES)
    assert ("alone", 1, "alone", 1) in rows


def test_community_detection_logs_non_convergence(spark, root, caplog):
    graphs.artist_communities(spark, root, max_iterations=1)
    assert "have not settled" in caplog.text


def test_features_include_tokens_from_every_playlist_name(spark):
    playlists = create_table_df(
        spark, "playlists", [(1, "Alpha", 1), (1, "Zulu time", 1)]
    )
    empty_tables = (
        create_table_df(spark, name, []) for name in ("tracks_in_playlist", "tracks")
    )
    features = followed.build_features(playlists, *empty_tables, 1 << 16).first()
    assert len(features.slots) == len(followed.NUMERIC_FEATURES) + 3
