"""Tests for the core analyses on a dataset small enough to verify by hand."""

import pytest

from mixlens.operators import averages, run_logs, target
from tests.odd_rows import end, make_listener_event, start, make_task_end_event
from tests.support import assert_rows_equal, make_entry_rows, create_table_df

PLAYLISTS = {
    1: ["t1", "t1", "t1", "t2", "t2"],
    2: ["t1", "t3", "t3", "t3", "t4"],
    3: ["t1", "t4", "t5"],
    4: ["t6", "t9", "t9"],
}
# Track t9 and artist a9 are missing from the catalog.
ARTIST_BY_TRACK = {
    "t1": "a1",
    "t2": "a1",
    "t3": "a2",
    "t4": "a3",
    "t5": "a9",
    "t6": "a9",
}
ARTISTS = [("a1", "A1"), ("a2", "A2"), ("a3", "A3")]


@pytest.fixture(scope="module")
def entries(spark):
    return create_table_df(spark, "tracks_in_playlist", make_entry_rows(PLAYLISTS))


@pytest.fixture(scope="module")
def tracks(spark):
    rows = [
        (track, track.upper(), 1, artist, None, None)
        for track, artist in ARTIST_BY_TRACK.items()
    ]
    return create_table_df(spark, "tracks", rows)


@pytest.mark.parametrize(
    ("way", "more_artists", "expected"),
    [
        ("join", [], 23 / 9),
        ("lookup", [], 23 / 9),
        ("join", [("a1", "Renamed")], 4.5),
        ("lookup", [("a1", "Renamed")], 23 / 9),
    ],
)
def test_duplicate_artist_key_affects_only_join_strategy(
    spark, entries, tracks, way, more_artists, expected
):
    credits = averages.CREDIT_STRATEGIES[way](
        tracks, create_table_df(spark, "artists", ARTISTS + more_artists)
    )
    assert_rows_equal(
        averages.average_tracks_per_artist(entries, credits), [(expected,)]
    )


@pytest.mark.parametrize(
    ("counting", "winner", "count"),
    [("pairs", "t2", 6), ("occurrences", "t3", 3), ("playlists", "t4", 2)],
)
def test_most_similar_track_depends_on_counting_mode(
    entries, tracks, counting, winner, count
):
    actual = target.find_most_similar_track(entries, tracks, "t1", counting)
    assert_rows_equal(actual, [("t1", "T1", winner, winner.upper(), count)])


def test_ties_are_broken_by_smallest_uri(entries, tracks):
    assert_rows_equal(
        target.find_most_similar_track(entries, tracks, "t5"),
        [("t5", "T5", "t1", "T1", 1)],
    )


@pytest.mark.parametrize("track", ["in no playlist", "t6", "t9", "it's quoted"])
def test_returns_empty_without_cooccurrence_or_catalog_match(entries, tracks, track):
    assert_rows_equal(target.find_most_similar_track(entries, tracks, track), [])


def test_run_totals(spark):
    lines = [
        start(0, 1000),
        start(1, 1200),
        make_task_end_event(0, 1, written=1572864),
        make_listener_event("TaskEnd"),
        end(0, 1750),
        "{",
    ]
    rows = [("busy", line_number, line) for line_number, line in enumerate(lines, 1)]
    events = run_logs.parse_events(
        create_table_df(
            spark,
            "run_log_lines",
            [*rows, ("idle", 1, make_listener_event("LogStart"))],
        )
    )
    totals = run_logs.aggregate_run_totals(run_logs.aggregate_job_totals(events))
    assert_rows_equal(totals, [("busy", 750, 2, 1.5, 2, 1), ("idle", 0, 0, 0.0, 0, 0)])
