"""Tests for stored tables: contents across commits, use as job input, and update I/O cost."""

import random

import pyarrow.dataset as ds
import pytest

from mixlens.jobs import averages, maintenance, similarity, updates
from mixlens.plans import joins
from mixlens.sources.tables import read_entries
from mixlens.stores import table_store
from mixlens.stores.pair_store import PairStore
from mixlens.stores.table_store import TableStore, build_replacement_changes
from mixlens.streaming import arrivals
from tests.odd_rows import make_timestamp, entry, make_playlist, make_slice_json
from tests.support import (
    append_part_file,
    assert_rows_equal,
    make_entry_rows,
    read_part_lines,
    stopped_at,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("stoppable")

# Three entries by two artists.
MIXED_ARTIST_ENTRIES = [entry("a", "A"), entry("b", "A"), entry("c", "C")]


def write_input_tables(directory, *playlist_updates):
    return write_tables(
        directory,
        playlists=[(1, "Stored", 1), (2, "Other", 1)],
        tracks_in_playlist=make_entry_rows({1: "ab", 2: "aa"}),
        tracks=[(uri, "", 1, "A", "", "") for uri in "ab"],
        artists=[("A", "")],
        playlist_updates=playlist_updates,
    )


def count_commit_rows(store_dir, commit_id):
    return sum(
        ds.dataset(path).count_rows()
        for path in store_dir.glob(f"*/commit={commit_id}")
    )


def test_compaction_preserves_rows_for_all_table_types(spark, output, monkeypatch):
    monkeypatch.setattr(table_store, "COMPACT_EVERY", 2)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 1)
    rng, keyed, appended = random.Random(3), {}, []

    def open_store():
        schemas = dict.fromkeys(
            ["keyed", "appended", "replaced"], "id long, value long"
        )
        return TableStore(
            spark, str(output), schemas, {"keyed": ["id"], "replaced": []}
        )

    for commit_id in range(8):
        key, copies = rng.randrange(3), (commit_id + 2) % 3
        df = spark.range(copies).selectExpr(f"{key}L AS id", f"{commit_id}L AS value")
        changes = build_replacement_changes(spark.range(key, key + 1), df)
        open_store().commit({"keyed": changes, "appended": df, "replaced": df})
        keyed[key] = [(key, commit_id)] * copies
        appended += keyed[key]
        assert_rows_equal(open_store().read("keyed"), sum(keyed.values(), []))
        assert_rows_equal(open_store().read("appended"), appended)
        assert_rows_equal(open_store().read("replaced"), keyed[key])

    commit_dirs = {
        path.split("/")[-2] for path in open_store().read("appended").inputFiles()
    }
    assert commit_dirs == {"commit=4", "commit=6", "commit=7"}
    for count in (1, 2):
        expected = [row for key in range(count) for row in keyed.get(key, [])]
        assert_rows_equal(open_store().read("keyed", spark.range(count)), expected)
    with pytest.raises(ValueError, match="does not follow"):
        open_store().commit({}, 9)


@pytest.mark.parametrize("load", [arrivals.stream_slice_ingest])
def test_ingested_slices_are_readable_as_input(spark, tmp_path, output, load):
    files = [
        (
            "a.json",
            make_timestamp(20),
            make_slice_json(make_playlist(1, MIXED_ARTIST_ENTRIES)),
        )
    ]
    load(spark, write_tables(tmp_path / "input", slice_files=files), output)
    assert_rows_equal(averages.avg_tracks_per_artist_lookup(spark, output), [(1.5,)])


def test_updates_are_readable_only_after_commit(spark, tmp_path, output):
    root = write_input_tables(
        tmp_path / "input", (1, 1, "New", 1, make_timestamp(1), MIXED_ARTIST_ENTRIES)
    )
    updates.merge_catalog_updates(spark, root, output)
    with stopped_at(output, "collection/_commits/0"):
        updates.upsert_playlists(spark, root, output)
    with pytest.raises(ValueError, match="neither CSV nor a finished commit"):
        read_entries(spark, output / "collection")
    with stopped_at(output, "collection/_commits/1"):
        updates.upsert_playlists(spark, root, output)
    assert_rows_equal(averages.avg_tracks_per_artist_lookup(spark, output), [(2.0,)])
    updates.upsert_playlists(spark, root, output)
    assert_rows_equal(averages.avg_tracks_per_artist_lookup(spark, output), [(1.75,)])


def test_unsupported_input_format_raises(spark, tmp_path):
    spark.range(1).write.orc(str(tmp_path / "tracks_in_playlist"))
    with pytest.raises(ValueError, match="orc"):
        similarity.target_playlists(spark, tmp_path)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_feed_order_does_not_affect_tables(spark, tmp_path, output, order):
    feeds = [
        (7, 1, "Older", 1, make_timestamp(2), [entry("a"), entry("z")]),
        (3, 1, "Newer", 1, make_timestamp(20), MIXED_ARTIST_ENTRIES[1:]),
    ]
    for index in order:
        root = write_input_tables(tmp_path / f"feed{index}", feeds[index])
        upserted = updates.upsert_playlists(spark, root, output)
        updates.refresh_pair_counts(spark, root, output)
    playlist_df = upserted.filter("pid = 1").selectExpr(
        "coalesce(playlist_name, track_uri)"
    )
    assert_rows_equal(playlist_df, [("Newer",), ("b",), ("c",)])
    assert_rows_equal(
        PairStore(spark, output / "cooccurrence").counts(), [("b", "c", 1)]
    )


def test_single_playlist_update_reads_and_writes_only_affected_rows(
    spark, odd_tables, tmp_path, output, capsys
):
    tables = odd_tables | {
        "playlist_updates": [
            (1, -77, "New", 1, make_timestamp(1), MIXED_ARTIST_ENTRIES)
        ]
    }
    root = write_tables(tmp_path / "input", **tables)
    jobs = {
        "catalog": updates.merge_catalog_updates,
        "collection": updates.upsert_playlists,
        "cooccurrence": updates.refresh_pair_counts,
    }
    for subdir, job in jobs.items():
        job(spark, root, output)
        assert (
            count_commit_rows(output / subdir, 1)
            <= 12
            < 300
            < count_commit_rows(output / subdir, 0)
        )
    PairStore(spark, output / "cooccurrence").read(
        "entries", spark.range(2).toDF("pid")
    ).explain()
    assert "PushedFilters: [In(pid, [0,1])]" in capsys.readouterr().out


def test_late_arriving_update_corrects_history(spark, tmp_path, output):
    root = write_input_tables(
        tmp_path / "input", (1, 1, "", 1, make_timestamp(9), [entry("a")])
    )
    updates.playlist_track_history(spark, root, output)
    append_part_file(
        root, "playlist_updates", [(2, 1, "", 1, make_timestamp(3), [entry("b")])]
    )
    day_3 = make_timestamp(3).date()
    day_9 = make_timestamp(9).date()
    assert_rows_equal(
        updates.playlist_track_history(spark, root, output)
        .filter("pid = 1")
        .drop("pid"),
        [
            ("a", 0, 1, None, day_3),
            ("a", 2, None, day_9, None),
            ("b", 0, 2, None, day_9),
        ],
    )


def test_maintain_collection_handles_restarts_and_late_data(spark, tmp_path, output):
    root = write_input_tables(
        tmp_path / "input", (1, 1, "New", 1, make_timestamp(9), MIXED_ARTIST_ENTRIES)
    )
    # The truncated file is synthetic test data.
    files = [
        ("cut", make_timestamp(1), "{"),
        (
            "sound",
            make_timestamp(1),
            make_slice_json(make_playlist(3, [entry("a", "A")])),
        ),
    ]
    append_part_file(root, "slice_files", files)
    with stopped_at(output, "collection/_commits/1", once_written=True):
        maintenance.maintain_collection(spark, root, output, "a")
    assert_rows_equal(
        maintenance.maintain_collection(spark, root, output, "a"),
        [
            ("stored", 4, 2.0, "b", 1),
            ("ingested", 5, 5 / 3, "b", 1),
            ("updated", 6, 1.5, "b", 1),
        ],
    )
    assert read_part_lines(output / "refused_files") == ["cut,malformed"]
    assert read_part_lines(output / "results/to_a/stored/average") == ["2.0"]

    append_part_file(
        root, "playlist_updates", [(2, 1, "Older", 1, make_timestamp(2), [])]
    )
    append_part_file(
        root,
        "slice_files",
        [
            (
                "late",
                make_timestamp(1),
                make_slice_json(
                    make_playlist(1, MIXED_ARTIST_ENTRIES),
                    make_playlist(4, MIXED_ARTIST_ENTRIES),
                ),
            )
        ],
    )
    updated = maintenance.maintain_collection(spark, root, output, "a").filter(
        "stage = 'updated'"
    )
    assert_rows_equal(updated, [("updated", 9, 1.5, "b", 2)])
    assert read_entries(spark, output).count() == 9
