"""Interrupting, restarting or rerunning a batch job must produce the same stored tables."""

import pytest

from mixlens.jobs import playlists, updates, updates_sql
from mixlens.operators import cooccurrence
from mixlens.stores import table_store
from mixlens.stores.pair_store import PairStore
from tests.odd_rows import make_timestamp, entry
from tests.support import (
    append_part_file,
    assert_matches_sql,
    assert_rows_equal,
    make_entry_rows,
    create_table_df,
    stopped_at,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("stoppable")


def test_reapplying_feed_is_idempotent(spark, odd_root, output):
    merged = updates.merge_catalog_updates(spark, odd_root, output)
    rerun = updates.merge_catalog_updates(spark, odd_root, output)
    assert_rows_equal(rerun, [(*row[:-1], False) for row in merged.collect()])

    updates.upsert_playlists(spark, odd_root, output)
    upserted = updates.upsert_playlists(spark, odd_root, output)
    assert_matches_sql(upserted, odd_root, updates_sql.UPSERTED_PLAYLISTS)

    reach = playlists.approx_artist_reach(spark, odd_root, output).collect()
    assert_rows_equal(playlists.approx_artist_reach(spark, odd_root, output), reach)


def test_pair_counts_update_incrementally_across_feeds(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(table_store, "COMPACT_EVERY", 3)
    root = write_tables(
        tmp_path / "input",
        tracks_in_playlist=make_entry_rows({1: "abc", 2: "ab"}),
        playlists=[],
    )

    def append_update(update_id, pid, tracks):
        append_part_file(
            root,
            "playlist_updates",
            [(update_id, pid, "", 0, make_timestamp(1), list(map(entry, tracks)))],
        )

    append_update(1, 1, "bcd")
    with stopped_at(output, "_commits/1"):
        updates.refresh_pair_counts(spark, root, output)
    assert_rows_equal(
        updates.refresh_pair_counts(spark, root, output),
        [("a", "b", 2, 1), ("a", "c", 1, 0), ("b", "d", 0, 1), ("c", "d", 0, 1)],
    )
    assert_rows_equal(updates.refresh_pair_counts(spark, root, output), [])
    # The new track A gets the highest item ID, but its URI sorts first.
    append_update(2, 2, "dA")
    changes = updates.refresh_pair_counts(spark, root, output)
    assert_rows_equal(changes, [("a", "b", 1, 0), ("A", "d", 0, 1)])

    expected = [("A", "d", 1), ("b", "c", 1), ("b", "d", 1), ("c", "d", 1)]
    assert_rows_equal(PairStore(spark, output / "cooccurrence").counts(), expected)
    compacted = spark.read.parquet(str(output / "cooccurrence/pair_counts/commit=3"))
    assert compacted.count() == len(expected)


def test_oversized_playlist_is_counted_without_storing_its_pairs(
    spark, output, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "TILE", 2)
    monkeypatch.setattr(cooccurrence, "GIANT_FACTOR", 1)
    store = PairStore(spark, str(output))
    store.start(
        create_table_df(
            spark, "tracks_in_playlist", make_entry_rows({1: "abc", 2: "ab"})
        )
    )
    assert store.read("pair_counts").count() == 1
    assert_rows_equal(store.counts(), [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)])

    shortened = create_table_df(
        spark, "playlist_updates", [(1, 1, "", 0, None, [entry("b"), entry("c")])]
    )
    assert_rows_equal(store.apply(shortened), [("a", "b", 2, 1), ("a", "c", 1, 0)])
    assert_rows_equal(store.counts(), [("a", "b", 1), ("b", "c", 1)])


def test_multi_table_commit_is_atomic(spark, output):
    def open_store():
        return table_store.TableStore(
            spark, str(output), {"left": "id long", "right": "id long"}
        )

    assert_rows_equal(open_store().read("left"), [])
    open_store().commit({"left": spark.range(1), "right": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
        open_store().commit({"left": spark.range(5), "right": failing_df})
    assert_rows_equal(open_store().read("left"), [(0,)])
    open_store().commit({"left": spark.range(7, 8), "right": spark.range(1)})
    assert_rows_equal(open_store().read("left"), [(0,), (7,)])
