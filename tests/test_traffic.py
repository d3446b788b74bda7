"""Tests for the shuffle, sort and collect behavior of jobs, using synthetic playlists."""

import random

import pytest

from mixlens.operators import (
    audits,
    averages,
    communities,
    cooccurrence,
    itemsets,
    playlists,
    repairs,
    tastes,
)
from mixlens.operators.baskets import build_track_baskets
from mixlens.plans import joins, stripes
from mixlens.stores import pair_store
from mixlens.stores.table_store import TableStore
from tests.support import assert_rows_equal, make_entry_rows, create_table_df

_rng = random.Random(5)
PLAYLISTS = {
    pid: _rng.choices("abcdefghijklmnop", k=_rng.randint(1, 12))
    for pid in range(-2, 12)
}


@pytest.fixture
def entries(spark):
    return create_table_df(
        spark, "tracks_in_playlist", make_entry_rows(PLAYLISTS)
    ).coalesce(1)


@pytest.fixture
def tracks(spark):
    return create_table_df(
        spark, "tracks", [(uri, None, None, "artist", None, None) for uri in "abc"]
    )


@pytest.fixture
def large_catalog(monkeypatch, settings):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_final_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_high_dimensional_centroids_are_cross_joined_without_exchange(spark, capsys):
    features = spark.range(0, 30, 1, 1).selectExpr(
        "id AS pid",
        "1L AS distinct_artists",
        "array(int(id % 3 * 500000)) AS slots",
        "array(1F) AS shares",
    )
    clustered = tastes.cluster_playlists(features, 30, 5, 0)
    assert_rows_equal(clustered, [(pid, 1, pid % 3) for pid in range(30)])
    plan = get_final_plan(clustered, capsys)
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_unmatched_keys_are_found_without_join(spark, capsys):
    source_df, reference_df = (
        spark.sql(f"SELECT explode(array({values})) AS pid")
        for values in ("1, 2, 2, NULL", "1, 1, 3, NULL")
    )
    unmatched = audits.find_unmatched_keys(source_df, reference_df, "pid")
    assert "Join" not in get_final_plan(unmatched, capsys)
    assert_rows_equal(unmatched, [("2", 2)])


@pytest.mark.parametrize("item_cells", [2, 1000])
def test_stored_counts_and_deltas_are_merged_as_stripes(
    spark, output, monkeypatch, capsys, item_cells
):
    monkeypatch.setattr(pair_store, "MAX_SIFTING_ITEMS", 0)
    monkeypatch.setattr(stripes, "MAX_ITEM_CELLS", item_cells)
    store = pair_store.PairStore(spark, output)
    counts = spark.sql(
        "VALUES (1L, 2L, 300L), (1, 3, -1), (1, 4, 7), (2, 3, 1), (5, 6, 1)"
    )
    store.commit({"pair_counts": counts.toDF("item", "partner", "playlists")})
    deltas = spark.sql("VALUES (1L, 2L, -200L), (1, 3, 1), (2, 3, -1), (2, 4, 2)")
    changes = store._with_stored_counts(deltas.toDF("item", "partner", "difference"), 6)
    assert "Join" not in get_final_plan(changes, capsys).partition("MapInArrow")[0]
    assert_rows_equal(
        changes, [(1, 2, 300, 100), (1, 3, -1, 0), (2, 3, 1, 0), (2, 4, 0, 2)]
    )


def test_prunes_playlists_that_cannot_contain_candidate_triple(spark):
    items_by_pid = {1: [1, 2, 3, 8], 2: [1, 2, 3, 9], 3: [1, 2, 8, 9]}
    values_sql = ", ".join(
        f"({pid}L, {item}L)" for pid, items in items_by_pid.items() for item in items
    )
    members = spark.sql(f"VALUES {values_sql}").toDF("pid", "item")
    triples = spark.sql("SELECT 3L AS item0, 2L AS item1, 1L AS item2")
    candidates = itemsets._stage_candidate_members(members, triples).select(
        "pid", "item", "copies"
    )
    assert_rows_equal(candidates, [(1, item, 2) for item in (1, 2, 3)])


def test_item_id_round_trip_avoids_sort_merge_join(entries, large_catalog, capsys):
    baskets = build_track_baskets(entries)
    decoded = baskets.to_uris(baskets.members.select("pid", "item"), item="track_uri")
    assert "SortMergeJoin" not in get_final_plan(decoded, capsys)
    assert_rows_equal(
        decoded, {(pid, uri) for pid, uris in PLAYLISTS.items() for uri in uris}
    )


def test_tracks_below_min_overlap_are_pruned_before_pairing(spark):
    df = create_table_df(
        spark, "tracks_in_playlist", make_entry_rows({1: "abcc", 2: "abd"})
    )
    baskets = cooccurrence._with_measure_columns(
        build_track_baskets(df), ["jaccard"], 2
    )
    assert_rows_equal(baskets.members.select("popularity"), [(2,)] * 4)


def test_unordered_pairs_are_emitted_once(entries):
    pair_stripes, _ = cooccurrence._build_stripes(
        build_track_baskets(entries), once=True
    )
    pair_count = sum(
        len(set(uris)) * (len(set(uris)) - 1) // 2 for uris in PLAYLISTS.values()
    )
    cell_bytes = pair_stripes.cell_format.numpy_type.itemsize
    assert_rows_equal(
        pair_stripes.rows.selectExpr("sum(length(cells))"), [(pair_count * cell_bytes,)]
    )


def test_repair_entries_uses_shuffled_hash_join(
    entries, tracks, large_catalog, monkeypatch, capsys
):
    staged = []
    monkeypatch.setattr(repairs, "stage", lambda df: staged.append(df) or df)
    repairs.repair_entries(entries, tracks)
    assert "ShuffledHashJoin" in get_final_plan(staged[0], capsys)


def test_artist_reach_uses_shuffled_hash_joins(
    spark, entries, tracks, large_catalog, capsys
):
    playlists_df = create_table_df(
        spark, "playlists", [(pid, "", 1) for pid in PLAYLISTS]
    )
    plan = get_final_plan(
        playlists.compute_artist_reach(entries, tracks, playlists_df), capsys
    )
    assert plan.count("ShuffledHashJoin") == 3


@pytest.mark.parametrize("way", averages.CREDIT_STRATEGIES)
def test_credit_join_does_not_sort_entries(
    spark, entries, tracks, large_catalog, capsys, way
):
    credits = averages.CREDIT_STRATEGIES[way](
        tracks, create_table_df(spark, "artists", [("artist", None)])
    )
    average = averages.average_tracks_per_artist(entries, credits)
    downstream_plan, _ = get_final_plan(average, capsys).split("Coalesce")
    assert "ShuffledHashJoin" in downstream_plan and "Sort" not in downstream_plan
    counts = [
        count for uris in PLAYLISTS.values() if (count := sum(map(uris.count, "abc")))
    ]
    assert_rows_equal(average, [(sum(counts) / len(counts),)])


def test_large_graph_labels_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    plans = []
    stage_counted = communities.stage_counted

    def stage_counted_spy(df, *condition):
        plans.append(get_final_plan(df, capsys))
        return stage_counted(df, *condition)

    monkeypatch.setattr(communities, "stage_counted", stage_counted_spy)
    members = spark.range(0, 8, 1, 1).selectExpr("id DIV 2 AS pid", "id % 4 AS item")
    labelled = communities.propagate_labels(members, 5).select("item", "label")
    assert_rows_equal(labelled, [(0, 0), (1, 0), (2, 2), (3, 2)])
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_replacing_few_keys_does_not_shuffle_stored_table(
    spark, output, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    store = TableStore(
        spark, output, {"rows": "key long, load long"}, {"rows": ["key"]}
    )
    for key_count in (4, 2):
        columns = f"id % {key_count} AS key", "xxhash64(id) AS load"
        store.commit({"rows": spark.range(0, 20_000, 1, 1).selectExpr(*columns)})
    current_df = store.read("rows")
    assert "Exchange hashpartitioning" not in get_final_plan(current_df, capsys)
    assert_rows_equal(
        current_df.groupBy("key").count(),
        [(0, 10_000), (1, 10_000), (2, 5000), (3, 5000)],
    )
