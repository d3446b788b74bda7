"""Tests for the results and physical plans of the scalable query utilities."""

import random
import statistics
from itertools import accumulate, combinations, product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from mixlens.operators import averages, graph, target
from mixlens.plans import joins, partitioning, ranking, staging, tiles
from mixlens.sources import files
from mixlens.sources.tables import read_tables
from tests.support import assert_rows_equal

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "50",
}


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_skew_join_applies_between_aggregations(spark, settings, capsys):
    settings(SKEW_SETTINGS)
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    dimension = spark.range(90_000).groupBy((col("id") % 90_000).alias("key")).count()
    joined = (
        joins.lookup(facts, dimension, "key")
        .groupBy("key")
        .agg(F.max("load"), F.sum("count"))
    )
    assert len(joined.collect()) == 60_001
    assert "skew=true" in get_query_plan(joined, capsys)


def test_lookup_never_broadcasts_fact_table(spark, capsys):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert "Broadcast" not in get_query_plan(
        joins.lookup(small_df, large_df, "id"), capsys
    )
    assert "Broadcast" in get_query_plan(joins.lookup(large_df, small_df, "id"), capsys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    facts = create_df(spark, key=["a", "a", "b", None], fact=range(4))
    dimension = create_df(spark, key=["a", "a", "c", None], detail=[1, None, 3, 4])
    actual = joins.lookup(facts, dimension, "key", how)
    expected = facts.join(dimension, "key", how)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.collect())


def test_lookup_matches_int_and_long_join_keys(spark):
    facts = spark.range(3).selectExpr("id * 4294967296 + 1 AS key")
    dimension = spark.range(2).selectExpr("int(id) AS key", "'found' AS value")
    assert_rows_equal(joins.lookup(facts, dimension, "key"), [(1, "found")])


def test_average_prunes_columns_and_avoids_python_udfs(
    spark, odd_root, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries, *catalog = read_tables(
        spark, odd_root, "tracks_in_playlist", "tracks", "artists"
    )
    average = averages.average_tracks_per_artist(
        entries, averages.lookup_credits(*catalog)
    )
    plan = get_query_plan(average, capsys)
    assert "ReadSchema: struct<pid:bigint,track_uri:string>" in plan
    assert "ReadSchema: struct<track_uri:string,artist_uri:string>" in plan
    assert not any(node in plan for node in ("Broadcast", "Python", "Cartesian"))


def test_most_similar_track_avoids_full_sort(spark, odd_root, capsys):
    tables = read_tables(spark, odd_root, "tracks_in_playlist", "tracks")
    plan = get_query_plan(target.find_most_similar_track(*tables, "odd:a"), capsys)
    assert "TakeOrderedAndProject" in plan and "Not(EqualTo(track_uri,odd:a))" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_row_number_spreads_ties_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = spark.range(0, 3000, 1, 8).selectExpr("if(id % 2 = 0, 1500, id) AS value")
    numbered_rows = (
        ranking.with_row_number(values, ["value"], "place")
        .select("*", spark_partition_id())
        .collect()
    )
    assert [row_number for _, row_number, _ in numbered_rows] == list(range(1, 3001))
    assert [value for value, _, _ in numbered_rows] == sorted(
        row.value for row in values.collect()
    )
    assert (
        len({partition for value, _, partition in numbered_rows if value == 1500}) > 2
    )


def test_running_totals_and_medians_across_blocks(spark):
    rng = random.Random(1)
    groups = {
        size: rng.sample(range(-300_000, 300_000), size) for size in (1, 2, 7, 60)
    }
    keys, values = zip(
        *((key, value) for key, group in groups.items() for value in group)
    )
    df = create_df(spark, key=keys, value=values)
    assert_rows_equal(
        ranking.with_running_total(df, ["key"], "value", col("value")),
        [
            (key, value, sum(group), total)
            for key, group in groups.items()
            for value, total in zip(sorted(group), accumulate(sorted(group)))
        ],
    )
    expected = [(key, float(statistics.median(group))) for key, group in groups.items()]
    assert_rows_equal(
        ranking.compute_group_medians(df.union(df), ["key"], "value", "median"),
        expected,
    )


def test_expand_links_between_tiled_groups(spark, monkeypatch):
    monkeypatch.setattr(tiles, "GROUP_TILE", 2)
    df = create_df(
        spark, group=[0] * 9 + [1] * 3, group_size=[9] * 9 + [3] * 3, pid=range(12)
    )
    links = create_df(
        spark, group1=[0, 1], group_size1=[9, 3], group2=[0, 0], group_size2=[9, 9]
    )
    expanded = tiles.expand_links(
        links, tiles.split_groups_into_tiles(df, ["group"], "pid")
    )
    assert_rows_equal(
        expanded, [*combinations(range(9), 2), *product(range(9), range(9, 12))]
    )


def test_explode_range_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "RANGE_CHUNK", 3)
    exploded = tiles.explode_range(
        create_df(spark, last=[1, 3, 4]), col("last"), "number"
    )
    assert_rows_equal(
        exploded, [(last, number + 1) for last in (1, 3, 4) for number in range(last)]
    )


def test_ordered_ids_increase_across_partitions_and_stay_bounded(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df, max_id = ranking.ordered_ids(spark.range(5000), [desc("id")], "item")
    items = [row.item for row in df.orderBy(desc("id")).collect()]
    assert items == sorted(set(items))
    assert items[-1] <= max_id < 10_000


@pytest.mark.parametrize(
    ("key", "moved"), [("id % 100", True), ("if(id % 3 = 0, 0, id)", False)]
)
def test_repartitions_by_key_unless_skewed(spark, monkeypatch, key, moved):
    monkeypatch.setattr(partitioning, "TASK_ROWS", (10_000, 10_000))
    df = spark.range(0, 90_000, 1, 8).selectExpr(f"{key} AS key")
    partitioned = partitioning.repartition_unless_skewed(
        df, "key", partitioning.measure_spread(df, "key")
    )
    key_partitions = (
        partitioned.select("key", spark_partition_id()).filter("key = 0").distinct()
    )
    assert (key_partitions.count() == 1) == moved


def test_task_count_scales_with_workload(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1000"})
    counts = [
        partitioning.task_count(spark, work, (10, 100))
        for work in (0, 25, 50_000, 500_000)
    ]
    assert counts == [1, 3, 1000, 5000]


def test_stage_writes_to_checkpoint_dir(spark):
    (staged_file,) = staging.stage(spark.range(0, 3, 1, 1)).inputFiles()
    assert staging.get_checkpoint_dir(spark).removeprefix("file:") in staged_file


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    outer_df = staging.stage(spark.range(3))
    with staging.scratch_scope(spark):
        (scoped_df,) = staging.run_concurrently(
            spark, [lambda: staging.stage(outer_df)]
        )
        part_files = scoped_df.inputFiles()
        assert scoped_df.count() == 3
    assert part_files and not any(files.exists(spark, path) for path in part_files)
    assert staging.stage(outer_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_visited_edges_are_pruned_in_batches(spark):
    edges = graph.UnvisitedEdges(
        spark.range(100).selectExpr("id DIV 10 AS pid", "id % 10 AS item")
    )
    edges.spend(create_df(spark, pid=[0]), 10)
    assert edges.size == 100
    edges.spend(create_df(spark, item=[0, 1]), 18)
    assert edges.size == edges.rows.count() == 72
