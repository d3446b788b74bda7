"""Tests for graph algorithms on topologies that need many iterations."""

import random

import pyarrow as pa

from mixlens.operators import graph
from mixlens.operators.cooccurrence import Links
from tests.support import assert_rows_equal


def pairs(spark, rows, columns=("item", "partner")):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=list(columns)))


def add_reverse_edges(edges):
    return [*edges, *((dst, src) for src, dst in edges)]


def test_connected_components_of_shuffled_chains_and_star(spark):
    nodes = random.Random(3).sample(range(1000), 200)
    chain = nodes[:150]
    short_chain = nodes[150:152]
    star = nodes[152:199]
    isolated = nodes[199:]
    edges = [
        *zip(chain, chain[1:]),
        tuple(short_chain),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    items = spark.createDataFrame(pa.table({"item": nodes}))
    assert_rows_equal(
        graph.connected_components(items, pairs(spark, add_reverse_edges(edges))),
        [
            (node, min(component), len(component))
            for component in (chain, short_chain, star, isolated)
            for node in component
        ],
    )


def test_finds_end_of_long_chain(spark):
    successors = [(node, node + 1) for node in range(100)] + [(100, 99)]
    assert_rows_equal(
        graph.find_chain_ends(pairs(spark, successors)),
        [(node, successor, 99, max(99 - node, 0)) for node, successor in successors],
    )


def test_breadth_first_search_on_cycle(spark):
    cycle = [(node, (node + 1) % 6) for node in range(6)]
    links = Links(pairs(spark, add_reverse_edges([*cycle, (8, 9)])))
    actual = graph.breadth_first_search(spark.range(1).toDF("item"), links)
    assert_rows_equal(
        actual, [(0, 0, None), (1, 1, 0), (5, 1, 0), (2, 2, 1), (4, 2, 5), (3, 3, 2)]
    )


def test_bipartite_core_prunes_dangling_chain(spark):
    core_edges = [(pid, item) for pid in (0, 1) for item in (0, 1)]
    chain_edges = [(pid, item) for pid in range(2, 6) for item in (pid - 1, pid)]
    core = graph.find_bipartite_core(
        pairs(spark, core_edges + chain_edges, ("pid", "item")), 2, 2
    )
    assert_rows_equal(core.select("pid", "item"), core_edges)
