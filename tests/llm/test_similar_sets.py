import random

import pyarrow as pa
import pytest

from mixlens.llm import similar_sets, union_find
from mixlens.llm.similar_sets import JaccardVerifier
from tests.llm.texts import brute_force_connected_components, create_df
from tests.support import assert_rows_equal


def find_groups_in_single_bucket(spark, sets, threshold):
    sets_df = create_df(
        spark, enumerate(map(list, sets)), node=pa.int64(), text=pa.list_(pa.int64())
    )
    verifier = JaccardVerifier(threshold, lambda elements: elements)
    return similar_sets.find_similar_groups(
        sets_df.selectExpr("node", "0L AS bucket"), lambda _: sets_df, verifier
    )


def test_union_find_merges_long_shuffled_chains(spark):
    nodes = random.Random(1).sample(range(200), 200)
    chains = [nodes[:120], sorted(nodes[120:])]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(500, 500)]
    components_df = union_find.union_components(
        create_df(spark, edges * 2, node=pa.int64(), other=pa.int64())
    )
    assert_rows_equal(
        components_df,
        [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_single_bucket_groups_match_brute_force(spark, threshold):
    rng = random.Random(2)
    sets = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(30)]
    for _ in range(170):
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(60), rng.randint(1, 5))) or {0}
        )
    expected = [
        pair
        for pair in enumerate(brute_force_connected_components(sets, threshold))
        if pair[0] != pair[1]
    ]
    assert_rows_equal(find_groups_in_single_bucket(spark, sets, threshold), expected)


def test_large_bucket_of_variants_avoids_all_pairs_comparison(spark, monkeypatch):
    """Variants replace template elements with unique ones and stay similar up to 8 replacements."""
    rng, template = random.Random(3), range(100)
    sets = [set(template)]
    for node in range(1, 1500):
        replaced = rng.sample(template, 4 + node % 3 * 4)
        sets.append(
            set(template) - set(replaced)
            | {1000 * node + element for element in replaced}
        )
    original_fn = similar_sets._pairs_by_rare_differences
    pair_dfs = []

    def spy(*args):
        pair_dfs.append(original_fn(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(similar_sets, "_pairs_by_rare_differences", spy)
    components_df = find_groups_in_single_bucket(spark, sets, 0.85)
    assert_rows_equal(
        components_df, [(node, 0) for node in range(1, 1500) if node % 3 < 2]
    )
    assert pair_dfs[0].count() < len(sets)


def test_small_pivot_group_is_linked_without_exploding_differences(spark, monkeypatch):
    monkeypatch.setattr(
        similar_sets, "_shared_differences", lambda _: pytest.fail("unnested")
    )
    sets = [range(20), range(10, 30), range(11, 31), range(15, 35)]
    assert_rows_equal(find_groups_in_single_bucket(spark, sets, 0.85), [(2, 1)])


def count_join_output_rows(plan):
    """Return the total number of rows output by the joins in an executed plan."""
    output_rows = (
        plan.metrics().apply("numOutputRows").value()
        if "Join" in plan.nodeName()
        else 0
    )
    children = plan.children()
    return output_rows + sum(
        count_join_output_rows(children.apply(i)) for i in range(children.size())
    )


def test_changed_passage_is_joined_once_not_per_shingle(spark, monkeypatch, settings):
    """Each variant replaces three ten-element passages of the template with unique elements."""
    rng, template = random.Random(4), set(range(200))
    sets = [template]
    for node in range(1, 100):
        replaced = {
            10 * passage + i for passage in rng.sample(range(20), 3) for i in range(10)
        }
        sets.append(
            template - replaced | {1000 * node + element for element in replaced}
        )
    sets.append(sets[1] | {-1})
    original_fn = similar_sets._shared_differences
    difference_dfs = []

    def spy(members_df):
        difference_dfs.append(original_fn(members_df))
        return difference_dfs[-1]

    monkeypatch.setattr(similar_sets, "_shared_differences", spy)
    assert_rows_equal(find_groups_in_single_bucket(spark, sets, 0.85), [(100, 1)])
    settings({"spark.sql.adaptive.enabled": "false"})
    shared_differences_df = difference_dfs[0].select("*")
    shared_differences_df.collect()
    assert (
        0
        < count_join_output_rows(
            shared_differences_df._jdf.queryExecution().executedPlan()
        )
        <= 3 * len(sets)
    )


def test_variants_sharing_multiple_buckets_are_matched_once(spark, monkeypatch):
    """Sets share one large bucket and are in two smaller ones. The last four are only in a small one."""
    rng, template = random.Random(5), range(100)
    sets = [set(template)]
    for node in range(1, 200):
        replaced = rng.sample(template, 4 + node % 3 * 4)
        sets.append(
            set(template) - set(replaced)
            | {1000 * node + element for element in replaced}
        )
    sets[197] = sets[17] | {-1}
    sets += [sets[node] | {-node} for node in (8, 5, 14, 11)]
    bucket_rows = [
        (node, bucket) for node in range(200) for bucket in (-1, 4 + node // 40)
    ]
    bucket_rows += [(node, node % 4) for node in range(len(sets))]
    original_fn = similar_sets._pairs_by_rare_differences
    matched_nodes = []

    def spy(members_df, verifier):
        matched_nodes.extend(row.node for row in members_df.collect())
        return original_fn(members_df, verifier)

    monkeypatch.setattr(similar_sets, "_pairs_by_rare_differences", spy)
    sets_df = create_df(
        spark, enumerate(map(list, sets)), node=pa.int64(), text=pa.list_(pa.int64())
    )
    buckets_df = create_df(spark, bucket_rows, node=pa.int64(), bucket=pa.int64())
    components_df = similar_sets.find_similar_groups(
        buckets_df, lambda _: sets_df, JaccardVerifier(0.85, lambda text: text)
    )
    expected_roots = enumerate(brute_force_connected_components(sets, 0.85))
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected_roots if node != root]
    )
    assert sorted(matched_nodes) == list(range(1, 201))
