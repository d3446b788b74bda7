"""Test each skew strategy for long playlists and popular tracks against brute-force pair counts.

Size thresholds are lowered so that a few hundred rows exercise the code paths meant for billions.
"""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mixlens.operators import cooccurrence
from mixlens.operators.baskets import Baskets
from mixlens.operators.cooccurrence import MEASURES
from mixlens.operators.pair_changes import compute_pair_count_deltas
from mixlens.operators.target import COUNTING_METHODS
from mixlens.plans import stripes
from mixlens.plans.partitioning import measure_spread
from tests.support import assert_rows_equal

LAYOUTS = {
    "ordinary": {},
    "heavy items": {"MAX_ITEM_CELLS": 40},
    "tiled": {"TILE": 6, "GIANT_FACTOR": 100},
    "one giant": {"TILE": 6, "GIANT_FACTOR": 5},
    "three giants and heavy items": {
        "TILE": 6,
        "GIANT_FACTOR": 1,
        "MAX_ITEM_CELLS": 40,
    },
}


def generate_random_playlists():
    """Generate three overlapping oversized playlists and 40 short ones, 20 sharing a hot track."""
    rng = random.Random(5)
    playlists = [rng.choices(range(70), k=length) for length in (120, 70, 50)]
    for i in range(40):
        playlists.append(
            rng.choices(range(30, 80), k=rng.randint(1, 9)) + [7] * (i % 2)
        )
    return dict(enumerate(map(Counter, playlists)))


PLAYLISTS = generate_random_playlists()


def compute_expected_scores():
    scores = defaultdict(Counter)
    for counts in PLAYLISTS.values():
        for item, partner in permutations(counts, 2):
            scores[item, partner].update(
                pairs=counts[item] * counts[partner],
                occurrences=counts[partner],
                playlists=1,
            )
    support = Counter(item for counts in PLAYLISTS.values() for item in counts)
    for (item, partner), score in scores.items():
        score["jaccard"] = score["playlists"] / (
            support[item] + support[partner] - score["playlists"]
        )
    return scores


EXPECTED_SCORES = compute_expected_scores()


def best(measure, get_depth, min_shared=1):
    counting_method = "playlists" if measure == "jaccard" else measure
    partners = defaultdict(list)
    for (item, partner), score in EXPECTED_SCORES.items():
        if score[counting_method] >= min_shared:
            partners[item].append((-score[measure], partner, score[counting_method]))
    return [
        (measure, item, partner, count, float(-neg_score), rank)
        for item, candidates in partners.items()
        for rank, (neg_score, partner, count) in enumerate(
            sorted(candidates)[: get_depth(item)], 1
        )
    ]


def make_baskets(members):
    items = members.selectExpr("item", "string(item) AS uri").distinct()
    (max_item,) = items.agg(F.max("item")).first()
    entries = members.selectExpr("pid", "explode(sequence(1L, repeats))")
    return Baskets(members, items, max_item, measure_spread(entries, "pid"))


@pytest.fixture(params=LAYOUTS)
def baskets(request, spark, monkeypatch, settings):
    for name, value in LAYOUTS[request.param].items():
        monkeypatch.setattr(
            stripes if name == "MAX_ITEM_CELLS" else cooccurrence, name, value
        )
    monkeypatch.setattr(stripes, "TASK_CELLS", (1000, 100_000))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (pid, *member) for pid, counts in PLAYLISTS.items() for member in counts.items()
    ]
    members = pa.table(list(zip(*rows)), names=["pid", "item", "repeats"])
    return make_baskets(spark.createDataFrame(members))


def test_pair_counts_match_brute_force(baskets):
    expected = [
        (*pair, *(score[name] for name in COUNTING_METHODS))
        for pair, score in EXPECTED_SCORES.items()
    ]
    pair_lists = cooccurrence.build_pair_lists(baskets, COUNTING_METHODS)
    assert_rows_equal(cooccurrence.explode_pair_lists(pair_lists), expected)


def test_pairs_above_thresholds(baskets):
    expected = [
        (item, partner, score["playlists"])
        for (item, partner), score in EXPECTED_SCORES.items()
        if item < partner and score["playlists"] >= 3 and score["jaccard"] >= 0.25
    ]
    actual = cooccurrence.count_shared_playlists(
        baskets, min_shared=3, min_jaccard=0.25, once=True
    )
    assert_rows_equal(actual, expected)


def test_strong_links_expand_to_all_pairs_above_thresholds(baskets):
    min_shared, min_jaccard = 2, 0.3
    links = cooccurrence.find_strong_links(baskets, min_shared, min_jaccard)
    actual = set(map(tuple, links.pairs.collect()))
    if links.classes is not None:
        class_ids = dict(links.classes.collect())
        class_pairs = set(map(tuple, links.class_pairs.collect()))
        actual |= {
            (a, b)
            for a, b in permutations(class_ids, 2)
            if (class_ids[a], class_ids[b]) in class_pairs
        }
    assert actual == {
        pair
        for pair, score in EXPECTED_SCORES.items()
        if score["playlists"] >= min_shared and score["jaccard"] >= min_jaccard
    }


def test_counts_partners_that_recur_in_other_playlists(baskets):
    expected = [
        (
            pid,
            item,
            sum(
                EXPECTED_SCORES[item, partner]["playlists"] > 1
                for partner in set(counts) - {item}
            ),
        )
        for pid, counts in PLAYLISTS.items()
        for item in counts
    ]
    assert_rows_equal(cooccurrence.count_recurring_partners(baskets), expected)


def test_top_partners_with_per_item_depth(baskets):
    depth = expr("if(item = 3, 100, nullif(item % 4, 0))")
    expected = [
        row
        for measure in MEASURES
        for row in best(measure, lambda item: 100 if item == 3 else item % 4)
    ]
    assert_rows_equal(
        cooccurrence.find_top_partners(baskets, MEASURES, depth), expected
    )


def test_top_jaccard_partner_respects_min_shared(baskets):
    actual = cooccurrence.find_top_partners(baskets, ["jaccard"], 1, min_shared=2)
    assert_rows_equal(actual, best("jaccard", lambda item: 1, min_shared=2))


def test_oversized_playlist_avoids_pair_explosion(spark):
    """Enumerating all pairs of these 100,000 items would take ten billion cells."""
    oversized = spark.range(100_000).selectExpr(
        "0L AS pid", "id AS item", "1L AS repeats"
    )
    baskets = make_baskets(
        oversized.union(spark.range(500, 502).selectExpr("1L", "id", "1L"))
    )
    partner_counts = (
        cooccurrence.find_top_partners(baskets, ["pairs"], 1)
        .groupBy("partner", "count")
        .count()
    )
    assert_rows_equal(
        partner_counts, [(0, 1, 99_997), (1, 1, 1), (500, 2, 1), (501, 2, 1)]
    )


def test_twenty_oversized_playlists_avoid_pair_explosion(spark):
    """Playlist n has 30,000 items starting at 1,000 * n, so all contain items 19,000 to 29,999."""
    oversized = spark.range(600_000).selectExpr(
        "id DIV 30000 AS pid",
        "id DIV 30000 * 1000 + id % 30000 AS item",
        "1L AS repeats",
    )
    baskets = make_baskets(oversized).staged()
    assert len(cooccurrence.find_oversized_playlists(baskets)) == 20
    top_partners = cooccurrence.find_top_partners(baskets, ["playlists"], 1)
    assert_rows_equal(
        top_partners.filter("item IN (0, 2500, 19000, 25000, 48999)").select(
            "item", "partner", "count"
        ),
        [
            (0, 1, 1),
            (2500, 2000, 3),
            (19_000, 19_001, 20),
            (25_000, 19_000, 20),
            (48_999, 19_000, 1),
        ],
    )
    assert cooccurrence.find_strong_links(baskets, 3, 0.2).spanning().count() < 50_000


def test_small_edit_to_oversized_playlist_computes_only_changed_pairs(spark):
    items = spark.range(100_001).selectExpr("string(id) AS uri", "id AS item")
    old_entries, new_entries = (
        spark.range(start, start + 100_000).selectExpr(
            "7L AS pid", "string(id) AS track_uri"
        )
        for start in (0, 1)
    )
    deltas = compute_pair_count_deltas(old_entries, new_entries, items, 100_000)
    summary = deltas.groupBy("difference").agg(
        F.count("*"), F.min("item"), F.max("partner")
    )
    assert_rows_equal(summary, [(-1, 99_999, 0, 99_999), (1, 99_999, 1, 100_000)])
