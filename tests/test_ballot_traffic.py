"""Tests for how track recommendation votes are shuffled, using synthetic playlists."""

import re
from mixlens.plans import joins
from tests.support import assert_rows_equal


def test_lookup_adds_one_bit_routing_hash_to_numeric_rows(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members = spark.range(6).selectExpr("id AS pid", "nullif(id % 3, 2) AS item")
    joined = joins.lookup(
        members, spark.range(1, 4).selectExpr("id AS item", "-id"), "item"
    )
    joined.explain()
    route_masks = re.findall(r"( & 1\))? AS _route", capsys.readouterr().out)
    assert len(route_masks) == 2 and all(route_masks)
    assert_rows_equal(joined, [(1, 1, -1), (1, 4, -1)])
