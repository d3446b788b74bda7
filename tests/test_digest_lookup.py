"""Tests for joins that shuffle a numeric hash instead of a string join key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mixlens.plans import joins
from tests.support import assert_rows_equal


@pytest.mark.parametrize("collide", [False, True])
def test_lookup_joins_on_digest_unless_hashes_collide(
    spark, monkeypatch, capsys, collide
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(
        F, "xxhash64", lambda key: expr(f"bigint(nvl(ascii({key}), 97))")
    )
    other_key = "ab" if collide else "b"
    facts = spark.sql(
        f"SELECT posexplode(array('a', 'a', '{other_key}', NULL)) AS (fact, key)"
    )
    dimension = spark.sql(
        f"SELECT posexplode(array('a', '{other_key}')) AS (item, key)"
    )
    joined = joins.lookup_by_digest(facts, dimension, "key", 2)
    joined.explain()
    assert ("ascii" in capsys.readouterr().out) != collide
    assert_rows_equal(joined, [(0, 0), (1, 0), (2, 1)])
