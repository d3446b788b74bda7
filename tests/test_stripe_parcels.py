"""Tests for packing stripes into parcels, which deduplicate shared cells before a shuffle."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa

from mixlens.in_task import stripe_parcels
from mixlens.plans import stripes


def test_parcels_deduplicate_cells_per_task_and_unpack_sorted(monkeypatch):
    monkeypatch.setattr(stripe_parcels, "BATCH_BYTES", 50_000)
    rng = random.Random(1)
    rows = [
        {"item": item, "shard": rng.randrange(2), "cells": cells}
        for cells in (rng.randbytes(4000) for _ in range(5))
        for item in rng.sample(range(-50, 250), 200)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    parcels = list(
        stripe_parcels.wrapped(iter([batch[:300], batch[:0], batch[300:]]), 3)
    )
    assert sum(parcel.nbytes for parcel in parcels) < 1.1 * 3 * 5 * 4000

    actual, seen = [], set()
    for parcel in parcels:
        unpacked = pa.Table.from_batches(
            stripe_parcels.unwrapped(iter([parcel, parcel]))
        ).to_pylist()
        keys = [(row["item"], row["shard"]) for row in unpacked]
        assert keys == sorted(keys) and seen.isdisjoint(keys)
        seen.update(keys)
        actual += unpacked
    assert sorted(map(str, actual)) == sorted(map(str, rows * 2))
    assert not list(stripe_parcels.unwrapped(iter([])))


def test_parcel_task_count_exceeds_parallelism_only_to_limit_memory(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1000"})
    small = stripes.Stripes(spark.range(0), stripes.CellFormat(partner=10**6), 10**9, 1)
    small = replace(small, repetition=stripes.RepetitionStats(10**6, 10**6))
    assert small._parcel_tasks() == spark.sparkContext.defaultParallelism
    large = replace(
        small, cells=10**12, repetition=stripes.RepetitionStats(10**6, 10**11)
    )
    assert 0.99 < large._parcel_tasks() * stripes.MAX_BUFFER_BYTES / (4 * 10**12) < 1.01


def test_hot_item_is_sharded_without_one_row_per_partner(spark):
    rng = random.Random(2)
    partner_lists = [rng.sample(range(1000), 50) for _ in range(100)]
    cell_format = stripes.CellFormat(partner=1000)
    cells = [np.array(partners, ">i2").tobytes() for partners in partner_lists]
    df = spark.createDataFrame(pa.table({"item": [7] * 100, "cells": cells})).coalesce(
        1
    )
    hot_items = spark.sql("SELECT 7L AS item, 3L AS shards")
    sharded_rows = (
        stripes.Stripes(df, cell_format, 5000, 5000)._sharded(hot_items).collect()
    )

    counts, assignments = Counter(), set()
    for stripe in sharded_rows:
        for partner in np.frombuffer(stripe.cells, ">i2").tolist():
            counts[partner] += stripe.copies
            assignments.add((partner, stripe.shard))
    assert counts == Counter(
        partner for partners in partner_lists for partner in partners
    )
    assert len(assignments) == len(counts) and {shard for _, shard in assignments} == {
        0,
        1,
        2,
    }
    assert len(sharded_rows) < len(counts) / 10
