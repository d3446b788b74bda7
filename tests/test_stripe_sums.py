"""Compare in-task aggregation with a naive reference, using random stripes and batch sizes."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mixlens.in_task import stripe_sums
from mixlens.plans.stripes import CellFormat

# A partner ID this large leaves no spare bits in the sort keys.
LARGE_ITEM_ID = 2**58
CELL_TYPE = CellFormat(partner=LARGE_ITEM_ID, repeats=3).numpy_type

CELLS = st.dictionaries(
    st.sampled_from([*range(12), LARGE_ITEM_ID]), st.integers(1, 3), min_size=1
)
STRIPES = st.lists(st.tuples(st.integers(0, 5), st.integers(1, 3), CELLS), max_size=25)


def get_depth(item):
    return 1 + item * item


def make_record_batches(stripes, batch_size):
    rows = [
        {
            "item": item,
            "shard": 0,
            "repeats": repeats,
            "depth": get_depth(item),
            "cells": np.array(list(cells.items()), CELL_TYPE).tobytes(),
        }
        for item, repeats, cells in sorted(stripes, key=lambda stripe: stripe[0])
    ]
    return pa.Table.from_pylist(rows).to_batches(batch_size)


def compute_pair_scores(stripes):
    scores = defaultdict(Counter)
    for item, repeats, cells in stripes:
        for partner in set(cells) - {item}:
            scores[item][partner] += repeats * cells[partner]
    return scores


@given(STRIPES, st.integers(1, 30))
@settings(deadline=None, database=None)
def test_all_totals(stripes, batch_size):
    totals = stripe_sums.all_totals(
        make_record_batches(stripes, batch_size), CELL_TYPE, ["pairs"]
    )
    actual = [
        (row["item"], partner, score)
        for batch in totals
        for row in batch.to_pylist()
        for partner, score in zip(row["partner"], row["pairs"])
    ]
    scores = compute_pair_scores(stripes)
    assert actual == sorted(
        (item, *partner_score)
        for item in scores
        for partner_score in scores[item].items()
    )


@given(STRIPES, st.integers(1, 30), st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_best_totals(stripes, batch_size, min_score):
    top_totals = stripe_sums.best_totals(
        make_record_batches(stripes, batch_size), CELL_TYPE, ["pairs"], min_score, True
    )
    actual = [
        (row["item"], row["rank"], row["partner"], row["count"])
        for batch in top_totals
        for row in batch.to_pylist()
    ]
    expected = []
    for item, scores in sorted(compute_pair_scores(stripes).items()):
        ranked = sorted(scores, key=lambda partner: (-scores[partner], partner))[
            : get_depth(item)
        ]
        expected += [
            (item, rank, partner, scores[partner])
            for rank, partner in enumerate(ranked, 1)
            if scores[partner] >= min_score
        ]
    assert actual == expected


def test_cell_encoding_round_trips_from_spark_to_numpy(spark):
    cell_format = CellFormat(
        partner=127, repeats=128, popularity=2**31 - 1, weight=2**31
    )
    values = (127, 128, 2**31 - 1, -(2**62))
    df = (
        spark.range(1)
        .selectExpr(*(f"{value}L" for value in values))
        .toDF(*cell_format.widths)
    )
    (cell,) = df.select(
        cell_format.encode(**{name: name for name in df.columns})
    ).first()
    assert len(cell) == 1 + 2 + 4 + 8
    assert np.frombuffer(cell, cell_format.numpy_type).tolist() == [values]
