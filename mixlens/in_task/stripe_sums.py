"""Executor-side step of ``plans.stripes``: aggregate each item's stripes, one batch at a time.

Input batches are sorted by item. ``cell_type`` is the NumPy structured dtype of one cell.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Maximum number of partners per output list.
LIST_LENGTH = 4096
# Approximate number of cells merged at a time during sharding.
MERGED_CELLS = 1 << 20
# Maximum number of cells per stripe in a shard.
SHARD_STRIPE = 128


def _run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    Sorting is three times as fast as argsort, so indices are packed into the keys when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed_keys >> index_bits, packed_keys & ((1 << index_bits) - 1)


def _decode_cells(
    batch: pa.RecordBatch, cell_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated cells of all stripes and the cell count per stripe."""
    blobs = batch["cells"].cast(pa.large_binary())
    offsets = np.frombuffer(
        blobs.buffers()[1], np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    cells = np.frombuffer(blobs.buffers()[2][offsets[0] : offsets[-1]], cell_type)
    return cells, np.diff(offsets) // cell_type.itemsize


def _encode_cells(cells: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode cells as an Arrow binary array, starting a new value at each index in ``starts``."""
    offsets = (np.append(starts, len(cells)) * cells.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cells.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _align_batches_to_shards(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Rebatch sorted input so that no (item, shard) group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        last_start = np.flatnonzero(
            _run_start_mask(batch["item"].to_numpy(), batch["shard"].to_numpy())
        )[-1]
        continues_group = pending and all(
            pending[-1][key][-1] == batch[key][-1] for key in ("item", "shard")
        )
        if not continues_group and (pending or last_start):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


class _Pairs:
    """The distinct (item, partner) pairs of a batch, in ascending order."""

    def __init__(self, batch: pa.RecordBatch, cell_type: np.dtype):
        self.batch = batch
        self.cells, self.stripe_lengths = _decode_cells(batch, cell_type)

        # Composite key per cell: the item's index in the batch (high bits) and the partner (low bits).
        is_item_start = _run_start_mask(batch["item"].to_numpy())
        partners = self.cells["partner"].astype(np.int64)
        partner_bits = int(partners.max()).bit_length()
        item_prefixes = np.repeat(
            (np.cumsum(is_item_start) - 1) << partner_bits, self.stripe_lengths
        )
        keys, self.cell_order = _sort_with_indices(item_prefixes | partners)

        self.first_stripes = np.flatnonzero(is_item_start)
        self.first_cells = np.flatnonzero(_run_start_mask(keys))
        keys = keys[self.first_cells]
        self.group = keys >> partner_bits
        self.partner = keys & ((1 << partner_bits) - 1)
        self.item = self.of_item("item")

    def per_item(self, name: str) -> np.ndarray:
        return self.batch[name].to_numpy()[self.first_stripes].astype(np.int64)

    def of_item(self, name: str) -> np.ndarray:
        return self.per_item(name)[self.group]

    def of_partner(self, name: str) -> np.ndarray:
        return self.cells[name].astype(np.int64)[self.cell_order[self.first_cells]]

    def profiles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return item and partner occurrence counts in oversized playlists, one row per pair."""
        item_bytes = b"".join(self.batch["giants"].take(self.first_stripes).to_pylist())
        partner_counts = self.cells["giants"][self.cell_order[self.first_cells]]
        return (
            np.frombuffer(item_bytes, self.cells.dtype["giants"])[self.group],
            partner_counts,
        )

    def total(self, counting: str) -> np.ndarray:
        """Return each pair's summed cell weights plus the contribution of oversized playlists."""
        columns = self.batch.schema.names
        weight_columns = ["copies", "repeats"] if counting == "pairs" else ["copies"]
        factors = [
            np.repeat(self.batch[name].to_numpy().astype(np.int64), self.stripe_lengths)
            for name in weight_columns
            if name in columns
        ]
        if counting != "playlists":
            factors.append(self.cells["repeats"].astype(np.int64))
        if factors:
            total = np.add.reduceat(
                math.prod(factors)[self.cell_order], self.first_cells
            )
        else:
            total = np.diff(self.first_cells, append=len(self.cells))

        if "giants" in columns:
            item_counts, partner_counts = self.profiles()
            item_counts = item_counts if counting == "pairs" else item_counts > 0
            partner_counts = (
                partner_counts > 0 if counting == "playlists" else partner_counts
            )
            total += np.einsum("ij,ij->i", item_counts, partner_counts, dtype=np.int64)
        return total

    def jaccard(self, overlap: np.ndarray) -> np.ndarray:
        return overlap / (
            self.of_item("popularity") + self.of_partner("popularity") - overlap
        )


def all_totals(
    batches: Batches,
    cell_type: np.dtype,
    countings: Sequence[str],
    min_count: int | None = None,
    min_jaccard: float = 0.0,
    once: bool = False,
) -> Batches:
    """Yield each item's partner and score lists. Thresholds apply to the first counting method."""
    for batch in _align_batches_to_shards(batches):
        pairs = _Pairs(batch, cell_type)
        totals = [pairs.total(counting) for counting in countings]
        mask = pairs.item < pairs.partner if once else pairs.item != pairs.partner
        mask &= totals[0] != 0 if min_count is None else totals[0] >= min_count
        if min_jaccard:
            mask &= pairs.jaccard(totals[0]) >= min_jaccard

        items = pairs.item[mask]
        is_list_start = _run_start_mask(items)
        is_list_start[::LIST_LENGTH] = True
        offsets = np.append(np.flatnonzero(is_list_start), len(items)).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values[mask])
            for values in (pairs.partner, *totals)
        ]
        yield pa.record_batch(
            [items[is_list_start], *lists], names=["item", "partner", *countings]
        )


def totals_by_source(
    batches: Batches, cell_type: np.dtype, countings: Sequence[str]
) -> Batches:
    """Yield all pairs as lists, grouped by item, one shared source and the partner's tile in it.

    Most pairs score 1 under every counting method. They sort last, and their scores are omitted.
    """
    for batch in _align_batches_to_shards(batches):
        pairs = _Pairs(batch, cell_type)
        totals = [pairs.total(counting) for counting in countings]
        has_unit_scores = np.logical_and.reduce([total == 1 for total in totals])
        cell_stripes = np.repeat(np.arange(len(batch)), pairs.stripe_lengths)
        pair_stripes = cell_stripes[pairs.cell_order[pairs.first_cells]]
        tile = pairs.partner % batch["parts"].to_numpy()[pair_stripes]

        _, order = _sort_with_indices(
            (pair_stripes * (tile.max() + 1) + tile) * 2 + has_unit_scores
        )
        order = order[(pairs.item != pairs.partner)[order]]
        starts = np.flatnonzero(_run_start_mask(pair_stripes[order], tile[order]))
        offsets = np.append(starts, len(order)).astype(np.int32)
        score_indices = np.flatnonzero(~has_unit_scores[order])
        score_offsets = np.searchsorted(score_indices, offsets).astype(np.int32)

        group_keys = batch.select(["item", "source", "parts"]).take(
            pair_stripes[order[starts]]
        )
        partners = pairs.partner[order].astype(cell_type["partner"].newbyteorder("="))
        scores = (
            pa.ListArray.from_arrays(score_offsets, values[order[score_indices]])
            for values in totals
        )
        lists = [pa.ListArray.from_arrays(offsets, partners), *scores]
        yield pa.record_batch(
            [*group_keys.columns, tile[order[starts]], *lists],
            names=[*group_keys.schema.names, "tile", "partner", *countings],
        )


def packed_pairs(batches: Batches, cell_type: np.dtype) -> Batches:
    """Pack consecutive rows with the same item into a stripe, encoding the other columns as cells."""
    for batch in filter(len, batches):
        cells = np.empty(len(batch), cell_type)
        for name in cell_type.names:
            cells[name] = batch[name].to_numpy()
        starts = np.flatnonzero(_run_start_mask(batch["item"].to_numpy()))
        yield pa.record_batch(
            {"item": batch["item"].take(starts), "cells": _encode_cells(cells, starts)}
        )


def _factorize_rows(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    codes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        keys = codes * len(batch) + column.dictionary_encode().indices.to_numpy()
        _, first_indices, codes = np.unique(
            keys, return_index=True, return_inverse=True
        )
    return batch.take(first_indices), codes


def _sharded(batch: pa.RecordBatch, cell_type: np.dtype) -> pa.RecordBatch:
    cells, lengths = _decode_cells(batch, cell_type)
    group_keys, group_ids = _factorize_rows(batch.drop_columns(["cells", "copies"]))
    group_ids = np.repeat(group_ids, lengths)
    encoded_cells = _encode_cells(cells, np.arange(len(cells))).dictionary_encode()
    keys, order = _sort_with_indices(
        group_ids * len(encoded_cells.dictionary) + encoded_cells.indices.to_numpy()
    )
    run_starts = np.flatnonzero(_run_start_mask(keys))
    copies = np.repeat(batch["copies"].to_numpy().astype(np.int64), lengths)
    copies = np.add.reduceat(copies[order], run_starts)
    cells = cells[order[run_starts]]
    group_ids = group_ids[order[run_starts]]

    # Sort by partner to improve compression.
    partners, order = _sort_with_indices(cells["partner"].astype(np.int64))
    cells = cells[order]
    group_ids = group_ids[order]
    copies = copies[order]
    shard = partners % group_keys["shards"].to_numpy()[group_ids]
    order = np.lexsort((copies, shard, group_ids))
    is_stripe_start = _run_start_mask(group_ids[order], shard[order], copies[order])
    is_stripe_start[::SHARD_STRIPE] = True
    first_cells = order[is_stripe_start]
    return (
        group_keys.drop_columns("shards")
        .take(group_ids[first_cells])
        .append_column(
            "cells", _encode_cells(cells[order], np.flatnonzero(is_stripe_start))
        )
        .append_column("copies", pa.array(copies[first_cells]))
        .append_column("shard", pa.array(shard[first_cells]))
    )


def dealt_to_shards(batches: Batches, cell_type: np.dtype) -> Batches:
    """Partition each item's partners across its ``shards`` as stripes, merging duplicate cells.

    The columns ``cells``, ``copies`` and ``shard`` come last.
    """
    for batch in filter(len, batches):
        chunk_ids = np.cumsum(_decode_cells(batch, cell_type)[1]) // MERGED_CELLS
        starts = np.flatnonzero(_run_start_mask(chunk_ids)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield _sharded(batch[start:end], cell_type)


def changed_totals(batches: Batches, cell_type: np.dtype) -> Batches:
    """Yield the ``before`` and ``after`` counts of each pair with a nonzero net ``difference``."""
    for batch in _align_batches_to_shards(batches):
        pairs = _Pairs(batch, cell_type)
        copies = np.repeat(
            batch["copies"].to_numpy().astype(np.int64), pairs.stripe_lengths
        )
        before, delta = (
            np.add.reduceat(
                (copies * pairs.cells[name])[pairs.cell_order], pairs.first_cells
            )
            for name in ("before", "difference")
        )
        columns = pairs.item, pairs.partner, before, before + delta
        changed = [column[delta != 0] for column in columns]
        yield pa.record_batch(changed, names=["item", "partner", "before", "after"])


def single_meetings(
    batches: Batches, cell_type: np.dtype, giant_sources: Sequence[int]
) -> Batches:
    """Count, per item and source, the partners that co-occur with the item only in that source.

    For an oversized source, count the stripes' partners that co-occur in no other oversized source.
    """
    for batch in _align_batches_to_shards(batches):
        pairs = _Pairs(batch, cell_type)
        sources = np.repeat(batch["source"].to_numpy(), pairs.stripe_lengths)
        cooccurrences = [
            (pairs.total("playlists"), sources[pairs.cell_order[pairs.first_cells]])
        ]
        if giant_sources:
            is_shared = np.logical_and(*pairs.profiles())
            cooccurrences.append(
                (
                    is_shared.sum(axis=1),
                    np.array(giant_sources)[is_shared.argmax(axis=1)],
                )
            )
        for source_counts, source in cooccurrences:
            has_single_source = (source_counts == 1) & (pairs.item != pairs.partner)
            table = pa.table(
                {
                    "item": pairs.item[has_single_source],
                    "source": source[has_single_source],
                }
            )
            groups = table.group_by(table.column_names, use_threads=False)
            partner_counts = groups.aggregate([([], "count_all")])
            yield from partner_counts.rename_columns(
                {"count_all": "partners"}
            ).to_batches()


def _top_k_per_group(
    group_ids: np.ndarray, scores: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each group's top ``k`` scores, breaking ties by lowest index.

    Only a few candidates are sorted: each group is split into ``k`` segments, and the smallest
    segment maximum is a lower bound on its top ``k`` scores.
    """
    starts = np.searchsorted(group_ids, np.arange(len(k)))
    sizes = np.diff(starts, append=len(group_ids))
    k = np.minimum(k, sizes)
    rank_offsets = _concat_ranges(k)

    segment_starts = np.repeat(starts, k) + rank_offsets * np.repeat(sizes // k, k)
    lower_bounds = np.minimum.reduceat(
        np.maximum.reduceat(scores, segment_starts), np.cumsum(k) - k
    )
    thresholds = np.repeat(lower_bounds, sizes)
    is_candidate = scores > thresholds
    tie_indices = np.flatnonzero(scores == thresholds)
    first_ties = np.repeat(np.searchsorted(tie_indices, starts), k) + rank_offsets
    is_candidate[tie_indices.take(first_ties, mode="clip")] = True

    candidates = np.flatnonzero(is_candidate)
    ranked = candidates[np.lexsort((-scores[candidates], group_ids[candidates]))]
    return (
        ranked[np.repeat(np.searchsorted(candidates, starts), k) + rank_offsets],
        rank_offsets + 1,
    )


def best_totals(
    batches: Batches,
    cell_type: np.dtype,
    measures: Sequence[str],
    min_count: int,
    skip_self: bool,
) -> Batches:
    """Yield each item's top ``depth`` partners per measure, breaking ties by lowest partner ID."""
    for batch in _align_batches_to_shards(batches):
        pairs = _Pairs(batch, cell_type)
        k = pairs.per_item("depth")
        is_allowed = pairs.item != pairs.partner if skip_self else True
        for measure in measures:
            counts = pairs.total("playlists" if measure == "jaccard" else measure)
            scores = pairs.jaccard(counts) if measure == "jaccard" else counts
            is_eligible = is_allowed & (counts >= min_count)
            top_indices, ranks = _top_k_per_group(
                pairs.group, np.where(is_eligible, scores, -1), k
            )
            top_indices, ranks = (
                top_indices[is_eligible[top_indices]],
                ranks[is_eligible[top_indices]],
            )
            yield pa.record_batch(
                {
                    "measure": pa.repeat(measure, len(top_indices)),
                    "item": pairs.item[top_indices],
                    "partner": pairs.partner[top_indices],
                    "count": counts[top_indices],
                    "score": scores[top_indices].astype(np.float64),
                    "rank": ranks,
                    "depth": k[pairs.group[top_indices]],
                }
            )
