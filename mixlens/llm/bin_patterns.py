"""Plan a bin packing from a histogram of item sizes.

Items of equal size are interchangeable, so the plan only records which *patterns* of sizes to use
and how often. Its size and cost depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout of (size, count) pairs shared by ``bins`` bins, each with ``room`` free capacity."""

    room: int
    contents: tuple[tuple[int, int], ...]
    bins: int


def _find_dominant_items(free_capacity: int, counts: np.ndarray) -> list[int] | None:
    """Return a dominant set of up to two items for ``free_capacity``, or None if none is proven.

    A set dominates another if the other's items can be partitioned to fit in the space its own
    items occupy. Swapping the two keeps any packing feasible, so some optimal packing contains
    the dominant set.
    """
    sizes = np.flatnonzero(counts[: free_capacity + 1])
    candidates = np.repeat(sizes, np.minimum(counts[sizes], 3))
    if (
        len(candidates) < 2
        or candidates[-1] == free_capacity
        or candidates[:2].sum() > free_capacity
    ):
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_capacity:
        return None
    # At most two more items fit. Pair each item with the largest earlier item that fits with it.
    fit_counts = np.searchsorted(candidates, free_capacity - candidates, "right")
    pair_indices = np.minimum(fit_counts, np.arange(len(candidates))) - 1
    if (candidates + candidates[pair_indices])[pair_indices >= 0].max() <= candidates[
        -1
    ]:
        return candidates[-1:].tolist()
    alternative_pair = candidates[pair_indices[-1] + 1 : pair_indices[-1] + 3]
    if pair_indices[-1] >= 0 and (
        len(alternative_pair) < 2 or alternative_pair.sum() > free_capacity
    ):
        return candidates[[-1, pair_indices[-1]]].tolist()
    return None


def reduce_by_dominance(
    counts: np.ndarray, capacity: int
) -> tuple[list[Pattern], np.ndarray]:
    """Return patterns that belong to some optimal packing, and the remaining item counts.

    Applies the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin
    packing problem") until it reaches a fixed point. Removing items creates no new alternatives,
    so each dominant set is used as many times as the item counts allow.
    """
    counts, fixed_patterns, prev_pattern_count = counts.copy(), [], None
    while prev_pattern_count != len(fixed_patterns):
        prev_pattern_count = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                other_counts = counts.copy()
                other_counts[size] -= 1
                dominant_items = _find_dominant_items(capacity - size, other_counts)
                if dominant_items is None:
                    break
                contents = tuple(Counter([size, *dominant_items]).items())
                n_bins = min(
                    int(counts[item_size]) // per_bin for item_size, per_bin in contents
                )
                for item_size, per_bin in contents:
                    counts[item_size] -= n_bins * per_bin
                fixed_patterns.append(
                    Pattern(capacity - size - sum(dominant_items), contents, n_bins)
                )
    return fixed_patterns, counts


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Place each item, largest first, in the fullest bin it fits, batching identical bins."""
    patterns: list[Pattern] = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            index = bisect_left(patterns, (size,))
            fits_open_bin = index < len(patterns)
            best_fit = (
                patterns.pop(index)
                if fits_open_bin
                else Pattern(capacity, (), remaining)
            )
            per_bin = min(best_fit.room // size, remaining)
            n_bins = min(best_fit.bins, remaining // per_bin)
            if fits_open_bin and n_bins < best_fit.bins:
                insort(patterns, best_fit._replace(bins=best_fit.bins - n_bins))
            contents = (*best_fit.contents, (size, per_bin))
            insort(patterns, Pattern(best_fit.room - size * per_bin, contents, n_bins))
            remaining -= n_bins * per_bin
    return patterns


def plan_bins(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Plan patterns for ``histogram`` using dominance reduction, then best-fit decreasing."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
