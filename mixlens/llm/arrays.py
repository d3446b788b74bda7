"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import xxhash


def deterministic_uint64s(label: str, count: int) -> np.ndarray:
    """Generate unsigned 64-bit constants that are reproducible across machines and runs."""
    values = (xxhash.xxh64_intdigest(label.encode(), seed) for seed in range(count))
    return np.fromiter(values, np.uint64, count)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values, in log2(width) passes."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def subdivide_segments(starts: np.ndarray, end: int, max_length: int) -> np.ndarray:
    """Add split points to the sorted ``starts`` so that no segment exceeds ``max_length``."""
    counts = (np.append(starts[1:], end) - starts + max_length - 1) // max_length
    if (counts == 1).all():
        return starts
    return np.repeat(starts, counts) + concat_ranges(counts) * max_length


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices that exceed ``target_size`` by at most their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
