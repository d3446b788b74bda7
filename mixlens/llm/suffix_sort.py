"""Sort the suffixes of a bounded block of bytes within a task, using hash-based comparisons.

Prefix sums of a polynomial hash give the hash of any substring in constant time. A binary search
on these hashes finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. Each comparison is therefore O(log depth), even for highly repetitive text. The result
is verified against the raw bytes.
"""

import numpy as np

HASH_BASE = 0x9FB21C651E98DF25
# Suffixes are bucketed by a prefix of this many bytes, then each bucket is merge-sorted.
HEAD_BYTES = 8


class PrefixHashes:
    """Polynomial hashes, modulo 2 ** 64, of the substrings of ``data``. The base must be odd."""

    def __init__(self, data: bytes, base: int = HASH_BASE):
        self.codes = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.full(len(data), base, np.uint64).cumprod() * self.codes,
            out=self.sums[1:],
        )
        self.scales = np.full(len(data), pow(base, -1, 1 << 64), np.uint64).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings with the given start offsets and lengths."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.scales[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length."""
        sums = self.sums[length:] - self.sums[:-length]
        return sums * self.scales[: len(sums)]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the LCP length in bytes of each pair of suffixes, capped at ``limit``."""
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self.of(left, candidate) == self.of(right, candidate), candidate, lcp
            )
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether left <= right for each suffix pair, comparing ``depth`` leading bytes."""
        is_ordered = self.of(left, depth) == self.of(right, depth)
        mismatches = np.flatnonzero(~is_ordered)
        left, right = left[mismatches], right[mismatches]
        lcp = self.common_extension(left, right, depth - 1)
        is_ordered[mismatches] = self.codes[left + lcp] < self.codes[right + lcp]
        return is_ordered


def _merge_sorted_runs(
    hashes: PrefixHashes, order: np.ndarray, offsets: np.ndarray, width: int, depth: int
) -> np.ndarray:
    """Merge all adjacent sorted runs of size ``width`` at once; ``offsets`` are bucket-relative.

    Each suffix in a right run is ranked against the left run by binary search, and the suffixes of
    the left run fill the remaining positions.
    """
    in_right_run = offsets & width != 0
    right_indices = np.flatnonzero(in_right_run)
    suffixes = order[right_indices]
    left_starts = right_indices - offsets[right_indices] % width - width
    rank = np.zeros(len(right_indices), np.int64)
    for step in (*(width >> shift for shift in range(1, width.bit_length())), 1):
        rank += step * hashes.in_order(
            order[left_starts + rank + step - 1], suffixes, depth
        )
    # Ranks are monotonic unless hashes collide. Ensure the target positions are unique either way.
    ordinals = np.arange(len(right_indices))
    targets = np.maximum.accumulate(right_indices - width + rank - ordinals) + ordinals
    merged = np.empty_like(order)
    is_free = np.ones(len(order), bool)
    merged[targets], is_free[targets] = suffixes, False
    merged[is_free] = order[~in_right_run]
    return merged


def suffix_array(
    data: bytes, starts: np.ndarray, depth: int, base: int = HASH_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``starts`` by the ``depth`` bytes at each offset, all of which must lie within ``data``.

    Returns the sorted offsets and the indices of the entries whose substring equals the next one.
    Adjacent entries are verified byte by byte. If this reveals a hash collision, the block is
    re-sorted by its raw bytes, so the result is always exact.
    """
    words = np.ndarray(len(data), ">u8", data + bytes(HEAD_BYTES), strides=1)
    prefixes = words[starts] >> 8 * max(HEAD_BYTES - depth, 0)
    prefix_order = np.argsort(prefixes)
    order = starts[prefix_order]
    prefixes = prefixes[prefix_order]
    ties = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    bucket_starts = np.arange(len(order))
    bucket_starts[ties + 1] = 0
    offsets = np.arange(len(order)) - np.maximum.accumulate(bucket_starts)

    hashes = PrefixHashes(data, base)
    for level in range(int(offsets.max(initial=0)).bit_length()):
        order = _merge_sorted_runs(hashes, order, offsets, 1 << level, depth)

    windows = np.ndarray(max(len(data) - depth + 1, 0), f"S{depth}", data, strides=1)
    left = windows[order[ties]]
    right = windows[order[ties + 1]]
    if (left > right).any():
        order = order[np.argsort(windows[order])]
        left = windows[order[ties]]
        right = windows[order[ties + 1]]
    return order, ties[left == right]
