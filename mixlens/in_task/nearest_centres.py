"""Executor-side k-means step: compare blocks of sparse playlist vectors with sparse centroids.

Each row holds one block: lists of ``pid``, ``distinct_artists`` and ``length`` per playlist, plus
their concatenated feature indices (``slots``) and values (``shares``). It also holds the centroids
(``centres``), sorted by ``cluster``, as the ``slots`` and ``totals`` of their members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Reserved index at which a centroid's totals store the cluster size.
CLUSTER_SIZE_INDEX = -1
BLOCK_COLUMNS = ("pid", "distinct_artists", "length", "slots", "shares")


def _assign_clusters(
    batches: Batches,
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield each block with its vectors' nearest clusters, breaking ties by lowest cluster ID."""
    for batch in batches:
        for row in range(len(batch)):
            block = {name: batch[name][row].values.to_numpy() for name in BLOCK_COLUMNS}
            offsets = np.cumsum(block["length"]) - block["length"]
            min_distance = np.full(len(offsets), np.inf)
            assignments = np.zeros(len(offsets), np.int32)
            for centroid in batch["centres"][row]:
                indices, totals = (
                    centroid[name].values.to_numpy() for name in ("slots", "totals")
                )
                sums = np.zeros(max(indices.max(), block["slots"].max()) + 2)
                sums[indices] = totals
                mean = sums[:CLUSTER_SIZE_INDEX] / sums[CLUSTER_SIZE_INDEX]
                dot_products = np.add.reduceat(
                    mean[block["slots"]] * block["shares"], offsets
                )
                # Omit the vector's own squared norm, which is the same for every centroid.
                distance = np.square(mean[: indices.max() + 1]).sum() - 2 * dot_products
                assignments[distance < min_distance] = centroid["cluster"].as_py()
                min_distance = np.minimum(min_distance, distance)
            yield block, assignments


def partial_totals(batches: Batches) -> Batches:
    """Yield each block's partial sums for the centroid update as (cluster, slot, total)."""
    for block, assignments in _assign_clusters(batches):
        cell_clusters = np.repeat(assignments, block["length"])
        for cluster, size in zip(*np.unique(assignments, return_counts=True)):
            in_cluster = cell_clusters == cluster
            totals = np.bincount(
                block["slots"][in_cluster], block["shares"][in_cluster]
            )
            indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "cluster": np.full(len(indices) + 1, cluster),
                    "slot": np.append(indices, CLUSTER_SIZE_INDEX).astype(np.int32),
                    "total": np.append(totals[indices], size),
                }
            )


def memberships(batches: Batches) -> Batches:
    """Yield each pid with its distinct_artists and the cluster_id of its nearest centroid."""
    for block, assignments in _assign_clusters(batches):
        playlist_columns = {name: block[name] for name in ("pid", "distinct_artists")}
        yield pa.record_batch({**playlist_columns, "cluster_id": assignments})
