"""The two executor-side phases of a random walk iteration, over blocks of whole playlists.

Items are split into as many partitions (``homes``) as there are blocks. Per iteration, a block and
a partition exchange one message each way: a Parquet score vector, half the size of a row per score.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

MESSAGE_SCHEMA = "receiver int, parcel binary"
_MESSAGE_ARROW_SCHEMA = pa.schema({"receiver": pa.int32(), "parcel": pa.binary()})
_CONTRIBUTION_SCHEMA = pa.schema({"item": pa.int64(), "score": pa.float64()})


def _serialize_scores(scores: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        scores,
        sink,
        compression="zstd",
        use_dictionary=[
            name
            for name in scores.column_names
            if name not in _CONTRIBUTION_SCHEMA.names
        ],
        column_encoding={"item": "DELTA_BINARY_PACKED", "score": "BYTE_STREAM_SPLIT"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _build_messages(scores: pa.Table, receivers: np.ndarray) -> pa.Table:
    order = np.lexsort((scores["item"].to_numpy(), receivers))
    unique_receivers, starts = np.unique(receivers[order], return_index=True)
    payloads = [
        _serialize_scores(scores.take(indices))
        for indices in np.split(order, starts)[1:]
    ]
    return pa.table([unique_receivers.tolist(), payloads], schema=_MESSAGE_ARROW_SCHEMA)


def _deserialize_scores(parcels: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in parcels["parcel"]
    )
    tables = [file.read(use_threads=False) for file in files]
    return pa.concat_tables(
        tables or [_CONTRIBUTION_SCHEMA.empty_table()]
    ).combine_chunks()


def serialize_contribution(item: int, score: float) -> bytes:
    """Serialize one item's contribution of ``score`` to each of its playlists."""
    return _serialize_scores(pa.table([[item], [score]], schema=_CONTRIBUTION_SCHEMA))


def through_playlists(playlists: pa.Table, parcels: pa.Table, homes: int) -> pa.Table:
    """Average contributions over each playlist's ``items`` and send item totals to their partitions."""
    encoded_items = (
        pc.list_flatten(playlists["items"]).combine_chunks().dictionary_encode()
    )
    items = encoded_items.dictionary
    item_indices = encoded_items.indices.to_numpy()
    if not len(items):
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    received = _deserialize_scores(parcels)
    contributions = (
        received["score"]
        .take(pc.index_in(items, received["item"]))
        .fill_null(0)
        .to_numpy()
    )
    sizes = pc.list_value_length(playlists["items"]).to_numpy()
    playlist_means = (
        np.add.reduceat(contributions[item_indices], np.cumsum(sizes) - sizes) / sizes
    )
    partial_scores = {
        "item": items,
        "score": np.bincount(item_indices, np.repeat(playlist_means, sizes)),
        "playlists": np.bincount(item_indices),
        "block": pa.repeat(playlists["block"][0], len(items)),
    }
    return _build_messages(pa.table(partial_scores), items.to_numpy() % homes)


def _aggregate_scores(
    received: pa.Table, start: int, damping: float
) -> tuple[np.ndarray, ...]:
    """Return the distinct items, their updated scores and each received row's item index."""
    items, item_indices = np.unique(received["item"].to_numpy(), return_inverse=True)
    sums = np.bincount(item_indices, received["score"].to_numpy())
    return items, (1 - damping) * (items == start) + damping * sums, item_indices


def next_gifts(parcels: pa.Table, start: int, damping: float) -> pa.Table:
    """Send each block the updated per-playlist contributions of its items in this partition."""
    received = _deserialize_scores(parcels)
    _, scores, item_indices = _aggregate_scores(received, start, damping)
    contributions = (
        scores / np.bincount(item_indices, received["playlists"].to_numpy())
    )[item_indices]
    outgoing = pa.table([received["item"], contributions], schema=_CONTRIBUTION_SCHEMA)
    return _build_messages(
        outgoing.filter(contributions != 0),
        received["block"].to_numpy()[contributions != 0],
    )


def final_scores(parcels: pa.Table, start: int, damping: float) -> pa.Table:
    """Return (item, score) for each item in this partition with a nonzero score."""
    items, scores, _ = _aggregate_scores(_deserialize_scores(parcels), start, damping)
    return pa.table([items, scores], schema=_CONTRIBUTION_SCHEMA).filter(scores != 0)
