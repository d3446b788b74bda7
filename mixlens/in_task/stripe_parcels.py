"""Serialize stripes for the shuffle, so duplicate ``cells`` are sent to a task once, not per row.

Each ``parcel`` is a Parquet payload of stripes for one task, deduplicated by dictionary encoding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from mixlens.in_task.stripe_sums import Batches

# Stripes are buffered up to this size before they are partitioned into payloads.
TARGET_BATCH_BYTES = 32 << 20
# Approximate size in bytes of the cells in each decoded batch.
BATCH_BYTES = 2 << 20
# Odd multiplier that hashes consecutive item IDs across all tasks.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _coalesce_batches(batches: Batches) -> Batches:
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= TARGET_BATCH_BYTES:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _serialize_stripes(stripes: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_batches([stripes]),
        sink,
        compression="zstd",
        use_dictionary=[name for name in stripes.schema.names if name != "item"],
        dictionary_pagesize_limit=TARGET_BATCH_BYTES,
        column_encoding={"item": "DELTA_BINARY_PACKED"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def wrapped(batches: Batches, tasks: int) -> Batches:
    """Hash-partition stripes by (item, shard) across ``tasks``, yielding (task, parcel) rows."""
    for batch in _coalesce_batches(batches):
        item, shard = (
            batch[name].to_numpy().astype(np.uint64) for name in ("item", "shard")
        )
        task_ids = (((item * _HASH_MULTIPLIER >> 32) + shard) % tasks).astype(np.int32)
        order = np.argsort(task_ids, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(task_ids[order])) + 1):
            yield pa.record_batch(
                {
                    "task": task_ids[indices[:1]],
                    "parcel": [_serialize_stripes(batch.take(indices))],
                }
            )


def _deserialize_stripes(payloads: list[pa.Buffer]) -> tuple[pa.Table, pa.Array]:
    """Return the stripes, with ``cells`` as dictionary indices, and the combined dictionary."""
    stripes, dictionaries, offset = [], [], 0
    while payloads:
        parquet_file = pq.ParquetFile(
            pa.BufferReader(payloads.pop()), read_dictionary=["cells"]
        )
        for batch in parquet_file.read(use_threads=False).to_batches():
            indices = batch["cells"].indices.to_numpy() + offset
            stripes.append(
                batch.drop_columns("cells").append_column("cells", pa.array(indices))
            )
            dictionaries.append(batch["cells"].dictionary.cast(pa.large_binary()))
            offset += len(dictionaries[-1])
    return pa.Table.from_batches(stripes), pa.concat_arrays(dictionaries)


def unwrapped(batches: Batches) -> Batches:
    """Yield one task's stripes sorted by item and shard, decoding cells one batch at a time."""
    payloads = [payload.as_buffer() for batch in batches for payload in batch["parcel"]]
    if not payloads:
        return
    stripes, dictionary = _deserialize_stripes(payloads)
    stripes = stripes.sort_by([("item", "ascending"), ("shard", "ascending")])
    sizes = pc.binary_length(dictionary).to_numpy()
    for encoded_batch in stripes.to_batches():
        chunk_ids = np.cumsum(sizes[encoded_batch["cells"].to_numpy()]) // BATCH_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(encoded_batch)]):
            batch = encoded_batch[start:end]
            yield batch.drop_columns("cells").append_column(
                "cells", dictionary.take(batch["cells"])
            )
